import math
import random
from collections import Counter, defaultdict

import pytest

from plotmill.llm import kneser_ney, perplexity, queries
from plotmill.storage import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimated_discounts = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[1] and n[k]
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(
                    estimated_discounts
                    if min(estimated_discounts) > 0
                    else kneser_ney.FALLBACK_DISCOUNTS
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        words = split_words(ascii_lower(text))
        padded = [0] * (self.order - 1) + words + [1]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(words) + bool(words))
        ]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.ngrams(text))
        log_probs = [
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        ]
        return math.exp(-sum(log_probs) / ngram_counts.total()) if log_probs else None


@pytest.mark.parametrize("order", [1, 2, 3])
def test_perplexities_match_reference_model(spark, many_tasks, order):
    rng = random.Random(10)
    texts_by_lang = {
        "en": [" ".join(generate_words(rng, rng.randint(1, 120))) for _ in range(80)],
        None: ["a b A b c", "", None, "c"],
    }
    models = {
        lang: ReferenceKneserNeyModel(texts, order)
        for lang, texts in texts_by_lang.items()
    }
    context = models["en"].ngrams(texts_by_lang["en"][0])[-1][:-1]
    vocabulary = [*models["en"].followers[()], "unseen"]
    assert sum(
        models["en"].probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    eval_texts = [
        *EDGE_CASE_TEXTS,
        "a B c d",
        "ta ri " * 400_000,
        *texts_by_lang["en"][:3],
        *(" ".join(generate_words(rng, 30)) for _ in range(20)),
    ]
    rows = [
        (doc_id, text, lang)
        for lang in ("en", None, "xx")
        for doc_id, text in enumerate(eval_texts)
    ]
    train_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, lang) for lang, texts in texts_by_lang.items() for text in texts],
    )
    with ScratchSpace(spark) as scratch:
        scored_df = perplexity.score(
            create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3),
            kneser_ney.train(train_df, order, scratch),
            order,
        )
        actual = {(row.doc_id, row.lang): row.perplexity for row in scored_df.collect()}
    expected = {
        (doc_id, lang): models[lang].perplexity(text) if lang in models else None
        for doc_id, text, lang in rows
    }
    assert actual == {
        key: value and pytest.approx(value, rel=1e-5) for key, value in expected.items()
    }


def test_threshold_is_per_language_and_ties_share_a_quantile(spark):
    scores_by_lang = {"en": [10.0, 20.0, 20.0, 30.0], None: [500.0, 900.0]}
    rows = [
        (lang, 5, score) for lang in scores_by_lang for score in scores_by_lang[lang]
    ] + [("en", 0, None), ("xx", 5, None)]
    ranked_df = perplexity.with_quantiles(
        create_df(spark, "lang string, n_words int, perplexity double", rows), 0.5
    )
    expected = [
        (0.0, "head", True),
        (0.25, "head", True),
        (0.25, "head", True),
        (0.75, "tail", False),
    ]
    expected += [
        (0.0, "head", True),
        (0.5, "middle", False),
        (None, None, False),
        (None, None, True),
    ]
    assert_rows_equal(
        ranked_df,
        [(*row, *classification) for row, classification in zip(rows, expected)],
    )


def test_handles_duplicate_rows_without_training_data_and_empty_input(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(None, "a b", "en")] * 2 + [(1, None, None)]
    )
    docs_df = add_conflicting_columns(docs_df, "variant", "key", "perplexity")
    assert_rows_equal(
        perplexity.classify(docs_df, docs_df.limit(0)).select("doc_id", "kept"),
        [(None, True)] * 2 + [(1, False)],
    )
    assert perplexity.classify(docs_df.limit(0), docs_df).isEmpty()


def test_query_drops_low_quality_and_keeps_high_quality_documents(spark, data_dir):
    labelled_df = queries.perplexity_filter(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rates_df = (
        labelled_df.where("n_words > 0")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_by_quality = dict(rates_df.collect())
    assert retention_by_quality[1] > 0.97 and retention_by_quality[0] < 0.4
