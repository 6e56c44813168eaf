import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from plotmill.llm import queries
from plotmill.llm.line_crf import LineCrf, compute_marginals
from plotmill.llm.quality_rules import (
    fit_line_model,
    evaluate_quality,
    build_line_examples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EXAMPLES_SCHEMA = "text string, is_content array<boolean>"


def compute_expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    joined_words = "".join(words)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(joined_words.count, "#*$%&|<>"))
    return (
        len(words),
        len(joined_words),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.mark.parametrize("n_lines", [1, 2, 7])
def test_viterbi_and_marginals_match_brute_force(n_lines):
    rng = np.random.default_rng(n_lines)
    for _ in range(30):
        model, features = LineCrf(np.ones(1), 0.0, rng.normal(size=(2, 2))), rng.normal(
            size=(n_lines, 1)
        )
        label_sequences = np.array(list(product((0, 1), repeat=n_lines)))
        scores = np.exp(
            [
                labels @ features[:, 0]
                + sum(model.transitions[pair] for pair in pairwise(labels))
                for labels in label_sequences
            ]
        )
        assert model.decode(features) == label_sequences[scores.argmax()].tolist()
        emissions = np.zeros((1, 9, 2))
        emissions[0, :n_lines, 1] = features[:, 0]
        content_probs, transition_counts = compute_marginals(
            emissions, model.transitions, np.arange(9)[None] < n_lines
        )
        assert content_probs[0, :n_lines] == pytest.approx(
            scores @ label_sequences / scores.sum()
        )
        assert transition_counts.sum() == pytest.approx(n_lines - 1)


def test_detects_boilerplate_lines_in_held_out_pages(spark):
    rng = random.Random(8)

    def generate_page(n_menus, n_paragraphs):
        menus = [
            " | ".join(generate_words(rng, rng.randint(1, 9))).title()
            for _ in range(n_menus)
        ]
        body = [
            " ".join(generate_words(rng, rng.randint(10, 40))) + "."
            for _ in range(n_paragraphs)
        ]
        return "\n".join([*menus, " ", *body, "© 2020 > Top"]), [False] * n_menus + [
            True
        ] * n_paragraphs + [False]

    pages = [generate_page(rng.randint(1, 45), rng.randint(1, 9)) for _ in range(80)]
    model = fit_line_model(
        create_df(
            spark, EXAMPLES_SCHEMA, [*pages, ("a", None), (None, [True]), ("a", [None])]
        )
    )
    result_rows = evaluate_quality(
        create_df(spark, EXAMPLES_SCHEMA, [generate_page(3, 9), generate_page(60, 2)]),
        model,
    ).collect()
    assert [
        (row.content_lines == row.is_content, row.base_failed, row.kept)
        for row in result_rows
    ] == [
        (True, False, True),
        (True, False, False),
    ]


def test_base_metrics_for_edge_case_rows_without_training_data(spark):
    rng = random.Random(9)
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\na\n \n \na\n",
        " ".join(distinct_words),
        " ".join(distinct_words[1:]),
        " ".join(generate_words(rng, 700_000)),
    ]
    texts += [" ".join(distinct_words + ["x"] * n) for n in (50, 51)]
    texts += [
        "".join(rng.choices("ab é#<\n\t  ", k=rng.randrange(400))) for _ in range(80)
    ]
    rows = [*enumerate(texts), (None, "a b c"), (None, "a b c")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "kept", "N_words", "quality"
    )
    model = fit_line_model(
        build_line_examples(
            docs_df,
            create_df(spark, "doc_id bigint, quality int", [(None, 1), (7, None)]),
        )
    )
    result_df = evaluate_quality(docs_df, model)
    assert_rows_equal(
        result_df.select(*BASE_COLUMNS),
        [(doc_id, *compute_expected_quality_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.where("kept = base_failed").isEmpty()
    assert evaluate_quality(docs_df.limit(0), model).isEmpty()
    assert_rows_equal(
        evaluate_quality(create_documents_df(spark, [(1, None)]), model).select("kept"),
        [(False,)],
    )


def test_model_trained_on_document_labels_generalizes_to_held_out_documents(
    spark, data_dir
):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(
        build_line_examples(docs_df, labels_df.where("hash(doc_id) < 0"))
    )
    held_out_df = (
        evaluate_quality(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df.where("hash(doc_id) >= 0"), "doc_id")
    )
    retention_by_quality = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_quality[1] > 0.98 and retention_by_quality[0] < 0.15


def test_query_metrics_match_brute_force(spark, data_dir):
    expected = [
        (doc["doc_id"], *compute_expected_quality_metrics(doc["text"]))
        for doc in read_sample_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        queries.line_quality(spark, data_dir).select(*BASE_COLUMNS), expected
    )
