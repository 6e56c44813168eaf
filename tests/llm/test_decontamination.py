import random
import re

import pytest

from plotmill.llm import queries, sql
from plotmill.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def compute_expected_contamination(text, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window, len(item_words))
        item_ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + ngram_size] in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids), bool(hit_positions)


@pytest.mark.parametrize("pattern_bytes", [2**20, 200])
def test_matches_brute_force_with_single_or_multiple_automata(spark, pattern_bytes):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "É", "é", "7"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(rng.choice([2, 3, 4, 9]))) for item_id in range(14)
    ]
    items += [*items[:2], (9, generate_text(5)), (50, None), (51, "?!"), (52, "one")]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(30)) for _ in range(150))]
        )
    )
    rows += [rows[-1], (None, generate_text(40))]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        window=4,
        pattern_bytes=pattern_bytes,
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items, 4))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.drop("text", "hit_spans"), expected)


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    items_df = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "what is 2+2", "just four"), (None, None, "fin")],
    )
    text = (
        "🌱 "
        + "filler " * 700_000
        + "WHAT -- is\n(2 + 2)? Adjust four, or… just, FOUR! no fin"
    )
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(1, text)]), "item_ids", "hit_spans", "pattern"
    )
    result = find_contamination(
        docs_df, items_df, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.hit_spans] == [
        "WHAT -- is\n(2 + 2",
        "just, FOUR",
        "fin",
    ]
    assert (result.n_hit, result.item_ids, result.pattern) == (7, ["q"], "mine")


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert_rows_equal(
        find_contamination(docs_df, items_df.limit(0)),
        [(1, "a b", 2, 0, [], [], False)],
    )
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()


def test_query_matches_sql(spark, data_dir, corpus_sql):
    assert_rows_equal(
        queries.decontamination(spark, data_dir), corpus_sql(sql.DECONTAMINATION)
    )
