import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plotmill.llm import queries, sql
from plotmill.llm.reference_block import ReferenceBlock
from plotmill.llm.substring_dedup import remove_duplicate_spans
from plotmill.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def compute_expected_dedup(rows, window):
    """Return each row's ID, original word count and the words retained after deduplication."""
    first_seen, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        result.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ],
            )
        )
    return sorted(result)


def run_substring_dedup(docs_df, **options):
    rows = remove_duplicate_spans(docs_df, **options).collect()
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in rows
    )
    return sorted((row.doc_id, row.n_words, split_words(row.text)) for row in rows)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", min_size=1, max_size=20)), min_size=1
    ),
    st.integers(2, 6),
)
def test_reference_block_flags_exactly_the_windows_seen_in_earlier_documents(
    passages, window
):
    words = Words.of(pa.array([" ".join(text) for _, text in passages]))
    block = ReferenceBlock(words, np.array([doc_id for doc_id, _ in passages]))
    expected = [
        start + window <= len(text)
        and any(
            other_id < doc_id and text[start : start + window] in other_text
            for other_id, other_text in passages
        )
        for doc_id, text in passages
        for start in range(len(text))
    ]
    assert block.repeated_windows(window).tolist() == expected


def test_detects_duplicate_window_across_factor_boundary():
    block = ReferenceBlock(
        Words.of(pa.array(["a b c", "b c d e", "a b c d e"])), np.arange(3)
    )
    assert block.factor_starts()[-6:-1].tolist() == [True, False, False, True, False]
    assert block.repeated_windows(4)[-5:].tolist() == [False, True, False, False, False]


@pytest.mark.parametrize("crowd", [1000, 6])
def test_deduplicates_exact_copies_near_duplicates_and_shared_passages(
    spark, many_tasks, crowd
):
    rng = random.Random(1)
    base_words = generate_words(rng, 200)
    long_passage = generate_words(rng, 70)
    short_passage = generate_words(rng, 30)
    texts = (
        [base_words] * 15
        + [apply_random_edits(rng, base_words, 2) for _ in range(25)]
        + [["la"] * n for n in (49, 50, 400, 120)]
    )
    texts += [
        generate_words(rng, rng.randrange(60)) + passage + generate_words(rng, 40)
        for passage in (long_passage, short_passage)
        for _ in range(20)
    ]
    texts += [
        long_passage[:49],
        long_passage[:50],
        ["la", "di"] * 80,
        ["di", "la"] * 30,
    ]
    rng.shuffle(texts)
    rows = [
        (index - 9, rng.choice([" ", "\n", "\t "]).join(words))
        for index, words in enumerate(texts)
    ]
    assert run_substring_dedup(
        create_documents_df(spark, rows), crowd=crowd
    ) == compute_expected_dedup(rows, 50)


def test_deduplicates_text_spanning_multiple_chunks(spark):
    words = generate_words(random.Random(2), 700_000)
    rows = [
        (1, " ".join(words[-60:])),
        (2, " ".join(words)),
        (3, " ".join(words[1000:3000])),
    ]
    counts_df = remove_duplicate_spans(create_documents_df(spark, rows)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_rows_equal(counts_df, [(1, 60, 0), (2, 700_000, 60), (3, 2000, 2000)])


def test_preserves_whitespace_and_extra_columns_for_edge_case_rows(spark):
    unchanged_rows = [
        (20, "a b c a b c"),
        (20, "a b c a b c"),
        (20, "a b c"),
        (None, "a b c"),
        (None, "x y z"),
        (22, "x y z"),
    ]
    unchanged_rows += enumerate(EDGE_CASE_TEXTS)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*unchanged_rows, (21, " é\n\na  b\tc\n d ")]),
        "variant",
        "spans",
        "N_WORDS",
    )
    result_df = remove_duplicate_spans(docs_df, window=3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "variant",
        "spans",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    actual_df = result_df.selectExpr(
        "doc_id", "text", "variant", "string(removed_spans)"
    )
    assert_rows_equal(
        actual_df,
        [
            (21, " é\n\nd ", "mine", "[{1, 4}]"),
            *((*row, "mine", "[]") for row in unchanged_rows),
        ],
    )
    assert remove_duplicate_spans(docs_df.limit(0)).isEmpty()


def test_query_matches_sql(spark, data_dir, corpus_sql):
    assert_rows_equal(
        queries.substring_dedup(spark, data_dir), corpus_sql(sql.SUBSTRING_DEDUP)
    )
