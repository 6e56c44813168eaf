import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from plotmill.llm import queries, sql
from plotmill.llm.count_tree import CountTree
from plotmill.llm.jaccard_join import (
    deduplicate_by_similarity,
    assign_similarity_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, find_connected_components

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def compute_expected_components(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(1, len(words) - shingle_size + 1))
            }
            - {()}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), min(components[doc_id]), degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_count_tree_returns_exactly_the_pairs_meeting_threshold():
    rng = np.random.default_rng(4)
    points = rng.integers(1, 6, (300, 4), np.uint8)
    cells = rng.integers(0, 3, 300)
    pair_batches = CountTree(points, cells).search(
        points[:90], cells[:90], Fraction(4, 5)
    )
    expected = [
        (a, b)
        for a, b in product(range(90), range(300))
        if cells[a] == cells[b]
        and 5 * np.minimum(points[a], points[b]).sum()
        >= 4 * np.maximum(points[a], points[b]).sum()
    ]
    assert (
        sorted(
            pair
            for query_indices, point_indices in pair_batches
            for pair in zip(query_indices, point_indices)
        )
        == expected
    )


@pytest.mark.parametrize("size, percent, tile_sets", [(3, 90, 1024), (5, 80, 7)])
def test_components_and_link_counts_match_brute_force(
    spark, many_tasks, size, percent, tile_sets
):
    rng = random.Random(5)
    base_words = generate_words(rng, 120)
    footer_words = generate_words(rng, 45)
    chain_words = generate_words(rng, 400)
    long_doc_words = generate_words(rng, 20_000)
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(4)) for _ in range(90)
    ] + [apply_random_edits(rng, long_doc_words, n) for n in (0, 300, 1500)]
    texts += [generate_words(rng, rng.randrange(9)) + footer_words for _ in range(40)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 5)] + [
        generate_words(rng, n % 7) for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Été",
        "été",
        *(" ".join(words) for words in texts),
    ]
    rng.shuffle(texts)
    components_df = assign_similarity_classes(
        create_documents_df(spark, enumerate(texts)), size, percent / 100, tile_sets
    )
    assert_rows_equal(
        components_df.select(*RESULT_COLUMNS),
        compute_expected_components(texts, size, percent),
    )


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (3, "a b c d"),
        (3, "x"),
        (1, "a b c"),
        (None, "d c b a"),
    ]
    rows += [(None, "y"), (None, "Y"), (8, None), (9, None)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "variant", "digest", "is_first"
    )
    expected = [
        (5, 5, 3, 3),
        (5, 5, 3, 3),
        (3, 4, 3, 3),
        (3, 1, 3, 0),
        (1, 3, 1, 0),
        (None, 4, 3, 3),
    ]
    expected += [(None, 1, None, 1), (None, 1, None, 1), (8, 0, 8, 0), (9, 0, 9, 0)]
    assert_rows_equal(
        assign_similarity_classes(docs_df, 1).select(*RESULT_COLUMNS), expected
    )
    deduplicated_df = deduplicate_by_similarity(docs_df.union(docs_df), 1)
    assert deduplicated_df.columns == docs_df.columns
    expected_deduplicated = [
        (3, "a b c d"),
        (3, "x"),
        (1, "a b c"),
        (None, "y"),
        (8, None),
        (9, None),
    ]
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "lower(text)"), expected_deduplicated
    )


def test_keeps_one_row_per_component_without_broadcast_joins(spark, many_tasks):
    rows = [
        *[(2, "a b c d e")] * 300,
        (4, "a b c d"),
        (7, "x"),
        (None, "y"),
        (None, "y"),
        (8, None),
        (8, None),
    ]
    assert_rows_equal(
        deduplicate_by_similarity(create_documents_df(spark, rows), 1),
        [(2, "a b c d e"), (7, "x"), (None, "y"), (8, None)],
    )


def test_handles_empty_input(spark):
    assert deduplicate_by_similarity(create_documents_df(spark, [])).isEmpty()


def test_query_matches_sql(spark, data_dir, corpus_sql):
    assert_rows_equal(
        queries.jaccard_join(spark, data_dir), corpus_sql(sql.JACCARD_CLASSES)
    )
