"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Deduplicate identical shingle sets, so a group of duplicates costs the same as one document.
2. Apply prefix filtering: sets that meet the threshold share one of their rarest shingles. Each such
   shingle keys a *cell*, which receives only count vectors. An R-tree per cell finds candidate pairs.
3. Assign every set to a bounded-size *block*, which near-duplicates usually share. Instead of
   emitting pairs, a cell emits which sets must probe which blocks.
4. Index each block's sets by finer-grained vectors and verify the remaining candidates on their
   shingles. Emit each set's link count and a spanning forest, again without emitting the pairs.

Oversized cells and blocks are split into tiles, so no task holds more than two partitions of one.
Exact link counts still require one comparison per pair of distinct near-duplicates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from xxhash import xxh3_128_digest

from plotmill.llm.batches import (
    ROW_KEY,
    VARIANT,
    Columns,
    as_lists,
    select_keyed_text,
    map_batches,
    map_groups,
    map_bounded_batches,
    split_batches,
    temp_column_name,
)
from plotmill.llm.count_tree import CountTree, count_vector
from plotmill.llm.words import Words, ngram_hashes
from plotmill.operators.components import connected_components, union_edges
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.storage import checkpoint, phases

# Dimensions of the coarse count vector shuffled to the cells, at one byte per group.
COARSE_GROUPS = 64

# Number of hash buckets for shingle frequencies, regardless of corpus size. The frequencies are
# only used to select cells, so collisions affect run time but never cause a missed link.
COUNTERS = 2**20
_STRIPES = 256

# A set occupies one tile slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 256
_TOTAL_SLOTS_SQL = f"sum(greatest(1, n_shingles / {_SHINGLES_PER_SLOT}))"


def assign_similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_tile: int = 1024,
) -> DataFrame:
    """Return one row per document with its similarity class (connected component of linked documents).

    Each document is represented by its set of ``shingle_words``-word shingles, ASCII-lowercased and
    hashed to 64 bits; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, compared as fractions. ``sets_per_tile`` bounds the work
    per task and does not affect the result.

    Returns the row key, ``n_shingles``, ``component_id`` (the smallest id in the class),
    ``n_links`` (the number of other rows linked to this one) and ``is_first`` (whether it has the
    smallest row key in the class). Text that is null or has no words has no shingles and forms a
    singleton class. Rows that share an id are separate documents. Null ids sort last, so
    ``component_id`` is null only if every id in the class is null.
    """
    least = Fraction(threshold).limit_denominator(10**6)
    if not 0 < least <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    texts = select_keyed_text(docs)
    with phases(docs.sparkSession) as scratch:
        frequencies = docs.sparkSession.sparkContext.broadcast(
            _count_shingle_frequencies(texts, shingle_words)
        )
        summaries = scratch.keep(
            map_bounded_batches(
                texts,
                partial(
                    _summarize_sets,
                    shingle_words=shingle_words,
                    least=least,
                    frequencies=frequencies,
                ),
                """doc_id bigint, variant bigint, n_shingles bigint, digest binary, home bigint,
                vector binary, rarest array<bigint>""",
            )
        )
        frequencies.destroy()
        sets = scratch.keep(
            summaries.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "home")
            .agg(
                expr(
                    "min(struct(doc_id IS NULL AS unnamed, doc_id, variant)) AS first"
                ),
                expr("count(*) AS n_copies"),
                expr("any_value(vector) AS vector"),
                expr("any_value(rarest) AS rarest"),
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        candidates = scratch.keep(_with_shared_cells(sets, sets_per_tile))
        probes = scratch.keep(_plan_block_probes(candidates, least, sets_per_tile))
        candidate_texts = scratch.keep(
            _with_texts(probes, candidates, texts, sets_per_tile)
        )
        verified = scratch.keep(
            _verify_candidates(candidate_texts, shingle_words, least)
        )
        return checkpoint(_label_documents(summaries, sets, verified))


def deduplicate_by_similarity(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first document of each class from ``assign_similarity_classes``, with the columns of ``docs``.

    Among rows with the same id and text, an arbitrary one is kept. These are identified by row key, so
    all other texts are shuffled at most once, and only if the keys to drop are too large to broadcast.
    """
    join_keys = ["doc_id", temp_column_name()]
    keyed_docs = docs.withColumn(join_keys[1], expr(VARIANT))
    duplicate_keys = checkpoint(
        assign_similarity_classes(docs, shingle_words, threshold)
        .groupBy(*ROW_KEY, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
        .withColumnRenamed("variant", join_keys[1])
    )
    unique_docs = lookup(
        keyed_docs,
        broadcast_if_small(duplicate_keys.select(join_keys)),
        join_keys,
        "left_anti",
        nulls_match=True,
    )
    exact_duplicates = lookup(
        keyed_docs,
        broadcast_if_small(duplicate_keys.where("is_first").select(join_keys)),
        join_keys,
        "left_semi",
        nulls_match=True,
    )
    return union_all([unique_docs, exact_duplicates.dropDuplicates(join_keys)]).drop(
        join_keys[1]
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = ngram_hashes(words.hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            shingles = np.sort(hashes[start : end - shingle_words + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(ngram_hashes(words.hashes[start:end], end - start)[:1])
    return sets


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.int64) >> 20) & (COUNTERS - 1)


def _count_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Count shingles per hash bucket across all documents."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(COUNTERS, np.float32)
        for docs in split_batches(batches):
            shingles = np.concatenate(build_shingle_sets(docs["text"], shingle_words))
            counters += np.bincount(_counter_index(shingles), minlength=COUNTERS)
        if counters.any():
            yield range(_STRIPES), [
                stripe.tobytes() for stripe in np.split(counters, _STRIPES)
            ]

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(COUNTERS // _STRIPES))
        for batch in batches:
            for stripe, counts in zip(*batch.to_pydict().values()):
                totals[stripe] += np.frombuffer(counts, np.float32)
        yield list(totals), [
            total.astype(np.float32).tobytes() for total in totals.values()
        ]

    schema = "stripe int, counts binary"
    partial_counts = map_batches(texts.select("text"), count_partition, schema)
    stripes = np.zeros((_STRIPES, COUNTERS // _STRIPES), np.float32)
    for stripe, counts in map_batches(
        partial_counts.repartition("stripe"), merge_counts, schema
    ).collect():
        stripes[stripe] = np.frombuffer(counts, np.float32)
    return stripes.ravel()


def _summarize_sets(
    docs: pa.RecordBatch, shingle_words: int, least: Fraction, frequencies: Broadcast
) -> Columns:
    """Compute each document's set size, digest, blocking key, coarse vector and rarest shingles.

    A matching set lacks at most ``max_missing`` of a set's shingles. Under a global shingle ordering,
    the first shingle two matching sets share is therefore among the first ``max_missing + 1`` of both.
    The blocking key (``home``) is the minimum hash after skipping the ``max_missing`` rarest shingles,
    which is where a near-duplicate's edits usually fall.
    """
    sets = build_shingle_sets(docs["text"], shingle_words)
    blocking_keys = np.zeros(len(sets), np.uint64)
    prefixes = []
    for i, shingles in enumerate(sets):
        max_missing = len(shingles) - math.ceil(len(shingles) * least)
        by_frequency = shingles[
            np.argsort(frequencies.value[_counter_index(shingles)], kind="stable")
        ]
        prefixes.append(by_frequency[: max_missing + 1])
        blocking_keys[i] = by_frequency[max_missing:].min(initial=2**64 - 1)
    return (
        *(docs[key] for key in ROW_KEY),
        [len(shingles) for shingles in sets],
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        blocking_keys.view(np.int64),
        [
            count_vector(shingles, COARSE_GROUPS)
            .clip(max=255)
            .astype(np.uint8)
            .tobytes()
            for shingles in sets
        ],
        as_lists(
            np.concatenate(prefixes).view(np.int64),
            [len(prefix) for prefix in prefixes],
        ),
    )


def _with_shared_cells(sets: DataFrame, sets_per_tile: int) -> DataFrame:
    """Keep the sets that share a cell with another set, and add those cells as ``cells``."""
    postings = sets.selectExpr("set_id", "explode(rarest) AS shingle")
    shared_shingles = (
        postings.groupBy("shingle")
        .count()
        .where("count > 1")
        .selectExpr("shingle", f"int(ceil(count / {sets_per_tile})) AS n_parts")
    )
    cells = (
        lookup(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("set_id")
        .agg(expr("collect_list(struct(shingle, n_parts)) AS cells"))
    )
    return sets.drop("digest", "rarest").join(cells, "set_id")


def _plan_block_probes(
    candidates: DataFrame, least: Fraction, sets_per_tile: int
) -> DataFrame:
    """Return each ``block`` a set must probe, with ``belongs`` marking the set's own block.

    In a candidate pair, the set with the lower block id probes the other's block. The high bits of a
    block id grow with the size of its ``home`` group, so an outlier is shuffled to a large group
    rather than the reverse.
    """
    group_sizes = candidates.groupBy("home").agg(
        expr(f"{_TOTAL_SLOTS_SQL} AS n_places")
    )
    salt_sql = f"pmod(xxhash64(set_id), ceil(n_places / {sets_per_tile}))"
    block_sql = f"shiftleft(floor(log2(n_places)), 56) | shiftrightunsigned(xxhash64(home, {salt_sql}), 8)"
    tiles = (
        lookup(candidates, group_sizes, ["home"], "inner")
        .selectExpr(
            "set_id", "n_shingles", "vector", f"{block_sql} AS block", "inline(cells)"
        )
        .selectExpr(
            "*",
            "pmod(hash(set_id), n_parts) AS own",
            "explode(sequence(0, n_parts - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(shingle, least(own, other), greatest(own, other)) AS tile",
            "own >= other AS indexed",
            "own <= other AS probing",
            "set_id",
            "n_shingles",
            "vector",
            "block",
        )
    )
    probe_schema = "set_id bigint, n_shingles bigint, block bigint, belongs boolean"
    return map_groups(
        tiles, "tile", partial(_search_cells, least=least), probe_schema
    ).distinct()


def _search_cells(rows: pa.RecordBatch, least: Fraction) -> Columns:
    set_ids, sizes, tiles = (
        rows[name].to_numpy() for name in ("set_id", "n_shingles", "tile")
    )
    counts = np.frombuffer(
        b"".join(rows["vector"].to_numpy(zero_copy_only=False)), np.uint8
    )
    counts = counts.reshape(-1, COARSE_GROUPS)
    # Store the overflow from the one-byte counts as an extra coordinate so the bound stays valid.
    points = np.column_stack([counts, sizes - counts.sum(axis=1, dtype=np.int64)])
    blocks, row_to_block = np.unique(rows["block"].to_numpy(), return_inverse=True)
    _, set_to_row, row_to_set = np.unique(
        set_ids, return_index=True, return_inverse=True
    )

    probes = np.empty(0, np.int64)
    for left, right in _find_candidate_pairs(rows, points, tiles, least):
        targets = np.maximum(row_to_block[left], row_to_block[right])
        probes = pd.unique(
            np.r_[
                probes,
                row_to_set[left] << 32 | targets,
                row_to_set[right] << 32 | targets,
            ]
        )
    probe_rows = set_to_row[probes >> 32]
    targets = probes & (2**32 - 1)
    return (
        set_ids[probe_rows],
        sizes[probe_rows],
        blocks[targets],
        row_to_block[probe_rows] == targets,
    )


def _find_candidate_pairs(
    rows: pa.RecordBatch, points: np.ndarray, tiles: np.ndarray, least: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the (probing, indexed) pairs within a tile that the R-tree cannot prune."""
    points = points.astype(np.min_scalar_type(points.max()))
    probing, indexed = (np.flatnonzero(rows[role]) for role in ("probing", "indexed"))
    tree = CountTree(points[indexed], tiles[indexed])
    for queries, matches in tree.search(points[probing], tiles[probing], least):
        left, right = probing[queries], indexed[matches]
        yield left[left != right], right[left != right]


def _with_texts(
    probes: DataFrame, candidates: DataFrame, texts: DataFrame, sets_per_tile: int
) -> DataFrame:
    """Return one row per set in ``probes``, with its text and the blocks it probes (``visits``)."""
    blocks = probes.groupBy("block").agg(
        expr(f"int(ceil({_TOTAL_SLOTS_SQL} / {sets_per_tile})) AS n_parts")
    )
    probes_by_set = (
        lookup(probes, blocks, ["block"], "inner")
        .groupBy("set_id")
        .agg(expr("collect_list(struct(block, belongs, n_parts)) AS visits"))
        .join(
            candidates.selectExpr(
                "set_id", "n_copies", "first.doc_id", "first.variant"
            ),
            "set_id",
        )
    )
    joined = lookup(texts, probes_by_set, ROW_KEY, "inner", nulls_match=True)
    return joined.drop(*ROW_KEY).dropDuplicates(["set_id"])


def _verify_candidates(
    candidate_texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Verify candidates by tile. Each tile indexes all of its block's members; a set probes one tile per block."""
    tiles = (
        candidate_texts.selectExpr("set_id", "n_copies", "text", "inline(visits)")
        .selectExpr("*", "pmod(hash(set_id), n_parts) AS own")
        .selectExpr(
            "*", "explode(if(belongs, sequence(0, n_parts - 1), array(own))) AS part"
        )
        .selectExpr(
            "xxhash64(block, part) AS tile",
            "belongs AS indexed",
            "part = own AS probing",
            "set_id",
            "n_copies",
            "text",
        )
    )
    verify = partial(_verify_tiles, shingle_words=shingle_words, least=least)
    return map_groups(
        tiles, "tile", verify, "set_id bigint, root bigint, n_links bigint"
    )


def _verify_tiles(rows: pa.RecordBatch, shingle_words: int, least: Fraction) -> Columns:
    sets = build_shingle_sets(rows["text"], shingle_words)
    set_ids, n_copies, tiles = (
        rows[name].to_numpy() for name in ("set_id", "n_copies", "tile")
    )
    is_probe_only = ~rows["indexed"].to_numpy(zero_copy_only=False)
    roots = set_ids.copy()
    n_links = np.zeros(len(sets), np.int64)
    for start, end in pairwise([0, *np.flatnonzero(np.diff(tiles)) + 1, len(sets)]):
        tile_sets, ids, forest = (
            sets[start:end],
            set_ids[start:end],
            np.arange(end - start),
        )
        sizes = np.array([len(shingles) for shingles in tile_sets])
        n_groups = 1 << max(6, int(sizes.mean() / 2).bit_length())
        points = np.stack([count_vector(shingles, n_groups) for shingles in tile_sets])
        bitmaps = _build_bitmaps(tile_sets)
        for left, right in _find_candidate_pairs(
            rows[start:end], points, tiles[start:end], least
        ):
            # Pairs of block members are found in both directions, possibly in different tiles, so keep one.
            is_canonical = is_probe_only[start + left] | (ids[left] < ids[right])
            left = left[is_canonical]
            right = right[is_canonical]
            overlaps = _count_overlaps(bitmaps, left, right)
            is_linked = (
                overlaps * least.denominator
                >= (sizes[left] + sizes[right] - overlaps) * least.numerator
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(
                n_links,
                start + np.r_[left, right],
                n_copies[start + np.r_[right, left]],
            )
            forest = union_edges(forest, left, right)
        roots[start:end] = ids[forest]
    return set_ids[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    set_indices = set_indices[is_shared[codes]]
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.int64)
    np.add.at(
        bitmaps.ravel(), set_indices * bitmaps.shape[1] + bits // 64, 1 << bits % 64
    )
    return bitmaps.view(np.uint64)


def _count_overlaps(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlaps = np.empty(len(left), np.int64)
    chunk_size = max(1, 2**18 // bitmaps.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlaps[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return overlaps


def _label_documents(
    summaries: DataFrame, sets: DataFrame, verified: DataFrame
) -> DataFrame:
    components = connected_components(verified.selectExpr("set_id AS a", "root AS b"))
    degrees = verified.groupBy("set_id").agg(expr("sum(n_links) AS n_links"))
    sets = (
        sets.select("set_id", "digest", "first", "n_copies")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(degrees, "set_id", "left")
    )
    representatives = (
        sets.where("component IS NOT NULL")
        .groupBy("component")
        .agg(expr("min(first) AS leader"))
    )
    classes = lookup(
        sets.withColumn("component", expr("coalesce(component, set_id)")),
        representatives,
        ["component"],
    )
    classes = classes.selectExpr(
        "digest",
        "coalesce(leader, first) AS leader",
        "n_copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    return lookup(summaries, classes.where("n_links > 0"), ["digest"]).selectExpr(
        *ROW_KEY,
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "leader IS NULL OR (leader.doc_id <=> doc_id AND leader.variant = variant) AS is_first",
    )
