"""Fuzzy matching of mistyped keys within an edit distance of two, using symmetric deletion.

Two keys that are ``n`` edits apart become equal after deleting at most ``n`` characters from each.
A key's *signatures* are the hashes of these deletion variants. They act as blocking keys: only keys
that share one are compared, which stays selective even when many keys follow the same pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plotmill.functions.text import ascii_upper
from plotmill.operators.joins import lookup, repartition_for_expansion, union_all
from plotmill.storage import checkpoint

MAX_EDITS = 2

# Signatures of long keys use a prefix and suffix of this length, which an edit shifts by at most one.
_END_LENGTH = 32


def find_nearest_matches(typos: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each typo's closest fuzzy matches, raising the edit limit only for unmatched typos."""
    match_dfs = []
    for max_edits in range(1, MAX_EDITS + 1):
        match_dfs.append(checkpoint(find_fuzzy_matches(typos, candidates, max_edits)))
        typos = typos.join(match_dfs[-1], ["packet_id", "typo"], "left_anti")
    matches = union_all(match_dfs)
    min_distances = (
        matches.groupBy("packet_id", "typo")
        .min("distance")
        .toDF("packet_id", "typo", "distance")
    )
    return lookup(matches, min_distances, min_distances.columns, "left_semi")


def find_fuzzy_matches(
    typos: DataFrame, candidates: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return all ``typo`` and ``candidate`` pairs in the same packet that are at most ``max_edits`` apart.

    The Levenshtein ``distance`` ignores leading and trailing spaces and ASCII case.
    """
    distance_expr = (
        f"levenshtein(folded_typo, folded_candidate, {max_edits}) AS distance"
    )
    pairs = join_on_signatures(typos, candidates, max_edits)
    return (
        pairs.selectExpr("packet_id", "typo", "candidate", distance_expr)
        .where("distance >= 0")
        .distinct()
    )


def join_on_signatures(
    typos: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return one row per signature shared by a typo and a candidate in the same packet."""
    packet_candidates = lookup(
        candidates, typos.select("packet_id").distinct(), ["packet_id"], "left_semi"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    return _explode_signatures(typos, "typo", max_edits).join(
        _explode_signatures(packet_candidates, "candidate", max_edits).hint("merge"),
        ["signature", "packet_id"],
    )


def _explode_signatures(keys: DataFrame, column: str, max_edits: int) -> DataFrame:
    truncated_expr = (
        f"concat(left(folded, {_END_LENGTH}), right(folded, {_END_LENGTH}))"
    )
    variants_expr = (
        f"array(IF(length(folded) > {2 * _END_LENGTH}, {truncated_expr}, folded))"
    )
    for _ in range(max_edits):
        # Deleting past the last character is a no-op, which keeps the unmodified string as a variant.
        deletions_expr = "transform(sequence(1, length(rest) + 1), place -> overlay(rest, '', place, 1))"
        variants_expr = f"array_distinct(flatten(transform({variants_expr}, rest -> {deletions_expr})))"
    normalized_df = repartition_for_expansion(keys, column).selectExpr(
        "packet_id", column, f"{ascii_upper(f'trim({column})')} AS folded"
    )
    return normalized_df.selectExpr(
        "packet_id",
        column,
        f"folded AS folded_{column}",
        f"explode(transform({variants_expr}, rest -> xxhash64(rest))) AS signature",
    )
