"""Set similarity search using MinHash and locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plotmill.operators.joins import lookup, union_all
from plotmill.storage import checkpoint

# 320 hashes estimate similarity with a standard error under 0.028. With five hashes per band, a pair
# with similarity 0.7 shares a bucket with probability above 0.9999, versus below 0.001 at similarity 0.1.
_HASH_GROUPS = 8
_HASHES_PER_GROUP = 40
_BAND_WIDTH = 5
_N_HASHES = _HASH_GROUPS * _HASHES_PER_GROUP


def compute_signatures(
    df: DataFrame, key: str, member_cols: Sequence[str]
) -> DataFrame:
    """Compute a MinHash ``signature`` per ``id``. Minima ignore duplicates and are aggregated map-side."""
    # Spark's hash skips nulls, so add null flags to distinguish the same value in adjacent columns.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in member_cols)
    hashed_df = df.selectExpr(f"{key} AS id", f"xxhash64({hash_args}) AS member")
    # Compute hashes in groups because Spark skips codegen for aggregates with hundreds of columns.
    seed_exprs = ", ".join(
        f"xxhash64({group}, member)" for group in range(_HASH_GROUPS)
    )
    min_exprs = ", ".join(f"min(xxhash64({i}, seed))" for i in range(_HASHES_PER_GROUP))
    return (
        hashed_df.selectExpr(
            "id", f"posexplode(array({seed_exprs})) AS (hash_group, seed)"
        )
        .groupBy("id", "hash_group")
        .agg(expr(f"array({min_exprs}) AS minima"))
        .groupBy("id")
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(hash_group, minima))).minima) AS signature"
            )
        )
    )


def find_similar_pairs(
    df: DataFrame, key: str, member_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return key pairs ``a < b`` whose sets have an estimated Jaccard ``similarity`` of at least ``threshold``.

    Sets with identical signatures are deduplicated to one representative for the search and
    comparison, then expanded back to their keys in the result.
    """
    signatures = checkpoint(compute_signatures(df, key, member_cols))
    representatives = checkpoint(
        signatures.groupBy("signature").agg(expr("min(id) AS representative"))
    )
    id_mapping = lookup(signatures, representatives, ["signature"]).select(
        "representative", "id"
    )

    last_band = _N_HASHES // _BAND_WIDTH - 1
    buckets_expr = f"""transform(sequence(0, {last_band}), band ->
        xxhash64(band, slice(signature, band * {_BAND_WIDTH} + 1, {_BAND_WIDTH})))"""
    bands = representatives.selectExpr(
        "representative", f"posexplode({buckets_expr}) AS (band, bucket)"
    )
    shared_buckets = bands.groupBy("bucket").count().where("count > 1")
    # Track each set's earlier shared buckets so a pair is emitted only from its first common bucket.
    bands = (
        lookup(bands, shared_buckets, ["bucket"], "left_semi")
        .groupBy("representative")
        .agg(expr("array_sort(collect_list(struct(band, bucket))).bucket AS buckets"))
        .selectExpr("*", "posexplode(buckets) AS (n_earlier, bucket)")
        .selectExpr(
            "representative", "bucket", "slice(buckets, 1, n_earlier) AS earlier"
        )
    )
    candidates = (
        bands.toDF("first", "bucket", "before_first")
        .join(bands.toDF("second", "bucket", "before_second"), "bucket")
        .where("first < second AND NOT arrays_overlap(before_first, before_second)")
        .select("first", "second")
    )
    match_count_expr = (
        "size(array_remove(zip_with(one, other, (p, q) -> p = q), false))"
    )
    similar_pairs = (
        candidates.join(representatives.toDF("one", "first"), "first")
        .join(representatives.toDF("other", "second"), "second")
        .selectExpr(
            "first", "second", f"{match_count_expr} / {_N_HASHES} AS similarity"
        )
        .where(f"similarity >= {threshold}")
    )
    self_pairs = representatives.selectExpr(
        "representative AS first", "representative AS second", "1D AS similarity"
    )
    return (
        union_all([similar_pairs, self_pairs])
        .join(id_mapping.toDF("first", "a"), "first")
        .join(id_mapping.toDF("second", "b"), "second")
        .where("first != second OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
    )
