"""Tests that operators return exact results and distribute work across tasks under data skew."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from plotmill.operators import joins, visits
from plotmill.operators.ordered import (
    MEDIAN,
    OrderedGroups,
    agg_following,
    agg_preceding,
    merge_intervals,
    agg_group,
    with_middle_values,
)
from plotmill.operators.row_ids import assign_ids
from tests.support import assert_rows_equal, create_df

SKEWED_KEYS = ["hot"] * 8 + [None] * 4 + list("abcdefgh")


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_running_aggregates_span_slices(spark, many_tasks):
    rng = random.Random(4)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None, *range(50)]))
        for position in range(600)
    ]
    ordered = OrderedGroups.of(
        create_df(spark, "g string, place int, v int", rows), ["g"], ["place"]
    )
    assert ordered.sliced.where("g = 'hot'").select("_slice").distinct().count() >= 3

    expected = []
    for group, position, value in rows:
        group_rows = [
            (other_position, v)
            for g, other_position, v in rows
            if g == group and v is not None
        ]
        preceding = [v for other_position, v in group_rows if other_position < position]
        following = [v for other_position, v in group_rows if other_position > position]
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding),
                min(following, default=None),
                sum(v for _, v in group_rows),
            )
        )
    result = ordered.with_running(
        a=agg_preceding("sum", "v"),
        b=agg_following("min", "v"),
        c=agg_group("sum", "v"),
    )
    assert_rows_equal(result.rows, expected)


def test_medians_are_exact(spark, many_tasks):
    rng = random.Random(5)
    rows = [(rng.choice(SKEWED_KEYS), rng.randrange(200)) for _ in range(900)] + [
        ("one", 3),
        ("two", 1),
        ("two", 2),
    ]
    counts_df = (
        create_df(spark, "g string, v int", rows)
        .groupBy("g", "v")
        .agg(expr("count(*) AS n"))
    )
    medians_df = (
        with_middle_values(counts_df, ["g"], "v", "n").groupBy("g").agg(expr(MEDIAN))
    )
    assert_rows_equal(
        medians_df,
        [
            (group, float(median(v for g, v in rows if g == group)))
            for group in dict(rows)
        ],
    )


def test_intervals_merge_across_slices(spark, many_tasks):
    rng = random.Random(6)
    starts = [(rng.choice(SKEWED_KEYS), rng.randrange(3000)) for _ in range(800)]
    rows = [(group, start, start + rng.randint(1, 12)) for group, start in starts] + [
        ("hot", 500, 2500)
    ]
    expected = []
    for group in set(SKEWED_KEYS):
        covered = {
            cm for g, start, end in rows if g == group for cm in range(start, end)
        }
        first_positions, last_positions = (
            sorted(cm for cm in covered if cm + step not in covered) for step in (-1, 1)
        )
        expected += [
            (group, first, last + 1)
            for first, last in zip(first_positions, last_positions)
        ]
    assert_rows_equal(
        merge_intervals(
            create_df(spark, "g string, s int, e int", rows), ["g"], "s", "e"
        ),
        expected,
    )


def test_ids_are_consecutive_when_duplicates_span_partitions(spark, many_tasks):
    numbered_df = assign_ids(
        spark.range(3000).selectExpr("IF(id % 2 = 0, 50, id % 100) AS packet"),
        ["packet"],
        after=10,
    )
    ids, packets = zip(*sorted(numbered_df.collect()))
    assert ids == tuple(range(11, 3011)) and list(packets) == sorted(packets)
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 750
    )


def test_visit_deduplication_uses_highest_packet_id(spark, many_tasks):
    min_bigint = -(2**63)
    rows = [
        (1, "fixed", 1),
        (1, "fixed", 2),
        (2, "fixed", None),
        (2, "fixed", None),
        (min_bigint, "fixed", 3),
    ]
    rows += [(1, "torn", 1), (2, "torn", 1), (2, "torn", None), (3, None, 1)]
    typed_df = create_df(spark, "packet_id bigint, primarykey string, v int", rows)
    assert_rows_equal(visits.get_unambiguous_rows(typed_df), [("fixed", 2, None)])
    assert_rows_equal(
        visits.get_consistent_packet_rows(typed_df),
        [("fixed", 2, None), ("fixed", min_bigint, 3), ("torn", 1, 1)],
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_lookup_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_final_plan(
        joins.lookup(df, df.groupBy("key").count(), ["key"], how)
    )


def test_broadcast_if_small_respects_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    df = spark.range(500).selectExpr("string(id % 100) AS key")
    assert "BroadcastHashJoin" in get_final_plan(
        joins.lookup(df, joins.broadcast_if_small(df.distinct()), ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    assert "Broadcast" not in get_final_plan(
        joins.lookup(df, joins.broadcast_if_small(df.distinct()), ["key"])
    )
