"""Skew-aware aggregation within packets, with bounded task sizes.

Field data compresses to a few bytes per row and has few duplicates, so map-side aggregation would
make a single task hold the millions of rows in an input split. Instead, packets are repartitioned
into a number of tasks based on their estimated size, and only then aggregated. Adjacent rows stay
in the same partition, which also keeps the shuffle small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plotmill.operators.joins import num_partitions_args

# Identifies the splits of a packet that is too large for one task.
SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class Workload:
    """Estimated data size, measured in tasks.

    Attributes:
        ordinary: Combined size of the packets that don't need splitting.
        crowded: Size of each oversized packet (larger than one task), by packet id.
    """

    ordinary: float
    crowded: Mapping[int, float]

    @classmethod
    def of(cls, df: DataFrame, size_expr: str, size_per_task: int) -> Workload:
        """Estimate the workload from a SQL expression for row size.

        The collected result is small, as there are fewer oversized packets than tasks.
        """
        packet_sizes_df = df.groupBy("packet_id").agg(
            F.expr(f"sum({size_expr}) / {size_per_task} AS tasks")
        )
        regular_size, oversized_packets = (
            packet_sizes_df.selectExpr(
                "*", "tasks > 1 AND packet_id IS NOT NULL AS is_crowded"
            )
            .selectExpr(
                "sum(IF(is_crowded, 0, tasks))",
                "collect_list(IF(is_crowded, struct(packet_id, tasks), NULL))",
            )
            .first()
        )
        return cls(regular_size or 0, dict(oversized_packets))

    def deal(self, df: DataFrame, piece: str) -> DataFrame:
        """Repartition by packet, splitting oversized packets by the SQL expression ``piece``."""
        partition_args = num_partitions_args(
            df, self.ordinary + sum(self.crowded.values())
        )
        return df.repartition(
            *partition_args,
            "packet_id",
            F.expr(f"IF({self._is_crowded}, {piece}, NULL)"),
        )

    def group(
        self,
        df: DataFrame,
        key: Sequence[str],
        totals: Mapping[str, tuple[str, str]],
        piece: str,
        together: Sequence[str] = ("packet_id",),
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Repartition and aggregate to one row per ``key``.

        Args:
            df: The input rows.
            key: The columns to group by, which must include the packet id.
            totals: Maps each output column to an aggregate function (``sum``, ``min`` or ``max``)
                and the SQL expression to aggregate.
            piece: SQL expression that splits an oversized packet. The splits are aggregated
                separately and then merged.
            together: The subset of ``key`` used to partition all other packets.
            expand: Transformation applied after repartitioning and before aggregating. It must
                preserve ``SPLIT_COLUMN``.
        """

        def aggregate_splits(partitioned_df: DataFrame) -> DataFrame:
            agg_exprs = (
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, (agg_func, expr) in totals.items()
            )
            return (
                expand(partitioned_df)
                .groupBy(*key, SPLIT_COLUMN)
                .agg(*agg_exprs)
                .drop(SPLIT_COLUMN)
            )

        regular_df = df.where(f"NOT {self._is_crowded}").repartition(
            *num_partitions_args(df, self.ordinary), *together
        )
        aggregated_df = aggregate_splits(regular_df.withColumn(SPLIT_COLUMN, lit(0)))
        if not self.crowded:
            return aggregated_df
        n_tasks = max(
            math.ceil(sum(self.crowded.values())),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        split_df = (
            df.where(self._is_crowded)
            .withColumn(SPLIT_COLUMN, F.expr(piece))
            .repartition(n_tasks, "packet_id", SPLIT_COLUMN)
        )
        merge_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in totals.items()
        )
        return aggregated_df.union(
            aggregate_splits(split_df)
            .repartition(n_tasks, *key)
            .groupBy(*key)
            .agg(*merge_exprs)
        )

    @property
    def _is_crowded(self) -> str:
        ids = ", ".join(f"{packet_id}L" for packet_id in self.crowded)
        return f"(packet_id IS NOT NULL AND packet_id IN ({ids}))" if ids else "false"
