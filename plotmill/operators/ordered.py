"""Skew-tolerant window aggregations over groups of any size.

A window partitioned by group sends the whole group to one task, and a single calibration plot or
large project can account for a third of a table. So rows are first range-partitioned by sort order
into evenly sized *slices*. Windows run per slice, and the few groups that span a slice boundary
exchange one row of partial aggregates per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from plotmill.operators.joins import lookup
from plotmill.storage import checkpoint


@dataclass(frozen=True)
class WindowAggregate:
    """The ``sum``, ``min`` or ``max`` of a SQL expression over a window frame within a group."""

    function: str
    value: str
    direction: str | None

    def over(
        self, expr: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)}"
        if self.direction:
            window += (
                f" ORDER BY {', '.join(f'{name} {self.direction}' for name in order)}"
            )
            window += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({expr}) OVER ({window})"

    def combine(self, local_agg: str, cross_slice_agg: str) -> str:
        """Return SQL that combines the slice-local aggregate with the cross-slice aggregate."""
        if self.direction is None:
            return f"coalesce({cross_slice_agg}, {local_agg})"
        if self.function == "sum":
            return f"coalesce({local_agg}, 0) + coalesce({cross_slice_agg}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({local_agg}, {cross_slice_agg})"


def agg_preceding(function: str, expr: str) -> WindowAggregate:
    """Aggregate over the group's preceding rows. If there are none, sum is 0 and min and max are null."""
    return WindowAggregate(function, expr, "ASC")


def agg_following(function: str, expr: str) -> WindowAggregate:
    """Aggregate over the group's following rows."""
    return WindowAggregate(function, expr, "DESC")


def agg_group(function: str, expr: str) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(function, expr, None)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices. The ``order`` columns must uniquely identify rows in a group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
        partitioned_df = df.repartitionByRange(*group_cols, *order)
        return cls(
            checkpoint(
                partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
            ),
            group_cols,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: str) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **aggs: WindowAggregate) -> OrderedGroups:
        """Add a column per keyword, defined by ``agg_preceding``, ``agg_following`` or ``agg_group``."""
        partition_cols = [*self.group, "_slice"]
        partial_aggs = self.sliced.groupBy(*partition_cols).agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS _{name}")
                for name, agg in aggs.items()
            )
        )
        cross_slice_aggs = partial_aggs.selectExpr(
            *partition_cols,
            f"count(*) OVER (PARTITION BY {', '.join(self.group)}) AS _n_slices",
            *(
                f"{agg.over(f'_{name}', self.group, ['_slice'])} AS _carried_{name}"
                for name, agg in aggs.items()
            ),
        )
        # Only a slice's first and last groups can span a boundary, so at most two rows per slice are broadcast.
        boundary_aggs = broadcast(
            cross_slice_aggs.where("_n_slices > 1").drop("_n_slices")
        )
        final_exprs = (
            f"{agg.combine(f'_own_{name}', f'_carried_{name}')} AS {name}"
            for name, agg in aggs.items()
        )
        local_aggs = self.sliced.selectExpr(
            "*",
            *(
                f"{agg.over(agg.value, partition_cols, self.order)} AS _own_{name}"
                for name, agg in aggs.items()
            ),
        )
        joined_df = lookup(local_aggs, boundary_aggs, partition_cols, nulls_match=True)
        return replace(
            self, sliced=joined_df.selectExpr(*self.sliced.columns, *final_exprs)
        )


# Aggregate expression for a group's exact median, applied to the output of ``with_middle_values``.
MEDIAN = "(min(middle_value) + max(middle_value)) / 2"


def with_middle_values(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Add ``middle_value`` to each group's distinct values, set only for the one or two at the weighted median."""
    cumulative = OrderedGroups.of(counts, group_cols, [value_col]).with_running(
        _below=agg_preceding("sum", weight), _total=agg_group("sum", weight)
    )
    is_middle = f"2 * _below <= _total AND 2 * (_below + {weight}) >= _total"
    return cumulative.rows.selectExpr(
        *counts.columns, f"IF({is_middle}, {value_col}, NULL) AS middle_value"
    )


def merge_intervals(
    df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Transitively merge overlapping or touching intervals within each group."""
    longest_intervals = df.groupBy(*group_cols, start_col).agg(
        F.expr(f"max({end_col}) AS {end_col}")
    )
    island_start_expr = f"IF({start_col} <= _reach, NULL, {start_col})"
    return (
        OrderedGroups.of(longest_intervals, group_cols, [start_col])
        .with_running(_reach=agg_preceding("max", end_col))
        .with_running(_opened=agg_preceding("max", island_start_expr))
        .rows.groupBy(
            *group_cols,
            F.expr(f"coalesce({island_start_expr}, _opened) AS {start_col}"),
        )
        .agg(F.expr(f"max({end_col}) AS {end_col}"))
    )
