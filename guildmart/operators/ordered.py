"""Lag, lead, running sums and as-of joins for groups too large for one task.

A regular window function sorts each group in a single task. This module instead range-partitions
rows by (group, sort columns) into evenly sized slices. Windows are evaluated per group and slice,
and one summary value per slice is carried across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from guildmart.functions.columns import Expression, alias_columns, union_by_name
from guildmart.operators.joins import lookup_join, with_size_stats
from guildmart.sources.scratch import materialize


class Scan(Protocol):
    """A window function that can be computed across slices using one summary value per slice."""

    expression: str

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Apply the window function. Called for both rows and slice summaries."""

    def summary(self, value: Column, sort_key: Column) -> Column:
        """Aggregate a slice into the value carried over to other slices."""

    def combine(self, local_result: Column, carry: Column) -> Column:
        """Combine the slice-local result with the value carried from other slices (null if none)."""


@dataclass(frozen=True)
class Previous:
    """The last non-null value in the preceding rows. Wrap nullable columns in a struct for a plain lag."""

    expression: str

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), sort_key))

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(local_result, carry)


@dataclass(frozen=True)
class Next:
    """The value in the next row (lead). The expression must never be null."""

    expression: str

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.min_by(value, sort_key)

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(local_result, carry)


@dataclass(frozen=True)
class SumBefore:
    """The running sum excluding the current row; 0 for the first row."""

    expression: str

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)

    def combine(self, local_result: Column, carry: Column) -> Column:
        return F.coalesce(local_result, F.lit(0)) + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each ``group``; an empty group means the whole table."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    slices: int
    # True for the few groups that may span multiple slices.
    is_cut: Column
    # Whether an earlier scan has already repartitioned the data to one slice per partition.
    is_arranged: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into slices, materialized because Spark resamples the bounds on every run."""
        sliced = materialize(
            df.repartitionByRange(*group_by, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        # A group that spans slices must come first in one of them, so collect one group hash per slice.
        group_key = F.struct(*group_by, F.lit(0))
        first_group_hashes = dict(
            sliced.groupBy("_slice").agg(F.xxhash64(F.min(group_key))).collect()
        )
        return cls(
            sliced,
            group_by,
            order_by,
            max(first_group_hashes, default=0) + 1,
            F.xxhash64(group_key).isin(set(first_group_hashes.values())),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Expression) -> OrderedRows:
        """Filter by ``condition``; subsequent scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan, named by its keyword."""
        partition_columns = [*self.group, "_slice"]
        local_window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        local_results = {
            name: scan.over(F.expr(scan.expression), local_window)
            for name, scan in scans.items()
        }
        if self.slices == 1:
            scanned, carry_values = self.sliced.withColumns(
                local_results
            ), dict.fromkeys(scans, F.lit(None))
        else:
            # Assign one slice per partition; hash partitioning would distribute the slices unevenly.
            partitioned = (
                self.sliced
                if self.is_arranged
                else self.sliced.repartitionById(self.slices, "_slice")
            )
            # Only groups that cross a slice boundary need a carry value, so at most two rows per slice are broadcast.
            summaries = F.broadcast(self._carried(scans))
            scanned = partitioned.withColumns(local_results).join(
                summaries, F.struct(*partition_columns) == F.col("_part"), "left"
            )
            carry_values = {name: F.col(f"_carried.{name}") for name in scans}
        results = {
            name: scan.combine(F.col(name), carry_values[name])
            for name, scan in scans.items()
        }
        return replace(
            self,
            sliced=scanned.withColumns(results).drop("_part", "_carried"),
            is_arranged=True,
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice for groups that span multiple slices."""
        partition_columns = [*self.group, "_slice"]
        sort_key = F.struct(*self.order)
        summaries = {
            name: scan.summary(F.expr(scan.expression), sort_key)
            for name, scan in scans.items()
        }
        cross_slice_window = Window.partitionBy(*self.group).orderBy("_slice")
        return (
            self.sliced.where(self.is_cut)
            .groupBy(*partition_columns)
            .agg(*alias_columns(**summaries))
            .withColumns(
                {
                    name: scan.over(F.col(name), cross_slice_window)
                    for name, scan in scans.items()
                }
            )
            .select(
                *alias_columns(
                    _part=F.struct(*partition_columns), _carried=F.struct(*scans)
                )
            )
        )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    sequence_column: str,
    value_column: str,
) -> DataFrame:
    """Add ``value_column`` to each event from its key's latest version at or before the event time.

    ``sequence_column`` breaks ties between versions with the same timestamp; ``value_column`` must never
    be null. The inputs are unioned into one timeline to avoid joining each event to every version of its key.
    """
    timeline = union_by_name(
        [
            events.selectExpr("*", "true AS _is_event"),
            versions.selectExpr(
                key, time_column, sequence_column, value_column, "false AS _is_event"
            ),
        ]
    )
    ordered = OrderedRows.of(
        timeline, [key], [time_column, "_is_event", sequence_column]
    )
    enriched_events = ordered.scan(_in_effect=Previous(value_column)).rows.where(
        "_is_event"
    )
    return enriched_events.selectExpr(*events.columns, f"_in_effect AS {value_column}")


def compute_value_ranks(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return each distinct value per group with its frequency (``equal``) and the count of lower-valued rows (``below``)."""
    return (
        _build_histogram(df, group_by, value_column).scan(below=SumBefore("equal")).rows
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's row count (``rows``), interpolated ``median`` and ``maximum``. Groups must not contain nulls.

    Uses ranking because Spark's built-in ``median`` holds all distinct values of a group in one task.
    """
    histogram = _build_histogram(df, group_by, value_column)
    group_sizes = with_size_stats(
        histogram.rows.groupBy(*group_by).agg(*alias_columns(size="sum(equal)"))
    )
    ranked = lookup_join(
        histogram.scan(below=SumBefore("equal")).rows,
        group_sizes,
        group_by,
        keys_from=histogram.rows,
    )
    lower, upper = (
        f"max(if(below <= {size_sql} div 2, {value_column}, NULL))"
        for size_sql in ("(size - 1)", "size")
    )
    return ranked.groupBy(*group_by).agg(
        *alias_columns(
            rows="max(size)",
            median=f"({lower} + {upper}) / 2",
            maximum=F.max(value_column),
        )
    )


def _build_histogram(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> OrderedRows:
    return OrderedRows.of(
        df.groupBy(*group_by, value_column).agg(*alias_columns(equal="count(*)")),
        group_by,
        [value_column],
    )
