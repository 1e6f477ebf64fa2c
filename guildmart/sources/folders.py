"""Merge-on-read table layout: base Parquet directories plus the deltas written by subsequent jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import union_by_name
from guildmart.sources.buckets import read_buckets
from guildmart.tables import Table

Filter = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the no-op :data:`Filter`."""
    return rows


class TableFolders(NamedTuple):
    """A table's storage layout: its ``base`` directories and its delta directories (``later``), oldest first.

    Without a ``key``, deltas are append-only. With one, the latest delta containing a key determines
    that key's rows; ``changes_made`` is the delta sequence number. Files use one of three layouts:

    - sorted by ``clustered_by``, so that range filters on that column skip most Parquet pages;
    - partitioned by the month of ``monthly_by``, where ``months`` maps each month to its directory,
      or to ``None`` if the month is still stored in an externally written base;
    - bucketed by ``bucketed_by`` into ``buckets`` buckets, so that directories join without a shuffle.
      An externally written base is not bucketed.
    """

    schema: str
    base: Sequence[str] = ()
    later: Sequence[str] = ()
    key: Sequence[str] = ()
    changes_made: int = 0
    clustered_by: str | None = None
    monthly_by: str | None = None
    months: Mapping[str, str | None] = {}
    bucketed_by: Sequence[str] = ()
    buckets: int = 0

    @classmethod
    def declared(cls, table: Table, *base: str) -> TableFolders:
        """Create the layout for a table definition, either empty or backed by plain Parquet."""
        date_col = table.monthly_by
        return cls(
            table.schema,
            base,
            clustered_by=date_col,
            monthly_by=date_col,
            bucketed_by=table.bucketed_by,
        )

    @property
    def paths(self) -> list[str]:
        return [*self.base, *filter(None, self.months.values()), *self.later]

    @property
    def is_compact(self) -> bool:
        """Whether all rows are stored in the table's declared layout, with no deltas."""
        base_needs_rewrite = self.monthly_by or (self.bucketed_by and not self.buckets)
        return not self.later and not (self.base and base_needs_rewrite)

    @property
    def month(self) -> Column:
        """A row's month as a yyyyMM integer such as 202501, or 0 if its date is null."""
        return F.expr(
            f"coalesce(year({self.monthly_by}) * 100 + month({self.monthly_by}), 0)"
        )

    def months_in(self, rows: DataFrame) -> list[str]:
        return [str(month) for (month,) in rows.select(self.month).distinct().collect()]

    def of_months(self, selected_months: Collection[str]) -> TableFolders:
        """Return the layout pruned to the partitions for ``selected_months``."""
        months = {
            month: path
            for month, path in self.months.items()
            if month in selected_months
        }
        return self._replace(
            months=months, base=self.base if None in months.values() else ()
        )

    def emptied(self) -> TableFolders:
        return self._replace(base=(), later=(), key=(), months={})

    def with_folder(self, path: str) -> TableFolders:
        if not self.paths:
            return self._replace(base=[path])
        return self._replace(
            later=[*self.later, path], changes_made=self.changes_made + 1
        )

    def read(
        self,
        spark: SparkSession,
        row_filter: Filter = everything,
        key_filter: Filter = everything,
        of_replacing: Filter = everything,
    ) -> DataFrame:
        """Read the current rows, applying ``row_filter`` and ``key_filter`` before joining rows to changed keys.

        ``of_replacing`` further filters the changed keys used in the anti join with the base.
        """
        if not self.key or not self.later:
            return row_filter(self.base_rows(spark, *self.later))
        if self.buckets:
            return self.read_by_bucket(spark, row_filter)
        base_df = row_filter(self.base_rows(spark))
        changes_df = self.changes(spark)
        changed_keys_df = key_filter(changes_df)
        unchanged_df = base_df.alias("older").join(
            of_replacing(changed_keys_df).alias("newer"), self._same_key(), "anti"
        )
        return unchanged_df.union(
            _drop_tombstones(self._newest(row_filter(changes_df), changed_keys_df))
        )

    def read_by_bucket(self, spark: SparkSession, row_filter: Filter) -> DataFrame:
        """Read the current rows of a bucketed table without a shuffle, even if ``row_filter`` joins on the key."""
        key = list(self.bucketed_by)
        scans = [
            read_buckets(spark, path, self._change_schema, key, self.buckets)
            for path in self.paths
        ]
        parts = []
        for scan_df in scans:
            if self.key:
                parts = [
                    older_df.join(scan_df.hint("shuffle_hash"), key, "anti")
                    for older_df in parts
                ]
            parts.append(row_filter(_drop_tombstones(scan_df)))
        return union_by_name(parts).select(*_drop_tombstones(scans[0]).columns)

    def base_rows(self, spark: SparkSession, *extra_paths: str) -> DataFrame:
        """Read the base rows without applying deltas, plus any rows in ``extra_paths``."""
        reader = spark.read.schema(self.schema)
        if not self.months:
            return reader.parquet(*self.base, *extra_paths)
        df = reader.parquet(*filter(None, self.months.values()), *extra_paths)
        base_months = [int(month) for month, path in self.months.items() if not path]
        return (
            df.union(reader.parquet(*self.base).where(self.month.isin(base_months)))
            if base_months
            else df
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Read all delta rows, including tombstones, in a single scan."""
        return spark.read.schema(self._change_schema).parquet(*self.later)

    def keys_within_base(self, changes_df: DataFrame) -> DataFrame:
        """Return the keys in ``changes_df``, excluding those above the base's max key, which cannot match a base row."""
        max_base_key = (
            self.base_rows(changes_df.sparkSession).select(F.max(self.key[0])).scalar()
        )
        return changes_df.select(*self.key).where(
            F.coalesce(F.col(self.key[0]) <= max_base_key, F.lit(True))
        )

    def later_rows(self, spark: SparkSession) -> DataFrame:
        """Return the rows needed to compact all deltas into a single directory."""
        changes_df = self.changes(spark)
        return (
            self._newest(changes_df, changes_df)
            if self.key
            else _drop_tombstones(changes_df)
        )

    def last_written(self, spark: SparkSession) -> DataFrame:
        """Return the rows from the most recent write."""
        return (
            _drop_tombstones(self._replace(later=self.later[-1:]).changes(spark))
            if self.later
            else self.base_rows(spark)
        )

    def as_next_change(self, rows: DataFrame, remove: DataFrame | None) -> DataFrame:
        """Format ``rows`` and tombstones for ``remove`` (key and any ``monthly_by`` date) to match :meth:`changes`."""
        if remove is not None:
            rows = union_by_name(
                [
                    rows,
                    remove.selectExpr(
                        *filter(None, [*self.key, self.monthly_by]), "true AS _removed"
                    ),
                ]
            )
        return rows.selectExpr("*", f"{self.changes_made + 1} AS _change")

    @property
    def _change_schema(self) -> str:
        return f"{self.schema}, _removed boolean, _change int"

    def _newest(self, changes_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the rows of ``changes_df`` not superseded by a later change to the same key in ``other_df``."""
        if len(self.later) == 1:
            return changes_df
        is_superseded = self._same_key() & F.expr("older._change < newer._change")
        return changes_df.alias("older").join(
            other_df.alias("newer"), is_superseded, "anti"
        )

    def _same_key(self) -> Column:
        return F.expr(
            " AND ".join(f"older.{column} <=> newer.{column}" for column in self.key)
        )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where("_removed IS NULL").drop("_removed", "_change")
