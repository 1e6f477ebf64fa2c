"""Customer mart storage: surrogate key assignment, constraint checks and rejected rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null, alias_columns, union_by_name
from guildmart.mart.report import GRAIN, REPORT_COLUMNS, REQUIRED_COLUMNS
from guildmart.operators.joins import with_size_stats
from guildmart.operators.numbering import fill_missing_ids
from guildmart.session import run_concurrently
from guildmart.sources.store import Draft, Snapshot, create_empty_table
from guildmart.tables import CUSTOMER_MART, MART_REJECTS

MART = CUSTOMER_MART.name
REJECTS = MART_REJECTS.name
# Customers recomputed by the latest write, with their change type: new, updated or removed.
REFRESHED_CUSTOMERS_TABLE = "refreshed_customers"


class MartConstraintError(RuntimeError):
    """Raised when staged rows violate a mart constraint. The published mart is left unchanged."""


class RefreshCounts(NamedTuple):
    """Customer counts by change type for one refresh."""

    new: int
    updated: int
    removed: int
    untouched: int


def read_mart_rows(snapshot: Snapshot) -> DataFrame:
    """Read the mart without its ``id`` column."""
    return snapshot.read(MART).select(*REPORT_COLUMNS)


def read_stored_report(snapshot: Snapshot) -> DataFrame:
    """Read the union of mart rows and rejected rows. Rejected rows have a null ``id``."""
    return union_by_name([snapshot.read(MART), snapshot.read(REJECTS)])


def refreshed_customers(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the customers recomputed by the single refresh between two snapshots; empty if it wrote nothing."""
    return after.read(REFRESHED_CUSTOMERS_TABLE).where(
        F.lit(after.version > before.version)
    )


def count_customers(snapshot: Snapshot) -> int:
    """Return the number of customers with at least one mart row or rejected row."""
    return snapshot.properties.get("report_customers", 0)


def write_report(
    txn: Draft, report: DataFrame, former: DataFrame | None = None
) -> RefreshCounts:
    """Overwrite the mart with ``report``, reusing each row's smallest id in the ``former`` mart, if given."""
    for table in (CUSTOMER_MART, MART_REJECTS):
        txn.create(table)
    if former is None:
        existing_ids = (
            create_empty_table(report.sparkSession, CUSTOMER_MART)
            .select("id", *GRAIN)
            .limit(0)
        )
        last_id = 0
    else:
        existing_ids = former.groupBy(*GRAIN).agg(*alias_columns(id="min(id)"))
        last_id = former.selectExpr("max(id)").first()[0] or 0
    return _store_report(txn, report, existing_ids, last_id, customers=None)


def update_report(txn: Draft, report: DataFrame, customers: DataFrame) -> RefreshCounts:
    """Replace all rows for ``customers`` with ``report``, preserving ids. Other customers are not rewritten."""
    if MART not in txn:
        return write_report(txn, report)
    existing_rows = union_by_name(
        txn.read_for(name, customers, ["customer_id"]) for name in (MART, REJECTS)
    )
    existing_ids = with_size_stats(
        existing_rows.select("id", *GRAIN).join(customers, "customer_id", "semi")
    )
    return _store_report(
        txn, report, existing_ids, txn.properties["last_report_id"], customers
    )


def _store_report(
    txn: Draft,
    report: DataFrame,
    existing_ids: DataFrame,
    last_id: int,
    customers: DataFrame | None,
) -> RefreshCounts:
    """Write the report in one pass, rejecting rows with a null required column, then validate the output."""
    is_complete = all_not_null(REQUIRED_COLUMNS)
    output_df = fill_missing_ids(
        _with_existing_ids(report, existing_ids), GRAIN, "id", last_id
    ).select(
        F.when(is_complete, F.col("id")).alias("id"),
        *REPORT_COLUMNS,
        F.when(is_complete, MART).otherwise(REJECTS).alias("part"),
    )
    written_df = txn.upsert_parts(
        [MART, REJECTS], output_df, ["customer_id"], remove=customers
    )
    (new, updated, removed), max_id = run_concurrently(
        report.sparkSession,
        lambda: _record_refreshed_customers(txn, written_df, existing_ids),
        lambda: _check_grain(written_df),
    )
    untouched = 0 if customers is None else count_customers(txn) - updated - removed
    txn.properties.update(
        report_customers=new + updated + untouched, last_report_id=max(last_id, max_id)
    )
    return RefreshCounts(new, updated, removed, untouched)


def _with_existing_ids(report: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Add each customer-month's existing ``id``, if any, keeping the wide rows partitioned by customer.

    The period uses a range predicate because Spark would add an equality to the join key and shuffle on it.
    """
    id_lookup = existing_ids.selectExpr(
        "id", "customer_id AS former_customer", "report_period AS former_period"
    )
    join_condition = "customer_id = former_customer AND report_period >= former_period AND report_period <= former_period"
    return report.join(id_lookup, F.expr(join_condition), "left").drop(
        "former_customer", "former_period"
    )


def _check_grain(df: DataFrame) -> int:
    """Check that the grain is unique before publishing, as Parquet has no primary keys. Return the maximum id."""
    key_counts = df.groupBy(*GRAIN).agg(*alias_columns(rows="count(*)", id="max(id)"))
    duplicate_count, max_id = key_counts.selectExpr(
        "count_if(rows > 1)", "coalesce(max(id), 0)"
    ).first()
    if duplicate_count:
        raise MartConstraintError(
            f"{duplicate_count} customer months occur more than once; does a dimension repeat an id?"
        )
    return max_id


def _record_refreshed_customers(
    txn: Draft, written_df: DataFrame, previous_df: DataFrame
) -> tuple[int, int, int]:
    combined = written_df.selectExpr("customer_id", "true AS is_fresh").union(
        previous_df.selectExpr("customer_id", "false")
    )
    change_type = "CASE WHEN bool_and(is_fresh) THEN 'new' WHEN bool_or(is_fresh) THEN 'updated' ELSE 'removed' END"
    refreshed = txn.replace(
        REFRESHED_CUSTOMERS_TABLE,
        combined.groupBy("customer_id").agg(*alias_columns(kind=change_type)),
    )
    return refreshed.selectExpr(
        *(f"count_if(kind = '{name}')" for name in ("new", "updated", "removed"))
    ).first()
