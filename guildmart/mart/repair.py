"""Repair a mart that has drifted from the warehouse, preserving its row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildmart.functions.columns import first_matching_label, alias_columns
from guildmart.mart.audit import diff_reports
from guildmart.mart.delta import count_new_rows
from guildmart.mart.load_log import LoadLog
from guildmart.mart.refresh import get_log_store, recompute_customers
from guildmart.mart.report import REPORT_COLUMNS, customer_report
from guildmart.mart.storage import MART, read_stored_report, write_report
from guildmart.sources.scratch import materialize, scratch_scope
from guildmart.sources.store import Draft, Store, read_table
from guildmart.tables import FOREIGN_MART
from guildmart.warehouse.star import Star

DELETED_ROWS_TABLE = "customer_report_deleted"


def repair_mart(
    spark: SparkSession, warehouse: str, stored: str, mart: str, log: str | None = None
) -> DataFrame:
    """Repair a mart to match a full rebuild, and return its current and deleted rows with the ``action`` on each.

    If no mart exists at ``mart``, the ``stored_customer_mart`` table at ``stored`` is imported, keeping the
    smallest id for duplicate customer months. Otherwise only the drifted customers, if any, are rewritten.
    Later refreshes resume from the warehouse's latest load timestamp.
    """
    snapshot = Store(spark, warehouse).snapshot()
    txn = Store(spark, mart).draft()
    star = Star.of(snapshot)
    needs_import = MART not in txn
    before = read_table(spark, stored, FOREIGN_MART) if needs_import else txn.read(MART)
    with scratch_scope():
        if needs_import:
            write_report(txn, customer_report(star), former=before)
        if needs_import or _recompute_drifted_customers(txn, star):
            txn.append(DELETED_ROWS_TABLE, before.join(txn.read(MART), "id", "anti"))
            txn.commit()

    load_log = LoadLog(get_log_store(spark, mart, log))
    if latest_timestamp := count_new_rows(star, load_log.mark).first().newest_stamp:
        load_log.advance(latest_timestamp, snapshot)
    return classify_row_changes(before, txn.read(MART))


def classify_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two mart versions by id and return every row with its ``prior_id``, latest values and ``action``."""
    values = F.struct(*REPORT_COLUMNS)
    old = before.select("id", values.alias("old"))
    new = after.select("id", values.alias("new"))
    action = first_matching_label(
        {
            "inserted": "old IS NULL",
            "deleted": "new IS NULL",
            "updated": "old != new",
            "unchanged": "true",
        }
    )
    classified_rows = old.join(new, "id", "full").select(
        "id",
        *alias_columns(
            prior_id="nvl2(old, id, NULL)", last="coalesce(new, old)", action=action
        ),
    )
    return classified_rows.select("prior_id", "id", "last.*", "action")


def _recompute_drifted_customers(txn: Draft, star: Star) -> bool:
    """Recompute the customers whose rows differ from a full rebuild, and return whether any were found."""
    differences = diff_reports(read_stored_report(txn), customer_report(star))
    drifted_ids = materialize(differences.select("customer_id").distinct())
    if drifted_ids.isEmpty():
        return False
    recompute_customers(txn, star, drifted_ids)
    return True
