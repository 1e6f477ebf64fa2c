from collections import Counter

import pytest

from guildmart.mart.audit import verify_mart
from guildmart.mart.jobs import mart_drift_repair
from guildmart.mart.refresh import refresh_mart
from guildmart.mart.repair import DELETED_ROWS_TABLE
from guildmart.mart.report import customer_report
from guildmart.mart.storage import MART, REFRESHED_CUSTOMERS_TABLE, RefreshCounts
from guildmart.sources.store import Store
from guildmart.tables import FACTS, FOREIGN_MART
from guildmart.warehouse.star import read_star_schema
from guildmart.warehouse.writer import WarehouseWriter, open_warehouse
from tests.support.compare import collect_row_counts
from tests.support.shop import LATER_FACTS, NOON, WAREHOUSE, fact
from tests.support.tables import write_rows, write_tables


@pytest.fixture
def data(spark, tmp_path):
    """A drifted mart: one correct row, its duplicate, a doubled count, a month without orders and no row for Cy."""
    folder = write_tables(
        tmp_path / "data", {**WAREHOUSE, FACTS: WAREHOUSE[FACTS] + LATER_FACTS[1:]}
    )
    ada, ben, _ = (
        row.asDict()
        for row in sorted(customer_report(read_star_schema(spark, folder)).collect())
    )
    mart_rows = [ada | {"id": 7}, ada | {"id": 9}, ben | {"id": 3, "count_order": 4}]
    mart_rows.append(ben | {"id": 20, "report_period": "2023-12"})
    write_rows(
        tmp_path / "data" / f"{FOREIGN_MART.name}.parquet", FOREIGN_MART, mart_rows
    )
    return folder


def test_repair_preserves_ids_and_is_idempotent(spark, data, tmp_path):
    mart = Store(spark, str(tmp_path / "mart"))
    result_df = mart_drift_repair(spark, data, mart.location)
    expected = [
        (7, 2, "unchanged"),
        (9, 2, "deleted"),
        (3, 2, "updated"),
        (20, 2, "deleted"),
        (None, 3, "inserted"),
    ]
    assert collect_row_counts(
        result_df, "prior_id", "count_order", "action"
    ) == Counter(expected)
    assert result_df.where("action = 'inserted'").first().id > 20
    assert collect_row_counts(mart.read(DELETED_ROWS_TABLE), "id") == {
        (9,): 1,
        (20,): 1,
    }

    files_before = set(tmp_path.rglob("*"))
    assert collect_row_counts(
        mart_drift_repair(spark, data, mart.location), "action"
    ) == {("unchanged",): 3}
    assert set(tmp_path.rglob("*")) == files_before


def test_ids_are_stable_across_later_refreshes_and_repairs(spark, data, tmp_path):
    mart = Store(spark, str(tmp_path / "mart"))
    warehouse = open_warehouse(spark, data)
    mart_drift_repair(spark, data, mart.location)
    initial_ids = set(
        collect_row_counts(mart.read(MART), "id", "customer_id", "report_period")
    )

    writer = WarehouseWriter(warehouse.draft(), NOON)
    writer.write(
        FACTS,
        spark.createDataFrame(
            [fact(9, (100, 10, 1), "2024-02-02", None, "created")], FACTS.schema
        ),
    )
    writer.draft.commit()
    assert refresh_mart(spark, data, mart.location) == RefreshCounts(
        new=0, updated=1, removed=0, untouched=2
    )

    warehouse.publish(FACTS.name, warehouse.read(FACTS.name).where("order_id != 3"))
    repaired_df = mart_drift_repair(spark, data, mart.location).where(
        "action != 'unchanged'"
    )
    assert repaired_df.select("id", "count_order", "action").collect() == [
        (3, 1, "updated")
    ]
    assert mart.read(REFRESHED_CUSTOMERS_TABLE).collect() == [(2, "updated")]
    assert initial_ids < set(
        collect_row_counts(mart.read(MART), "id", "customer_id", "report_period")
    )
    assert verify_mart(spark, data, mart.location).isEmpty()
