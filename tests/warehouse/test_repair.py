from guildmart.mart.audit import verify_mart
from guildmart.mart.refresh import build_mart, refresh_mart
from guildmart.sources.store import Store
from guildmart.tables import CUSTOMERS, FACTS
from guildmart.warehouse.repair import REMOVED_IDS, repair_warehouse
from tests.support.shop import MORNING, NEXT_DAY, NOON, WAREHOUSE, person
from tests.support.tables import write_tables


def test_repair_deduplicates_customers_and_refresh_updates_mart(spark, tmp_path):
    customers = [person(1, "Ada"), person(2, "Ada", "2 Quay"), person(3, "Cy")]
    warehouse = write_tables(
        tmp_path / "warehouse", {**WAREHOUSE, CUSTOMERS: customers}
    )
    mart = str(tmp_path / "mart")
    build_mart(spark, warehouse, mart)

    remapped_df = repair_warehouse(spark, warehouse, NOON).select(
        "order_id", "old_customer_id", "new_customer_id"
    )
    assert sorted(remapped_df.collect()) == [(3, 2, 1), (4, 2, 1)]
    store = Store(spark, warehouse)
    assert sorted(store.read(CUSTOMERS.name).collect()) == [customers[0], customers[2]]
    assert store.read(REMOVED_IDS).collect() == [("customer", 2, 1, NOON)]
    facts = store.read(FACTS.name).select("order_id", "customer_id", "load_dttm")
    assert sorted(facts.collect()) == [
        (1, 1, MORNING),
        (2, 1, MORNING),
        (3, 1, NOON),
        (4, 1, NOON),
    ]

    assert refresh_mart(spark, warehouse, mart)._asdict() == {
        "new": 0,
        "updated": 1,
        "removed": 1,
        "untouched": 0,
    }
    assert verify_mart(spark, warehouse, mart).isEmpty()
    assert repair_warehouse(spark, warehouse, NEXT_DAY).isEmpty()
