from datetime import date
from decimal import Decimal

import pytest

from guildmart.plans.drills import run_until
from guildmart.sources.store import Store
from guildmart.sources.upkeep import compact_tables
from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WAREHOUSE_TABLES,
)
from guildmart.warehouse.jobs import assign_dimension_ids
from guildmart.warehouse.load import QUARANTINE, load_source
from guildmart.warehouse.staging import order_recency_key
from guildmart.warehouse.writer import (
    branch_warehouse,
    create_warehouse,
    rejects_table_name,
)
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan
from tests.support.shop import MORNING, NEXT_DAY, NOON, WAREHOUSE, account, fact, order
from tests.support.tables import write_tables

SOURCE = {
    SOURCE_CUSTOMERS: [
        account(2, "Ada"),
        account(2, "Ada"),
        account(5, "Dot"),
        account(6, "Eve", customer_email=None),
        account(7, "Fay"),
    ],
    SOURCE_ORDERS: [
        order(
            50,
            2,
            order_created_date=date(2024, 1, 5),
            order_status="delivery",
            craftsman_address="9 Old Yard",
        ),
        order(51, 5, order_status="done", craftsman_address="2 Quay"),
        order(52, 5, craftsman_address="2 Quay"),
        order(53, 5, product_price=Decimal("12.00"), craftsman_address="2 Quay"),
        order(54, 6, craftsman_address="2 Quay"),
        order(55, 404, craftsman_address="3 Orphan Row"),
    ],
}
ORPHAN_FACT = fact(9, (100, 10, 30), "2024-01-01", None, "created")


def collect_warehouse_tables(store):
    return {
        table.name: collect_row_counts(store.read(table.name))
        for table in WAREHOUSE_TABLES
    }


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {**SOURCE, **WAREHOUSE, FACTS: [*WAREHOUSE[FACTS], ORPHAN_FACT]}
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def loaded(spark, data):
    store = branch_warehouse(spark, data)
    counts = load_source(spark, data, store.location, NOON)
    assert counts == {
        "d_craftsman": (0, 1),
        "d_customer": (1, 0),
        "d_product": (1, 0),
        "f_order": (2, 1),
    }
    return store


def test_craftsman_is_updated_from_latest_order_with_known_customer(loaded):
    craftsmen = loaded.read(CRAFTSMEN.name).select(
        "craftsman_id", "craftsman_address", "load_dttm"
    )
    assert sorted(craftsmen.collect()) == [
        (10, "2 Quay", NOON),
        (11, "1 Mill Lane", MORNING),
    ]
    rejected_df = loaded.read(rejects_table_name(CRAFTSMEN)).select(
        "craftsman_address", "reason"
    )
    assert rejected_df.collect() == [("9 Old Yard", "conflict_loser")]


def test_new_customer_does_not_reuse_id_referenced_by_orphan_fact(loaded):
    customers = loaded.read(CUSTOMERS.name).select("customer_id", "customer_name")
    assert sorted(customers.collect()) == [
        (1, "Ada"),
        (2, "Ben"),
        (3, "Cy"),
        (31, "Dot"),
    ]


def test_price_change_inserts_new_product(loaded):
    kites = (
        loaded.read(PRODUCTS.name)
        .where("product_name = 'Kite'")
        .select("product_id", "product_price", "load_dttm")
    )
    assert sorted(kites.collect()) == [
        (100, Decimal("10.00"), MORNING),
        (103, Decimal("12.00"), NOON),
    ]


def test_facts_use_surrogate_keys_and_keep_latest_order_on_conflict(loaded):
    upserted_df = (
        loaded.read(FACTS.name)
        .where(f"load_dttm = '{NOON}'")
        .select(*FACTS.natural_key, *FACTS.overwritten)
    )
    assert sorted(upserted_df.collect()) == [
        (100, 10, 1, date(2024, 1, 5), None, "delivery"),
        (100, 10, 31, date(2024, 3, 1), None, "created"),
        (103, 10, 31, date(2024, 3, 1), None, "created"),
    ]
    assert loaded.read(rejects_table_name(FACTS)).select(
        "source_order_id", "reason"
    ).collect() == [(51, "conflict_loser")]


def test_facts_missing_from_source_are_preserved(loaded):
    assert set(loaded.read(FACTS.name).collect()) >= {
        *WAREHOUSE[FACTS][1:],
        ORPHAN_FACT,
    }


def test_unloadable_orders_are_quarantined_with_their_reason(loaded):
    quarantined_df = loaded.read(QUARANTINE).select("order_id", "reason")
    assert sorted(quarantined_df.collect()) == [
        (54, "null_customer_key"),
        (55, "no_customer"),
    ]


def test_previewed_dimension_ids_match_ids_assigned_by_load(spark, data):
    preview_df = assign_dimension_ids(spark, data).select(
        "dimension", "key_name", "last_used_id", "new_id"
    )
    assert sorted(preview_df.collect()) == [
        ("customer", "Dot", 30, 31),
        ("product", "Kite", 102, 103),
    ]


def test_rerun_after_interruption_matches_uninterrupted_load(spark, awkward_data):
    uninterrupted, interrupted = (
        branch_warehouse(spark, awkward_data) for _ in range(2)
    )
    load_source(spark, awkward_data, uninterrupted.location, NOON)
    initial = collect_warehouse_tables(interrupted)
    expected = collect_warehouse_tables(uninterrupted)

    run_until(
        "dimensions", load_source, spark, awkward_data, interrupted.location, NOON
    )
    assert collect_warehouse_tables(interrupted) == {
        **expected,
        FACTS.name: initial[FACTS.name],
    }
    for load_time in (NOON, NEXT_DAY):
        load_source(spark, awkward_data, interrupted.location, load_time)
        assert collect_warehouse_tables(interrupted) == expected != initial


def test_load_with_new_month_and_late_update_writes_only_affected_partitions(
    scaled_spark, tmp_path
):
    history = [
        fact(month, (100, 10, 1), f"2023-{month:02}-05", None, "created")
        for month in range(1, 13)
    ]
    orders = [
        order(50, 2, order_created_date=date(2023, 1, 5), order_status="done"),
        order(51, 5),
    ]
    source = {SOURCE_CUSTOMERS: SOURCE[SOURCE_CUSTOMERS], SOURCE_ORDERS: orders}
    data_dir = write_tables(tmp_path, {**WAREHOUSE, **source, FACTS: history})
    store = branch_warehouse(scaled_spark, data_dir)
    compact_tables(scaled_spark, store.location)
    files_before = set(store.read(FACTS.name).inputFiles())

    assert load_source(scaled_spark, data_dir, store.location, NOON)[FACTS.name] == (
        1,
        1,
    )
    files_after = set(store.read(FACTS.name).inputFiles())
    assert [path.split("/")[-2] for path in files_before - files_after] == [
        "month=202301"
    ]
    assert sorted(path.split("/")[-2] for path in files_after - files_before) == [
        "month=202301",
        "month=202403",
    ]
    assert collect_row_counts(store.read(FACTS.name), "order_status") == {
        ("created",): 12,
        ("done",): 1,
    }
    assert not any(
        "Exchange" in get_physical_plan(store.read(table.name))
        for table in WAREHOUSE_TABLES
    )


def test_surrogate_keys_start_at_one_in_new_warehouse(spark, data, tmp_path):
    create_warehouse(spark, str(tmp_path))
    load_source(spark, data, str(tmp_path), NOON)
    assert sorted(
        Store(spark, str(tmp_path)).read(FACTS.name).select("order_id").collect()
    ) == [(1,), (2,), (3,)]


def test_creating_existing_warehouse_or_loading_missing_warehouse_raises(
    spark, data, tmp_path
):
    with pytest.raises(FileExistsError):
        create_warehouse(spark, data)
    with pytest.raises(LookupError):
        load_source(spark, data, str(tmp_path), NOON)


def test_order_recency_key_sorts_by_date_then_id_at_boundary_values(spark):
    dates = [None, date.min, date(1969, 12, 31), date(1970, 1, 1), date.max]
    ids = [None, -(2**63), -1, 0, 2**63 - 1]
    sorted_rows = [
        (created_date, order_id) for created_date in dates for order_id in ids
    ]
    orders = spark.createDataFrame(
        sorted_rows, "order_created_date date, order_id long"
    )
    recency_keys = [key for (key,) in orders.select(order_recency_key()).collect()]
    assert recency_keys == sorted(set(recency_keys))
