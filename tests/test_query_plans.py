"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import Row

from guildmart.mart import delta
from guildmart.mart.report import customer_report
from guildmart.operators.joins import filter_by_known_keys
from guildmart.tables import PRODUCTS
from guildmart.warehouse.staging import (
    build_dimension_candidates,
    read_source,
    stage_source,
    unloadable_orders,
)
from guildmart.warehouse.star import priced, get_purchases, read_star_schema
from tests.support.sessions import get_physical_plan
from tests.support.shop import NOON


def find_plan_nodes(plan, node_type):
    """Return the descriptions of all plan nodes of the given type."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


@pytest.fixture
def star(spark, awkward_data):
    return read_star_schema(spark, awkward_data)


@pytest.fixture
def source(spark, awkward_data):
    return stage_source(*read_source(spark, awkward_data))


def test_report_aggregates_facts_before_shuffle(star):
    shuffles = find_plan_nodes(get_physical_plan(customer_report(star)), "Exchange")
    assert 0 < len(shuffles) <= 4
    assert not any(
        "order_status" in shuffle or "product_price" in shuffle for shuffle in shuffles
    )


def test_report_prunes_unused_text_columns(star):
    plan = get_physical_plan(customer_report(star))
    assert not re.search(
        "product_description|craftsman_address|Python|Cartesian|NestedLoop", plan
    )


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    scaled_spark, awkward_data
):
    star = read_star_schema(scaled_spark, awkward_data)
    plan = get_physical_plan(
        priced(get_purchases(star.facts), star.products).select(
            "customer_id", "product_price"
        )
    )
    (fact_scan,) = [
        scan
        for scan in find_plan_nodes(plan, "Scan parquet")
        if "order_created_date" in scan
    ]
    assert "_salt" in plan
    assert "IsNotNull(order_created_date)" in fact_scan
    assert "order_status" not in fact_scan


def test_watermark_filter_is_pushed_down_to_every_scan(star):
    scans = find_plan_nodes(
        get_physical_plan(delta.count_new_rows(star, NOON)), "Scan parquet"
    )
    assert ["GreaterThan(load_dttm," in scan for scan in scans] == [True] * 4


@pytest.mark.parametrize("new_products", [0, 1])
def test_historical_facts_are_scanned_only_if_a_dimension_changed(star, new_products):
    changed_df = delta.find_changed_customers(
        star, NOON, Row(new_products=new_products, new_craftsmen=0)
    )
    incremental_scan, *history_scans = [
        scan
        for scan in find_plan_nodes(get_physical_plan(changed_df), "Scan parquet")
        if "order_created_date" in scan
    ]
    assert "GreaterThan(load_dttm," in incremental_scan
    assert [
        bool(re.search("load_dttm|order_status", scan)) for scan in history_scans
    ] == [False] * new_products


def test_foreign_key_check_against_large_dimension_does_not_shuffle_facts(spark):
    facts = spark.range(100).selectExpr(
        "id AS order_id", "nullif(id, 50) - 3 AS customer_id"
    )
    matched_df = filter_by_known_keys(
        facts,
        spark.range(5_000_000).toDF("customer_id"),
        "customer_id",
        keys_from=facts,
    )
    assert not any(
        "order_id" in shuffle
        for shuffle in find_plan_nodes(get_physical_plan(matched_df), "Exchange")
    )
    assert matched_df.count() == 96


def test_validation_does_not_shuffle_orders(source):
    shuffles = find_plan_nodes(get_physical_plan(unloadable_orders(source)), "Exchange")
    assert shuffles
    assert not any("order_id" in shuffle for shuffle in shuffles)


def test_dimension_candidates_are_built_without_sorting(source):
    assert "Sort" not in get_physical_plan(build_dimension_candidates(source, PRODUCTS))
