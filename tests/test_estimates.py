"""Tests that compare approximate aggregations with exact results from DuckDB."""

import pytest

from guildmart.estimates import jobs, sketches
from guildmart.tables import CUSTOMERS, DIMENSIONS, FACTS, PRODUCTS
from guildmart.warehouse.repair import repair_warehouse
from guildmart.warehouse.writer import WarehouseWriter, open_warehouse
from tests.support.compare import connect_duckdb, collect_row_counts
from tests.support.shop import (
    LATER_FACTS,
    MORNING,
    NEXT_DAY,
    NOON,
    WAREHOUSE,
    fact,
    product,
)
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(params=["sample", "awkward"])
def data(request, samples, awkward_data):
    return awkward_data if request.param == "awkward" else str(samples / "sf0.1")


def test_active_customer_estimates_are_within_five_percent(spark, data):
    exact = connect_duckdb(data).sql("""
        WITH orders AS (
            SELECT date_trunc('month', order_created_date) AS month, product_type, customer_id
            FROM f_order JOIN d_product USING (product_id) WHERE customer_id IS NOT NULL AND month IS NOT NULL)
        SELECT strftime(c.month, '%Y-%m'), c.product_type, count(*) FILTER (o.month = c.month),
               count(DISTINCT customer_id) FILTER (o.month = c.month), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT month, product_type FROM orders) AS c
        JOIN orders AS o ON o.product_type IS NOT DISTINCT FROM c.product_type
                        AND o.month BETWEEN c.month - INTERVAL 11 MONTHS AND c.month
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    estimated = jobs.approx_active_customers(spark, data).collect()
    assert len(estimated) == len(expected)
    for row in estimated:
        order_count, *customer_counts = expected[row[:2]]
        assert row.count_order == order_count
        assert list(row[3:]) == pytest.approx(customer_counts, rel=0.05, abs=2)


def test_incremental_sketch_update_matches_full_rebuild(spark, tmp_path):
    tables = generate_edge_case_tables()
    partial_dir = write_tables(
        tmp_path / "earlier", {PRODUCTS: tables[PRODUCTS], FACTS: tables[FACTS][:250]}
    )
    full_dir = write_tables(tmp_path / "later", tables)
    output_dir = str(tmp_path / "sketches")
    jobs.approx_active_customers(spark, partial_dir, output_dir)
    incremental = jobs.approx_active_customers(spark, full_dir, output_dir)
    assert collect_row_counts(incremental) == collect_row_counts(
        jobs.approx_active_customers(spark, full_dir)
    )


def test_incremental_sketches_reflect_product_and_fact_changes(spark, tmp_path):
    duplicate_product = product(103, "Kite", "kites", "10.00")
    extra_facts = [
        fact(-n, (100 + n, 10, 1), f"2023-0{n}-01", None, "created") for n in (1, 3, 4)
    ]
    tables = {
        **WAREHOUSE,
        PRODUCTS: [*WAREHOUSE[PRODUCTS], duplicate_product],
        FACTS: WAREHOUSE[FACTS] + extra_facts,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "sketches")

    def commit_change(load_dttm, operation, table, rows):
        writer = WarehouseWriter(open_warehouse(spark, data_dir).draft(), load_dttm)
        operation(writer, table, spark.createDataFrame(rows, table.schema))
        writer.draft.commit()

    steps = [
        lambda: commit_change(
            NOON,
            WarehouseWriter.write,
            PRODUCTS,
            [product(100, "Kite", "outdoor", "10.00")],
        ),
        lambda: commit_change(
            MORNING,
            WarehouseWriter.write,
            PRODUCTS,
            [product(104, "Cap", "wear", "3.00")],
        ),
        lambda: commit_change(NOON, WarehouseWriter.write, FACTS, LATER_FACTS),
        lambda: repair_warehouse(spark, data_dir, NEXT_DAY),
        lambda: commit_change(NEXT_DAY, WarehouseWriter.remove, FACTS, extra_facts[:1]),
    ]
    previous = collect_row_counts(
        jobs.approx_active_customers(spark, data_dir, output_dir)
    )
    for step in steps:
        step()
        incremental = collect_row_counts(
            jobs.approx_active_customers(spark, data_dir, output_dir)
        )
        assert (
            previous
            != incremental
            == collect_row_counts(jobs.approx_active_customers(spark, data_dir))
        )
        previous = incremental


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data):
    sql = "SELECT product_type, list(product_price) FROM craft_products_orders WHERE product_price NOTNULL GROUP BY 1"
    prices = dict(connect_duckdb(data).sql(sql).fetchall())
    quantiles = jobs.approx_price_quantiles(spark, data).collect()
    assert len(quantiles) == len(prices) * len(jobs.PRICE_PERCENTILES)
    for category, percentile, row_count, price in quantiles:
        assert row_count == len(prices[category])
        assert price in prices[category]
        assert (
            100 * sum(other < price for other in prices[category])
            <= (percentile + 1) * row_count
        )
        assert (
            100 * sum(other <= price for other in prices[category])
            >= (percentile - 1) * row_count
        )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 WHEN id % 5 = 0 THEN NULL ELSE id END AS key"
    (hot_key,) = sketches.find_hot_keys(
        spark.range(300_000).selectExpr("id", key_expr), ["id", "key"], share=0.01
    ).collect()
    assert hot_key == ("key", -1, pytest.approx(3000, abs=1500), 300_000)


def test_source_hot_keys_agree_with_exact_counts(spark, data):
    [(total,)] = (
        connect_duckdb(data)
        .sql("SELECT count(*) FROM craft_products_orders")
        .fetchall()
    )
    unpivot_sql = (
        "(UNPIVOT craft_products_orders ON customer_id, craftsman_id, product_id)"
    )
    count_rows = (
        connect_duckdb(data)
        .sql(f"SELECT name, value, count(*) FROM {unpivot_sql} GROUP BY ALL")
        .fetchall()
    )
    exact_counts = {(name, value): count for name, value, count in count_rows}
    hot_keys = {row[:2]: row[2:] for row in jobs.approx_hot_keys(spark, data).collect()}
    assert (
        set()
        < {key for key, count in exact_counts.items() if count >= total / 100}
        <= set(hot_keys)
    )
    for key, counts in hot_keys.items():
        assert exact_counts[key] >= total / 200
        assert counts == (pytest.approx(exact_counts[key], abs=total / 500), total)


def test_overlap_estimates_are_within_five_percent(spark, data):
    estimated = {
        row.dimension: row[1:]
        for row in jobs.approx_source_overlap(spark, data).collect()
    }
    for table in DIMENSIONS:
        query_prefix = f"SELECT {', '.join(table.natural_key)} FROM"
        source_keys, warehouse_keys = (
            {
                key
                for key in connect_duckdb(data).sql(f"{query_prefix} {name}").fetchall()
                if None not in key
            }
            for name in (
                "customers" if table is CUSTOMERS else "craft_products_orders",
                table.name,
            )
        )
        assert estimated[table.entity] == pytest.approx(
            (len(source_keys), len(warehouse_keys), len(source_keys & warehouse_keys)),
            rel=0.05,
        )


def test_overlap_estimates_stay_accurate_beyond_sketch_capacity(spark):
    source_df, warehouse_df = (
        spark.range(*id_range).selectExpr(
            "string(id) AS customer_name", "'' AS customer_email"
        )
        for id_range in ((0, 400_000), (300_000, 500_000))
    )
    estimate = sketches.estimate_key_overlap(source_df, warehouse_df, CUSTOMERS).first()
    assert estimate[1:] == pytest.approx((400_000, 200_000, 100_000), rel=0.05)
