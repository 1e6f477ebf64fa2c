"""Tests for the nightly batch pipeline and its CLI."""

from datetime import datetime

import pytest

from guildmart.catalog import OPERATIONS, jobs
from guildmart.cli import build_parser, main
from guildmart.mart.audit import verify_mart
from guildmart.mart.refresh import refresh_mart
from guildmart.mart.storage import MART
from guildmart.plans.drills import run_until
from guildmart.plans.integration import integrate
from guildmart.plans.jobs import mart_refresh_during_load
from guildmart.plans.sql_names import LOG_VIEW, MART_VIEW, register_tables, run_sql
from guildmart.sources.store import Store
from guildmart.tables import (
    CUSTOMER_MART,
    LOAD_LOG,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WAREHOUSE_TABLES,
)
from guildmart.warehouse.load import load_source
from tests.support.shop import NOON, WAREHOUSE, account, order
from tests.support.tables import write_tables

ORDERS_PER_MONTH = [
    ("Ada", "2024-01", 2),
    ("Ada", "2024-03", 1),
    ("Ben", "2024-01", 2),
    ("Dot", "2024-03", 1),
]


@pytest.fixture
def locations(tmp_path):
    source_tables = {
        SOURCE_CUSTOMERS: [account(2, "Ada"), account(5, "Dot")],
        SOURCE_ORDERS: [order(50, 2), order(51, 5)],
    }
    return {
        "source": write_tables(tmp_path / "source", source_tables),
        "warehouse": write_tables(tmp_path / "warehouse", WAREHOUSE),
        "mart": str(tmp_path / "mart"),
    }


def orders_per_month(mart_df):
    return sorted(
        mart_df.select("customer_name", "report_period", "count_order").collect()
    )


def test_backdated_load_reaches_mart_after_interruption_at_each_stage(spark, locations):
    args = (spark, *locations.values(), datetime(2020, 1, 1))
    for stage in ("profile", "dimensions", "facts"):
        run_until(stage, integrate, *args)
    integrate(*args)
    assert (
        orders_per_month(Store(spark, locations["mart"]).read(MART)) == ORDERS_PER_MONTH
    )
    assert verify_mart(spark, locations["warehouse"], locations["mart"]).isEmpty()
    assert (
        Store(spark, f"{locations['mart']}/source_checks")
        .read("source_profile")
        .count()
        == 2
    )


def test_rerunning_load_with_same_timestamp_leaves_mart_unchanged(spark, locations):
    source, warehouse, mart = locations.values()
    integrate(spark, source, warehouse, mart, NOON)
    load_source(spark, source, warehouse, NOON)
    assert refresh_mart(spark, warehouse, mart).untouched == 3


def test_mart_refreshed_during_load_matches_full_rebuild(spark, awkward_data, tmp_path):
    mart_refresh_during_load(spark, awkward_data, str(tmp_path), NOON)
    assert (
        Store(spark, str(tmp_path / "warehouse"))
        .read("f_order")
        .where(f"load_dttm = '{NOON}'")
        .count()
        > 100
    )
    assert verify_mart(
        spark, str(tmp_path / "warehouse"), str(tmp_path / "mart")
    ).isEmpty()


def test_sql_views_reflect_load_and_refresh_in_existing_and_new_sessions(
    spark, locations
):
    (source, warehouse, mart), session = locations.values(), spark.newSession()
    register_tables(session, warehouse, mart)
    count_sql = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {name})" for name in ("f_order", MART_VIEW, LOG_VIEW)
    )
    assert session.sql(count_sql).first() == (4, 0, 0)
    integrate(session, source, warehouse, mart, NOON)
    assert (
        session.sql(count_sql).first()
        == run_sql(spark.newSession(), warehouse, mart, count_sql).first()
        == (6, 4, 2)
    )
    assert orders_per_month(session.table(MART_VIEW)) == ORDERS_PER_MONTH
    tables_by_view = {table.name: table for table in WAREHOUSE_TABLES} | {
        MART_VIEW: CUSTOMER_MART,
        LOG_VIEW: LOAD_LOG,
    }
    assert all(
        session.table(name).dtypes == list(table.types.items())
        for name, table in tables_by_view.items()
    )


def test_cli_runs_pipeline_and_exports_mart(spark, locations, tmp_path, capsys):
    main(
        [
            "integrate",
            *(f"--{name}={path}" for name, path in locations.items()),
            "--stamp",
            NOON.isoformat(),
        ]
    )
    assert "new=1, updated=1, removed=0, untouched=1" in capsys.readouterr().out

    main(
        [
            "stored_table",
            "--location",
            locations["mart"],
            "--table",
            MART,
            "--save",
            str(tmp_path / "export"),
        ]
    )
    assert (
        orders_per_month(spark.read.parquet(str(tmp_path / "export")))
        == ORDERS_PER_MONTH
    )


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in (*OPERATIONS, *jobs().values()))


def test_missing_location_argument_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["refresh_mart", "--warehouse", "somewhere"])
    assert "--mart" in capsys.readouterr().err
