import pytest
from pyspark.sql import functions as F

from guildmart.functions.columns import all_not_null
from guildmart.plans.drills import run_until
from guildmart.tables import EXTRACT_TIME, FACTS
from guildmart.warehouse import staging
from guildmart.warehouse.load import load_source
from guildmart.warehouse.star import read_star_schema
from guildmart.warehouse.writer import branch_warehouse
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan
from tests.test_query_plans import find_plan_nodes


@pytest.fixture(scope="module")
def offers(spark, scaled_spark, awkward_data):
    """Load the dimensions and return a function that builds fact candidates using a given order resolver."""
    warehouse = branch_warehouse(spark, awkward_data).location
    run_until("dimensions", load_source, spark, awkward_data, warehouse, EXTRACT_TIME)
    source = staging.read_source(scaled_spark, awkward_data)
    key_maps = staging.build_key_maps(
        read_star_schema(scaled_spark, warehouse).dimensions()
    )
    return lambda resolve: staging.build_fact_candidates(
        resolve(*source, key_maps)
    ).where(all_not_null(FACTS.natural_key))


def test_key_lookup_for_loaded_orders_does_not_shuffle_text_columns(offers):
    candidates = offers(staging.resolved_loaded_orders)
    shuffles = " ".join(find_plan_nodes(get_physical_plan(candidates), "Exchange"))
    assert "product_description" not in shuffles and "craftsman_email" not in shuffles
    assert (
        collect_row_counts(candidates)
        == collect_row_counts(offers(staging.resolved_orders))
        != {}
    )


def test_key_lookup_handles_hash_collisions(offers, monkeypatch):
    monkeypatch.setattr(
        staging, "key_hash", lambda table: F.lit(1).alias(f"{table.entity}_hash")
    )
    assert collect_row_counts(
        offers(staging.resolved_loaded_orders)
    ) == collect_row_counts(offers(staging.resolved_orders))
