from guildmart.mart.storage import MART
from guildmart.sources.store import Draft
from guildmart.tables import FACTS
from tests.mart.test_refresh import SECOND_REPORT, MartFixture
from tests.support.sessions import get_physical_plan
from tests.support.shop import LATER_FACTS, NOON
from tests.test_query_plans import find_plan_nodes


def test_recomputed_rows_keep_existing_ids_without_being_shuffled(
    scaled_spark, tmp_path, monkeypatch
):
    shop = MartFixture(scaled_spark, tmp_path)
    plans = []
    original_upsert_parts = Draft.upsert_parts
    initial_ids = set(
        shop.mart.read(MART).select("id", "customer_id", "report_period").collect()
    )

    def spy_upsert_parts(txn, names, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_upsert_parts(txn, names, df, *args, **kwargs)

    monkeypatch.setattr(Draft, "upsert_parts", spy_upsert_parts)
    shop.load(NOON, FACTS, LATER_FACTS)
    shop.refresh()
    (plan,) = plans
    assert not any(
        "customer_money" in shuffle for shuffle in find_plan_nodes(plan, "Exchange")
    )
    assert shop.report() == SECOND_REPORT
    assert initial_ids <= set(
        shop.mart.read(MART).select("id", "customer_id", "report_period").collect()
    )
