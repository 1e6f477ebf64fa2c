from datetime import date, timedelta
from itertools import combinations_with_replacement
from statistics import median

from guildmart.mart.report import customer_report
from guildmart.tables import FACTS
from guildmart.warehouse.star import read_star_schema
from tests.support.sessions import get_physical_plan
from tests.support.shop import WAREHOUSE, fact
from tests.support.tables import write_tables


def test_median_is_exact_without_object_hash_aggregate(spark, tmp_path):
    cases = [
        days
        for size in range(1, 6)
        for days in combinations_with_replacement([None, -3, 0, 4, 9], size)
    ]
    facts, expected = [], []
    for month_index, durations in enumerate(cases):
        created = date(2000 + month_index // 12, month_index % 12 + 1, 10)
        for days in durations:
            completed = None if days is None else str(created + timedelta(days))
            facts.append(
                fact(len(facts), (100, 10, 1), str(created), completed, "done")
            )
        non_null = [days for days in durations if days is not None]
        expected.append(
            (
                f"{created:%Y-%m}",
                median(non_null) if non_null else None,
                len(durations),
                10 * len(durations),
            )
        )

    report_df = customer_report(
        read_star_schema(spark, write_tables(tmp_path, {**WAREHOUSE, FACTS: facts}))
    )
    metrics_df = report_df.select(
        "report_period", "median_time_order_completed", "count_order", "customer_money"
    )
    assert sorted(metrics_df.collect()) == expected
    assert "ObjectHashAggregate" not in get_physical_plan(report_df)
