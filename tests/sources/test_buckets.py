from pyspark.sql import DataFrameWriter

from guildmart.sources.store import Store
from guildmart.tables import Table
from tests.support.sessions import get_physical_plan
from tests.test_query_plans import find_plan_nodes


def test_rows_partitioned_by_bucket_are_upserted_without_extra_shuffle(
    scaled_spark, tmp_path, monkeypatch
):
    def make_notes_df(count, prefix, part_expr):
        ids_df = scaled_spark.range(count).repartition(3, "id")
        return ids_df.selectExpr(
            "id", f"concat('{prefix}', id) AS note", f"{part_expr} AS part"
        )

    def spy_save_as_table(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        save(writer, *args, **kwargs)

    txn = Store(scaled_spark, str(tmp_path)).draft()
    names = ["a", "b"]
    plans = []
    save = DataFrameWriter.saveAsTable
    for name in names:
        txn.create(Table(name, {"id": "bigint", "note": "string"}, bucketed_by=("id",)))
    txn.upsert_parts(names, make_notes_df(6, "old", "if(id % 2 = 0, 'a', 'b')"), ["id"])
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    txn.upsert_parts(
        names, make_notes_df(2, "new", "'b'"), ["id"], remove=scaled_spark.range(4)
    )

    assert sorted(txn.read("a").collect()) == [(4, "old4")]
    assert sorted(txn.read("b").collect()) == [(0, "new0"), (1, "new1"), (5, "old5")]
    assert not any(
        "note#" in shuffle for shuffle in find_plan_nodes(plans[0], "Exchange")
    )
