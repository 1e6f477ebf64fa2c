import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from guildmart.sources import store as store_module
from guildmart.sources.store import ConcurrentCommitError, Store, read_table
from guildmart.sources.upkeep import compact_tables, unused_folders
from guildmart.tables import Table
from tests.support.compare import collect_row_counts
from tests.support.sessions import get_physical_plan, with_settings
from tests.support.tables import write_rows

NOTES = Table("notes", {"id": "bigint", "note": "string"})
DIARY = Table(
    "diary", {"id": "bigint", "day": "date", "note": "string"}, monthly_by="day"
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def notes(spark, *rows):
    return spark.createDataFrame(rows, NOTES.schema).coalesce(1)


def upsert(store, *rows, remove=None):
    txn = store.draft()
    txn.upsert("notes", notes(store.spark, *rows), ["id"], remove)
    txn.commit()


def test_commit_publishes_tables_atomically(spark, store):
    txn = store.draft()
    txn.replace("first", spark.range(1))
    txn.replace("second", spark.range(2))
    assert txn.read("second").count() == 2
    with pytest.raises(LookupError):
        store.read("first")
    txn.commit()
    assert (store.read("first").count(), store.read("second").count()) == (1, 2)


def test_reader_snapshot_is_isolated_from_upsert_and_compaction(store):
    upsert(store, (1, "old"))
    snapshot_df = store.read("notes")
    upsert(store, (1, "new"))
    compact_tables(store.spark, store.location)
    assert snapshot_df.collect() == [(1, "old")]
    assert store.read("notes").collect() == [(1, "new")]


def test_second_commit_from_same_base_version_fails(spark, store):
    first_txn = store.draft()
    second_txn = store.draft()
    first_txn.replace("notes", notes(spark, (1, "first")))
    second_txn.replace("notes", notes(spark, (1, "second")))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert store.read("notes").collect() == [(1, "first")]


@pytest.mark.parametrize(
    "base_rows",
    [1, 3000],
    ids=["changes outweigh the base", "base outweighs the changes"],
)
def test_upserts_and_deletes_match_dict_semantics(spark, store, monkeypatch, base_rows):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, keys = random.Random(4), [None, *range(6)]
    expected = {key: f"base {key}" for key in range(base_rows)}
    upsert(store, *expected.items())
    base_path = store.snapshot().tables["notes"].paths[0]
    for step in range(7):
        deleted_keys, upserts = rng.sample(keys, 2), dict.fromkeys(
            rng.sample(keys, 2), f"step {step}"
        )
        upsert(
            store,
            *upserts.items(),
            remove=notes(spark, *((key, None) for key in deleted_keys)),
        )
        expected = {
            key: note for key, note in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_row_counts(store.read("notes")) == Counter(expected.items())
    paths = store.snapshot().tables["notes"].paths
    assert len(paths) <= 3
    assert (paths[0] == base_path) == (base_rows > 1)


def test_compaction_preserves_appended_rows_including_duplicates(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    txn = store.draft()
    for size in (5000, 1, 1, 1):
        assert txn.append("numbers", spark.range(size, numPartitions=1)).count() == size
    assert txn.read("numbers").count() == 5003


def test_append_to_keyed_table_raises(spark, store):
    upsert(store, (1, "old"))
    upsert(store, (1, "new"))
    with pytest.raises(ValueError, match="key"):
        store.draft().append("notes", notes(spark, (1, "again")))


def test_small_batch_reads_current_rows_without_shuffling_large_table(spark, tmp_path):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    store = Store(session, str(tmp_path))
    store.publish("notes", session.range(20_000).selectExpr("id", "'base' AS note"))
    upsert(store, (1, "changed"), remove=notes(session, (2, None)))
    matched_df = store.snapshot().read_for("notes", session.range(4), ["id"])
    assert "SortMergeJoin" not in get_physical_plan(matched_df)
    assert sorted(matched_df.collect()) == [(0, "base"), (1, "changed"), (3, "base")]


def test_compaction_rewrites_only_changed_month_partitions(scaled_spark, tmp_path):
    january, february, march = (date(2024, month, 9) for month in (1, 2, 3))
    write_rows(
        tmp_path / "diary.parquet",
        DIARY,
        [(1, january, "given"), (2, february, "given"), (3, None, "given")],
    )
    store = Store(scaled_spark, str(tmp_path))
    store.adopt(store.location, [DIARY])

    def upsert_and_compact(upserts, deletes):
        txn = store.draft()
        upserts_df, deletes_df = (
            scaled_spark.createDataFrame(rows, DIARY.schema)
            for rows in (upserts, deletes)
        )
        txn.upsert("diary", upserts_df, ["id"], deletes_df)
        txn.settle("diary")
        txn.commit()
        assert "Join" not in get_physical_plan(store.read("diary"))
        return store.snapshot().tables["diary"].months

    months_v1 = upsert_and_compact(
        [(1, january, "edited"), (4, march, "added")], deletes=[]
    )
    assert {month for month, folder in months_v1.items() if folder} == {
        "202401",
        "202403",
    }
    assert dict(store.read("diary").select("id", "note").collect()) == {
        1: "edited",
        2: "given",
        3: "given",
        4: "added",
    }

    months_v2 = upsert_and_compact([(3, None, "edited")], deletes=[(2, february, None)])
    assert months_v2 == {
        "0": months_v2["0"],
        "202401": months_v1["202401"],
        "202403": months_v1["202403"],
    }
    assert dict(store.read("diary").select("id", "note").collect()) == {
        1: "edited",
        3: "edited",
        4: "added",
    }
    assert store.snapshot().tables["diary"].is_compact

    march_df = store.snapshot().read_for(
        "diary", scaled_spark.createDataFrame([(march,)], "day date"), ["day"]
    )
    assert [path.split("/")[-2] for path in march_df.inputFiles()] == ["month=202403"]
    unused = tuple(unused_folders(scaled_spark, store.location))
    assert len(unused) == 2 and not any(
        folder.startswith(unused) for folder in months_v2.values()
    )


def test_bucketed_table_is_read_without_shuffle_after_repeated_upserts(
    scaled_spark, tmp_path
):
    txn, expected = Store(scaled_spark, str(tmp_path)).draft(), dict.fromkeys(
        range(9000), "base"
    )
    txn.create(replace(NOTES, bucketed_by=("id",)))
    txn.replace("notes", notes(scaled_spark, *expected.items()))
    for step in range(7):
        upserts = dict.fromkeys([step, step + 2], f"step {step}")
        txn.upsert(
            "notes",
            notes(scaled_spark, *upserts.items()),
            ["id"],
            notes(scaled_spark, (step + 1, None)),
        )
        expected = {
            key: note for key, note in expected.items() if key != step + 1
        } | upserts
        assert "Exchange" not in get_physical_plan(txn.read("notes"))

    assert collect_row_counts(txn.read("notes")) == Counter(expected.items())
    matched_df = txn.read_for("notes", scaled_spark.range(20), ["id"])
    assert collect_row_counts(matched_df) == Counter(
        entry for entry in expected.items() if entry[0] < 20
    )
    assert collect_row_counts(
        matched_df.union(matched_df).groupBy("id").count(), "count"
    ) == {(2,): 19}
    assert scaled_spark.catalog.listTables() == []


def test_upsert_to_adopted_table_does_not_modify_source(spark, store, tmp_path):
    source_dir = tmp_path / "origin"
    write_rows(source_dir / "notes.parquet", NOTES, [(1, "given"), (2, "given")])
    store.adopt(str(source_dir), [NOTES])
    upsert(store, (1, "edited"))
    store.adopt(str(source_dir), [NOTES])
    assert sorted(store.read("notes").collect()) == [(1, "edited"), (2, "given")]
    assert sorted(read_table(spark, str(source_dir), NOTES).collect()) == [
        (1, "given"),
        (2, "given"),
    ]
    assert [path.name for path in source_dir.iterdir()] == ["notes.parquet"]


def test_unused_folders_exclude_retained_versions_and_uncommitted_writes(spark, store):
    for note in ("first", "second", "third"):
        store.publish("notes", notes(spark, (1, note)))
    store.draft().replace("notes", notes(spark, (1, "not committed yet")))
    path_v1, path_v2 = (
        store.snapshot(version).tables["notes"].paths[0] for version in (1, 2)
    )
    assert unused_folders(spark, store.location) == [path_v1, path_v2]
    assert unused_folders(spark, store.location, keep_versions=2) == [path_v1]


def test_only_changed_keys_that_may_exist_in_base_are_looked_up(spark, store):
    txn = store.draft()
    txn.replace("notes", notes(spark, (None, "given"), (1, "given"), (5, "given")))
    txn.upsert(
        "notes",
        notes(spark, (None, "edited"), (3, "added"), (5, "edited"), (6, "added")),
        ["id"],
    )
    table = txn.tables["notes"]
    assert collect_row_counts(table.keys_within_base(table.changes(spark))) == {
        (None,): 1,
        (3,): 1,
        (5,): 1,
    }
    assert collect_row_counts(
        table.read(spark, of_replacing=table.keys_within_base)
    ) == collect_row_counts(txn.read("notes"))
