"""Test append-only and keyed tables under replays, write failures and repeated commits."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, raise_error

from floorpulse.functions.keys import row_key_day
from floorpulse.functions.times import DAY_MS
from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import materialize
from floorpulse.storage.tables import FOLD_EVERY, AppendTable, KeyedTable, SummaryTable
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, version int, text string"
    ).coalesce(1)


def test_append_is_idempotent_per_label(spark, rows, tmp_path):
    for label, text in [("one", "first"), ("one", "replayed"), ("two", "second")]:
        AppendTable(spark, tmp_path).append(rows(("a", 1, text)), label)
    assert_same_rows(
        AppendTable(spark, tmp_path).read(), [("a", 1, "first"), ("a", 1, "second")]
    )


def test_upsert_keeps_entire_latest_row_and_breaks_ties_by_last_write(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], newest_by=["version"])
    table.upsert(
        rows(
            ("a", 1, "old"),
            ("b", 5, "kept"),
            ("c", 1, "old"),
            (None, 1, "x"),
            (None, 2, "y"),
        )
    )
    table.upsert(rows(("a", 2, None), ("b", 4, "late"), ("c", 1, "")))
    assert_same_rows(
        table.read(), [("a", 2, None), ("b", 5, "kept"), ("c", 1, ""), (None, 2, "y")]
    )


def test_retracted_rows_are_deleted_unless_reinserted(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1, "x"), ("b", 1, "x")))
    table.upsert(rows(("b", 2, "y")), retract=table.read())
    assert_same_rows(table.read(), [("b", 2, "y")])


def test_compacted_table_is_read_without_shuffle(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1, "x"), ("b", 1, "x")))
    table.upsert(rows(("b", 2, "y")))
    table.compact()
    assert_same_rows(table.read(), [("a", 1, "x"), ("b", 2, "y")])
    assert "Exchange" not in get_physical_plan(table.read())


def test_uncollapsed_rows_are_deduplicated_on_read_and_compaction(
    spark, rows, tmp_path
):
    def open_table():
        return KeyedTable(spark, tmp_path, ["key"], newest_by=["version"])

    open_table().upsert(
        rows(("a", 2, "new"), ("a", 1, "old"), (None, 1, "x"), (None, 1, "x")),
        collapse=False,
    )
    assert_same_rows(open_table().read(), [("a", 2, "new"), (None, 1, "x")])
    open_table().compact()
    assert_same_rows(open_table().read(), [("a", 2, "new"), (None, 1, "x")])
    assert "Exchange" not in get_physical_plan(open_table().read())


@pytest.mark.parametrize("write", ["upsert", "replace", "compact"])
def test_deduplication_and_file_ordering_share_one_post_shuffle_sort(
    spark, tmp_path, monkeypatch, write
):
    versions = spark.range(120, numPartitions=2).selectExpr(
        "string(id % 40) AS key", "id AS version"
    )
    table = KeyedTable(spark, tmp_path, ["key"], ["version"], partition=length("key"))
    table.upsert(versions)
    table.upsert(versions)
    plans, original_publish = [], table.folder.publish

    def capture_plan_and_publish(name, df, *args):
        plans.append(get_physical_plan(df))
        original_publish(name, df, *args)

    monkeypatch.setattr(table.folder, "publish", capture_plan_and_publish)
    getattr(table, write)(*([] if write == "compact" else [versions]))

    (plan,) = plans
    assert plan[: plan.index("Exchange")].count("Sort [") == 1
    assert_same_rows(table.read(), [(str(key), 80 + key) for key in range(40)])
    for file in table.read().inputFiles():
        keys = [row.key for row in spark.read.parquet(file).collect()]
        assert keys == sorted(keys)


def test_schema_evolution_adds_column(spark, rows, tmp_path):
    KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("a", 1, "x")).drop("text"))
    KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("b", 2, "y")))
    assert_same_rows(
        KeyedTable(spark, tmp_path, ["key"]).read(), [("a", 1, None), ("b", 2, "y")]
    )


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(rows(("a", 1, "x")))
    paths_before = sorted(tmp_path.iterdir())
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(
            rows(("a", 2, "y")).filter(raise_error("disk full").isNull()), "retry"
        )
    assert sorted(tmp_path.iterdir()) == paths_before
    assert_same_rows(table.read(), [("a", 1, "x")])
    table.upsert(rows(("a", 2, "y")), "retry")
    assert_same_rows(table.read(), [("a", 2, "y")])


def test_compaction_merges_commits_and_deletes_only_current_writers_parts(
    spark, rows, tmp_path
):
    KeyedTable(spark, tmp_path, ["key"]).upsert(rows(("first", 0, "")), "earlier-run")
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {"first": 0}
    for version in range(2, 19):
        expected[str(version % 5)] = version
        table.upsert(rows((str(version % 5), version, "")))
    assert_same_rows(table.read().drop("text"), list(expected.items()))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    obsolete_paths = table.obsolete_paths()
    assert "earlier-run" in obsolete_paths[0] and len(obsolete_paths) == 1 + FOLD_EVERY


def test_compaction_skips_unchanged_partitions_and_reads_prune_partitions(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], partition=row_key_day("key"))
    table.upsert(rows((f"A|{DAY_MS}", 0, ""), (f"B|{2 * DAY_MS}", 0, "")))
    first_day_files = table.read(partitions=[1]).inputFiles()
    for version in range(1, FOLD_EVERY):
        table.upsert(rows((f"{'CA'[version % 2]}|{2 * DAY_MS}", version, "")))

    (compacted,) = table.read(partitions=[2]).inputFiles()
    assert sorted(table.read().inputFiles()) == [*first_day_files, compacted]
    assert [(r.key[0], r.version) for r in spark.read.parquet(compacted).collect()] == [
        ("A", 7),
        ("B", 0),
        ("C", 6),
    ]
    assert (
        "Exchange" not in get_physical_plan(table.read())
        and table.read(partitions=[3]).isEmpty()
    )


def test_partition_overwritten_with_no_rows_stays_empty(spark, rows, tmp_path):
    def open_table():
        return KeyedTable(spark, tmp_path, ["key"], partition=length("key"))

    open_table().upsert(rows(("a", 0, ""), ("bb", 0, ""), ("ccc", 0, "")))
    table = open_table()
    table.replace(table.read().limit(0), partitions=[1])
    for version in (1, 2, 3):
        table.replace(rows(("bb", version, "")), partitions=[2])
    assert_same_rows(open_table().read(), [("bb", 3, ""), ("ccc", 0, "")])


def test_summary_table_aggregates_exactly_once_across_replays_and_compactions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr("floorpulse.storage.tables.FOLD_EVERY", 2)
    table = SummaryTable(spark, tmp_path, ["key"], {"version": F.sum, "text": F.max})
    for label in "112334455":
        table.upsert(rows(("a", int(label), label), ("a", 10, "")), label)
    assert_same_rows(table.read(), [("a", 65, "5")])


def test_atomic_directory_does_not_delete_other_writers_files(spark, tmp_path):
    Folder(spark, tmp_path).write_json("note.json", {"a": 1})
    directory = Folder(spark, tmp_path)
    directory.write_json("note.json", {"a": 2})
    directory.discard("note.json")
    assert directory.read_json("note.json") == {"a": 1}


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    files = materialize(rows(("a", 1, "x"))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
