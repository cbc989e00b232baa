"""Incremental tables produce the same result regardless of input batching, ordering or replay."""

import pytest
from pyspark.sql.functions import col

from floorpulse.incremental.archive import WideArchive
from floorpulse.incremental.readings import KeyedReadings
from floorpulse.incremental.rollups import PointRollups
from floorpulse.incremental.tag_history import TagHistory
from floorpulse.plans.definitions import load_sql_definitions
from floorpulse.sources.files import split_by_arrival_time, read_table
from floorpulse.storage.folders import Folder
from floorpulse.streaming.archive import ArchiveJob
from tests.compare import assert_matches_sql, assert_same_rows, stages_run
from tests.rows import (
    HOUR,
    MINUTE,
    Landing,
    arrival,
    at,
    create_df,
    listed,
    message,
    reading,
    report,
    write_tables,
)


@pytest.mark.parametrize(
    "table_class, feed, name",
    [
        (KeyedReadings, "telemetry_batches", "readings_merge"),
        (TagHistory, "telemetry_batches", "device_tag_history"),
        (PointRollups, "point_readings", "point_rollups"),
    ],
)
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, table_class, feed, name
):
    for remainder in (2, 0, 1, 0):
        table_class(spark, tmp_path).merge(
            read_table(spark, awkward_dir, feed).filter(f"msg_id % 3 = {remainder}")
        )
    assert_matches_sql(
        table_class(spark, tmp_path).read(), load_sql_definitions()[name], awkward_dir
    )


def test_split_by_arrival_time_preserves_row_count(spark, awkward_dir):
    readings_df = read_table(spark, awkward_dir, "point_readings")
    row_counts = [
        increment.count() for increment in split_by_arrival_time(readings_df, 4)
    ]
    assert len(row_counts) == 4 and sum(row_counts) == readings_df.count()


def test_invalid_reports_are_rejected_once(spark, tmp_path):
    batch = [
        report(0),
        report(1, uuid=""),
        report(2, meters=[]),
        report(3, production=None),
    ]
    increment = create_df(spark, "telemetry_batches", [arrival(0, batch=batch)])
    table = KeyedReadings(spark, tmp_path)
    table.merge(increment)
    table.merge(increment)
    rejects = table.rejects.read().select("position", "reason")
    assert_same_rows(rejects, [(2, "no_uuid"), (3, "no_energy"), (4, "no_production")])


def test_late_report_splits_validity_interval_and_correction_restores_it(
    spark, tmp_path
):
    history = TagHistory(spark, tmp_path)

    def merge_reports(**products_by_hour):
        batch = [
            report(int(hour[1:]) * HOUR, tags={"product_code": code})
            for hour, code in products_by_hour.items()
        ]
        history.merge(create_df(spark, "telemetry_batches", [arrival(0, batch=batch)]))
        return history.read().select("valid_from", "valid_to", "product_code")

    merge_reports(h0="A", h3="A", h9="A")
    assert_same_rows(
        merge_reports(h5="B"),
        [
            (at(0), at(5 * HOUR), "A"),
            (at(5 * HOUR), at(9 * HOUR), "B"),
            (at(9 * HOUR), None, "A"),
        ],
    )
    assert_same_rows(merge_reports(h5="A"), [(at(0), None, "A")])


def test_correction_recomputes_max_value(spark, tmp_path):
    rollups = PointRollups(spark, tmp_path)
    rollups.merge(
        create_df(spark, "point_readings", [reading(0, 99.0), reading(2 * HOUR, 3.0)])
    )
    rollups.merge(create_df(spark, "point_readings", [reading(0, 1.0)]))
    daily_df = (
        rollups.read()
        .filter("grain = 'day'")
        .select("samples", "max_value", "mean_value", "first_value")
    )
    assert_same_rows(daily_df, [(2, 3.0, 2.0, 1.0)])


def make_repeated_readings(spark, count, step_ms):
    """Build `count` readings with increasing IDs and values, spaced `step_ms` apart starting at noon."""
    repeated_df = spark.range(count, numPartitions=4).crossJoin(
        create_df(spark, "point_readings", [reading(12 * HOUR, 0.0)])
    )
    row_index = col("id")
    offsets = {
        "msg_id": row_index,
        "ts_ms": row_index * step_ms,
        "point_value": row_index,
    }
    return repeated_df.withColumns(
        {name: col(name) + offset for name, offset in offsets.items()}
    )


def test_merge_shuffles_new_readings_once_and_skips_unaffected_hours(
    spark, tmp_path, settings
):
    make_repeated_readings(spark, 20_000, step_ms=500).write.parquet(
        str(tmp_path / "readings")
    )
    afternoon_df = spark.read.parquet(str(tmp_path / "readings"))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rollups = PointRollups(spark, tmp_path / "rollups")
    rollups.merge(afternoon_df.withColumn("ts_ms", col("ts_ms") - 6 * HOUR))
    with stages_run(spark) as stages:
        rollups.merge(afternoon_df)
    assert 20_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 22_000
    assert_same_rows(
        rollups.read().filter("grain = 'day'").select("samples", "mean_value"),
        [(40_000, 9999.5)],
    )


def test_merge_deduplicates_before_shuffle_and_write(spark, tmp_path):
    rollups = PointRollups(spark, tmp_path)
    rollups.merge(create_df(spark, "point_readings", [reading(0, 1.0)]))
    with stages_run(spark) as stages:
        rollups.merge(make_repeated_readings(spark, 70_000, step_ms=0))
    assert (
        sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 100
    )
    assert_same_rows(
        rollups.read().filter("grain = 'day'").select("samples", "last_value"),
        [(2, 69_999.0)],
    )


def test_rollups_handle_nulls_duplicates_and_empty_increments_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("floorpulse.storage.tables.FOLD_EVERY", 2)
    # Synthetic invalid readings.
    invalid_rows = [
        reading(0, 1.0, device=None),
        reading(0, 1.0, point=""),
        reading(0, None),
        reading(0, 1.0, ts_ms=None),
    ]
    initial_rows = [
        reading(ms, 9.0)
        for ms in (0, MINUTE, HOUR, HOUR + MINUTE, 2 * HOUR, 3 * HOUR - 1)
    ]
    late_rows = [
        reading(1, 2.0),
        reading(MINUTE, 3.0),
        reading(MINUTE, float("nan")),
        reading(3 * HOUR - 2, 4.0),
    ]
    rollups = PointRollups(spark, tmp_path / "rollups")
    for increment in ([], initial_rows * 2, invalid_rows, late_rows * 2, initial_rows):
        rollups.merge(create_df(spark, "point_readings", increment))
    write_tables(tmp_path, point_readings=invalid_rows + initial_rows + late_rows)
    assert_matches_sql(
        rollups.read(), load_sql_definitions()["point_rollups"], tmp_path
    )


def test_latest_merge_overwrites_reading_with_same_id(spark, tmp_path):
    rollups = PointRollups(spark, tmp_path)
    for value in (5.0, 7.0, 3.0):
        rollups.merge(create_df(spark, "point_readings", [reading(0, value, msg_id=1)]))
        assert_same_rows(
            rollups.read().select("samples", "mean_value"), [(1, value)] * 3
        )


def test_partially_written_merge_can_be_retried_after_another_merge(
    spark, tmp_path, monkeypatch
):
    first, second, third = (
        create_df(spark, "point_readings", [reading(ms, float(ms))]) for ms in (1, 2, 6)
    )
    PointRollups(spark, tmp_path).merge(first)
    original_publish = Folder.publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "publish", publish_then_crash)
        PointRollups(spark, tmp_path).merge(second)
    for increment in (third, second):
        PointRollups(spark, tmp_path).merge(increment)
    assert_same_rows(
        PointRollups(spark, tmp_path).read().select("samples", "mean_value"),
        [(3, 3.0)] * 3,
    )


def test_backfill_repairs_a_streamed_archive(spark, tmp_path):
    point_values = {"temp": "5", "rpm": "7"}
    expired = message(-MINUTE, point_values, uuid="expired")
    history = [
        message(0, point_values, uuid="prompt"),
        message(5 * MINUTE, device="E2", uuid="delisted"),
        message(MINUTE, point_values, arrived=6 * MINUTE, uuid="late"),
    ]
    polls = [listed(-HOUR), listed(-HOUR, "E2"), listed(HOUR, "E1", "RPM")]
    source = Landing(tmp_path, "device_messages").add([expired, *history])
    whitelist = Landing(tmp_path, "whitelist_polls").add(polls)
    job_dirs = tmp_path / "out", tmp_path / "progress"
    ArchiveJob(spark, source.path, *job_dirs, whitelist_polls=whitelist.path).run()

    archive = WideArchive(spark, tmp_path / "out" / "archive")
    expected_streamed = [
        ("expired", "5", ""),
        ("prompt", "5", ""),
        ("delisted", "5", ""),
    ]
    assert_same_rows(archive.read().select("uuid", "temp", "rpm"), expected_streamed)
    for _ in range(2):
        archive.backfill(
            create_df(spark, "device_messages", history),
            create_df(spark, "whitelist_polls", polls),
        )
        expected_backfilled = [
            ("expired", "5", ""),
            ("prompt", "", "7"),
            ("late", "", "7"),
        ]
        assert_same_rows(
            archive.read().select("uuid", "temp", "rpm"), expected_backfilled
        )


def test_backfill_replaces_rekeyed_row_without_rewriting_other_partitions(
    spark, tmp_path
):
    old_message = message(-72 * HOUR)
    rekeyed = message(
        0, {"device_code": "D9", "temp": "5"}, tags={"device_eam_code": "E1"}
    )
    archive = WideArchive(spark, tmp_path)
    polls = [listed(0), listed(0, point="DEVICE_CODE")]
    archive.backfill(
        create_df(spark, "device_messages", [old_message, rekeyed]),
        create_df(spark, "whitelist_polls", polls),
    )
    old_files = archive.read([old_message["ts_ms"] // (24 * HOUR)]).inputFiles()

    archive.backfill(
        create_df(spark, "device_messages", [rekeyed]),
        create_df(spark, "whitelist_polls", [listed(1)]),
    )
    assert_same_rows(
        archive.read().select("uuid", "devicecode"),
        [(old_message["uuid"], "D-E1"), (rekeyed["uuid"], "")],
    )
    assert old_files and {*old_files} < {*archive.read().inputFiles()}
