"""Test streaming job behavior beyond the main result: side outputs, counts and rule updates."""

import json
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from floorpulse.sources.files import stream_files
from floorpulse.sources.kafka import decode_messages
from floorpulse.sources.schemas import (
    JSON_MESSAGES_SCHEMA,
    POINT_READINGS_SCHEMA,
    REPORT_SCHEMA,
    POINT_WIRE_SCHEMA,
)
from floorpulse.storage import tables
from floorpulse.streaming import (
    alarms,
    archive,
    devices,
    points,
    readings,
    rule_state,
    windows,
)
from tests import rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    HOUR,
    MINUTE,
    SECOND,
    T0,
    Landing,
    arrival,
    at,
    limit,
    listed,
    message,
    reading,
    report,
)
from tests.threads import run_checks_concurrently


class FailingSink:
    def append(self, df, label):
        raise OSError("made-up outage")


@pytest.fixture
def landing(tmp_path):
    return lambda name: Landing(tmp_path, name)


@pytest.fixture
def make(spark, tmp_path):
    """Return a job factory that reuses the test's target and checkpoint directories to simulate restarts."""

    def build_job(job_class, source, **options):
        job_options = {"source": source, **options}
        kwargs = {
            name: value.path if isinstance(value, Landing) else value
            for name, value in job_options.items()
        }
        return job_class(
            spark, target=tmp_path / "target", progress=tmp_path / "progress", **kwargs
        )

    return build_job


def test_reports_are_loaded_or_rejected_with_reason(make, landing):
    two_meters = [rows.meter(activeEnergy=1.5), rows.meter(activeEnergy=9.0)]
    batch = [
        report(0, meters=two_meters),
        report(1, meters=[]),
        report(2, timestamp=-1),
        None,
    ]
    job = make(
        readings.ReadingsJob,
        landing("telemetry_batches").add([arrival(0, batch=batch)]),
    ).run()
    assert_same_rows(job.readings.read(), [("E1-0", "D1", "1", 1.5, 0, at(0))])
    rejects = job.rejects.read().select("position", "reason")
    assert_same_rows(rejects, [(2, "no_energy"), (3, "bad_time"), (4, "bad_time")])


def test_undecodable_payloads_are_quarantined_with_raw_bytes(make, landing):
    valid_payload = rows.avro(
        [report(0), report(1, meters=[])], ArrayType(REPORT_SCHEMA)
    )
    payloads = [
        arrival(0, payload=payload)
        for payload in (valid_payload, valid_payload[:-3], None)
    ]
    job = make(readings.AvroReadingsJob, landing("avro_batches").add(payloads)).run()
    assert_same_rows(
        job.quarantine.read().select("payload"), [(valid_payload[:-3],), (None,)]
    )
    assert (job.readings.read().count(), job.rejects.read().first().reason) == (
        1,
        "no_energy",
    )


def test_invalid_json_is_quarantined_with_raw_body(spark, make, landing):
    # Synthetic malformed and incomplete messages.
    reasons = {'{"cut": ': "not_an_object", '{"device_eam_code": "E1"}': "no_point"}
    source = landing("json_messages").add([arrival(0, body=body) for body in reasons])
    job = make(
        points.JsonPointJob, stream_files(spark, source.path, JSON_MESSAGES_SCHEMA)
    ).run()
    assert_same_rows(
        job.quarantine.read().select("body", "reason"), list(reasons.items())
    )


def test_stream_with_mismatched_schema_is_rejected(spark, make, landing):
    stream = stream_files(spark, landing("point_readings").path, POINT_READINGS_SCHEMA)
    with pytest.raises(ValueError, match="body is missing"):
        make(points.JsonPointJob, stream).run()


def test_new_checkpoint_appends_to_existing_target(spark, landing, tmp_path):
    source = landing("telemetry_batches").add([arrival(0, batch=[report(0)])])
    for checkpoint in ("first", "second"):
        job = readings.ReadingsJob(
            spark, source.path, tmp_path / "target", tmp_path / checkpoint
        ).run()
    assert job.readings.read().count() == 2


def test_windows_accept_late_messages_until_closed(make, landing):
    source = landing("device_messages")
    whitelist = landing("whitelist_polls").add([listed(0)])
    arrival_times = iter(range(100 * SECOND, HOUR, SECOND))

    def ingest_messages(*seconds, **fields):
        source.add(
            [
                message(second * SECOND, arrived=next(arrival_times), **fields)
                for second in seconds
            ]
        )
        job = make(
            archive.FanOutJob, source, whitelist_polls=whitelist, names=("only",)
        ).run()
        records = (
            job.outputs["only"]
            .read()
            .select((col("ts_ms") - T0) / SECOND, "seq", "closed")
        )
        return job, {int(second): rest for second, *rest in records.collect()}

    assert ingest_messages(20, 5, 35)[1] == {
        5: [1, False],
        20: [2, False],
        35: [1, False],
    }
    job, records = ingest_messages(12, 41, 8, 75)
    assert records == {
        **{5: [1, True], 12: [2, True], 20: [3, True]},
        **{35: [1, False], 41: [2, False], 75: [1, False]},
    }
    job, records_after_invalid = ingest_messages(0, ts_ms=None)
    assert records_after_invalid == records
    assert job.counts.read().groupBy().sum("messages", "invalid", "late").first() == (
        8,
        1,
        1,
    )


def test_running_job_applies_rule_updates_without_reprocessing_readings(make, landing):
    source = landing("point_readings")
    rules = landing("alarm_rule_polls").add([limit(0, 10.0)])
    job = make(
        alarms.AlarmJob,
        source.add([reading(1, 11.0), reading(2, 7.0)]),
        rule_polls=rules,
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        rules.add([limit(MINUTE, 5.0)])
        source.add([reading(2 * MINUTE, 6.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        json.loads(text)["current_value"]
        for (text,) in collect_sorted_rows(job.outbound.read())
    ) == [6, 11]


def test_last_valid_rules_persist_after_corrupt_poll_and_restart(make, landing):
    source = landing("point_readings")
    rules = landing("alarm_rule_polls").add([limit(0, 10.0)])
    make(alarms.AlarmJob, source.add([reading(1, 11.0)]), rule_polls=rules).run()
    (rules.folder / "broken.parquet").write_text("made-up garbage")
    job = make(alarms.AlarmJob, source.add([reading(2, 12.0)]), rule_polls=rules).run()
    assert job.outbound.read().count() == 2


def make_named_rule_poll(ms, device):
    return rows.make_poll_row(
        ms, equipment=device, unique_id="TEMP", upper_limit=Decimal(10)
    )


def mute(ms, device):
    times = {"startTime": rows.time_text(0), "endTime": rows.time_text(9 * HOUR)}
    return [
        rows.make_poll_row(ms, hash_key=f"mute:{device}", field_name=k, field_value=v)
        for k, v in times.items()
    ]


# Factories for a device's poll rows (by polled table) and for an input row that matches them (by feed).
POLL_FACTORIES = {
    "alarm_rule_polls": lambda ms, device: [limit(ms, 10.0, f"{device}|TEMP")],
    "named_rule_polls": lambda ms, device: [make_named_rule_poll(ms, device)],
    "whitelist_polls": lambda ms, device: [listed(ms, device)],
    "hash_polls": mute,
}
ROW_FACTORIES = {
    "point_readings": partial(reading, value=11.0),
    "device_messages": message,
    "alarm_records": rows.alarm,
}
POLLING_JOBS = {
    "alarms": (alarms.AlarmJob, "alarm_rule_polls", lambda job: job.outbound, {}),
    "sustained": (
        alarms.SustainedAlarmJob,
        "alarm_rule_polls",
        lambda job: job.alarms,
        {"streak": 1},
    ),
    "named": (alarms.NamedRuleJob, "named_rule_polls", lambda job: job.hits, {}),
    "mute": (alarms.MuteJob, "hash_polls", lambda job: job.muted, {}),
    "archive": (archive.ArchiveJob, "whitelist_polls", lambda job: job.archive, {}),
    "fan-out": (
        archive.FanOutJob,
        "whitelist_polls",
        lambda job: job.outputs["only"],
        {"names": ("only",)},
    ),
}


@pytest.fixture(scope="module")
def recoveries(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("recoveries")

    def run_recovery_scenario(name):
        job_class, table, get_output, options = POLLING_JOBS[name]
        source = Landing(root / name, job_class.feed)
        polls = Landing(root / name, table)
        options = options | {"rule_polls" if "rule" in table else table: polls.path}
        build_job = partial(
            job_class,
            spark,
            source.path,
            root / name / "target",
            root / name / "progress",
            **options,
        )

        def write_inputs(hour):
            polls.add(POLL_FACTORIES[table](hour * HOUR, f"E{hour}"))
            source.add(
                [ROW_FACTORIES[job_class.feed](hour * HOUR + MINUTE, device=f"E{hour}")]
            )

        write_inputs(1)
        query = build_job().start(every="100 milliseconds")
        try:
            query.processAllAvailable()
            (polls.folder / "broken.parquet").write_text("made-up garbage")
            write_inputs(2)
            query.processAllAvailable()
        finally:
            query.stop()
        write_inputs(3)
        return get_output(build_job().run()).read().count()

    yield from run_checks_concurrently(request, run_recovery_scenario)


@pytest.mark.parametrize("name", POLLING_JOBS)
def test_polls_after_corrupt_poll_apply_while_running_and_after_restart(
    recoveries, name
):
    assert recoveries[name].result() == 3


def test_entire_poll_is_skipped_until_corrupt_file_is_repaired(make, landing, caplog):
    source = landing("point_readings").add(
        [reading(2 * HOUR, 6.0), reading(2 * HOUR, 11.0)]
    )
    rules = landing("alarm_rule_polls").add([limit(0, 10.0)])
    poll_dir = rules.folder / "batch_label=poll-2"
    poll_dir.mkdir()
    pq.write_table(
        rows.create_arrow_table("alarm_rule_polls", [limit(HOUR, 5.0)]),
        poll_dir / "sound.parquet",
    )
    (poll_dir / "broken.parquet").write_text("made-up garbage")
    assert (
        make(alarms.AlarmJob, source, rule_polls=rules).run().outbound.read().count()
        == 1
    )
    assert "broken.parquet; skipping its poll" in caplog.text

    pq.write_table(
        rows.create_arrow_table("alarm_rule_polls", []), poll_dir / "broken.parquet"
    )
    source.add([reading(3 * HOUR, 6.0)])
    assert (
        make(alarms.AlarmJob, source, rule_polls=rules).run().outbound.read().count()
        == 2
    )


def test_archive_batch_runs_few_spark_jobs_without_caching(
    spark, make, sample_dir, monkeypatch
):
    monkeypatch.delattr(archive, "cached")
    source, polls = (
        str(sample_dir / f"{name}.parquet")
        for name in ("device_messages", "whitelist_polls")
    )
    query = make(archive.ArchiveJob, source, whitelist_polls=polls).start()
    query.awaitTermination()
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 15
    )


def test_keeps_latest_kafka_record_across_partitions_and_quarantines_bad_payloads(
    spark, make, tmp_path
):
    original = rows.sent_point(0, [1.0])
    correction = rows.sent_point(0, [2.0])
    records = [
        (original, 7, 900, at(0)),
        (correction, 1, 10, at(1)),
        (b"made-up garbage", 1, 11, at(2)),
    ]
    kafka_df = spark.createDataFrame(
        records, "value binary, partition int, offset long, timestamp timestamp"
    )
    kafka_df.coalesce(1).write.parquet(str(tmp_path / "topic"))
    topic = stream_files(spark, str(tmp_path / "topic"), kafka_df.schema)
    job = make(
        points.PointArchiveJob,
        decode_messages(topic, POINT_READINGS_SCHEMA, wire_type=POINT_WIRE_SCHEMA),
    ).run()
    assert_same_rows(job.archive.read().select("point_value"), [(2.0,)])
    assert_same_rows(
        job.quarantine.read().select("payload", "reason"),
        [(b"made-up garbage", "bad_avro")],
    )


def test_readings_are_not_processed_until_rules_are_loaded(make, landing, tmp_path):
    source = landing("point_readings").add([reading(1, 11.0)])
    with pytest.raises(StreamingQueryException):
        make(
            alarms.AlarmJob,
            source,
            rule_polls=str(tmp_path / "alarm_rule_polls.parquet"),
        ).run()
    job = make(
        alarms.AlarmJob,
        source,
        rule_polls=landing("alarm_rule_polls").add([limit(0, 10.0)]),
    ).run()
    assert job.outbound.read().count() == 1


def test_out_of_order_poll_is_merged_into_rule_history(make, landing):
    source = landing("point_readings").add([reading(0, 0.0)])
    rules = (
        landing("alarm_rule_polls").add([limit(0, 10.0)]).add([limit(2 * HOUR, 10.0)])
    )
    make(alarms.AlarmJob, source, rule_polls=rules).run()
    source.add([reading(MINUTE, 6.0), reading(HOUR, 7.0), reading(3 * HOUR, 8.0)])
    job = make(alarms.AlarmJob, source, rule_polls=rules.add([limit(HOUR, 5.0)])).run()
    assert [
        json.loads(text)["current_value"]
        for (text,) in collect_sorted_rows(job.outbound.read())
    ] == [7]


def test_outbound_and_log_stay_consistent_when_rules_change_during_outage(
    make, landing
):
    source = landing("point_readings").add(
        [reading(MINUTE, 11.0), reading(2 * MINUTE, 7.0)]
    )
    rules = landing("alarm_rule_polls").add([limit(0, 10.0)])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        make(alarms.AlarmJob, source, rule_polls=rules, log=FailingSink()).run()
    job = make(
        alarms.AlarmJob,
        source,
        rule_polls=rules.add([limit(1, 5.0)]),
        clock=lit(at(HOUR)),
    ).run()
    ((text,),) = collect_sorted_rows(job.outbound.read())
    assert_same_rows(job.log.read(), [(at(HOUR), text)])


def test_alarm_job_accepts_custom_condition(make, landing):
    point_sets = ["", "7", "10", None]
    source = landing("point_readings").add(
        [reading(1, None, collection_point_set=code) for code in point_sets]
    )
    rules = landing("alarm_rule_polls").add([limit(0, None)])
    job = make(alarms.AlarmJob, source, rule_polls=rules, condition=lit(True)).run()
    assert job.log.read().count() == 2


def test_streak_spanning_batches_raises_one_alarm(make, landing):
    source = landing("point_readings")
    records = [reading(ms, 11.0) for ms in range(1, 6)]
    for batch in (records[:1], records[1:2], records[2:4], records[4:]):
        source.add(batch)
    rules = landing("alarm_rule_polls").add([limit(0, 10.0)])
    job = make(
        alarms.SustainedAlarmJob, source, rule_polls=rules, files_per_batch=1
    ).run()
    alarms_df = job.alarms.read().select("msg_id", "first_msg_id")
    assert_same_rows(alarms_df, [(records[2]["msg_id"], records[0]["msg_id"])])


def test_silence_notice_opens_on_timeout_and_closes_on_next_report(make, landing):
    source = landing("telemetry_batches").add(
        [arrival(0, batch=[report(0)]), arrival(HOUR, batch=None)]
    )
    assert make(devices.SilenceJob, source).run().notices.read().isEmpty()
    job = make(devices.SilenceJob, source.add([arrival(HOUR + 1, batch=[])])).run()
    assert_same_rows(job.notices.read(), [("E1", at(0), None, HOUR + 1)])
    job = make(
        devices.SilenceJob, source.add([arrival(3 * HOUR, batch=[report(0)])])
    ).run()
    assert_same_rows(job.notices.read(), [("E1", at(0), at(3 * HOUR), 3 * HOUR)])


def test_late_reading_merges_two_sessions(make, landing):
    source = landing("point_readings").add([reading(0, 1.0), reading(10 * MINUTE, 1.0)])
    source.add([reading(0, 1.0, ts_ms=None)])
    assert make(windows.SessionJob, source).run().result().count() == 2
    source.add([reading(5 * MINUTE, 1.0, arrived=HOUR)])
    source.add([reading(9 * HOUR, 1.0), reading(0, 1.0, arrived=9 * HOUR)])
    job = make(windows.SessionJob, source).run()
    assert_same_rows(
        job.result(),
        [("E1", at(0), at(10 * MINUTE), 3), ("E1", at(9 * HOUR), at(9 * HOUR), 1)],
    )
    assert job.untimely_count() == 2


def test_far_future_timestamp_counts_as_untimely_and_does_not_close_windows(
    make, landing
):
    source = landing("point_readings").add(
        [reading(0, 1.0), reading(8 * HOUR, 9.0, arrived=1)]
    )
    source.add([reading(2, 2.0)]).add([reading(3, 6.0)])
    job = make(windows.WindowStatsJob, source, files_per_batch=1).run()
    assert_same_rows(job.result(), [("E1", "TEMP", at(0), 3, 1.0, 6.0, 3.0)])
    assert job.untimely_count() == 1


def test_out_of_order_source_files_cause_no_data_loss(make, landing):
    source = landing("point_readings")
    for ms in (5 * HOUR, 60 * HOUR, 0, 5 * HOUR):
        source.add([reading(ms, 1.0)])
    result = make(windows.WindowStatsJob, source, files_per_batch=1).run().result()
    assert_same_rows(
        result.select("window_start", "readings"),
        [(at(0), 1), (at(5 * HOUR), 2), (at(60 * HOUR), 1)],
    )


def test_sliding_windows_count_an_untimely_report_once(make, landing):
    source = landing("telemetry_batches").add(
        [arrival(0, batch=[report(0), report(2 * HOUR), None])]
    )
    assert make(windows.LineLoadJob, source).run().untimely_count() == 2


def test_untimely_readings_go_to_side_output_with_all_columns(make, landing):
    late_reading = reading(0, 2.0, arrived=HOUR + 1)
    job = make(
        points.DedupJob, landing("point_readings").add([reading(0, 1.0), late_reading])
    ).run()
    assert_same_rows(job.untimely.read(), [(*late_reading.values(), "untimely")])


def test_dedup_state_evicts_expired_keys_and_retains_recent_keys(
    spark, make, landing, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    source = landing("point_readings").add([reading(0, 1.0), reading(9 * HOUR, 2.0)])
    source.add([reading(10 * HOUR, 3.0)]).add(
        [reading(9 * HOUR, 4.0, arrived=10 * HOUR)]
    )
    job = make(points.DedupJob, source, files_per_batch=1, memory_ms=2 * HOUR).run()
    assert_same_rows(
        job.readings.read().select("point_value"), [(1.0,), (2.0,), (3.0,)]
    )
    assert (
        tables.KeyedTable(spark, job.state_path("delivered"), job.identity)
        .read()
        .count()
        == 2
    )


def test_named_rule_fields_follow_polled_table_schema(spark, make, tmp_path):
    polls = rows.create_df(
        spark, "named_rule_polls", [rows.make_poll_row(0, equipment="E1")]
    )
    polls.drop("direction").withColumn("owner", lit(7)).write.parquet(
        str(tmp_path / "polls")
    )
    fields = (
        make(rule_state.NamedRuleStateJob, str(tmp_path / "polls"))
        .run()
        .rules.read()
        .first()
        .fields
    )
    assert (
        fields["owner"] == "7"
        and fields["rule_name"] == ""
        and "direction" not in fields
    )
