"""Archive and alarm jobs that consume raw Avro and JSON payloads."""

import json
import math
import re

from floorpulse.operators.alarms import deserialize_alarms
from floorpulse.plans.alarms.queries import raw_alarm_dispatch
from floorpulse.plans.archive.queries import avro_archive_load
from floorpulse.storage.tables import AppendTable, KeyedTable
from floorpulse.streaming.alarms import RawAlarmJob
from floorpulse.streaming.archive import AvroArchiveJob
from tests import rows
from tests.compare import assert_same_rows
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
    sent_message,
    sent_point,
)


def test_raw_alarm_job_emits_alarms_and_quarantines_malformed_messages(spark, tmp_path):
    # Synthetic messages; the last one in each feed is intentionally malformed.
    payloads = [
        *(
            sent_point(1, values)
            for values in ([11.0, 1.0], [10.0, 99.0], [math.inf], [])
        ),
        b"\2",
    ]
    point = {
        "collection_point_code": "TEMP",
        "collection_point_set": 1,
        "value": "1.2e1",
    }
    bodies = [
        json.dumps(
            {"device_eam_code": "E1", "timestamp": T0 // 1000, "in": json.dumps(point)}
        ),
        "{",
    ]
    job = RawAlarmJob(
        spark,
        Landing(tmp_path, "avro_points")
        .add([arrival(9, payload=payload) for payload in payloads])
        .path,
        tmp_path / "target",
        tmp_path / "progress",
        json_source=Landing(tmp_path, "json_messages")
        .add([arrival(9, body=body) for body in bodies])
        .path,
        rule_polls=Landing(tmp_path, "alarm_rule_polls").add([limit(0, 10.0)]).path,
    ).run()
    alarms = deserialize_alarms(job.log.read(), "payload", job.layout)
    expected = [("avro", "E1-1", at(1), 11.0), ("json", None, None, 12.0)]
    assert_same_rows(
        alarms.select("feed", "record_id", "alarm_time", "current_value"), expected
    )
    assert_same_rows(
        job.quarantine.read().select("payload", "reason"),
        [(b"\2", "bad_avro"), (b"{", "bad_json")],
    )


def test_avro_archive_job_uses_custom_start_time_source_options_and_sinks(
    spark, tmp_path
):
    source = Landing(tmp_path, "avro_messages")
    source.add(
        [
            arrival(-MINUTE, payload=sent_message(-MINUTE)),
            arrival(0, payload=sent_message(5 * SECOND)),
        ]
    )
    source.add(
        [
            arrival(1, payload=sent_message(2 * SECOND)),
            arrival(2, payload=b"made-up garbage"),
        ]
    )
    wide_sink = KeyedTable(spark, tmp_path / "wide", ["rowkey"])
    compute_sink = KeyedTable(spark, tmp_path / "compute", ["msg_id"])
    job = AvroArchiveJob(
        spark,
        source.path,
        tmp_path / "target",
        tmp_path / "progress",
        whitelist_polls=Landing(tmp_path, "whitelist_polls").add([listed(-HOUR)]).path,
        source_options={"maxBytesPerTrigger": "1"},
        arrived_from=at(0),
        wide_rows=wide_sink,
        relational=AppendTable(spark, tmp_path / "relational"),
        compute=compute_sink,
    ).run()
    assert_same_rows(
        wide_sink.read().select("uuid", "temp", "rpm"),
        [("E1-5000", "5", ""), ("E1-2000", "5", "")],
    )
    assert_same_rows(
        compute_sink.read().select("uuid", "seq"), [("E1-2000", 1), ("E1-5000", 2)]
    )
    assert_same_rows(
        job.relational.read().select("uuid", "seq"), [("E1-2000", 1), ("E1-5000", 1)]
    )
    assert_same_rows(job.quarantine.read().select("payload"), [(b"made-up garbage",)])
    assert not job.archive.table.exists()
