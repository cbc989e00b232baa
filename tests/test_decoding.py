"""Flattening and decoding of nested records, JSON text, Avro bytes and Kafka records."""

import hashlib
import json
import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from floorpulse.operators.flatten import explode_batches, flatten_records
from floorpulse.operators.json_leaves import extract_json_leaves
from floorpulse.plans.archive.queries import reports_to_wide_rows
from floorpulse.plans.readings.queries import (
    avro_readings_load,
    flatten_json,
    json_point_load,
)
from floorpulse.sources.kafka import KafkaTopic, decode_messages
from floorpulse.sources.schemas import (
    DEVICE_MESSAGES_SCHEMA,
    INT,
    LONG,
    POINT_READINGS_SCHEMA,
    REPORT_SCHEMA,
    REPORT_TAG_NAMES,
    TELEMETRY_BATCHES_SCHEMA,
    TEXT,
    prune_schema,
    struct_type,
    validate_schema,
)
from tests import rows
from tests.compare import assert_same_rows, collect_sorted_rows, query_shared_view

BATCH_SCHEMA = ArrayType(REPORT_SCHEMA)
KAFKA_RECORD_SCHEMA = "value binary, partition int, offset long, timestamp timestamp"


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object, in source order."""


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=JsonObjectPairs,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def serialize_json(value):
    if type(value) is JsonObjectPairs:
        return "{%s}" % ",".join(
            f"{serialize_json(name)}:{serialize_json(item)}" for name, item in value
        )
    if type(value) is list:
        return "[%s]" % ",".join(serialize_json(item) for item in value)
    return (
        value if type(value) is RawJsonNumber else json.dumps(value, ensure_ascii=False)
    )


def reference_leaves(body):
    def unwrap_first_element(value):
        return value[0] if type(value) is list and value else value

    def walk(pairs):
        for name, value in pairs:
            inner = (
                parse_json(value) if type(value) is str else unwrap_first_element(value)
            )
            if type(inner) is JsonObjectPairs and inner:
                yield from walk(inner)
            elif value is not None:
                yield name, str(value if type(value) is str else serialize_json(value))

    root = unwrap_first_element(parse_json(body))
    return dict(walk(root)) if type(root) is JsonObjectPairs else {}


def test_batches_explode_to_numbered_rows(spark):
    schema = "id int, batch array<struct<x int>>"
    batches = spark.createDataFrame([(1, [(7,), (8,)]), (2, []), (3, None)], schema)
    assert_same_rows(explode_batches(batches), [(1, 1, 7), (1, 2, 8)])


def test_flatten_keeps_first_array_element_and_last_duplicate_field(spark):
    schema = (
        "a struct<x int, y int>, b array<struct<x int, z struct<w int>>>, c array<int>"
    )
    nested_rows = [((1, 2), [(3, (4,)), (5, (6,))], [7]), (None, [], None)]
    flat_df = flatten_records(spark.createDataFrame(nested_rows, schema))
    assert flat_df.columns == ["x", "y", "w", "c"]
    assert_same_rows(flat_df, [(3, 2, 4, [7]), (None, None, None, None)])


def test_extract_json_leaves(spark):
    body = '{"a":{"b":1.50},"c":[{"d":2},{"d":3}],"e":[1, 2],"t":"10:30","s":"{\\"b\\":\\"\\"}","n":null}'
    leaves = spark.range(1).select(extract_json_leaves(lit(body))).first()[0]
    assert leaves == {"b": "", "d": "2", "e": "[1,2]", "t": "10:30"}


def test_pathological_json_does_not_fail_task(spark):
    # Synthetic pathological payloads: deep nesting, an unpaired surrogate, and invalid UTF-8.
    nested_array = "[" * 900 + "]" * 900
    bodies = [
        f'{{"a":{nested_array}}}'.encode(),
        b"[" * 500_000,
        b'{"a":"\\ud800"}',
        b'{"a":"\xff"}',
    ]
    json_df = spark.createDataFrame([(body,) for body in bodies], "body binary")
    leaves = [
        row[0]
        for row in json_df.select(
            extract_json_leaves(col("body").cast("string"))
        ).collect()
    ]
    assert leaves == [{"a": nested_array}, None, {"a": "?"}, None]


def test_extracts_leaves_from_deeply_nested_json(spark):
    def nest_json(inner):
        return '{"a": [' * 6000 + inner + ", 1]}" * 6000

    inner_bodies = [
        '{"leaf": "]}\\"", "list": [1.0, {}]}',
        '{"leaf": NaN}',
        '{"leaf": [] []}',
        '{"leaf": 1]',
        '{"leaf": "1}',
    ]
    json_df = spark.createDataFrame(
        [(nest_json(inner),) for inner in inner_bodies], "body string"
    )
    leaves = [row[0] for row in json_df.select(extract_json_leaves("body")).collect()]
    assert leaves == [{"leaf": ']}"', "list": "[1.0,{}]"}, None, None, None, None]


def test_flatten_json(spark, data_dir):
    messages = rows.load(data_dir, "json_messages").to_pylist()
    expected = [
        (m["msg_id"], *leaf)
        for m in messages
        for leaf in reference_leaves(m["body"]).items()
    ]
    assert_same_rows(flatten_json(spark, str(data_dir)), expected)


def test_json_point_load(spark, data_dir):
    expected = []
    for message in rows.load(data_dir, "json_messages").to_pylist():
        get_leaf = reference_leaves(message["body"]).get
        codes = get_leaf("device_eam_code"), get_leaf("collection_point_code")
        is_number = (
            type(parse_json(get_leaf("value"))) is RawJsonNumber
            and get_leaf("value") == get_leaf("value").strip()
        )
        if (
            all(codes)
            and re.fullmatch(r"[1-9]\d{12}", get_leaf("timestamp", ""))
            and is_number
        ):
            fields = (
                get_leaf("uuid"),
                int(get_leaf("timestamp")),
                *codes,
                get_leaf("collection_point_set"),
            )
            expected.append((message["msg_id"], *fields, float(get_leaf("value"))))
    finite_rows = [row for row in expected if math.isfinite(row[-1])]
    assert_same_rows(json_point_load(spark, str(data_dir)), finite_rows)


def test_decodes_kafka_records_to_feed_schema(spark):
    batch, arrived_at = [rows.report(0)], rows.at(5)
    records = spark.createDataFrame(
        [(rows.avro(batch, BATCH_SCHEMA), 3, 2, arrived_at), (b"?", 0, 3, arrived_at)],
        KAFKA_RECORD_SCHEMA,
    )
    decoded_df = decode_messages(records, TELEMETRY_BATCHES_SCHEMA)
    validate_schema(decoded_df.schema, TELEMETRY_BATCHES_SCHEMA)
    undecoded = {"payload": b"?", "reason": "bad_avro"}
    msg_ids = [
        (rows.T0 + 5) * 10**25 + partition * 10**19 + offset
        for partition, offset in ((3, 2), (0, 3))
    ]
    assert_same_rows(
        decoded_df,
        [
            (msg_ids[0], arrived_at, batch, None),
            (msg_ids[1], arrived_at, None, undecoded),
        ],
    )

    body = b'{"uuid":"u","ts_ms":7,"metrics":{"g":{"temp":5.5}}}'
    records = spark.createDataFrame(
        [(body, 0, 0, arrived_at), (body[:-1], 0, 1, arrived_at)], KAFKA_RECORD_SCHEMA
    )
    message, truncated = (
        decode_messages(records, DEVICE_MESSAGES_SCHEMA, "json")
        .drop("msg_id", "arrived_at")
        .collect()
    )
    assert (
        message == ("u", 7, None, {"g": {"temp": "5.5"}}, None)
        and truncated.undecoded.reason == "bad_json"
    )


def test_decodes_custom_wire_schema_to_feed_schema(spark):
    def round_trip(value, wire_schema, feed_schema):
        records = spark.createDataFrame(
            [(rows.avro(value, wire_schema), 0, 0, rows.at(0))], KAFKA_RECORD_SCHEMA
        )
        return (
            decode_messages(records, feed_schema, wire_type=wire_schema)
            .drop("msg_id", "arrived_at", "undecoded")
            .first()
        )

    point_schema = struct_type(
        collection_point_code=TEXT, collection_point_set=INT, value=TEXT
    )
    wire_schema = struct_type(
        timestamp=LONG,
        tags=struct_type(device_eam_code=TEXT),
        metrics=struct_type(point=point_schema),
    )
    point = {"collection_point_code": "TEMP", "collection_point_set": 1, "value": "5.5"}
    value = {
        "timestamp": 7,
        "tags": {"device_eam_code": "E1"},
        "metrics": {"point": point},
    }

    assert round_trip(value, wire_schema, POINT_READINGS_SCHEMA) == (
        None,
        7,
        "E1",
        "TEMP",
        "1",
        5.5,
    )
    string_metrics = {"point": point | {"collection_point_set": "1"}}
    assert round_trip(value, wire_schema, DEVICE_MESSAGES_SCHEMA) == (
        None,
        7,
        value["tags"],
        string_metrics,
    )


def test_kafka_client_properties_are_passed_through():
    topic = KafkaTopic(
        "broker.example:9092", "alarms", {"security.protocol": "SASL_PLAINTEXT"}
    )
    assert topic.client_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_PLAINTEXT",
    }


def test_kafka_source_options_are_passed_through_without_a_prefix():
    options = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    actual = KafkaTopic(
        "broker.example:9092", "points", options=options
    ).source_options()
    assert actual == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "points",
        **options,
    }


def test_schema_validation_reports_all_mismatches():
    with pytest.raises(
        ValueError, match="arrived_at is missing; batch.uuid is missing"
    ):
        validate_schema(
            prune_schema(TELEMETRY_BATCHES_SCHEMA, {"msg_id", "timestamp"}),
            TELEMETRY_BATCHES_SCHEMA,
        )
    with pytest.raises(ValueError, match="a.b is string, not int"):
        validate_schema(
            struct_type(a=struct_type(b=TEXT)), struct_type(a=struct_type(b=INT))
        )


def test_reports_to_wide_rows(spark, data_dir):
    leaf_columns = ", ".join(
        [*REPORT_TAG_NAMES.split(), "machinestatus", "userstatus", "production"]
    )
    columns = (
        f"msg_id, position, device_code AS code, ts_ms, meters, uuid, {leaf_columns}"
    )
    elements = query_shared_view(
        "elements", data_dir, columns, "ts_ms >= 1e12 AND ts_ms < 1e13"
    )
    expected = {}
    for _, _, code, ts_ms, meters, uuid, *leaf_values in sorted(
        elements, key=lambda row: row[:2]
    ):
        prefix = (
            hashlib.md5(("null" if code is None else code).encode())
            .hexdigest()[:6]
            .upper()
        )
        cells = uuid, rows.time_text(ts_ms - rows.T0), *leaf_values
        string_values = ["" if value is None else str(value) for value in cells]
        expected[f"{prefix}|{ts_ms}"] = (
            *string_values,
            meters and [m and m["meterId"] for m in meters],
        )
    actual = {
        rowkey: (
            *string_values,
            [m and m.get("meterId") for m in json.loads(meters)] if meters else None,
        )
        for rowkey, *string_values, meters in collect_sorted_rows(
            reports_to_wide_rows(spark, str(data_dir))
        )
    }
    assert actual == expected
