"""Deserialization of message payloads into typed feed rows."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from floorpulse.functions.times import parse_epoch
from floorpulse.functions.values import JSON_NUMBER_PATTERN, parse_number
from floorpulse.operators.flatten import leaf_columns
from floorpulse.operators.json_leaves import extract_json_leaves
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.sources.avro import decode_avro
from floorpulse.sources.schemas import ENVELOPE, UNDECODED

# Maps feed column names to producer field names where they differ.
SOURCE_FIELD_NAMES = {"ts_ms": "timestamp", "point_value": "value"}


def decode_payloads(
    messages: DataFrame,
    schema: StructType,
    encoding: str = "avro",
    wire_type: DataType | None = None,
) -> DataFrame:
    """Decode each message's `payload` into the feed `schema`, recording failures in `undecoded`.

    The non-envelope columns define the payload type: raw bytes, a string, or an array or struct
    encoded as "avro" or "json". Pass `wire_type` if the producer's schema differs from the feed's.
    """
    fields = [column for column in schema if column.name not in ENVELOPE]
    payload_type = StructType(fields) if len(fields) > 1 else fields[0].dataType
    content = col("content")
    text = col("payload").cast("string")
    if isinstance(payload_type, BinaryType | StringType):
        return messages.select(
            *ENVELOPE, col("payload").cast(payload_type).alias(fields[0].name)
        )
    if encoding == "avro":
        decoded = decode_avro("payload", wire_type or payload_type)
    elif encoding == "json":
        decoded = when(
            get_json_object(text, "$").isNotNull(),
            from_json(text, wire_type or payload_type),
        )
    else:
        raise ValueError(f"unknown encoding {encoding!r}")
    is_record = len(fields) > 1
    columns = (
        _extract_feed_columns(content, wire_type or payload_type, fields)
        if is_record
        else [content.alias(fields[0].name)]
    )
    decode_error = undecoded(content.isNull(), "payload", encoding).alias(UNDECODED)
    return messages.withColumn("content", decoded).select(
        *ENVELOPE, *columns, decode_error
    )


def undecoded(failed: Column, payload: str, encoding: str) -> Column:
    """Build a quarantine struct of the raw `payload` and `reason` where `failed` is true, otherwise null."""
    return when(failed, struct(payload, lit(f"bad_{encoding}"))).cast(
        "struct<payload: binary, reason: string>"
    )


def parse_json_readings(messages: DataFrame) -> DataFrame:
    """Extract point reading columns from any depth of each JSON `body` and add an `is_object` flag."""
    leaves = col("leaves")
    string_fields = ["uuid", *SERIES_KEYS, "collection_point_set"]
    fields = {
        "uuid": leaves["uuid"],
        "ts_ms": parse_epoch(leaves["timestamp"]),
        **{name: leaves[name] for name in string_fields},
        "point_value": parse_number(leaves["value"], JSON_NUMBER_PATTERN),
        "is_object": leaves.isNotNull(),
    }
    flattened_df = messages.withColumn(
        "leaves",
        extract_json_leaves("body", {*string_fields, *SOURCE_FIELD_NAMES.values()}),
    )
    return flattened_df.withColumns(fields).drop("leaves")


def _extract_feed_columns(
    record: Column, source_schema: StructType, fields: list[StructField]
) -> Iterator[Column]:
    """Yield feed columns from a source record, matching leaves by unqualified name and building maps from structs or maps."""
    leaves = leaf_columns(source_schema, record)
    for target_field in fields:
        name = target_field.name
        data_type = target_field.dataType
        if isinstance(data_type, MapType) and source_schema[name].dataType != data_type:
            yield from_json(to_json(record[name]), data_type).alias(name)
        else:
            leaf = leaves.get(name, leaves.get(SOURCE_FIELD_NAMES.get(name), lit(None)))
            yield leaf.try_cast(data_type).alias(name)
