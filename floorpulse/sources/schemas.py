"""Declared schemas for the message feeds and polled tables, plus schema traversal helpers."""

from collections.abc import Collection, Iterator

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# The leading columns of every feed, and an optional column for values that a source cannot decode.
ENVELOPE = ["msg_id", "arrived_at"]
UNDECODED = "undecoded"

# The type of `msg_id` when it encodes a timestamp, a partition and an offset.
LOG_POSITION_TYPE = DecimalType(38, 0)

# Field metadata key that marks an Avro union and holds the index of its null branch.
NULL_BRANCH_KEY = "avro_null_branch"


def struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _fields_of_type(data_type: DataType, names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), data_type)


def with_optional_leaves(schema: DataType) -> DataType:
    """Return the schema with every primitive field marked as the Avro union ["null", T]."""
    if isinstance(schema, ArrayType):
        return ArrayType(with_optional_leaves(schema.elementType))
    if not isinstance(schema, StructType):
        return schema
    metadata = [
        None if isinstance(f.dataType, StructType | ArrayType) else {NULL_BRANCH_KEY: 0}
        for f in schema
    ]
    return StructType(
        [
            StructField(f.name, with_optional_leaves(f.dataType), True, m)
            for f, m in zip(schema, metadata)
        ]
    )


def _feed_schema(**fields: DataType) -> StructType:
    return struct_type(msg_id=LONG, arrived_at=TimestampType(), **fields)


METER_SCHEMA = struct_type(
    meterId=TEXT,
    energy=struct_type(**_fields_of_type(DOUBLE, "activeEnergy apparentEnergy")),
    current=struct_type(**_fields_of_type(DOUBLE, "currentL1 currentL2 currentL3")),
    voltage=struct_type(
        **_fields_of_type(DOUBLE, "voltageL1L2 voltageL2L3 voltageL3L1")
    ),
    totalPower=struct_type(
        **_fields_of_type(
            DOUBLE, "totalActivePower totalReactivePower totalApparentPower"
        )
    ),
    powerFactor=struct_type(
        **_fields_of_type(
            DOUBLE, "powerFactorL1 powerFactorL2 powerFactorL3 powerFactorTotal"
        )
    ),
    unbalance=struct_type(
        **_fields_of_type(DOUBLE, "unbalanceVoltage unbalanceCurrent")
    ),
    others=struct_type(**_fields_of_type(DOUBLE, "air water")),
)

# The tags of a machine report, in wire order.
REPORT_TAG_NAMES = """
    base_code plant_code shop_code product_code proline_code op_code parallelop_code optype_code
    station_code substation_code workcr_code device_code device_eam_code machinetype_code
    oem_code spare_code
"""

REPORT_SCHEMA = struct_type(
    uuid=TEXT,
    timestamp=LONG,
    tags=struct_type(**_fields_of_type(TEXT, REPORT_TAG_NAMES)),
    metrics=struct_type(
        status=struct_type(machinestatus=INT, userstatus=INT),
        production=INT,
        meters=ArrayType(METER_SCHEMA),
    ),
)

MESSAGE_TAGS_SCHEMA = struct_type(
    **_fields_of_type(
        TEXT,
        "plant_code proline_code op_code device_code device_eam_code machinetype_code",
    )
)

# The tags and points of a device message that the wide archive keeps by default.
ARCHIVED_MESSAGE_SCHEMA = struct_type(
    uuid=TEXT,
    timestamp=LONG,
    tags=MESSAGE_TAGS_SCHEMA,
    metrics=struct_type(
        status=struct_type(machinestatus=TEXT, userstatus=TEXT),
        output=struct_type(production=TEXT),
        energy=struct_type(activeEnergy=TEXT),
        process=struct_type(
            **_fields_of_type(TEXT, "temp vibration oil_pressure rpm air")
        ),
    ),
)

# Default Avro writer schemas for single device messages and point readings.
MESSAGE_WIRE_SCHEMA = with_optional_leaves(
    struct_type(
        uuid=TEXT,
        timestamp=LONG,
        tags=MESSAGE_TAGS_SCHEMA,
        metrics=struct_type(
            status=struct_type(machinestatus=INT, userstatus=INT),
            output=struct_type(production=INT),
            energy=struct_type(activeEnergy=TEXT),
            process=struct_type(
                **_fields_of_type(TEXT, "temp Vibration oil_pressure rpm")
            ),
            cabinet=struct_type(note=TEXT),
        ),
    )
)
POINT_WIRE_SCHEMA = with_optional_leaves(
    struct_type(
        uuid=TEXT,
        timestamp=LONG,
        tags=struct_type(device_eam_code=TEXT, machinetype_code=TEXT),
        metrics=struct_type(
            points=ArrayType(
                struct_type(
                    collection_point_code=TEXT,
                    collection_point_set=TEXT,
                    value=DOUBLE,
                    unit=TEXT,
                )
            )
        ),
    )
)

TELEMETRY_BATCHES_SCHEMA = _feed_schema(batch=ArrayType(REPORT_SCHEMA))
AVRO_PAYLOADS_SCHEMA = _feed_schema(payload=BinaryType())
JSON_MESSAGES_SCHEMA = _feed_schema(body=TEXT)
DEVICE_MESSAGES_SCHEMA = _feed_schema(
    uuid=TEXT,
    ts_ms=LONG,
    tags=MapType(TEXT, TEXT),
    metrics=MapType(TEXT, MapType(TEXT, TEXT)),
)
POINT_READINGS_SCHEMA = _feed_schema(
    uuid=TEXT,
    ts_ms=LONG,
    **_fields_of_type(
        TEXT, "device_eam_code collection_point_code collection_point_set"
    ),
    point_value=DOUBLE,
)
ALARM_RECORDS_SCHEMA = _feed_schema(
    **_fields_of_type(TEXT, "rule_rowkey record_id alarm_system alarm_time keycode"),
    **_fields_of_type(TEXT, "alarm_id alarm_id_name alarm_level current_value"),
)

WHITELIST_POLLS_SCHEMA = struct_type(
    polled_at=TimestampType(), equipment=TEXT, unique_id=TEXT
)
HASH_POLLS_SCHEMA = struct_type(
    polled_at=TimestampType(), hash_key=TEXT, field_name=TEXT, field_value=TEXT
)
ALARM_RULE_POLLS_SCHEMA = struct_type(
    row_id=LONG,
    polled_at=TimestampType(),
    point_id=TEXT,
    upper_limit=DOUBLE,
    **_fields_of_type(TEXT, "alarm_system alarm_id alarm_id_name alarm_level"),
)
NAMED_RULE_POLLS_SCHEMA = struct_type(
    row_id=LONG,
    polled_at=TimestampType(),
    **_fields_of_type(TEXT, "equipment unique_id rule_name"),
    **_fields_of_type(DecimalType(12, 2), "lower_limit upper_limit"),
    **_fields_of_type(TEXT, "valid_from span_hours direction review_unit"),
    review_count=INT,
)

MAINTENANCE_EVENTS_SCHEMA = struct_type(
    event_id=LONG,
    device_eam_code=TEXT,
    started_at=TimestampType(),
    kind=TEXT,
    remark=TEXT,
)

TABLE_SCHEMAS = {
    "telemetry_batches": TELEMETRY_BATCHES_SCHEMA,
    "avro_batches": AVRO_PAYLOADS_SCHEMA,
    "avro_messages": AVRO_PAYLOADS_SCHEMA,
    "avro_points": AVRO_PAYLOADS_SCHEMA,
    "json_messages": JSON_MESSAGES_SCHEMA,
    "device_messages": DEVICE_MESSAGES_SCHEMA,
    "point_readings": POINT_READINGS_SCHEMA,
    "alarm_records": ALARM_RECORDS_SCHEMA,
    "whitelist_polls": WHITELIST_POLLS_SCHEMA,
    "hash_polls": HASH_POLLS_SCHEMA,
    "alarm_rule_polls": ALARM_RULE_POLLS_SCHEMA,
    "named_rule_polls": NAMED_RULE_POLLS_SCHEMA,
    "maintenance_events": MAINTENANCE_EVENTS_SCHEMA,
}


def leaf_paths(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every leaf field, depth first, recursing into structs only."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            for path, data_type in leaf_paths(field.dataType):
                yield (field.name, *path), data_type
        else:
            yield (field.name,), field.dataType


def prune_schema(schema: DataType, names: Collection[str]) -> DataType | None:
    """Prune a nested schema to the named fields and their parents, or return None if none match.

    Spark reads an entire array of structs once it is exploded for more than one field. Reading
    with a pruned schema avoids scanning the other leaf columns.
    """
    if isinstance(schema, ArrayType):
        element_type = prune_schema(schema.elementType, names)
        return None if element_type is None else ArrayType(element_type)
    if not isinstance(schema, StructType):
        return None
    fields = {
        f.name: f.dataType if f.name in names else prune_schema(f.dataType, names)
        for f in schema
    }
    selected_fields = {
        name: data_type for name, data_type in fields.items() if data_type is not None
    }
    return struct_type(**selected_fields) if selected_fields else None


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise ValueError if an expected field is missing or has the wrong type. Extra fields are allowed."""
    mismatches = list(_find_schema_mismatches(actual, expected, ()))
    if mismatches:
        raise ValueError(
            "input does not match its declared schema: " + "; ".join(mismatches)
        )


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual.simpleString() != expected.simpleString() and (path, actual) != (
        ("msg_id",),
        LOG_POSITION_TYPE,
    ):
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
