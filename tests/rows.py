"""Input row builders for tests. All devices, codes and values are synthetic."""

import os
import struct
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from floorpulse.sources.schemas import (
    METER_SCHEMA,
    NULL_BRANCH_KEY,
    REPORT_TAG_NAMES,
    MESSAGE_WIRE_SCHEMA,
    POINT_WIRE_SCHEMA,
    TABLE_SCHEMAS,
)

# 2024-03-10 00:00:00 UTC, the date of a US daylight saving time transition.
T0 = 1_710_028_800_000
SECOND, MINUTE, HOUR = 1000, 60_000, 3_600_000

_ids = count(1)


def at(ms: float) -> datetime:
    """Return the UTC timestamp `ms` milliseconds after T0."""
    return datetime.fromtimestamp(T0 // 1000, UTC) + timedelta(milliseconds=ms)


def time_text(ms: int) -> str:
    return at(ms).strftime("%Y-%m-%d %H:%M:%S")


def arrival(ms: float, **fields) -> dict:
    return {"msg_id": next(_ids), "arrived_at": at(ms), **fields}


def reading(
    ms: int, value: float | None, device="E1", point="TEMP", arrived=None, **fields
) -> dict:
    row = arrival(
        ms if arrived is None else arrived,
        uuid=f"{device}-{point}-{ms}",
        ts_ms=T0 + ms,
        device_eam_code=device,
        collection_point_code=point,
        collection_point_set="1",
        point_value=value,
    )
    return row | fields


def meter(meter_id: str | None = "M1", **measurements: float | None) -> dict:
    groups = {
        group.name: {name: measurements.get(name, 1.0) for name in group.dataType.names}
        for group in METER_SCHEMA.fields[1:]
    }
    return {"meterId": meter_id, **groups}


def report(
    ms: int, device="E1", state=1, production=0, flags=0, tags=None, **fields
) -> dict:
    default_tags = dict.fromkeys(REPORT_TAG_NAMES.split(), "x") | {
        "device_eam_code": device,
        "device_code": "D1",
    }
    metrics = {
        "status": {"machinestatus": state, "userstatus": flags},
        "production": production,
        "meters": fields.pop("meters", [meter()]),
    }
    row = {
        "uuid": f"{device}-{ms}",
        "timestamp": T0 + ms,
        "tags": default_tags | (tags or {}),
    }
    return row | {"metrics": metrics} | fields


def message(ms: int, points=None, device="E1", arrived=None, **fields) -> dict:
    row = arrival(
        ms if arrived is None else arrived,
        uuid=f"{device}-{ms}",
        ts_ms=T0 + ms,
        tags={"device_eam_code": device, "device_code": f"D-{device}"},
        metrics={"process": points or {"temp": "5"}},
    )
    return row | fields


def alarm(ms: int, alarm_id="A", device="E1", arrived=None, **fields) -> dict:
    row = arrival(
        ms if arrived is None else arrived,
        rule_rowkey=f"{device}|{alarm_id}",
        alarm_time=time_text(ms),
        keycode=device,
        alarm_id=alarm_id,
    )
    return row | fields


def make_poll_row(ms: int, **fields) -> dict:
    return {"row_id": next(_ids), "polled_at": at(ms), **fields}


def limit(ms: int, upper_limit: float | None, point_id="E1|TEMP", **fields) -> dict:
    return make_poll_row(ms, point_id=point_id, upper_limit=upper_limit, **fields)


def listed(ms: int, device="E1", point="TEMP") -> dict:
    return make_poll_row(ms, equipment=device, unique_id=point)


def avro(value, data_type: DataType, block_size: int | None = None) -> bytes:
    """Encode a value as Avro binary. With `block_size`, write arrays in size-prefixed blocks of that many items."""
    match data_type:
        case StructType():
            return b"".join(
                _encode_avro_field(value.get(field.name), field, block_size)
                for field in data_type
            )
        case ArrayType():
            items = [avro(item, data_type.elementType, block_size) for item in value]
            if block_size is None:
                return (
                    (_encode_zigzag(len(items)) if items else b"")
                    + b"".join(items)
                    + b"\0"
                )
            blocks = [
                items[start : start + block_size]
                for start in range(0, len(items), block_size)
            ]
            encoded_blocks = [
                _encode_zigzag(-len(block))
                + _encode_zigzag(sum(map(len, block)))
                + b"".join(block)
                for block in blocks
            ]
            return b"".join(encoded_blocks) + b"\0"
        case StringType():
            return _encode_zigzag(len(value.encode())) + value.encode()
        case DoubleType():
            return struct.pack("<d", value)
    return _encode_zigzag(value)


def sent_message(ms: int, device="E1", **fields) -> bytes:
    points = {"status": {"machinestatus": 1}, "process": {"temp": "5", "rpm": "7"}}
    metrics = dict.fromkeys(MESSAGE_WIRE_SCHEMA["metrics"].dataType.names, {}) | points
    return avro(
        message(ms, device=device, timestamp=T0 + ms, metrics=metrics) | fields,
        MESSAGE_WIRE_SCHEMA,
    )


def sent_point(ms: int, values: list[float | None], device="E1", **fields) -> bytes:
    points = [
        {"collection_point_code": "TEMP", "collection_point_set": "1", "value": value}
        for value in values
    ]
    return avro(
        message(ms, device=device, timestamp=T0 + ms, metrics={"points": points})
        | fields,
        POINT_WIRE_SCHEMA,
    )


def _encode_avro_field(value, field: StructField, block_size: int | None) -> bytes:
    if NULL_BRANCH_KEY not in field.metadata:
        return avro(value, field.dataType, block_size)
    null_index = field.metadata[NULL_BRANCH_KEY]
    return (
        _encode_zigzag(null_index)
        if value is None
        else _encode_zigzag(1 - null_index) + avro(value, field.dataType, block_size)
    )


def _encode_zigzag(number: int) -> bytes:
    unsigned = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while unsigned > 127:
        unsigned, low_bits = divmod(unsigned, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, unsigned])


def create_arrow_table(name: str, rows: list[dict] | pa.Table) -> pa.Table:
    if isinstance(rows, pa.Table):
        return rows
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def create_df(spark: SparkSession, name: str, rows: list[dict] | pa.Table) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        table = create_arrow_table(name, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return data_dir


def load(data_dir: Path, name: str) -> pa.Table:
    return pq.read_table(data_dir / f"{name}.parquet")


class Landing:
    """Landing directory for a table. Files are added in order, with modification times one second apart."""

    def __init__(self, parent_dir: Path, name: str):
        self.name = name
        self.folder = parent_dir / f"{name}.parquet"
        self.folder.mkdir(parents=True)
        self.path = str(self.folder)
        self._landed = count(1)

    def add(self, rows: list[dict] | pa.Table) -> "Landing":
        part_number = next(self._landed)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        staging_path = self.folder / ".landing"
        pq.write_table(create_arrow_table(self.name, rows), staging_path)
        os.utime(staging_path, (T0 // 1000 + part_number,) * 2)
        staging_path.rename(self.folder / f"part-{part_number:04d}.parquet")
        return self
