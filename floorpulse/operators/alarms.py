"""Transformations for alarms raised by rules or received from machine controllers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    struct,
    timestamp_millis,
    to_json,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from floorpulse.functions.times import (
    HOUR_MS,
    fill_event_time,
    format_event_time,
    ingest_seconds,
    is_valid_event_time,
    parse_alarm_time,
    parse_event_time,
    to_epoch_seconds,
)
from floorpulse.functions.values import (
    ColumnOrName,
    first_match,
    is_non_empty,
    or_blank,
)
from floorpulse.operators.joins import point_in_time_join
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.rules import exceeds, pivot_hash_versions
from floorpulse.sources.schemas import DOUBLE, LONG, TEXT, struct_type

ALARM_PERIOD_MS = 10 * HOUR_MS

ALARM_SCHEMA = struct_type(
    msg_id=LONG,
    rule_rowkey=TEXT,
    record_id=TEXT,
    alarm_system=TEXT,
    alarm_time=TimestampType(),
    keycode=TEXT,
    alarm_id=TEXT,
    alarm_id_name=TEXT,
    alarm_level=TEXT,
    current_value=DOUBLE,
)
ALARM_WITH_FEED_SCHEMA = StructType([*struct_type(feed=TEXT), *ALARM_SCHEMA])
RULE_TEXT_COLUMNS = ["alarm_system", "alarm_id", "alarm_id_name", "alarm_level"]


def raise_alarms(
    matched_readings: DataFrame,
    condition: Column | str | None = None,
    layout: StructType = ALARM_SCHEMA,
) -> DataFrame:
    """Return one alarm per matched reading that meets `condition` (default: exceeds its rule's upper limit)."""
    fields = {
        "rule_rowkey": col("point_id"),
        "record_id": col("uuid"),
        "alarm_time": timestamp_millis(
            when(is_valid_event_time("ts_ms"), col("ts_ms"))
        ),
        "keycode": col(DEVICE_COLUMN),
        "current_value": col("point_value"),
        **{name: or_blank(name) for name in RULE_TEXT_COLUMNS},
    }
    violations = matched_readings.filter(exceeds() if condition is None else condition)
    return violations.withColumns(fields).select(*layout.names)


def serialize_alarms(alarms: DataFrame) -> DataFrame:
    """Serialize each alarm to a JSON string in the `value` column."""
    return alarms.select(to_json(struct("*"), {"timeZone": "UTC"}).alias("value"))


def deserialize_alarms(
    df: DataFrame, column: str = "value", layout: StructType = ALARM_SCHEMA
) -> DataFrame:
    return df.select(from_json(column, layout).alias("alarm")).select("alarm.*")


def clean_alarms(records: DataFrame) -> DataFrame:
    """Drop invalid controller alarms and return distinct (`keycode`, `alarm_id`, `ts_ms`) rows."""
    return (
        records.filter(is_non_empty("keycode") & col("alarm_id").isNotNull())
        .select("keycode", "alarm_id", parse_alarm_time("alarm_time").alias("ts_ms"))
        .filter(col("ts_ms").isNotNull())
        .distinct()
    )


def normalized_times(records: DataFrame) -> DataFrame:
    """Return the alarm time per `msg_id` in three string formats, blank if the time is invalid."""
    timestamps = records.select(
        "msg_id", parse_alarm_time("alarm_time").alias("ms")
    ).distinct()
    formats = {
        "time_text": format_event_time("ms"),
        "epoch_seconds": to_epoch_seconds("ms"),
        "epoch_millis": col("ms"),
    }
    string_columns = [
        or_blank(expr.cast("string")).alias(name) for name, expr in formats.items()
    ]
    return timestamps.select("msg_id", *string_columns)


def fill_missing_event_times(
    records: DataFrame, clock: ColumnOrName | None = None
) -> DataFrame:
    """Return ingest and event times per `msg_id`; missing event times are `filled` with the ingest time.

    `clock` provides the ingest time and defaults to the current time.
    """
    return records.select(
        "msg_id",
        ingest_seconds(clock).alias("ingest_seconds"),
        fill_event_time("alarm_time", clock).alias("event_ms"),
        (~is_non_empty("alarm_time")).alias("filled"),
    ).distinct()


def with_alarm_period(
    records: DataFrame, period_ms: int = ALARM_PERIOD_MS
) -> DataFrame:
    """Add the alarm period's `start_time` and `end_time`, and a rejection `reason` for invalid records."""
    start_ms = parse_event_time("alarm_time")
    rejection_conditions = {
        "no_rule_key": ~is_non_empty("rule_rowkey"),
        "bad_time": start_ms.isNull(),
    }
    return records.withColumns(
        {
            "start_time": col("alarm_time"),
            "end_time": format_event_time(start_ms + period_ms),
            "reason": first_match(rejection_conditions),
        }
    )


def mute_versions(hash_polls: DataFrame) -> DataFrame:
    """Return each device's mute settings for every poll that contains them."""
    versions = pivot_hash_versions(
        hash_polls, "mute:", "keycode", ["startTime", "endTime", "reason"]
    )
    return versions.select(
        "keycode",
        "polled_at",
        parse_event_time("startTime").alias("mute_start_ms"),
        parse_event_time("endTime").alias("mute_end_ms"),
        "reason",
    )


def with_mute_status(records: DataFrame, mutes: DataFrame) -> DataFrame:
    """Add `alarm_at`, the `muted` flag and the mute `reason`, using the mute settings as of arrival time."""
    alarm_ms = col("alarm_ms")
    is_muted = (col("mute_start_ms") <= alarm_ms) & (alarm_ms < col("mute_end_ms"))
    timestamped = records.withColumn("alarm_ms", parse_alarm_time("alarm_time"))
    return point_in_time_join(timestamped, mutes, ["keycode"], "left").select(
        *records.columns,
        timestamp_millis(alarm_ms).alias("alarm_at"),
        coalesce(is_muted, lit(False)).alias("muted"),
        when(is_muted, col("reason")).alias("reason"),
    )
