"""Queries that standardize, order, whitelist and archive messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_keys, map_values

from floorpulse.operators import messages, wide_rows
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.plans.inputs import replay
from floorpulse.sources.files import read_table
from floorpulse.streaming.archive import (
    ArchiveJob,
    AvroArchiveJob,
    FanOutJob,
    LateMessageJob,
)
from floorpulse.streaming.points import PointArchiveJob


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all device messages through the whitelist and return the wide archive table."""
    return replay(
        ArchiveJob, spark, data_dir, whitelist_polls="whitelist_polls"
    ).archive.read()


def avro_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro device messages, stream them through the whitelist and return the wide archive table."""
    return replay(
        AvroArchiveJob, spark, data_dir, whitelist_polls="whitelist_polls"
    ).archive.read()


def standard_record_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out ordered, whitelisted standard records to three sinks and return their union, labelled by sink."""
    job = replay(FanOutJob, spark, data_dir, whitelist_polls="whitelist_polls")
    output_columns = [
        "msg_id",
        DEVICE_COLUMN,
        "window_start",
        "seq",
        "points",
        "blanked",
    ]
    outputs = [
        table.read().select(lit(name).alias("output"), *output_columns)
        for name, table in job.outputs.items()
    ]
    return reduce(DataFrame.union, outputs)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages the archive drops for arriving after their window closed, with their lateness."""
    late_df = replay(LateMessageJob, spark, data_dir).late.read()
    device = messages.tag(DEVICE_COLUMN).alias(DEVICE_COLUMN)
    return late_df.select("msg_id", device, "ts_ms", "window_end", "missed_by_ms")


def point_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert point readings and return the archive, whose row keys keep each series contiguous."""
    return replay(PointArchiveJob, spark, data_dir).archive.read()


def standardize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each device message to a standard record."""
    return _select_output_columns(
        messages.standardize(read_table(spark, data_dir, "device_messages"))
    )


def mask_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard records for whitelisted devices, including late ones, with unlisted points masked."""
    records = messages.standardize(read_table(spark, data_dir, "device_messages"))
    whitelist = messages.build_device_whitelist(
        read_table(spark, data_dir, "whitelist_polls")
    )
    return _select_output_columns(messages.apply_whitelist(records, whitelist))


def reorder_in_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank messages within each device's 30-second window by event time and by arrival order."""
    windowed_df = messages.assign_windows(
        read_table(spark, data_dir, "device_messages")
    )
    ordered_df = messages.reorder_in_windows(
        windowed_df.drop("metrics"), arrival_seq=messages.ARRIVAL_ORDER
    )
    return ordered_df.select(
        "msg_id", DEVICE_COLUMN, "window_start", "ts_ms", "seq", "arrival_seq"
    )


def reports_to_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert machine reports to wide rows of string columns based on their schema, one per row key."""
    return wide_rows.reports_to_wide_rows(
        read_table(spark, data_dir, "telemetry_batches")
    )


def _select_output_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "msg_id",
        "uuid",
        "ts_ms",
        DEVICE_COLUMN,
        "points",
        map_keys("metrics").alias("metric_names"),
        map_values("metrics").alias("metric_values"),
    )
