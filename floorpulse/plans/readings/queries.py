"""Queries that load and flatten machine reports and point messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from floorpulse.functions import values
from floorpulse.incremental.readings import KeyedReadings
from floorpulse.operators import json_leaves
from floorpulse.operators.flatten import explode_batches, flatten_records
from floorpulse.operators.reports import (
    DELIVERY_ORDER,
    DEVICE_COLUMN,
    READING_LEAVES,
    explode_reports,
    get_invalid_reports,
)
from floorpulse.plans.inputs import merge_in_increments, read_batches, replay, stored
from floorpulse.sources.files import read_table, table_path
from floorpulse.streaming.points import JsonPointJob
from floorpulse.streaming.readings import AvroReadingsJob, ReadingsJob


def readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all report batches into the readings table and return it."""
    return replay(ReadingsJob, spark, data_dir).readings.read()


def avro_readings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and decode all Avro payloads into the readings table and return it."""
    return replay(AvroReadingsJob, spark, data_dir).readings.read()


def json_point_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all JSON messages into the typed point table and return it."""
    return replay(JsonPointJob, spark, data_dir).points.read().drop("arrived_at")


def readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all batches into the readings table keyed by `uuid` and return it."""
    return merge_in_increments(
        KeyedReadings, read_batches(spark, data_dir, *READING_LEAVES)
    )


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each machine report to one typed column per leaf field, keeping only its first meter."""
    batches = read_table(spark, data_dir, "telemetry_batches").drop("arrived_at")
    return flatten_records(explode_batches(batches))


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each JSON message into leaf field names and string values."""
    return json_leaves.flatten_json(
        read_table(spark, data_dir, "json_messages").drop("arrived_at")
    )


def status_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's status word as a binary string."""
    reports = explode_reports(read_batches(spark, data_dir, "userstatus"))
    bits = values.status_bits("userstatus").alias("bits")
    return reports.select(*DELIVERY_ORDER, DEVICE_COLUMN, "userstatus", bits)


def report_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one row per report and failed check, and quarantine the full invalid reports at `target`."""
    batches = spark.read.parquet(table_path(data_dir, "telemetry_batches"))
    quarantine = stored(get_invalid_reports(batches), "quarantine", target)
    return quarantine.select(
        *DELIVERY_ORDER, explode("problems").alias("problem"), f"tags.{DEVICE_COLUMN}"
    )
