"""Input and output helpers for named queries."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from floorpulse.operators.alarms import clean_alarms
from floorpulse.operators.reports import batch_schema, clean_reports
from floorpulse.operators.samples import clean_samples
from floorpulse.session import temporary_settings
from floorpulse.sources.files import split_by_arrival_time, read_table, table_path
from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import create_scratch_dir
from floorpulse.storage.tables import AppendTable
from floorpulse.streaming.job import StreamJob

NUM_INCREMENTS = 3
PARTITION_BYTES, MAX_PARTITIONS = 32 << 20, 50_000

Job = TypeVar("Job", bound=StreamJob)


def read_batches(spark: SparkSession, data_dir: str, *leaf_fields: str) -> DataFrame:
    """Read report batches with the report schema pruned to device, timestamp and `leaf_fields`."""
    return read_table(spark, data_dir, "telemetry_batches", batch_schema(*leaf_fields))


def read_reports(spark: SparkSession, data_dir: str, *leaf_fields: str) -> DataFrame:
    return clean_reports(read_batches(spark, data_dir, *leaf_fields))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_samples(read_table(spark, data_dir, "point_readings"))


def read_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_alarms(read_table(spark, data_dir, "alarm_records"))


def replay(
    job_class: type[Job], spark: SparkSession, data_dir: str, **side_inputs: str
) -> Job:
    """Replay a stored feed through a streaming job. `side_inputs` maps its other inputs to table names.

    Streaming state cannot be repartitioned adaptively, so the shuffle partition count is derived
    from the feed size unless the session already sets it.
    """
    scratch_dir = create_scratch_dir(spark, job_class.__name__)
    side_input_paths = {
        option: table_path(data_dir, name) for option, name in side_inputs.items()
    }
    source = table_path(data_dir, job_class.feed)
    size_based_partitions = min(
        Folder(spark, source).size() // PARTITION_BYTES, MAX_PARTITIONS
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, size_based_partitions)
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return job_class(
            spark,
            source,
            f"{scratch_dir}/target",
            f"{scratch_dir}/progress",
            **side_input_paths,
        ).run()


def merge_in_increments(
    table_class: type, feed: DataFrame, num_increments: int = NUM_INCREMENTS
) -> DataFrame:
    """Merge a stored feed into a new incremental table in consecutive arrival-time ranges."""
    spark = feed.sparkSession
    table = table_class(spark, create_scratch_dir(spark, table_class.__name__))
    for increment in split_by_arrival_time(feed, num_increments):
        table.merge(increment)
    return table.read()


def stored(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write `df` to a new table at `target` (a scratch directory by default) and read it back."""
    spark = df.sparkSession
    table = AppendTable(spark, target or create_scratch_dir(spark, name))
    if table.exists():
        raise FileExistsError(f"{target} already holds a table")
    table.append(df, name)
    return table.read()
