"""Batch, streaming and incremental readers for Parquet tables."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from floorpulse.sources.schemas import TABLE_SCHEMAS
from floorpulse.storage.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the table path `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from `data_dir` using its declared schema, or a pruned `schema` if given."""
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a directory, oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .options(**options or {})
    )
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def split_by_arrival_time(feed: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    """Split a stored feed into up to `num_splits` consecutive arrival-time ranges of equal length."""
    arrived_at = col("arrived_at")
    min_us, max_us = feed.agg(
        *[unix_micros(agg_func(arrived_at)) for agg_func in (F.min, F.max)]
    ).first()
    if min_us is None:
        yield feed
        return
    step_us = (max_us - min_us) // num_splits + 1
    for start_us in range(min_us, max_us + 1, step_us):
        bounds = [
            timestamp_micros(lit(us)) for us in (start_us, start_us + step_us - 1)
        ]
        yield feed.filter(arrived_at.between(*bounds))
