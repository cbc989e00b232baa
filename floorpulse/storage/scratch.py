"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from floorpulse.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="floorpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).new_scratch(prefix)


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows, truncating their lineage and preserving their partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, enabling column pruning and size statistics."""
    path = create_scratch_dir(rows.sparkSession, "table") + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that grouping or joining on it avoids a shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = create_scratch_dir(spark, "table") + "/rows"
    rows.write.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)
    bucketed = spark.table(table_name)
    # The table is external, so its files and the query plan stay valid after the catalog entry is dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files after the block so long-running jobs don't accumulate them."""
    spark = rows.sparkSession
    directory = Folder(spark, get_checkpoint_dir(spark))
    name = f"table-{uuid.uuid4().hex}"
    try:
        directory.publish(name, rows)
        yield spark.read.schema(rows.schema).parquet(directory / name)
    finally:
        directory.discard(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions and unpersist them on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
