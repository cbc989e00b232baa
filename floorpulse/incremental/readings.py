"""The readings table keyed by uuid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from floorpulse.functions.values import is_non_empty
from floorpulse.operators.flatten import explode_batches
from floorpulse.operators.reports import (
    DELIVERY_ORDER,
    READING_COLUMNS,
    extract_readings,
)
from floorpulse.storage.tables import KeyedTable

NUM_BUCKETS = 16


class KeyedReadings:
    """Stores the latest valid delivery of each uuid, so corrections overwrite earlier readings.

    Merges are idempotent and order-independent. The table is hash-partitioned by uuid into
    `num_buckets` buckets. The bucket count must not change after the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = NUM_BUCKETS):
        bucket = pmod(F.hash("uuid"), num_buckets)
        self.readings = KeyedTable(
            spark, f"{path}/readings", ["uuid"], DELIVERY_ORDER, partition=bucket
        )
        self.rejects = KeyedTable(spark, f"{path}/rejects", DELIVERY_ORDER)

    def merge(self, batches: DataFrame) -> None:
        reject_reason = when(is_non_empty("uuid"), col("reason")).otherwise("no_uuid")
        reports = extract_readings(explode_batches(batches)).withColumn(
            "reason", reject_reason
        )
        is_valid = col("reason").isNull()
        self.rejects.upsert(reports.filter(~is_valid))
        self.readings.upsert(
            reports.filter(is_valid).select(*READING_COLUMNS, *DELIVERY_ORDER)
        )

    def read(self) -> DataFrame:
        return self.readings.read().drop("position")
