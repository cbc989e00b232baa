"""Tag history per asset, stored as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis

from floorpulse.functions.times import CALENDAR_END_MS, DAY_MS, epoch_day
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import (
    DELIVERY_ORDER,
    DEVICE_COLUMN,
    get_valid_reports,
)
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import KeyedTable

TRACKED_TAGS = ["device_code", "plant_code", "proline_code", "product_code"]
OBSERVATION_COLUMNS = [DEVICE_COLUMN, "ts_ms", *TRACKED_TAGS]


class TagHistory:
    """Stores one validity period per run of device reports with the same controller, line and product.

    A late report can split, shift or remove stored periods, so the reported tags are stored too. A
    merge rebuilds each affected device's history from its earliest new report onward and leaves
    the rest unchanged. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_columns = [DEVICE_COLUMN, "ts_ms"]
        day = epoch_day("ts_ms")
        self._reports = KeyedTable(
            spark,
            f"{path}/reports",
            key_columns,
            newest_by=DELIVERY_ORDER,
            partition=day,
        )
        self._periods = KeyedTable(spark, f"{path}/periods", key_columns)

    def merge(self, batches: DataFrame) -> None:
        new_reports = get_valid_reports(batches).select(
            *OBSERVATION_COLUMNS, *DELIVERY_ORDER
        )
        self._reports.upsert(new_reports)
        if not self._periods.exists():
            self._periods.upsert(_periods(self._reports.read()))
            return
        with cached(
            new_reports.groupBy(DEVICE_COLUMN).agg(F.min("ts_ms").alias("since_ms"))
        ) as affected_devices:
            self._rebuild(affected_devices)

    def _rebuild(self, affected_devices: DataFrame) -> None:
        start = col("ts_ms")
        end = col("end_ms")
        since = col("since_ms")
        earliest_ms = affected_devices.agg(F.min(since)).first()[0] or CALENDAR_END_MS
        recent_reports = self._reports.read(
            partitions=range(earliest_ms // DAY_MS, CALENDAR_END_MS // DAY_MS)
        )
        reports = lookup_join(
            recent_reports,
            affected_devices,
            [DEVICE_COLUMN],
            "left_semi",
            start >= since,
        )
        stored_periods = self._periods.read(
            lambda df: lookup_join(df, affected_devices, [DEVICE_COLUMN])
        )
        # Seed the rebuild with the period active just before the new reports, so earlier reports are not needed.
        seed_periods = stored_periods.filter(
            (start < since) & (end.isNull() | (end >= since))
        )
        rebuilt = _periods(
            reports.unionByName(
                seed_periods.select(*OBSERVATION_COLUMNS), allowMissingColumns=True
            )
        )
        self._periods.upsert(
            rebuilt, retract=stored_periods.filter(start >= since).drop("since_ms")
        )

    def read(self) -> DataFrame:
        return self._periods.read().select(
            DEVICE_COLUMN,
            timestamp_millis("ts_ms").alias("valid_from"),
            timestamp_millis("end_ms").alias("valid_to"),
            *TRACKED_TAGS,
        )


def _periods(reports: DataFrame) -> DataFrame:
    runs = Timeline([DEVICE_COLUMN]).runs(reports, same=TRACKED_TAGS).drop("run_end")
    return runs.withColumnsRenamed({"run_start": "ts_ms", "next_start": "end_ms"})
