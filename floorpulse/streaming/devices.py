"""Streaming jobs that track each device's latest state and periods of inactivity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    explode_outer,
    lead,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.types import StructType

from floorpulse.functions.times import HOUR_MS, floor_to_interval, millis_between
from floorpulse.functions.values import finite_or_null, is_non_empty
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.reports import (
    DELIVERY_ORDER,
    DEVICE_COLUMN,
    batch_schema,
    get_valid_reports,
)
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import KeyedTable
from floorpulse.streaming.job import MicroBatch, StreamJob


@dataclass(kw_only=True)
class DeviceStateJob(StreamJob):
    """Upsert each device's latest report, by event time, into `devices`."""

    feed = "telemetry_batches"
    copied = ["device_code", "product_code", "machinestatus", "production"]

    def __post_init__(self):
        self.devices = self.keyed_table(
            "devices", [DEVICE_COLUMN], ["report_time", *DELIVERY_ORDER]
        )

    def schema(self) -> StructType:
        return batch_schema(*self.copied, "activeEnergy")

    def transform(self, stream: DataFrame) -> DataFrame:
        return flatten_records(get_valid_reports(stream)).select(
            DEVICE_COLUMN,
            timestamp_millis("ts_ms").alias("report_time"),
            *self.copied,
            finite_or_null("activeEnergy").alias("active_energy"),
            *DELIVERY_ORDER,
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.devices.upsert(rows, batch.label)


@dataclass(kw_only=True)
class SilenceJob(StreamJob):
    """Record every period of device inactivity longer than `silence_ms` in `notices`.

    The feed's latest arrival time serves as the current time. A notice is created once the threshold
    is exceeded, extended as time advances, and closed by setting `heard_again` when the device
    reports again. The source must be ordered by `arrived_at`.
    """

    silence_ms: int = HOUR_MS

    feed = "telemetry_batches"

    def __post_init__(self):
        self.notices = self.keyed_table("notices", [DEVICE_COLUMN, "last_heard"])
        self._heard = KeyedTable(
            self.spark, self.state_path("heard"), [DEVICE_COLUMN], ["last_heard"]
        )

    def schema(self) -> StructType:
        return batch_schema()

    def transform(self, stream: DataFrame) -> DataFrame:
        # Keep batches without a device, since they still advance the latest arrival time.
        devices = explode_outer(array_distinct(f"batch.tags.{DEVICE_COLUMN}"))
        return stream.select(devices.alias(DEVICE_COLUMN), "arrived_at")

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        # Gaps within a bucket cannot exceed `silence_ms`, so only its first and last arrivals matter.
        bucket = floor_to_interval(
            unix_micros("arrived_at"), self.silence_ms * 1000
        ).alias("slot")
        buckets = rows.groupBy(DEVICE_COLUMN, bucket).agg(
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
        )
        with cached(buckets.drop("slot")) as new_activity:
            activity = (
                new_activity.unionByName(self._heard.read())
                if self._heard.exists()
                else new_activity
            )
            self.notices.upsert(self._silences(activity), batch.label)
            self._heard.upsert(new_activity, batch.label)

    def _silences(self, activity: DataFrame) -> DataFrame:
        device_window = Window.partitionBy(DEVICE_COLUMN).orderBy("last_heard")
        gap_end = coalesce("heard_again", activity.select(F.max("last_heard")).scalar())
        exceeds_threshold = (
            unix_micros("until") - unix_micros("last_heard") > self.silence_ms * 1000
        )
        return (
            activity.filter(is_non_empty(DEVICE_COLUMN))
            .withColumn("heard_again", lead("first_heard").over(device_window))
            .withColumn("until", gap_end)
            .filter(exceeds_threshold)
            .withColumn("silent_ms", millis_between("last_heard", "until"))
            .drop("first_heard", "until")
        )
