"""Streaming jobs that parse, archive and deduplicate point readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from floorpulse.functions.keys import PREFIX_DIGITS, row_key, row_key_day
from floorpulse.functions.times import (
    DAY_MS,
    HOUR_MS,
    is_valid_event_time,
    is_within_arrival_tolerance,
)
from floorpulse.functions.values import first_match, is_non_empty, is_finite
from floorpulse.operators.dedupe import earliest_per_key
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN, SERIES_KEYS
from floorpulse.sources.payloads import parse_json_readings
from floorpulse.storage.scratch import cached
from floorpulse.streaming.job import MicroBatch, StreamJob, route_rejects
from floorpulse.streaming.state import SeenKeys


@dataclass(kw_only=True)
class JsonPointJob(StreamJob):
    """Append JSON point messages of any shape to `points`, and invalid ones to `quarantine`."""

    feed = "json_messages"

    def __post_init__(self):
        self.points = self.append_table("points")

    def transform(self, stream: DataFrame) -> DataFrame:
        reject_conditions = {
            "not_an_object": ~col("is_object"),
            "no_device": ~is_non_empty(DEVICE_COLUMN),
            "no_point": ~is_non_empty(POINT_COLUMN),
            "bad_time": col("ts_ms").isNull(),
            "bad_value": ~is_finite("point_value"),
        }
        return (
            parse_json_readings(stream)
            .withColumn("reason", first_match(reject_conditions))
            .withColumn("body", when(col("reason").isNotNull(), col("body")))
            .drop("is_object")
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        def write_valid(valid_rows: DataFrame) -> None:
            self.points.append(valid_rows.drop("body"), batch.label)

        with cached(rows):
            route_rejects(rows, batch, self.quarantine, write_valid)


@dataclass(kw_only=True)
class PointArchiveJob(StreamJob):
    """Upsert readings into `archive` using a row key that hashes device and point together."""

    prefix_digits: int = PREFIX_DIGITS

    feed = "point_readings"

    def __post_init__(self):
        self.archive = self.keyed_table(
            "archive", ["rowkey"], ["msg_id"], row_key_day("rowkey")
        )
        self.rejects = self.append_table("rejects")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "reason", when(~is_valid_event_time("ts_ms"), "bad_time")
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        rowkey = row_key(
            DEVICE_COLUMN, "ts_ms", POINT_COLUMN, self.prefix_digits
        ).alias("rowkey")

        def write_valid(valid_rows: DataFrame) -> None:
            keyed_rows = valid_rows.select(
                rowkey, "msg_id", *SERIES_KEYS, "ts_ms", "point_value"
            )
            self.archive.upsert(keyed_rows, batch.label)

        route_rejects(rows, batch, self.rejects, write_valid)


@dataclass(kw_only=True)
class DedupJob(StreamJob):
    """Deduplicate on (uuid, event time), appending the first delivery of each to `readings`.

    Readings without a uuid cannot be identified as resends and are all kept. Readings whose event
    and arrival times differ by more than `tolerance_ms` go to `untimely`. Any remaining duplicate
    therefore arrives within twice that tolerance. Seen keys are retained for at least `memory_ms`.
    """

    tolerance_ms: int = HOUR_MS
    memory_ms: int = 7 * DAY_MS

    feed = "point_readings"
    identity = ["ts_ms", "sender_id"]

    def __post_init__(self):
        self.readings = self.append_table("readings")
        self.untimely = self.append_table("untimely")
        self._delivered = SeenKeys(self, "delivered", self.identity, self.memory_ms)

    def transform(self, stream: DataFrame) -> DataFrame:
        within_tolerance = is_within_arrival_tolerance(
            "ts_ms", "arrived_at", self.tolerance_ms
        )
        return stream.withColumn("reason", when(~within_tolerance, "untimely"))

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        sender_id = when(is_non_empty("uuid"), concat(lit("u"), "uuid")).otherwise(
            col("msg_id").cast("string")
        )

        def write_valid(valid_rows: DataFrame) -> None:
            unseen = self._delivered.unseen(
                valid_rows.withColumn("sender_id", sender_id)
            )
            deduplicated = earliest_per_key(
                unseen, self.identity, ["arrived_at", "msg_id"]
            )
            self.readings.append(deduplicated.select(*valid_rows.columns), batch.label)
            written = self.readings.read(batch.label)
            self._delivered.remember(written.withColumn("sender_id", sender_id), batch)

        route_rejects(rows, batch, self.untimely, write_valid)
