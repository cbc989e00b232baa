"""Streaming jobs that raise and route alarms using rules that can change at runtime."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lag,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType

from floorpulse.functions.times import DAY_MS, MINUTE_US
from floorpulse.functions.values import is_finite
from floorpulse.operators import rules
from floorpulse.operators.alarms import (
    ALARM_SCHEMA,
    ALARM_WITH_FEED_SCHEMA,
    ALARM_PERIOD_MS,
    mute_versions,
    raise_alarms,
    serialize_alarms,
    with_alarm_period,
    with_mute_status,
)
from floorpulse.operators.ranking import rebalance_slices
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.operators.timeline import Timeline
from floorpulse.sources.payloads import decode_payloads, parse_json_readings, undecoded
from floorpulse.sources.schemas import (
    JSON_MESSAGES_SCHEMA,
    POINT_READINGS_SCHEMA,
    POINT_WIRE_SCHEMA,
    UNDECODED,
)
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import KeyedTable, Sink
from floorpulse.streaming.job import MicroBatch, Source, StreamJob, route_rejects
from floorpulse.streaming.state import PolledLookup, SeenKeys


def _build_alarm_rule_lookup(job: StreamJob, path: str) -> PolledLookup:
    return PolledLookup(
        job, "alarm_rule_polls", path, ["point_id"], rules.alarm_rule_versions
    )


@dataclass(kw_only=True)
class AlarmJob(StreamJob):
    """Match readings to alarm rules and write each alarm as JSON to `outbound` and `log`.

    `condition` is a predicate on the reading and rule columns; by default the value must exceed
    the rule's upper limit. `clock` provides the log timestamp. Both outputs accept any sink, such
    as a `KafkaTopic` or a `JdbcTable`, and default to Parquet tables.
    """

    rule_polls: str
    condition: Column | str | None = None
    clock: Column | None = None
    outbound: Sink | None = None
    log: Sink | None = None

    feed = "point_readings"
    layout = ALARM_SCHEMA

    def __post_init__(self):
        self.outbound = self.outbound or self.append_table("outbound")
        self.log = self.log or self.append_table("log")
        self._rules = _build_alarm_rule_lookup(self, self.rule_polls)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(rules.is_monitored())

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        matched = rules.match_rules(rows, self._rules.periods(batch))
        alarms = raise_alarms(matched, self.condition, self.layout)
        now = current_timestamp() if self.clock is None else self.clock
        with cached(serialize_alarms(alarms)) as payloads:
            self.outbound.append(payloads, batch.label)
            log_entries = payloads.select(
                now.alias("logged_at"), col("value").alias("payload")
            )
            self.log.append(log_entries, batch.label)


@dataclass(kw_only=True)
class RawAlarmJob(AlarmJob):
    """Decode Avro and JSON point messages, match them to alarm rules and emit the alarms.

    `source` provides Avro payloads of `wire_type`, and `json_source` arbitrary JSON bodies. Each
    alarm records its `feed`, "avro" or "json". Undecodable messages go to `quarantine`.
    """

    json_source: Source
    wire_type: DataType = field(default_factory=lambda: POINT_WIRE_SCHEMA)

    feed = "avro_points"
    layout = ALARM_WITH_FEED_SCHEMA

    def input(self) -> DataFrame:
        avro_readings = decode_payloads(
            super().input(), POINT_READINGS_SCHEMA, "avro", self.wire_type
        )
        json_readings = parse_json_readings(
            self.open(self.json_source, JSON_MESSAGES_SCHEMA)
        ).withColumn(UNDECODED, undecoded(~col("is_object"), "body", "json"))
        return avro_readings.select(lit("avro").alias("feed"), "*").union(
            json_readings.select(lit("json"), *avro_readings.columns)
        )


@dataclass(kw_only=True)
class NamedRuleJob(StreamJob):
    """Append every lower or upper limit breach of a point's named rules to `hits`."""

    rule_polls: str

    feed = "point_readings"

    def __post_init__(self):
        self.hits = self.append_table("hits")
        self._rules = PolledLookup(
            self,
            "named_rule_polls",
            self.rule_polls,
            rules.NAMED_RULE_KEYS,
            rules.named_rule_versions,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_id", "arrived_at", *SERIES_KEYS, "point_value")

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.hits.append(
            rules.named_rule_hits(rows, self._rules.periods(batch)), batch.label
        )


@dataclass(kw_only=True)
class SustainedAlarmJob(StreamJob):
    """Append a reading to `alarms` when its point reaches exactly `streak` consecutive breaches.

    Readings are evaluated in arrival order. The result depends only on the previous `streak`
    readings, so those are the only state stored per point.
    """

    rule_polls: str
    streak: int = 3

    feed = "point_readings"
    as_received = Timeline(
        ["point_id"], "arrival_us", ["msg_id"], slice_width=MINUTE_US
    )

    def __post_init__(self):
        self.alarms = self.append_table("alarms")
        self._rules = _build_alarm_rule_lookup(self, self.rule_polls)
        self._recent = KeyedTable(
            self.spark, self.state_path("recent"), ["point_id", "age"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(rules.is_monitored() & is_finite("point_value")).drop(
            "uuid", "ts_ms"
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        arrival_us = unix_micros("arrived_at").alias("arrival_us")
        flagged = rules.flag_limit_breaches(rows, self._rules.periods(batch))
        with cached(
            flagged.select("point_id", arrival_us, "msg_id", "point_value", "breach")
        ) as new_readings:
            readings = new_readings.withColumn("age", lit(0))
            if self._recent.exists():
                point_ids = new_readings.select("point_id").distinct()
                previous_readings = self._recent.read(
                    lambda df: df.join(point_ids, "point_id", "left_semi")
                )
                readings = readings.unionByName(previous_readings)
            self.alarms.append(self._completed_streaks(readings), batch.label)
            self._recent.upsert(self._newest(readings), batch.label)

    def _completed_streaks(self, readings: DataFrame) -> DataFrame:
        def build_streak_columns(window: WindowSpec) -> dict[str, Column]:
            completes_streak = col("breach") & ~lag("breach", self.streak, False).over(
                window
            )
            for offset in range(1, self.streak):
                completes_streak &= lag("breach", offset, False).over(window)
            first_msg_id = lag("msg_id", self.streak - 1).over(window)
            return {"first_msg_id": when(completes_streak, first_msg_id)}

        arrived_at = timestamp_micros("arrival_us").alias("arrived_at")
        is_new_alarm = col("first_msg_id").isNotNull() & (col("age") == 0)
        readings, timeline = rebalance_slices(readings, self.as_received)
        alarms = timeline.find_rows(
            readings, build_streak_columns, self.streak, is_new_alarm
        )
        return alarms.select(
            "msg_id", "point_id", arrived_at, "point_value", "first_msg_id"
        )

    def _newest(self, readings: DataFrame) -> DataFrame:
        """Return each point's latest `streak` readings. Spark applies this limit per task before shuffling."""
        newest_first = Window.partitionBy("point_id").orderBy(
            desc("arrival_us"), desc("msg_id")
        )
        ranked = readings.withColumn("age", row_number().over(newest_first))
        return ranked.filter(col("age") <= self.streak)


@dataclass(kw_only=True)
class MuteJob(StreamJob):
    """Route controller alarms to `delivered` or `muted` based on their devices' mute hashes.

    Alarms are deduplicated by `msg_id`, so replaying up to `memory_ms` of the feed is idempotent.
    """

    hash_polls: str
    memory_ms: int = 400 * DAY_MS

    feed = "alarm_records"

    def __post_init__(self):
        self.delivered = self.append_table("delivered")
        self.muted = self.append_table("muted")
        self._routed = SeenKeys(
            self, "routed", ["arrival_ms", "msg_id"], self.memory_ms
        )
        self._mutes = PolledLookup(
            self, "hash_polls", self.hash_polls, ["keycode"], mute_versions
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        arrival_cols = {"arrival_ms": unix_millis("arrived_at")}
        alarms = self._routed.unseen(rows.distinct().withColumns(arrival_cols)).drop(
            *arrival_cols
        )
        with cached(with_mute_status(alarms, self._mutes.periods(batch))) as routed:
            self.delivered.append(routed.filter(~col("muted")), batch.label)
            self.muted.append(routed.filter("muted"), batch.label)
            self._routed.remember(routed.withColumns(arrival_cols), batch)


@dataclass(kw_only=True)
class AlarmPeriodJob(StreamJob):
    """Upsert the period of the most recently received alarm for each rule key into `periods`."""

    period_ms: int = ALARM_PERIOD_MS

    feed = "alarm_records"

    def __post_init__(self):
        self.periods = self.keyed_table(
            "periods", ["rule_rowkey"], newest_by=["msg_id"]
        )
        self.rejects = self.append_table("rejects")

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_alarm_period(stream, self.period_ms)

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        def upsert_periods(valid_alarms: DataFrame) -> None:
            periods = valid_alarms.select(
                "rule_rowkey",
                col("record_id").alias("uuid"),
                "start_time",
                "end_time",
                "alarm_system",
                "alarm_id",
                "alarm_id_name",
                "msg_id",
            )
            self.periods.upsert(periods, batch.label)

        route_rejects(rows, batch, self.rejects, upsert_periods)
