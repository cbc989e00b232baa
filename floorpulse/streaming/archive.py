"""Streaming jobs that reorder device messages by event time, apply the whitelist and archive them.

These jobs expect their source to deliver messages in order of `arrived_at`.
"""

import uuid
from abc import abstractmethod
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from floorpulse.functions.keys import PREFIX_DIGITS
from floorpulse.functions.times import epoch_day
from floorpulse.incremental.archive import WideArchive
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.lateness import ALLOWED_LATENESS_MS, HighMark, LatenessPolicy
from floorpulse.operators.messages import (
    WINDOW_MS,
    apply_whitelist,
    assign_windows,
    get_whitelisted_points,
    group_points_by_device,
    reorder_in_windows,
    standardize,
    tag,
    tumbling_window_start,
)
from floorpulse.operators.ranking import group_sizes
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.sources.payloads import decode_payloads
from floorpulse.sources.schemas import (
    ARCHIVED_MESSAGE_SCHEMA,
    DEVICE_MESSAGES_SCHEMA,
    MESSAGE_WIRE_SCHEMA,
)
from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import briefly_materialized, cached
from floorpulse.storage.tables import KeyedSink, Sink
from floorpulse.streaming.job import MicroBatch, StreamJob
from floorpulse.streaming.state import BatchMetadataLog, PolledLookup


@dataclass(kw_only=True)
class _WindowedMessageJob(StreamJob):
    """Base job for tumbling windows that close `allowance_ms` of event time after their end."""

    window_ms: int = WINDOW_MS
    allowance_ms: int = ALLOWED_LATENESS_MS

    feed = "device_messages"

    def __post_init__(self):
        self._marks = BatchMetadataLog(self, "high_marks")

    def _lateness(self, batch: MicroBatch) -> LatenessPolicy:
        return LatenessPolicy(
            self.window_ms,
            self.allowance_ms,
            HighMark(**self._marks.before(batch) or {}),
        )


@dataclass(kw_only=True)
class LateMessageJob(_WindowedMessageJob):
    """Append messages that arrive after their window closes to `late`, in full, for reprocessing."""

    def __post_init__(self):
        super().__post_init__()
        self.late = self.append_table("late")

    def transform(self, stream: DataFrame) -> DataFrame:
        return assign_windows(stream, self.window_ms)

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        policy = self._lateness(batch)
        self.late.append(policy.late_messages(rows), batch.label)
        self._marks.put(batch, asdict(policy.earlier.advanced(rows)))


@dataclass(kw_only=True)
class _OrderedRecordJob(_WindowedMessageJob):
    """Convert messages to ordered, whitelisted standard records and count the dropped messages.

    Records are emitted immediately. While their window is open they are also buffered and re-emitted
    with each batch, so that `seq` accounts for out-of-order arrivals; `closed` marks the final version.
    The outputs are therefore complete after every batch, and no flush is needed when a feed ends.

    `relational` and `compute` are caller-provided sinks for the records. A sink that can `upsert` by
    `msg_id` receives every version. An append-only sink, such as a `JdbcTable` or a `KafkaTopic`,
    receives only the first version of each record.
    """

    whitelist_polls: str
    relational: Sink | KeyedSink | None = None
    compute: Sink | KeyedSink | None = None

    def __post_init__(self):
        super().__post_init__()
        self.counts = self.append_table("counts")
        sinks = {"relational": self.relational, "compute": self.compute}
        self.outputs = {name: sink for name, sink in sinks.items() if sink is not None}
        self._open_windows = Folder(
            self.spark, self.state_path("open_windows/messages")
        )
        self._open_names = BatchMetadataLog(self, "open_windows/names")
        self._whitelist = PolledLookup(
            self,
            "whitelist_polls",
            self.whitelist_polls,
            keys=[DEVICE_COLUMN, "point"],
            versions=lambda polls: get_whitelisted_points(polls).withColumnRenamed(
                "point_listed_at", "polled_at"
            ),
        )

    @abstractmethod
    def emit(self, records: DataFrame, batch: MicroBatch) -> None:
        """Write standard records. Those from the current batch are flagged `is_new`."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("window_ms", tumbling_window_start(self.window_ms))

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        policy = self._lateness(batch)
        observation = Observation()
        with briefly_materialized(
            policy.closings(rows).observe(observation, *policy.reach())
        ) as window_closings:
            watermark = policy.earlier.raised(**observation.get)
            self._marks.put(batch, asdict(watermark))
            messages = self._with_kept_back(policy.flag(rows, window_closings), batch)
            messages = messages.withColumn(
                "closed", policy.closing_mark() <= watermark.settled_ms
            )
            sizes = self._keep_back_and_count(messages, batch)
            ordered = reorder_in_windows(
                messages.filter(~col("late")).drop("late"), sizes
            )
            points = self._whitelist.periods(batch).withColumnRenamed(
                "valid_from", "point_listed_at"
            )
            self.emit(
                apply_whitelist(standardize(ordered), group_points_by_device(points)),
                batch,
            )

    def _with_kept_back(self, messages: DataFrame, batch: MicroBatch) -> DataFrame:
        new_messages = messages.withColumn("is_new", lit(True))
        buffer_name = self._open_names.before(batch)
        if buffer_name is None:
            return new_messages
        buffered = messages.sparkSession.read.schema(messages.schema).parquet(
            self._open_windows / buffer_name
        )
        return new_messages.unionByName(buffered.withColumn("is_new", lit(False)))

    def _keep_back_and_count(self, messages: DataFrame, batch: MicroBatch) -> list[int]:
        """Buffer messages in open windows, computing the batch counts and `group_sizes` in the same pass."""
        is_late = col("late")
        observation = Observation()
        buffer_name = uuid.uuid4().hex
        count_conditions = {
            "messages": col("is_new"),
            "invalid": is_late.isNull(),
            "late": is_late,
        }
        observed = messages.observe(
            observation,
            *[
                count_if(condition).alias(metric)
                for metric, condition in count_conditions.items()
            ],
            group_sizes([tag(DEVICE_COLUMN), "window_ms"]).alias("sizes"),
        )
        self._open_windows.publish(
            buffer_name, observed.filter(~is_late & ~col("closed"))
        )
        self._open_names.put(batch, buffer_name)
        for stale in {*self._open_windows.names()} - {
            self._open_names.before(batch),
            self._open_names.of(batch),
        }:
            self._open_windows.discard(stale)
        counts = [
            lit(observation.get[metric]).cast("long").alias(metric)
            for metric in count_conditions
        ]
        self.counts.append(
            self.spark.range(1, numPartitions=1).select(*counts), batch.label
        )
        return observation.get["sizes"]


def _fan_out(
    records: DataFrame, sinks: Collection[Sink | KeyedSink], batch: MicroBatch
) -> None:
    output_records = records.drop("names", "values", "window_ms")
    for sink in sinks:
        if isinstance(sink, KeyedSink):
            sink.upsert(output_records.drop("is_new"), batch.label)
        else:
            sink.append(output_records.filter("is_new").drop("is_new"), batch.label)


@dataclass(kw_only=True)
class ArchiveJob(_OrderedRecordJob):
    """Upsert on-time messages from whitelisted devices into `archive`, in the wide `layout`.

    If `wide_rows` is set to a sink that upserts by `rowkey`, the rows are written there instead.
    """

    layout: StructType = field(default_factory=lambda: ARCHIVED_MESSAGE_SCHEMA)
    prefix_digits: int = PREFIX_DIGITS
    wide_rows: KeyedSink | None = None

    def __post_init__(self):
        super().__post_init__()
        self.archive = WideArchive(
            self.spark, f"{self.target}/archive", self.layout, self.prefix_digits
        )

    def emit(self, records: DataFrame, batch: MicroBatch) -> None:
        with cached(records) if self.outputs else nullcontext():
            if self.wide_rows is None:
                self.archive.upsert(records, batch.label)
            else:
                latest_rows = latest_per_key(
                    self.archive.widen(records), ["rowkey"], ["msg_id"]
                )
                self.wide_rows.upsert(latest_rows, batch.label)
            _fan_out(records, self.outputs.values(), batch)


@dataclass(kw_only=True)
class AvroArchiveJob(ArchiveJob):
    """Decode Avro device messages and archive them; undecodable payloads go to `quarantine`.

    `layout` is the payload schema, which also determines the wide columns.
    """

    layout: StructType = field(default_factory=lambda: MESSAGE_WIRE_SCHEMA)

    feed = "avro_messages"

    def input(self) -> DataFrame:
        return decode_payloads(
            super().input(), DEVICE_MESSAGES_SCHEMA, "avro", self.layout
        )


@dataclass(kw_only=True)
class FanOutJob(_OrderedRecordJob):
    """Write the same ordered, whitelisted standard records to multiple `outputs`.

    Each entry in `names` without a caller-provided sink defaults to a keyed Parquet table.
    """

    names: tuple[str, ...] = ("archive", "relational", "compute")

    def __post_init__(self):
        super().__post_init__()
        tables = {
            name: self.keyed_table(name, ["msg_id"], partition=epoch_day("ts_ms"))
            for name in self.names
        }
        self.outputs = tables | self.outputs

    def emit(self, records: DataFrame, batch: MicroBatch) -> None:
        with cached(records.drop("names", "values")) as output_records:
            _fan_out(output_records, self.outputs.values(), batch)
