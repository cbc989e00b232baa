"""Base class for streaming jobs: sources, output tables, checkpointing and labelled micro-batches."""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime
from functools import cached_property
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from floorpulse.session import temporary_settings
from floorpulse.sources.files import stream_files
from floorpulse.sources.schemas import (
    ENVELOPE,
    TABLE_SCHEMAS,
    UNDECODED,
    validate_schema,
)
from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import AppendTable, KeyedTable, Sink

Source = str | DataFrame

_START_LOCK = threading.Lock()


class MicroBatch(NamedTuple):
    """A micro-batch's number and label. The label is stable on replay and unique across streams."""

    number: int
    label: str


@dataclass
class StreamJob(ABC):
    """A streaming job that can be stopped at any time and resumed without losing or duplicating rows.

    `source` is a landing directory for Parquet files, or any streaming DataFrame with the feed's
    columns. Outputs are written under `target`, and checkpoints and state under `progress`. A failed
    write fails the job, and the batch is replayed on restart.

    `source_options`, such as `maxBytesPerTrigger`, are passed to Spark's file source. Rows that
    arrived before `arrived_from` are skipped. Rows that a source marks as `undecoded` are written to
    `quarantine` with their raw bytes and the failure reason.
    """

    spark: SparkSession
    source: Source
    target: str
    progress: str
    _: KW_ONLY
    files_per_batch: int | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)
    arrived_from: datetime | None = None

    feed: ClassVar[str]
    # Lets adaptive execution coalesce and split the partitions of cached batches too.
    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }

    def schema(self) -> StructType:
        """Return the read schema, which defaults to the feed's full schema."""
        return TABLE_SCHEMAS[self.feed]

    @cached_property
    def quarantine(self) -> AppendTable:
        return self.append_table("quarantine")

    def input(self) -> DataFrame:
        """Return the input stream for `transform`."""
        return self.open(self.source, self.schema())

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations. Only filters and projections made here are pushed down."""
        return stream

    @abstractmethod
    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write one transformed micro-batch. Write outputs before updating the state they depend on."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "10 seconds"), or `availableNow` if unset."""
        progress_dir = Folder(self.spark, self.progress)
        progress_dir.write_json("stream.json", uuid.uuid4().hex[:12])
        stream_id = progress_dir.read_json("stream.json")
        stream = self.input()
        is_decoded = UNDECODED in stream.columns

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(batch_id, f"{stream_id}-{batch_id:09d}")
            (self._deliver_decoded if is_decoded else self.deliver)(rows, batch)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            (stream if is_decoded else self.transform(stream))
            .writeStream.option("checkpointLocation", progress_dir / "checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A stream copies the session's settings as it starts, so jobs must start one at a time.
        with _START_LOCK, temporary_settings(self.spark, self.settings):
            return writer.start()

    def run(self) -> Self:
        """Process all available data, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def open(self, source: Source, schema: StructType) -> DataFrame:
        if isinstance(source, DataFrame):
            validate_schema(source.schema, schema)
            passthrough = [
                column
                for column in source.schema
                if column.name in ("msg_id", UNDECODED)
            ]
            stream = source.to(
                StructType(
                    [
                        *{
                            column.name: column for column in (*schema, *passthrough)
                        }.values()
                    ]
                )
            )
        else:
            rate_limit = (
                {"maxFilesPerTrigger": str(self.files_per_batch)}
                if self.files_per_batch
                else {}
            )
            stream = stream_files(
                self.spark, str(source), schema, {**rate_limit, **self.source_options}
            )
        return (
            stream.filter(col("arrived_at") >= self.arrived_from)
            if self.arrived_from
            else stream
        )

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.target}/{name}")

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        partition: Column | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.target}/{name}", keys, newest_by, partition
        )

    def state_path(self, name: str) -> str:
        return f"{self.progress}/{name}"

    def _deliver_decoded(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Quarantine undecodable rows before `transform` can drop them. Cache to avoid decoding twice."""
        is_valid = col(UNDECODED).isNull()
        with cached(rows):
            self.quarantine.append(
                rows.filter(~is_valid).select(*ENVELOPE, f"{UNDECODED}.*"), batch.label
            )
            self.deliver(self.transform(rows.filter(is_valid).drop(UNDECODED)), batch)


def route_rejects(
    rows: DataFrame,
    batch: MicroBatch,
    rejects: Sink,
    write_valid: Callable[[DataFrame], None],
) -> None:
    """Append rows with a non-null `reason` to `rejects`, and pass the rest to `write_valid`.

    The rows are computed twice, which for a plain scan is cheaper than caching them.
    """
    is_valid = col("reason").isNull()
    rejects.append(rows.filter(~is_valid), batch.label)
    write_valid(rows.filter(is_valid).drop("reason"))
