"""Machine reports streamed into the readings table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, DataType, StructType

from floorpulse.operators.flatten import explode_batches
from floorpulse.operators.reports import (
    READING_COLUMNS,
    READING_LEAVES,
    batch_schema,
    extract_readings,
)
from floorpulse.sources.avro import decode_avro
from floorpulse.sources.schemas import REPORT_SCHEMA, prune_schema
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import Sink
from floorpulse.streaming.job import MicroBatch, StreamJob, route_rejects


@dataclass(kw_only=True)
class ReadingsJob(StreamJob):
    """Append six typed fields per machine report to `readings`, and unusable reports to `rejects`.

    `readings` may be any sink, such as a `JdbcTable`; by default it is a Parquet table.
    """

    readings: Sink | None = None

    feed = "telemetry_batches"

    def __post_init__(self):
        self.readings = self.readings or self.append_table("readings")
        self.rejects = self.append_table("rejects")

    def schema(self) -> StructType:
        return batch_schema(*READING_LEAVES)

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_readings(explode_batches(stream))

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        def accept(sound: DataFrame) -> None:
            self.readings.append(sound.select(*READING_COLUMNS), batch.label)

        route_rejects(rows, batch, self.rejects, accept)


@dataclass(kw_only=True)
class AvroReadingsJob(StreamJob):
    """Decode Avro batches of reports into `readings`; undecodable payloads go to `quarantine`.

    `wire_type` describes a payload; `wire_type_of` derives it from an Avro schema. Readings keep
    the `msg_id` and `position` that they came from.
    """

    wire_type: DataType = field(default_factory=lambda: ArrayType(REPORT_SCHEMA))
    readings: Sink | None = None

    feed = "avro_batches"

    def __post_init__(self):
        self.readings = self.readings or self.append_table("readings")
        self.rejects = self.append_table("rejects")

    def transform(self, stream: DataFrame) -> DataFrame:
        wanted = prune_schema(self.wire_type, {"timestamp", *READING_LEAVES})
        decoded = stream.withColumn(
            "batch", decode_avro("payload", self.wire_type, wanted)
        )
        return decoded.withColumn(
            "payload", when(col("batch").isNull(), col("payload"))
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        def accept(sound: DataFrame) -> None:
            self.readings.append(
                sound.select("msg_id", "position", *READING_COLUMNS), batch.label
            )

        with cached(rows):
            self.quarantine.append(
                rows.filter(col("batch").isNull()).drop("batch"), batch.label
            )
            reports = extract_readings(explode_batches(rows.drop("payload")))
            route_rejects(reports, batch, self.rejects, accept)
