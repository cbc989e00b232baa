"""Kafka sources and sinks. Requires the spark-sql-kafka package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct, to_json, unix_millis
from pyspark.sql.types import DataType, StructType

from floorpulse.sources.payloads import decode_payloads
from floorpulse.sources.schemas import LOG_POSITION_TYPE


@dataclass(frozen=True)
class KafkaTopic:
    """A topic with its brokers and further client properties, such as `security.protocol`.

    `options` are those of Spark's own source, such as `startingOffsets` (by default "latest"),
    `maxOffsetsPerTrigger`, `minPartitions` and `failOnDataLoss`.
    """

    servers: str
    topic: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    options: Mapping[str, str] = field(default_factory=dict)

    def client_options(self) -> dict[str, str]:
        client_config = {**self.properties, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in client_config.items()}

    def source_options(self) -> dict[str, str]:
        return {**self.client_options(), "subscribe": self.topic, **self.options}

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        encoding: str = "avro",
        wire_type: DataType | None = None,
    ) -> DataFrame:
        """Read the topic as a stream decoded to `schema`, for use as a job source; see `decode_messages`."""
        records = (
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )
        return decode_messages(records, schema, encoding, wire_type)

    def append(self, df: DataFrame, label: str) -> None:
        """Publish the `value` column if present, otherwise each row as JSON, without a message key.

        Delivery is at-least-once: replaying a batch publishes duplicates.
        """
        value = (
            col("value")
            if "value" in df.columns
            else to_json(struct("*")).alias("value")
        )
        writer = df.select(value).write.format("kafka").options(**self.client_options())
        writer.option("topic", self.topic).save()


def decode_messages(
    records: DataFrame,
    schema: StructType,
    encoding: str = "avro",
    wire_type: DataType | None = None,
) -> DataFrame:
    """Decode Kafka records into feed rows; see `decode_payloads`.

    `arrived_at` is the record timestamp, so the topic should use broker-assigned timestamps
    (`message.timestamp.type=LogAppendTime`). Offsets are not ordered across partitions,
    so `msg_id` is a decimal that concatenates the timestamp, partition and offset.
    """
    log_position = format_string(
        "%d%06d%019d", unix_millis("timestamp"), "partition", "offset"
    )
    payloads = records.select(
        log_position.cast(LOG_POSITION_TYPE).alias("msg_id"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )
    return decode_payloads(payloads, schema, encoding, wire_type)
