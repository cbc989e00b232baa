"""Persisted state of polled rule tables. Keys accumulate: a later poll never deletes one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.types import StructType

from floorpulse.functions.keys import whitelist_key
from floorpulse.functions.times import DAY_MS
from floorpulse.operators.rules import POLL_ORDER, to_keyed_rule_records
from floorpulse.storage.scratch import cached
from floorpulse.streaming.job import MicroBatch, StreamJob
from floorpulse.streaming.state import SeenKeys


@dataclass(kw_only=True)
class AlarmRuleStateJob(StreamJob):
    """Upsert the latest polled alarm rule for each point into `rules`."""

    feed = "alarm_rule_polls"

    def __post_init__(self):
        self.rules = self.keyed_table("rules", ["point_id"], newest_by=POLL_ORDER)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.fillna("")

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.rules.upsert(rows, batch.label)


@dataclass(kw_only=True)
class NamedRuleStateJob(StreamJob):
    """Upsert the latest polled version of each named rule into `rules`, with all columns as strings."""

    feed = "named_rule_polls"

    def __post_init__(self):
        self.rules = self.keyed_table("rules", ["rule_key"], newest_by=POLL_ORDER)

    def schema(self) -> StructType:
        """Infer the polled table's schema from the source."""
        if isinstance(self.source, DataFrame):
            return self.source.schema
        return self.spark.read.parquet(
            str(self.source), recursiveFileLookup=True
        ).schema

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_keyed_rule_records(stream)

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.rules.upsert(rows, batch.label)


@dataclass(kw_only=True)
class WhitelistStateJob(StreamJob):
    """Track each whitelist entry's poll count and first and last poll times in `entries`.

    A poll that is redelivered within `memory_ms` is counted only once.
    """

    memory_ms: int = 400 * DAY_MS

    feed = "whitelist_polls"
    entry = ["equipment", "unique_id"]

    def __post_init__(self):
        self.entries = self.keyed_table("entries", self.entry)
        self._counted = SeenKeys(
            self, "counted", ["polled_ms", "polled_at", *self.entry], self.memory_ms
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.fillna("").withColumn("polled_ms", unix_millis("polled_at"))

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        with cached(self._counted.unseen(rows.distinct())) as new_rows:
            partial_aggs = new_rows.select(
                *self.entry,
                whitelist_key(*self.entry).alias("whitelist_key"),
                col("polled_at").alias("first_polled_at"),
                col("polled_at").alias("last_polled_at"),
                lit(1).alias("polls"),
            )
            if self.entries.exists():
                existing = self.entries.read(
                    lambda df: df.join(new_rows, self.entry, "left_semi")
                )
                partial_aggs = partial_aggs.unionByName(existing)
            totals = partial_aggs.groupBy(*self.entry, "whitelist_key").agg(
                F.min("first_polled_at").alias("first_polled_at"),
                F.max("last_polled_at").alias("last_polled_at"),
                F.sum("polls").alias("polls"),
            )
            self.entries.upsert(totals, batch.label)
            self._counted.remember(new_rows, batch)
