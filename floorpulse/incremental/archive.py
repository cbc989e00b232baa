"""Wide-format archive of device messages, with backfill from historical data."""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from floorpulse.functions.keys import PREFIX_DIGITS, row_key_day
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.messages import (
    apply_whitelist,
    assign_windows,
    build_device_whitelist,
    standardize,
)
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.rules import get_latest_poll
from floorpulse.operators.wide_rows import to_wide_rows, wide_columns
from floorpulse.sources.schemas import ARCHIVED_MESSAGE_SCHEMA
from floorpulse.storage.scratch import briefly_materialized
from floorpulse.storage.tables import KeyedTable

# Stored with the wide columns: message ID, asset, and sequence number within the window (streaming only).
LINEAGE_COLUMNS = ["msg_id", DEVICE_COLUMN, "seq"]


class WideArchive:
    """Wide table with one all-string row per row key. The latest message for a key replaces the entire row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType = ARCHIVED_MESSAGE_SCHEMA,
        prefix_digits: int = PREFIX_DIGITS,
    ):
        self.table = KeyedTable(
            spark, path, ["rowkey"], ["msg_id"], partition=row_key_day("rowkey")
        )
        self.layout = layout
        self.prefix_digits = prefix_digits

    def read(self, days: Container[int] | None = None) -> DataFrame:
        """Read the rows for the given UTC epoch days (default: all days)."""
        return (
            self.table.read(partitions=days)
            .select("rowkey", *wide_columns(self.layout))
            .fillna("")
        )

    def upsert(self, records: DataFrame, label: str | None = None) -> None:
        """Upsert standardized records that are already ordered and filtered by the whitelist."""
        self.table.upsert(self.widen(records), label)

    def backfill(self, messages: DataFrame, whitelist_polls: DataFrame) -> None:
        """Rebuild the rows for `messages` using only the latest whitelist, regardless of lateness.

        Existing rows from these messages are removed, even if their row key has since changed.
        Other rows are kept unless their device is no longer whitelisted, and only affected day
        partitions are rewritten. The backfill is idempotent and commits atomically, so an
        interrupted run leaves the archive unchanged.
        """
        whitelist = build_device_whitelist(get_latest_poll(whitelist_polls))
        records = standardize(assign_windows(messages)).withColumn(
            "seq", lit(None).cast("int")
        )
        wide_rows = self.widen(apply_whitelist(records, whitelist, at_arrival=False))
        if not self.table.exists():
            self.table.replace(wide_rows)
            return
        with briefly_materialized(wide_rows) as rebuilt:
            delisted = lookup_join(
                self.table.read(), whitelist, [DEVICE_COLUMN], "left_anti"
            )
            days = self.table.partitions_of(
                rebuilt.select("rowkey").union(delisted.select("rowkey"))
            )
            whitelisted = lookup_join(
                self.table.read(partitions=days),
                whitelist,
                [DEVICE_COLUMN],
                "left_semi",
            )
            retained = whitelisted.join(rebuilt, "msg_id", "left_anti")
            self.table.replace(rebuilt.unionByName(retained), partitions=days)

    def widen(self, records: DataFrame) -> DataFrame:
        """Convert standardized records to the archive's wide schema."""
        return to_wide_rows(records, self.layout, LINEAGE_COLUMNS, self.prefix_digits)
