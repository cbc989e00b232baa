"""Event-time aggregations whose results are independent of batch boundaries and row order.

Each batch adds mergeable partial aggregates (count, sum, min and max) to a table, one per group
and *pane* (a fixed time interval). Windows and sessions are assembled from the panes at read time.
No watermark is used, so no rows are dropped as late data and there is no state to expire.

Rows whose event and arrival times differ by more than a tolerance are *untimely* and are only counted.
"""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, timestamp_millis, when
from pyspark.sql.types import StructType

from floorpulse.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    epoch_day,
    floor_to_interval,
    is_within_arrival_tolerance,
)
from floorpulse.functions.values import ColumnOrName, as_column, is_non_empty, is_finite
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.messages import WINDOW_MS
from floorpulse.operators.reports import (
    DEVICE_COLUMN,
    FAULT,
    LINE_KEYS,
    RUNNING,
    batch_schema,
    explode_reports,
    report_power,
)
from floorpulse.operators.samples import POINT_COLUMN, SERIES_KEYS, has_series_keys
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.tables import SummaryTable
from floorpulse.streaming.job import MicroBatch, Source, StreamJob


@dataclass(kw_only=True)
class _PaneJob(StreamJob):
    """Maintain a row count and the `totals` aggregates per group and `pane_ms` in `panes`."""

    tolerance_ms: int = HOUR_MS

    groups: ClassVar[list[str]]
    totals: ClassVar[Mapping[str, Callable[[str], Column]]]

    def __post_init__(self):
        keys = [*self.groups, "pane_ms"]
        aggs = {"rows": F.sum, **self.totals}
        self.panes = SummaryTable(
            self.spark, f"{self.target}/panes", keys, aggs, epoch_day("pane_ms")
        )

    def deliver(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.panes.upsert(rows, batch.label)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current aggregates of rows within the arrival tolerance, including open windows."""

    def untimely_count(self) -> int:
        """Return the number of rows excluded for being outside the arrival tolerance."""
        untimely = self.panes.read(
            lambda panes: panes.filter(col("pane_ms").isNull()), partitions=[0]
        )
        return untimely.agg(F.sum("rows")).first()[0] or 0

    def _in_panes(
        self, rows: DataFrame, condition: Column, width_ms: int, **inputs: ColumnOrName
    ) -> DataFrame:
        """Map each matching row to a partial aggregate. Untimely rows get a null group, pane and totals."""
        within_tolerance = is_within_arrival_tolerance(
            "ts_ms", "arrived_at", self.tolerance_ms
        )
        columns = {
            **{name: name for name in self.groups},
            "pane_ms": floor_to_interval("ts_ms", width_ms),
            **inputs,
        }
        return rows.filter(condition | ~within_tolerance).select(
            *[
                when(within_tolerance, as_column(value)).alias(name)
                for name, value in columns.items()
            ],
            lit(1).alias("rows"),
        )

    def _timely_panes(self) -> DataFrame:
        return self.panes.read(lambda panes: panes.filter(col("pane_ms").isNotNull()))


def _window_start() -> Column:
    return timestamp_millis("pane_ms").alias("window_start")


def _mean_per_row(sum_column: str) -> Column:
    return col(sum_column) / col("rows")


@dataclass(kw_only=True)
class WindowStatsJob(_PaneJob):
    """Compute the count, minimum, maximum and mean of each point series per tumbling window."""

    window_ms: int = WINDOW_MS

    feed = "point_readings"
    groups = SERIES_KEYS
    totals = {"total": F.sum, "min_value": F.min, "max_value": F.max}

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = has_series_keys() & is_finite("point_value")
        return self._in_panes(
            stream,
            is_valid,
            self.window_ms,
            **dict.fromkeys(self.totals, "point_value"),
        )

    def result(self) -> DataFrame:
        return self._timely_panes().select(
            *SERIES_KEYS,
            _window_start(),
            col("rows").alias("readings"),
            "min_value",
            "max_value",
            _mean_per_row("total").alias("mean_value"),
        )


@dataclass(kw_only=True)
class LineLoadJob(_PaneJob):
    """Compute power draw and the share of running machines per production line over a sliding window."""

    slide_ms: int = 15 * MINUTE_MS
    slides_per_window: int = 4

    feed = "telemetry_batches"
    groups = LINE_KEYS
    totals = {"total_kw": F.sum, "max_kw": F.max, "running": F.sum}

    def schema(self) -> StructType:
        return batch_schema(*LINE_KEYS, "machinestatus", "totalActivePower")

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = (
            explode_reports(stream)
            .fillna("", LINE_KEYS)
            .withColumn("kw", report_power())
        )
        running = col("machinestatus").eqNullSafe(RUNNING).cast("int")
        has_power = col("kw").isNotNull()
        return self._in_panes(
            reports,
            has_power,
            self.slide_ms,
            total_kw="kw",
            max_kw="kw",
            running=running,
        )

    def result(self) -> DataFrame:
        window_starts = [
            col("pane_ms") - offset * self.slide_ms
            for offset in range(self.slides_per_window)
        ]
        return (
            self._timely_panes()
            .withColumn("pane_ms", explode(array(*window_starts)))
            .groupBy(*LINE_KEYS, _window_start())
            .agg(
                F.sum("rows").alias("reports"),
                (F.sum("total_kw") / F.sum("rows")).alias("mean_kw"),
                F.max("max_kw").alias("max_kw"),
                (F.sum("running") / F.sum("rows")).alias("running_share"),
            )
        )


@dataclass(kw_only=True)
class FaultContextJob(_PaneJob):
    """Aggregate each sensor's readings for the windows in which its machine reported a fault.

    `source` is the readings stream and `batches` is the reports stream. Each side is aggregated to
    one row per device, window and point before the join, so multiple faults never duplicate readings.
    """

    batches: Source
    window_ms: int = 5 * MINUTE_MS

    feed = "point_readings"
    groups = SERIES_KEYS
    totals = {"total": F.sum, "max_value": F.max}

    def input(self) -> DataFrame:
        batches = self.open(self.batches, batch_schema("machinestatus")).withColumn(
            "is_batch", lit(True)
        )
        readings = super().input().withColumn("is_batch", lit(False))
        return readings.unionByName(batches, allowMissingColumns=True)

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = explode_reports(
            stream.filter("is_batch").select("arrived_at", "batch")
        )
        reports = reports.withColumn(POINT_COLUMN, lit(None).cast("string"))
        faults = self._in_panes(
            reports,
            is_non_empty(DEVICE_COLUMN) & (col("machinestatus") == FAULT),
            self.window_ms,
        )
        is_valid = has_series_keys() & is_finite("point_value")
        inputs = dict.fromkeys(self.totals, "point_value")
        readings = self._in_panes(
            stream.filter(~col("is_batch")), is_valid, self.window_ms, **inputs
        )
        return readings.unionByName(faults, allowMissingColumns=True)

    def result(self) -> DataFrame:
        join_keys = [DEVICE_COLUMN, "pane_ms"]
        panes = self._timely_panes()
        is_fault = col(POINT_COLUMN).isNull()
        faults = panes.filter(is_fault).select(
            *join_keys, col("rows").alias("fault_reports")
        )
        return lookup_join(panes.filter(~is_fault), faults, join_keys).select(
            DEVICE_COLUMN,
            _window_start(),
            POINT_COLUMN,
            "fault_reports",
            col("rows").alias("readings"),
            _mean_per_row("total").alias("mean_value"),
            "max_value",
        )


@dataclass(kw_only=True)
class SessionJob(_PaneJob):
    """Sessionize each device's readings, ending a session at any gap longer than `gap_ms`.

    Panes are `gap_ms` wide, so all readings in a pane belong to one session. A pane's first and last
    timestamps determine whether it merges with adjacent panes.
    """

    gap_ms: int = 5 * MINUTE_MS

    feed = "point_readings"
    groups = [DEVICE_COLUMN]
    totals = {"first_ms": F.min, "last_ms": F.max}

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._in_panes(
            stream,
            is_non_empty(DEVICE_COLUMN),
            self.gap_ms,
            first_ms="ts_ms",
            last_ms="ts_ms",
        )

    def result(self) -> DataFrame:
        sessions = Timeline([DEVICE_COLUMN], at="first_ms").runs(
            self._timely_panes(),
            max_gap=self.gap_ms,
            until="last_ms",
            readings=(F.sum, "rows"),
        )
        return sessions.select(
            DEVICE_COLUMN,
            timestamp_millis("run_start").alias("start_time"),
            timestamp_millis("run_end").alias("end_time"),
            "readings",
        )
