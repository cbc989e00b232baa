"""Incident detection and root cause analysis for production lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from floorpulse.analytics.signals import detect_rolling_outliers
from floorpulse.functions.times import CALENDAR_START_MS, MINUTE_MS
from floorpulse.operators.reports import DEVICE_COLUMN, FAULT, LINE_KEYS
from floorpulse.operators.samples import POINT_COLUMN
from floorpulse.operators.timeline import Timeline, last_known
from floorpulse.storage.scratch import materialize

# Signal kinds, in the order they typically occur during an incident.
SIGNAL_KINDS = ["excursion", "alarm", "fault"]


def incident_root_causes(
    alarms: DataFrame,
    reports: DataFrame,
    samples: DataFrame,
    max_gap_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Sessionize each production line's signals into incidents and identify the likely root cause.

    Signals are sensor excursions, controller alarms and fault onsets, derived from cleaned samples,
    alarms and reports. An incident ends when its line has no signals for more than `max_gap_ms`,
    and must contain an alarm or a fault. As on a first-out annunciator, the earliest signal is
    treated as the root cause. Devices that never report a line are sessionized individually.
    """
    incident_keys = [*LINE_KEYS, "lone_device"]
    signals = _assign_signals_to_lines(alarms, reports, samples)
    origin = struct(
        "ts_ms",
        array_position(lit(SIGNAL_KINDS), col("kind")),
        DEVICE_COLUMN,
        "detail",
        "kind",
    )
    aggregations = {
        **{
            f"{kind}s": (F.sum, (col("kind") == kind).cast("long"))
            for kind in SIGNAL_KINDS
        },
        "origin": (F.min, origin),
        "least_device": (F.min, col(DEVICE_COLUMN)),
        "greatest_device": (F.max, col(DEVICE_COLUMN)),
    }
    signals_by_timestamp = signals.groupBy(*incident_keys, "ts_ms").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    incidents = Timeline(incident_keys).runs(
        signals_by_timestamp,
        max_gap=max_gap_ms,
        **{name: (agg_func, name) for name, (agg_func, _) in aggregations.items()},
    )
    return incidents.filter(col("alarms") + col("faults") > 0).select(
        *LINE_KEYS,
        timestamp_millis("run_start").alias("start_time"),
        timestamp_millis("run_end").alias("end_time"),
        *[f"{kind}s" for kind in SIGNAL_KINDS],
        (col("least_device") != col("greatest_device")).alias("spread"),
        col(f"origin.{DEVICE_COLUMN}").alias("origin_device"),
        col("origin.kind").alias("origin_kind"),
        col("origin.detail").alias("origin_detail"),
    )


def _assign_signals_to_lines(
    alarms: DataFrame, reports: DataFrame, samples: DataFrame
) -> DataFrame:
    """Assign each signal to its device's line at that time, falling back to the first reported line."""

    def to_signals(
        df: DataFrame, device_col: str, kind: str, detail_col: str
    ) -> DataFrame:
        columns = {
            DEVICE_COLUMN: col(device_col),
            "kind": lit(kind),
            "detail": col(detail_col),
        }
        return df.withColumns(columns).select(*columns, "ts_ms")

    reports = reports.fillna("", LINE_KEYS)
    first_lines = reports.groupBy(DEVICE_COLUMN).agg(
        *[min_by(name, "ts_ms").alias(name) for name in LINE_KEYS],
        lit(CALENDAR_START_MS).alias("ts_ms"),
    )
    events = (
        to_signals(alarms, "keycode", "alarm", "alarm_id")
        .union(
            to_signals(
                detect_rolling_outliers(samples),
                DEVICE_COLUMN,
                "excursion",
                POINT_COLUMN,
            )
        )
        .unionByName(reports, allowMissingColumns=True)
        .unionByName(first_lines, allowMissingColumns=True)
    )
    reported_line = when(col("kind").isNull(), struct(*LINE_KEYS))
    # Reports have a null kind, so they sort before signals with the same timestamp.
    enriched_events = Timeline([DEVICE_COLUMN], ties=["kind"]).preceding(
        materialize(events),
        line=(last_known, reported_line),
        state=(last_known, "machinestatus"),
    )
    line = coalesce(reported_line, "line")
    is_fault_onset = (col("machinestatus") == FAULT) & ~col("state").eqNullSafe(FAULT)
    return enriched_events.filter(col("kind").isNotNull() | is_fault_onset).select(
        *[line[name].alias(name) for name in LINE_KEYS],
        when(line.isNull(), col(DEVICE_COLUMN)).alias("lone_device"),
        "ts_ms",
        DEVICE_COLUMN,
        coalesce("kind", lit("fault")).alias("kind"),
        "detail",
    )
