"""Limit breach analysis over stored readings. Functions take point readings and alarm rule polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    timestamp_millis,
    when,
)

from floorpulse.functions.times import (
    floor_to_interval,
    intervals_between,
    is_valid_event_time,
)
from floorpulse.operators.alarms import ALARM_PERIOD_MS
from floorpulse.operators.graph import traverse_chains
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.rules import flag_limit_breaches, build_limit_periods
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.scratch import materialize


def alarm_episodes(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Group each point's consecutive breaches into episodes with raised and cleared timestamps."""
    latest_readings = (
        _check_against_limits(readings, polls)
        .groupBy("point_id", "ts_ms")
        .agg(
            *[max_by(name, "msg_id").alias(name) for name in ("point_value", "breach")]
        )
    )
    runs = Timeline(["point_id"]).runs(
        latest_readings,
        same=["breach"],
        where=col("breach"),
        breaches=(F.sum, lit(1)),
        peak_value=(F.max, "point_value"),
    )
    return runs.select(
        "point_id",
        timestamp_millis("run_start").alias("raised_at"),
        timestamp_millis("next_start").alias("cleared_at"),
        "breaches",
        "peak_value",
    )


def compute_suppression_periods(
    readings: DataFrame, polls: DataFrame, period_ms: int = ALARM_PERIOD_MS
) -> DataFrame:
    """Return one alarm per point and period: a breach starts a period, and later ones in it are suppressed.

    Each period's start depends on the previous period's. To avoid a sequential scan of a point's
    breaches, each is linked to the first breach after the period it would start. Following those
    links from the point's first breach yields the period starts.
    """
    ts_ms, start = col("ts_ms"), col("node")
    breaches = materialize(
        _check_against_limits(readings, polls)
        .filter("breach")
        .groupBy("point_id", "ts_ms")
        .agg(
            count("*").alias("breaches"),
            F.min("msg_id").alias("msg_id"),
            F.max("point_value").alias("peak_value"),
        )
    )
    time_ranges = breaches.groupBy("point_id").agg(
        F.min(ts_ms).alias("node"), F.max(ts_ms).alias("last")
    )
    max_range_ms = time_ranges.agg(F.max(col("last") - start)).first()[0] or 0
    period_starts = traverse_chains(
        time_ranges.drop("last"),
        materialize(_link_successors(breaches, period_ms)),
        key="point_id",
        longest=max_range_ms // period_ms + 1,
    )

    blocks = explode(intervals_between(start, start + period_ms, period_ms))
    period_breaches = lookup_join(
        breaches.withColumn("block", floor_to_interval(ts_ms, period_ms)),
        period_starts.withColumn("block", blocks),
        ["point_id", "block"],
        where=(start <= ts_ms) & (ts_ms < start + period_ms),
    )
    return period_breaches.groupBy(
        "point_id",
        timestamp_millis(start).alias("start_time"),
        timestamp_millis(start + period_ms).alias("end_time"),
    ).agg(
        min_by("msg_id", ts_ms).alias("msg_id"),
        (F.sum("breaches") - 1).alias("suppressed"),
        F.max("peak_value").alias("peak_value"),
    )


def _check_against_limits(readings: DataFrame, polls: DataFrame) -> DataFrame:
    return flag_limit_breaches(
        readings.filter(is_valid_event_time("ts_ms")), build_limit_periods(polls)
    )


def _link_successors(breaches: DataFrame, period_ms: int) -> DataFrame:
    """Link each breach timestamp (`node`) to the first one at or after its period's end (`successor`)."""
    ts_ms, is_end = col("ts_ms"), col("is_end")
    bounds = breaches.select(
        "point_id", ts_ms, explode(lit([False, True])).alias("is_end")
    )
    bounds_with_sort_key = bounds.withColumn(
        "age", -when(is_end, ts_ms + period_ms).otherwise(ts_ms)
    )
    return (
        Timeline(["point_id"], at="age", ties=["is_end"])
        .preceding(bounds_with_sort_key, successor=(F.min, when(~is_end, ts_ms)))
        .filter(is_end & col("successor").isNotNull())
        .select("point_id", ts_ms.alias("node"), "successor")
    )
