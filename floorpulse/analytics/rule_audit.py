"""Audits of alarm rules and the whitelist against the data they apply to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from floorpulse.functions.keys import point_id
from floorpulse.functions.times import CALENDAR_END_MS, DAY_US
from floorpulse.functions.values import first_match, or_blank
from floorpulse.operators import rules
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.messages import get_whitelisted_points, standardize
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN
from floorpulse.operators.timeline import Timeline

OPEN_END_US = 1000 * (CALENDAR_END_MS + 1)


def build_rule_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each point's limit and alarm level in the source system.

    `ended_by` records whether a version was closed by an edit or a deletion.
    """
    polled_us = unix_micros("polled_at")
    poll_intervals = Timeline([], at="age", slice_width=DAY_US).preceding(
        polls.select("polled_at", (-polled_us).alias("age")).distinct(),
        next_us=(F.min, polled_us),
    )
    tracked_columns = ["upper_limit", "alarm_level"]
    versions = rules.alarm_rule_versions(
        polls.select("point_id", *tracked_columns, *rules.POLL_ORDER)
    )
    spans = lookup_join(
        versions, poll_intervals.fillna(OPEN_END_US, ["next_us"]), ["polled_at"]
    )
    periods = Timeline(["point_id"], at="polled_us", slice_width=DAY_US).runs(
        spans.withColumn("polled_us", polled_us),
        same=tracked_columns,
        max_gap=0,
        until="next_us",
    )
    end_us = col("run_end")
    end_reasons = {
        "edited": col("next_start") == end_us,
        "deleted": end_us < OPEN_END_US,
    }
    return periods.select(
        "point_id",
        timestamp_micros("run_start").alias("valid_from"),
        timestamp_micros(when(end_us < OPEN_END_US, end_us)).alias("valid_to"),
        *tracked_columns,
        first_match(end_reasons).alias("ended_by"),
    )


def compute_rule_coverage(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Report whether an alarm can fire for each point that has readings or a current rule."""
    reading_points = readings.select(
        point_id(DEVICE_COLUMN, POINT_COLUMN).alias("point_id"),
        lit(False).alias("is_rule"),
        rules.is_monitored().alias("eligible"),
    )
    rule_points = rules.get_latest_poll(polls).select("point_id", lit(True), lit(False))
    status_conditions = {
        "no_rule": ~col("has_rule"),
        "no_readings": col("readings") == 0,
        "filtered_out": col("eligible") == 0,
        "covered": lit(True),
    }
    return (
        reading_points.union(rule_points)
        .filter(col("point_id").isNotNull())
        .groupBy("point_id")
        .agg(
            count_if(~col("is_rule")).alias("readings"),
            count_if("eligible").alias("eligible"),
            F.max("is_rule").alias("has_rule"),
        )
        .select(
            "point_id",
            "readings",
            "eligible",
            first_match(status_conditions).alias("status"),
        )
    )


def backtest_rules(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Compare each point's alarm counts under the point-in-time limits and the latest limits."""
    latest_limits = (
        rules.get_latest_poll(polls)
        .groupBy("point_id")
        .agg(max_by("upper_limit", "row_id").alias("new_limit"))
    )
    readings_with_limits = rules.match_rules(
        readings, rules.build_limit_periods(polls), "left"
    )
    exceeds_old_limit = rules.exceeds("upper_limit")
    exceeds_new_limit = rules.exceeds("new_limit")
    return (
        lookup_join(readings_with_limits, latest_limits, ["point_id"], "left")
        .filter(exceeds_old_limit | exceeds_new_limit)
        .groupBy("point_id")
        .agg(
            count_if(exceeds_old_limit).alias("old_alarms"),
            count_if(exceeds_new_limit).alias("new_alarms"),
            count_if(~exceeds_old_limit).alias("gained"),
            count_if(~exceeds_new_limit).alias("lost"),
        )
    )


def whitelist_impact(messages: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the values the whitelist kept, blanked or dropped on arrival, per device and point."""
    whitelisted_points = get_whitelisted_points(polls)
    whitelisted_devices = whitelisted_points.groupBy(DEVICE_COLUMN).agg(
        F.min("point_listed_at").alias("listed_at")
    )
    records = standardize(messages).select(DEVICE_COLUMN, "arrived_at", "points")
    point_records = lookup_join(
        records, whitelisted_devices, [DEVICE_COLUMN], "left"
    ).withColumn("point", explode("points"))
    accepted_count = count_if(col("listed_at") <= col("arrived_at"))
    kept_count = count_if(col("point_listed_at") <= col("arrived_at"))
    return (
        lookup_join(point_records, whitelisted_points, [DEVICE_COLUMN, "point"], "left")
        .groupBy(or_blank(DEVICE_COLUMN).alias(DEVICE_COLUMN), "point")
        .agg(
            kept_count.alias("kept"),
            (accepted_count - kept_count).alias("blanked"),
            (count("*") - accepted_count).alias("dropped"),
        )
    )
