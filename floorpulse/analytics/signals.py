"""Resampling, averaging and health checks for point series. All functions expect cleaned samples."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    timestamp_millis,
    try_divide,
    when,
)

from floorpulse.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to_interval
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.operators.timeline import Timeline, split_spans

VALUE_HOLD_MS = 5 * MINUTE_MS

# Slightly above 4 so a z-score of exactly 4 is not flagged due to floating-point error.
OUTLIER_Z_THRESHOLD = 4.000001

SERIES_TIMELINE = Timeline(SERIES_KEYS)


def resample(
    samples: DataFrame, step_ms: int = 30 * SECOND_MS, max_gap_ms: int = VALUE_HOLD_MS
) -> DataFrame:
    """Resample each series to a regular grid with forward-filled and linearly interpolated values.

    Gaps longer than `max_gap_ms` are not filled.
    """
    ts_ms = col("ts_ms")
    value = col("point_value")
    next_ms = col("next_ms")

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        lead_ms = lead(ts_ms).over(window)
        return {
            "next_ms": when(lead_ms - ts_ms <= max_gap_ms, lead_ms).otherwise(
                ts_ms + 1
            ),
            "next_value": lead(value).over(window),
        }

    first_grid_ms = floor_to_interval(ts_ms + (step_ms - 1), step_ms)
    grid_ms = col("grid_ms")
    interpolated = value + (col("next_value") - value) * (
        (grid_ms - ts_ms) / (next_ms - ts_ms)
    )
    return (
        SERIES_TIMELINE.over_time(samples, build_lead_columns, after=max_gap_ms)
        .filter(first_grid_ms < next_ms)
        .withColumn(
            "grid_ms", explode(sequence(first_grid_ms, next_ms - 1, lit(step_ms)))
        )
        .select(
            *SERIES_KEYS,
            timestamp_millis(grid_ms).alias("grid_time"),
            value.alias("held_value"),
            when(grid_ms == ts_ms, value).otherwise(interpolated).alias("linear_value"),
        )
    )


def compute_hourly_time_weighted_means(
    samples: DataFrame, hold_ms: int = VALUE_HOLD_MS
) -> DataFrame:
    """Compute hourly means, weighting each value by its duration, capped at `hold_ms`."""

    def build_end_column(window: WindowSpec) -> dict[str, Column]:
        return {"until_ms": least(lead("ts_ms").over(window), col("ts_ms") + hold_ms)}

    spans = SERIES_TIMELINE.over_time(samples, build_end_column, after=hold_ms)
    duration_ms = col("until_ms") - col("ts_ms")
    return (
        split_spans(spans, "ts_ms", "until_ms", HOUR_MS, into="hour")
        .groupBy(*SERIES_KEYS, timestamp_millis("hour").alias("hour_start"))
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            (F.sum(col("point_value") * duration_ms) / F.sum(duration_ms)).alias(
                "weighted_mean"
            ),
        )
    )


def detect_rolling_outliers(
    samples: DataFrame, window_size: int = 20, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return samples whose absolute rolling z-score exceeds `z_threshold`.

    The baseline mean and standard deviation are computed from the previous `window_size` samples.
    """
    # Lags and generated arithmetic are several times faster than sliding window aggregates.
    lag_names = [f"_back_{lag}" for lag in range(1, window_size + 1)]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("point_value", lag).over(window)
            for lag, name in enumerate(lag_names, 1)
        }

    # Shift by one of the values to preserve precision; offsets are exactly 0 for a constant baseline.
    reference_value = col(lag_names[0])
    offsets = [col(name) - reference_value for name in lag_names[1:]]
    offset_sum = sum(offsets)
    sum_of_squares = sum(offset * offset for offset in offsets)
    mean = reference_value + offset_sum / window_size
    stddev = sqrt((sum_of_squares - offset_sum**2 / window_size) / (window_size - 1))
    baseline_stats = {"baseline_mean": mean, "baseline_stddev": stddev}
    z_score = try_divide(col("point_value") - col("baseline_mean"), "baseline_stddev")
    outliers = SERIES_TIMELINE.find_rows(
        samples,
        build_lag_columns,
        window_size,
        F.abs(z_score) > z_threshold,
        derived=baseline_stats,
    )
    return outliers.withColumn("z_score", z_score)


def stuck_sensors(samples: DataFrame, min_samples: int = 10) -> DataFrame:
    """Find runs of at least `min_samples` identical values.

    Series with at most two distinct values are treated as switches and excluded.
    """
    analogue_series = (
        samples.groupBy(*SERIES_KEYS)
        .agg(count_distinct("point_value").alias("values"))
        .filter(col("values") > 2)
    )
    long_runs = SERIES_TIMELINE.runs(
        samples,
        ["point_value"],
        where=col("samples") >= min_samples,
        samples=(F.sum, lit(1)),
    )
    return lookup_join(long_runs, analogue_series, SERIES_KEYS, "left_semi").select(
        *SERIES_KEYS,
        timestamp_millis("run_start").alias("start_time"),
        timestamp_millis("run_end").alias("end_time"),
        col("point_value").alias("stuck_value"),
        "samples",
    )
