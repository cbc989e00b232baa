"""Sketches and summaries of the raw point feed, for limits, throttling and capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    unix_millis,
    when,
    xxhash64,
)

from floorpulse.functions.times import HOUR_MS, floor_to_interval, format_event_time
from floorpulse.functions.values import is_non_empty, is_finite
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import SERIES_KEYS, has_series_keys

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
DISTINCT_COUNT_COLUMNS = ["devices", "series", "uuids"]


def estimate_point_quantiles(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles per series from mergeable sketches, with rank error at most n / `accuracy`."""
    estimates = percentile_approx("point_value", list(QUANTILES.values()), accuracy)
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        readings.filter(has_series_keys() & is_finite("point_value"))
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(*SERIES_KEYS, "readings", *quantile_columns)
    )


def hourly_activity(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Count readings and build HyperLogLog sketches of devices, series and UUIDs per arrival hour.

    The default `precision` gives a standard error of 0.8% and uses 16 KB per sketch.
    """
    sketch_inputs = [
        col(DEVICE_COLUMN),
        xxhash64(*SERIES_KEYS),
        when(is_non_empty("uuid"), col("uuid")),
    ]
    sketches = [
        hll_sketch_agg(column, precision).alias(name)
        for name, column in zip(DISTINCT_COUNT_COLUMNS, sketch_inputs)
    ]
    return (
        readings.filter(has_series_keys())
        .groupBy(floor_to_interval(unix_millis("arrived_at"), HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("readings"), *sketches)
    )


def roll_up_activity(hourly_summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries from one or more loads into hourly, daily and overall totals."""
    formatted_hour = format_event_time("hour_ms")
    periods = array(
        substring(formatted_hour, 1, 13), substring(formatted_hour, 1, 10), lit("all")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        hourly_summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def find_heavy_hitter_series(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the series that account for at least `min_percent` percent of all readings.

    Counts are exact: each task shuffles one partial count per series, costing no more than a sketch.
    """
    reading_count = col("estimated_readings")
    total_count = col("total_readings")
    valid_readings = readings.filter(has_series_keys())
    return (
        valid_readings.groupBy(*SERIES_KEYS)
        .agg(count("*").alias("estimated_readings"))
        .withColumn("total_readings", valid_readings.select(count("*")).scalar())
        .filter(reading_count * 100 >= total_count * min_percent)
    )
