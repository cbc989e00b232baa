"""Queries on point time series."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.analytics import (
    compression,
    correlations,
    level_shifts,
    signals,
    sketches,
)
from floorpulse.incremental.rollups import PointRollups
from floorpulse.plans.inputs import merge_in_increments, read_samples, replay, stored
from floorpulse.sources.files import read_table
from floorpulse.streaming.windows import WindowStatsJob


def point_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build minute, hour and day rollups for each series."""
    return merge_in_increments(
        PointRollups, read_table(spark, data_dir, "point_readings")
    )


def point_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to 30-second intervals with forward-filled and interpolated values."""
    return signals.resample(read_samples(spark, data_dir))


def point_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted mean of each series."""
    return signals.compute_hourly_time_weighted_means(read_samples(spark, data_dir))


def point_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against a rolling window of the previous 20 samples."""
    return signals.detect_rolling_outliers(read_samples(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an analogue sensor reports a constant value."""
    return signals.stuck_sensors(read_samples(spark, data_dir))


def point_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the points of each device."""
    return correlations.compute_point_correlations(read_samples(spark, data_dir))


def point_compression(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compress each series with an error tolerance of 5% of its range and write the samples to `target`."""
    return stored(
        compression.compress_samples(read_samples(spark, data_dir)),
        "kept_samples",
        target,
    )


def point_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at persistent level shifts."""
    return level_shifts.segment_by_level(read_samples(spark, data_dir))


def approx_point_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each series."""
    return sketches.estimate_point_quantiles(
        read_table(spark, data_dir, "point_readings")
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming aggregates for each series over 30-second event-time windows."""
    return replay(WindowStatsJob, spark, data_dir).result()
