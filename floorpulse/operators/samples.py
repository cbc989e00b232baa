"""Validate and deduplicate point readings into time series samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by

from floorpulse.functions.times import is_valid_event_time
from floorpulse.functions.values import is_non_empty, is_finite
from floorpulse.operators.reports import DEVICE_COLUMN

POINT_COLUMN = "collection_point_code"
SERIES_KEYS = [DEVICE_COLUMN, POINT_COLUMN]


def has_series_keys() -> Column:
    """Return true for readings with non-empty device and point codes."""
    return is_non_empty(DEVICE_COLUMN) & is_non_empty(POINT_COLUMN)


def is_valid_sample() -> Column:
    """Return true for readings with series keys, a valid event time and a finite value."""
    return has_series_keys() & is_valid_event_time("ts_ms") & is_finite("point_value")


def clean_samples(readings: DataFrame) -> DataFrame:
    """Deduplicate valid samples by series and `ts_ms`, keeping the last `point_value` delivered."""
    return (
        readings.filter(is_valid_sample())
        .groupBy(*SERIES_KEYS, "ts_ms")
        .agg(max_by("point_value", "msg_id").alias("point_value"))
    )
