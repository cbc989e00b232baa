"""Linear model of each device's hourly energy use: a base load plus energy per unit produced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from floorpulse.functions.times import HOUR_MS, floor_to_interval
from floorpulse.operators.reports import DEVICE_COLUMN, compute_consumption


def fit_energy_baseline(reports: DataFrame, min_hours: int = 5) -> DataFrame:
    """Fit a least-squares regression of hourly energy on hourly units for each device whose output varies."""
    energy = col("energy_kwh")
    units = col("units")
    return (
        compute_consumption(reports)
        .filter("metered")
        .groupBy(DEVICE_COLUMN, floor_to_interval("ts_ms", HOUR_MS))
        .agg(F.sum(energy).alias("energy_kwh"), F.sum(units).alias("units"))
        .groupBy(DEVICE_COLUMN)
        .agg(
            count("*").alias("hours"),
            regr_intercept(energy, units).alias("base_kwh"),
            regr_slope(energy, units).alias("kwh_per_unit"),
            when(F.min(energy) < F.max(energy), regr_r2(energy, units)).alias(
                "r_squared"
            ),
            (F.min(units) < F.max(units)).alias("varies"),
        )
        .filter((col("hours") >= min_hours) & col("varies"))
        .drop("varies")
    )
