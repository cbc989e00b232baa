"""Queries on energy, production and power quality."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.analytics import energy
from floorpulse.operators.reports import COUNTER_LEAVES, ENERGY_LEAVES
from floorpulse.plans.inputs import read_reports, replay
from floorpulse.streaming.windows import LineLoadJob


def meter_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy, air and water usage per meter."""
    return energy.meter_hourly_usage(
        read_reports(spark, data_dir, *ENERGY_LEAVES, "air", "water")
    )


def daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units produced per device, day and product."""
    return energy.daily_production(
        read_reports(spark, data_dir, "production", "product_code")
    )


def plant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily device counts, units and energy from production line to company level."""
    return energy.plant_rollup(
        read_reports(spark, data_dir, *COUNTER_LEAVES, *energy.HIERARCHY_COLUMNS)
    )


def energy_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's energy per unit with the fleet's, by machine type and product."""
    tags = ["plant_code", "machinetype_code", "product_code"]
    return energy.energy_per_unit(read_reports(spark, data_dir, *COUNTER_LEAVES, *tags))


def energy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy usage per device and machine state."""
    return energy.energy_by_state(
        read_reports(spark, data_dir, *ENERGY_LEAVES, "machinestatus")
    )


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak 15-minute demand and load factor per plant and day."""
    return energy.peak_demand(
        read_reports(spark, data_dir, "plant_code", "totalActivePower")
    )


def power_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize voltage sags, unbalance and power factor per meter and day."""
    leaf_fields = ["meterId", "voltage", "unbalance", "powerFactorTotal"]
    return energy.power_quality_daily(read_reports(spark, data_dir, *leaf_fields))


def top_energy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five devices by energy usage per plant and day."""
    return energy.top_energy_devices(
        read_reports(spark, data_dir, *ENERGY_LEAVES, "plant_code")
    )


def stream_line_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reports to compute each line's power and share of running machines over a one-hour sliding window."""
    return replay(LineLoadJob, spark, data_dir).result()
