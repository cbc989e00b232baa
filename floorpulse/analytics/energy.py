"""Energy, production and power quality metrics. All functions expect cleaned reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    row_number,
    size,
    timestamp_millis,
    try_divide,
    when,
)

from floorpulse.analytics.machines import STATE_HOLD_MS
from floorpulse.functions.times import HOUR_MS, MINUTE_MS, floor_to_interval, utc_day
from floorpulse.functions.values import finite_or_null
from floorpulse.operators.reports import (
    DEVICE_COLUMN,
    compute_consumption,
    explode_meters,
    compute_meter_deltas,
    report_power,
    rise,
    with_counter_deltas,
)
from floorpulse.operators.timeline import Timeline

# Company hierarchy levels from the top down, and the grouping column added by each level below the total.
ROLLUP_LEVELS = ["total", "base", "plant", "shop", "line"]
HIERARCHY_COLUMNS = ["base_code", "plant_code", "shop_code", "proline_code"]

VOLTAGE_COLUMNS = ["voltageL1L2", "voltageL2L3", "voltageL3L1"]
SAG_THRESHOLD_VOLTS = 360.0
PEAK_TOLERANCE_KW = 1e-6


def _day_column() -> Column:
    return utc_day("ts_ms").alias("day")


def _total_aggregates() -> list[Column]:
    return [F.sum("units").alias("units"), F.sum("energy_kwh").alias("energy_kwh")]


def meter_hourly_usage(reports: DataFrame) -> DataFrame:
    """Sum hourly energy, air and water usage per meter. A counter decrease is a reset and adds no usage."""
    hour_start = timestamp_millis(floor_to_interval("ts_ms", HOUR_MS)).alias(
        "hour_start"
    )
    return (
        compute_meter_deltas(
            reports.filter(size("meters") > 0), ["activeEnergy", "air", "water"]
        )
        .groupBy(DEVICE_COLUMN, "meter_id", hour_start)
        .agg(
            F.sum(rise("activeEnergy")).alias("energy_kwh"),
            F.sum(rise("air")).alias("air"),
            F.sum(rise("water")).alias("water"),
            count_if(col("activeEnergy") < 0).alias("energy_resets"),
        )
    )


def daily_production(reports: DataFrame) -> DataFrame:
    """Compute units produced per device, day and product from production counter deltas."""
    production = col("production")
    production_reports = reports.filter(production.isNotNull()).withColumn(
        "production", production.cast("long")
    )
    return (
        with_counter_deltas(
            production_reports.fillna("", ["product_code"]),
            Timeline([DEVICE_COLUMN]),
            ["production"],
        )
        .groupBy(DEVICE_COLUMN, _day_column(), "product_code")
        .agg(
            F.sum(rise("production")).alias("units"),
            count("*").alias("reports"),
            count_if(production < 0).alias("resets"),
        )
    )


def plant_rollup(reports: DataFrame) -> DataFrame:
    """Roll up daily device counts, units and energy at every level from production line to company."""
    device_totals = (
        compute_consumption(reports.fillna("", HIERARCHY_COLUMNS))
        .groupBy(_day_column(), *HIERARCHY_COLUMNS, DEVICE_COLUMN)
        .agg(*_total_aggregates())
    )
    grouping_sets = [
        ["day", *HIERARCHY_COLUMNS[:depth]] for depth in range(len(ROLLUP_LEVELS))
    ]
    level = lit(ROLLUP_LEVELS)[len(HIERARCHY_COLUMNS) - bit_count(grouping_id())]
    return (
        device_totals.groupingSets(grouping_sets, "day", *HIERARCHY_COLUMNS)
        .agg(
            level.alias("level"),
            count_distinct(DEVICE_COLUMN).alias("devices"),
            *_total_aggregates()
        )
        .fillna("", HIERARCHY_COLUMNS)
        .select("day", "level", *HIERARCHY_COLUMNS, "devices", "units", "energy_kwh")
    )


def energy_per_unit(reports: DataFrame) -> DataFrame:
    """Compute energy per unit by plant, machine type and product, alongside the fleet-wide value."""
    group_keys = ["plant_code", "machinetype_code", "product_code"]
    fleet_window = Window.partitionBy("machinetype_code", "product_code")
    fleet_ratio = try_divide(
        F.sum("energy_kwh").over(fleet_window), F.sum("units").over(fleet_window)
    )
    return (
        compute_consumption(reports.fillna("", group_keys))
        .filter("metered")
        .groupBy(*group_keys)
        .agg(*_total_aggregates())
        .withColumns(
            {
                "kwh_per_unit": try_divide("energy_kwh", "units"),
                "fleet_kwh_per_unit": fleet_ratio,
            }
        )
    )


def energy_by_state(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Compute energy usage per device and machine state, with each state's share of the device total."""

    def get_previous_state(window: WindowSpec) -> dict[str, Column]:
        is_recent = col("ts_ms") - lag("ts_ms").over(window) <= hold_ms
        return {"machinestatus": when(is_recent, lag("machinestatus").over(window))}

    attributed_reports = Timeline([DEVICE_COLUMN]).over_time(
        reports, get_previous_state, before=hold_ms
    )
    device_total = F.sum("energy_kwh").over(Window.partitionBy(DEVICE_COLUMN))
    return (
        compute_meter_deltas(attributed_reports, ["activeEnergy"])
        .filter(col("machinestatus").isNotNull())
        .groupBy(DEVICE_COLUMN, "machinestatus")
        .agg(F.sum(rise("activeEnergy")).alias("energy_kwh"))
        .withColumn("share", try_divide("energy_kwh", device_total))
    )


def peak_demand(reports: DataFrame, interval_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """Find each plant's daily peak demand, where demand is the sum of its devices' mean power per interval."""
    interval_demand = (
        reports.fillna("", ["plant_code"])
        .groupBy(
            "plant_code",
            floor_to_interval("ts_ms", interval_ms).alias("ts_ms"),
            DEVICE_COLUMN,
        )
        .agg(avg(report_power()).alias("kw"))
        .filter(col("kw").isNotNull())
        .groupBy("plant_code", _day_column(), "ts_ms")
        .agg(F.sum("kw").alias("kw"))
    )
    is_peak = (
        col("kw")
        >= F.max("kw").over(Window.partitionBy("plant_code", "day")) - PEAK_TOLERANCE_KW
    )
    return (
        interval_demand.withColumn("peak_ms", when(is_peak, col("ts_ms")))
        .groupBy("plant_code", "day")
        .agg(
            timestamp_millis(F.min("peak_ms")).alias("peak_start"),
            F.max("kw").alias("peak_kw"),
            avg("kw").alias("mean_kw"),
        )
        .withColumn("load_factor", try_divide("mean_kw", "peak_kw"))
    )


def power_quality_daily(
    reports: DataFrame, sag_volts: float = SAG_THRESHOLD_VOLTS
) -> DataFrame:
    """Summarize voltage range, sags, unbalance and power factor per meter and day, ignoring non-finite values."""
    voltages = [finite_or_null(name) for name in VOLTAGE_COLUMNS]
    return (
        explode_meters(reports.filter(size("meters") > 0))
        .groupBy(DEVICE_COLUMN, "meter_id", _day_column())
        .agg(
            count("*").alias("entries"),
            F.min(least(*voltages)).alias("min_voltage"),
            F.max(greatest(*voltages)).alias("max_voltage"),
            count_if(least(*voltages) < sag_volts).alias("sags"),
            F.max(finite_or_null("unbalanceVoltage")).alias("max_voltage_unbalance"),
            F.max(finite_or_null("unbalanceCurrent")).alias("max_current_unbalance"),
            avg(finite_or_null("powerFactorTotal")).alias("mean_power_factor"),
        )
    )


def top_energy_devices(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` devices by energy usage for each plant and day."""
    rank_window = Window.partitionBy("plant_code", "day").orderBy(
        desc("energy_kwh"), DEVICE_COLUMN
    )
    return (
        compute_meter_deltas(reports.fillna("", ["plant_code"]), ["activeEnergy"])
        .groupBy("plant_code", _day_column(), DEVICE_COLUMN)
        .agg(F.round(F.sum(rise("activeEnergy")), 2).alias("energy_kwh"))
        .filter(col("energy_kwh") > 0)
        .select(
            "plant_code",
            "day",
            row_number().over(rank_window).alias("rank"),
            DEVICE_COLUMN,
            "energy_kwh",
        )
        .filter(col("rank") <= top_n)
    )
