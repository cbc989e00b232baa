"""Machine reports: transform gateway batches into readings, deduplicated reports and counter deltas."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    size,
    timestamp_millis,
    when,
)
from pyspark.sql.types import StructType

from floorpulse.functions.times import CALENDAR_END_MS, is_valid_event_time
from floorpulse.functions.values import (
    finite_or_null,
    first_match,
    is_non_empty,
    is_finite,
    or_blank,
)
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.flatten import explode_batches, flatten_records, leaf_columns
from floorpulse.operators.timeline import Timeline, last_known
from floorpulse.sources.schemas import (
    METER_SCHEMA,
    TELEMETRY_BATCHES_SCHEMA,
    prune_schema,
    validate_schema,
)

DEVICE_COLUMN = "device_eam_code"
LINE_KEYS = ["plant_code", "proline_code"]
DELIVERY_ORDER = ["msg_id", "position"]

# The known values of machinestatus.
MACHINE_STATES = {"off": 0, "running": 1, "idle": 2, "fault": 3, "setup": 4}
RUNNING = MACHINE_STATES["running"]
FAULT = MACHINE_STATES["fault"]

ENERGY_LEAVES = ["meterId", "activeEnergy"]
COUNTER_LEAVES = [*ENERGY_LEAVES, "production"]
READING_LEAVES = ["uuid", "device_code", "machinestatus", "activeEnergy", "production"]
READING_COLUMNS = [
    "uuid",
    "device_code",
    "machine_state",
    "active_energy",
    "production",
    "create_time",
]


def batch_schema(*leaf_fields: str) -> StructType:
    """Return the report batch schema, pruned to each report's device, timestamp and `leaf_fields`."""
    return prune_schema(
        TELEMETRY_BATCHES_SCHEMA,
        {"msg_id", "arrived_at", DEVICE_COLUMN, "timestamp", *leaf_fields},
    )


def explode_reports(batches: DataFrame) -> DataFrame:
    """Explode batches into one flat row per report, with its event time as `ts_ms` and its `meters` array."""
    flattened = flatten_records(explode_batches(batches), first_of_lists=False)
    return flattened.withColumnRenamed("timestamp", "ts_ms")


def get_valid_reports(batches: DataFrame) -> DataFrame:
    """Return the reports that have a device code and a valid event time."""
    return explode_reports(batches).filter(
        is_non_empty(DEVICE_COLUMN) & is_valid_event_time("ts_ms")
    )


def clean_reports(batches: DataFrame) -> DataFrame:
    """Deduplicate valid reports by device and event time, keeping the last one delivered."""
    valid_reports = get_valid_reports(batches).drop("arrived_at")
    return latest_per_key(valid_reports, [DEVICE_COLUMN, "ts_ms"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )


def extract_readings(reports: DataFrame) -> DataFrame:
    """Flatten exploded reports and add the reading fields and a rejection `reason` (null if valid)."""
    timestamp = col("timestamp")
    create_time = timestamp_millis(
        when(timestamp.between(0, CALENDAR_END_MS), timestamp)
    )
    error_conditions = {
        "bad_time": create_time.isNull(),
        "no_production": col("production").isNull(),
        "no_energy": ~is_finite("activeEnergy"),
    }
    fields = {
        "machine_state": col("machinestatus").cast("string"),
        "active_energy": col("activeEnergy"),
        "create_time": create_time,
        "reason": first_match(error_conditions),
    }
    return (
        flatten_records(reports)
        .withColumns(fields)
        .drop("machinestatus", "activeEnergy")
    )


def get_invalid_reports(batches: DataFrame) -> DataFrame:
    """Return the full reports that fail validation, with the failed checks listed in `problems`."""
    validate_schema(batches.schema, TELEMETRY_BATCHES_SCHEMA)
    state = col("metrics.status.machinestatus")
    meters = col("metrics.meters")

    def is_valid_meter(meter: Column) -> Column:
        numeric_cols = [
            leaf
            for name, leaf in leaf_columns(METER_SCHEMA, meter).items()
            if name != "meterId"
        ]
        return reduce(and_, map(is_finite, numeric_cols))

    error_conditions = {
        "no_uuid": ~is_non_empty("uuid"),
        "no_device": ~(
            is_non_empty("tags.device_code") & is_non_empty("tags.device_eam_code")
        ),
        "bad_time": ~is_valid_event_time("timestamp"),
        "bad_state": state.isNull() | ~state.isin(*MACHINE_STATES.values()),
        "no_production": col("metrics.production").isNull(),
        "no_meter": meters.isNull() | (size(meters) == 0),
        "bad_meter_value": ~forall(meters, is_valid_meter),
    }
    errors = array_compact(
        array(*[when(condition, name) for name, condition in error_conditions.items()])
    )
    return (
        explode_batches(batches)
        .withColumn("problems", errors)
        .filter(size("problems") > 0)
    )


def report_power() -> Column:
    """Return the sum of a report's finite `totalActivePower` values, or null if it has none."""
    power_values = F.filter(
        col("meters.totalPower.totalActivePower"), lambda kw: is_finite(kw)
    )
    initial_value = lit(None).cast("double")
    return aggregate(
        power_values, initial_value, lambda acc, kw: coalesce(acc + kw, kw)
    )


def explode_meters(reports: DataFrame) -> DataFrame:
    """Explode reports into one flat row per meter, with `meter_id` and its array index as `meter_place`.

    A report without meters produces one row with a null `meter_place`.
    """
    exploded = reports.select(
        "*", posexplode_outer("meters").alias("meter_place", "meter")
    )
    flattened = flatten_records(exploded.drop("meters"))
    return flattened.withColumn("meter_id", or_blank("meterId")).drop("meterId")


def with_counter_deltas(
    rows: DataFrame, timeline: Timeline, counters: Sequence[str]
) -> DataFrame:
    """Replace each counter with its delta from the previous finite value, or null if unknown."""
    cleaned = rows.withColumns({name: finite_or_null(name) for name in counters})
    previous_values = {f"_last_{name}": (last_known, name) for name in counters}
    deltas = {name: col(name) - col(f"_last_{name}") for name in counters}
    return (
        timeline.preceding(cleaned, **previous_values)
        .withColumns(deltas)
        .drop(*previous_values)
    )


def rise(delta_col: str) -> Column:
    """Clamp a counter delta at zero, so resets and null deltas add nothing to consumption."""
    return greatest(delta_col, lit(0))


def compute_meter_deltas(reports: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Explode meters and replace their counters with deltas, computed per device and meter."""
    timeline = Timeline([DEVICE_COLUMN, "meter_id"], ties=["meter_place"])
    return with_counter_deltas(explode_meters(reports), timeline, counters)


def compute_consumption(reports: DataFrame) -> DataFrame:
    """Return one row per report and counter, with the counter's increase in `energy_kwh` or `units`.

    The production counter is treated as an extra meter of the device, so one pass computes both.
    `metered` indicates whether the report has any finite energy reading.
    """
    energy_values = coalesce("meters.energy.activeEnergy", array())
    counters = arrays_zip(
        concat(lit([""]), coalesce("meters.meterId", array())).alias("meter_id"),
        concat(array(col("production").cast("double")), energy_values).alias("count"),
    )
    is_metered = (
        size(array_except(energy_values, lit([None, math.nan, math.inf, -math.inf])))
        > 0
    )
    passthrough_cols = [*reports.drop("meters", "production").columns, "metered"]
    exploded = (
        reports.withColumns({"metered": is_metered, "counters": counters})
        .select(*passthrough_cols, posexplode("counters").alias("place", "counter"))
        .select(
            *passthrough_cols,
            "place",
            (col("place") > 0).alias("is_energy"),
            "counter.*",
        )
        .fillna("", ["meter_id"])
    )
    timeline = Timeline([DEVICE_COLUMN, "is_energy", "meter_id"], ties=["place"])
    return with_counter_deltas(exploded, timeline, ["count"]).select(
        *passthrough_cols,
        when(col("is_energy"), rise("count")).otherwise(0.0).alias("energy_kwh"),
        when(col("is_energy"), 0).otherwise(rise("count").cast("long")).alias("units"),
    )
