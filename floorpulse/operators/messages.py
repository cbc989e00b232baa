"""Grouped device messages: standardization, event-time ordering and whitelist filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    reverse,
    size,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    upper,
    when,
    zip_with,
)

from floorpulse.functions.times import SECOND_MS, floor_to_interval, is_valid_event_time
from floorpulse.functions.values import ColumnOrName
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.ranking import with_row_numbers
from floorpulse.operators.reports import DEVICE_COLUMN

WINDOW_MS = 30 * SECOND_MS
EVENT_ORDER = ["ts_ms", "uuid", "msg_id"]
ARRIVAL_ORDER = ["arrived_at", "msg_id"]
CELL_COLUMNS = ("_cell_names", "_cell_values")


def tag(name: str) -> Column:
    """Return a device message's tag value, or null if the tag or the `tags` map is missing."""
    return col("tags")[name]


def standardize(messages: DataFrame) -> DataFrame:
    """Extract the asset code from the tags and merge the metric groups of each message.

    `names` and `values` list the entries of all groups in stored order, `points` has the names in
    upper case, and `metrics` maps each distinct name, in sorted order, to its last value.
    """
    groups = transform(array_compact(map_values("metrics")), lambda g: map_entries(g))
    records = (
        messages.withColumns(
            {
                DEVICE_COLUMN: tag(DEVICE_COLUMN),
                "names": coalesce(flatten(groups), array()),
            }
        )
        .withColumns({"names": col("names.key"), "values": col("names.value")})
        .withColumn("points", transform("names", lambda name: upper(name)))
    )
    return _with_merged_metrics(records)


def tumbling_window_start(window_ms: int = WINDOW_MS) -> Column:
    """Return the tumbling window start in epoch milliseconds, or null if the event time is invalid."""
    return when(is_valid_event_time("ts_ms"), floor_to_interval("ts_ms", window_ms))


def assign_windows(messages: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Keep messages with a valid event time and add their window start as `window_ms`."""
    return messages.filter(is_valid_event_time("ts_ms")).withColumn(
        "window_ms", tumbling_window_start(window_ms)
    )


def reorder_in_windows(
    messages: DataFrame,
    sizes: Sequence[int] | None = None,
    **extra_orders: Sequence[str]
) -> DataFrame:
    """Add row numbers per device and window: `seq` in event order, plus one column per extra order."""
    keyed = messages.withColumns(
        {
            DEVICE_COLUMN: tag(DEVICE_COLUMN),
            "window_start": timestamp_millis("window_ms"),
        }
    )
    return with_row_numbers(
        keyed, [DEVICE_COLUMN, "window_ms"], sizes, seq=EVENT_ORDER, **extra_orders
    )


def get_whitelisted_points(polls: DataFrame) -> DataFrame:
    """Return each (device, `point`) with the time it was first whitelisted. Entries never expire."""
    return (
        polls.filter(col("equipment").isNotNull())
        .groupBy(col("equipment").alias(DEVICE_COLUMN), col("unique_id").alias("point"))
        .agg(F.min("polled_at").alias("point_listed_at"))
    )


def build_device_whitelist(polls: DataFrame) -> DataFrame:
    """Return one row per device with its `listed` points and when the first and last were added.

    Points are deduplicated first, so each device's list has one entry per point name.
    """
    return group_points_by_device(get_whitelisted_points(polls))


def group_points_by_device(points: DataFrame) -> DataFrame:
    """Aggregate the output of `get_whitelisted_points` by device; see `build_device_whitelist`."""
    entry = when(col("point").isNotNull(), struct("point", "point_listed_at"))
    return points.groupBy(DEVICE_COLUMN).agg(
        F.min("point_listed_at").alias("listed_at"),
        F.max("point_listed_at").alias("complete_at"),
        collect_list(entry).alias("listed"),
    )


def apply_whitelist(
    records: DataFrame, whitelist: DataFrame, at_arrival: bool = True
) -> DataFrame:
    """Keep standardized records of whitelisted devices and blank the values of non-whitelisted points.

    A whitelisted device is kept even if none of its points is whitelisted. `points` is filtered to
    the whitelisted names and `blanked` counts the other entries. With `at_arrival`, each record is
    checked against the whitelist as of its arrival time.
    """

    def is_effective(listed_at: Column) -> Column:
        return listed_at <= col("arrived_at") if at_arrival else lit(True)

    def is_allowed(point: Column) -> Column:
        return array_contains("allowed", point)

    def mask_value(point: Column, value: Column) -> Column:
        return when(is_allowed(point), value).otherwise("")

    effective_entries = F.filter(
        "listed", lambda entry: is_effective(entry["point_listed_at"])
    )
    allowed_points = when(is_effective(col("complete_at")), col("listed")).otherwise(
        effective_entries
    )["point"]
    return _with_merged_metrics(
        lookup_join(
            records, whitelist, [DEVICE_COLUMN], where=is_effective(col("listed_at"))
        )
        .withColumn("allowed", allowed_points)
        .withColumn("values", zip_with("points", "values", mask_value))
        .withColumn("points", F.filter("points", is_allowed))
        .select(*records.columns, (size("names") - size("points")).alias("blanked"))
    )


def with_cells(rows: DataFrame, names: ColumnOrName, values: ColumnOrName) -> DataFrame:
    """Add the parallel name and value arrays, reversed, as `CELL_COLUMNS` for `last_cell` lookups."""
    return rows.withColumns(dict(zip(CELL_COLUMNS, (reverse(names), reverse(values)))))


def last_cell(name: Column | str) -> Column:
    """Return the value at the last occurrence of `name`, or null if it is absent."""
    names_col, values_col = CELL_COLUMNS
    return get(values_col, array_position(names_col, name).cast("int") - 1)


def _with_merged_metrics(records: DataFrame) -> DataFrame:
    return (
        with_cells(records, "names", "values")
        .withColumn("metrics", sort_array(array_distinct("names")))
        .withColumn(
            "metrics", map_from_arrays("metrics", transform("metrics", last_cell))
        )
        .drop(*CELL_COLUMNS)
    )
