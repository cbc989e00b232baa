"""Skew-tolerant lookup joins for feeds where a single key can account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_millis,
)

from floorpulse.functions.times import DAY_MS, floor_to_interval
from floorpulse.storage.scratch import materialize

MAX_BINS = 400


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on shared key columns and an optional extra condition, keeping one copy of each join key.

    No join hints are used: Spark broadcasts the lookup only if it is under the broadcast threshold.
    Otherwise both sides are shuffled and adaptive query execution splits skewed partitions. This
    works only if both sides are shuffled specifically for this join and nothing downstream relies
    on the output partitioning. Adding the keys' hash to the join condition guarantees both.
    """
    for key in on:
        if rows.schema[key].dataType != lookup.schema[key].dataType:
            raise TypeError(f"the key {key} must have the same type on both sides")
    key_aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def build_validity_periods(
    versions: DataFrame, keys: Sequence[str], at: str = "polled_at"
) -> DataFrame:
    """Build SCD Type 2 history from polls, replacing `at` with `valid_from` and `valid_to` (null if current).

    Consecutive duplicates are dropped, so the result grows only when a key's values change. Each
    window partition holds one row per poll, regardless of feed size.
    """
    key_window = Window.partitionBy(*keys).orderBy(at)
    content = struct(*[name for name in versions.columns if name != at])
    return (
        versions.withColumn(
            "_repeats", content.eqNullSafe(lag(content).over(key_window))
        )
        .filter(~col("_repeats"))
        .withColumn("valid_to", lead(at).over(key_window))
        .withColumnRenamed(at, "valid_from")
        .drop("_repeats")
    )


def point_in_time_join(
    rows: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at: str = "arrived_at",
) -> DataFrame:
    """Join each row to the version of its key that was valid at `at`."""
    timestamp, valid_to = col(at), col("valid_to")
    is_in_period = (col("valid_from") <= timestamp) & (
        valid_to.isNull() | (timestamp < valid_to)
    )
    return lookup_join(rows, periods, on, how, is_in_period).drop(
        "valid_from", "valid_to"
    )


def binned_point_in_time_join(
    rows: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at: str = "arrived_at",
) -> DataFrame:
    """Run `point_in_time_join`, comparing each row only with the versions in its time bin.

    Use this for keys with many versions. Bins are one day wide, or wider if the history would
    otherwise span more than `MAX_BINS`.
    """
    start_ms = unix_millis("valid_from")
    min_start_ms, max_start_ms = (
        periods.agg(F.min(start_ms), F.max(start_ms)).fillna(0).first()
    )
    bin_width_ms = max(DAY_MS, (max_start_ms - min_start_ms) // MAX_BINS)

    def to_bin(time_column: str) -> Column:
        return floor_to_interval(
            least(unix_millis(time_column), lit(max_start_ms)), bin_width_ms
        )

    bins = explode(
        sequence(to_bin("valid_from"), to_bin("valid_to"), lit(bin_width_ms))
    )
    # Materialize because size estimates ignore rows added by explode and could allow an oversized broadcast.
    binned = materialize(periods.withColumn("_bin", bins))
    return point_in_time_join(
        rows.withColumn("_bin", to_bin(at)), binned, [*on, "_bin"], how, at
    ).drop("_bin")
