"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest `order` values for each key.

    Uses an aggregation, so each task shuffles one candidate per key regardless of the duplicate count.
    """
    return _select_row_per_key(df, keys, order, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest `order` values for each key."""
    return _select_row_per_key(df, keys, order, min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    columns = df.columns
    value_columns = [name for name in columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_winner")
    )
    return deduplicated.select(
        *[name if name in keys else f"_winner.{name}" for name in columns]
    )
