"""Correlations between the points of a device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    least,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN


def compute_point_correlations(samples: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Compute the Pearson correlation for each pair of a device's points over their shared timestamps.

    The self-join key is (device, timestamp), so a high-volume device is distributed across all tasks.
    Joined rows feed directly into partial aggregation, so only their moments are shuffled.
    """

    def select_join_side(name: str) -> DataFrame:
        return samples.select(
            DEVICE_COLUMN,
            "ts_ms",
            col(POINT_COLUMN).alias(f"point_{name}"),
            col("point_value").alias(name),
        )

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    raw_correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlation = when(
        has_variance, signum(raw_correlation) * least(F.abs(raw_correlation), lit(1.0))
    )
    return (
        select_join_side("a")
        .join(select_join_side("b"), [DEVICE_COLUMN, "ts_ms"])
        .filter(col("point_a") < col("point_b"))
        .groupBy(DEVICE_COLUMN, "point_a", "point_b")
        .agg(count("*").alias("pairs"), correlation.alias("correlation"))
        .filter(col("pairs") >= min_pairs)
    )
