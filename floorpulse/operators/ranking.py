"""Ranking and ordering for skewed groups that cannot be split by time.

Examples are whole tables, stuck device clocks and retry storms. Their rows are range-partitioned,
and the partitions serve as the slices of a `Timeline`. This costs a sampling pass and a checkpoint,
so groups are checked for skew first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    try_divide,
    xxhash64,
    zeroifnull,
)

from floorpulse.functions.times import floor_to_interval
from floorpulse.functions.values import ColumnOrName
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.scratch import checkpoint_eagerly

POSITION_COLUMN = "_place"

# monotonically_increasing_id reserves this many consecutive IDs for each partition.
IDS_PER_PARTITION = 1 << 33

# A group of up to this many rows is never worth splitting.
SMALL_GROUP_THRESHOLD = 20_000


def with_rank(rows: DataFrame, order: Sequence[ColumnOrName], weight: str) -> DataFrame:
    """Add a 1-based `rank` and the `cumulative_share` of `weight`. `order` must be a total order."""
    partitioned, timeline = _range_partition(rows, [], order)
    total_weight = partitioned.select(F.sum(weight)).scalar()
    return timeline.preceding(
        partitioned, _rows=(F.sum, lit(1)), _weight=(F.sum, weight)
    ).select(
        *rows.columns,
        (zeroifnull("_rows") + 1).alias("rank"),
        try_divide(zeroifnull("_weight") + col(weight), total_weight).alias(
            "cumulative_share"
        ),
    )


def group_sizes(keys: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate of [approximate largest group size, total row count], usable in `observe`."""
    most_frequent = call_function("approx_top_k", xxhash64(*keys), lit(1))
    return array(zeroifnull(array_max(most_frequent["count"])), count("*"))


def with_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[int] | None = None,
    **orders: Sequence[str],
) -> DataFrame:
    """Add 1-based row numbers within each group, one column for each total order in `orders`.

    Pass precomputed `group_sizes` as `sizes` to avoid an extra pass over the data.
    """
    if not _has_crowded_group(rows, keys, sizes):
        window = Window.partitionBy(*keys)
        row_numbers = {
            name: row_number().over(window.orderBy(*order))
            for name, order in orders.items()
        }
        return rows.withColumns(row_numbers)
    for name, order in orders.items():
        partitioned, timeline = _range_partition(rows, keys, order)
        with_counts = timeline.preceding(partitioned, **{name: (F.sum, lit(1))})
        rows = with_counts.withColumn(name, (zeroifnull(name) + 1).cast("int")).drop(
            POSITION_COLUMN
        )
    return rows


def rebalance_slices(rows: DataFrame, timeline: Timeline) -> tuple[DataFrame, Timeline]:
    """Return the rows and timeline, repartitioned into balanced slices if any slice is skewed.

    Use this for series with an unbounded number of rows per timestamp.
    """
    if _has_crowded_group(
        rows, [*timeline.keys, floor_to_interval(timeline.at, timeline.slice_width)]
    ):
        return _range_partition(rows, timeline.keys, [timeline.at, *timeline.ties])
    return rows, timeline


def _has_crowded_group(
    rows: DataFrame, keys: Sequence[ColumnOrName], sizes: Sequence[int] | None = None
) -> bool:
    """Check for skew: a group larger than both `SMALL_GROUP_THRESHOLD` and the average shuffle partition."""
    max_size, total = (
        sizes
        or rows.groupBy(*keys)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .first()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max_size > max(SMALL_GROUP_THRESHOLD, total / num_partitions)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, Timeline]:
    partitioned = rows.orderBy(*keys, *order).withColumn(
        POSITION_COLUMN, monotonically_increasing_id()
    )
    return checkpoint_eagerly(partitioned), Timeline(
        keys, at=POSITION_COLUMN, slice_width=IDS_PER_PARTITION
    )
