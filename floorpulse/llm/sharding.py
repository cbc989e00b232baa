"""Range-partition a table into shards of nearly equal size.

Splitters (range boundaries) are quantiles of a size-weighted sample of the keys. Each range is then
measured on the full table, and oversized ranges are resampled and split until none remain. A shard
consists of consecutive ranges, so many tasks can number and write its rows in parallel.
"""

from collections.abc import Sequence
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.columns import unused_column_name
from floorpulse.llm.texts import counts_to_offsets
from floorpulse.storage.scratch import materialize

SIZE_TOLERANCE = 0.02
RANGE_BYTES = 4 << 30
SAMPLES_PER_RANGE = 16

# The target range size is the limit divided by this factor, so sampling error leaves few oversized.
HEADROOM = 3


def assign_shards(
    rows: DataFrame,
    shards: int,
    keys: Sequence[ColumnOrName],
    size: ColumnOrName,
    tolerance: float = SIZE_TOLERANCE,
    range_bytes: int = RANGE_BYTES,
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> DataFrame:
    """Add `shard`, numbered from 0 in `keys` order, and `slot`, the row's 0-based position in it.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean plus the
    largest row. No task sorts a range larger than `range_bytes` plus one row. Only a fixed number
    of samples and aggregates per range are collected to the driver.

    Null keys sort first. Rows with equal keys, including duplicate rows, get adjacent slots and may
    span shards, so a hot key does not cause skew. A size that is null or less than 1 counts as 1.
    Existing `shard` and `slot` columns are replaced, and empty input gives empty output.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key_col, weight_col, range_col, assignment_col = (
        unused_column_name(rows, name) for name in ("key", "weight", "part", "place")
    )
    # Materialize so that the nondeterministic tie-breaker ids are generated only once.
    unique_key = struct(
        struct(*keys).alias("keys"), monotonically_increasing_id().alias("tie")
    )
    keyed = materialize(
        rows.withColumns(
            {key_col: unique_key, weight_col: greatest(size, lit(1)).cast("long")}
        )
    )
    weights = keyed.select(col(key_col).alias("key"), col(weight_col).alias("weight"))

    total = weights.agg(F.sum("weight")).first()[0] or 1
    limit = max(1, min(range_bytes, ceil(total / shards * tolerance)))
    splitters, sizes, counts = _compute_balanced_ranges(
        weights, total, limit, samples_per_range
    )

    shard_ids = np.minimum(
        (np.cumsum(sizes) - sizes / 2) * shards // total, shards - 1
    ).astype(np.int32)
    row_offsets = counts_to_offsets(counts)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    assignments = pa.StructArray.from_arrays(
        [shard_ids, first_slot], ["shard", "first_slot"]
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    return (
        _with_range_id(keyed, key_col, splitters, range_col)
        .withColumn(
            assignment_col, get(_array_literal(rows, assignments), col(range_col))
        )
        .withColumns(
            {
                "shard": col(assignment_col).shard,
                "slot": col(assignment_col).first_slot + index_in_range,
            }
        )
        .drop(key_col, weight_col, range_col, assignment_col)
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard with files sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(
    weights: DataFrame, total: int, limit: int, samples_per_range: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return splitters, range sizes and row counts; no range exceeds `limit` by more than one row."""
    stride = limit / HEADROOM / samples_per_range
    splitters = weights.limit(0).toArrow()["key"].combine_chunks()
    weights_with_range = weights.withColumn("part", lit(0))
    oversized = np.array([True])
    for attempt in count():
        uniform_hash = pmod(xxhash64("key", lit(attempt)), 1 << 40) / (1 << 40)
        is_sampled = get(_array_literal(weights, pa.array(oversized)), col("part")) & (
            uniform_hash * stride < col("weight")
        )
        sample = (
            weights_with_range.filter(is_sampled)
            .repartition(1)
            .sortWithinPartitions("key")
            .toArrow()
        )
        splitters = _subdivided(splitters, sample, stride, limit / HEADROOM)

        weights_with_range = _with_range_id(weights, "key", splitters, "part")
        range_stats = (
            weights_with_range.groupBy("part")
            .agg(F.sum("weight"), F.count("*"), F.max("weight"))
            .toArrow()
        )
        range_ids, *aggregates = (column.to_numpy() for column in range_stats.columns)
        sizes, counts, max_weights = np.zeros((3, len(splitters) + 1), np.int64)
        sizes[range_ids], counts[range_ids], max_weights[range_ids] = aggregates
        oversized = sizes - max_weights > limit
        if not oversized.any():
            return splitters, sizes, counts


def _subdivided(
    splitters: pa.Array, sample: pa.Table, stride: float, target: float
) -> pa.Array:
    """Merge the sorted sample's quantiles into `splitters`, one per `target` of estimated size."""
    # A row with weight < stride is sampled with probability weight / stride, so it represents one stride.
    estimated_sizes = np.maximum(sample["weight"].to_numpy(), stride)
    quantile = (np.cumsum(estimated_sizes) - estimated_sizes) // target
    boundary_rows = sample.filter(pa.array(np.diff(quantile, prepend=0) > 0))
    # A splitter is a range's inclusive lower bound, so new splitters go after the bound of their range.
    range_ids = np.concatenate(
        [np.arange(len(splitters)) + 1, boundary_rows["part"].to_numpy()]
    )
    return pa.concat_arrays([splitters, *boundary_rows["key"].chunks]).take(
        np.argsort(range_ids, kind="stable")
    )


def _with_range_id(
    rows: DataFrame, key: str, splitters: pa.Array, name: str
) -> DataFrame:
    """Add each row's range id, the number of splitters <= its key, using binary search."""
    splitters_col = unused_column_name(rows, "splitters")
    steps = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])
    range_id = aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(splitters_col, low + step - 1) <= col(key), low + step
        ).otherwise(low),
    )
    return (
        rows.withColumn(splitters_col, _array_literal(rows, splitters))
        .withColumn(name, range_id)
        .drop(splitters_col)
    )


def _array_literal(rows: DataFrame, values: pa.Array) -> Column:
    """Wrap an Arrow array of any type in a scalar subquery for use in expressions on `rows`."""
    one_row = pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    return rows.sparkSession.createDataFrame(one_row).scalar()
