"""Level shift detection for point series using binary segmentation."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    var_pop,
    when,
)

from floorpulse.operators.groups import map_groups, register_module_by_value
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

# Round gains to this fraction of the series cost so floating-point error cannot break ties.
GAIN_ROUNDING_STEP = 1e-12


def segment_by_level(
    samples: DataFrame,
    min_samples: int = 20,
    min_saving: float = 0.1,
    samples_per_task: int = 200_000,
) -> DataFrame:
    """Split each series of cleaned samples into segments at shifts in the mean.

    A segment's cost is its sum of squared deviations. The split with the largest gain (cost
    reduction) is chosen, provided each side has at least `min_samples` samples and the gain, as a
    fraction of the whole series' cost, exceeds `min_saving`.

    Series with up to `samples_per_task` samples are split in memory. Longer series are split using
    joins and are never collected into a single task. Both paths produce the same segments.
    """
    samples = materialize(samples)
    value = col("point_value")
    long_series = materialize(
        samples.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("count"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            avg(value).alias("level"),
            when(F.min(value) < F.max(value), var_pop(value) * count("*")).alias(
                "cost"
            ),
        )
        .filter(col("count") > samples_per_task)
    )
    keys_ddl = samples.select(*SERIES_KEYS).schema.toDDL()
    segments = map_groups(
        lookup_join(samples, long_series, SERIES_KEYS, "left_anti"),
        SERIES_KEYS,
        ["ts_ms"],
        partial(_split_in_memory, min_samples=min_samples, min_saving=min_saving),
        f"{keys_ddl}, start_ms long, end_ms long, samples long, mean_value double",
    )
    if not long_series.isEmpty():
        segments = segments.unionByName(
            _split_by_joins(samples, long_series, min_samples, min_saving)
        )
    return segments.select(
        *SERIES_KEYS,
        timestamp_millis("start_ms").alias("start_time"),
        timestamp_millis("end_ms").alias("end_time"),
        "samples",
        "mean_value",
    )


def _split_in_memory(
    series: pa.RecordBatch, min_samples: int, min_saving: float
) -> pa.RecordBatch:
    timestamps = series["ts_ms"].to_numpy()
    values = series["point_value"].to_numpy()
    centred = values - values.mean()
    prefix_sums = np.concatenate([[0.0], centred.cumsum()])
    cost = centred @ centred
    boundaries = [0, len(values)]
    pending = [tuple(boundaries)] if np.ptp(values) else []
    while pending:
        start, end = pending.pop()
        candidates = np.arange(start + min_samples, end - min_samples + 1)
        n_left = candidates - start
        n_right = end - candidates
        mean_diff = (prefix_sums[candidates] - prefix_sums[start]) / n_left - (
            prefix_sums[end] - prefix_sums[candidates]
        ) / n_right
        gain = mean_diff * mean_diff * n_left * n_right / ((n_left + n_right) * cost)
        if gain.max(initial=0) > min_saving:
            best_split = candidates[np.round(gain / GAIN_ROUNDING_STEP).argmax()]
            boundaries.append(best_split)
            pending += [(start, best_split), (best_split, end)]

    starts = np.sort(boundaries)[:-1]
    ends = np.sort(boundaries)[1:]
    columns = {name: series[name][: len(starts)] for name in SERIES_KEYS} | {
        "start_ms": timestamps[starts],
        "end_ms": timestamps[ends - 1],
        "samples": ends - starts,
        "mean_value": np.add.reduceat(values, starts) / (ends - starts),
    }
    return pa.record_batch(columns)


def _split_by_joins(
    samples: DataFrame, series_stats: DataFrame, min_samples: int, min_saving: float
) -> DataFrame:
    """Run distributed binary segmentation, processing all open segments in each iteration.

    Prefix sums allow each candidate split's gain to be computed from a single row. Gains cannot
    sum to more than the total cost, which bounds the number of iterations at 1 / `min_saving`.
    """
    value = col("point_value")
    samples_with_mean = lookup_join(
        samples, series_stats.select(*SERIES_KEYS, "level"), SERIES_KEYS
    )
    candidates = materialize(
        Timeline(SERIES_KEYS)
        .preceding(
            samples_with_mean,
            index=(F.sum, lit(1)),
            total=(F.sum, value - col("level")),
            previous_ms=(F.max, "ts_ms"),
        )
        .select(*SERIES_KEYS, "index", "total", "previous_ms", "ts_ms")
    )

    segments = series_stats.select(
        *SERIES_KEYS,
        "level",
        "cost",
        _segment_boundary(lit(0), lit(0.0), col("first_ms")).alias("start"),
        _segment_boundary(col("count"), lit(0.0), col("last_ms")).alias("end"),
        col("cost").isNotNull().alias("open"),
    )
    for _ in range(math.ceil(1 / min_saving)):
        if segments.filter("open").isEmpty():
            break
        segments = materialize(
            _split_segments_once(segments, candidates, min_samples, min_saving)
        )

    sample_count = col("end.index") - col("start.index")
    return segments.select(
        *SERIES_KEYS,
        col("start.ts_ms").alias("start_ms"),
        col("end.ts_ms").alias("end_ms"),
        sample_count.alias("samples"),
        (col("level") + (col("end.total") - col("start.total")) / sample_count).alias(
            "mean_value"
        ),
    )


def _segment_boundary(index: Column, prefix_sum: Column, ts_ms: Column) -> Column:
    """Build a struct describing the start or end of a segment.

    `index` and `prefix_sum` are the count and mean-centred sum of the samples before the boundary.
    `ts_ms` is the timestamp of the nearest sample inside the segment.
    """
    return struct(
        index.cast("long").alias("index"),
        prefix_sum.alias("total"),
        ts_ms.alias("ts_ms"),
    )


def _split_segments_once(
    segments: DataFrame, candidates: DataFrame, min_samples: int, min_saving: float
) -> DataFrame:
    index = col("index")
    prefix_sum = col("total")
    start = col("start")
    end = col("end")
    n_left = index - start["index"]
    n_right = end["index"] - index
    mean_diff = try_divide(prefix_sum - start["total"], n_left) - try_divide(
        end["total"] - prefix_sum, n_right
    )
    gain = try_divide(
        mean_diff * mean_diff * n_left * n_right, (n_left + n_right) * col("cost")
    )
    sort_key = struct(F.round(gain / GAIN_ROUNDING_STEP), -index)

    has_min_samples = (n_left >= min_samples) & (n_right >= min_samples)
    best_splits = (
        lookup_join(
            candidates, segments.filter("open"), SERIES_KEYS, where=has_min_samples
        )
        .filter(gain > min_saving)
        .groupBy(*SERIES_KEYS, start)
        .agg(
            max_by(struct(index, prefix_sum, "previous_ms", "ts_ms"), sort_key).alias(
                "cut"
            )
        )
        .select(*SERIES_KEYS, start, "cut.*")
    )

    def build_segment(start_boundary: Column, end_boundary: Column) -> Column:
        return struct(
            start_boundary.alias("start"),
            end_boundary.alias("end"),
            index.isNotNull().alias("open"),
        )

    child_segments = array(
        build_segment(start, _segment_boundary(index, prefix_sum, col("previous_ms"))),
        build_segment(_segment_boundary(index, prefix_sum, col("ts_ms")), end),
    )
    updated_segments = when(index.isNull(), array(build_segment(start, end))).otherwise(
        child_segments
    )
    joined = segments.join(best_splits, [*SERIES_KEYS, "start"], "left")
    return joined.select(*SERIES_KEYS, "level", "cost", inline(updated_segments))
