"""Error-bounded piecewise linear compression of point time series.

Each series is compressed in chunks so that long series are distributed across tasks. Forcing a
breakpoint at every chunk boundary would retain extra samples, so segments near a boundary stay open.
They are passed on as *knots*: candidate samples, each with the upper and lower hull of the samples
dropped since the previous knot. A line is within tolerance of those samples if it is within
tolerance of their hulls, so adjacent chunks can be merged using only their knots. Merging repeats
hierarchically until each series is a single chunk.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from floorpulse.functions.times import HOUR_MS, floor_to_interval
from floorpulse.operators.groups import map_groups, register_module_by_value
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

SAMPLE_COLUMNS = [*SERIES_KEYS, "ts_ms", "point_value"]
CHUNKED_SAMPLE_COLUMNS = [*SAMPLE_COLUMNS, "tolerance", "chunk", "last_chunk"]
KNOT_FIELDS = (
    "is_open boolean, is_fixed boolean, upper array<double>, lower array<double>"
)

CHUNKS_PER_MERGE = 16
OPEN_SEGMENTS = 4
KNOTS_PER_CHUNK = 32
MAX_HULL_VERTICES = 32

# Allows for rounding error when a sample lies exactly on the error bound.
ROUNDING_TOLERANCE = 5e-7


def compress_samples(
    samples: DataFrame, relative_tolerance: float = 0.05, chunk_size: int = 250_000
) -> DataFrame:
    """Downsample cleaned samples so that linear interpolation approximates the dropped ones.

    The interpolation error is at most `relative_tolerance` times the series' value range. A task
    holds `chunk_size` samples, plus at most the remainder of an hour.
    """
    samples = materialize(samples.select(*SAMPLE_COLUMNS))
    hour = floor_to_interval("ts_ms", HOUR_MS).alias("hour")
    series_window = Window.partitionBy(*SERIES_KEYS)
    preceding_count = F.sum("count").over(series_window.orderBy("hour")) - col("count")
    value_range = F.max("high").over(series_window) - F.min("low").over(series_window)
    chunks = materialize(
        samples.groupBy(*SERIES_KEYS, hour)
        .agg(
            count("*").alias("count"),
            F.min("point_value").alias("low"),
            F.max("point_value").alias("high"),
        )
        .withColumn("tolerance", value_range * relative_tolerance + ROUNDING_TOLERANCE)
        .withColumn("chunk", floor(preceding_count / chunk_size))
        .withColumn("last_chunk", F.max("chunk").over(series_window))
    )
    pending = lookup_join(
        samples.select("*", hour), chunks, [*SERIES_KEYS, "hour"]
    ).select(*CHUNKED_SAMPLE_COLUMNS)
    schema = f"{pending.schema.toDDL()}, {KNOT_FIELDS}"
    finalized = samples.limit(0)
    last_chunk = chunks.agg(F.max("last_chunk")).first()[0]
    while last_chunk:
        simplified = materialize(
            map_groups(
                pending, [*SERIES_KEYS, "chunk"], ["ts_ms"], _simplify_chunk, schema
            )
        )
        finalized = finalized.union(
            simplified.filter(~col("is_open")).select(*SAMPLE_COLUMNS)
        )
        merged_ids = {
            name: floor(col(name) / CHUNKS_PER_MERGE)
            for name in ("chunk", "last_chunk")
        }
        pending = simplified.filter("is_open").withColumns(merged_ids)
        last_chunk = last_chunk // CHUNKS_PER_MERGE
    return finalized.union(
        map_groups(pending, SERIES_KEYS, ["ts_ms"], _simplify_chunk, schema).select(
            *SAMPLE_COLUMNS
        )
    )


def _simplify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce a chunk's samples or knots to finalized breakpoints and open knots for the next merge."""
    points = np.column_stack(
        [chunk[name].to_numpy() for name in ("ts_ms", "point_value")]
    )
    tolerance, is_fixed, upper, lower = (
        chunk["tolerance"][0].as_py(),
        np.zeros(len(chunk), bool),
        points,
        points,
    )
    if "upper" in chunk.column_names:
        is_fixed = chunk["is_fixed"].to_numpy(zero_copy_only=False)
        upper, lower = (
            _merge_hull_vertices(points, chunk[side]) for side in ("upper", "lower")
        )
        breakpoints = _find_minimal_breakpoints(
            points, upper - (0, tolerance), lower + (0, tolerance), is_fixed
        )
    else:
        breakpoints = _find_greedy_breakpoints(points, tolerance)

    is_open = np.full(len(chunk), chunk["last_chunk"][0].as_py() > 0)
    if finalized := breakpoints[OPEN_SEGMENTS:-OPEN_SEGMENTS]:
        (
            is_open[finalized[0] + 1 : finalized[-1]],
            is_fixed[[finalized[0], finalized[-1]]],
        ) = (False, True)
    candidates = np.arange(0, len(chunk), math.ceil(len(chunk) / KNOTS_PER_CHUNK))
    retained = np.union1d(breakpoints, candidates[is_open[candidates]])

    def iter_hulls(vertices: np.ndarray, sign: int) -> Iterator[np.ndarray | None]:
        yield None
        for start, end in pairwise(retained):
            if is_open[start] and is_open[end]:
                first, last = np.searchsorted(vertices[:, 0], points[[start, end], 0])
                yield (
                    _compute_upper_hull(vertices[first : last + 1] * (1, sign))
                    * (1, sign)
                ).ravel()
            else:
                yield None

    hulls = [
        pa.array(iter_hulls(vertices, sign), pa.list_(pa.float64()))
        for vertices, sign in ((upper, 1), (lower, -1))
    ]
    columns = [
        *chunk.select(CHUNKED_SAMPLE_COLUMNS).take(retained).columns,
        is_open[retained],
        is_fixed[retained],
        *hulls,
    ]
    return pa.record_batch(
        columns,
        names=[*CHUNKED_SAMPLE_COLUMNS, "is_open", "is_fixed", "upper", "lower"],
    )


def _merge_hull_vertices(knots: np.ndarray, hulls: pa.ListArray) -> np.ndarray:
    points = np.vstack([knots, hulls.flatten().to_numpy().reshape(-1, 2)])
    return points[points[:, 0].argsort()]


def _compute_upper_hull(points: np.ndarray) -> np.ndarray:
    """Return a size-limited upper hull: any line above its vertices is above all interior points.

    If the convex hull exceeds `MAX_HULL_VERTICES`, the selected vertices are shifted up to cover
    the omitted ones.
    """
    interior = points[1:-1]
    if len(interior) <= MAX_HULL_VERTICES:
        return interior
    vertices = [0, len(interior) - 1]
    while True:
        residuals = interior[:, 1] - np.interp(interior[:, 0], *interior[vertices].T)
        if len(vertices) == MAX_HULL_VERTICES or not residuals.max() > 0:
            return interior[vertices] + (0, residuals.max())
        vertices = sorted([*vertices, residuals.argmax()])


def _find_greedy_breakpoints(points: np.ndarray, tolerance: float) -> list[int]:
    """Return breakpoint indices, extending each segment while all skipped samples are within `tolerance`."""
    rows, breakpoints = iter(points.tolist()), [0]
    start_time, start_value = previous = next(rows)
    min_slope, max_slope = -math.inf, math.inf
    for previous_index, (time, value) in enumerate(rows):
        dt = time - start_time
        if previous_index and not min_slope <= (value - start_value) / dt <= max_slope:
            breakpoints.append(previous_index)
            start_time, start_value = previous
            dt = time - start_time
            min_slope = -math.inf
            max_slope = math.inf
        if (slope := (value - tolerance - start_value) / dt) > min_slope:
            min_slope = slope
        if (slope := (value + tolerance - start_value) / dt) < max_slope:
            max_slope = slope
        previous = time, value
    return [*breakpoints, len(points) - 1] if len(points) > 1 else breakpoints


def _find_minimal_breakpoints(
    knots: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    is_fixed: np.ndarray,
) -> list[int]:
    """Find the shortest path through the knots that stays within the bounds and includes all fixed knots."""

    def compute_slope_limits(start: int, bounds: np.ndarray, sign: int) -> np.ndarray:
        dt, dy = (bounds[bounds[:, 0] > knots[start, 0]] - knots[start]).T
        preceding_counts = np.searchsorted(dt, knots[start + 1 :, 0] - knots[start, 0])
        return (
            sign
            * np.maximum.accumulate(np.append(-np.inf, sign * dy / dt))[
                preceding_counts
            ]
        )

    distances = np.arange(len(knots))
    predecessors = np.arange(len(knots)) - 1
    for start in range(len(knots) - 1):
        dt, dy = (knots[start + 1 :] - knots[start]).T
        min_slopes = compute_slope_limits(start, lower_bounds, 1)
        max_slopes = compute_slope_limits(start, upper_bounds, -1)
        skips_fixed = np.cumsum(is_fixed[start:-1]) > is_fixed[start]
        is_shorter = distances[start + 1 :] > distances[start]
        ends = (
            start
            + 1
            + np.flatnonzero(
                (min_slopes <= dy / dt)
                & (dy / dt <= max_slopes)
                & ~skips_fixed
                & is_shorter
            )
        )
        distances[ends], predecessors[ends] = distances[start] + 1, start
    path = [len(knots) - 1]
    while path[-1] > 0:
        path.append(predecessors[path[-1]])
    return path[::-1]
