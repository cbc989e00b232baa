"""Bottleneck detection for production lines.

Implements the active period method of Roser, Nakano and Tanaka, "Shifting Bottleneck Detection" (2002):
the bottleneck is the machine with the longest uninterrupted active period.
"""

import heapq
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from floorpulse.analytics.machines import STATE_HOLD_MS, held_states
from floorpulse.functions.times import MINUTE_MS, utc_day
from floorpulse.operators.groups import map_groups, register_module_by_value
from floorpulse.operators.reports import DEVICE_COLUMN, LINE_KEYS, MACHINE_STATES
from floorpulse.operators.timeline import Timeline, split_spans

register_module_by_value(__name__)

# States in which a machine is not waiting for another machine.
ACTIVE_STATES = [MACHINE_STATES[name] for name in ("running", "fault", "setup")]

SWEEP_WINDOW_MS = 30 * MINUTE_MS


def line_bottlenecks(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Compute bottleneck time per line, day and device, and its `share` of the line's daily total.

    At any time, the bottleneck is the device whose current active period is the longest overall,
    with ties broken by the lowest device code. To avoid a self-join, periods are split into short
    time windows and a sweep-line algorithm runs independently on each line and window.
    """
    states = held_states(reports.fillna("", LINE_KEYS), hold_ms)
    active = states.filter(
        col("machinestatus").isin(ACTIVE_STATES) & (col("until_ms") > col("ts_ms"))
    )
    periods = (
        Timeline([*LINE_KEYS, DEVICE_COLUMN])
        .runs(active, max_gap=0, until="until_ms")
        .drop("next_start")
    )
    periods = periods.withColumn("length", col("run_end") - col("run_start"))
    intervals = split_spans(
        periods, "run_start", "run_end", SWEEP_WINDOW_MS, into="stretch"
    )
    schema = f"{intervals.select(*LINE_KEYS, 'stretch', DEVICE_COLUMN).schema.toDDL()}, ms long"
    line_day_window = Window.partitionBy(*LINE_KEYS, "day")
    return (
        map_groups(
            intervals,
            [*LINE_KEYS, "stretch"],
            ["run_start"],
            _find_leading_intervals,
            schema,
        )
        .groupBy(*LINE_KEYS, utc_day("stretch").alias("day"), DEVICE_COLUMN)
        .agg(F.sum("ms").alias("bottleneck_ms"))
        .withColumn(
            "share", col("bottleneck_ms") / F.sum("bottleneck_ms").over(line_day_window)
        )
    )


def _find_leading_intervals(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Return the intervals that are the bottleneck at some point, with that duration in `ms`."""
    columns = ("run_start", "run_end", "length", DEVICE_COLUMN)
    starts, ends, lengths, devices = (pieces[name].to_pylist() for name in columns)
    active_heap = []
    bottleneck_ms = Counter()
    next_index = 0
    for start_ms, end_ms in pairwise(sorted({*starts, *ends})):
        while next_index < len(starts) and starts[next_index] <= start_ms:
            heapq.heappush(
                active_heap, (-lengths[next_index], devices[next_index], next_index)
            )
            next_index += 1
        while active_heap and ends[active_heap[0][-1]] <= start_ms:
            heapq.heappop(active_heap)
        if active_heap:
            bottleneck_ms[active_heap[0][-1]] += end_ms - start_ms
    bottlenecks = pieces.select([*LINE_KEYS, "stretch", DEVICE_COLUMN]).take(
        list(bottleneck_ms)
    )
    return bottlenecks.append_column("ms", pa.array(bottleneck_ms.values()))
