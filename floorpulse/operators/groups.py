"""Arrow-based grouped map, optimized for many small groups."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to the sorted rows of each group. Groups must fit in memory and keys must be non-null.

    Unlike `applyInArrow`, this transfers many groups per Arrow batch, which is much faster when most
    groups are small.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_buffer: list[pa.RecordBatch] = []
        for batch in batches:
            previous_rows = pa.concat_batches(
                [group_buffer[-1][-1:] if group_buffer else batch[:1], batch[:-1]]
            )
            is_group_start = reduce(
                pc.or_, [pc.not_equal(batch[key], previous_rows[key]) for key in keys]
            )
            offsets = [0, *np.flatnonzero(is_group_start)]
            results = []
            for start, end in pairwise(offsets):
                results.append(
                    func(pa.concat_batches([*group_buffer, batch[start:end]]))
                )
                group_buffer = []
            group_buffer.append(batch[offsets[-1] :])
            if results:
                yield pa.concat_batches(results)
        if group_buffer:
            yield func(pa.concat_batches(group_buffer))

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return partitioned.mapInArrow(process_partition, schema)
