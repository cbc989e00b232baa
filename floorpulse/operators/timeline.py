"""Skew-resistant window operations that never sort a whole time series in one task.

A window partitioned by device would send the busiest device, perhaps a third of all rows, to a
single task. A `Timeline` partitions every series into time slices, processes each slice separately,
and exchanges only a few rows per slice across slice boundaries. The results equal those of a window
over the whole series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from floorpulse.functions.times import HOUR_MS, floor_to_interval, intervals_between
from floorpulse.functions.values import ColumnOrName, as_column

SLICE_COLUMN = "_slice"

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def last_known(value: ColumnOrName) -> Column:
    """Aggregate to the most recent non-null value."""
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """A time series spec: partitioned by `keys` and ordered by the integer `at`, then by `ties`.

    If `at` is unique within a series, a slice holds at most `slice_width` rows. The data exchanged
    across slice boundaries grows with the time range of a series, not with its density.
    """

    keys: Sequence[str]
    at: str = "ts_ms"
    ties: Sequence[str] = ()
    slice_width: int = 2 * HOUR_MS

    def over_time(
        self,
        rows: DataFrame,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns with a time lookback of at most `before` and lookahead of at most `after`.

        Rows near a boundary are replicated into the adjacent slice, so one shuffle is enough. Rows
        outside that range may or may not be visible, so `build_columns` must check the time distance.
        """
        at = col(self.at)
        target_slices = intervals_between(at - after, at + before + 1, self.slice_width)
        return (
            rows.withColumn(SLICE_COLUMN, explode(target_slices))
            .withColumns(build_columns(self._window(SLICE_COLUMN)))
            .filter(col(SLICE_COLUMN) == floor_to_interval(at, self.slice_width))
            .drop(SLICE_COLUMN)
        )

    def find_rows(
        self,
        rows: DataFrame,
        build_columns: WindowColumns,
        before: int,
        where: Column,
        derived: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Filter rows by a condition on window columns that look back at most `before` rows.

        The first rows of a slice are evaluated in a second window, over only the first and last
        `before` rows of each slice. Other rows are shuffled again only if they match, and only
        matching rows carry computed values. `derived` columns are computed from the window columns
        and replace them in that shuffle, in `where` and in the result.
        """
        window = self._window(SLICE_COLUMN)
        is_head = col("_head")
        is_match = col("_found")
        is_boundary = is_head | col("_tail")
        boundary_flags = {
            "_head": lag(self.at, before).over(window).isNull(),
            "_tail": lead(self.at, before).over(window).isNull(),
        }
        inputs, outputs = (
            (build_columns(window), derived) if derived else ({}, build_columns(window))
        )
        # `_found` is null for rows that cannot be evaluated within their own slice.
        candidates = (
            self._sliced(rows)
            .withColumns(boundary_flags | inputs)
            .withColumns(outputs)
            .withColumn("_found", when(~is_head, where.eqNullSafe(True)))
            .filter(is_boundary | is_match)
            .withColumns({name: when(is_match, col(name)) for name in outputs})
            .withColumn(SLICE_COLUMN, when(~is_boundary, col(SLICE_COLUMN)))
        )
        return (
            candidates.withColumns(inputs)
            .withColumns(
                {
                    name: when(is_match.isNull(), v).otherwise(col(name))
                    for name, v in outputs.items()
                }
            )
            .filter(coalesce(is_match, where))
            .drop(SLICE_COLUMN, "_found", *boundary_flags, *inputs)
        )

    def preceding(self, rows: DataFrame, **aggregates: AggregateSpec) -> DataFrame:
        """Add running aggregates over all preceding rows of the series; null where there are none.

        Each aggregate is `F.sum`, `F.min`, `F.max` or `last_known`, paired with its input. Each slice
        gets one seed row that holds the aggregates of all earlier slices.
        """
        inputs = {name: as_column(value) for name, (_, value) in aggregates.items()}
        sliced = self._sliced(rows).withColumns(inputs)

        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_func(name).over(preceding_window)
                for name, (agg_func, _) in aggregates.items()
            }

        slice_aggregates = [
            self._total(agg_func, name).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ]
        seeds = sliced.groupBy(*self.keys, SLICE_COLUMN).agg(*slice_aggregates)
        # Without keys, all seeds end up in one task anyway, so coalesce to avoid a second shuffle.
        seeds = seeds if self.keys else seeds.coalesce(1)
        seeds = seeds.withColumns(
            aggregate_preceding(Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN))
        )
        # A seed row has a null `at`, so it sorts first in its slice.
        return (
            sliced.unionByName(seeds, allowMissingColumns=True)
            .withColumns(aggregate_preceding(self._window(SLICE_COLUMN)))
            .filter(col(self.at).isNotNull())
            .drop(SLICE_COLUMN)
        )

    def runs(
        self,
        rows: DataFrame,
        same: Sequence[str] = (),
        max_gap: int | None = None,
        until: str | None = None,
        where: Column | None = None,
        **aggregates: AggregateSpec,
    ) -> DataFrame:
        """Sessionize consecutive rows with equal `same` columns and no gap over `max_gap` into runs.

        A row spans `at` to `until` (zero duration by default); rows must not overlap. The result has
        the keys, the `same` columns, `run_start`, `run_end`, `next_start` (null for a series' last
        run) and the aggregates, which are `F.sum`, `F.min` or `F.max` paired with their input. `where`
        filters runs early to avoid shuffling the discarded ones.

        Runs are aggregated while scanning the sorted rows, so a task needs no hash table of its runs,
        which could have one entry per row. Integer sums must fit in a long over the whole series.
        """
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy("run_start")
        cumulative_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        gap = col("run_start") - lag("run_end").over(slice_window)
        continues_run = gap.isNotNull() if max_gap is None else gap <= max_gap
        for name in same:
            continues_run &= col(name).eqNullSafe(lag(name).over(slice_window))
        next_start = coalesce("next_start", lead("run_start").over(slice_window))
        run_window = Window.partitionBy(*self.keys, SLICE_COLUMN, "_run")

        def merge_spans(spans: DataFrame, extends_previous: Column) -> DataFrame:
            schema = spans.schema
            sum_cols = [
                name for name, (agg_func, _) in aggregates.items() if agg_func is F.sum
            ]
            totals = {
                name: f"_total_{name}"
                for name in sum_cols
                if isinstance(schema[name].dataType, IntegralType)
            }

            def aggregate_run(name: str, agg_func: Callable) -> Column:
                if agg_func in (F.min, F.max):
                    return _extreme_in_run(agg_func, name, cumulative_window).alias(
                        name
                    )
                if name in totals:
                    return _sum_in_run(name, totals[name], cumulative_window).alias(
                        name
                    )
                # A non-integer running total would propagate rounding errors from run to run.
                return agg_func(name).over(run_window).alias(name)

            helper_cols = {
                "_run": F.sum("_opens").over(cumulative_window),
                "_closes": lead("_opens", default=1).over(slice_window) == 1,
                **{
                    total_col: F.sum(name).over(cumulative_window)
                    for name, total_col in totals.items()
                },
            }
            return (
                spans.withColumns(
                    {
                        "_opens": when(extends_previous, 0).otherwise(1),
                        "next_start": next_start,
                    }
                )
                .withColumns(helper_cols)
                .select(
                    *self.keys,
                    SLICE_COLUMN,
                    "_run",
                    "_closes",
                    *[_normalize_negative_zero(schema[name]) for name in same],
                    aggregate_run("run_start", F.min),
                    aggregate_run("run_end", F.max),
                    "next_start",
                    *[
                        aggregate_run(name, agg_func)
                        for name, (agg_func, _) in aggregates.items()
                    ],
                )
                .filter("_closes")
                .drop("_closes")
            )

        spans = self._sliced(rows).withColumns(
            {
                "run_start": col(self.at),
                "run_end": col(until or self.at),
                "next_start": lit(None).cast("long"),
                **{name: as_column(value) for name, (_, value) in aggregates.items()},
            }
        )
        # Only the first and last run of a slice can be part of a longer run. Setting their slice to
        # null puts them in the same window partition for a second merge pass.
        is_first = col("_run") == 1
        is_boundary = is_first | col("next_start").isNull()
        run_filter = lit(True) if where is None else where
        partial_runs = merge_spans(spans, continues_run).filter(
            is_boundary | run_filter
        )
        regrouped = partial_runs.withColumn(
            SLICE_COLUMN, when(~is_boundary, col(SLICE_COLUMN))
        )
        return (
            merge_spans(regrouped, is_first & continues_run)
            .filter(run_filter)
            .drop(SLICE_COLUMN, "_run")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            SLICE_COLUMN, floor_to_interval(self.at, self.slice_width)
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.at, *self.ties)

    def _total(self, agg_func: Callable, name: str) -> Column:
        if agg_func is not last_known:
            return agg_func(name)
        sort_key = struct(self.at, *self.ties) if self.ties else col(self.at)
        return max_by(name, when(col(name).isNotNull(), sort_key))


def split_spans(
    spans: DataFrame, start: str, end: str, width: int, into: str
) -> DataFrame:
    """Split half-open spans at multiples of `width`, adding each segment's interval start as `into`.

    Empty spans are dropped.
    """
    interval_start = col(into)
    return (
        spans.filter(col(end) > col(start))
        .withColumn(into, explode(intervals_between(start, end, width)))
        .withColumns(
            {
                start: greatest(start, interval_start),
                end: least(end, interval_start + width),
            }
        )
    )


def _extreme_in_run(
    agg_func: Callable, name: str, cumulative_window: WindowSpec
) -> Column:
    """Return the running `F.min` or `F.max` within a run. Comparing run IDs first excludes earlier runs."""
    run_id, value = col("_run"), col(name)
    sort_keys = [run_id] if agg_func is F.max else [-run_id, value.isNull()]
    return agg_func(struct(*sort_keys, value)).over(cumulative_window)[name]


def _sum_in_run(name: str, total_col: str, cumulative_window: WindowSpec) -> Column:
    """Return the change in the running total since the run began, or null if its values are all null."""
    run_id, value = col("_run"), col(name)
    total_before_run = when(
        col("_opens") == 1, zeroifnull(total_col) - zeroifnull(value)
    )
    has_value = F.max(when(value.isNotNull(), run_id)).over(cumulative_window) == run_id
    return when(
        has_value, col(total_col) - last_known(total_before_run).over(cumulative_window)
    )


def _normalize_negative_zero(field: StructField) -> Column:
    """Replace -0.0 with 0.0, since one run may contain both."""
    if isinstance(field.dataType, FloatType | DoubleType):
        return (col(field.name) + lit(0).cast(field.dataType)).alias(field.name)
    return col(field.name)
