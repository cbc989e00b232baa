"""Test that time-sliced operators match a single window over each full series."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lit, row_number

from floorpulse.operators.ranking import with_rank
from floorpulse.operators.timeline import Timeline, last_known, split_spans
from tests.compare import assert_same_rows, get_physical_plan

rng = Random(3)
ROWS = [
    (key, at, rng.choice([None, 1, 1, 1, 2]))
    for key, count in [("dense", 300), ("sparse", 25), (None, 40), ("single", 1)]
    for at in sorted(rng.sample(range(-200, 200), count))
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame(ROWS, "key string, at long, value long")


@pytest.fixture
def whole(spark):
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(params=[1, 16, 1000])
def timeline(request):
    return Timeline(["key"], at="at", slice_width=request.param)


def test_find_rows_matches_unsliced_window(series, timeline, whole):
    def build_columns(window):
        return {
            "third": lag("at", 3).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-3, 0)),
        }

    for condition in (lit(True), col("sum") > 4):
        expected_df = series.withColumns(build_columns(whole)).filter(condition)
        assert_same_rows(
            timeline.find_rows(series, build_columns, before=3, where=condition),
            expected_df,
        )


def test_find_rows_filters_on_derived_columns(series, timeline, whole):
    def build_columns(window):
        return {
            "first": lag("value").over(window),
            "third": lag("value", 3).over(window),
        }

    derived_columns = {"rise": col("first") - col("third")}
    for condition in (col("rise") > 0, col("rise").isNull()):
        expected_df = (
            series.withColumns(build_columns(whole))
            .withColumns(derived_columns)
            .filter(condition)
            .drop("first", "third")
        )
        assert_same_rows(
            timeline.find_rows(series, build_columns, 3, condition, derived_columns),
            expected_df,
        )


def test_over_time_matches_unsliced_window(series, timeline, whole):
    def build_columns(window):
        return {"near": F.sum("value").over(window.rangeBetween(-20, 5))}

    expected_df = series.withColumns(build_columns(whole))
    assert_same_rows(
        timeline.over_time(series, build_columns, before=20, after=5), expected_df
    )


def test_preceding_matches_unsliced_window(series, timeline, whole):
    aggregations = {
        "total": F.sum,
        "least": F.min,
        "greatest": F.max,
        "last": last_known,
    }
    preceding_window = whole.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        timeline.preceding(
            series,
            **{name: (agg_func, "value") for name, agg_func in aggregations.items()}
        ),
        series.withColumns(
            {
                name: agg_func("value").over(preceding_window)
                for name, agg_func in aggregations.items()
            }
        ),
    )


@pytest.mark.parametrize("max_gap", [None, 3])
def test_runs_group_consecutive_equal_values(series, timeline, max_gap):
    expected_runs = []
    for key, group_rows in groupby(ROWS, lambda row: row[0]):
        run = None
        for _, at, value in group_rows:
            if (
                run
                and run["value"] == value
                and (max_gap is None or at - run["end"] <= max_gap)
            ):
                run.update(end=at, size=run["size"] + 1)
                continue
            if run:
                run["next"] = at
            run = {
                "key": key,
                "value": value,
                "start": at,
                "end": at,
                "next": None,
                "size": 1,
            }
            expected_runs.append(run)
    runs_df = timeline.runs(series, ["value"], max_gap, size=(F.sum, lit(1)))
    assert_same_rows(runs_df, [tuple(run.values()) for run in expected_runs])


def test_runs_plan_has_two_sorts_and_no_aggregate(series):
    aggregations = {
        "size": (F.sum, lit(1)),
        "least": (F.min, "at"),
        "greatest": (F.max, "at"),
    }
    plan = get_physical_plan(
        Timeline(["key"], at="at").runs(series, ["value"], **aggregations)
    )
    assert "Aggregate" not in plan and plan.count("Sort [") == 2


def test_runs_aggregate_independently_and_ignore_nulls(series, timeline):
    expected_rows = []
    for (key, _), group_rows in groupby(ROWS, lambda row: (row[0], row[1] // 7)):
        values = [value for _, _, value in group_rows if value is not None]
        expected_rows.append(
            (key, sum(values), min(values), max(values))
            if values
            else (key, None, None, None)
        )
    aggregations = {
        "total": (F.sum, "value"),
        "least": (F.min, "value"),
        "greatest": (F.max, "value"),
    }
    runs_df = timeline.runs(
        series.withColumn("week", floor(col("at") / 7)), ["week"], **aggregations
    )
    assert_same_rows(runs_df.select("key", *aggregations), expected_rows)


def test_runs_merge_signed_zeros_and_preserve_float_sum_precision(spark, timeline):
    values = [(1.0, 1e30), (-0.0, 0.25), (0.0, 0.25), (-0.0, 0.25)]
    df = spark.createDataFrame(
        [("a", at, *pair) for at, pair in enumerate(values)],
        "key string, at long, value double, load double",
    )
    runs_df = timeline.runs(df, ["value"], load=(F.sum, "load"))
    assert_same_rows(
        runs_df.select(col("value").cast("string"), "load"),
        [("1.0", 1e30), ("0.0", 0.75)],
    )


def test_split_spans_splits_at_boundaries_and_drops_empty_spans(spark):
    spans_df = spark.createDataFrame(
        [(5, 25), (10, 20), (7, 7)], "start long, end long"
    )
    split_df = split_spans(spans_df, "start", "end", 10, into="piece")
    assert_same_rows(split_df, [(5, 10, 0), (10, 20, 10), (20, 25, 20), (10, 20, 10)])


def test_with_rank_matches_global_window_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).withColumn("weight", col("id") % 7)
    order_by = [desc("weight"), "id"]
    global_window = Window.orderBy(*order_by)
    cumulative_share = F.sum("weight").over(global_window) / sum(
        n % 7 for n in range(500)
    )
    expected_df = df.select("*", row_number().over(global_window), cumulative_share)
    assert_same_rows(with_rank(df, order_by, "weight"), expected_df)
