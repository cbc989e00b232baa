"""Test time series analyses that SQL cannot express against brute-force references or error bounds."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from floorpulse.analytics.compression import compress_samples
from floorpulse.analytics.correlations import compute_point_correlations
from floorpulse.analytics.level_shifts import segment_by_level
from floorpulse.analytics.sketches import roll_up_activity, hourly_activity
from floorpulse.plans.definitions import load_sql_definitions
from floorpulse.plans.feeds.queries import approx_active_series
from floorpulse.plans.inputs import read_samples
from floorpulse.plans.points import queries
from floorpulse.sources.files import read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    query_shared_view,
)
from tests.rows import HOUR, MINUTE, T0, at, load, reading, write_tables

SAMPLE_SCHEMA = "device_eam_code string, collection_point_code string, ts_ms long, point_value double"


def group_by_series(samples):
    series = defaultdict(list)
    for device, point, *sample in sorted(samples):
        series[device, point].append(sample)
    return {
        key: tuple(map(np.array, zip(*series_samples)))
        for key, series_samples in series.items()
    }


def make_series(values, point="TEMP"):
    return [
        ("E1", point, T0 + index * MINUTE, float(value))
        for index, value in enumerate(values)
    ]


def reference_segments(samples):
    def cost(values):
        return ((values - values.mean()) ** 2).sum()

    def split(times, values, total_cost):
        split_indices = range(20, len(values) - 19)
        gains = [
            (cost(values) - cost(values[:k]) - cost(values[k:])) / total_cost
            for k in split_indices
        ]
        if not gains or max(gains) <= 0.1:
            return [
                (
                    at(int(times[0]) - T0),
                    at(int(times[-1]) - T0),
                    len(values),
                    float(values.mean()),
                )
            ]
        k = next(
            k for k, gain in zip(split_indices, gains) if gain > max(gains) - 1e-12
        )
        return split(times[:k], values[:k], total_cost) + split(
            times[k:], values[k:], total_cost
        )

    return [
        (*key, *segment)
        for key, (times, values) in group_by_series(samples).items()
        for segment in split(
            times, values, cost(values) if np.ptp(values) else math.inf
        )
    ]


def reference_correlations(samples):
    devices = defaultdict(dict)
    for (device, point), series in group_by_series(samples).items():
        devices[device][point] = dict(zip(*series))
    for device, points in devices.items():
        for a, b in combinations(sorted(points), 2):
            paired = np.array(
                [(points[a][ms], points[b][ms]) for ms in points[a] if ms in points[b]]
            )
            if len(paired) >= 10:
                has_variance = np.ptp(paired, axis=0).all()
                yield device, a, b, len(paired), (
                    float(np.corrcoef(paired.T)[0, 1]) if has_variance else None
                )


def reference_downsampled_size(times, values):
    tolerance = 0.05 * np.ptp(values) + 1e-6
    start = 0
    num_retained = min(2, len(times))
    for end in range(2, len(times)):
        interpolated = np.interp(
            times[start:end], times[[start, end]], values[[start, end]]
        )
        if np.abs(interpolated - values[start:end]).max() > tolerance:
            start, num_retained = end - 1, num_retained + 1
    return num_retained


def assert_valid_downsampling(downsampled_rows, samples):
    assert len(set(downsampled_rows)) == len(downsampled_rows) and set(
        downsampled_rows
    ) <= set(samples)
    downsampled = group_by_series(downsampled_rows)
    original = group_by_series(samples)
    for key, (times, values) in original.items():
        assert downsampled[key][0][[0, -1]].tolist() == times[[0, -1]].tolist()
        assert (
            np.abs(np.interp(times, *downsampled[key]) - values).max()
            <= 0.05 * np.ptp(values) + 1e-6
        )
    assert len(downsampled_rows) <= 1.5 * sum(
        reference_downsampled_size(*series) for series in original.values()
    )


def test_level_shifts(spark, data_dir):
    expected = reference_segments(query_shared_view("samples", data_dir))
    assert_same_rows(queries.point_level_shifts(spark, str(data_dir)), expected)


def test_level_shifts_of_series_too_long_for_one_task(spark, awkward_dir):
    segments = segment_by_level(read_samples(spark, awkward_dir), samples_per_task=30)
    assert_same_rows(
        segments, reference_segments(query_shared_view("samples", awkward_dir))
    )


@pytest.mark.parametrize("per_task", [1, 1000], ids=["by joins", "in memory"])
def test_level_shifts_break_ties_by_earliest_index_and_do_not_split_constant_series(
    spark, per_task
):
    samples = make_series([0.1] * 30 + [0.2] * 5 + [0.3] * 30) + make_series(
        [0.1] * 90, "FLAT"
    )
    segments = segment_by_level(
        spark.createDataFrame(samples, SAMPLE_SCHEMA), samples_per_task=per_task
    )
    assert [(row[1], row[4]) for row in collect_sorted_rows(segments)] == [
        ("FLAT", 90),
        ("TEMP", 30),
        ("TEMP", 35),
    ]


def test_correlations(spark, data_dir):
    expected = list(reference_correlations(query_shared_view("samples", data_dir)))
    assert_same_rows(queries.point_correlations(spark, str(data_dir)), expected)


def test_correlations_are_stable_with_large_offsets_and_small_arrow_batches(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    x, noise = np.random.default_rng(1).integers(0, 50, (2, 600))
    samples = (
        make_series(x, "A") + make_series(x + noise, "B") + make_series([3] * 600, "C")
    )
    shifted_samples = [(*row[:3], row[3] + 1e9) for row in samples]
    result = compute_point_correlations(
        spark.createDataFrame(shifted_samples, SAMPLE_SCHEMA)
    )
    assert_same_rows(result, list(reference_correlations(samples)))


def test_many_points_without_shared_timestamps_yield_no_correlations(spark):
    disjoint_samples = [("E1", f"P{i}", T0 + i, 1.0) for i in range(10_000)]
    result = compute_point_correlations(
        spark.createDataFrame(disjoint_samples, SAMPLE_SCHEMA), min_pairs=1
    )
    assert not result.collect() and "Arrow" not in get_physical_plan(result)


def test_compression(spark, data_dir):
    downsampled_rows = collect_sorted_rows(
        queries.point_compression(spark, str(data_dir))
    )
    assert_valid_downsampling(downsampled_rows, query_shared_view("samples", data_dir))


@pytest.mark.parametrize("shape", ["ramp", "wave", "walk"])
def test_chunked_compression_meets_error_and_size_bounds(spark, shape):
    steps = np.arange(5000)
    noise = np.random.default_rng(2).normal(size=5000)
    values = {
        "ramp": steps + 20 * noise,
        "wave": np.sin(steps / 300),
        "walk": noise.cumsum(),
    }[shape]
    samples = make_series(values)
    assert_valid_downsampling(
        collect_sorted_rows(
            compress_samples(
                spark.createDataFrame(samples, SAMPLE_SCHEMA), chunk_size=200
            )
        ),
        samples,
    )


@pytest.mark.parametrize("chunks_per_bend", [0.9, 1.5, 40])
def test_compression_with_segment_length_near_chunk_size(spark, chunks_per_bend):
    steps = np.arange(12_000)
    samples = make_series(
        np.abs(steps / (240 * chunks_per_bend) % 2 - 1) + 0.01 * (steps % 2)
    )
    assert_valid_downsampling(
        collect_sorted_rows(
            compress_samples(
                spark.createDataFrame(samples, SAMPLE_SCHEMA), chunk_size=240
            )
        ),
        samples,
    )


def test_million_sample_ramp_compresses_to_endpoints(spark):
    size = 1_008_000
    value_expr = f"id / {size} + if(hash(id) > 0, 0.02D, -0.02D)"
    ramp = spark.range(size).selectExpr(
        "'E1'", "'TEMP'", f"{T0} + id * 1000", value_expr
    )
    assert (
        compress_samples(
            ramp.toDF(*[column.split()[0] for column in SAMPLE_SCHEMA.split(",")])
        ).count()
        == 2
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    series = defaultdict(list)
    for row in load(data_dir, "point_readings").to_pylist():
        key, value = (row["device_eam_code"], row["collection_point_code"]), row[
            "point_value"
        ]
        if all(key) and value is not None and math.isfinite(value):
            series[key].append(value)
    result = collect_sorted_rows(queries.approx_point_quantiles(spark, str(data_dir)))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in series.items()
    }
    for device, point, n, *estimates in result:
        for q, estimate in zip((0.01, 0.5, 0.99), estimates):
            ranks = np.flatnonzero(np.sort(series[device, point]) == estimate) + 1
            assert np.abs(ranks - q * n).min() <= 0.002 * n + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    periods = defaultdict(list)
    for row in load(data_dir, "point_readings").to_pylist():
        series_key = row["device_eam_code"], row["collection_point_code"]
        for period_format in (
            ("%Y-%m-%d %H", "%Y-%m-%d", "all") if all(series_key) else ()
        ):
            periods[row["arrived_at"].strftime(period_format)].append(
                (series_key[0], series_key, row["uuid"])
            )
    result = collect_sorted_rows(approx_active_series(spark, str(data_dir)))
    assert {row[0]: row[1] for row in result} == {
        period: len(records) for period, records in periods.items()
    }
    for period, _, *estimates in result:
        exact_counts = [
            len(set(column) - {None, ""}) for column in zip(*periods[period])
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_hourly_summaries_from_separate_loads_are_mergeable(spark, awkward_dir):
    readings = read_table(spark, awkward_dir, "point_readings")
    even, odd = (
        hourly_activity(readings.filter(f"msg_id % 2 = {remainder}"))
        for remainder in (0, 1)
    )
    assert_same_rows(
        roll_up_activity(even.union(odd)).drop("uuids"),
        roll_up_activity(hourly_activity(readings)).drop("uuids"),
    )


def test_outliers_ignore_nulls_and_duplicates_in_dense_and_sparse_series(
    spark, tmp_path
):
    readings = []
    for step in (MINUTE, 4 * MINUTE, 3 * HOUR):
        for i in range(200):
            valid_row = reading(
                i * step, 50.0 if i % 23 == 22 else float(i % 3), point=f"EVERY_{step}"
            )
            # Synthetic bad records: a duplicate, a resend with a null value, and a copy with a null device.
            null_value_row = reading(i * step, None, point=f"EVERY_{step}")
            readings += [
                valid_row,
                valid_row,
                null_value_row,
                valid_row | {"device_eam_code": None},
            ]
    outliers = queries.point_rolling_outliers(
        spark, write_tables(tmp_path, point_readings=readings)
    )
    assert_matches_sql(
        outliers, load_sql_definitions()["point_rolling_outliers"], tmp_path
    )
    assert outliers.count() == 3 * 8
