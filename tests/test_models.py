"""Model tests covering holdout performance, temporal data leakage and persistence."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from floorpulse.models import (
    fault_risk,
    machine_state,
    meter_anomalies,
    power_forecast,
    remaining_life,
)
from floorpulse.operators.reports import clean_reports
from floorpulse.plans.inputs import read_reports, read_samples
from floorpulse.plans.models import queries
from tests.compare import assert_same_rows, collect_sorted_rows, query_shared_view
from tests.rows import (
    HOUR,
    MINUTE,
    T0,
    arrival,
    at,
    create_df,
    load,
    meter,
    report,
    write_tables,
)


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def scores(model_dir) -> dict:
    return json.loads((model_dir / "scores.json").read_text())


def get_holdout_start_ms(data_dir) -> int:
    latest_arrival = max(load(data_dir, "telemetry_batches")["arrived_at"].to_pylist())
    return int(latest_arrival.timestamp() * 1000) - 24 * HOUR


def pairwise_auc(positive_scores: np.ndarray, negative_scores: np.ndarray) -> float:
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_state_classifier_beats_majority_class_baseline_and_reloads(
    spark, sample_dir, tmp_path
):
    result = table(
        queries.machine_state_classifier(spark, str(sample_dir), str(tmp_path))
    )
    holdout_filter = (
        "machinestatus BETWEEN 0 AND 4 AND md5(device_eam_code || '|' || ts_ms)[1] <= '3' AND "
        "isfinite(meters[1].totalPower.totalActivePower + meters[1].powerFactor.powerFactorTotal)"
    )
    expected = query_shared_view(
        "reports", sample_dir, "device_eam_code, ts_ms, machinestatus", holdout_filter
    )
    assert_same_rows(result.iloc[:, :3].values.tolist(), expected)

    accuracy = (result.machinestatus == result.predicted_state).mean()
    assert (
        1 - accuracy
        <= (1 - result.machinestatus.value_counts(normalize=True).max()) / 4
    )
    assert scores(tmp_path)["accuracy"] == pytest.approx(accuracy)

    readings = machine_state.extract_electrical_readings(
        read_reports(spark, sample_dir, *machine_state.LEAVES)
    )
    reloaded_predictions = (
        machine_state.StateClassifier(spark, tmp_path)
        .load()
        .predict(readings.drop("machinestatus"))
    )
    assert len(result.merge(table(reloaded_predictions))) == len(result)


def test_forecast_beats_previous_hour_baseline(spark, sample_dir, tmp_path):
    result = table(queries.power_forecast(spark, str(sample_dir), str(tmp_path)))
    power_readings = query_shared_view(
        "reports", sample_dir, f"device_eam_code, ts_ms // {HOUR}, kw", "kw IS NOT NULL"
    )
    hourly_kw = pd.DataFrame(power_readings).groupby([0, 1])[2].mean().to_dict()
    holdout_start_hour = get_holdout_start_ms(sample_dir) // HOUR
    expected = [
        (device, at(hour * HOUR - T0), kw, hourly_kw[device, hour - 1])
        for (device, hour), kw in hourly_kw.items()
        if hour >= holdout_start_hour and (device, hour - 1) in hourly_kw
    ]
    actual = [
        (device, hour.to_pydatetime(), *kw) for device, hour, *kw, _ in result.values
    ]
    assert_same_rows(actual, expected)

    errors = [
        math.dist(result[prediction_col], result.actual_kw)
        for prediction_col in ("forecast_kw", "previous_kw")
    ]
    assert result.forecast_kw.min() >= 0 and errors[0] < errors[1]
    assert scores(tmp_path)["forecast_rmse"] < scores(tmp_path)["previous_hour_rmse"]


def test_fault_risk_ranks_faulting_machines_higher(spark, sample_dir, tmp_path):
    result = table(queries.fault_risk(spark, str(sample_dir), str(tmp_path)))
    faults = query_shared_view(
        "reports", sample_dir, "device_eam_code, ts_ms", "machinestatus = 3"
    )
    running_filter = (
        f"machinestatus = 1 AND ts_ms >= {get_holdout_start_ms(sample_dir)}"
    )
    expected = [
        (
            device,
            ms,
            any(
                fault_device == device and 0 < fault_ms - ms <= HOUR
                for fault_device, fault_ms in faults
            ),
        )
        for device, ms in query_shared_view(
            "reports", sample_dir, "device_eam_code, ts_ms", running_filter
        )
    ]
    assert_same_rows(result.iloc[:, :3].values.tolist(), expected)

    auc = pairwise_auc(
        result.risk[result.faulted].values, result.risk[~result.faulted].values
    )
    assert result.risk.between(0, 1).all() and auc >= 0.75
    assert scores(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_features_do_not_leak_future_data(spark, sample_dir):
    reports = read_reports(
        spark, sample_dir, *fault_risk.INPUT_FIELDS, *power_forecast.LEAVES
    )
    cutoff_ms = get_holdout_start_ms(sample_dir) // HOUR * HOUR
    past_reports = reports.where(col("ts_ms") < cutoff_ms)
    assert_same_rows(
        fault_risk.build_fault_features(reports)
        .where(col("ts_ms") < cutoff_ms)
        .drop("faulted", "label"),
        fault_risk.build_fault_features(past_reports).drop("faulted", "label"),
    )
    assert_same_rows(
        power_forecast.build_forecast_features(reports)
        .where(col("hour_ms") <= cutoff_ms)
        .drop("actual_kw"),
        power_forecast.build_forecast_features(past_reports).drop("actual_kw"),
    )


def test_remaining_life_is_shorter_before_holdout_failures(spark, sample_dir, tmp_path):
    reports = read_reports(spark, sample_dir, *remaining_life.LEAVES)
    samples = read_samples(spark, sample_dir)
    cutoff_ms = get_holdout_start_ms(sample_dir) // HOUR * HOUR
    is_before_cutoff = col("ts_ms") < cutoff_ms
    train_df = remaining_life.build_hourly_features(
        reports.where(is_before_cutoff), samples.where(is_before_cutoff)
    )
    model = remaining_life.RemainingLifeModel(spark, tmp_path).fit(
        train_df.where("life_hours > 0")
    )
    holdout_df = remaining_life.build_hourly_features(reports, samples).where(
        col("hour_ms") >= cutoff_ms
    )
    result = table(model.predict(holdout_df.where("life_hours > 0")))

    imminent_failures = result[(result.failed == 1) & (result.life_hours <= 1)]
    survivors = result[result.life_hours > 1]
    assert (
        pairwise_auc(
            survivors.remaining_hours.values, imminent_failures.remaining_hours.values
        )
        > 0.7
    )


def test_remaining_life_returns_ordered_prediction_interval_per_device(
    spark, sample_dir
):
    result = table(queries.remaining_life(spark, str(sample_dir)))
    devices = query_shared_view("held_states", sample_dir, "DISTINCT device_eam_code")
    assert sorted(result.device_eam_code) == sorted(device for (device,) in devices)
    assert result.eval("0 < earliest_hours < remaining_hours < latest_hours").all()


def test_remaining_life_interval_has_about_80_percent_holdout_coverage(
    spark, data_root, tmp_path
):
    queries.remaining_life(spark, str(data_root / "sf0.1"), str(tmp_path))
    assert (
        scores(tmp_path)["hours"] > 1000 and 0.7 <= scores(tmp_path)["in_range"] <= 0.9
    )
    profile_point_codes = {
        code for code, *_ in spark.read.parquet(str(tmp_path / "profile")).collect()
    }
    assert {"TEMP", "VIBRATION", "RPM", "GUARD_OPEN"} < profile_point_codes


def test_operating_modes_separates_nearby_clusters(spark, tmp_path):
    centers = [(load, factor) for load in (0.998, 1.0) for factor in (0.9, 0.902)]
    points = np.repeat(centers, 100, axis=0) + np.random.default_rng(4).uniform(
        -1e-4, 0, (400, 2)
    )
    meters = [
        meter(totalActivePower=load, powerFactorTotal=factor) for load, factor in points
    ]
    batch = [
        report(index, meters=[meter_reading])
        for index, meter_reading in enumerate(meters)
    ]
    input_dir = write_tables(tmp_path, telemetry_batches=[arrival(0, batch=batch)])
    result = table(queries.operating_modes(spark, str(input_dir)))
    assert (
        len({*zip((result.ts_ms - T0) // 100, result["mode"])})
        == result["mode"].nunique()
        == 4
    )


def test_operating_mode_clusters_are_compact_and_ordered_by_load(
    spark, sample_dir, tmp_path
):
    result = table(queries.operating_modes(spark, str(sample_dir), str(tmp_path)))
    points = result[["relative_load", "power_factor"]]
    centroids = points.groupby(result["mode"]).mean()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert (result.groupby("device_eam_code").relative_load.max() == 1).all()
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.relative_load.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result["mode"]).mean() >= 0.98
    assert (
        squared_distances[result.index, result["mode"]].sum()
        <= 0.1 * ((points - points.mean()) ** 2).values.sum()
    )
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    vector_expr = (
        "[meters[1].voltage.voltageL1L2, meters[1].powerFactor.powerFactorTotal, "
        "meters[1].unbalance.unbalanceVoltage, meters[1].unbalance.unbalanceCurrent]"
    )
    columns = (
        f"device_eam_code, ts_ms, coalesce(machinetype_code, ''), {vector_expr} AS v"
    )
    reports = query_shared_view(
        "reports", data_dir, columns, "isfinite(v[1] + v[2] + v[3] + v[4])"
    )
    expected = []
    for _, group in pd.DataFrame(reports).groupby(2):
        centred = np.stack(group[3]) - np.stack(group[3]).mean(axis=0)
        for (*key, _), deviation in zip(group.values, centred):
            score = (
                float(deviation @ np.linalg.solve(np.cov(centred.T), deviation))
                if len(group) >= 30
                else None
            )
            expected.append((*key, score, (score or 0) > 18.467))
    assert_same_rows(queries.meter_anomaly_scores(spark, str(data_dir)), expected)


@pytest.mark.parametrize(
    "fourth",
    [lambda a, b: 0.3, lambda a, b: 0.1 * a + 0.7 * b],
    ids=["constant", "derived"],
)
def test_singular_covariance_yields_null_scores(spark, fourth):
    def make_report(ms, a, b, c):
        return report(
            ms,
            meters=[
                meter(
                    **dict(
                        zip(meter_anomalies.MEASURE_COLUMNS, (a, b, c, fourth(a, b)))
                    )
                )
            ],
        )

    samples = np.random.default_rng(3).random((40, 3)).tolist()
    batch = [
        make_report(index * MINUTE, *sample) for index, sample in enumerate(samples)
    ]
    reports = clean_reports(
        create_df(spark, "telemetry_batches", [arrival(0, batch=batch)])
    )
    vectors = meter_anomalies.extract_meter_vectors(reports)
    result = meter_anomalies.score_anomalies(
        vectors, meter_anomalies.fit_type_profiles(vectors)
    )
    assert_same_rows(result.select("score", "anomalous"), [(None, False)] * 40)
