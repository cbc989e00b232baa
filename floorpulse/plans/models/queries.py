"""Queries that train a model and save it to `target` (a scratch directory by default)."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from floorpulse.functions.times import DAY_MS, HOUR_MS
from floorpulse.models import fault_risk as risk
from floorpulse.models import machine_state, meter_anomalies
from floorpulse.models import operating_modes as modes
from floorpulse.models import power_forecast as forecast
from floorpulse.models import remaining_life as life
from floorpulse.models.energy_baseline import fit_energy_baseline
from floorpulse.operators.reports import COUNTER_LEAVES
from floorpulse.plans.inputs import read_batches, read_reports, read_samples, stored
from floorpulse.storage.scratch import materialize, create_scratch_dir

HOLDOUT_MS = DAY_MS


def energy_baseline(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each device's base load and energy per unit."""
    coefficients = fit_energy_baseline(read_reports(spark, data_dir, *COUNTER_LEAVES))
    return stored(coefficients, "coefficients", target)


def machine_state_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the actual and predicted machine state for each report in the holdout set."""
    reports = read_reports(spark, data_dir, *machine_state.LEAVES)
    return machine_state.predict_holdout_states(
        reports, target or create_scratch_dir(spark, "machine_state")
    )


def operating_modes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each report that shows power draw to one of four operating mode clusters."""
    points = materialize(
        modes.extract_operating_points(read_reports(spark, data_dir, *modes.LEAVES))
    )
    return modes.with_mode(
        points, stored(modes.fit_mode_centroids(points), "centres", target)
    )


def meter_anomaly_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score each report by its distance from the electrical profile of its machine type."""
    reports = read_reports(
        spark, data_dir, meter_anomalies.MACHINE_TYPE, *meter_anomalies.MEASURE_COLUMNS
    )
    vectors = materialize(meter_anomalies.extract_meter_vectors(reports))
    profiles = stored(meter_anomalies.fit_type_profiles(vectors), "profiles", target)
    return meter_anomalies.score_anomalies(vectors, profiles)


def power_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast hour-ahead power for the last day using a model trained on the preceding days."""
    reports = read_reports(spark, data_dir, *forecast.LEAVES)
    cutoff_ms = int(_cutoff_ms(spark, data_dir) // HOUR_MS) * HOUR_MS
    return forecast.forecast_holdout_power(
        reports, cutoff_ms, target or create_scratch_dir(spark, "forecast")
    )


def fault_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict fault risk for the last day's running-state reports using a model trained on the preceding days."""
    reports = read_reports(spark, data_dir, *risk.INPUT_FIELDS)
    cutoff_ms = math.ceil(_cutoff_ms(spark, data_dir))
    return risk.predict_holdout_risks(
        reports, cutoff_ms, target or create_scratch_dir(spark, "fault_risk")
    )


def remaining_life(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each device's running hours until its next fault."""
    reports = read_reports(spark, data_dir, *life.LEAVES)
    samples = read_samples(spark, data_dir)
    return life.remaining_life(
        reports, samples, target or create_scratch_dir(spark, "remaining_life")
    )


def _cutoff_ms(spark: SparkSession, data_dir: str) -> float:
    latest_arrival_us = (
        read_batches(spark, data_dir).agg(unix_micros(F.max("arrived_at"))).first()[0]
    )
    return (latest_arrival_us or 0) / 1000 - HOLDOUT_MS
