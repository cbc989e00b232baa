"""Forecast each device's mean power one hour ahead."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    max_by,
    sqrt,
    timestamp_millis,
    when,
)

from floorpulse.functions.times import HOUR_MS, floor_to_interval
from floorpulse.models.base import SupervisedModel, feature_vector, write_scores
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN, MACHINE_STATES, report_power
from floorpulse.storage.scratch import materialize

LEAVES = ["machinestatus", "totalActivePower"]


class PowerForecaster(SupervisedModel):
    """Linear regression on the last reading, the previous hour's mean and the device's mean power.

    Coefficients vary by the last reported state: a machine in setup is about to draw more power.
    """

    model_class = LinearRegressionModel

    def _learn_profile(self, examples: DataFrame) -> DataFrame:
        return examples.groupBy(DEVICE_COLUMN).agg(avg("previous_kw").alias("usual_kw"))

    def _with_features(self, df: DataFrame, profile: DataFrame) -> DataFrame:
        power_features = [
            col("last_kw"),
            col("previous_kw"),
            coalesce("usual_kw", "previous_kw"),
        ]
        state_interactions = [
            when(col("last_state") == state, kw)
            for state in MACHINE_STATES.values()
            for kw in power_features
        ]
        joined = lookup_join(df, profile, [DEVICE_COLUMN], "left")
        return joined.withColumn(
            "features", feature_vector(*power_features, *state_interactions)
        )

    def _can_learn_from(self, examples: DataFrame) -> bool:
        return bool(examples.agg(F.min("actual_kw") < F.max("actual_kw")).first()[0])

    def _estimator(self) -> LinearRegression:
        return LinearRegression(labelCol="actual_kw", solver="normal", regParam=1.0)

    def _outputs(self, is_trained: bool) -> dict[str, Column]:
        forecast = col("prediction" if is_trained else "previous_kw")
        return {"forecast_kw": greatest(forecast, lit(0.0))}


def build_forecast_features(reports: DataFrame) -> DataFrame:
    """Build one feature row per device and hour that follows an hour with power readings.

    Features describe the previous hour; the label `actual_kw` is null if unknown. Each window
    partition holds one row per hour, regardless of how often the device reports.
    """
    hour_ms = col("hour_ms")
    device_window = Window.partitionBy(DEVICE_COLUMN).orderBy("hour_ms")
    has_next_hour = lead(hour_ms).over(device_window) == hour_ms + HOUR_MS
    return (
        reports.withColumn("kw", report_power())
        .filter(col("kw").isNotNull())
        .groupBy(
            DEVICE_COLUMN,
            (floor_to_interval("ts_ms", HOUR_MS) + HOUR_MS).alias("hour_ms"),
        )
        .agg(
            avg("kw").alias("previous_kw"),
            max_by("kw", "ts_ms").alias("last_kw"),
            max_by("machinestatus", "ts_ms").alias("last_state"),
        )
        .withColumn(
            "actual_kw", when(has_next_hour, lead("previous_kw").over(device_window))
        )
    )


def forecast_holdout_power(reports: DataFrame, cutoff_ms: int, path: str) -> DataFrame:
    """Train on the hours before an hour-aligned cutoff and forecast the hours from the cutoff onward."""
    examples = materialize(
        build_forecast_features(reports).filter(col("actual_kw").isNotNull())
    )
    is_holdout = col("hour_ms") >= cutoff_ms
    model = PowerForecaster(reports.sparkSession, path).fit(
        examples.filter(~is_holdout)
    )
    forecasts = model.predict(examples.filter(is_holdout))

    def compute_rmse(prediction_column: str) -> Column:
        return sqrt(avg((col(prediction_column) - col("actual_kw")) ** 2))

    write_scores(
        model.folder,
        forecasts,
        hours=count("*"),
        forecast_rmse=compute_rmse("forecast_kw"),
        previous_hour_rmse=compute_rmse("previous_kw"),
    )
    hour_start = timestamp_millis("hour_ms").alias("hour_start")
    return forecasts.select(
        DEVICE_COLUMN, hour_start, "actual_kw", "previous_kw", "forecast_kw"
    )
