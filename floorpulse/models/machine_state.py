"""Classify a machine's state from its electrical readings."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, lit, md5, try_divide

from floorpulse.functions.values import is_finite
from floorpulse.models.base import SupervisedModel, feature_vector, write_scores
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN, RUNNING, MACHINE_STATES
from floorpulse.storage.scratch import materialize

LEAVES = ["machinestatus", "meterId", "totalActivePower", "powerFactorTotal"]
METER_KEYS = [DEVICE_COLUMN, "meterId"]


class StateClassifier(SupervisedModel):
    """A decision tree on a meter's power factor and its load relative to its own peak.

    The profile needs no state labels, so it can also be computed for machines without a status signal.
    """

    model_class = DecisionTreeClassificationModel

    def _learn_profile(self, examples: DataFrame) -> DataFrame:
        return examples.groupBy(*METER_KEYS).agg(
            F.max("totalActivePower").alias("peak_kw"),
            F.round(F.max("powerFactorTotal"), 1).alias("peak_factor"),
        )

    def _with_features(self, rows: DataFrame, profile: DataFrame) -> DataFrame:
        relative_load = try_divide("totalActivePower", "peak_kw")
        features = feature_vector(
            relative_load, col("powerFactorTotal"), col("peak_factor"), step=0.01
        )
        return lookup_join(rows, profile, METER_KEYS, "left").withColumn(
            "features", features
        )

    def _training_rows(self, featurized: DataFrame) -> DataFrame:
        """Aggregate identical examples into counts so the data is scanned once and the tree needs no sampling."""
        return featurized.groupBy("features", "machinestatus").count()

    def _estimator(self) -> DecisionTreeClassifier:
        return DecisionTreeClassifier(
            labelCol="machinestatus", weightCol="count", maxDepth=6, maxBins=256, seed=1
        )

    def _outputs(self, is_trained: bool) -> dict[str, Column]:
        return {
            "predicted_state": (
                col("prediction").cast("int") if is_trained else lit(RUNNING)
            )
        }


def extract_electrical_readings(reports: DataFrame) -> DataFrame:
    """Flatten clean reports and keep those whose first meter has a finite power and power factor."""
    flattened = flatten_records(reports).fillna("", ["meterId"])
    return flattened.filter(
        is_finite("totalActivePower") & is_finite("powerFactorTotal")
    )


def predict_holdout_states(reports: DataFrame, path: str) -> DataFrame:
    """Split the reports by hash, train on 75% and predict the held-out 25%."""
    state = col("machinestatus")
    examples = materialize(
        extract_electrical_readings(reports).filter(
            state.isin(*MACHINE_STATES.values())
        )
    )
    is_held_out = md5(concat_ws("|", DEVICE_COLUMN, "ts_ms")) < "4"
    model = StateClassifier(reports.sparkSession, path).fit(
        examples.filter(~is_held_out)
    )
    predictions = model.predict(examples.filter(is_held_out))
    is_correct = (state == col("predicted_state")).cast("int")
    write_scores(
        model.folder, predictions, examples=count("*"), accuracy=avg(is_correct)
    )
    return predictions.select(DEVICE_COLUMN, "ts_ms", state, "predicted_state")
