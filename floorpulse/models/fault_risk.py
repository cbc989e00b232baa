"""Predict the risk that a running machine will soon report a fault."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    try_divide,
    when,
)

from floorpulse.functions.times import HOUR_MS
from floorpulse.functions.values import finite_or_null
from floorpulse.models.base import SupervisedModel, feature_vector, write_scores
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN, FAULT, RUNNING
from floorpulse.operators.timeline import Timeline
from floorpulse.storage.scratch import materialize

INPUT_FIELDS = ["machinestatus", "unbalanceCurrent"]
HORIZON_MS = HOUR_MS


class FaultRiskModel(SupervisedModel):
    """Logistic regression on current unbalance, which increases before a fault.

    Features are derived from the latest value, the previous hour's mean and the device's baseline.
    """

    model_class = LogisticRegressionModel

    def _learn_profile(self, examples: DataFrame) -> DataFrame:
        healthy = examples.filter(~col("faulted"))
        return healthy.groupBy(DEVICE_COLUMN).agg(
            avg("unbalance").alias("usual_unbalance")
        )

    def _with_features(self, rows: DataFrame, profile: DataFrame) -> DataFrame:
        latest = coalesce("unbalance", "recent_unbalance", "usual_unbalance")
        deltas = [
            latest - col(baseline_col)
            for baseline_col in ("recent_unbalance", "usual_unbalance")
        ]
        features = feature_vector(latest, *deltas, step=0.05)
        return lookup_join(rows, profile, [DEVICE_COLUMN], "left").withColumn(
            "features", features
        )

    def _training_rows(self, featurized: DataFrame) -> DataFrame:
        """Aggregate identical examples into counts so that iteration cost is independent of data volume."""
        return featurized.groupBy("features", "label").count()

    def _estimator(self) -> LogisticRegression:
        return LogisticRegression(
            weightCol="count", regParam=1e-3, tol=1e-4, family="binomial"
        )

    def _outputs(self, is_trained: bool) -> dict[str, Column]:
        return {
            "risk": vector_to_array(col("probability"))[1] if is_trained else lit(0.5)
        }


def log_unbalance() -> Column:
    """Log-transform current unbalance to keep spikes from dominating."""
    return log1p(F.abs(finite_or_null("unbalanceCurrent")))


def build_fault_features(reports: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Return the clean reports of running machines with their rolling mean unbalance and a `faulted` label."""
    state = col("machinestatus")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        # Subtract running totals to keep the cost linear regardless of how often a device reports.
        def aggregate_range(agg_expr: Column, after_ms: int, until_ms: int) -> Column:
            start_total, end_total = (
                agg_expr.over(window.rangeBetween(Window.unboundedPreceding, offset))
                for offset in (after_ms, until_ms)
            )
            return end_total - coalesce(start_total, lit(0))

        sum_and_count = [
            aggregate_range(agg_func("unbalance"), -horizon_ms, -1)
            for agg_func in (F.sum, count)
        ]
        return {
            "recent_unbalance": try_divide(*sum_and_count),
            "faulted": aggregate_range(count(when(state == FAULT, 1)), 0, horizon_ms)
            > 0,
        }

    flattened = flatten_records(reports).select(
        DEVICE_COLUMN, "ts_ms", state, log_unbalance().alias("unbalance")
    )
    timeline = Timeline([DEVICE_COLUMN], slice_width=4 * horizon_ms)
    return (
        timeline.over_time(
            flattened, build_window_columns, before=horizon_ms, after=horizon_ms
        )
        .filter(state == RUNNING)
        .withColumn("label", col("faulted").cast("double"))
    )


def predict_holdout_risks(reports: DataFrame, cutoff_ms: int, path: str) -> DataFrame:
    """Train on reports whose outcome was known before the cutoff, and score reports at or after it."""
    examples = materialize(build_fault_features(reports))
    ts_ms = col("ts_ms")
    training = examples.filter(ts_ms < cutoff_ms - HORIZON_MS)
    model = FaultRiskModel(reports.sparkSession, path).fit(training)
    predictions = model.predict(examples.filter(ts_ms >= cutoff_ms))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)
    write_scores(
        model.folder,
        predictions,
        reports=count("*"),
        faulted=count_if("faulted"),
        area_under_roc=lit(auc),
    )
    return predictions.select(DEVICE_COLUMN, "ts_ms", "faulted", "risk")
