"""Estimate remaining useful life: a machine's running time until its next fault."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    desc,
    greatest,
    inline,
    lit,
    log1p,
    max_by,
    regr_r2,
    regr_slope,
    stddev,
    struct,
    tanh,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from floorpulse.analytics.machines import compute_state_changes
from floorpulse.functions.times import HOUR_MS, floor_to_interval
from floorpulse.functions.values import finite_or_null
from floorpulse.models.base import SupervisedModel, feature_vector, write_scores
from floorpulse.models.fault_risk import log_unbalance
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN, SERIES_KEYS
from floorpulse.storage.scratch import materialize

LEAVES = ["machinestatus", "unbalanceCurrent"]

# The reported current unbalance is treated as an extra sensor point with this code.
UNBALANCE_POINT_CODE = "(current unbalance)"

TREND_HOURS = 6
TREND_FEATURES = ["level", "slope"]

ESTIMATE_QUANTILES = {
    "earliest_hours": 0.1,
    "remaining_hours": 0.5,
    "latest_hours": 0.9,
}
MIN_FAILURES = 10

# A trend gets zero weight unless its regression slope is over this many standard errors from zero.
MIN_EVIDENCE = 3

# One device in this many is held out of training.
HOLDOUT_MODULUS = 5


class RemainingLifeModel(SupervisedModel):
    """A Weibull survival regression on sensor trends and the running time since the last fault.

    All of a device's sensor points contribute. For each point code, the profile weights each trend
    by its association with a failure in the next running hour; the weighted sum is the wear index.
    Hours with no later observed failure are kept as right-censored observations.
    """

    model_class = AFTSurvivalRegressionModel

    def _learn_profile(self, examples: DataFrame) -> DataFrame:
        fails_soon = ((col("failed") == 1) & (col("life_hours") <= 1)).cast("double")

        def compute_weight(name: str) -> Column:
            shrinkage = try_divide(
                lit(MIN_EVIDENCE**2), regr_r2("fails_soon", name) * count("*")
            )
            return regr_slope("fails_soon", name) * greatest(1 - shrinkage, lit(0.0))

        weights = [
            compute_weight(name).alias(f"{name}_weight") for name in TREND_FEATURES
        ]
        return (
            examples.select(fails_soon.alias("fails_soon"), inline("trends"))
            .groupBy(POINT_COLUMN)
            .agg(*weights)
        )

    def _with_features(self, df: DataFrame, profile: DataFrame) -> DataFrame:
        join_keys = [DEVICE_COLUMN, "hour_ms"]
        wear = (
            lookup_join(
                df.select(*join_keys, inline("trends")), profile, [POINT_COLUMN]
            )
            .groupBy(*join_keys)
            .agg(
                F.sum(
                    sum(
                        col(name) * zeroifnull(f"{name}_weight")
                        for name in TREND_FEATURES
                    )
                ).alias("wear")
            )
        )
        features = feature_vector(col("wear"), log1p("age_hours"))
        return df.join(wear, join_keys, "left").withColumn("features", features)

    def _training_rows(self, features_df: DataFrame) -> DataFrame:
        return features_df.select("features", "life_hours", "failed").hint("rebalance")

    def _can_learn_from(self, examples: DataFrame) -> bool:
        return examples.filter(col("failed") == 1).count() >= MIN_FAILURES

    def _estimator(self) -> AFTSurvivalRegression:
        return AFTSurvivalRegression(
            labelCol="life_hours",
            censorCol="failed",
            quantileProbabilities=list(ESTIMATE_QUANTILES.values()),
            quantilesCol="quantiles",
            tol=1e-4,
        )

    def _outputs(self, is_trained: bool) -> dict[str, Column]:
        null_quantiles = lit(None).cast("array<double>")
        quantiles = vector_to_array(col("quantiles")) if is_trained else null_quantiles
        return {name: quantiles[index] for index, name in enumerate(ESTIMATE_QUANTILES)}


def build_hourly_features(reports: DataFrame, samples: DataFrame) -> DataFrame:
    """Build each device's features as of the end of every hour in which it reported a state.

    `life_hours` is the running time until the end of the next hour with a failure or, if `failed`
    is 0, until the end of the data. `watched_hours` is always the running time until the end of
    the data. Each window partition holds one row per hour.
    """
    hour = floor_to_interval("ts_ms", HOUR_MS).alias("hour_ms")
    states = (
        compute_state_changes(flatten_records(reports))
        .groupBy(DEVICE_COLUMN, hour)
        .agg(
            timestamp_millis(F.max("ts_ms")).alias("as_of"),
            count_if("failure").alias("new_failures"),
            F.sum("running_ms").alias("running_ms"),
        )
    )
    unbalance = flatten_records(reports).select(
        DEVICE_COLUMN,
        lit(UNBALANCE_POINT_CODE).alias(POINT_COLUMN),
        "ts_ms",
        log_unbalance().alias("point_value"),
    )

    device_window = Window.partitionBy(DEVICE_COLUMN)
    cumulative_window = device_window.orderBy("hour_ms")
    future_window = device_window.orderBy(desc("hour_ms")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_hours = col("running_hours")
    hours_at_failure = when(col("new_failures") > 0, running_hours)
    next_failure = F.min(hours_at_failure).over(future_window)
    return (
        states.join(
            _compute_trend_features(samples.unionByName(unbalance.dropna())),
            [DEVICE_COLUMN, "hour_ms"],
            "left",
        )
        .withColumn(
            "running_hours", F.sum("running_ms").over(cumulative_window) / HOUR_MS
        )
        .withColumns(
            {
                "failures": F.sum("new_failures").over(cumulative_window),
                "age_hours": running_hours
                - coalesce(F.max(hours_at_failure).over(cumulative_window), lit(0.0)),
                "life_hours": coalesce(
                    next_failure, F.max(running_hours).over(future_window)
                )
                - running_hours,
                "watched_hours": F.max(running_hours).over(future_window)
                - running_hours,
                "failed": next_failure.isNotNull().cast("double"),
            }
        )
        .drop("new_failures", "running_ms")
    )


def remaining_life(reports: DataFrame, samples: DataFrame, path: str) -> DataFrame:
    """Estimate each device's median running hours until its next fault, with an 80% prediction interval.

    The estimates are null if the fleet has too few failures to train on. The `coverage_metrics`
    for the holdout devices are written to the model's folder.
    """
    hourly_features = materialize(build_hourly_features(reports, samples))
    examples = hourly_features.filter(col("life_hours") > 0)
    is_holdout = crc32(DEVICE_COLUMN) % HOLDOUT_MODULUS == 0
    model = RemainingLifeModel(reports.sparkSession, path).fit(
        examples.filter(~is_holdout)
    )
    write_scores(
        model.folder, model.predict(examples.filter(is_holdout)), **coverage_metrics()
    )
    return model.predict(
        latest_per_key(hourly_features, [DEVICE_COLUMN], ["hour_ms"])
    ).select(
        DEVICE_COLUMN,
        "as_of",
        "failures",
        "running_hours",
        "age_hours",
        *ESTIMATE_QUANTILES,
    )


def coverage_metrics() -> dict[str, Column]:
    """Return aggregates for the empirical coverage of each quantile and of the prediction interval.

    An estimate is evaluated only if the device was observed for at least that long, whether or not it failed.
    """
    metrics = {}
    for name in ESTIMATE_QUANTILES:
        is_covered = (col("failed") == 1) & (col("life_hours") <= col(name))
        metrics[f"ended_by_{name}"] = avg(
            when(col("watched_hours") >= col(name), is_covered.cast("double"))
        )
    interval_coverage = (
        metrics["ended_by_latest_hours"] - metrics["ended_by_earliest_hours"]
    )
    return {"hours": count("*"), **metrics, "in_range": interval_coverage}


def _compute_trend_features(samples: DataFrame) -> DataFrame:
    """Compute `trends` per device and hour: the latest level and recent slope of each sensor point.

    Both are normalized using only the series' own history, and bounded with tanh so spikes do not dominate.
    """
    last = col("last")
    mean = col("mean")
    hours = col("hour_ms") / HOUR_MS
    cumulative_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_ms")
    rolling_window = cumulative_window.rangeBetween(-(TREND_HOURS - 1) * HOUR_MS, 0)

    def normalize(delta: Column, series: Column) -> Column:
        return zeroifnull(
            finite_or_null(
                tanh(try_divide(delta, 3 * stddev(series).over(cumulative_window)))
            )
        )

    trends = {
        "level": normalize(last - avg(last).over(cumulative_window), last),
        "slope": normalize(
            regr_slope(mean, hours).over(rolling_window) * TREND_HOURS / 2, mean
        ),
    }
    return (
        samples.groupBy(
            *SERIES_KEYS, floor_to_interval("ts_ms", HOUR_MS).alias("hour_ms")
        )
        .agg(
            avg("point_value").alias("mean"),
            max_by("point_value", "ts_ms").alias("last"),
        )
        .withColumns(trends)
        .groupBy(DEVICE_COLUMN, "hour_ms")
        .agg(collect_list(struct(POINT_COLUMN, *TREND_FEATURES)).alias("trends"))
    )
