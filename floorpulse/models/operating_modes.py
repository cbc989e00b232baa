"""Cluster the fleet's relative load and power factor into operating modes."""

from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, hypot, struct, transform

from floorpulse.functions.values import is_finite
from floorpulse.models.base import feature_vector
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN

LEAVES = ["totalActivePower", "powerFactorTotal"]
FEATURE_COLUMNS = ["relative_load", "power_factor"]


def extract_operating_points(reports: DataFrame) -> DataFrame:
    """Return the power factor and load (relative to the device's peak) of reports with positive power."""
    kw = col("totalActivePower")
    active_reports = flatten_records(reports).filter(
        is_finite(kw) & (kw > 0) & is_finite("powerFactorTotal")
    )
    peaks = active_reports.groupBy(DEVICE_COLUMN).agg(F.max(kw).alias("peak_kw"))
    return lookup_join(active_reports, peaks, [DEVICE_COLUMN]).select(
        DEVICE_COLUMN,
        "ts_ms",
        (kw / col("peak_kw")).alias("relative_load"),
        col("powerFactorTotal").alias("power_factor"),
    )


def fit_mode_centroids(
    points: DataFrame, num_modes: int = 4, max_attempts: int = 8
) -> DataFrame:
    """Fit k-means and return the centroids as `mode` plus the feature columns, by ascending load.

    K-means can converge to a poor local optimum, so it runs with up to `max_attempts` seeds,
    stopping once the two lowest costs are within 1% of each other.
    """
    vectors = points.select(
        feature_vector(*map(col, FEATURE_COLUMNS)).alias("features")
    )
    fits = []
    for seed in range(0 if vectors.isEmpty() else max_attempts):
        model = KMeans(k=num_modes, seed=seed, maxIter=30, tol=1e-6).fit(vectors)
        insort(
            fits,
            (model.summary.trainingCost, sorted(map(tuple, model.clusterCenters()))),
        )
        if len(fits) > 1 and fits[1][0] <= fits[0][0] * 1.01:
            break
    centroids = np.reshape(fits[0][1] if fits else [], (-1, len(FEATURE_COLUMNS)))
    centroid_table = pa.table(
        [np.arange(len(centroids), dtype=np.int32), *centroids.T],
        ["mode", *FEATURE_COLUMNS],
    )
    return points.sparkSession.createDataFrame(centroid_table).coalesce(1)


def with_mode(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the `mode` of the nearest centroid to each point."""
    all_centroids = centroids.select(
        collect_list(struct("mode", *FEATURE_COLUMNS))
    ).scalar()

    def score_centroid(centroid):
        distance = hypot(
            *[col(feature) - centroid[feature] for feature in FEATURE_COLUMNS]
        )
        return struct(distance, centroid["mode"].alias("mode"))

    nearest_mode = array_min(transform("centres", score_centroid))["mode"]
    return points.withColumn("centres", all_centroids).select(
        *points.columns, nearest_mode.alias("mode")
    )
