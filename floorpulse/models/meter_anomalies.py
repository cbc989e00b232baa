"""Detect anomalous electrical readings by their Mahalanobis distance from the machine type's mean."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    sqrt,
    when,
    zeroifnull,
)

from floorpulse.functions.values import is_finite
from floorpulse.operators.flatten import flatten_records
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.reports import DEVICE_COLUMN

MACHINE_TYPE = "machinetype_code"
MEASURE_COLUMNS = [
    "voltageL1L2",
    "powerFactorTotal",
    "unbalanceVoltage",
    "unbalanceCurrent",
]

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467

# Treat the covariance matrix as singular if any measure has less than this fraction of its variance unexplained.
SINGULARITY_TOLERANCE = 1e-12


def extract_meter_vectors(reports: DataFrame) -> DataFrame:
    """Flatten clean reports and keep those whose first meter has a finite value for every measure."""
    return (
        flatten_records(reports)
        .filter(reduce(and_, map(is_finite, MEASURE_COLUMNS)))
        .fillna("", [MACHINE_TYPE])
    )


def fit_type_profiles(vectors: DataFrame) -> DataFrame:
    """Compute the number of `vectors`, their `mean` and their `covariance` matrix per machine type.

    The matrix is null if any measure is constant, since its covariances would be only rounding error.
    """
    all_vary = reduce(
        and_, [F.min(measure) < F.max(measure) for measure in MEASURE_COLUMNS]
    )
    covariance = [
        array(*[covar_samp(row, column) for column in MEASURE_COLUMNS])
        for row in MEASURE_COLUMNS
    ]
    return vectors.groupBy(MACHINE_TYPE).agg(
        count("*").alias("vectors"),
        array(*map(avg, MEASURE_COLUMNS)).alias("mean"),
        when(all_vary, array(*covariance)).alias("covariance"),
    )


def score_anomalies(
    vectors: DataFrame,
    profiles: DataFrame,
    min_vectors: int = 30,
    limit: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute each vector's squared Mahalanobis distance; null if its profile has too few samples or is singular."""
    factored = _with_cholesky(profiles.filter(col("vectors") >= min_vectors))
    scored = lookup_join(vectors, factored.drop("covariance"), [MACHINE_TYPE], "left")
    whitened: list[Column] = []
    for i, measure in enumerate(MEASURE_COLUMNS):
        conditional_mean = sum(
            (_cholesky_entry(i, j) * z for j, z in enumerate(whitened)), col("mean")[i]
        )
        scored = scored.withColumn(
            f"white_{i}", (col(measure) - conditional_mean) / _cholesky_entry(i, i)
        )
        whitened.append(col(f"white_{i}"))
    return scored.select(
        DEVICE_COLUMN,
        "ts_ms",
        MACHINE_TYPE,
        sum(z * z for z in whitened).alias("score"),
    ).withColumn("anomalous", zeroifnull("score") > limit)


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"factor_{row}_{column}")


def _with_cholesky(profiles: DataFrame) -> DataFrame:
    """Add the entries of the lower Cholesky factor L, where L @ L.T = covariance; nulls if no factor exists."""

    def compute_residual(i: int, j: int) -> Column:
        return col("covariance")[i][j] - sum(
            _cholesky_entry(i, k) * _cholesky_entry(j, k) for k in range(j)
        )

    for j in range(len(MEASURE_COLUMNS)):
        is_nonsingular = (
            compute_residual(j, j) > col("covariance")[j][j] * SINGULARITY_TOLERANCE
        )
        pivot = when(is_nonsingular, sqrt(compute_residual(j, j)))
        profiles = profiles.withColumns(
            {
                f"factor_{i}_{j}": compute_residual(i, j) / pivot
                for i in range(j, len(MEASURE_COLUMNS))
            }
        )
    return profiles
