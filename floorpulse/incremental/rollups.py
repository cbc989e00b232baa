"""Minute, hour and day rollups of point time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    when,
)

from floorpulse.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_day,
    floor_to_interval,
)
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.samples import SERIES_KEYS, is_valid_sample
from floorpulse.storage.scratch import cached
from floorpulse.storage.tables import KeyedTable

GRAINS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


class PointRollups:
    """Incremental aggregates that stay exact as late and corrected readings arrive.

    A correction can invalidate a minimum or maximum, so the raw samples are stored too. A merge
    recomputes only the affected minutes from those samples, then their hours and days from
    finer-grained aggregates. Other day partitions are not read. Merges are idempotent and
    order-independent; an interrupted merge must be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        day = epoch_day("ts_ms")
        self._samples = KeyedTable(
            spark, f"{path}/samples", ["ts_ms", *SERIES_KEYS], ["msg_id"], partition=day
        )
        self._buckets = KeyedTable(
            spark, f"{path}/buckets", ["grain", "ts_ms", *SERIES_KEYS], partition=day
        )

    def merge(self, readings: DataFrame) -> None:
        new_samples = readings.filter(is_valid_sample()).select(
            *SERIES_KEYS, "ts_ms", "point_value", "msg_id"
        )
        if not self._buckets.exists():
            self._samples.upsert(new_samples)
            minute_aggs = _aggregate_by_minute(
                _with_bucket_starts(self._samples.read(), "minute")
            )
            self._buckets.upsert(
                _roll_up_changed_buckets(_repartition_by_day(minute_aggs))
            )
            return
        affected = new_samples.groupBy(
            *SERIES_KEYS, _bucket_start("minute").alias("ts_ms")
        ).count()
        with cached(affected):
            max_count_by_hour = dict(
                affected.groupBy(_bucket_start("hour")).max("count").collect()
            )
            # A minute with more readings than milliseconds indicates skew caused by duplicates.
            is_skewed = max(max_count_by_hour.values(), default=0) > MINUTE_MS
            stored_samples, stored_aggs = self._stored_around(
                affected, list(max_count_by_hour)
            )
            new_aggs = _aggregate_by_minute(
                _get_latest_deliveries(new_samples, stored_samples, is_skewed)
            )
            aggs = _repartition_by_day(
                new_aggs.unionByName(
                    stored_aggs.drop("grain").withColumn("changed", lit(False))
                )
            )
            partial_aggs = latest_per_key(
                aggs, [*SERIES_KEYS, "day", "hour", "ts_ms"], ["changed"]
            )
            self._buckets.upsert(_roll_up_changed_buckets(partial_aggs))
        self._samples.upsert(new_samples, collapse=is_skewed)

    def _stored_around(
        self, affected: DataFrame, hours: list[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the stored samples for the affected minutes and the stored aggregates for their days.

        Aggregates are at minute grain within `hours` and at hour grain elsewhere.
        """
        days = self._samples.partitions_of(affected)
        affected_minutes = affected.select(*SERIES_KEYS, col("ts_ms").alias("minute"))
        affected_days = affected.select(
            *SERIES_KEYS, _bucket_start("day").alias("day")
        ).distinct()

        def filter_to_buckets(
            df: DataFrame, grain: str, buckets: DataFrame
        ) -> DataFrame:
            return lookup_join(
                _with_bucket_starts(df, grain), buckets, buckets.columns, "left_semi"
            ).drop(grain)

        # The range predicate is pushed down to the scan; the isin filter is not.
        in_range = col("ts_ms").between(
            min(hours, default=0), max(hours, default=0) + HOUR_MS - 1
        )
        in_hours = in_range & _bucket_start("hour").isin(hours)
        matches_grain = col("grain") == when(in_hours, "minute").otherwise("hour")
        return (
            self._samples.read(
                lambda df: filter_to_buckets(
                    df.filter(in_hours), "minute", affected_minutes
                ),
                days,
            ),
            self._buckets.read(
                lambda df: filter_to_buckets(
                    df.filter(matches_grain), "day", affected_days
                ),
                days,
            ),
        )

    def read(self) -> DataFrame:
        return self._buckets.read().select(
            *SERIES_KEYS,
            "grain",
            timestamp_millis("ts_ms").alias("bucket_start"),
            "samples",
            "min_value",
            "max_value",
            (col("total") / col("samples")).alias("mean_value"),
            "first_value",
            "last_value",
        )


def _bucket_start(grain: str) -> Column:
    return floor_to_interval("ts_ms", GRAINS[grain])


def _with_bucket_starts(df: DataFrame, *grains: str) -> DataFrame:
    """Add a column with the bucket start time for each grain."""
    return df.withColumns({grain: _bucket_start(grain) for grain in grains})


def _get_latest_deliveries(
    incoming: DataFrame, stored: DataFrame, is_skewed: bool
) -> DataFrame:
    """Deduplicate samples, keeping the latest delivery, and add a `minute` column.

    Repartitioning by minute lets the aggregation reuse the same shuffle. This is skipped for input
    skewed by duplicates, which must be deduplicated first.
    """
    samples = incoming.withColumn("is_new", lit(True)).unionByName(
        stored.withColumn("is_new", lit(False))
    )
    if not is_skewed:
        samples = samples.repartition(*SERIES_KEYS, _bucket_start("minute"))
    return latest_per_key(
        _with_bucket_starts(samples, "minute"),
        [*SERIES_KEYS, "minute", "ts_ms"],
        ["msg_id", "is_new"],
    )


def _aggregate_by_minute(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*SERIES_KEYS, col("minute").alias("ts_ms")).agg(
        count("*").alias("samples"),
        F.sum("point_value").alias("total"),
        F.min("point_value").alias("min_value"),
        F.max("point_value").alias("max_value"),
        min_by("point_value", "ts_ms").alias("first_value"),
        max_by("point_value", "ts_ms").alias("last_value"),
        lit(True).alias("changed"),
    )


def _repartition_by_day(aggs: DataFrame) -> DataFrame:
    """Repartition by series and day so that all grains share one shuffle.

    Dense series cannot cause skew here, since a day has at most 1,440 minute buckets.
    """
    return _with_bucket_starts(
        aggs.repartition(*SERIES_KEYS, _bucket_start("day")), "day", "hour"
    )


def _roll_up_changed_buckets(partial_aggs: DataFrame) -> DataFrame:
    """Roll up partial aggregates to every grain and keep the buckets that contain a changed minute."""
    agg_exprs = {
        "samples": F.sum("samples"),
        "total": F.sum("total"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "first_value": min_by("first_value", "ts_ms"),
        "last_value": max_by("last_value", "ts_ms"),
        "changed": F.max("changed"),
    }

    def aggregate_bucket(grain: str, *parent_grains: str) -> Column:
        """Return the bucket's aggregates on its first row and null on the others.

        Unlike groupBy, window functions need no in-memory hash table of buckets.
        """
        window = Window.partitionBy(*SERIES_KEYS, *parent_grains, grain)
        fields = [expr.over(window).alias(name) for name, expr in agg_exprs.items()]
        bucket = struct(lit(grain).alias("grain"), col(grain).alias("ts_ms"), *fields)
        return when(col("ts_ms") == F.min("ts_ms").over(window), bucket)

    minute_bucket = struct(lit("minute").alias("grain"), "ts_ms", *agg_exprs)
    return (
        partial_aggs.withColumn("of_day", aggregate_bucket("day"))
        .withColumn("of_hour", aggregate_bucket("hour", "day"))
        .select(*SERIES_KEYS, inline(array(minute_bucket, "of_hour", "of_day")))
        .filter("changed")
        .drop("changed")
    )
