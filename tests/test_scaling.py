"""Test the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    spark_partition_id,
    timestamp_micros,
    when,
)

from floorpulse.operators import joins, ranking
from floorpulse.operators.joins import (
    point_in_time_join,
    lookup_join,
    build_validity_periods,
)
from floorpulse.operators.lateness import LatenessPolicy
from floorpulse.operators.messages import assign_windows
from floorpulse.operators.timeline import Timeline
from floorpulse.plans.catalog import discover_queries
from floorpulse.plans.definitions import load_sql_definitions
from floorpulse.streaming.windows import SessionJob
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.rows import HOUR, T0, Landing, reading


@pytest.fixture
def skewed(spark):
    """Return about twelve days of data, with a third of the rows on one hot key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    ts_ms = (col("id") * 10_000).alias("ts_ms")
    return spark.range(100_000, numPartitions=8).select(key, ts_ms)


@pytest.fixture
def executed(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def get_executed_plan(name):
        result = discover_queries()[name](spark, str(sample_dir))
        result.collect()
        return get_physical_plan(result)

    return get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_uses_skew_join(spark, skewed, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    versions = spark.range(1000).select(
        col("id").alias("key"), col("id").alias("polled_at")
    )
    joined = point_in_time_join(
        skewed, build_validity_periods(versions, ["key"]), ["key"], how, at="ts_ms"
    )
    key_counts = joined.groupBy("key").count()
    key_counts.collect()
    assert "skew=true" in get_physical_plan(key_counts)


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(skewed, skewed.select(col("key").cast("int")), ["key"])


@pytest.mark.parametrize(
    "work",
    [
        lambda timeline, df: timeline.preceding(df, seen=(F.max, "ts_ms")),
        lambda timeline, df: timeline.over_time(
            df, lambda w: {"seen": lag("ts_ms").over(w)}, before=1
        ),
    ],
    ids=["preceding", "over_time"],
)
def test_skewed_series_is_balanced_across_partitions(skewed, settings, work):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = work(Timeline(["key"]), skewed).withColumn("task", spark_partition_id())
    partition_sizes = [
        size
        for _, size, _ in result.groupBy("task")
        .agg(count("*"), F.max("seen"))
        .collect()
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_row_numbering_splits_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ranking.with_row_numbers(skewed, ["key"], seq=["ts_ms"])
    hot_key_pdf = (
        numbered.withColumn("task", spark_partition_id()).where("key = 0").toPandas()
    )
    assert hot_key_pdf.sort_values("ts_ms").seq.tolist() == list(
        range(1, len(hot_key_pdf) + 1)
    )
    assert hot_key_pdf.task.nunique() > 1


@pytest.mark.parametrize(
    "name",
    "reorder_in_windows standard_record_fanout stream_sustained_alarms device_delay_profile late_messages".split(),
)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward_dir, settings, monkeypatch, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "_has_crowded_group", lambda *args: True)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        load_sql_definitions()[name],
        awkward_dir,
    )


def test_reports_are_scanned_once_with_nested_schema_pruning(executed):
    (schema,) = re.findall("ReadSchema: (.*)", executed("top_energy_devices"))
    assert re.findall(r"(\w+):(?:string|bigint|int|double)", schema) == [
        *(
            "msg_id",
            "timestamp",
            "plant_code",
            "device_eam_code",
            "meterId",
            "activeEnergy",
        )
    ]


def test_sample_filters_are_pushed_down(executed):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", executed("point_time_weighted")
    )
    assert (
        "GreaterThanOrEqual(ts_ms" in pushed_filters
        and "LessThanOrEqual(point_value" in pushed_filters
    )
    assert "uuid" not in pushed_filters


def test_rolling_outliers_do_not_shuffle_lag_columns(executed, settings):
    settings({"spark.sql.debug.maxToStringFields": "100"})
    shuffled = re.findall(r"Exchange .*\n(.*)", executed("point_rolling_outliers"))
    assert len(shuffled) == 3 and not any(
        re.search(r"(\[|, )_back_\d+#\d+[,\]]", columns) for columns in shuffled
    )


def test_small_rule_tables_are_broadcast_without_shuffling_readings(executed):
    plan = executed("match_rules")
    assert (
        "Exchange" not in plan[: plan.index("FileScan")] and "BroadcastHashJoin" in plan
    )


def test_session_job_stores_one_row_per_pane_and_does_not_leak_spark_conf(
    spark, tmp_path
):
    source = Landing(tmp_path, "point_readings").add(
        [reading(ms, 1.0) for ms in range(0, HOUR, 1000)]
    )
    job = SessionJob(
        spark, source.path, tmp_path / "target", tmp_path / "progress"
    ).run()
    assert (job.panes.read().count(), job.result().count()) == (12, 1)
    assert all(spark.conf.get(key, None) is None for key in SessionJob.settings)


def test_lateness_check_splits_single_minute_burst_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    burst = spark.range(80_000).select(
        timestamp_micros(T0 * 1000 + col("id") * 500).alias("arrived_at"),
        (T0 - col("id") % 2 * HOUR).alias("ts_ms"),
    )
    overruns = (
        LatenessPolicy()
        .overruns(assign_windows(burst))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        overruns.overrun_ms.count() == 40_000
        and overruns.task.value_counts().max() < 40_000
    )


def test_binned_join_with_wide_bins_matches_point_in_time_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BINS", 3)
    days = spark.range(-2, 40).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id * 86400) AS at"
    )
    versions = days.where("day(at) % 3 = 0").selectExpr(
        "key", "at AS polled_at", "day(at) AS value"
    )
    periods = build_validity_periods(versions, ["key"])
    expected = point_in_time_join(days, periods, ["key"], "left", "at")
    assert_same_rows(
        joins.binned_point_in_time_join(days, periods, ["key"], "left", "at"), expected
    )
