"""Enrichment and pattern analysis of controller alarms. All functions expect cleaned alarms."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    struct,
    timestamp_millis,
    when,
)

from floorpulse.analytics.machines import STATE_HOLD_MS
from floorpulse.functions.times import MINUTE_MS, floor_to_interval
from floorpulse.operators.graph import page_rank
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.ranking import with_rank
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN
from floorpulse.operators.timeline import Timeline, last_known

ALARM_SOURCE_KEYS = ["keycode", "alarm_id"]


def with_machine_state(
    alarms: DataFrame, reports: DataFrame, hold_ms: int = STATE_HOLD_MS
) -> DataFrame:
    """As-of join each alarm to its device's latest cleaned report, if at most `hold_ms` old."""
    report_columns = [
        name for name in reports.columns if name not in (DEVICE_COLUMN, "ts_ms")
    ]
    report_structs = reports.select(
        col(DEVICE_COLUMN).alias("keycode"),
        "ts_ms",
        struct("ts_ms", *report_columns).alias("report"),
    )

    def get_latest_report(window: WindowSpec) -> dict[str, Column]:
        report = last_known("report").over(window)
        return {"report": when(col("ts_ms") - report["ts_ms"] <= hold_ms, report)}

    # Reports have a null alarm_id, so they sort before alarms with the same timestamp.
    events = alarms.unionByName(report_structs, allowMissingColumns=True)
    return (
        Timeline(["keycode"], ties=["alarm_id"])
        .over_time(events, get_latest_report, before=hold_ms)
        .filter(col("alarm_id").isNotNull())
        .select(
            *ALARM_SOURCE_KEYS,
            timestamp_millis("ts_ms").alias("alarm_at"),
            timestamp_millis("report.ts_ms").alias("report_time"),
            *[f"report.{name}" for name in report_columns],
        )
    )


def summarize_lookback_windows(
    alarms: DataFrame, samples: DataFrame, lookback_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Aggregate each point of a device over the `lookback_ms` before each alarm, bounds inclusive.

    Time is bucketed into blocks of `lookback_ms`, so every lookback window is a suffix of one block
    plus a prefix of the next. Running aggregates from both ends of each block cover all alarms in
    one pass, whereas a range join would pair every alarm with every nearby sample.
    """
    value = col("point_value")
    alarm_ms = col("alarm_ms")
    block = floor_to_interval("ts_ms", lookback_ms)
    bound_ms = explode(array(alarm_ms - lookback_ms, alarm_ms))
    window_bounds = alarms.withColumnRenamed("ts_ms", "alarm_ms").withColumn(
        "ts_ms", bound_ms
    )
    block_samples = samples.withColumnRenamed(DEVICE_COLUMN, "keycode").withColumn(
        "block", block
    )
    alarm_blocks = window_bounds.select("keycode", block.alias("block")).distinct()
    block_samples = lookup_join(
        block_samples, alarm_blocks, ["keycode", "block"], "left_semi"
    )
    points = block_samples.select("keycode", "block", POINT_COLUMN).distinct()
    point_bounds = lookup_join(
        window_bounds.withColumn("block", block), points, ["keycode", "block"]
    )

    block_window = Window.partitionBy("keycode", POINT_COLUMN, "block")
    prefix_window = block_window.orderBy("ts_ms")
    suffix_window = block_window.orderBy(desc("ts_ms"))

    def build_running_aggregate(aggregate: Column) -> Column:
        is_window_end = col("ts_ms") == alarm_ms
        return when(is_window_end, aggregate.over(prefix_window)).otherwise(
            aggregate.over(suffix_window)
        )

    partial_aggregates = {
        "samples": build_running_aggregate(count(value)),
        "total": build_running_aggregate(F.sum(value)),
        "max_value": build_running_aggregate(F.max(value)),
        "last_value": build_running_aggregate(
            max_by(value, when(value.isNotNull(), col("ts_ms")))
        ),
    }
    return (
        block_samples.unionByName(point_bounds, allowMissingColumns=True)
        .withColumns(partial_aggregates)
        .filter(alarm_ms.isNotNull() & (col("samples") > 0))
        .groupBy(
            *ALARM_SOURCE_KEYS,
            timestamp_millis(alarm_ms).alias("alarm_at"),
            POINT_COLUMN,
        )
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("total") / F.sum("samples")).alias("mean_value"),
            F.max("max_value").alias("max_value"),
            max_by("last_value", "block").alias("last_value"),
        )
    )


def compute_alarm_pareto(alarms: DataFrame, chatter_ms: int = MINUTE_MS) -> DataFrame:
    """Rank alarm sources by count, with cumulative share and the number of repeats within `chatter_ms`."""

    def flag_repeats(window: WindowSpec) -> dict[str, Column]:
        return {"repeats": col("ts_ms") - lag("ts_ms").over(window) <= chatter_ms}

    source_counts = (
        Timeline(ALARM_SOURCE_KEYS)
        .over_time(alarms, flag_repeats, before=chatter_ms)
        .groupBy(*ALARM_SOURCE_KEYS)
        .agg(count("*").alias("alarms"), count_if("repeats").alias("chatter"))
    )
    return with_rank(
        source_counts, [desc("alarms"), *ALARM_SOURCE_KEYS], weight="alarms"
    )


def detect_alarm_floods(
    alarms: DataFrame, min_alarms: int = 10, window_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find runs of alarms where the device's rolling count over `window_ms` is at least `min_alarms`."""

    def compute_rolling_count(window: WindowSpec) -> dict[str, Column]:
        # Subtracting two running counts takes linear time; a sliding frame is re-aggregated for every row.
        def count_until(offset_ms: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, offset_ms)
            return coalesce(F.sum("alarms").over(frame), lit(0))

        return {"load": count_until(0) - count_until(-window_ms)}

    device_timeline = Timeline(["keycode"])
    timestamp_counts = alarms.groupBy("keycode", "ts_ms").agg(
        count("*").alias("alarms")
    )
    rolling_counts = device_timeline.over_time(
        timestamp_counts, compute_rolling_count, before=window_ms
    )
    runs = device_timeline.runs(
        rolling_counts.withColumn("flooding", col("load") >= min_alarms),
        same=["flooding"],
        where=col("flooding"),
        alarms=(F.sum, "alarms"),
        peak_load=(F.max, "load"),
    )
    return runs.select(
        "keycode",
        timestamp_millis("run_start").alias("start_time"),
        timestamp_millis("run_end").alias("end_time"),
        "alarms",
        "peak_load",
    )


def count_following_alarms(alarms: DataFrame, within_ms: int = MINUTE_MS) -> DataFrame:
    """Count how often an alarm type is followed by another on the same device within `within_ms`.

    Within a time block of that length, a type's first and last timestamps determine whether it
    follows a given alarm. Each alarm therefore joins to one aggregate row per nearby type, which
    avoids a self-join of individual alarms.
    """
    ts_ms = col("ts_ms")
    block = floor_to_interval("ts_ms", within_ms)
    antecedents = alarms.withColumnRenamed("alarm_id", "first_alarm_id").withColumn(
        "block", block
    )
    candidates = (
        alarms.groupBy(
            "keycode", col("alarm_id").alias("next_alarm_id"), block.alias("own")
        )
        .agg(F.min(ts_ms).alias("first_ms"), F.max(ts_ms).alias("last_ms"))
        .withColumn("block", explode(array("own", col("own") - within_ms)))
        .groupBy("keycode", "next_alarm_id", "block")
        .agg(
            F.max(when(col("own") == col("block"), col("last_ms"))).alias("last_here"),
            F.min(when(col("own") > col("block"), col("first_ms"))).alias(
                "first_after"
            ),
        )
    )
    is_followed = (col("first_alarm_id") != col("next_alarm_id")) & (
        (col("last_here") > ts_ms) | (col("first_after") <= ts_ms + within_ms)
    )
    pair_counts = (
        lookup_join(antecedents, candidates, ["keycode", "block"], where=is_followed)
        .groupBy("first_alarm_id", "next_alarm_id")
        .agg(count("*").alias("followed"), count_distinct("keycode").alias("devices"))
    )
    totals = antecedents.groupBy("first_alarm_id").count()
    pairs_with_totals = lookup_join(pair_counts, totals, ["first_alarm_id"])
    return pairs_with_totals.withColumn(
        "confidence", col("followed") / col("count")
    ).drop("count")


def compute_source_pagerank(
    alarms: DataFrame, within_ms: int = MINUTE_MS, iterations: int = 20
) -> DataFrame:
    """Compute PageRank of alarm sources, linking each alarm to its device's previous one within `within_ms`."""
    alarm_id = col("alarm_id")

    def get_predecessor(window: WindowSpec) -> dict[str, Column]:
        is_recent = col("ts_ms") - lag("ts_ms").over(window) <= within_ms
        return {
            "target": when(is_recent, lag(alarm_id).over(window)).otherwise(alarm_id)
        }

    edges = (
        Timeline(["keycode"], ties=["alarm_id"])
        .over_time(alarms, get_predecessor, before=within_ms)
        .groupBy(col("keycode").alias("part"), alarm_id.alias("source"), "target")
        .agg(count_if(col("target") != alarm_id).alias("weight"))
    )
    return page_rank(edges, iterations).toDF(*ALARM_SOURCE_KEYS, "score")
