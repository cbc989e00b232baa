"""Feed data quality: duplicate deliveries, delays, key collisions, schema drift and identity resolution."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    trim,
    try_divide,
    unix_micros,
    unix_millis,
    upper,
    when,
    zeroifnull,
)

from floorpulse.functions.keys import (
    PREFIX_DIGITS,
    fingerprint,
    key_prefix,
    format_device_key,
)
from floorpulse.functions.times import (
    MINUTE_US,
    SECOND_MS,
    is_valid_event_time,
    millis_between,
)
from floorpulse.functions.values import DECIMAL_PATTERN, is_non_empty
from floorpulse.operators.graph import connected_components
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.lateness import LatenessPolicy
from floorpulse.operators.messages import assign_windows, tag
from floorpulse.operators.ranking import rebalance_slices
from floorpulse.operators.reports import DEVICE_COLUMN, explode_reports
from floorpulse.operators.rules import get_latest_poll
from floorpulse.operators.samples import SERIES_KEYS
from floorpulse.operators.timeline import Timeline
from floorpulse.operators.wide_rows import cell_name
from floorpulse.storage.scratch import materialize

LATENESS_THRESHOLDS_SECONDS = (0, 10, 30, 60, 300, 3600)


def fingerprint_payloads(messages: DataFrame) -> DataFrame:
    """Summarize the deliveries of each distinct message body, keyed by its fingerprint."""
    return (
        messages.filter(col("body").isNotNull())
        .groupBy(fingerprint("body").alias("fingerprint"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("msg_id").alias("first_msg_id"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Find UUIDs delivered more than once. Multiple versions indicate conflicting payloads."""
    agg_specs = [
        ("first_msg_id", F.min, "msg_id"),
        ("last_msg_id", F.max, "msg_id"),
        ("first_at", F.min, "arrived_at"),
        ("last_at", F.max, "arrived_at"),
    ]
    versions = (
        readings.filter(is_non_empty("uuid"))
        .groupBy("uuid", "ts_ms", *SERIES_KEYS, "collection_point_set", "point_value")
        .agg(
            F.count("*").alias("copies"),
            *[agg_func(column).alias(name) for name, agg_func, column in agg_specs],
        )
    )
    return (
        versions.groupBy("uuid")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            *[agg_func(name).alias(name) for name, agg_func, _ in agg_specs],
        )
        .filter(col("deliveries") > 1)
        .withColumn("spread_ms", millis_between("first_at", "last_at"))
        .drop("first_at", "last_at")
    )


def lateness_tuning(
    messages: DataFrame, thresholds_seconds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the device messages the archive would drop at each allowed-lateness threshold."""

    def count_messages(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("messages"))), lit(0))

    outcomes = [
        struct(
            lit(threshold).alias("allowance_seconds"),
            count_messages(lit(True)).alias("messages"),
            count_messages(col("overrun_ms") >= threshold * SECOND_MS).alias("dropped"),
        )
        for threshold in thresholds_seconds
    ]
    return (
        LatenessPolicy()
        .overruns(assign_windows(messages))
        .agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("dropped_share", try_divide("dropped", "messages"))
    )


def profile_delivery_delays(readings: DataFrame) -> DataFrame:
    """Compute exact delivery delay percentiles and the out-of-order reading count for each device.

    Percentiles are derived from a cumulative count over the device's distinct delays.
    """
    delay, count = col("delay_ms"), col("count")
    delays = readings.filter(
        is_non_empty(DEVICE_COLUMN) & is_valid_event_time("ts_ms")
    ).select(
        DEVICE_COLUMN,
        "msg_id",
        "ts_ms",
        unix_micros("arrived_at").alias("arrival_us"),
        (unix_millis("arrived_at") - col("ts_ms")).alias("delay_ms"),
    )
    rebalanced, arrival_timeline = rebalance_slices(
        delays,
        Timeline(
            [DEVICE_COLUMN],
            "arrival_us",
            ties=["ts_ms", "msg_id"],
            slice_width=MINUTE_US,
        ),
    )
    totals = (
        arrival_timeline.preceding(rebalanced, newest_ms=(F.max, "ts_ms"))
        .groupBy(DEVICE_COLUMN)
        .agg(
            F.count("*").alias("readings"),
            count_if(col("ts_ms") < col("newest_ms")).alias("out_of_order"),
        )
    )
    histogram = delays.groupBy(DEVICE_COLUMN, delay).count()
    delay_timeline = Timeline([DEVICE_COLUMN], at="delay_ms", slice_width=2 * SECOND_MS)
    cumulative_counts = delay_timeline.preceding(histogram, shorter=(F.sum, count))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = (zeroifnull("shorter") + count) * 100 >= col(
            "readings"
        ) * percent
        return F.min(when(reaches_percentile, delay))

    return (
        lookup_join(cumulative_counts, totals, [DEVICE_COLUMN])
        .groupBy(DEVICE_COLUMN, "readings")
        .agg(
            F.min(delay).alias("min_delay_ms"),
            compute_percentile(50).alias("median_delay_ms"),
            compute_percentile(95).alias("p95_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
            F.max("out_of_order").alias("out_of_order"),
        )
    )


def row_key_collisions(messages: DataFrame, digits: int = PREFIX_DIGITS) -> DataFrame:
    """Find controllers that share a row key prefix and count their colliding row keys."""
    device_timestamps = messages.filter(is_valid_event_time("ts_ms")).select(
        format_device_key(tag("device_code")).alias("device_code"), "ts_ms"
    )
    shared_prefixes = (
        device_timestamps.select("device_code")
        .distinct()
        .withColumn("prefix", key_prefix("device_code", digits=digits))
        .withColumn("codes", F.count("*").over(Window.partitionBy("prefix")))
        .filter(col("codes") > 1)
    )
    return (
        lookup_join(device_timestamps, shared_prefixes, ["device_code"])
        .distinct()
        .withColumn("writers", F.count("*").over(Window.partitionBy("prefix", "ts_ms")))
        .groupBy("device_code", "prefix", "codes")
        .agg(
            F.count("*").alias("row_keys"),
            count_if(col("writers") > 1).alias("contested_keys"),
        )
    )


def detect_column_drift(messages: DataFrame) -> DataFrame:
    """Profile every tag and point name, flagging names that map to the same wide-table column."""

    def build_source_struct(source: Column, cells: Column) -> Column:
        return struct(source.alias("source"), cells.alias("cells"))

    metric_groups = transform(
        map_entries("metrics"),
        lambda entry: build_source_struct(
            concat(lit("metrics."), entry.key), entry.value
        ),
    )
    tags = array(build_source_struct(lit("tags"), col("tags")))
    return (
        messages.select(
            "arrived_at", inline(coalesce(concat(tags, metric_groups), tags))
        )
        .select("arrived_at", "source", explode("cells").alias("name", "value"))
        .groupBy("source", "name")
        .agg(
            cell_name("name").alias("wide_column"),
            F.count("*").alias("entries"),
            count_if(col("value").rlike(DECIMAL_PATTERN)).alias("numeric_entries"),
            count_if(~is_non_empty("value")).alias("blank_entries"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "collides", F.count("*").over(Window.partitionBy("wide_column")) > 1
        )
    )


def reconcile_feeds(
    batches: DataFrame,
    messages: DataFrame,
    readings: DataFrame,
    whitelist_polls: DataFrame,
) -> DataFrame:
    """Report which sources contain each asset code and suggest a match for case or whitespace variants."""
    codes_by_source = {
        "reports": explode_reports(batches).select(DEVICE_COLUMN),
        "messages": messages.select(tag(DEVICE_COLUMN)),
        "readings": readings.select(DEVICE_COLUMN),
        "whitelisted": get_latest_poll(whitelist_polls).select("equipment"),
    }
    source_dfs = [
        df.withColumn("place", lit(source)) for source, df in codes_by_source.items()
    ]
    code_counts = (
        reduce(DataFrame.union, source_dfs)
        .filter(is_non_empty(DEVICE_COLUMN))
        .groupBy(DEVICE_COLUMN)
        .agg(
            *[
                count_if(col("place") == source).alias(source)
                for source in codes_by_source
            ]
        )
    )
    normalized_code = upper(trim(DEVICE_COLUMN))
    normalized_exists = F.max(col(DEVICE_COLUMN) == normalized_code).over(
        Window.partitionBy(normalized_code)
    )
    return code_counts.withColumns(
        {
            "whitelisted": col("whitelisted") > 0,
            "likely_code": when(
                normalized_exists & (col(DEVICE_COLUMN) != normalized_code),
                normalized_code,
            ),
        }
    )


def resolve_identity_groups(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Group asset and controller codes into connected components, linking codes reported together."""
    asset = col("asset")
    group_id = coalesce("component", "node").alias("group_id")
    links = materialize(
        explode_reports(batches)
        .select(
            col(DEVICE_COLUMN).alias("asset"), col("device_code").alias("controller")
        )
        .union(messages.select(tag(DEVICE_COLUMN), tag("device_code")))
        .filter(is_non_empty(asset) & is_non_empty("controller"))
        .distinct()
    )
    # Represent each controller by its lowest asset code, so the graph only contains assets that share a controller.
    representatives = links.groupBy("controller").agg(F.min(asset).alias("low"))
    asset_edges = lookup_join(links, representatives, ["controller"]).filter(
        asset != col("low")
    )
    components = connected_components(asset_edges.select(asset.alias("high"), "low"))

    codes = (
        links.select(lit("asset"), asset, asset).distinct().toDF("kind", "code", "node")
    )
    codes = codes.union(representatives.select(lit("controller"), "controller", "low"))
    members = lookup_join(codes, components, ["node"], "left").select(
        "kind", "code", group_id
    )
    group_sizes = members.groupBy("group_id").agg(
        *[
            count_if(col("kind") == kind).alias(f"{kind}s")
            for kind in ("asset", "controller")
        ]
    )
    return lookup_join(members, group_sizes, ["group_id"])
