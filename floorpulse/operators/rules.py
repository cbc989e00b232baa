"""Versioning of polled rule tables and hashes, and point-in-time joins of readings to them.

Each poll is a full snapshot of a table. A row is checked against the version in effect at its
arrival time, and keys missing from later polls remain in effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    substr,
    timestamp_millis,
    unix_millis,
    when,
)

from floorpulse.functions import times
from floorpulse.functions.keys import point_id, rule_key
from floorpulse.functions.values import (
    finite_or_null,
    first_match,
    is_finite,
    or_blank,
    parse_number,
)
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.joins import (
    point_in_time_join,
    binned_point_in_time_join,
    lookup_join,
    build_validity_periods,
)
from floorpulse.operators.reports import DEVICE_COLUMN
from floorpulse.operators.samples import POINT_COLUMN, SERIES_KEYS

POLL_ORDER = ["polled_at", "row_id"]
NAMED_RULE_KEYS = [*SERIES_KEYS, "rule_name"]


def in_last_poll(table: DataFrame, column: str = "polled_at") -> Column:
    """Return true where `column` equals its maximum value in `table`."""
    return col(column) == table.select(F.max(column)).scalar()


def get_latest_poll(polls: DataFrame) -> DataFrame:
    """Return only the latest poll, giving overwrite rather than upsert semantics."""
    return polls.filter(in_last_poll(polls))


def deduplicate_rules_per_poll(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key column and keep the last row read for each key and poll."""
    return latest_per_key(
        polls.dropna(subset=keys), [*keys, "polled_at"], ["row_id"]
    ).drop("row_id")


def alarm_rule_versions(polls: DataFrame) -> DataFrame:
    """Return each point's alarm rule as of each poll that contains it."""
    return deduplicate_rules_per_poll(polls, ["point_id"])


def build_limit_periods(polls: DataFrame) -> DataFrame:
    """Return each point's `upper_limit` history with validity periods."""
    limits = polls.select("point_id", "upper_limit", *POLL_ORDER)
    return build_validity_periods(alarm_rule_versions(limits), ["point_id"])


def is_monitored() -> Column:
    """Return true for readings that alarm rules apply to. Two-character point sets are clutch data."""
    return length("collection_point_set") < 2


def filter_monitored_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that alarm rules apply to and add their `point_id`."""
    return readings.filter(is_monitored()).withColumn(
        "point_id", point_id(DEVICE_COLUMN, POINT_COLUMN)
    )


def match_rules(
    readings: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join monitored readings to the alarm rule in effect at their arrival time."""
    return point_in_time_join(
        filter_monitored_readings(readings), periods, ["point_id"], how
    )


def exceeds(limit: str = "upper_limit") -> Column:
    """Return whether a reading's value is finite and above a non-null limit. Never returns null."""
    return is_finite("point_value") & coalesce(
        col("point_value") > col(limit), lit(False)
    )


def flag_limit_breaches(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep finite readings that had a limit at their arrival time and add a `breach` flag."""
    matched = match_rules(readings.filter(is_finite("point_value")), periods)
    return matched.filter(col("upper_limit").isNotNull()).withColumn(
        "breach", exceeds()
    )


def named_rule_versions(polls: DataFrame) -> DataFrame:
    """Return the limits of each named rule as of each poll that contains it."""
    limits = polls.select(
        col("equipment").alias(DEVICE_COLUMN),
        col("unique_id").alias(POINT_COLUMN),
        or_blank("rule_name").alias("rule_name"),
        "lower_limit",
        "upper_limit",
        *POLL_ORDER,
    )
    return deduplicate_rules_per_poll(limits, NAMED_RULE_KEYS)


def named_rule_hits(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per reading and named rule that it breaches. The upper limit takes precedence."""
    value = col("point_value")
    upper = col("upper_limit")
    lower = col("lower_limit")
    too_high = value > upper.cast("double")
    too_low = value < lower.cast("double")
    return (
        point_in_time_join(readings.filter(is_finite(value)), periods, SERIES_KEYS)
        .filter(too_high | too_low)
        .select(
            "msg_id",
            "rule_name",
            *SERIES_KEYS,
            value,
            first_match({"high": too_high, "low": too_low}).alias("side"),
            when(too_high, upper).otherwise(lower).alias("limit_value"),
        )
    )


def to_keyed_rule_records(polls: DataFrame) -> DataFrame:
    """Convert named rules to a `rule_key` and a `fields` map of every polled column as a string."""
    field_names = [name for name in polls.columns if name not in POLL_ORDER]
    field_values = [or_blank(col(name).cast("string")) for name in field_names]
    return polls.select(
        rule_key("equipment", "unique_id", "rule_name").alias("rule_key"),
        map_from_arrays(lit(field_names), array(*field_values)).alias("fields"),
        *POLL_ORDER,
    )


def with_rule_dates(polls: DataFrame) -> DataFrame:
    """Add columns derived from `valid_from` to polled named rules; null where the input is invalid.

    `shifted_time` is the start shifted by the rule's `span_hours`, `review_at` is the start plus its
    review interval, and `overdue` and `age_days` are as of the poll time.
    """
    start_ms = col("start_ms")
    shifted_ms = times.shift_hours(start_ms, parse_number("span_hours"), "direction")
    review_ms = times.shift_calendar(start_ms, "review_unit", "review_count")
    return (
        polls.withColumn("start_ms", times.parse_event_time("valid_from"))
        .withColumns(
            {"shifted_ms": shifted_ms, "review_at": timestamp_millis(review_ms)}
        )
        .select(
            *polls.columns,
            times.format_event_time("shifted_ms").alias("shifted_time"),
            "review_at",
            (col("review_at") < col("polled_at")).alias("overdue"),
            times.elapsed_days(start_ms, unix_millis("polled_at")).alias("age_days"),
        )
    )


def hash_snapshot(polls: DataFrame) -> DataFrame:
    """Return the latest polled hash for each key, as parallel arrays of field names and values.

    Older polls are filtered out before aggregation, so each row holds exactly one hash.
    """
    version_keys = ["hash_key", "polled_at"]
    latest_versions = polls.groupBy("hash_key").agg(
        F.max("polled_at").alias("polled_at")
    )
    fields = sort_array(collect_list(struct("field_name", "field_value")))
    return (
        lookup_join(polls, latest_versions, version_keys, "left_semi")
        .groupBy(*version_keys)
        .agg(fields.alias("fields"))
        .select(
            *version_keys,
            col("fields.field_name").alias("field_names"),
            col("fields.field_value").alias("field_values"),
            in_last_poll(polls).alias("in_last_poll"),
        )
    )


def pivot_hash_versions(
    polls: DataFrame, prefix: str, key: str, fields: Sequence[str]
) -> DataFrame:
    """Pivot `fields` into columns, with one row per poll of each hash named `<prefix><key>`."""
    name = col("field_name")
    value = col("field_value")
    return (
        polls.filter(col("hash_key").startswith(prefix))
        .groupBy(substr("hash_key", lit(len(prefix) + 1)).alias(key), "polled_at")
        .agg(*[F.max(when(name == field, value)).alias(field) for field in fields])
    )


def calibrate(readings: DataFrame, hash_polls: DataFrame) -> DataFrame:
    """Add `calibrated_value`, `unit` and `calibrated_at` from the hash in effect at arrival time.

    Gain defaults to 1 and offset to 0. A non-numeric gain or offset makes the value null.
    """

    def parse_coefficient(name: str, default: float) -> Column:
        return when(col(name).isNull(), default).otherwise(parse_number(name))

    versions = pivot_hash_versions(
        hash_polls, "calib:", "point_id", ["gain", "offset", "unit"]
    )
    calibrations = build_validity_periods(
        versions.withColumn("calibrated_at", col("polled_at")), ["point_id"]
    ).withColumns(
        {
            "gain": parse_coefficient("gain", 1.0),
            "offset": parse_coefficient("offset", 0.0),
        }
    )
    keyed = readings.withColumn("point_id", point_id(DEVICE_COLUMN, POINT_COLUMN))
    value = finite_or_null("point_value")
    calibrated_value = when(col("calibrated_at").isNull(), value).otherwise(
        value * col("gain") + col("offset")
    )
    return (
        binned_point_in_time_join(keyed, calibrations, ["point_id"], "left")
        .withColumn("calibrated_value", calibrated_value)
        .drop("point_id", "gain", "offset")
    )
