"""Queries on polled rule tables, whitelists and hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from floorpulse.analytics import rule_audit
from floorpulse.operators import rules
from floorpulse.plans.inputs import replay
from floorpulse.sources.files import read_table
from floorpulse.streaming.rule_state import (
    AlarmRuleStateJob,
    NamedRuleStateJob,
    WhitelistStateJob,
)


def alarm_rule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alarm rules after all polls, flagging those still present in the source."""
    state = replay(AlarmRuleStateJob, spark, data_dir).rules.read()
    detail_columns = state.drop("point_id", "row_id").columns
    return state.select(
        "point_id", *detail_columns, rules.in_last_poll(state).alias("in_last_poll")
    )


def whitelist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative whitelist, including when and how often each entry was seen."""
    state = replay(WhitelistStateJob, spark, data_dir).entries.read()
    return state.withColumn("in_last_poll", rules.in_last_poll(state, "last_polled_at"))


def named_rule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each named rule as field names and string values."""
    state = replay(NamedRuleStateJob, spark, data_dir).rules.read()
    return state.select("rule_key", explode("fields").alias("field_name", "field_text"))


def hash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hash for each key as of its latest poll."""
    return rules.hash_snapshot(read_table(spark, data_dir, "hash_polls"))


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monitored readings that had an alarm rule at arrival time, with the limit and a breach flag."""
    periods = rules.build_limit_periods(read_table(spark, data_dir, "alarm_rule_polls"))
    matched_df = rules.match_rules(
        read_table(spark, data_dir, "point_readings"), periods
    )
    breach = rules.exceeds().alias("breach")
    return matched_df.select("msg_id", "point_id", "point_value", "upper_limit", breach)


def calibrated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each reading using the calibration in effect at its arrival time."""
    readings = read_table(spark, data_dir, "point_readings")
    calibrated_df = rules.calibrate(readings, read_table(spark, data_dir, "hash_polls"))
    return calibrated_df.select("msg_id", "calibrated_at", "unit", "calibrated_value")


def alarm_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval and end reason for each alarm limit and level."""
    return rule_audit.build_rule_history(
        read_table(spark, data_dir, "alarm_rule_polls")
    )


def alarm_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify points with no current rule and rules that no reading can match."""
    readings = read_table(spark, data_dir, "point_readings")
    return rule_audit.compute_rule_coverage(
        readings, read_table(spark, data_dir, "alarm_rule_polls")
    )


def alarm_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest limits on all readings to show how each point's alarms would change."""
    readings = read_table(spark, data_dir, "point_readings")
    return rule_audit.backtest_rules(
        readings, read_table(spark, data_dir, "alarm_rule_polls")
    )


def whitelist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the whitelist keeps, masks or drops per device and point."""
    messages = read_table(spark, data_dir, "device_messages")
    return rule_audit.whitelist_impact(
        messages, read_table(spark, data_dir, "whitelist_polls")
    )


def rule_hour_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each named rule's start time by its signed offset in hours."""
    return _read_rules_with_dates(spark, data_dir).select("row_id", "shifted_time")


def rule_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named rule's review date and whether it was overdue at poll time."""
    return _read_rules_with_dates(spark, data_dir).select(
        "row_id", "review_at", "overdue"
    )


def rule_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days each named rule had been valid at poll time."""
    return _read_rules_with_dates(spark, data_dir).select("row_id", "age_days")


def _read_rules_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.with_rule_dates(read_table(spark, data_dir, "named_rule_polls"))
