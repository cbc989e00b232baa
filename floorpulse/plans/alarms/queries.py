"""Queries that raise, route and analyse alarms."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.analytics import alarms, breaches, incidents
from floorpulse.operators.alarms import (
    fill_missing_event_times,
    deserialize_alarms,
    normalized_times,
)
from floorpulse.operators.reports import DEVICE_COLUMN, LINE_KEYS
from floorpulse.plans.inputs import read_alarms, read_reports, read_samples, replay
from floorpulse.sources.files import read_table
from floorpulse.streaming.alarms import (
    AlarmJob,
    AlarmPeriodJob,
    MuteJob,
    NamedRuleJob,
    RawAlarmJob,
    SustainedAlarmJob,
)


def alarm_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all streamed readings against the alarm rules and return the outbound alarms."""
    job = replay(AlarmJob, spark, data_dir, rule_polls="alarm_rule_polls")
    return deserialize_alarms(job.outbound.read())


def raw_alarm_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw Avro and JSON point messages and return the outbound alarms."""
    job = replay(
        RawAlarmJob,
        spark,
        data_dir,
        json_source="json_messages",
        rule_polls="alarm_rule_polls",
    )
    return deserialize_alarms(job.outbound.read(), layout=job.layout)


def named_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streamed reading that breached a limit of a named rule."""
    return replay(
        NamedRuleJob, spark, data_dir, rule_polls="named_rule_polls"
    ).hits.read()


def stream_sustained_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed readings that were the third consecutive breach."""
    return replay(
        SustainedAlarmJob, spark, data_dir, rule_polls="alarm_rule_polls"
    ).alarms.read()


def muted_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each streamed controller alarm was delivered or muted, with the mute reason."""
    job = replay(MuteJob, spark, data_dir, hash_polls="hash_polls")
    routed = job.delivered.read().union(job.muted.read())
    return routed.select("msg_id", "keycode", "alarm_at", "muted", "reason")


def alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-hour period of each rule key's most recently received alarm."""
    return replay(AlarmPeriodJob, spark, data_dir).periods.read().drop("msg_id")


def normalize_alarm_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's time as a string, epoch seconds and epoch milliseconds; blank if invalid."""
    return normalized_times(read_table(spark, data_dir, "alarm_records"))


def fill_alarm_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's ingest and event time, using its arrival time as the processing time."""
    return fill_missing_event_times(
        read_table(spark, data_dir, "alarm_records"), clock="arrived_at"
    )


def alarm_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alarm per point and ten-hour period, with the breaches that it suppressed."""
    return breaches.compute_suppression_periods(
        *_load_readings_and_rules(spark, data_dir)
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive breaches, with the times they were raised and cleared."""
    return breaches.alarm_episodes(*_load_readings_and_rules(spark, data_dir))


def alarm_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alarm with the state, line and product that its device had last reported."""
    reports = read_reports(spark, data_dir, "machinestatus", *LINE_KEYS, "product_code")
    machine_states = reports.select(
        DEVICE_COLUMN, "ts_ms", "machinestatus", *LINE_KEYS, "product_code"
    )
    return alarms.with_machine_state(read_alarms(spark, data_dir), machine_states)


def alarm_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a device's samples per point over the five minutes before each of its alarms."""
    return alarms.summarize_lookback_windows(
        read_alarms(spark, data_dir), read_samples(spark, data_dir)
    )


def alarm_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank alarm sources by count, with their cumulative share and alarm chatter."""
    return alarms.compute_alarm_pareto(read_alarms(spark, data_dir))


def alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a device raised ten or more alarms within ten minutes."""
    return alarms.detect_alarm_floods(read_alarms(spark, data_dir))


def alarm_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one alarm type follows another within a minute on the same device."""
    return alarms.count_following_alarms(read_alarms(spark, data_dir))


def alarm_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score alarm sources with PageRank, by how strongly other alarms trace back to them."""
    return alarms.compute_source_pagerank(read_alarms(spark, data_dir))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production line's incidents with the first signal of each incident."""
    reports = read_reports(spark, data_dir, "machinestatus", *LINE_KEYS)
    samples = read_samples(spark, data_dir)
    return incidents.incident_root_causes(
        read_alarms(spark, data_dir), reports, samples
    )


def _load_readings_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("point_readings", "alarm_rule_polls")
    ]
