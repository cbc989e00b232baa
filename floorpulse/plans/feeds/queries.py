"""Queries on the quality and volume of the feeds."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.analytics import feeds, sketches
from floorpulse.plans.inputs import read_batches, replay, stored
from floorpulse.sources.files import read_table
from floorpulse.streaming.points import DedupJob
from floorpulse.streaming.windows import SessionJob


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries per distinct JSON payload."""
    return feeds.fingerprint_payloads(read_table(spark, data_dir, "json_messages"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings delivered more than once, as exact duplicates or conflicting versions."""
    return feeds.duplicate_deliveries(read_table(spark, data_dir, "point_readings"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each on-time reading."""
    return (
        replay(DedupJob, spark, data_dir)
        .readings.read()
        .drop("arrived_at", "collection_point_set")
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream into periods of continuous reporting per device."""
    return replay(SessionJob, spark, data_dir).result()


def lateness_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the archive would drop at each allowed-lateness threshold."""
    return feeds.lateness_tuning(read_table(spark, data_dir, "device_messages"))


def device_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery delays and out-of-order arrivals per device."""
    return feeds.profile_delivery_delays(read_table(spark, data_dir, "point_readings"))


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find controllers that share an archive row key prefix and could overwrite each other's rows."""
    return feeds.row_key_collisions(read_table(spark, data_dir, "device_messages"))


def archive_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tag and point names in use and flag those that map to the same wide-table column."""
    return feeds.detect_column_drift(read_table(spark, data_dir, "device_messages"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset code's presence in the three feeds and the whitelist."""
    table_names = ["device_messages", "point_readings", "whitelist_polls"]
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return feeds.reconcile_feeds(read_batches(spark, data_dir), *tables)


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset and controller codes that have ever been reported together."""
    batches = read_batches(spark, data_dir, "device_code")
    return feeds.resolve_identity_groups(
        batches, read_table(spark, data_dir, "device_messages")
    )


def approx_active_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct device, series and UUID counts per period from hourly sketches written to `target`."""
    hourly_sketches = sketches.hourly_activity(
        read_table(spark, data_dir, "point_readings")
    )
    return sketches.roll_up_activity(stored(hourly_sketches, "hourly_activity", target))


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: series that account for at least 1% of all readings."""
    return sketches.find_heavy_hitter_series(
        read_table(spark, data_dir, "point_readings")
    )
