"""Queries on machine states and device histories."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.analytics import bottlenecks, machines
from floorpulse.incremental.tag_history import TRACKED_TAGS, TagHistory
from floorpulse.operators.reports import DELIVERY_ORDER, LINE_KEYS
from floorpulse.plans.inputs import (
    merge_in_increments,
    read_batches,
    read_reports,
    replay,
)
from floorpulse.sources.files import read_table
from floorpulse.streaming.devices import DeviceStateJob, SilenceJob
from floorpulse.streaming.windows import FaultContextJob


def machine_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's timeline as intervals of constant machine state."""
    return machines.machine_state_runs(read_reports(spark, data_dir, "machinestatus"))


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent in each state per device and day."""
    return machines.daily_utilization(read_reports(spark, data_dir, "machinestatus"))


def failure_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean time to repair (MTTR) per device."""
    return machines.failure_repair_times(read_reports(spark, data_dir, "machinestatus"))


def service_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running hours per device and maintenance cycle, and whether a service or repair ended the cycle."""
    maintenance = read_table(spark, data_dir, "maintenance_events")
    return machines.service_cycles(
        read_reports(spark, data_dir, "machinestatus"), maintenance
    )


def line_fault_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which multiple devices on the same line had overlapping faults."""
    return machines.line_fault_overlaps(
        read_reports(spark, data_dir, "machinestatus", *LINE_KEYS)
    )


def line_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day each device was its production line's bottleneck."""
    return bottlenecks.line_bottlenecks(
        read_reports(spark, data_dir, "machinestatus", *LINE_KEYS)
    )


def status_bit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each status bit is set, and its rising and falling edges, per device."""
    return machines.status_bit_edges(read_reports(spark, data_dir, "userstatus"))


def device_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the history of each asset's controller, plant, line and product."""
    return merge_in_increments(TagHistory, read_batches(spark, data_dir, *TRACKED_TAGS))


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return each device's latest state and counters."""
    return replay(DeviceStateJob, spark, data_dir).devices.read().drop(*DELIVERY_ORDER)


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for devices that sent no data for over an hour."""
    return replay(SilenceJob, spark, data_dir).notices.read()


def stream_fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's readings over the five-minute windows in which its machine reported a fault."""
    return replay(
        FaultContextJob, spark, data_dir, batches="telemetry_batches"
    ).result()
