"""Machine state, utilization and reliability metrics. All functions expect cleaned reports.

A reported state is carried forward to the device's next report if the gap is at most `hold_ms`.
Otherwise its duration is zero, so outages do not count towards any state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    greatest,
    lead,
    lit,
    stack,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from floorpulse.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, utc_day
from floorpulse.functions.values import is_non_empty
from floorpulse.operators.reports import (
    DEVICE_COLUMN,
    FAULT,
    LINE_KEYS,
    RUNNING,
    MACHINE_STATES,
)
from floorpulse.operators.timeline import Timeline, last_known, split_spans

STATE_HOLD_MS = 30 * MINUTE_MS
STATUS_WORD_BITS = 32

# Maintenance kinds that restore a device to as-new condition.
RENEWAL_EVENTS = ["repair", "service"]

DEVICE_TIMELINE = Timeline([DEVICE_COLUMN])


def held_states(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Return reports with a non-null state, adding the state's end time as `until_ms`."""

    def build_end_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "until_ms": _hold_end_ms(col("ts_ms"), lead("ts_ms").over(window), hold_ms)
        }

    return DEVICE_TIMELINE.over_time(
        reports.dropna(subset="machinestatus"), build_end_column, after=hold_ms
    )


def compute_state_changes(
    reports: DataFrame, hold_ms: int = STATE_HOLD_MS
) -> DataFrame:
    """Return reports with a non-null state, adding a failure flag and previous state durations.

    `failure` marks the first report of a fault. `running_ms` and `fault_ms` are the time spent in
    the running and fault states since the previous report.
    """
    previous_state = col("_state")
    gap_ms = col("ts_ms") - col("_ms")
    change_columns = {
        "failure": (col("machinestatus") == FAULT) & ~previous_state.eqNullSafe(FAULT),
        "running_ms": when(
            (gap_ms <= hold_ms) & (previous_state == RUNNING), gap_ms
        ).otherwise(0),
        "fault_ms": when(
            (gap_ms <= hold_ms) & (previous_state == FAULT), gap_ms
        ).otherwise(0),
    }
    aggregations = {"_state": (last_known, "machinestatus"), "_ms": (F.max, "ts_ms")}
    state_reports = reports.dropna(subset="machinestatus")
    return (
        DEVICE_TIMELINE.preceding(state_reports, **aggregations)
        .withColumns(change_columns)
        .drop(*aggregations)
    )


def machine_state_runs(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Collapse each device's reports into contiguous intervals with the same state."""
    state_reports = reports.dropna(subset="machinestatus")
    runs = DEVICE_TIMELINE.runs(
        state_reports, ["machinestatus"], max_gap=hold_ms, reports=(F.sum, lit(1))
    )
    end_ms = _hold_end_ms(col("run_end"), col("next_start"), hold_ms)
    return runs.select(
        DEVICE_COLUMN,
        timestamp_millis("run_start").alias("start_time"),
        timestamp_millis(end_ms).alias("end_time"),
        "machinestatus",
        "reports",
    )


def daily_utilization(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Compute the time in each state and the fraction spent running, per device and day."""
    duration_ms = col("until_ms") - col("ts_ms")
    state_durations = [
        F.sum(when(col("machinestatus") == code, duration_ms).otherwise(0)).alias(
            f"{state}_ms"
        )
        for state, code in MACHINE_STATES.items()
    ]
    return (
        split_spans(
            held_states(reports, hold_ms), "ts_ms", "until_ms", DAY_MS, into="day"
        )
        .groupBy(DEVICE_COLUMN, utc_day("day").alias("day"))
        .agg(F.sum(duration_ms).alias("observed_ms"), *state_durations)
        .withColumn("utilization", col("running_ms") / col("observed_ms"))
    )


def failure_repair_times(reports: DataFrame, hold_ms: int = STATE_HOLD_MS) -> DataFrame:
    """Compute mean running time between failures (MTBF) and mean time to repair (MTTR) per device."""
    return (
        compute_state_changes(reports, hold_ms)
        .groupBy(DEVICE_COLUMN)
        .agg(
            count_if("failure").alias("failures"),
            (F.sum("running_ms") / HOUR_MS).alias("running_hours"),
            (F.sum("fault_ms") / HOUR_MS).alias("fault_hours"),
        )
        .withColumn("mtbf_hours", try_divide("running_hours", "failures"))
        .withColumn("mttr_hours", try_divide("fault_hours", "failures"))
    )


def service_cycles(
    reports: DataFrame, maintenance: DataFrame, hold_ms: int = STATE_HOLD_MS
) -> DataFrame:
    """Return each device's running time between renewals and the maintenance kind ending each cycle.

    Cycles that end in a repair indicate that the service interval is too long. Renewals are
    deduplicated by device and timestamp, preferring repairs. Durations are differences in cumulative
    running time at each renewal, which avoids a range join between cycles and reports.
    """
    renewals = (
        maintenance.filter(
            is_non_empty(DEVICE_COLUMN)
            & col("started_at").isNotNull()
            & col("kind").isin(RENEWAL_EVENTS)
        )
        .groupBy(DEVICE_COLUMN, unix_millis("started_at").alias("ts_ms"))
        .agg(F.min("kind").alias("kind"))
    )
    running_spans = held_states(reports, hold_ms).filter(
        col("machinestatus") == RUNNING
    )
    ts_ms = col("ts_ms")
    device_window = Window.partitionBy(DEVICE_COLUMN).orderBy("ts_ms")
    aggregations = {
        "begun_ms": (F.sum, col("until_ms") - ts_ms),
        "running_until": (F.max, "until_ms"),
    }
    cumulative_running_ms = zeroifnull("begun_ms") - (
        greatest("running_until", ts_ms) - ts_ms
    )
    return (
        DEVICE_TIMELINE.preceding(
            running_spans.unionByName(renewals, allowMissingColumns=True),
            **aggregations,
        )
        .filter(col("kind").isNotNull())
        .select(
            DEVICE_COLUMN,
            timestamp_millis(ts_ms).alias("start_time"),
            timestamp_millis(lead(ts_ms).over(device_window)).alias("end_time"),
            col("kind").alias("began_with"),
            lead("kind").over(device_window).alias("ended_with"),
            (
                (
                    lead(cumulative_running_ms).over(device_window)
                    - cumulative_running_ms
                )
                / HOUR_MS
            ).alias("running_hours"),
        )
        .dropna(subset="end_time")
    )


def line_fault_overlaps(
    reports: DataFrame, min_devices: int = 2, hold_ms: int = STATE_HOLD_MS
) -> DataFrame:
    """Find periods when at least `min_devices` devices on a production line were faulted at once.

    A sweep-line count over fault starts and ends avoids a self-join. Fault intervals are split at
    hour boundaries so the window can be partitioned by line and hour.
    """
    faults = held_states(reports.fillna("", LINE_KEYS), hold_ms).filter(
        col("machinestatus") == FAULT
    )
    fault_deltas = stack(lit(2), "ts_ms", lit(1), "until_ms", lit(-1)).alias(
        "ts_ms", "change"
    )
    sweep_window = Window.partitionBy(*LINE_KEYS, "hour").orderBy("ts_ms")
    overlaps = (
        split_spans(faults, "ts_ms", "until_ms", HOUR_MS, into="hour")
        .select(*LINE_KEYS, "hour", fault_deltas)
        .groupBy(*LINE_KEYS, "hour", "ts_ms")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "faulted": F.sum("change").over(sweep_window),
                "until": lead("ts_ms").over(sweep_window),
            }
        )
        .filter(col("faulted") >= min_devices)
    )
    periods = Timeline(LINE_KEYS).runs(
        overlaps, max_gap=0, until="until", peak=(F.max, "faulted")
    )
    return periods.select(
        *LINE_KEYS,
        timestamp_millis("run_start").alias("start_time"),
        timestamp_millis("run_end").alias("end_time"),
        col("peak").cast("int").alias("peak_devices"),
    )


def status_bit_edges(reports: DataFrame) -> DataFrame:
    """Count how often each bit of a device's status word is set, and its rising and falling edges."""
    status_word = col("userstatus")
    previous_word = coalesce("previous", "userstatus")
    is_set = getbit(status_word, "bit") == 1
    was_set = getbit(previous_word, "bit") == 1
    return (
        DEVICE_TIMELINE.preceding(
            reports.filter(status_word.isNotNull()), previous=(last_known, status_word)
        )
        .withColumn("bit", explode(lit(list(range(STATUS_WORD_BITS)))))
        .filter(is_set | was_set)
        .groupBy(DEVICE_COLUMN, "bit")
        .agg(
            count_if(is_set).alias("set_reports"),
            count_if(~was_set).alias("switched_on"),
            count_if(~is_set).alias("switched_off"),
        )
    )


def _hold_end_ms(ts_ms: Column, next_ms: Column, hold_ms: int) -> Column:
    return when(next_ms - ts_ms <= hold_ms, next_ms).otherwise(ts_ms)
