"""Time arithmetic on epoch milliseconds, always in UTC.

Invalid timestamps return null. Parsing is strict: no trimming, format inference or date rollover.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    get_json_object,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_add,
    timestamp_millis,
    to_json,
    try_add,
    try_multiply,
    try_subtract,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from floorpulse.functions.values import ColumnOrName, as_column, is_non_empty

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MINUTE_US = 1000 * MINUTE_MS
DAY_US = 1000 * DAY_MS

# The first and last millisecond of the years 1 to 9999.
CALENDAR_START_MS = -62_135_596_800_000
CALENDAR_END_MS = 253_402_300_799_999

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_MS_PATTERN = r"\A[1-9][0-9]{12}\z"

# Direction values used in the rule tables. The misspelling matches the source data.
FORWARD, BACKWARD = "after", "befour"

# Upper bound per calendar unit: a shift this large always falls outside the years 1 to 9999.
MAX_SHIFT_BY_UNIT = {
    "YEAR": 10_000,
    "MONTH": 120_000,
    "DAY": 3_660_000,
    "HOUR": 87_840_000,
}


def is_valid_event_time(ms: ColumnOrName) -> Column:
    """Check for 13-digit epoch milliseconds, rejecting unset clocks and epoch seconds. Never null."""
    ms = as_column(ms)
    return ms.isNotNull() & ms.between(10**12, 10**13 - 1)


def is_within_arrival_tolerance(
    ms: ColumnOrName, arrived_at: ColumnOrName, tolerance_ms: int
) -> Column:
    """Check that the event time is at most `tolerance_ms` before or after the arrival time. Never null."""
    delay_us = try_subtract(unix_micros(arrived_at), try_multiply(ms, lit(1000)))
    return coalesce(
        delay_us.between(-tolerance_ms * 1000, tolerance_ms * 1000), lit(False)
    )


def floor_to_interval(ms: ColumnOrName, interval_ms: int) -> Column:
    """Return the start of the half-open, epoch-aligned interval that contains `ms`."""
    return as_column(ms) - pmod(ms, lit(interval_ms))


def intervals_between(
    start_ms: ColumnOrName, end_ms: ColumnOrName, interval_ms: int
) -> Column:
    """Return the start of each epoch-aligned interval that overlaps the non-empty range [start_ms, end_ms)."""
    last_start = floor_to_interval(as_column(end_ms) - 1, interval_ms)
    return sequence(
        floor_to_interval(start_ms, interval_ms), last_start, lit(interval_ms)
    )


def epoch_day(ms: ColumnOrName) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return (floor_to_interval(ms, DAY_MS) / DAY_MS).cast("int")


def utc_day(ms: ColumnOrName) -> Column:
    return date_from_unix_date(epoch_day(ms))


def to_epoch_seconds(ms: ColumnOrName) -> Column:
    return (floor_to_interval(ms, SECOND_MS) / SECOND_MS).cast("long")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole milliseconds from timestamp `start` to the later timestamp `end`."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1000))


def format_event_time(ms: ColumnOrName, fmt: str | None = None) -> Column:
    """Format epoch milliseconds with the datetime pattern `fmt` (default `yyyy-MM-dd HH:mm:ss`)."""
    if fmt is None:
        return _to_timestamp_ntz(
            floor_to_interval(_null_if_out_of_range(ms), SECOND_MS)
        ).cast("string")
    # Unlike date_format, the JSON writer takes its time zone as an option.
    record = struct(timestamp_millis(_null_if_out_of_range(ms)).alias("time"))
    json_text = to_json(record, {"timestampFormat": fmt, "timeZone": "UTC"})
    return get_json_object(json_text, "$.time")


def parse_event_time(text: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse a string that exactly matches `fmt` (default `yyyy-MM-dd HH:mm:ss`) to epoch milliseconds."""
    utc_text = concat(text, lit("Z"))
    if fmt is None:
        return when(
            as_column(text).rlike(TIMESTAMP_PATTERN),
            unix_millis(utc_text.try_cast("timestamp")),
        )
    return unix_millis(try_to_timestamp(utc_text, lit(fmt + "X")))


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse an epoch milliseconds string of exactly 13 digits to a long."""
    text = as_column(text)
    return when(text.rlike(EPOCH_MS_PATTERN), text.try_cast("long"))


def parse_alarm_time(text: ColumnOrName) -> Column:
    """Parse either format that controllers send (datetime or epoch string) to epoch milliseconds."""
    return coalesce(parse_event_time(text), parse_epoch(text))


def ingest_seconds(ingest_time: ColumnOrName | None = None) -> Column:
    """Return `ingest_time` (default: the current time) as whole epoch seconds."""
    return unix_seconds(current_timestamp() if ingest_time is None else ingest_time)


def fill_event_time(
    text: ColumnOrName, ingest_time: ColumnOrName | None = None
) -> Column:
    """Parse the event time to epoch milliseconds; if null or empty, use the ingest time truncated to seconds."""
    ingest_ms = ingest_seconds(ingest_time) * SECOND_MS
    return when(is_non_empty(text), parse_alarm_time(text)).otherwise(ingest_ms)


def shift_hours(
    ms: ColumnOrName, hours: ColumnOrName, direction: ColumnOrName
) -> Column:
    """Shift `ms` by fractional hours, truncated to whole minutes. Return null for an unknown direction."""
    direction = as_column(direction)
    sign = when(direction == FORWARD, 1).when(direction == BACKWARD, -1)
    minutes = (as_column(hours).cast("double") * 60).try_cast("long")
    return _null_if_out_of_range(try_add(ms, try_multiply(minutes, sign * MINUTE_MS)))


def shift_calendar(ms: ColumnOrName, unit: ColumnOrName, count: ColumnOrName) -> Column:
    """Add years, months, days or hours. Date shifts keep the time of day and clamp to the end of the month."""
    start, unit, count = (
        _to_timestamp_ntz(_null_if_out_of_range(ms)),
        as_column(unit),
        as_column(count),
    )
    shifts = [
        when(
            (unit == name) & count.between(-limit, limit),
            timestamp_add(name, count, start),
        )
        for name, limit in MAX_SHIFT_BY_UNIT.items()
    ]
    since_epoch = coalesce(*shifts) - _epoch()
    return _null_if_out_of_range(
        (since_epoch.cast("decimal(18,3)") * SECOND_MS).cast("long")
    )


def elapsed_days(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return the number of complete 24-hour periods elapsed, or null if the start is after the end."""
    elapsed_ms = as_column(end_ms) - as_column(start_ms)
    return when(elapsed_ms >= 0, floor(elapsed_ms / DAY_MS).cast("int"))


def _null_if_out_of_range(ms: ColumnOrName) -> Column:
    ms = as_column(ms)
    return when(ms.between(CALENDAR_START_MS, CALENDAR_END_MS), ms)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _to_timestamp_ntz(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`, independent of the session time zone."""
    return timestamp_add("MILLISECOND", ms, _epoch())
