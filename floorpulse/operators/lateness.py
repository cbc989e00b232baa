"""Detect messages that arrive after their event-time window has closed.

A message's *high-water mark* is the maximum event time of all messages, across devices, that
arrived strictly before it. The message is late if that mark is past the end of its window by at
least the allowed lateness. Spark's own watermark advances only between micro-batches, so what it
drops depends on batch boundaries; this rule does not.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    timestamp_millis,
    unix_micros,
    when,
)

from floorpulse.functions.times import DAY_MS, MINUTE_US, SECOND_MS, floor_to_interval
from floorpulse.operators.joins import lookup_join
from floorpulse.operators.messages import WINDOW_MS
from floorpulse.operators.ranking import rebalance_slices
from floorpulse.operators.timeline import Timeline

ALLOWED_LATENESS_MS = 10 * SECOND_MS


@dataclass(frozen=True)
class HighMark:
    """High-water mark state carried forward to evaluate later messages.

    `latest_ms` is the maximum event time so far, first seen at arrival time `since_us`.
    More messages with that same arrival time may follow; `settled_ms` is the mark that applies to them.
    """

    settled_ms: int = 0
    latest_ms: int = 0
    since_us: int = 0

    def at_arrival(self) -> Column:
        is_later = unix_micros("arrived_at") > self.since_us
        return when(is_later, self.latest_ms).otherwise(self.settled_ms)

    def advanced(self, messages: DataFrame) -> "HighMark":
        """Return the high-water mark after processing `messages`."""
        ts_ms = col("ts_ms")
        arrival_us = unix_micros("arrived_at")
        newer_messages = messages.filter(ts_ms > self.latest_ms).select(
            ts_ms, arrival_us.alias("arrival")
        )
        latest = newer_messages.orderBy(ts_ms.desc(), "arrival").first()
        if latest is None:
            return self
        before_ms = (
            newer_messages.filter(col("arrival") < latest.arrival)
            .agg(F.max(ts_ms))
            .first()[0]
        )
        return self.raised(latest.ts_ms, latest.arrival, before_ms)

    def raised(
        self, latest_ms: int | None, since_us: int | None, before_ms: int | None
    ) -> "HighMark":
        """Return the mark advanced to `latest_ms` at `since_us`; `before_ms` is the maximum for earlier arrivals."""
        if latest_ms is None or latest_ms <= self.latest_ms:
            return self
        previous_mark_ms = (
            self.latest_ms if since_us > self.since_us else self.settled_ms
        )
        return HighMark(max(before_ms or 0, previous_mark_ms), latest_ms, since_us)


@dataclass(frozen=True)
class LatenessPolicy:
    """The lateness rule for a window duration and allowed lateness, starting from the mark `earlier`.

    All methods expect messages to have a `window_ms` column holding the start of their window.
    """

    window_ms: int = WINDOW_MS
    allowance_ms: int = ALLOWED_LATENESS_MS
    earlier: HighMark = HighMark()

    def closings(self, messages: DataFrame) -> DataFrame:
        """Return each `window_ms` with `closed_at`, the arrival time of the first message that closes it.

        This aggregates to one row per window regardless of feed volume, so the messages are never sorted.
        """
        latest_closed_window = floor_to_interval(
            col("ts_ms") - self.window_ms - self.allowance_ms, self.window_ms
        )
        window_entries = stack(lit(2), latest_closed_window, "arrived_at", "window_ms")
        windows = (
            messages.filter(col("window_ms").isNotNull())
            .select(window_entries.alias("window_ms", "closed_at"))
            .groupBy("window_ms")
            .agg(
                F.min("closed_at").alias("closed_at"), (-col("window_ms")).alias("age")
            )
        )
        descending_timeline = Timeline([], at="age", slice_width=DAY_MS)
        return descending_timeline.preceding(
            windows, by_newer=(F.min, "closed_at")
        ).select(
            "window_ms",
            least("closed_at", "by_newer").alias("closed_at"),
            (col("closed_at") < col("by_newer")).alias("before_newer"),
        )

    def flag(self, messages: DataFrame, closings: DataFrame) -> DataFrame:
        """Add the `late` flag, which is null for messages without a window."""
        is_closed_in_batch = coalesce(col("closed_at") < col("arrived_at"), lit(False))
        is_late = is_closed_in_batch | (
            self.earlier.at_arrival() >= self.closing_mark()
        )
        joined = lookup_join(
            messages, closings.drop("before_newer"), ["window_ms"], "left"
        )
        return joined.withColumn("late", is_late).drop("closed_at")

    def reach(self) -> list[Column]:
        """Return `closings` aggregates that `HighMark.raised` turns into the lowest mark keeping them closed."""
        return [
            F.max(when(col("closed_at").isNotNull(), self.closing_mark())).alias(
                "latest_ms"
            ),
            F.max(unix_micros("closed_at")).alias("since_us"),
            F.max(when(col("before_newer"), self.closing_mark())).alias("before_ms"),
        ]

    def closing_mark(self) -> Column:
        """Return the high-water mark at which a row's window closes."""
        return col("window_ms") + (self.window_ms + self.allowance_ms)

    def overruns(self, messages: DataFrame) -> DataFrame:
        """Return the `messages` count and `overrun_ms` per `arrived_at` and `window_ms`.

        The overrun is how far the high-water mark was past the window end, or null if it had not reached it.
        """
        arrivals = messages.groupBy("arrived_at", "window_ms").agg(
            count("*").alias("messages"),
            F.max("ts_ms").alias("ts_ms"),
            unix_micros("arrived_at").alias("arrival_us"),
        )
        # Break arrival-time ties by window so that simultaneous rows cannot close each other's windows.
        minute_timeline = Timeline(
            [], "arrival_us", ties=["window_ms"], slice_width=MINUTE_US
        )
        arrivals, arrival_timeline = rebalance_slices(arrivals, minute_timeline)
        overrun = (
            greatest("mark", self.earlier.at_arrival())
            - col("window_ms")
            - self.window_ms
        )
        return arrival_timeline.preceding(arrivals, mark=(F.max, "ts_ms")).select(
            "arrived_at",
            "window_ms",
            "messages",
            when(overrun >= 0, overrun).alias("overrun_ms"),
        )

    def late_messages(self, messages: DataFrame) -> DataFrame:
        """Return the full late messages with their `window_end` and `missed_by_ms`, the excess lateness."""
        missed_by_ms = col("overrun_ms") - self.allowance_ms
        late_arrivals = self.overruns(messages).filter(missed_by_ms >= 0)
        return lookup_join(messages, late_arrivals, ["arrived_at", "window_ms"]).select(
            *messages.drop("window_ms").columns,
            timestamp_millis(col("window_ms") + self.window_ms).alias("window_end"),
            missed_by_ms.alias("missed_by_ms"),
        )
