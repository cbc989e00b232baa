"""Job state that persists across micro-batches and restarts."""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from floorpulse.functions.times import DAY_MS, epoch_day
from floorpulse.operators.joins import lookup_join, build_validity_periods
from floorpulse.sources.schemas import TABLE_SCHEMAS
from floorpulse.storage.folders import Folder
from floorpulse.storage.tables import KeyedTable
from floorpulse.streaming.job import MicroBatch, StreamJob

log = logging.getLogger(__name__)

READ_ERRORS = (PySparkException, Py4JJavaError)


class BatchMetadataLog:
    """Store one JSON value per batch. A value is never overwritten, even on replay."""

    def __init__(self, job: StreamJob, name: str):
        self._folder = Folder(job.spark, job.state_path(name))

    def of(self, batch: MicroBatch) -> Any:
        return self._folder.read_json(f"{batch.number}.json")

    def before(self, batch: MicroBatch) -> Any:
        return self._folder.read_json(f"{batch.number - 1}.json")

    def put(self, batch: MicroBatch, value: Any) -> None:
        self._folder.write_json(f"{batch.number}.json", value)
        self._folder.discard(f"{batch.number - 2}.json")


class SeenKeys:
    """Track processed keys for deduplication across batches.

    The first key column is a timestamp in epoch milliseconds. Keys are partitioned by day and sorted
    by timestamp, so a batch reads only its own time range. Keys more than `memory_ms` older than a
    batch's earliest timestamp are gradually evicted.
    """

    def __init__(self, job: StreamJob, name: str, keys: Sequence[str], memory_ms: int):
        self._keys = list(keys)
        self._time = col(keys[0])
        self._memory_ms = memory_ms
        self._table = KeyedTable(
            job.spark, job.state_path(name), keys, partition=epoch_day(keys[0])
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        if not self._table.exists():
            return rows
        min_ms, max_ms = (
            rows.agg(F.min(self._time), F.max(self._time)).fillna(0).first()
        )
        days = range(min_ms // DAY_MS, max_ms // DAY_MS + 1)
        seen = self._table.read(
            lambda keys: keys.filter(self._time.between(min_ms, max_ms)), days
        )
        return lookup_join(rows, seen, self._keys, "left_anti")

    def remember(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Mark the keys of `rows` as seen. The keys must be distinct."""
        is_expired = None
        if self._table.exists() and (min_ms := rows.agg(F.min(self._time)).first()[0]):
            is_expired = self._time < min_ms - self._memory_ms
            self._table.clear(range((min_ms - self._memory_ms) // DAY_MS))
        self._table.upsert(rows.select(*self._keys), batch.label, expired=is_expired)


class PolledLookup:
    """A lookup table of validity periods for stream joins, built from a growing directory of polls.

    Before each batch, polls in new files are merged into a snapshot of the periods. An unreadable
    poll is logged, skipped entirely, and retried when the directory next changes. A poll is one
    file, or one `batch_label=` directory as written by `Poller`. If nothing can be read, the last
    good snapshot stays in use, even across restarts. A replayed batch reuses the snapshot from its
    first attempt, so its outputs are consistent.

    `versions` reduces polls to one row per combination of `keys` and `polled_at`.
    """

    def __init__(
        self,
        job: StreamJob,
        table: str,
        path: str,
        keys: Sequence[str],
        versions: Callable[[DataFrame], DataFrame],
    ):
        self._spark = job.spark
        self._schema = TABLE_SCHEMAS[table]
        self._keys, self._versions = keys, versions
        self._source = Folder(job.spark, path)
        self._snapshots = Folder(job.spark, job.state_path(f"{table}/snapshots"))
        self._reader = job.spark.read
        self._used = BatchMetadataLog(job, f"{table}/used")

    def periods(self, batch: MicroBatch) -> DataFrame:
        previous = self._used.before(batch)
        current = self._used.of(batch) or self._last_good(previous)
        self._used.put(batch, current)
        if previous and previous["snapshot"] != current["snapshot"]:
            self._snapshots.discard(previous["snapshot"])
        return self._read(current)

    def _last_good(self, previous: dict | None) -> dict:
        try:
            return self._refresh(previous)
        except READ_ERRORS:
            if previous is None:
                raise
            log.exception(
                "cannot read %s; keeping the last good polls", self._source.path
            )
            return previous

    def _refresh(self, previous: dict | None) -> dict:
        files = self._source.files()
        if previous and previous["files"] == files:
            return previous
        metadata = previous or {"files": {}, "skipped": []}
        new_files = {
            path for path in files if files[path] != metadata["files"].get(path)
        }
        new_files |= files.keys() & metadata["skipped"]

        def build_snapshot(skipped: set[str]) -> dict:
            snapshot = self._fold(previous, new_files - skipped, files.keys() - skipped)
            return {"snapshot": snapshot, "files": files, "skipped": sorted(skipped)}

        try:
            return build_snapshot(
                self._unreadable(files, new_files if previous else ())
            )
        except READ_ERRORS:
            skipped = self._unreadable(files, files)
            if not 0 < len(skipped) < len(files):
                raise
            return build_snapshot(skipped)

    def _fold(
        self,
        previous: dict | None,
        new_files: Collection[str],
        readable_files: Collection[str],
    ) -> str:
        """Rebuild history from the earliest new poll onward and return the snapshot name."""
        polls = self._scan(readable_files)
        if previous is None:
            versions = self._versions(polls)
        else:
            since_us = (
                self._scan(new_files).select(unix_micros(F.min("polled_at"))).first()[0]
            )
            if since_us is None:
                return previous["snapshot"]
            since = timestamp_micros(lit(since_us))
            history = (
                self._read(previous).filter(col("valid_from") < since).drop("valid_to")
            )
            versions = self._versions(polls.filter(col("polled_at") >= since))
            versions = versions.unionByName(
                history.withColumnRenamed("valid_from", "polled_at")
            )
        periods = build_validity_periods(versions, self._keys)
        snapshot = uuid.uuid4().hex
        self._snapshots.publish(snapshot, periods)
        self._reader.schema(periods.schema)
        return snapshot

    def _unreadable(
        self, files: Collection[str], candidates: Collection[str]
    ) -> set[str]:
        """Return all files belonging to polls that have an unreadable file among `candidates`."""
        unreadable_polls = set()
        pending = [sorted(candidates)] if candidates else []
        while pending:
            paths = pending.pop()
            try:
                self._scan(paths).write.format("noop").mode("append").save()
            except READ_ERRORS:
                if len(paths) == 1:
                    log.warning("cannot read %s; skipping its poll", paths[0])
                    unreadable_polls.add(_get_poll_path(paths[0]))
                else:
                    pending += paths[::2], paths[1::2]
        return {path for path in files if _get_poll_path(path) in unreadable_polls}

    def _scan(self, files: Collection[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*files)

    def _read(self, metadata: dict) -> DataFrame:
        return self._reader.parquet(self._snapshots / metadata["snapshot"])


def _get_poll_path(path: str) -> str:
    return re.sub(r"(/batch_label=[^/]*)/[^/]*$", r"\1", path)
