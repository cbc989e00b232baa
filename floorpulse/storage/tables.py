"""Append-only and keyed tables backed by plain Parquet directories.

Every write carries a label, such as the name of a micro-batch. Writes with an already committed
label are skipped, which turns at-least-once delivery into exactly-once results.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Container, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.types import StructType

from floorpulse.operators.dedupe import latest_per_key
from floorpulse.storage.folders import Folder

COMMIT = "_commit"
PRESENT = "_present"
PARTITION = "partition_no"
FOLD_EVERY = 8


class Sink(Protocol):
    """A sink that appends labelled batches of rows."""

    def append(self, rows: DataFrame, label: str) -> None: ...


@runtime_checkable
class KeyedSink(Protocol):
    """A sink that upserts labelled batches of rows by key."""

    def upsert(self, rows: DataFrame, label: str) -> None: ...


class AppendTable:
    """A table with one `batch_label=<label>` partition per append, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.folder.names())

    def append(self, rows: DataFrame, label: str) -> None:
        self.folder.publish(f"batch_label={label}", rows)
        self._schema = rows.schema

    def has_seen(self, label: str) -> bool:
        return self.folder.has(f"batch_label={label}")

    def read(self, label: str | None = None) -> DataFrame:
        """Read all rows, or only those appended under `label`."""
        path = (
            self.folder.path if label is None else self.folder / f"batch_label={label}"
        )
        reader = self.folder.spark.read
        return (
            (reader.schema(self._schema) if self._schema else reader)
            .parquet(path)
            .drop("batch_label")
        )


class _PartitionSegment(NamedTuple):
    """One commit's data for one partition, superseding that partition's segments from commit `since` on.

    `level` is the number of times its rows have been compacted. `folder` is None for an empty segment.
    """

    commit: str
    since: str
    level: int
    folder: str | None


class KeyedTable:
    """A table with one row per key: the greatest by `newest_by`, with ties going to the latest write.

    `partition` is an integer derived from the key, such as a day or a hash bucket. An upsert adds a
    segment to each affected partition, and rows are deduplicated on read. Eight segments of one level
    are compacted into one key-sorted segment of the next, so read and write amplification both stay
    logarithmic, and partitions without new rows are never rewritten.

    Without `newest_by`, keys must be unique within a write. The table uses the schema of its
    latest write; added columns are null in older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.partition = lit(0) if partition is None else zeroifnull(partition)
        self._notes: dict[str, dict] = {}
        self._superseded: list[str] = []

    def exists(self) -> bool:
        return bool(self.folder.names())

    def has_seen(self, label: str) -> bool:
        return any(name.partition("-")[2] == label for name in self.folder.names())

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the partitions that these rows belong to."""
        return {
            part_id for (part_id,) in rows.select(self.partition).distinct().collect()
        }

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, scanning only the given `partitions` (all by default).

        `key_filter` runs before deduplication and must keep or drop all rows of a key together.
        Only partitions that may contain duplicate keys are shuffled for deduplication.
        """
        unique_segments, segments_to_merge = [], []
        for part_id, segments in self._live().items():
            if partitions is None or part_id in partitions:
                (
                    segments_to_merge if self._may_repeat(segments) else unique_segments
                ).extend(segments)
        dfs = (
            [self._winners(key_filter(self._scan(segments_to_merge)), self.keys)]
            if segments_to_merge
            else []
        )
        if unique_segments or not segments_to_merge:
            dfs.append(key_filter(self._scan(unique_segments)))
        return reduce(DataFrame.unionByName, dfs).filter(PRESENT).drop(COMMIT, PRESENT)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        retract: DataFrame | None = None,
        expired: Column | None = None,
        collapse: bool = True,
    ) -> None:
        """Delete the `retract` rows, then insert new keys and replace the entire row of existing ones.

        Stored keys matching `expired` are dropped by any compaction this write triggers. If `collapse`
        is False, rows are written without a shuffle and deduplicated on read or during compaction.
        """
        if label and self.has_seen(label):
            return
        if retract is None:
            changes = self._incoming(rows, collapse)
        else:
            changes = self._merged(
                self._stamped(rows).unionByName(self._stamped(retract, present=False))
            )
        self._commit(changes, label, hides={}, repeats=not collapse)
        while to_compact := self._due_folds():
            self._fold(to_compact, expired)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Atomically overwrite the given `partitions` (all by default) with these rows."""
        if label and self.has_seen(label):
            return
        live = self._live()
        superseded = {
            part_id: live[part_id]
            for part_id in live
            if partitions is None or part_id in partitions
        }
        self._commit(self._incoming(rows), label, superseded)

    def clear(self, partitions: Container[int]) -> None:
        """Truncate the given partitions without reading them."""
        non_empty = {
            p: segs
            for p, segs in self._live().items()
            if p in partitions and any(s.folder for s in segs)
        }
        if non_empty:
            self._commit(self._placed(self._scan([])), None, hides=non_empty)

    def compact(self) -> None:
        """Compact each partition into a single segment that can be read without a shuffle."""
        if to_compact := {
            p: segments
            for p, segments in self._live().items()
            if self._may_repeat(segments)
        }:
            self._fold(to_compact)

    def obsolete_paths(self) -> list[str]:
        """Return directories that reads no longer use. The table owner must delete those from earlier runs."""
        return [self.folder / name for name in self._obsolete()]

    def _may_repeat(self, segments: Sequence[_PartitionSegment]) -> bool:
        return len(segments) > 1 or self._notes[segments[0].commit].get(
            "repeats", False
        )

    def _winners(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return latest_per_key(
            rows, keys, [*self.newest_by, *_get_metadata_columns(rows)]
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION, self.partition)

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and merge rows by key. Grouping in write order avoids a second sort."""
        return self._winners(self._placed(rows), [PARTITION, *self.keys])

    def _incoming(self, rows: DataFrame, collapse: bool = True) -> DataFrame:
        """Prepare new rows for commit. Constant metadata columns are added later to skip the shuffle and sort."""
        return self._merged(rows) if self.newest_by and collapse else self._placed(rows)

    def _stamped(self, rows: DataFrame, present: bool = True) -> DataFrame:
        return rows.withColumns(
            {COMMIT: lit(self._next_commit()), PRESENT: lit(present)}
        )

    def _next_commit(self) -> int:
        return (
            max(
                (int(name.partition("-")[0]) for name in self.folder.names()), default=0
            )
            + 1
        )

    def _due_folds(self) -> dict[int, list[_PartitionSegment]]:
        latest = {
            part_id: segments[-FOLD_EVERY:]
            for part_id, segments in self._live().items()
        }
        return {
            p: segs
            for p, segs in latest.items()
            if len(segs) == FOLD_EVERY and segs[0].level <= segs[-1].level
        }

    def _fold(
        self,
        to_compact: Mapping[int, list[_PartitionSegment]],
        expired: Column | None = None,
    ) -> None:
        rows = self._scan(
            [segment for segments in to_compact.values() for segment in segments]
        )
        rows = rows if expired is None else rows.filter(~expired)
        self._commit(
            self._merged(rows.repartitionByRange(*self.keys)), None, hides=to_compact
        )

    def _commit(
        self,
        rows: DataFrame,
        label: str | None,
        hides: Mapping[int, list[_PartitionSegment]],
        repeats: bool = False,
    ) -> None:
        """Commit rows that have a partition column, superseding each partition's latest segments in `hides`."""
        sorted_rows = rows.sortWithinPartitions(PARTITION, *self.keys)
        sorted_rows = (
            sorted_rows if _get_metadata_columns(rows) else self._stamped(sorted_rows)
        )
        metadata = {
            "schema": sorted_rows.drop(PARTITION).schema.jsonValue(),
            "labelled": label is not None,
            "repeats": repeats,
            "hides": [
                (part_id, segs[0].since, segs[0].level + 1)
                for part_id, segs in hides.items()
            ],
        }
        self.folder.publish(
            f"{self._next_commit():09d}-{label or uuid.uuid4().hex}",
            sorted_rows,
            PARTITION,
            metadata,
        )
        if hides:
            # Retain superseded segments for one more compaction so that in-flight queries can finish.
            for name in self._superseded:
                self.folder.discard(name)
            self._superseded = self._obsolete()

    def _commits(self) -> dict[str, dict]:
        """Return each commit's metadata, oldest first. Commits are immutable, so each is read only once."""
        self._notes = {
            name: self._notes.get(name) or self.folder.note_of(name)
            for name in self.folder.names()
        }
        return self._notes

    def _live(self) -> dict[int, list[_PartitionSegment]]:
        """Return each partition's segments that have not been superseded, oldest first."""
        live = defaultdict(list)
        for commit, metadata in self._commits().items():
            dirs = {
                int(entry.partition("=")[2]): f"{commit}/{entry}"
                for entry in metadata["entries"]
            }
            supersedes = {
                part_id: (since, level) for part_id, since, level in metadata["hides"]
            }
            for part_id in dirs.keys() | supersedes.keys():
                segment = _PartitionSegment(
                    commit, *supersedes.get(part_id, (commit, 0)), dirs.get(part_id)
                )
                live[part_id] = [
                    *(older for older in live[part_id] if older.commit < segment.since),
                    segment,
                ]
        return live

    def _obsolete(self) -> list[str]:
        """List superseded segments and commits, except the last labelled commit, needed to detect replays."""
        live = [segment for segments in self._live().values() for segment in segments]
        labelled_commits = [
            commit for commit, metadata in self._notes.items() if metadata["labelled"]
        ]
        retained_commits = {
            *labelled_commits[-1:],
            *(segment.commit for segment in live),
        }
        dirs = {
            f"{commit}/{entry}"
            for commit in retained_commits
            for entry in self._notes[commit]["entries"]
        }
        superseded_dirs = filter(
            self.folder.has, dirs - {segment.folder for segment in live}
        )
        return sorted([*self._notes.keys() - retained_commits, *superseded_dirs])

    def _scan(self, segments: Sequence[_PartitionSegment]) -> DataFrame:
        if not self._notes:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        schema = StructType.fromJson(self._notes[max(self._notes)]["schema"])
        paths = [self.folder / segment.folder for segment in segments if segment.folder]
        return self.folder.spark.read.schema(schema).parquet(*paths)


class SummaryTable(KeyedTable):
    """A keyed table that aggregates rows with the same key instead of replacing them.

    `totals` maps each non-key column to its aggregate function: `F.sum`, `F.min` or `F.max`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, keys, newest_by=list(totals), partition=partition)
        self.totals = dict(totals)

    def _winners(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_funcs = self.totals | dict.fromkeys(_get_metadata_columns(rows), F.max)
        return rows.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )


def _get_metadata_columns(rows: DataFrame) -> list[str]:
    return [name for name in (COMMIT, PRESENT) if name in rows.columns]
