"""Benchmark contamination detection using word-level Wu-Manber search.

Documents are searched within their partitions, without a shuffle. The benchmark is sent to tasks
in size-bounded chunks, and each chunk requires one pass over the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, col, size, sort_array, struct

from floorpulse.llm.columns import unused_column_name
from floorpulse.llm.texts import (
    NOT_ALPHANUMERIC,
    build_list_array,
    map_texts,
    counts_to_run_ids,
    concat_ranges,
    split_words,
    sanitize_text,
)
from floorpulse.llm.wu_manber import PatternTable
from floorpulse.operators.groups import register_module_by_value
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

WINDOW_WORDS = 10
BENCHMARK_CHUNK_BYTES = 4 << 20

MATCHES_SCHEMA = (
    "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"
)


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each `text` and the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of `window_words` words; a shorter item forms a single window. The
    new columns are `n_words`, `hit_words` (zero-based positions of the words covered by any matching
    window) and `item_ids` (sorted, distinct string IDs of the matching items). Existing columns with
    these names are replaced. All rows are preserved, including duplicates.

    Null text in either input has no words. Items with a null ID contribute to `hit_words` but not to
    `item_ids`. Texts are never truncated, and an empty benchmark produces no matches.
    """
    matches_df, matches_col = _find_benchmark_matches(
        documents, benchmark, window_words, portion_bytes
    )
    fields = {
        field: col(matches_col)[field] for field in ("n_words", "hit_words", "item_ids")
    }
    return matches_df.withColumns(fields).drop(matches_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop rows in which `with_benchmark_overlap` finds a match, leaving the rest unchanged."""
    matches_df, matches_col = _find_benchmark_matches(
        documents, benchmark, window_words, portion_bytes
    )
    return matches_df.filter(size(col(matches_col).hit_words) == 0).drop(matches_col)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, portion_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches and return the DataFrame and the column name."""
    matches_col = unused_column_name(documents, "matches")
    chunk_col = unused_column_name(documents, "latest")
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, portion_bytes)
    ):
        matches = map_texts(
            "text", WindowIndex(items, window_words).search, MATCHES_SCHEMA
        )
        if chunk_index == 0:
            documents = documents.withColumn(matches_col, matches)
        else:
            documents = materialize(documents).withColumn(chunk_col, matches)
            documents = documents.withColumn(
                matches_col, _merge_matches(col(matches_col), col(chunk_col))
            ).drop(chunk_col)
    return documents, matches_col


def _merge_matches(left: Column, right: Column) -> Column:
    merged = [
        sort_array(array_union(left[f], right[f])).alias(f)
        for f in ("hit_words", "item_ids")
    ]
    return struct(left.n_words.alias("n_words"), *merged)


def _iter_benchmark_chunks(
    benchmark: DataFrame, limit: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield deduplicated benchmark items in chunks of at most `limit` bytes.

    An oversized item gets its own chunk. An empty benchmark yields one empty chunk.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    chunk, chunk_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if chunk and chunk_bytes + item_bytes > limit:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield chunk


class WindowIndex:
    """An index of benchmark item windows, encoded as patterns of word IDs.

    Each window length has its own table so that short items do not reduce the Wu-Manber shift
    distance for longer patterns.
    """

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        ids, texts = (
            pa.array([item[i] for item in items], pa.string()) for i in (0, 1)
        )
        self.item_ids = pc.unique(ids).drop_null().sort()
        item_indices = pc.index_in(ids, self.item_ids).fill_null(-1).to_numpy()
        words = split_words(texts, NOT_ALPHANUMERIC)
        self.vocabulary = pc.unique(words.values)
        symbols = self._symbols(words.values)

        self.tables: list[tuple[PatternTable, pa.ListArray]] = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            windows_per_item = np.where(lengths == length, words.counts - length + 1, 0)
            windows = symbols[
                concat_ranges(words.offsets[:-1], windows_per_item)[:, None]
                + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            window_items = item_indices[counts_to_run_ids(windows_per_item)]
            has_id = window_items >= 0
            items_by_pattern = _collect_distinct_by_group(
                pattern_ids[has_id], window_items[has_id], len(patterns)
            )
            self.tables.append((PatternTable(patterns), items_by_pattern))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        symbols = self._symbols(words.values)
        text_indices = counts_to_run_ids(words.counts)
        is_hit = np.zeros(len(symbols), bool)
        hit_texts = [text_indices[:0]]
        hit_items = [text_indices[:0]]
        for table, items_by_pattern in self.tables:
            starts, pattern_ids = table.find(symbols)
            in_same_text = (
                text_indices[starts] == text_indices[starts + table.length - 1]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            is_hit[starts[:, None] + np.arange(table.length)] = True
            patterns_by_text = _collect_distinct_by_group(
                text_indices[starts], pattern_ids, len(texts)
            )
            items = items_by_pattern.take(patterns_by_text.values)
            hit_texts.append(
                patterns_by_text.value_parent_indices()
                .take(items.value_parent_indices())
                .to_numpy()
            )
            hit_items.append(items.flatten().to_numpy())

        hits = np.flatnonzero(is_hit)
        positions = build_list_array(
            np.searchsorted(hits, words.offsets),
            hits - words.offsets[text_indices[hits]],
        )
        items = _collect_distinct_by_group(
            np.concatenate(hit_texts), np.concatenate(hit_items), len(texts)
        )
        item_ids = build_list_array(items.offsets, self.item_ids.take(items.values))
        return pa.StructArray.from_arrays(
            [words.counts, positions, item_ids], ["n_words", "hit_words", "item_ids"]
        )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to vocabulary IDs. Out-of-vocabulary words all map to `len(self.vocabulary)`."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )


def _collect_distinct_by_group(
    groups: np.ndarray, values: np.ndarray, group_count: int
) -> pa.ListArray:
    """Return the sorted, distinct values of each group."""
    pairs = np.unique(groups.astype(np.int64) << 32 | values)
    return build_list_array(
        np.searchsorted(pairs >> 32, np.arange(group_count + 1)), pairs & 0xFFFFFFFF
    )
