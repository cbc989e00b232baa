"""Helpers for vectorized text processing on executors, using flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from floorpulse.functions.values import ColumnOrName
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1 << 20

# Matches the seed of Spark's xxhash64, so hashes computed here can be reproduced in SQL.
HASH_SEED = 42

# The two sets of word delimiter bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts; text i spans `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole texts, so memory use scales with `chunk_bytes`.

    `func` receives nulls as empty strings and invalid UTF-8 as replacement characters.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield func(texts[row_slice])
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_chunks, return_type)(sanitize_text(text))


def sanitize_text(text: ColumnOrName) -> Column:
    """Return the text as non-null, valid UTF-8, the form that every operator reads."""
    return coalesce(make_valid_utf8(text), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`; a larger item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and split each text into words on the separator bytes."""
    data, offsets = get_string_buffers(pc.ascii_lower(texts))
    is_word_byte = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    word_bytes = data[in_word]
    words = cut(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return TokenizedTexts(
        words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of `get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64, len(values)
    )


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value to it."""
    # Multipliers and shifts of the SplitMix64 generator.
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
