"""Multi-pattern search for equal-length patterns in a sequence of integer symbols.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from floorpulse.llm.texts import extend_hashes, counts_to_run_ids, concat_ranges
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# The search is vectorized over many cursors, each scanning a lane of this many positions.
LANE_LENGTH = 256


class PatternTable:
    """Shift table and suffix buckets for a matrix of distinct patterns, one per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.slot_bits = (32 * len(patterns)).bit_length()

        # How far a window can shift without skipping a match, indexed by the hash of its last block.
        self.shifts = np.full(
            1 << self.slot_bits,
            self.length - self.block + 1,
            np.min_scalar_type(self.length),
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )

        keys = self._bucket_keys(patterns)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        starts = self.candidates(symbols)
        windows = symbols[starts[:, None] + np.arange(self.length)]
        keys = self._bucket_keys(windows)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        window_ids = counts_to_run_ids(counts)
        pattern_ids = self.by_key[concat_ranges(bucket_starts, counts)]
        is_match = (windows[window_ids] == self.patterns[pattern_ids]).all(axis=1)
        return starts[window_ids[is_match]], pattern_ids[is_match]

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that the shift table cannot rule out."""
        num_windows = len(symbols) - self.length + 1
        cursors = np.arange(0, num_windows, LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, num_windows)
        suffix_offsets = np.arange(self.length - self.block, self.length)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(symbols[cursors[:, None] + suffix_offsets])
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_starts)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self.slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket (high bits) and prefix hash (low bits) into a key to avoid full bucket scans."""
        suffix = windows[:, -self.block :]
        prefix = windows[:, : -self.block]
        return (
            self._slots(suffix) << (64 - self.slot_bits)
            | _hash_rows(prefix) >> self.slot_bits
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes = extend_hashes(hashes, column)
    return hashes
