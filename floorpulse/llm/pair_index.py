"""Vectorized byte-pair encoding (BPE) merges over batches of words, using an index of pair positions."""

import heapq
from collections.abc import Iterator

import numpy as np

from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# Sentinel for a symbol that was merged into its left neighbor, or a position outside a word.
NONE = -1


class MergeTable:
    """BPE merge rules as (left, right, merged) token IDs in rank order. A merge may only use tokens created earlier."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        creation_ranks = np.full(rows.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, rows[:, 2], np.arange(len(rows)))
        if (creation_ranks[rows[:, :2]].max(axis=1) >= np.arange(len(rows))).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = _pair_keys(rows[:, 0], rows[:, 1])
        sort_indices = np.argsort(keys)
        self._sorted_keys = np.append(keys[sort_indices], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_indices, NONE).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NONE` if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = self._sorted_keys.searchsorted(keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], NONE)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the resulting tokens and their word offsets.

        `offsets` delimits the words in `symbols`. Words must be non-empty.
        """
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(NONE))
        all_positions = np.arange(sentinel + 1, dtype=np.int32)
        prev_pos = all_positions - 1
        next_pos = all_positions + 1
        prev_pos[offsets[:-1]], next_pos[offsets[1:] - 1], next_pos[sentinel] = (
            sentinel,
            sentinel,
            sentinel,
        )

        index = PairIndex()
        index.add(self.ranks(symbols, symbols[next_pos]), all_positions)
        for rank, positions in index.drain():
            left, right, merged = self.rows[rank].tolist()
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, NONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            # Left neighbors that were just merged are already in `positions`.
            neighbors = prev_pos[positions]
            changed = np.concatenate(
                [positions, neighbors[symbols[neighbors] != merged]]
            )
            index.add(self.ranks(symbols[changed], symbols[next_pos[changed]]), changed)
        token_positions = np.flatnonzero(symbols != NONE)
        return symbols[token_positions], np.searchsorted(token_positions, offsets)


class PairIndex:
    """An index from pending merge ranks to pair positions. Positions may become stale after other merges."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        sort_indices = ranks.argsort()
        ranks = ranks[sort_indices]
        positions = positions[sort_indices]
        starts = (
            [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
            if len(ranks)
            else []
        )
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self._places:
                self._places[rank].append(positions[start:end])
            elif rank != NONE:
                self._places[rank] = [positions[start:end]]
                heapq.heappush(self._active, rank)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield (rank, positions) in ascending rank order, including ranks added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._places.pop(rank))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. "aaaa"), starting with the leftmost."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
