"""An n-gram backoff automaton restricted to the states reachable from one block of texts.

States are the n-grams seen in training, arcs consume one token, and a state's failure arc leads to the
state for its history without the oldest token; see Allauzen, Mohri and Roark, "Generalized
Algorithms for Constructing Statistical Language Models" (2003).
"""

from dataclasses import dataclass

import numpy as np

from floorpulse.llm.texts import extend_hashes
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# End-of-text token. Its state is also the start state for the next text.
END_TOKEN = 0

# Traversal is vectorized: a block is split into lanes of this many tokens, with one cursor per lane.
LANE_LENGTH = 32


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with shorter histories: P(w | h) = (c(h w) + a * P(w | shorter h)) / (c(h) + a).

    As in Witten-Bell smoothing, a represents the number of distinct tokens that follow h. It is estimated
    by Heaps' law, as `strength` * c(h) ** `growth`, to avoid collecting a history's successors in one task.
    """

    strength: float = 4.0
    growth: float = 0.9

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def unigram_probabilities(counts: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """Estimate probabilities with add-0.5 smoothing, treating all unseen tokens as one extra type."""
    return (counts + 0.5) / (tokens + 0.5 * (types + 1))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative `keys` and the inverse indices, like `np.unique`."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than an argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    sorted_keys = packed >> index_bits
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    inverse = np.empty(len(keys), np.int32)
    inverse[packed & (1 << index_bits) - 1] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


class NgramTrie:
    """Trie of the distinct n-grams in a concatenation of complete texts, with IDs ordered by n-gram length.

    A unigram's ID is its token ID. Each longer n-gram extends its `history` by one `token`, and its
    `suffix` is the n-gram without its oldest token. `counts` include only tokens marked as training data.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        vocabulary_size: int,
        order: int,
        is_training: np.ndarray,
    ):
        self.levels = [slice(0, vocabulary_size)]
        root = np.full(vocabulary_size, -1)
        parts = [
            (
                root,
                np.arange(vocabulary_size),
                root,
                np.bincount(tokens[is_training], minlength=len(root)),
            )
        ]
        prev_tokens = np.roll(tokens, 1)
        ngram_ids = tokens
        for length in range(2, order + 1):
            history_ids = np.roll(ngram_ids, 1)
            pos = np.flatnonzero(
                (history_ids >= 0) & ((prev_tokens != END_TOKEN) | (length == 2))
            )
            pairs, inverse = factorize_keys(
                history_ids[pos].astype(np.int64) * vocabulary_size + tokens[pos]
            )
            suffix = np.empty(len(pairs), np.int32)
            suffix[inverse] = ngram_ids[pos]
            counts = np.bincount(inverse[is_training[pos]], minlength=len(pairs))
            parts.append(
                [
                    part.astype(np.int32)
                    for part in (*np.divmod(pairs, vocabulary_size), suffix, counts)
                ]
            )

            first_id = self.levels[-1].stop
            self.levels.append(slice(first_id, first_id + len(pairs)))
            ngram_ids = np.full(len(tokens), -1, np.int32)
            ngram_ids[pos] = first_id + inverse
        self.history, self.token, self.suffix, self.counts = (
            np.concatenate(p, dtype=np.int32) for p in zip(*parts)
        )

    def hashes(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a hash for each n-gram that is stable across blocks."""
        hashes = token_hashes[self.token]
        for level in self.levels[1:]:
            hashes[level] = extend_hashes(hashes[self.history[level]], hashes[level])
        return hashes


class BackoffAutomaton:
    """Automaton with log10-weighted arcs and failure arcs, built from a trie and its corpus n-gram counts."""

    def __init__(
        self,
        trie: NgramTrie,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self.order = len(trie.levels)
        self.vocabulary_size = len(unigram_probs)
        prior = smoothing.prior(counts)
        self.failure = trie.suffix
        self.failure_weight = np.log10(prior / (counts + prior))

        # The empty history is state -1. It has an arc for every token, so backoff terminates there.
        is_state = (counts > 0) & ((trie.token != END_TOKEN) | (trie.history < 0))
        is_state[trie.levels[-1]] = False
        target = np.where(is_state, np.arange(len(counts), dtype=np.int32), -1)
        probability = unigram_probs[trie.token]
        for level in trie.levels[1:]:
            history = trie.history[level]
            suffix = trie.suffix[level]
            pseudo_counts = prior[history] * probability[suffix]
            probability[level] = (counts[level] + pseudo_counts) / (
                counts[history] + prior[history]
            )
            target[level] = np.where(is_state[level], target[level], target[suffix])

        arcs = np.flatnonzero((counts > 0) | (trie.history < 0))
        self.arc_keys = self._keys(trie.history[arcs], trie.token[arcs])
        self.arc_target = target[arcs]
        self.arc_weight = np.log10(probability[arcs])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Score complete texts from left to right and return the log10 probability of each token.

        A state depends only on the last order - 1 tokens, so starting each cursor that many tokens
        before its lane gives the same states as a sequential traversal.
        """
        weights = np.empty(len(tokens))
        lane_starts = np.arange(0, len(tokens), LANE_LENGTH)
        states = np.full(len(lane_starts), -1)
        for step in range(1 - self.order, min(LANE_LENGTH, len(tokens))):
            pos = (lane_starts + step) % len(tokens)
            states, step_weights = self.read(states, tokens[pos])
            if step >= 0:
                weights[pos] = step_weights
        return weights

    def read(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and path weight for each token, backing off until an arc matches."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self._arcs(states[pending], tokens[pending])
            has_arc = arcs >= 0
            weights[pending] += np.where(
                has_arc, self.arc_weight[arcs], self.failure_weight[states[pending]]
            )
            states[pending] = np.where(
                has_arc, self.arc_target[arcs], self.failure[states[pending]]
            )
            pending = pending[~has_arc]
        return states, weights

    def _arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, token) pair, or -1. For the empty history, token t uses arc t."""
        arcs = tokens.astype(np.int64)
        lookup_indices = np.flatnonzero(states >= 0)
        # Looking up keys in sorted order improves CPU cache locality for the binary search.
        keys, inverse = factorize_keys(
            self._keys(states[lookup_indices], tokens[lookup_indices])
        )
        candidates = np.minimum(
            np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
        )
        arcs[lookup_indices] = np.where(
            self.arc_keys[candidates] == keys, candidates, -1
        )[inverse]
        return arcs

    def _keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.vocabulary_size + tokens
