"""Segment trees that track a document's token count, so an edit re-encodes only the nearby text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from operator import add

import regex

from floorpulse.llm.tokenizer_file import BYTE_LEVEL_PATTERN
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

PRE_TOKEN_REGEX = regex.compile(BYTE_LEVEL_PATTERN)

# The pattern has no lookbehind and reads at most this many characters past the end of a match.
LOOKAHEAD = 2

LEAF_PRE_TOKENS = 32

# A leaf is a sequence of whole pre-tokens with no trailing whitespace, so it encodes the same in
# isolation as in context. A space after a visible character always starts a pre-token; if there is
# none nearby, fall back to matching pre-tokens one at a time.
LEAF_REGEX = regex.compile(
    rf"(?s).{{{4 * LEAF_PRE_TOKENS},{8 * LEAF_PRE_TOKENS}}}?[!-~](?= )"
    rf"|(?>{BYTE_LEVEL_PATTERN}){{1,{LEAF_PRE_TOKENS}}}+(?:(?<=\s)(?>{BYTE_LEVEL_PATTERN}))*+"
)

TokenCounter = Callable[[str], int]


class SumTree:
    """A list-backed segment tree: node i is the sum of nodes 2i and 2i + 1, and leaves come last."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self.width = len(nodes) // 2

    @classmethod
    def of(cls, leaves: Sequence[int]) -> "SumTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = level = [*leaves, *[0] * (width - len(leaves))]
        while len(level) > 1:
            level = list(map(add, level[::2], level[1::2]))
            nodes = level + nodes
        return cls([0, *nodes])

    @property
    def total(self) -> int:
        return self.nodes[1]

    def leaf(self, index: int) -> int:
        return self.nodes[self.width + index]

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf index where the running sum exceeds `offset`, and the sum before that leaf."""
        node, prefix_sum = 1, 0
        while node < self.width:
            node *= 2
            if prefix_sum + self.nodes[node] <= offset:
                prefix_sum += self.nodes[node]
                node += 1
        return node - self.width, prefix_sum

    def spliced(self, start: int, stop: int, leaves: Sequence[int]) -> "SumTree":
        """Return a tree with leaves [start, stop) replaced; update in place if the leaf count is unchanged."""
        if len(leaves) != stop - start:
            return self.of(
                [
                    *self.nodes[self.width : self.width + start],
                    *leaves,
                    *self.nodes[self.width + stop :],
                ]
            )
        for node, value in enumerate(leaves, self.width + start):
            delta = value - self.nodes[node]
            while node:
                self.nodes[node] += delta
                node //= 2
        return self


class TokenTree:
    """A text split into leaves of whole pre-tokens, with segment trees of character and token counts."""

    def __init__(self, text: str, chars: SumTree, tokens: SumTree):
        self.text = text
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def of(cls, text: str, count_tokens: TokenCounter) -> "TokenTree":
        leaves = LEAF_REGEX.findall(text)
        return cls(
            text,
            SumTree.of([*map(len, leaves)]),
            SumTree.of([*map(count_tokens, leaves)]),
        )

    def replace(
        self, start: int, end: int, replacement: str, count_tokens: TokenCounter
    ) -> int:
        """Replace text[start:end] with `replacement` and return the number of re-encoded characters.

        Encoding starts at a leaf whose predecessors cannot be affected by the edit. It stops once a
        pre-token past the edit ends on a leaf boundary, since the remaining tokens are unchanged.
        """
        first, start_offset = self.chars.locate(max(start - LOOKAHEAD, 0))
        self.text = self.text[:start] + replacement + self.text[end:]
        boundaries = self._borders_after(
            first, start_offset, end, len(replacement) - (end - start)
        )
        (stop, boundary), position, pre_tokens = next(boundaries), start_offset, []
        while position != boundary:
            if position < boundary:
                pre_tokens.append(PRE_TOKEN_REGEX.match(self.text, position)[0])
                position += len(pre_tokens[-1])
            else:
                stop, boundary = next(boundaries)

        fits_in_place = len(pre_tokens) <= (stop - first) * LEAF_PRE_TOKENS * 2
        chars, tokens = _compute_leaf_sizes(
            pre_tokens,
            stop - first if fits_in_place else len(pre_tokens) // LEAF_PRE_TOKENS,
            count_tokens,
        )
        self.chars, self.tokens = self.chars.spliced(
            first, stop, chars
        ), self.tokens.spliced(first, stop, tokens)
        return position - start_offset

    def _borders_after(
        self, first: int, position: int, end: int, shift: int
    ) -> Iterator[tuple[int, int]]:
        """For each leaf ending at or after `end`, yield the next leaf's index and post-edit start offset."""
        for leaf in range(first, self.chars.width):
            position += self.chars.leaf(leaf)
            if position >= end:
                yield leaf + 1, position + shift


def _compute_leaf_sizes(
    pre_tokens: list[str], num_leaves: int, count_tokens: TokenCounter
) -> tuple[list[int], list[int]]:
    """Split the pre-tokens evenly into `num_leaves` leaves and return their character and token counts."""
    offsets = (len(pre_tokens) * leaf // num_leaves for leaf in range(num_leaves + 1))
    chunks = [pre_tokens[start:stop] for start, stop in pairwise(offsets)]
    chunks = [
        chunk if chunk and chunk[-1].isspace() else ["".join(chunk)] for chunk in chunks
    ]
    return [sum(map(len, chunk)) for chunk in chunks], [
        sum(map(count_tokens, chunk)) for chunk in chunks
    ]
