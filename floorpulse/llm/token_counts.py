"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document's segment trees are held in a column that can be persisted with the text. A later job
applies edits such as redactions or corrections to both, re-encoding only the affected spans.
"""

import base64
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.columns import with_struct_fields
from floorpulse.llm.texts import CHUNK_BYTES, slice_by_size, sanitize_text
from floorpulse.llm.token_tree import PRE_TOKEN_REGEX, SumTree, TokenCounter, TokenTree
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# Longer texts are pre-tokenized here, since a very long pre-token overflows tiktoken's regex engine.
SHORT_TEXT_THRESHOLD = 10_000

TOKEN_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
COUNT_RESULT_TYPE = pa.struct({"token_tree": TOKEN_TREE_TYPE, "n_tokens": pa.int64()})
EDIT_RESULT_TYPE = pa.struct(
    [
        pa.field("text", pa.string()),
        *COUNT_RESULT_TYPE,
        pa.field("reencoded_chars", pa.int64()),
    ]
)


class IncrementalTokenCounter:
    """Count byte-level BPE tokens using a tiktoken rank file, which is read on the driver.

    Special tokens are encoded as ordinary text. Each row is processed independently, regardless of
    duplicates or length, and empty input gives empty output. Output columns replace existing
    columns with the same names.
    """

    def __init__(self, ranks_path: str):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def with_counts(self, documents: DataFrame) -> DataFrame:
        """Add `token_tree` and `n_tokens` by encoding each `text` in full; a null text has no tokens."""

        def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_tokens = self.token_counter()
            for texts in batches:
                yield pa.array(
                    [
                        _serialize_tree(TokenTree.of(text.as_py(), count_tokens))
                        for text in texts
                    ],
                    COUNT_RESULT_TYPE,
                )

        return with_struct_fields(
            documents,
            arrow_udf(count_batches, from_arrow_type(COUNT_RESULT_TYPE))(
                sanitize_text("text")
            ),
        )

    def apply_edits(self, documents: DataFrame, edits: ColumnOrName) -> DataFrame:
        """Edit each `text`, update its `token_tree` and `n_tokens`, and add `reencoded_chars`.

        `edits` is an array of (`start`, `end`, `replacement`), with 0-based code point offsets and
        an exclusive end. Each edit applies to the result of the previous one. Offsets are clamped
        to the text, and an end that is null or before the start makes the edit an insertion. A null
        text, array or replacement is treated as empty, and an edit with a null start is skipped. A
        tree that is null or does not match the length of its text is rebuilt.
        """

        def edit_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            count_tokens = self.token_counter()
            for columns in batches:
                for row_slice in slice_by_size(
                    pc.binary_length(columns[0]).to_numpy(), CHUNK_BYTES
                ):
                    rows = zip(*(column[row_slice].to_pylist() for column in columns))
                    yield pa.array(
                        [_apply_edits(*row, count_tokens) for row in rows],
                        EDIT_RESULT_TYPE,
                    )

        edit_udf = arrow_udf(edit_batches, from_arrow_type(EDIT_RESULT_TYPE))
        return with_struct_fields(
            documents,
            edit_udf(sanitize_text("text"), "token_tree", F.filter(edits, _has_start)),
        )

    def token_counter(self) -> TokenCounter:
        """Return a function that counts the tokens in a text."""

        @cache
        def get_encoder(pattern: str) -> Callable[[str], list[int]]:
            encoding = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            return encoding.encode_ordinary

        def count_tokens(text: str) -> int:
            if len(text) <= SHORT_TEXT_THRESHOLD:
                return len(get_encoder(PRE_TOKEN_REGEX.pattern)(text))
            return sum(
                map(len, map(get_encoder("(?s).+"), PRE_TOKEN_REGEX.findall(text)))
            )

        return count_tokens


def _has_start(edit: Column) -> Column:
    return edit["start"].isNotNull()


def _serialize_tree(tree: TokenTree) -> dict:
    return {
        "token_tree": {"chars": tree.chars.nodes, "tokens": tree.tokens.nodes},
        "n_tokens": tree.tokens.total,
    }


def _apply_edits(
    text: str,
    stored_tree: dict | None,
    edits: list[dict] | None,
    count_tokens: TokenCounter,
) -> dict:
    tree = stored_tree and TokenTree(
        text, SumTree(stored_tree["chars"]), SumTree(stored_tree["tokens"])
    )
    reencoded_chars = 0
    if not tree or tree.chars.total != len(text):
        tree = TokenTree.of(text, count_tokens)
        reencoded_chars = len(text)
    for edit in edits or []:
        start = min(max(edit["start"], 0), len(tree.text))
        end = min(max(edit["end"] or 0, start), len(tree.text))
        reencoded_chars += tree.replace(
            start, end, edit["replacement"] or "", count_tokens
        )
    return {
        "text": tree.text,
        **_serialize_tree(tree),
        "reencoded_chars": reencoded_chars,
    }
