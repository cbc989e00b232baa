"""Byte-pair encoding and decoding, with the same results as the tokenizers library.

Each task processes its partition in chunks. It deduplicates a chunk's words, applies the BPE merges
using a shared index of pair occurrences, and maps the tokens back to the texts. There is no
shuffle, and only the tokenizer file's contents are sent to the executors.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.columns import with_struct_fields
from floorpulse.llm.texts import (
    CHUNK_BYTES,
    get_string_buffers,
    cut,
    build_list_array,
    map_texts,
    counts_to_offsets,
    slice_by_size,
)
from floorpulse.llm.tokenizer_file import TokenizerFile
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

MAX_INDEXED_BYTES = 8 << 20

# This byte never occurs in valid UTF-8, so it is a safe prefix for marking added tokens.
ADDED_TOKEN_MARKER = b"\xff"


class BytePairCodec:
    """Byte-level BPE codec defined by a tokenizers JSON file, which is read on the driver.

    The file's pre-tokenizer must not produce pre-tokens that span a space following a visible character.
    """

    def __init__(self, tokenizer_path: str):
        self.file = TokenizerFile(tokenizer_path)

    def encode(
        self, text: ColumnOrName, indexed_bytes: int = MAX_INDEXED_BYTES
    ) -> Column:
        """Encode the full text to token IDs without adding special tokens. Null gives an empty array.

        Added tokens that appear literally in the text map to their IDs. Texts are batched into
        chunks of `indexed_bytes`, with one pair index per chunk.
        """
        return map_texts(text, self.encode_texts, "array<int>", indexed_bytes)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        Null or unknown IDs are skipped, a null array is treated as empty, and invalid UTF-8 is
        replaced with U+FFFD. If the file defines no decoder, the token strings are joined with spaces.
        """
        return _decode_utf8(
            arrow_udf(lambda batch: self.decode_ids(batch), "binary")(ids)
        )

    def with_round_trip(
        self, documents: DataFrame, indexed_bytes: int = MAX_INDEXED_BYTES
    ) -> DataFrame:
        """Add `token_ids` and `decoded` columns computed from `text`, replacing them if they exist.

        Uses one Python worker per task, whereas `encode` followed by `decode` uses two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["token_ids", "decoded"]
            )

        result = map_texts(
            "text",
            encode_and_decode,
            "struct<token_ids: array<int>, decoded: binary>",
            indexed_bytes,
        )
        return with_struct_fields(documents, result).withColumn(
            "decoded", _decode_utf8(col("decoded"))
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        fragments = _split_fragments(texts)
        distinct_fragments = pc.dictionary_encode(fragments.values)
        words = self._words(distinct_fragments.dictionary.cast(pa.large_string()))
        distinct_words = pc.dictionary_encode(words.values)
        word_ids = self._merged(distinct_words.dictionary)
        fragment_ids = _concat_lists(
            word_ids.take(distinct_words.indices), words.offsets
        )
        return _concat_lists(
            fragment_ids.take(distinct_fragments.indices), fragments.offsets
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.BinaryArray:
        vocabulary = pa.array([*self.file.decoded_tokens, None], pa.binary())
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        unknown_id = len(vocabulary) - 1
        texts = []
        for chunk in slice_by_size(lengths, CHUNK_BYTES // 4):
            flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy()
            tokens = vocabulary.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
            )
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[counts_to_offsets(lengths[chunk])]
            texts.append(
                pc.binary_join(
                    build_list_array(offsets, tokens.drop_null()), self.file.separator
                )
            )
        return pa.chunked_array(texts, pa.binary()).combine_chunks()

    def _words(self, fragments: pa.Array) -> pa.ListArray:
        pre_tokenize = self.file.pre_tokenizer()
        added_tokens = sorted(self.file.added_ids, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        ).split
        words, offsets = [], [0]
        for fragment in fragments.to_numpy(zero_copy_only=False):
            prefix, *rest = split_on_added_tokens(fragment)
            words += pre_tokenize(prefix)
            if rest:
                pairs = zip(rest[::2], rest[1::2])
                words += chain.from_iterable(
                    [ADDED_TOKEN_MARKER + token.encode(), *pre_tokenize(text)]
                    for token, text in pairs
                )
            offsets.append(len(words))
        return build_list_array(offsets, pa.array(words, pa.large_binary()))

    def _merged(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        symbols = self.file.byte_ids[data]
        symbols[offsets[1:] - 1] = self.file.last_byte_ids[data[offsets[1:] - 1]]
        ids, offsets = self.file.merges.apply(symbols, offsets)

        added = pa.array(
            [ADDED_TOKEN_MARKER + token.encode() for token in self.file.added_ids],
            words.type,
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.file.added_ids.values()],
            pa.list_(pa.int32()),
        )
        indices = pc.coalesce(
            pc.index_in(words, added),
            pa.array(np.arange(len(words)) + len(added), pa.int32()),
        )
        return pa.concat_arrays([added_ids, build_list_array(offsets, ids)]).take(
            indices
        )


def _decode_utf8(utf8_bytes: Column) -> Column:
    return make_valid_utf8(utf8_bytes.cast("string"))


def _split_fragments(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space adjacent to a visible ASCII character. No pre-token spans such a boundary."""
    data, text_offsets = get_string_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return build_list_array(
        np.searchsorted(fragment_offsets, text_offsets), cut(data, fragment_offsets)
    )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `offsets` into a single list."""
    return build_list_array(lists.offsets.take(offsets), lists.values)
