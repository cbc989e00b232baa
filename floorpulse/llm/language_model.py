"""Text scoring with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is never broadcast or collected:

1. Texts are tokenized into size-bounded blocks, which are materialized once.
2. Each block's distinct n-grams and their counts are hash-partitioned into shards.
   Pre-aggregation avoids skew: even the most frequent word produces only one entry per block.
3. Each shard sums the counts and returns to each block the global totals for its n-grams.
4. Each block builds and traverses the part of the backoff automaton reachable from its texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from floorpulse.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NgramTrie,
    Smoothing,
    unigram_probabilities,
)
from floorpulse.llm.texts import (
    WHITE_SPACE,
    hash_strings,
    counts_to_offsets,
    slice_by_size,
    split_words,
    sanitize_text,
)
from floorpulse.operators.groups import register_module_by_value
from floorpulse.storage.scratch import materialize_bucketed, materialize

register_module_by_value(__name__)

NGRAM_ORDER = 3
BLOCK_BYTES = 8 << 20

BLOCK_SCHEMA = "block long, doc_id array<long>, trains array<boolean>, tokens binary, vocabulary binary"
REQUEST_SCHEMA = "shard int, block long, keys binary, counts binary"
REPLY_SCHEMA = "shard int, block long, totals binary, tokens long, types long"
SCORE_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    documents: DataFrame,
    trains: Column,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the log10 probability of each row's `text`, training on rows where `trains` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The result
    has `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigrams only) and `score`. Words are identified by 63-bit hashes. Longer n-grams
    use 56-bit hashes, since a rare collision only perturbs a score.

    Null or empty text consists of just the end token, and a null `trains` is treated as false.
    Duplicate rows are counted and scored individually, and other columns are ignored. With no
    training rows, every token maps to the single unknown type and all scores are 0.

    A task needs about 40 times `block_bytes` of memory. Every block writes to every shard, so scale
    `block_bytes` with the square root of the corpus size to minimize shuffle overhead.
    """
    texts = documents.select(
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        trains.eqNullSafe(True).alias("trains"),
    )
    corpus_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    shards = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        corpus_bytes // block_bytes,
    )

    blocks = materialize_bucketed(
        texts.mapInArrow(partial(_build_token_blocks, limit=block_bytes), BLOCK_SCHEMA),
        "block",
        shards,
    )
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards), REQUEST_SCHEMA
    )
    # Use one task per shard so that per-task input size does not grow with the corpus.
    by_shard = requests.repartitionById(shards, "shard").groupBy("shard")
    replies = materialize(by_shard.applyInArrow(_build_count_replies, REPLY_SCHEMA))
    train_tokens, train_types = (
        replies.agg(F.sum("tokens"), F.sum("types")).fillna(0).first()
    )

    def score_group(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, smoothing, train_tokens, train_types)

    cogrouped = blocks.groupBy("block").cogroup(
        replies.select("block", "shard", "totals").groupBy("block")
    )
    return cogrouped.applyInArrow(score_group, SCORE_SCHEMA).withColumn(
        "train_tokens", lit(train_tokens).cast("long")
    )


def _build_token_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for block_index, texts in enumerate(_rebatch_by_size(batches, limit)):
        words = split_words(texts["text"], WHITE_SPACE)
        encoded = pc.dictionary_encode(words.values)
        # Words are never empty, so the empty string can represent the end token.
        vocabulary = pa.concat_arrays(
            [pa.array([b""], pa.large_binary()), encoded.dictionary]
        )
        tokens = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], END_TOKEN)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                **{
                    name: pa.ListArray.from_arrays([0, len(texts)], texts[name])
                    for name in ("doc_id", "trains")
                },
                "tokens": [_pack_uints(tokens)],
                "vocabulary": [_pack_uints(hash_strings(vocabulary))],
            }
        )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of approximately `limit` bytes of text."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, limit
        )
        yield from (batch[rows] for rows in full_slices)
        pending = [batch[last_slice]]
    yield from pending


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build one request per (block, shard) with the block's n-gram keys and counts in that shard's key range."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        _, trie, keys = _extract_ngrams(block, order)
        sort_indices = _order_by_shard(keys)
        keys, counts = keys[sort_indices], trie.counts[sort_indices]
        shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int32)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        target_shards = shard_ids[starts]
        yield pa.record_batch(
            {
                "shard": target_shards,
                "block": pa.repeat(block["block"][0], len(target_shards)),
                "keys": [
                    _pack_uints(np.diff(part, prepend=np.uint64(0)))
                    for part in np.split(keys, starts[1:])
                ],
                "counts": [_pack_uints(part) for part in np.split(counts, starts[1:])],
            }
        )


def _build_count_replies(requests: pa.Table) -> pa.Table:
    """Return corpus-wide counts in request order. Only the first reply carries the shard's unigram totals."""
    keys = [np.cumsum(_unpack_uints(deltas)) for deltas in requests["keys"]]
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack_uints(counts) for counts in requests["counts"]])
    totals = np.bincount(key_indices, counts).astype(np.int64)
    unigram_counts = totals[unique_keys & 1 == 1]
    is_first = np.arange(len(requests)) == 0
    totals_by_request = np.split(
        totals[key_indices], counts_to_offsets([len(part) for part in keys])[1:-1]
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "totals": [
                _pack_uints(request_totals) for request_totals in totals_by_request
            ],
            "tokens": is_first * unigram_counts.sum(),
            "types": is_first * np.count_nonzero(unigram_counts),
        }
    )


def _score_block(
    block: pa.Table,
    replies: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    train_types: int,
) -> pa.Table:
    tokens, trie, keys = _extract_ngrams(block, order)
    counts = np.empty(len(keys), np.int64)
    counts[_order_by_shard(keys)] = np.concatenate(
        [_unpack_uints(totals) for totals in replies.sort_by("shard")["totals"]]
    )
    unigram_probs = unigram_probabilities(
        counts[trie.levels[0]], train_tokens, train_types
    )
    offsets = _text_bounds(tokens)
    token_metrics = {
        "n_known": counts[tokens] > 0,
        "base_score": np.log10(unigram_probs)[tokens],
        "score": BackoffAutomaton(trie, counts, unigram_probs, smoothing).traverse(
            tokens
        ),
    }
    return pa.table(
        {
            **{name: block[name][0].values for name in ("doc_id", "trains")},
            "n_tokens": np.diff(offsets),
            **{
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_metrics.items()
            },
        }
    )


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, NgramTrie, np.ndarray]:
    """Return a block's tokens, n-gram trie and n-gram keys. A key's lowest bit is set for unigrams."""
    tokens = _unpack_uints(block["tokens"][0]).astype(np.int32)
    token_hashes = _unpack_uints(block["vocabulary"][0])
    is_training = np.repeat(block["trains"][0].as_py(), np.diff(_text_bounds(tokens)))
    trie = NgramTrie(tokens, len(token_hashes), order, is_training)
    keys = trie.hashes(token_hashes) >> 8 << 8
    keys[trie.levels[0]] = token_hashes | 1
    return tokens, trie, keys


def _order_by_shard(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys by their high bits, and therefore by shard.

    Each key's low bits are replaced with its index to avoid an argsort. If this leaves two keys out
    of order, their unsigned delta wraps around, so delta decoding still recovers the correct key.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


def _text_bounds(tokens: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(tokens == END_TOKEN) + 1)


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize unsigned integers as a byte-width header and zstd-compressed byte planes, least significant first."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.ravel(), 1)


def _unpack_uints(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return (
        np.stack(planes, axis=1)
        .view(f"<u{len(planes)}")
        .ravel()
        .astype(np.uint64, copy=False)
    )
