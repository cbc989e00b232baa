"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints
within the Hamming radius match under at least one mask, so no edge is missed. Fingerprints are
deduplicated first, oversized buckets are split with covering masks over their remaining free bits,
and buckets emit spanning forests instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.columns import unused_column_name
from floorpulse.llm.texts import (
    WHITE_SPACE,
    hash_strings,
    build_list_array,
    map_texts,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    split_words,
)
from floorpulse.operators.graph import connected_components
from floorpulse.operators.groups import register_module_by_value
from floorpulse.operators.joins import lookup_join
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 512
EDGES_PER_TASK = 500_000

EDGE_SCHEMA = "high long, low long"


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a long: the bits set in over half of its word shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is one shingle. A text that is null or has no words
    has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum doc_id.

    Components transitively connect fingerprints that differ in at most `radius` bits. Duplicate
    rows are preserved. Rows with a null doc_id are connected as usual but never supply the id, so
    `component_id` is null if a component has only such rows. Columns other than `doc_id` and `text`
    are ignored.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    members = _with_components(fingerprints, radius, bucket_size)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum doc_id is kept, with nulls sorted last. Ties are broken by text hash.
    """
    row_key = concat_ws(":", "doc_id", xxhash64("text"))
    key_col = unused_column_name(documents, "identity")
    row_number_col = unused_column_name(documents, "copy")
    fingerprints = documents.select(
        "doc_id",
        row_key.alias(key_col),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    members = _with_components(materialize(fingerprints), radius, bucket_size)
    canonical_keys = members.groupBy("component").agg(
        min_by(key_col, struct(isnull("doc_id"), "doc_id", key_col)).alias(key_col)
    )
    # Spark drops duplicate rows before the window's shuffle, which the join then reuses.
    deduplicated = (
        documents.withColumn(key_col, row_key)
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Map each `fingerprint` to its `component`, identified by the component's minimum fingerprint.

    The minimum fingerprint itself gets no row. Buckets with more than `bucket_size` fingerprints
    are subdivided, never truncated. Each subdivision roughly halves the free bits, and a bucket
    with n free bits holds at most 2^n fingerprints.
    """
    if radius < 0 or bucket_size < 2 ** (radius + 1):
        raise ValueError(
            "radius must not be negative, and bucket_size at least 2 ** (radius + 1)"
        )
    bucket_cols = ["mask", "key"]
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", lit(0).cast("long"))
    )
    masks, final_buckets = [0], []
    while masks:
        entries = _subdivide_buckets(materialize(pending), masks, radius)
        oversized = materialize(
            entries.groupBy(*bucket_cols).count().filter(col("count") > bucket_size)
        )
        final_buckets.append(lookup_join(entries, oversized, bucket_cols, "left_anti"))
        pending = lookup_join(entries, oversized, bucket_cols, "left_semi").drop("key")
        masks = oversized.agg(collect_set("mask")).first()[0]
    buckets = (
        reduce(DataFrame.unionByName, final_buckets)
        .repartition(*bucket_cols)
        .sortWithinPartitions(*bucket_cols)
    )
    edges = materialize(
        buckets.mapInArrow(partial(_build_bucket_edges, radius=radius), EDGE_SCHEMA)
    )
    # Flattening the forests within each task saves most iterations of distributed connected components.
    star_edges = edges.coalesce(edges.count() // EDGES_PER_TASK + 1).mapInArrow(
        _contract_to_stars, EDGE_SCHEMA
    )
    return connected_components(star_edges).withColumnRenamed("node", "fingerprint")


def build_covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Build masks that include `fixed`, such that any `radius` other bits are all unset in some mask.

    Each free bit is labelled with a nonzero vector of radius + 1 bits, and mask v selects the bits
    whose label has an odd dot product with v. Any `radius` labels are all orthogonal to some v. Unit
    vectors are assigned first, so every mask selects at least one bit if over `radius` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    selected_bits = [
        sum(1 << bit for bit, label in labels.items() if (label & v).bit_count() % 2)
        for v in vectors
    ]
    return sorted(
        {fixed | int(np.uint64(bits).view(np.int64)) for bits in selected_bits}
    )


def _with_components(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    joined = lookup_join(
        fingerprints,
        find_fingerprint_components(fingerprints, radius, bucket_size),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _subdivide_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    mask_pairs = [
        (mask, refined)
        for mask in masks
        for refined in build_covering_masks(radius, mask)
    ]
    mask_lookup = entries.sparkSession.createDataFrame(
        pa.table(list(zip(*mask_pairs)), names=["mask", "finer"])
    )
    # Safe to broadcast: the number of masks depends only on the radius.
    return entries.join(broadcast(mask_lookup), "mask").select(
        "fingerprint",
        col("finer").alias("mask"),
        col("fingerprint").bitwiseAND(col("finer")).alias("key"),
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests of the edges within sorted buckets; each batch's last bucket carries over."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        fingerprints, masks, keys = (
            batch[name].to_numpy() for name in ("fingerprint", "mask", "key")
        )
        bucket_ids = counts_to_offsets(
            (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])
        )
        bucket_end = np.searchsorted(bucket_ids, bucket_ids, "right")
        carryover = [batch[int(np.searchsorted(bucket_ids, bucket_ids[-1])) :]]

        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(fingerprints))
        for offset in count(1):
            rows = rows[rows + offset < bucket_end[rows]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= radius
            ]
            roots = _union_sets(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        yield _edges_to_roots(nodes, roots)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to its component's minimum, per chunk of about `EDGES_PER_TASK` edges."""
    for batch in batches:
        chunk = [batch]
        while sum(map(len, chunk)) < EDGES_PER_TASK and (
            next_batch := next(batches, None)
        ):
            chunk.append(next_batch)
        nodes, endpoints = np.unique(
            np.array(pa.concat_batches(chunk).columns), return_inverse=True
        )
        yield _edges_to_roots(nodes, _union_sets(np.arange(len(nodes)), *endpoints))


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots[is_non_root]]], names=["high", "low"]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of `left[i]` and `right[i]` and return each node's root, the minimum of its set."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, WHITE_SPACE)
    width = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(width > 0, words.counts - width + 1, 0)
    text_indices = counts_to_run_ids(shingle_counts)
    shingle_tokens = words.values.take(
        concat_ranges(
            concat_ranges(words.offsets[:-1], shingle_counts), width[text_indices]
        )
    )
    shingles = pc.binary_join(
        build_list_array(counts_to_offsets(width[text_indices]), shingle_tokens),
        pa.scalar(b" ", shingle_tokens.type),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hash_strings(shingles).view(np.uint8).reshape(-1, 8).T
    ]
    majority = np.hstack(bit_counts) * 2 > shingle_counts[:, None]
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())
