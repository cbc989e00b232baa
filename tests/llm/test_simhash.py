import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from floorpulse.llm.queries import simhash_components
from floorpulse.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_components,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_component_labels(fingerprints, labels):
    """Return the minimum label in each fingerprint's connected component, by comparing all pairs."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    while (
        (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels.tolist()


def test_components_match_reference_on_sample_and_edge_case_documents(
    spark, tmp_path, sample_dir
):
    sample = pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
    rows = [*make_edge_case_documents(), *zip(*sample.to_pydict().values())]
    null_sentinel = 10**9
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    labels = reference_component_labels(
        fingerprints,
        np.array([null_sentinel if doc_id is None else doc_id for doc_id, _ in rows]),
    )
    expected = [
        (doc_id, f"{fp:016x}", None if label == null_sentinel else label)
        for (doc_id, _), fp, label in zip(rows, fingerprints, labels)
    ]
    assert_same_rows(
        simhash_components(spark, write_corpus(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize("bucket_size", [16, 4096])
def test_components_match_reference_with_skewed_buckets_and_long_chains(
    spark, settings, bucket_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(700)
    }
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    fingerprints = np.array([*cluster, *chain], np.uint64)
    signed = fingerprints.view(np.int64)
    expected = [
        (fp, label)
        for fp, label in zip(
            signed.tolist(), reference_component_labels(fingerprints, signed)
        )
        if fp != label
    ]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    assert_same_rows(
        find_fingerprint_components(fingerprints_df, bucket_size=bucket_size), expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_guarantee_collision_within_hamming_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)


def test_deduplication_keeps_one_row_per_component_and_shuffles_text_once(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = generate_text(3000, 1)
    short_text = generate_text(50, 2)
    expected = [
        (1, long_text),
        (2, short_text),
        (2, generate_text(50, 3)),
        (4, None),
        (None, generate_text(50, 4)),
    ]
    duplicates = [
        (7, long_text + " more"),
        (None, long_text),
        (2, short_text),
        (3, short_text.upper()),
        (5, " "),
        (None, generate_text(50, 4)),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", duplicates + expected),
        "fingerprint",
        "_identity",
        "_copy",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert (
        get_physical_plan(deduplicated_df).partition("Scan")[0].count("Exchange") == 1
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_no_documents(spark, tmp_path):
    assert simhash_components(spark, write_corpus(tmp_path)).isEmpty()
