from zlib import crc32

import pyarrow.parquet as pq
import pytest

from floorpulse.llm import sharding
from floorpulse.llm.queries import document_shards
from floorpulse.llm.sharding import SIZE_TOLERANCE, assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)


def assert_balanced_and_contiguous(pdf, shards, tolerance=SIZE_TOLERANCE):
    shard_sizes = (
        pdf.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
    )
    assert shard_sizes.sum() == pdf["size"].sum()
    assert (
        shard_sizes - shard_sizes.mean()
    ).abs().max() <= tolerance * shard_sizes.mean() + pdf["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_document_shards_are_balanced(spark, sample_dir):
    result_pdf = document_shards(spark, str(sample_dir)).toPandas()
    assert (
        result_pdf.doc_id.nunique()
        == len(result_pdf)
        == pq.read_metadata(sample_dir / "documents.parquet").num_rows
    )
    assert_balanced_and_contiguous(result_pdf, 8)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "one", "none"]
)
def test_assigns_slot_to_every_edge_case_row(spark, tmp_path, rows):
    assignments = document_shards(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(assignments.drop_columns(["shard", "slot"]), expected)
    if rows:
        assert_balanced_and_contiguous(assignments.to_pandas(), 8)


def test_range_splitting_handles_undersampling_and_key_skew(
    spark, tmp_path, monkeypatch
):
    split_calls = []
    original_subdivided = sharding._subdivided
    monkeypatch.setattr(
        sharding,
        "_subdivided",
        lambda *args: split_calls.append(1) or original_subdivided(*args),
    )
    skewed_df = spark.range(6000, numPartitions=2).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN md5(string(id)) END AS host",
        "1 + id % 7 * (id % 11) AS size",
    )
    skewed_df = with_conflicting_columns(skewed_df, "shard", "key", "_key", "_PART")
    assigned_df = assign_shards(skewed_df, 5, ["host"], "size", samples_per_range=1)
    write_shards(assigned_df, str(tmp_path / "shards"))

    result_pdf = (
        spark.read.parquet(str(tmp_path / "shards"))
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert (
        len(result_pdf) == 6000
        and len(split_calls) > 1
        and {*result_pdf["_key"], *result_pdf["_PART"]} == {"mine"}
    )
    assert result_pdf.host.fillna("").is_monotonic_increasing
    assert_balanced_and_contiguous(result_pdf, 5)
