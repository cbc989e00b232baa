import json
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from floorpulse.llm.bpe import BytePairCodec
from floorpulse.llm.queries import WORD_BPE_FILE, bpe_round_trip, tokenizer_path
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
def test_codec_matches_reference_tokenizer_on_fuzzed_text(name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t''aaaselv1.!éΣİ\xa0\x1c\x85\u0301\u2028",
        "ll",
        "<|endoftext|>",
        "<|",
        "</w>",
    ]
    characters = [
        chr(code)
        for code in (
            *range(0x500),
            *range(0x500, 0xD800, 7),
            *range(0xE000, 0x20000, 7),
        )
    ]
    texts = ["".join(rng.choices(fragments, k=size % 40)) for size in range(3000)]
    texts += [
        f"A{character} {character}{character}'s  {character}1"
        for character in characters
    ]

    codec = BytePairCodec(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    ids = codec.encode_texts(pa.array(texts))
    for text, actual_ids, decoded in zip(
        texts, ids.to_pylist(), codec.decode_ids(ids).to_pylist()
    ):
        assert actual_ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(
            text
        )
        assert decoded.decode() == tokenizer.decode(
            actual_ids, skip_special_tokens=False
        )


def test_query_digests_match_reference_tokenizer(spark, tmp_path, sample_dir):
    sample = pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
    rows = [*make_edge_case_documents(), *zip(*sample.to_pydict().values())]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE_FILE))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    result_df = bpe_round_trip(spark, write_corpus(tmp_path, documents=rows))
    assert (
        get_physical_plan(result_df).count("over_chunks(") == 1
    ), "texts are encoded and decoded in one call"
    assert_same_rows(result_df, expected)


def test_byte_level_round_trip_is_lossless_with_small_chunks(spark):
    codec = BytePairCodec(tokenizer_path(BYTE_BPE_FILE))
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", list(enumerate(EDGE_CASE_TEXTS))), "token_ids"
    )
    decoded_df = documents_df.select(
        codec.decode(codec.encode("text", indexed_bytes=50))
    )
    assert_same_rows(decoded_df, [(text or "",) for text in EDGE_CASE_TEXTS])


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark):
    codec = BytePairCodec(tokenizer_path(BYTE_BPE_FILE))
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    ids_df = spark.createDataFrame(
        pa.table({"ids": [None, [], [64, None, -1, 10**6, 65], partial_char_ids]})
    ).coalesce(1)
    assert_same_rows(
        ids_df.select(codec.decode("ids")),
        [("",), ("",), ("ab",), (tokenizer.decode(partial_char_ids),)],
    )


def test_no_documents(spark, tmp_path):
    assert not bpe_round_trip(spark, write_corpus(tmp_path)).collect()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE_FILE)).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="NFKD"):
        BytePairCodec(str(tmp_path / "other.json"))
