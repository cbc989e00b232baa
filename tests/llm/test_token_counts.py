import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, desc, lit, struct, when
from tokenizers import Tokenizer

from floorpulse.llm import token_tree
from floorpulse.llm.queries import tokenizer_path
from floorpulse.llm.token_counts import IncrementalTokenCounter
from floorpulse.llm.token_tree import SumTree, TokenTree
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

COUNTER = IncrementalTokenCounter(tokenizer_path("byte_bpe_50k.tiktoken"))
COUNT_TOKENS = COUNTER.token_counter()
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
REFERENCE_TOKENIZER.encode_special_tokens = True

# Characters most likely to shift pre-token boundaries when edited.
EDGE_CASE_TEXT_STRATEGY = st.text("  \n''srelv1.é😀\xa0", max_size=60)


def reference_token_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def make_edits_column(*edits):
    field_types = {"start": "int", "end": "int", "replacement": "string"}
    return array(
        *[
            struct(
                *[
                    lit(v).cast(field_types[name]).alias(name)
                    for name, v in zip(field_types, edit)
                ]
            )
            for edit in edits
        ]
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 9), EDGE_CASE_TEXT_STRATEGY)),
    st.integers(1, 4),
)
def test_incremental_count_matches_full_encoding(text, edits, leaf_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_tree, "LEAF_PRE_TOKENS", leaf_size)
        tree = TokenTree.of(text, COUNT_TOKENS)
        for position, delete_count, replacement in edits:
            start = position % (len(text) + 1)
            end, replacement = (
                min(start + delete_count, len(text)),
                replacement[: 1 if position % 2 else None],
            )
            tree.replace(start, end, replacement, COUNT_TOKENS)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.chars.total, tree.tokens.total) == (
                text,
                len(text),
                reference_token_count(text),
            )
            assert (
                tree.tokens.nodes
                == SumTree.of(tree.tokens.nodes[tree.tokens.width :]).nodes
            )


@pytest.mark.parametrize(
    "alphabet", ["  \n''srelv1.é", "\n\t\xa0'sé日1"], ids=["with blanks", "without"]
)
def test_multi_leaf_tree_count_matches_reference_after_edits(alphabet):
    rng = random.Random(0)
    for _ in range(100):
        tree = TokenTree.of("".join(rng.choices(alphabet, k=700)), COUNT_TOKENS)
        assert tree.chars.width >= 4
        for start in rng.choices(range(600), k=15):
            assert tree.tokens.total == reference_token_count(tree.text)
            tree.replace(
                start,
                start + start % 3,
                "".join(rng.choices(alphabet, k=start % 4)),
                COUNT_TOKENS,
            )


def test_editing_persisted_trees_reencodes_only_nearby_text(spark, tmp_path):
    rows = make_edge_case_documents()
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", rows), "n_tokens", "_fields"
    )
    COUNTER.with_counts(documents_df).write.parquet(str(tmp_path / "counted"))
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, reference_token_count(text)) for doc_id, text in rows],
    )

    edited_df = COUNTER.apply_edits(
        counts_df, make_edits_column((2, 5, "'ll "), (10**9, None, " end"))
    ).cache()
    edited_rows = [
        (doc_id, (text or "")[:2] + "'ll " + (text or "")[5:] + " end")
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, reference_token_count(text), "mine")
        for doc_id, text in edited_rows
    ]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_tokens", "_fields"), expected
    )
    assert edited_df.orderBy(desc("n_tokens")).first().reencoded_chars < 1000


def test_handles_invalid_edits_and_stale_trees(spark):
    counts_df = COUNTER.with_counts(
        create_df(spark, "documents", [(1, "one two three")])
    )
    invalid_edits = make_edits_column((None, 5, "skipped"), (-4, 3, None), (4, 1, ","))
    assert COUNTER.apply_edits(counts_df, invalid_edits).select(
        "text", "n_tokens"
    ).first() == (" two, three", 3)
    stale_df = counts_df.withColumn("text", lit("changed behind the tree's back"))
    assert (
        COUNTER.apply_edits(stale_df, when(lit(False), invalid_edits)).first().n_tokens
        == 6
    )


def test_empty_input_returns_no_rows(spark):
    counts_df = COUNTER.with_counts(create_df(spark, "documents", []))
    assert not COUNTER.apply_edits(counts_df, make_edits_column((0, 0, "x"))).collect()
