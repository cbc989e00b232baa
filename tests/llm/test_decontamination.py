import numpy as np
import pytest

from floorpulse.llm.decontamination import drop_contaminated, with_benchmark_overlap
from floorpulse.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from floorpulse.llm.queries import benchmark_contamination
from floorpulse.llm.wu_manber import PatternTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

QUESTION = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Élan vital"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]
CASES = [
    (
        1,
        "zero, ONE two-three four five six seven eight nine\nten! twelve",
        12,
        list(range(1, 11)),
        ["10", "9"],
    ),
    (2, "one two three four five", 5, [], []),
    (3, "six seven eight nine ten", 5, [], []),
    (4, "élan vital, Élan VITAL", 4, [2, 3], ["3"]),
    (5, "a nameless item", 3, [1], []),
    (6, None, 0, [], []),
]


@pytest.mark.parametrize("portion_bytes", [1 << 20, 70])
def test_finds_expected_overlaps_with_single_or_multiple_chunks(spark, portion_bytes):
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", [case[:2] for case in CASES]),
        "n_words",
        "_matches",
    )
    benchmark_df = create_df(spark, "benchmark", BENCHMARK_ITEMS)
    overlap_df = with_benchmark_overlap(
        documents_df, benchmark_df, portion_bytes=portion_bytes
    )
    assert_same_rows(
        overlap_df.select("doc_id", "text", "n_words", "hit_words", "item_ids"), CASES
    )
    clean_df = drop_contaminated(
        documents_df, benchmark_df, portion_bytes=portion_bytes
    )
    assert_same_rows(clean_df, documents_df.filter("doc_id IN (2, 3, 6)"))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_contamination(spark, str(sample_dir)),
        BENCHMARK_CONTAMINATION_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    "with_documents, with_items", [(True, True), (True, False), (False, True)]
)
def test_query_matches_reference_sql_on_edge_case_and_empty_tables(
    spark, tmp_path, with_documents, with_items
):
    documents = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if len(text or "") < 50_000
    ]
    items = [*BENCHMARK_ITEMS, (6, generate_text(30, 1)), (7, "😀😀"), (7, "a b")]
    corpus_dir = write_corpus(
        tmp_path, documents=documents * with_documents, benchmark=items * with_items
    )
    assert_matches_sql(
        benchmark_contamination(spark, corpus_dir),
        BENCHMARK_CONTAMINATION_SQL,
        corpus_dir,
    )


def test_finds_overlap_at_end_of_long_document(spark):
    documents_df = create_df(
        spark, "documents", [(1, f"{generate_text(400_000, 0)} {QUESTION}")]
    )
    result = with_benchmark_overlap(
        documents_df, create_df(spark, "benchmark", BENCHMARK_ITEMS)
    ).first()
    assert result.hit_words == list(range(400_000, 400_011))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_pattern_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 2, 3000)
    patterns = np.unique(rng.integers(0, 2, (20, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*PatternTable(patterns).find(symbols))) == list(
        map(tuple, expected)
    )


def test_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    table = PatternTable(rng.integers(0, 1000, (500, 10)))
    assert (
        table.shifts.mean() > 6
        and len(table.candidates(rng.integers(0, 1000, 100_000))) < 1000
    )
