import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from floorpulse.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NgramTrie,
    Smoothing,
    factorize_keys,
    unigram_probabilities,
)
from floorpulse.llm.language_model import score_texts
from floorpulse.llm.queries import language_model_scores
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def reference_scores(rows, is_train, order=3):
    """Yield (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) from in-memory n-gram counts."""
    tokenized_docs = [
        (doc_id, ["", *re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), ""])
        for doc_id, text in rows
    ]
    counts = Counter(
        tuple(tokens[start:end])
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for end in range(2, len(tokens) + 1)
        for start in range(max(end - order, 0), end)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        prior = Smoothing.strength * max(counts[ngram[:-1]], 1) ** Smoothing.growth
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    for doc_id, tokens in tokenized_docs:
        ngrams = [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        scores = [
            sum(log10(probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        ]
        yield doc_id, not is_train(doc_id), len(ngrams), sum(
            counts[g[-1:]] > 0 for g in ngrams
        ), sum(unigram_counts), *scores


def in_training_folds(doc_id):
    return doc_id is None or crc32(str(doc_id).encode()) % 5 != 1


def test_edge_case_scores_match_reference(spark, tmp_path):
    rows = make_edge_case_documents()
    scores_df = language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(scores_df, list(reference_scores(rows, in_training_folds)))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = language_model_scores(spark, str(sample_dir))
    assert (
        get_physical_plan(scores_df).count("Exchange") == 1
    ), "only the replies are shuffled, not the blocks"
    scores_pdf = scores_df.toPandas()
    assert (
        len(scores_pdf) == pq.read_metadata(sample_dir / "documents.parquet").num_rows
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.85


@pytest.mark.parametrize("order", [1, 2, 4])
def test_ngram_counts_are_aggregated_across_blocks(spark, order):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 50, vocabulary=12))
        for doc_id in range(150)
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", rows), "trains", "block", "score"
    )
    scores_df = score_texts(
        documents_df, col("doc_id") % 3 > 0, order, block_bytes=3000
    )
    actual_df = scores_df.select(
        "doc_id",
        ~col("trains"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    assert_same_rows(
        actual_df, list(reference_scores(rows, lambda doc_id: doc_id % 3 > 0, order))
    )


@pytest.mark.parametrize("rows", [[], [(1, "never trained")]])
def test_empty_training_set(spark, rows):
    scores_df = score_texts(create_df(spark, "documents", rows), lit(None))
    assert_same_rows(scores_df, [(1, False, 3, 0, 0.0, 0.0, 0)] * len(rows))


@pytest.mark.parametrize("bits", [1, 53, 54, 62])
@pytest.mark.parametrize("length", [0, 1, 1000])
def test_factorize_keys_matches_numpy_with_and_without_bit_packing(bits, length):
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(1 << bits, size=300), length)
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_transition_probabilities_sum_to_one_for_every_state():
    tokens = np.append(np.random.default_rng(0).zipf(1.5, 300) % 9, END_TOKEN)
    trie = NgramTrie(tokens, 10, 3, np.ones(len(tokens), bool))
    unigram_probs = unigram_probabilities(trie.counts[:10], len(tokens), types=9)
    automaton = BackoffAutomaton(trie, trie.counts, unigram_probs, Smoothing())
    for state in np.unique(automaton.arc_target):
        _, log_probs = automaton.read(np.full(10, state), np.arange(10))
        assert (10**log_probs).sum() == pytest.approx(1)
