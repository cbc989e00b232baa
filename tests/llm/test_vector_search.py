import numpy as np
import pytest

from floorpulse.llm.definitions import NEAREST_VECTORS_SQL
from floorpulse.llm.mtree import NO_CHILD, MTree
from floorpulse.llm.queries import nearest_vectors
from floorpulse.llm.vector_search import VectorIndex, quantize_embeddings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import create_df, with_conflicting_columns, write_corpus

RNG = np.random.default_rng(1)
VECTOR_DISTRIBUTIONS = {
    "uniform": RNG.integers(-100, 100, (3000, 16)),
    "clustered": RNG.integers(0, 2, (40, 16)).repeat(100, axis=0) * 200
    - RNG.integers(98, 103, (4000, 16)),
    "many ties": RNG.integers(-1, 2, (3000, 3)),
    "uneven lengths": RNG.integers(-9, 9, (2000, 4))
    * RNG.integers(0, 10**7, (2000, 1)),
    "all equal": np.ones((1000, 5), np.int64),
}


def brute_force_top_k(query_id, query_vector, ids, vectors, k):
    """Return the top-k (id, score) pairs by inner product using a full scan, excluding the query itself."""
    scores = vectors @ query_vector
    return [
        (int(ids[i]), int(scores[i]))
        for i in np.lexsort((ids, -scores))[: k + 1]
        if ids[i] != query_id
    ][:k]


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_deserialized_tree_search_matches_brute_force(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    ids = np.random.default_rng(2).permutation(len(vectors))
    ranking = MTree.from_table(MTree.of(ids, vectors).to_table()).search(
        ids[::37], vectors[::37], 5
    )
    for query_id, query_vector, neighbor_ids, scores in zip(
        ids[::37], vectors[::37], ranking.ids, ranking.scores
    ):
        assert list(zip(neighbor_ids, scores)) == brute_force_top_k(
            query_id, query_vector, ids, vectors, 5
        )


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    vectors = VECTOR_DISTRIBUTIONS["clustered"]
    ids = np.arange(len(vectors))
    tree = MTree.of(ids, vectors)
    assert sorted(
        np.concatenate(
            [page.ids for page in tree.pages if page.children[0] == NO_CHILD]
        )
    ) == list(ids)
    assert tree.search(ids[::20], vectors[::20], 5).distances_computed < 0.25 * len(
        ids
    ) * len(ids[::20])


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_vectors(spark, str(sample_dir)), NEAREST_VECTORS_SQL, sample_dir
    )


def test_partitioned_search_handles_skew_from_duplicate_vectors(spark):
    vectors = np.vstack(
        [
            VECTOR_DISTRIBUTIONS["uniform"][:400],
            VECTOR_DISTRIBUTIONS["uniform"][:1].repeat(200, axis=0),
        ]
    )
    ids = np.arange(len(vectors))
    embeddings_df = create_df(
        spark, "embeddings", list(enumerate((vectors / 256).tolist()))
    )
    quantized_df = quantize_embeddings(
        with_conflicting_columns(embeddings_df, "vector", "tree", "score")
    )
    index = VectorIndex.build(quantized_df, tree_vectors=60)
    assert index.pages.selectExpr("max(size(ids))").first()[0] <= 64
    expected = [
        (query_id, rank, *neighbor)
        for query_id in range(0, 600, 20)
        for rank, neighbor in enumerate(
            brute_force_top_k(query_id, vectors[query_id], ids, vectors, 3), 1
        )
    ]
    assert_same_rows(
        index.top_k(quantized_df.filter("vec_id % 20 = 0"), 3, block_queries=12),
        expected,
    )


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [3e38]]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [-1.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=rows + [(50 * i, v) for i, v in enumerate(invalid_vectors, 1)],
    )
    expected = [(0, 1, 1, 256 * 128 - 256), (0, 2, 3, 0), (0, 3, 2, -256 * 256)]
    assert_same_rows(nearest_vectors(spark, data_dir), expected)


@pytest.mark.parametrize("rows", [[], [(0, [])]])
def test_returns_no_rows_without_candidate_neighbors(spark, tmp_path, rows):
    assert not nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows)).collect()
