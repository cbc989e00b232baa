"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned into trees of bounded size, whose pages are stored as a table. Queries are
partitioned into blocks, every block searches every tree, and the per-tree top k are merged per query.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from floorpulse.llm.mtree import NO_SCORE, PAGE_SCHEMA, MTree
from floorpulse.llm.texts import counts_to_run_ids, concat_ranges
from floorpulse.operators.groups import register_module_by_value
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

QUANTIZATION_SCALE = 256
VECTORS_PER_TREE = 32_768
QUERIES_PER_BLOCK = 4_096


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return (`vec_id`, `vector`) rows, quantizing each component x of `embedding` to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose
    norm is large enough for inner products to overflow a long. Empty vectors are kept and score 0.
    Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree forest stored as `pages`, with the number of `trees` and of vector `dimensions`."""

    pages: DataFrame
    trees: int
    dimensions: int

    @classmethod
    def build(
        cls, vectors: DataFrame, tree_vectors: int = VECTORS_PER_TREE
    ) -> "VectorIndex":
        """Index the output of `quantize_embeddings`, deduplicating rows and zero-padding shorter vectors."""
        row_count, dimensions = (
            vectors.agg(count("*"), F.max(size("vector"))).fillna(0).first()
        )
        num_trees = max(
            row_count // tree_vectors + 1,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        def build_pages(group: pa.Table) -> pa.Table:
            pages = MTree.of(*_as_matrix(group, dimensions)).to_table()
            return pages.add_column(0, "tree", pa.repeat(group["tree"][0], len(pages)))

        pages = (
            _hash_partition(vectors, "tree", num_trees)
            .groupBy("tree")
            .applyInArrow(build_pages, f"tree int, {PAGE_SCHEMA}")
        )
        return cls(materialize(pages), num_trees, dimensions)

    def top_k(
        self, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return the k highest inner products per query as (`query_id`, `rank`, `vec_id`, `score`) rows.

        Expects queries from `quantize_embeddings`. Ranks start at 1 and ties go to the smaller vec_id.
        A query never matches its own id, and returns fewer than k rows if there are too few other vectors.
        Queries with the same id are ranked together. An empty index or query set returns no rows.
        """
        num_blocks = queries.count() // block_queries + 1
        dimensions = self.dimensions

        def search_tree(pages: pa.Table, block: pa.Table) -> pa.Table:
            query_ids, vectors = _as_matrix(block, dimensions)
            columns = [query_ids[:0]] * 3
            if len(pages) and len(block):
                ranking = MTree.from_table(pages).search(query_ids, vectors, k)
                is_match = ranking.scores != NO_SCORE
                columns = [
                    np.repeat(query_ids, is_match.sum(axis=1)),
                    ranking.ids[is_match],
                    ranking.scores[is_match],
                ]
            return pa.table(columns, names=["query_id", "vec_id", "score"])

        page_groups = self.pages.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).groupBy("tree", "block")
        query_groups = (
            _hash_partition(queries, "block", num_blocks)
            .withColumn("tree", _explode_partition_ids(self.trees))
            .groupBy("tree", "block")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            page_groups.cogroup(query_groups)
            .applyInArrow(search_tree, "query_id long, vec_id long, score long")
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


def _hash_partition(
    vectors: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    """Deduplicate rows and assign partition ids. The hash includes vec_id to avoid skew from identical vectors."""
    partition_id = pmod(xxhash64("vec_id", "vector"), num_partitions).cast("int")
    return (
        vectors.select("vec_id", "vector")
        .distinct()
        .withColumn(partition_col, partition_id)
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _as_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of the vectors, truncated or zero-padded to `dimensions`."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), max(dimensions, lengths.max(initial=0))), np.int64)
    matrix[
        counts_to_run_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)
    ] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix[:, :dimensions]
