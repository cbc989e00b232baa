"""Graph algorithms on edge tables. Every iteration is checkpointed to shared storage."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from floorpulse.operators.groups import map_groups, register_module_by_value
from floorpulse.operators.joins import lookup_join
from floorpulse.storage.scratch import checkpoint_eagerly, materialize

register_module_by_value(__name__)

EDGES_PER_TASK = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that smallest node itself.

    Expects edges (`high`, `low`) with high > low. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so long chains need few
    iterations and the neighbours of a high-degree node are never collected in one task.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")

    def with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
        min_neighbours = edges.groupBy(high.alias(endpoint)).agg(
            F.min(low).alias("least")
        )
        return lookup_join(edges, min_neighbours, [endpoint], "left")

    links = materialize(links.distinct())
    while not _is_star_forest(links):
        large_star = with_min_neighbour(links, "low").select(
            high, coalesce(min_neighbour, low).alias("low")
        )
        small_star = with_min_neighbour(large_star, "high").select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        links = materialize(small_star.distinct())
    return links.select(high.alias("node"), low.alias("component"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("down")
    )
    return degrees.filter((col("down") == 1) & (col("links") > 1)).isEmpty()


def traverse_chains(
    start_nodes: DataFrame, steps: DataFrame, key: str, longest: int
) -> DataFrame:
    """Return the (`key`, `node`) rows reachable from `start_nodes` via `steps` (`key`, `node`, `successor`).

    Uses pointer doubling, so chains of up to `longest` nodes take a logarithmic number of joins
    and no task traverses a chain sequentially.
    """

    def follow_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        joined = lookup_join(nodes, edges, [key, "node"])
        return joined.drop("node").withColumnRenamed("successor", "node")

    visited, stride = start_nodes, 1
    while stride < longest and not steps.isEmpty():
        visited = materialize(visited.unionByName(follow_edges(visited, steps)))
        stride *= 2
        if stride < longest:
            first_hop = steps.select(
                key, col("node").alias("origin"), col("successor").alias("node")
            )
            second_hop = follow_edges(first_hop, steps).select(key, "origin", "node")
            steps = materialize(second_hop.toDF(key, "node", "successor"))
    return visited


def page_rank(
    links: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute PageRank (`part`, `node`, `score`) for a graph with no edges between subgraphs (`part`).

    `links` has `part`, `source`, `target` and `weight`, with one row per node pair. Every node must
    be the source of an edge; add a zero-weight self-loop if needed. Dangling nodes (zero outgoing
    weight) distribute their score evenly across all nodes.

    Each iteration gives all nodes the same base score plus their incoming contributions. A score
    is therefore a sum over k of an earlier base score times the node's `inflow[k]`, its value after
    k propagation steps from an all-ones vector. Inflows are local to a subgraph; only one total per
    step is shared. They are computed in memory if every subgraph has at most `links_per_task`
    edges, and with joins otherwise.
    """
    links = materialize(links)
    max_edge_count = links.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    compute_inflows = (
        _compute_inflows_in_memory
        if max_edge_count <= links_per_task
        else _compute_inflows_with_joins
    )
    nodes = checkpoint_eagerly(compute_inflows(links, iterations))

    inflow = col("inflow")
    node_count, *dangling_totals = nodes.agg(
        count("*"),
        *[F.sum(when(col("dangling"), inflow[k])) for k in range(iterations)],
    ).first()
    node_count = max(node_count, 1)
    factors = [1 / node_count]
    for _ in range(iterations):
        dangling_mass = sum(
            factor * (total or 0) for factor, total in zip(factors, dangling_totals)
        )
        factors = [
            (1 - damping + damping * dangling_mass) / node_count,
            *(damping * f for f in factors),
        ]
    score = sum(inflow[k] * factor for k, factor in enumerate(factors))
    return nodes.select("part", "node", score.alias("score"))


def _compute_inflows_in_memory(links: DataFrame, steps: int) -> DataFrame:
    def propagate(edges: pa.RecordBatch) -> pa.RecordBatch:
        nodes = pc.unique(edges["source"])
        source, target = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("source", "target")
        )
        weight = edges["weight"].to_numpy().astype(float)
        out_weight = np.bincount(source, weight, len(nodes))
        transition_prob = np.divide(
            weight, out_weight[source], out=np.zeros_like(weight), where=weight > 0
        )
        inflow = [np.ones(len(nodes))]
        for _ in range(steps):
            inflow.append(
                np.bincount(target, inflow[-1][source] * transition_prob, len(nodes))
            )
        columns = [
            edges["part"][: len(nodes)],
            nodes,
            out_weight == 0,
            list(np.transpose(inflow)),
        ]
        return pa.record_batch(columns, names=["part", "node", "dangling", "inflow"])

    schema = "part string, node string, dangling boolean, inflow array<double>"
    return map_groups(links, ["part"], [], propagate, schema)


def _compute_inflows_with_joins(links: DataFrame, steps: int) -> DataFrame:
    node_keys = ["part", "node"]
    links = links.withColumnRenamed("source", "node")
    nodes = links.groupBy(*node_keys).agg(
        F.sum("weight").alias("outgoing"), lit([1.0]).alias("inflow")
    )
    contribution = element_at("inflow", -1) * col("weight") / col("outgoing")
    for _ in range(steps):
        incoming = (
            lookup_join(links.filter(col("weight") > 0), nodes, node_keys)
            .groupBy("part", col("target").alias("node"))
            .agg(F.sum(contribution).alias("received"))
        )
        updated_inflow = array_append("inflow", zeroifnull("received")).alias("inflow")
        nodes = materialize(
            nodes.join(incoming, node_keys, "left").select(
                *node_keys, "outgoing", updated_inflow
            )
        )
    return nodes.select(*node_keys, (col("outgoing") == 0).alias("dangling"), "inflow")
