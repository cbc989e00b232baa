"""Graph algorithms tested against pure-Python reference results."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from floorpulse.operators.graph import connected_components, traverse_chains, page_rank
from floorpulse.plans.alarms.queries import alarm_source_rank
from tests.compare import assert_same_rows, query_shared_view


def reference_page_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_weights[node]
        ) / len(nodes)
        contributions = defaultdict(float)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (contributions[node] + dangling_share)
            for node in nodes
        }
    return [(*node, score) for node, score in scores.items()]


def test_connected_components_on_chain_star_and_pair(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 501),
        (501, 500),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in [*range(301, 400), 999]
    ]
    assert_same_rows(connected_components(edges_df), [*expected, (501, 500)])


def test_traverse_chains_returns_all_reachable_nodes(spark):
    edges = [
        (key, node, node + step)
        for key, step in (("a", 2), ("b", 7))
        for node in range(24)
    ]
    reachable_df = traverse_chains(
        spark.createDataFrame([("a", 1), ("b", 0), ("c", 5)], "key string, node long"),
        spark.createDataFrame(edges, "key string, node long, successor long"),
        key="key",
        longest=13,
    )
    expected = [("a", node) for node in range(1, 26, 2)] + [
        ("b", node) for node in range(0, 29, 7)
    ]
    assert_same_rows(reachable_df, [*expected, ("c", 5)])


@pytest.mark.parametrize("links_per_task", [1, 1000], ids=["by joins", "in memory"])
def test_page_rank(spark, links_per_task):
    rng = Random(2)
    nodes = [(subgraph, node) for subgraph in "pq" for node in "abcdefg"]
    pairs = [(rng.choice("pq"), *rng.sample("abcde", 2)) for _ in range(14)]
    weights = Counter(
        ((subgraph, source), (subgraph, target)) for subgraph, source, target in pairs
    )
    edges = [
        (*source, target[1], weight) for (source, target), weight in weights.items()
    ]
    edges_df = spark.createDataFrame(
        edges + [(subgraph, node, node, 0) for subgraph, node in nodes],
        "part string, source string, target string, weight long",
    )
    scores = page_rank(edges_df, iterations=4, links_per_task=links_per_task)
    assert_same_rows(scores, reference_page_rank(nodes, weights, 4))


def test_alarm_source_rank(spark, data_dir):
    alarms = sorted(
        query_shared_view("alarms", data_dir, "keycode, alarm_ms, alarm_id")
    )
    weights = Counter(
        ((device, alarm_id), (device, prev_alarm_id))
        for (prev_device, prev_ms, prev_alarm_id), (device, ms, alarm_id) in pairwise(
            alarms
        )
        if device == prev_device
        and alarm_id != prev_alarm_id
        and ms - prev_ms <= 60_000
    )
    nodes = {(device, alarm_id) for device, _, alarm_id in alarms}
    assert_same_rows(
        alarm_source_rank(spark, str(data_dir)), reference_page_rank(nodes, weights, 20)
    )
