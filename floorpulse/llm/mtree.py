"""An M-tree for exact maximum inner product search over integer vectors.

Based on Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in
Metric Spaces" (1997). Vectors are augmented with an extra coordinate so that all have the same
norm M. That coordinate is 0 for a query q, so its squared distance to x is |q|^2 + M^2 - 2 q.x,
and its nearest neighbors have the highest inner products.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from floorpulse.llm.texts import build_list_array, counts_to_offsets
from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

LEAF_CAPACITY = 64
FANOUT = 16

# Both are relative to the maximum possible distance. PRUNING_TOLERANCE allows for rounding error so
# that ties are never pruned. BAND limits the spread of lower bounds among queries batched in a page visit.
PRUNING_TOLERANCE = 1e-5
BAND = 1 / 8

NO_SCORE = np.iinfo(np.int64).min
NO_CHILD = -1

PAGE_SCHEMA = (
    "page int, ids array<long>, vectors array<long>, "
    "parent_distances array<double>, radii array<double>, children array<long>"
)


@dataclass
class Page:
    """An M-tree node. Routing entries have a child page and a covering radius; leaf entries have neither."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class TopKResults:
    """The running top-k (score, id) pairs for each query, ordered by descending score, then ascending ID."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.distances_computed = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a score matrix (rows: `queries`, columns: `ids`) into the top k, excluding self-matches."""
        scores = np.where(self.query_ids[queries, None] == ids, NO_SCORE, scores)
        can_improve = (scores >= self.scores[queries, -1:]).any(axis=1)
        queries, scores = queries[can_improve], scores[can_improve]
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        top_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.ids[queries], self.scores[queries] = (
            np.take_along_axis(a, top_indices, 1) for a in (ids, scores)
        )


class MTree:
    """An M-tree stored as a list of pages, with the root at index 0."""

    def __init__(self, pages: list[Page]):
        self.pages = pages
        self.squared_length = max(_squared_norms(page.vectors).max() for page in pages)

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "MTree":
        """Bulk-load a tree by top-down clustering around routing objects. Requires at least one vector."""
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages, queue = [], [(0, np.arange(len(ids)))]
        for parent, members in queue:
            if len(members) <= LEAF_CAPACITY:
                entries, radii, children = (
                    members,
                    np.zeros(len(members)),
                    np.full(len(members), NO_CHILD),
                )
            else:
                clusters = [
                    members[cluster] for cluster in _cluster_points(points[members])
                ]
                entries = np.array(
                    [
                        c[_distances(points[c], points[c].mean(axis=0)).argmin()]
                        for c in clusters
                    ]
                )
                radii = np.array(
                    [
                        _distances(points[c], points[entry]).max()
                        for entry, c in zip(entries, clusters)
                    ]
                )
                children = len(queue) + np.arange(len(clusters))
                queue += zip(entries, clusters)
            parent_distances = _distances(points[entries], points[parent])
            pages.append(
                Page(ids[entries], vectors[entries], parent_distances, radii, children)
            )
        return cls(pages)

    def to_table(self) -> pa.Table:
        """Serialize the tree to an Arrow table matching `PAGE_SCHEMA`, with one row per page."""
        columns = {"page": np.arange(len(self.pages), dtype=np.int32)}
        for name in vars(self.pages[0]):
            values = [getattr(page, name).ravel() for page in self.pages]
            columns[name] = build_list_array(
                counts_to_offsets([len(part) for part in values]),
                np.concatenate(values),
            )
        return pa.table(columns)

    @classmethod
    def from_table(cls, table: pa.Table) -> "MTree":
        columns = (
            table.sort_by("page")
            .select(["ids", "vectors", "parent_distances", "radii", "children"])
            .columns
        )
        rows = ([cell.values.to_numpy() for cell in row] for row in zip(*columns))
        return cls(
            [
                Page(ids, flat.reshape(len(ids), len(flat) // len(ids)), *rest)
                for ids, flat, *rest in rows
            ]
        )

    def search(self, query_ids: np.ndarray, vectors: np.ndarray, k: int) -> TopKResults:
        """Find each query's top k by best-first search, using a shared priority queue ordered by lower bound."""
        top_k = TopKResults(query_ids, k)
        offset = _squared_norms(vectors) + self.squared_length
        max_dists = np.sqrt(2 * offset) + 1

        def to_distances(queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(offset[queries, None] - 2.0 * scores, 0))

        def get_search_radii(queries: np.ndarray) -> np.ndarray:
            """Return the distance beyond which no candidate can enter each query's top k."""
            kth_scores = top_k.scores[queries, -1:]
            return np.where(
                kth_scores == NO_SCORE,
                np.inf,
                to_distances(queries, kth_scores)
                + PRUNING_TOLERANCE * max_dists[queries, None],
            )

        queue, tiebreaker = [], count()

        def enqueue(
            page_id: int, queries: np.ndarray, routing_dists: np.ndarray, radius: float
        ) -> None:
            if len(queries):
                bounds = (routing_dists - radius) / max_dists[queries]
                heapq.heappush(
                    queue,
                    (
                        bounds.min(),
                        next(tiebreaker),
                        page_id,
                        queries,
                        routing_dists,
                        radius,
                        bounds,
                    ),
                )

        def visit(page: Page, queries: np.ndarray, entries: np.ndarray) -> None:
            scores = vectors[queries] @ page.vectors[entries].T
            top_k.distances_computed += scores.size
            if page.children[0] == NO_CHILD:
                top_k.offer(queries, page.ids[entries], scores)
                return
            dists = to_distances(queries, scores)
            in_range = dists - page.radii[entries] <= get_search_radii(queries)
            for entry, entry_dists, query_mask in zip(entries, dists.T, in_range.T):
                enqueue(
                    page.children[entry],
                    queries[query_mask],
                    entry_dists[query_mask],
                    page.radii[entry],
                )

        visit(self.pages[0], np.arange(len(vectors)), np.arange(len(self.pages[0].ids)))
        while queue:
            min_bound, _, page_id, queries, routing_dists, radius, bounds = (
                heapq.heappop(queue)
            )
            page, search_radii = self.pages[page_id], get_search_radii(queries)
            in_range, in_band = (
                routing_dists - radius <= search_radii[:, 0],
                bounds <= min_bound + BAND,
            )
            enqueue(
                page_id,
                queries[in_range & ~in_band],
                routing_dists[in_range & ~in_band],
                radius,
            )
            active = in_range & in_band
            # Prune entries using stored distances and the triangle inequality before computing new distances.
            is_candidate = (
                np.abs(routing_dists[active, None] - page.parent_distances) - page.radii
                <= search_radii[active]
            )
            if is_candidate.any():
                visit(
                    page,
                    queries[active][is_candidate.any(axis=1)],
                    np.flatnonzero(is_candidate.any(axis=0)),
                )
        return top_k


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _distances(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - target))


def _cluster_points(points: np.ndarray) -> list[np.ndarray]:
    """Partition point indices into at most `FANOUT` clusters by repeatedly bisecting the largest cluster."""
    clusters = [np.arange(len(points))]
    while len(clusters) < FANOUT and len(clusters[-1]) > LEAF_CAPACITY:
        largest = clusters.pop()
        clusters = sorted(
            [*clusters, *(largest[side] for side in _bisect_points(points[largest]))],
            key=len,
        )
    return clusters


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    """Split point indices by the nearer of two distant pivots, keeping at least an eighth on each side."""
    left_pivot = points[_distances(points, points.mean(axis=0)).argmax()]
    right_pivot = points[_distances(points, left_pivot).argmax()]
    projections = (points - (left_pivot + right_pivot) / 2) @ (right_pivot - left_pivot)
    min_size = len(points) // 8
    return np.split(
        np.argsort(projections),
        [np.clip((projections < 0).sum(), min_size, len(points) - min_size)],
    )
