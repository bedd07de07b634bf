"""Hierarchical navigable small-world (HNSW) index for a single shard (Malkov and Yashunin, TPAMI 2020).

Inserts and searches are vectorized over batches, with one array row per beam. Arrays of node ids are padded
with -1, whose similarity is negative infinity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerloom.llm.support.arrays import (
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

BATCH_SIZE = 512
# Per-step memory limits on the number of gathered vector components and visited-node flags.
MAX_COMPONENTS_PER_STEP = 2**22
MAX_VISITED_FLAGS = 2**25
# Beam width on upper layers that are only searched for entry points.
DESCENT_BEAM_WIDTH = 4

Beam = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Graph:
    """HNSW graph over `points`, unit vectors in random order so that each of `layers` (bottom first) holds a prefix.

    A near-duplicate of an existing node is assigned to that node instead of being inserted; `hosts` maps each point
    to its representative node. Otherwise, a cluster of near-duplicates would only link internally and trap searches.
    """

    points: np.ndarray
    hosts: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, guest_similarity: float
    ) -> "Graph":
        sizes = [len(points)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.full((size, degree if level else 2 * degree), -1, np.int32)
            for level, size in enumerate(sizes)
        ]
        graph = cls(points, np.arange(len(points)), layers)
        for start, stop in pairwise(
            sorted({*sizes, *range(1, len(points), graph._batch_size(beam))})
        ):
            graph._insert(np.arange(start, stop), degree, beam, guest_similarity)
        return graph

    @property
    def nodes(self) -> np.ndarray:
        return np.flatnonzero(self.hosts == np.arange(len(self.hosts)))

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the query slice, candidate nodes and similarities for each batch of unit-length query vectors."""
        nodes = self.nodes
        batch_size = self._batch_size(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[batch_slice := slice(start, start + batch_size)]
            if beam >= len(nodes):
                yield batch_slice, np.broadcast_to(
                    nodes, (len(batch), len(nodes))
                ), batch @ self.points[nodes].T
            else:
                yield batch_slice, *self._descend(batch, beam, wide_layers=1)[0]

    def _batch_size(self, beam: int) -> int:
        components_per_query = (
            max(beam, _expansions_per_step(beam) * self.layers[0].shape[1])
            * self.points.shape[1]
        )
        return max(
            1,
            min(
                BATCH_SIZE,
                MAX_COMPONENTS_PER_STEP // components_per_query,
                MAX_VISITED_FLAGS // len(self.points),
            ),
        )

    def _descend(self, queries: np.ndarray, beam: int, wide_layers: int) -> list[Beam]:
        """Return each layer's beam, bottom first, using the results of the layer above as entry points."""
        beams = []
        entry_points = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            width = beam if level < wide_layers else min(beam, DESCENT_BEAM_WIDTH)
            beams.insert(
                0, self._search_layer(self.layers[level], queries, entry_points, width)
            )
            entry_points = beams[0][0]
        return beams

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> Beam:
        nodes = np.pad(
            entry_points,
            [(0, 0), (0, beam - entry_points.shape[1])],
            constant_values=-1,
        )
        similarities = self._similarities(queries, nodes)
        pending = nodes >= 0
        step = _expansions_per_step(beam)
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(pending.any(axis=1))):
            rows = active[:, None]
            best = np.argpartition(
                np.where(pending[active], -similarities[active], np.inf), step - 1
            )[:, :step]
            neighbours = np.where(
                pending[rows, best, None], adjacency[nodes[rows, best]], -1
            ).reshape(len(active), -1)
            pending[rows, best] = False
            neighbours.sort()
            neighbours[
                visited[rows, neighbours] | (np.diff(neighbours, prepend=-1) == 0)
            ] = -1
            visited[rows, neighbours] = True
            merged_similarities = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(-merged_similarities, beam - 1)[:, :beam],
            )
            similarities[active] = merged_similarities[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            pending[active] = np.hstack([pending[active], neighbours >= 0])[top_k]
        return _sort_by_similarity(nodes, similarities)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0,
            np.einsum("qnd,qd->qn", self.points.take(nodes, axis=0), queries),
            -np.inf,
        )

    def _insert(
        self, new_ids: np.ndarray, degree: int, beam: int, guest_similarity: float
    ) -> None:
        layers = [adjacency for adjacency in self.layers if len(adjacency) > new_ids[0]]
        beams = self._descend(self.points[new_ids], beam, len(layers))
        # Points in this batch are not in the graph yet, so compare them pairwise.
        batch_similarities = self.points[new_ids] @ self.points[new_ids].T
        np.fill_diagonal(batch_similarities, -np.inf)
        self._find_hosts(
            new_ids, beams[0], batch_similarities >= guest_similarity, guest_similarity
        )
        is_node = self.hosts[new_ids] == new_ids
        new_ids, batch_similarities = (
            new_ids[is_node],
            batch_similarities[np.ix_(is_node, is_node)],
        )
        batch_neighbours = np.where(np.isfinite(batch_similarities), new_ids, -1)
        for adjacency, (nodes, similarities) in zip(layers, beams):
            candidates = np.hstack([nodes[is_node], batch_neighbours]), np.hstack(
                [similarities[is_node], batch_similarities]
            )
            adjacency[new_ids, :degree] = self._diverse(
                new_ids, _sort_by_similarity(*candidates)[0][:, :beam], degree
            )
            self._link_back(adjacency, new_ids)

    def _find_hosts(
        self,
        new_ids: np.ndarray,
        candidates: Beam,
        is_close: np.ndarray,
        guest_similarity: float,
    ) -> None:
        nodes, similarities = candidates
        self.hosts[new_ids] = np.where(
            similarities[:, 0] >= guest_similarity, nodes[:, 0], new_ids
        )
        for row in np.flatnonzero(
            np.tril(is_close).any(axis=1) & (self.hosts[new_ids] == new_ids)
        ):
            earlier_matches = new_ids[:row][
                is_close[row, :row] & (self.hosts[new_ids[:row]] == new_ids[:row])
            ]
            if len(earlier_matches):
                self.hosts[new_ids[row]] = earlier_matches[0]

    def _link_back(self, adjacency: np.ndarray, new_ids: np.ndarray) -> None:
        """Add reverse edges to the new nodes, then prune neighbour lists that exceed the maximum degree."""
        max_degree = adjacency.shape[1]
        rows, columns = np.nonzero(adjacency[new_ids] >= 0)
        sources = new_ids[rows]
        targets = adjacency[new_ids[rows], columns]
        missing = np.flatnonzero((adjacency[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        offsets = run_offsets(targets[missing])
        affected = targets[missing][offsets[:-1]]
        incoming_counts = np.diff(offsets)
        incoming = np.full(
            (len(affected), incoming_counts.max(initial=1)), -1, np.int32
        )
        incoming[parent_indices(offsets), concat_ranges(0, incoming_counts)] = sources[
            missing
        ]
        candidates = np.sort(np.hstack([adjacency[affected], incoming]))[:, ::-1]
        adjacency[affected] = candidates[:, :max_degree]
        # Prune rows in buckets of similar length so that one high-degree node does not add padding to all of them.
        excess = (candidates[:, max_degree:] >= 0).sum(axis=1)
        size_buckets = np.frexp(excess)[1]
        for bucket in np.unique(size_buckets[excess > 0]):
            mask = size_buckets == bucket
            adjacency[affected[mask]] = self._diverse(
                affected[mask],
                candidates[mask, : max_degree + 2**bucket - 1],
                max_degree,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any selected neighbour, then fill with the nearest remaining."""
        selected = np.empty((len(nodes), count), np.int32)
        width = candidates.shape[1]
        for chunk in slice_by_size(
            np.full(len(nodes), width * max(width, self.points.shape[1])),
            MAX_COMPONENTS_PER_STEP,
        ):
            candidate_similarities = self._similarities(
                self.points[nodes[chunk]], candidates[chunk]
            )
            neighbours, similarities = _sort_by_similarity(
                candidates[chunk], candidate_similarities
            )
            vectors = self.points.take(neighbours, axis=0)
            occludes = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
            is_diverse = neighbours >= 0
            for rank in range(width - 1):
                is_diverse[:, rank + 1 :] &= ~(
                    occludes[:, rank, rank + 1 :] & is_diverse[:, rank, None]
                )
            selected[chunk] = np.take_along_axis(
                neighbours, np.argsort(~is_diverse, kind="stable")[:, :count], axis=1
            )
        return selected


def _expansions_per_step(beam: int) -> int:
    """Return the number of beam nodes to expand per search step."""
    return max(1, beam // 8)


def _sort_by_similarity(nodes: np.ndarray, similarities: np.ndarray) -> Beam:
    order = np.argsort(-similarities)
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        similarities, order, axis=1
    )
