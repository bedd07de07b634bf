"""HNSW-indexed shards of distinct vectors, and cosine range search with recall checked against brute force."""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.dedup.hnsw import Graph
from ledgerloom.llm.support.arrays import sizes_to_offsets, concat_ranges, slice_by_size

# Maximum number of cosine similarities or vector components per verification step.
MAX_CELLS_PER_STEP = 2**21
# Clusters (vectors that share a host node) of at least this size are verified by matrix multiplication.
MANY_QUERIES_THRESHOLD = 32
# Angular tolerance for rounding error in the single-precision search.
ANGLE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Shard:
    """Distinct vectors with their `node` keys, occurrence counts in the table (`copies`) and HNSW graph."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Graph

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            self.nodes,
            self.copies,
            self.vectors,
            self.graph.hosts,
            *self.graph.layers
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        nodes, copies, vectors, hosts, *layers = np.load(io.BytesIO(content)).values()
        return cls(
            nodes,
            copies,
            vectors,
            Graph(l2_normalize(vectors).astype(np.float32), hosts, layers),
        )


class RangeSearch:
    """Finds the vectors in a shard with cosine similarity of at least `min_cosine` to each unit-length query."""

    def __init__(self, shard: Shard, min_cosine: float):
        self.units = l2_normalize(shard.vectors)
        self._graph = shard.graph
        self._min_cosine = min_cosine
        hosts = shard.graph.hosts
        self._by_host = np.argsort(hosts, kind="stable")
        self._household = np.bincount(hosts, minlength=len(hosts))
        self._household_start = sizes_to_offsets(self._household)
        # Triangle inequality: a query matching a cluster member is within the threshold angle plus `radius` of its host.
        radius = np.zeros(len(hosts))
        np.maximum.at(
            radius,
            hosts,
            np.arccos(np.einsum("ij,ij->i", self.units, self.units[hosts]).clip(-1, 1)),
        )
        self._reach = np.cos(
            np.minimum(np.arccos(min_cosine) + radius + ANGLE_TOLERANCE, np.pi)
        )

    def matches(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, match indices), verified in double precision."""
        for query_indices, hosts in self._hosts_in_reach(
            queries.astype(np.float32), beam_width
        ):
            is_large = self._household[hosts] >= MANY_QUERIES_THRESHOLD
            yield from self._verify_pairs(
                queries, query_indices[~is_large], hosts[~is_large]
            )
            for host in np.unique(hosts[is_large]):
                yield from self._verify_household(
                    queries, query_indices[hosts == host], host
                )

    def audited_beam(
        self, queries: np.ndarray, beam_width: int, min_recall: float, sample_size: int
    ) -> tuple[int, float]:
        """Double the beam width until recall reaches `min_recall` or the beam covers the shard. Return (width, recall).

        Recall is measured against brute force on the first `sample_size` queries, which must be in random order.
        Since few of them may have a match, it is also measured on `sample_size` synthetic probes, each just inside
        the similarity threshold of a vector in the shard.
        """
        samples = [
            (sample, self._true_counts(sample))
            for sample in (queries[:sample_size], self._probes(sample_size))
        ]
        while True:
            recall = min(
                self._recall(sample, true_counts, beam_width)
                for sample, true_counts in samples
            )
            if recall >= min_recall or beam_width >= len(self.units):
                return beam_width, recall
            beam_width *= 2

    def _hosts_in_reach(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, candidate hosts).

        A query whose hits fill over half the beam may have more, so it is retried with double the beam width.
        """
        pending = np.arange(len(queries))
        while len(pending):
            needs_retry = np.zeros(len(pending), bool)
            for chunk, nodes, similarities in self._graph.search(
                queries[pending], beam_width
            ):
                in_range = similarities >= self._reach[nodes]
                needs_retry[chunk] = 2 * in_range.sum(axis=1) > beam_width
                rows, columns = np.nonzero(in_range & ~needs_retry[chunk, None])
                yield pending[chunk][rows], nodes[rows, columns]
            pending = pending[needs_retry]
            beam_width = 2 * beam_width

    def _verify_pairs(
        self, queries: np.ndarray, query_indices: np.ndarray, hosts: np.ndarray
    ) -> Iterator[tuple]:
        for chunk in slice_by_size(
            self._household[hosts] * queries.shape[1], MAX_CELLS_PER_STEP
        ):
            cluster_sizes = self._household[hosts[chunk]]
            left = np.repeat(query_indices[chunk], cluster_sizes)
            right = self._by_host[
                concat_ranges(self._household_start[hosts[chunk]], cluster_sizes)
            ]
            is_match = (
                np.einsum("ij,ij->i", queries[left], self.units[right])
                >= self._min_cosine
            )
            yield left[is_match], right[is_match]

    def _verify_household(
        self, queries: np.ndarray, query_indices: np.ndarray, host: int
    ) -> Iterator[tuple]:
        members = self._by_host[
            self._household_start[host] : self._household_start[host + 1]
        ]
        for chunk in slice_by_size(
            np.full(len(members), max(len(query_indices), queries.shape[1])),
            MAX_CELLS_PER_STEP,
        ):
            rows, columns = np.nonzero(
                queries[query_indices] @ self.units[members[chunk]].T
                >= self._min_cosine
            )
            yield query_indices[rows], members[chunk][columns]

    def _probes(self, count: int) -> np.ndarray:
        rng = np.random.default_rng(0)
        targets = self.units[rng.integers(len(self.units), size=count)]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * np.einsum("ij,ij->i", orthogonal, targets)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        angle = max(np.arccos(self._min_cosine) - ANGLE_TOLERANCE, 0)
        return l2_normalize(np.cos(angle) * targets + np.sin(angle) * orthogonal)

    def _true_counts(self, sample: np.ndarray) -> np.ndarray:
        chunks = slice_by_size(
            np.full(len(self.units), len(sample)), MAX_CELLS_PER_STEP
        )
        return sum(
            (sample @ self.units[chunk].T >= self._min_cosine).sum(axis=1)
            for chunk in chunks
        )

    def _recall(
        self, sample: np.ndarray, true_counts: np.ndarray, beam_width: int
    ) -> float:
        """Return the lower of micro-averaged recall (over all matches) and macro-averaged recall (over queries)."""
        sample, true_counts = sample[true_counts > 0], true_counts[true_counts > 0]
        hits = sum(
            (
                np.bincount(indices, minlength=len(true_counts))
                for indices, _ in self.matches(sample, beam_width)
            ),
            0 * true_counts,
        )
        return (
            float(min(hits.sum() / true_counts.sum(), np.mean(hits / true_counts)))
            if len(true_counts)
            else 1.0
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length in double precision. Prescaling by a power of two avoids overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled
