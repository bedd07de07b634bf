"""Partition-local step of the connected components algorithm, run on bounded-size chunks of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collapse_into_stars(
    chunk_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every account to the connected account with the lowest priority (`*_draw`)."""
    for chunk in _iter_chunks(batches, chunk_links):
        endpoints = (
            pa.chunked_array(chunk["left"].chunks + chunk["right"].chunks)
            .dictionary_encode()
            .combine_chunks()
        )
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = np.concatenate(
            [chunk["left_draw"].to_numpy(), chunk["right_draw"].to_numpy()]
        )
        priority_order = np.argsort(priorities)
        left, right = np.split(np.argsort(priority_order)[codes], 2)
        accounts = endpoints.dictionary.take(priority_order)
        yield pa.record_batch(
            {
                "account": accounts,
                "centre": accounts.take(_find_roots(left, right, len(accounts))),
            }
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _find_roots(left: np.ndarray, right: np.ndarray, vertex_count: int) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component, using hooking and pointer jumping."""
    parent = np.arange(vertex_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
