"""NumPy and Arrow helpers for the work inside tasks.

Many short lists are held as one flat array and their offsets: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`range(start, start + size)` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one. Unsigned 64-bit sums wrap around."""
    filled = np.diff(offsets) > 0
    found = np.add.reduceat(values, offsets[:-1][filled])
    totals = np.zeros(len(filled), found.dtype)
    totals[filled] = found
    return totals


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of lists of numbers. A null list is an empty one."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    edges = np.ones(len(keys) + 1, bool)
    edges[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(edges)


def factorize(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0, in order of first appearance, that are equal exactly where the keys are."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its value."""
    return np.diff(np.maximum.accumulate(factorize(keys)), prepend=-1) > 0


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Scramble 64-bit numbers. Each salt gives another one-to-one mapping."""
    step = (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        GOLDEN_GAMMA
    )
    mixed = values.astype(np.uint64, copy=False) + step
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def list_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each list, which depends on the order of its values."""
    return list_sums(mix64(values, concat_ranges(0, np.diff(offsets))), offsets)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position that has `width` hashes from it on, one rolling hash of them."""
    count = max(len(hashes) - width + 1, 0)
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
    inverses = np.cumprod(np.full(count, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((before[width:] - before[:count]) * inverses)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive stretches of items whose sizes add up to at most `limit`. A larger item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches wherever `key` changes."""
    for batch in batches:
        for start, stop in pairwise(
            run_offsets(batch[key].to_numpy(zero_copy_only=False))
        ):
            yield batch[start:stop]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the ends of batches that are sorted by `key` so that no group is divided. Groups must be bounded."""
    held = []
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


class UnionFind:
    """Union-find over the numbers below `size`, so that a task hands on one link per node and not one per pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (apart := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[apart]]
            right = self.roots[right[apart]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(jumped := self.roots[self.roots], self.roots):
                self.roots = jumped

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """`left` and `right`: each of the `nodes` that is not a root, and its root."""
        joined = nodes != nodes[self.roots]
        return pa.record_batch(
            {"left": nodes[joined], "right": nodes[self.roots[joined]]}
        )
