"""Per-partition merging of the shortest-path searches that reach each account.

A bundle is one row holding all searches for an account or edge: an `id`, the searches' random ranks (`draws`), and
further columns with one value per rank. Arrays are packed as binary, eight bytes per value, and are opaque to Spark.
Both merges expect bundles sorted by `id` and hold one Arrow batch at a time, however many bundles an account receives.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RANDOM_RANK_RANGE = 2.0**63
BYTES_PER_VALUE = 8

ARRIVALS_SCHEMA = "id long, held binary, draws binary, routes binary, weights binary"
DEPENDENCIES_SCHEMA = "id long, draws binary, weighted binary, plain binary, total double, inflation double"

# Unpacked bundles: column arrays with one entry per (id, rank) pair.
Searches = dict[str, np.ndarray]


def merge_bundles(
    merge: Callable[[Searches], Searches],
    finish: Callable[[Searches], pa.RecordBatch],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge bundles into one row per `id`. A batch's last id may span batches, so its partial result carries over."""
    carryover = None
    for batch in batches:
        searches = _unpack_searches(batch)
        if carryover:
            searches = {
                name: np.concatenate([carryover[name], values])
                for name, values in searches.items()
            }
        merged = merge(searches)
        num_complete = np.searchsorted(merged["id"], batch["id"][-1].as_py())
        carryover = _take(merged, slice(num_complete, None))
        if num_complete:
            yield finish(_take(merged, slice(num_complete)))
    if carryover and len(carryover["id"]):
        yield finish(carryover)


def as_origins(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the initial state, in which each `id`'s sketch holds only its own rank (`draw`)."""
    starts = np.arange(len(batch))
    ranks = _pack_binary(batch["draw"].to_numpy(), starts)
    ones = _pack_binary(np.ones(len(batch)), starts)
    return pa.record_batch(
        {
            "id": batch["id"],
            "held": ranks,
            "draws": ranks,
            "routes": ones,
            "weights": ones,
        }
    )


def lowest_draws(size: int, searches: Searches) -> Searches:
    """Keep each id's `size + 1` lowest ranks and sum their path counts (`routes`). Previously seen ranks get 0."""
    searches, starts = _sort_by_id_and_draw(searches)
    path_counts = np.where(
        np.minimum.reduceat(searches["routes"], starts),
        np.add.reduceat(searches["routes"], starts),
        0,
    )
    merged = _take(searches, starts) | {"routes": path_counts}
    id_starts, counts = _find_runs(merged["id"])
    return _take(merged, np.arange(len(starts)) - np.repeat(id_starts, counts) <= size)


def as_arrivals(size: int, searches: Searches) -> pa.RecordBatch:
    """Pack each id's current sketch (`held`) and its newly added ranks, with their path counts and weights.

    The rank after the `size` lowest estimates the sampling probability, and the weight is its inverse.
    """
    starts, counts = _find_runs(searches["id"])
    last_indices = starts + counts - 1
    is_full = counts > size
    weights = np.repeat(
        RANDOM_RANK_RANGE
        / np.where(is_full, searches["draws"][last_indices], RANDOM_RANK_RANGE),
        counts,
    )
    weights[last_indices[is_full]] = 0
    new_indices = np.flatnonzero(searches["routes"])
    columns = {
        "id": searches["id"][starts],
        "held": _pack_binary(searches["draws"], starts),
    }
    arrivals = {
        "draws": searches["draws"],
        "routes": searches["routes"],
        "weights": weights,
    }
    new_starts = np.searchsorted(new_indices, starts)
    return pa.record_batch(
        columns
        | {
            name: _pack_binary(values[new_indices], new_starts)
            for name, values in arrivals.items()
        }
    )


def own_draws(searches: Searches) -> Searches:
    """Sum incoming dependencies for the ranks where an id has nonzero `routes`. The id's own bundle must come first."""
    searches, starts = _sort_by_id_and_draw(searches)
    reducers = {
        "routes": np.maximum,
        "weights": np.maximum,
        "weighted": np.add,
        "plain": np.add,
    }
    merged = {
        name: (
            reducers[name].reduceat(values, starts)
            if name in reducers
            else values[starts]
        )
        for name, values in searches.items()
    }
    return _take(merged, merged["routes"] > 0)


def as_dependencies(hops: int, searches: Searches) -> pa.RecordBatch:
    """Pack the per-path dependencies to propagate back, each id's `total`, and its largest per-search `inflation`."""
    starts, _ = _find_runs(searches["id"])
    path_counts = searches["routes"]
    weights = searches["weights"]
    weighted = path_counts * searches["weighted"]
    unweighted = path_counts * searches["plain"]
    return pa.record_batch(
        {
            "id": searches["id"][starts],
            "draws": _pack_binary(searches["draws"], starts),
            "weighted": _pack_binary((weights / hops + weighted) / path_counts, starts),
            "plain": _pack_binary(
                (np.sign(weights) / hops + unweighted) / path_counts, starts
            ),
            "total": hops * np.add.reduceat(weighted, starts),
            "inflation": hops * np.maximum.reduceat(weighted - unweighted, starts),
        }
    )


def as_bundles(searches: Searches) -> pa.RecordBatch:
    """Repack partially merged searches in the input format so they can be merged again."""
    starts, _ = _find_runs(searches["id"])
    return pa.record_batch(
        {
            name: values[starts] if name == "id" else _pack_binary(values, starts)
            for name, values in searches.items()
        }
    )


def _unpack_searches(batch: pa.RecordBatch) -> Searches:
    """Decode the binary columns into flat NumPy arrays, filling nulls with zeros."""
    counts = pc.binary_length(batch["draws"]).to_numpy() // BYTES_PER_VALUE
    searches = {"id": np.repeat(batch["id"].to_numpy(), counts)}
    for name in batch.schema.names[1:]:
        values = searches[name] = np.zeros(
            counts.sum(), np.int64 if name == "draws" else np.float64
        )
        is_valid = np.repeat(
            batch[name].is_valid().to_numpy(zero_copy_only=False), counts
        )
        values[is_valid] = np.frombuffer(
            b"".join(batch[name].drop_null().to_numpy(zero_copy_only=False)),
            values.dtype,
        )
    return searches


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * BYTES_PER_VALUE).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _sort_by_id_and_draw(searches: Searches) -> tuple[Searches, np.ndarray]:
    """Return the searches sorted by id and rank, and the start index of each (id, rank) group."""
    starts, counts = _find_runs(searches["id"])
    group_ids = np.repeat(
        np.arange(len(starts), dtype=np.min_scalar_type(len(starts))), counts
    )
    rank_order = np.argsort(searches["draws"])
    searches = _take(
        searches, rank_order[np.argsort(group_ids[rank_order], kind="stable")]
    )
    return searches, _find_runs(searches["id"], searches["draws"])[0]


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(
        np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))
    )
    return starts, np.diff(starts, append=len(keys[0]))


def _take(searches: Searches, indexer: np.ndarray | slice) -> Searches:
    return {name: values[indexer] for name, values in searches.items()}
