"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Maps `n` distinct keys, each a pair of 64-bit integers, one-to-one onto slots 0 to `n - 1`. A first hash assigns
about two keys to each bin. A bin's pilot is the salt of a second hash that maps its keys to free slots or, for
a single-key bin, the bitwise complement of the slot itself. Unknown keys also map to a slot, so callers must
compare the result of `compute_fingerprints` with the fingerprint stored in that slot.
"""

import numpy as np

from ledgerloom.llm.support.arrays import mix64

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BIN = 2
BIN_SALT, FINGERPRINT_SALT = -2, -3


def bin_count(num_keys: int) -> int:
    return num_keys // KEYS_PER_BIN + 1


def compute_bins(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bin index of each key in a table of `num_keys` keys."""
    return (_hash(keys, BIN_SALT) % bin_count(num_keys)).astype(np.int64)


def compute_slots(
    keys: np.ndarray, pilots: np.ndarray | int, num_keys: int
) -> np.ndarray:
    """Return the slot of each key, given the pilot of its bin."""
    return np.where(
        pilots < 0, ~pilots, (_hash(keys, pilots) % num_keys).astype(np.int64)
    )


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return _hash(keys, FINGERPRINT_SALT)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for each bin, largest bins first, testing each candidate on all bins of the same size at once."""
    num_keys = len(keys)
    if len(np.unique(keys, axis=0)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    bin_ids = compute_bins(keys, num_keys)
    bin_sizes = np.bincount(bin_ids, minlength=bin_count(num_keys))
    sorted_indices = np.argsort(bin_ids, kind="stable")
    pilots = np.zeros(len(bin_sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)
    for bin_size in range(bin_sizes.max(), 1, -1):
        pending = sorted_indices[
            bin_sizes[bin_ids[sorted_indices]] == bin_size
        ].reshape(-1, bin_size)
        pilot = 0
        while len(pending):
            candidate_slots = compute_slots(keys[pending.ravel()], pilot, num_keys)
            is_first_occurrence = np.zeros(len(candidate_slots), bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            is_collision_free = (
                (is_first_occurrence & ~is_occupied[candidate_slots])
                .reshape(-1, bin_size)
                .all(axis=1)
            )
            is_occupied[candidate_slots.reshape(-1, bin_size)[is_collision_free]] = True
            pilots[bin_ids[pending[is_collision_free, 0]]] = pilot
            pending = pending[~is_collision_free]
            pilot = pilot + 1
    pilots[bin_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots


def _hash(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    return mix64(mix64(keys[:, 0], salt), keys[:, 1])
