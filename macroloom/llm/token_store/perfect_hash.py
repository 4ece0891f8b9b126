"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into groups of two on average. Each group stores a pilot: a value that, hashed with
the group's keys, maps them to slots without collisions. As a result, n keys fill exactly n slots,
and a key's slot is computed from a single pilot without probing.
"""

from __future__ import annotations

import itertools

import numpy as np

from macroloom.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<u4")
_KEYS_PER_GROUP = 2
# Single-key groups need no hashing: when this bit is set, the pilot stores the slot directly.
_DIRECT_SLOT_FLAG = 2**31


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit fingerprint for each 64-bit key. Distinct keys never collide."""
    return splitmix64(keys)


def group_count(size: int) -> int:
    """Return the number of groups, and therefore pilots, for a table of `size` keys."""
    return size // _KEYS_PER_GROUP + 1


def assign_groups(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Return the group index of each fingerprint in a table of `size` keys."""
    return (fingerprints % group_count(size)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, size: int
) -> np.ndarray:
    """Compute each fingerprint's slot from its group's pilot. Unknown keys get arbitrary slots."""
    hashed = splitmix64(fingerprints ^ splitmix64(pilots)) % size
    return np.where(
        pilots >= _DIRECT_SLOT_FLAG, pilots ^ _DIRECT_SLOT_FLAG, hashed
    ).astype(np.int64)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots for distinct fingerprints, placing large groups first while most slots are free."""
    size = len(fingerprints)
    if len(np.unique(fingerprints)) < size:
        raise ValueError("the keys of a perfect hash must differ")
    groups = assign_groups(fingerprints, size)
    group_sizes = np.bincount(groups, minlength=group_count(size))
    group_starts = np.cumsum(group_sizes) - group_sizes
    grouped = fingerprints[np.argsort(groups)]
    pilots = np.zeros(len(group_sizes), PILOT_DTYPE)
    occupied = np.zeros(size, bool)
    for group_size in range(group_sizes.max(), 1, -1):
        pending = np.flatnonzero(group_sizes == group_size)
        for pilot in itertools.count():
            if not len(pending):
                break
            keys = grouped[group_starts[pending, None] + np.arange(group_size)]
            slots = compute_slots(keys, np.array([pilot], PILOT_DTYPE), size)
            is_first = np.zeros(slots.size, bool)
            is_first[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            pilots[pending[collision_free]], occupied[slots[collision_free]] = (
                pilot,
                True,
            )
            pending = pending[~collision_free]
    pilots[group_sizes == 1] = np.flatnonzero(~occupied) + _DIRECT_SLOT_FLAG
    return pilots
