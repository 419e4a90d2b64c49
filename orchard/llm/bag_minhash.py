"""BagMinHash: signatures of multisets whose collision rate is their weighted Jaccard similarity.

Every element carries Poisson processes over its weight axis.  The axis is cut
into doubling intervals (0, 1], (1, 2], (2, 4], (4, 8] ...; the process of an
interval runs at a rate equal to its length and gives each of its points a
time, a weight inside the interval and one of the signature's registers.  An
element that occurs c times owns the points at weights up to c, and a register
keeps the earliest point owned by any element.  Points come in order of time,
so an element is dropped as soon as its next point is later than every
register; most elements cost one random number.

Two multisets agree in a register with a probability of (sum of the lesser
counts) / (sum of the greater counts).
"""

from __future__ import annotations

import numpy as np

from orchard.llm.hashing import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_elements(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set index, element, count) of the distinct elements of each set; sorts ``hashes`` in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(new)
    owner = np.searchsorted(bounds, at, "right") - 1
    return owner, hashes[at], np.diff(np.append(at, len(hashes)))


def signatures(owner: np.ndarray, element: np.ndarray, count: np.ndarray, n_sets: int, registers: int) -> np.ndarray:
    """One row of ``registers`` 64-bit values for each set; an empty set has all ones."""
    # One process for each element and each weight interval that its count reaches.
    level = np.zeros(len(element), np.int64)
    parts = [(owner, element, count, level)]
    k = 1
    while (more := count > (1 << (k - 1))).any():
        parts.append((owner[more], element[more], count[more], np.full(int(more.sum()), k)))
        k += 1
    owner, element, count, level = (np.concatenate(x) for x in zip(*parts))
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)  # the interval is (low, low + length]
    length = np.maximum(low, 1)
    seed = mix(element + level.astype(np.uint64) * _STEP)

    earliest = np.full((n_sets, registers), np.inf)
    flat = earliest.reshape(-1)
    time = np.zeros(len(seed))
    while len(owner):
        seed = seed + _STEP
        draw = mix(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / length
        choice = mix(draw ^ _STEP)
        register = (choice >> np.uint64(32)).astype(np.int64) % registers
        weight = low + 1 + (choice & np.uint64(0xFFFFFFFF)).astype(np.int64) % length
        owned = weight <= count
        np.minimum.at(flat, owner[owned] * registers + register[owned], time[owned])
        alive = time < earliest.max(axis=1)[owner]
        owner, count, low, length = owner[alive], count[alive], low[alive], length[alive]
        seed, time = seed[alive], time[alive]
    return np.where(np.isinf(earliest), np.nan, earliest).view(np.uint64)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each run of ``rows`` registers; the band's number is part of it."""
    n, registers = signature.shape
    grouped = signature.reshape(n, registers // rows, rows)
    total = np.broadcast_to(np.arange(registers // rows, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(rows):
        total = mix(total * _STEP + grouped[:, :, k])
    return total
