"""Simple-8b: runs of small integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how many bits
each takes; the other 60 bits hold the values, first value lowest.  A value of
more than 60 bits is an escape: its word has selector 0 and holds the value's
place in a list of escaped values.

Values are coded in blocks of ``BLOCK`` values.  Every block starts a new word
and ``offsets`` names it, so blocks can be found and decoded without the ones
before them, and all blocks are packed and unpacked side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024

# Values in a word, by selector 1 to 14; each value has 60 // count bits.
_COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
_BITS = 60 // _COUNTS


class Packed(NamedTuple):
    """Coded values: words, each block's first word, escaped values and the number of values."""

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray
    n_values: int


_PART_WIDTHS = np.array([x.bit_length() for x in range(1 << 16)], np.uint8)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs (0 for 0), looked up 16 bits at a time."""
    width = _PART_WIDTHS[values & np.uint64(0xFFFF)]
    for shift in (16, 32, 48):
        more = np.flatnonzero(values >> np.uint64(shift))
        if not len(more):
            break
        width[more] = _PART_WIDTHS[(values[more] >> np.uint64(shift)) & np.uint64(0xFFFF)]
        width[more] += np.where(width[more] > 0, np.uint8(shift), np.uint8(0))
    return width


def pack(values: np.ndarray) -> Packed:
    """Code unsigned integers of up to 64 bits."""
    values = np.ascontiguousarray(values, np.uint64)
    n_blocks = -(-len(values) // BLOCK)
    # Zeros after each block let its last word reach past the end.
    padded = np.zeros((n_blocks, BLOCK + 60), np.uint64)
    full = np.zeros(n_blocks * BLOCK, np.uint64)
    full[: len(values)] = values
    padded[:, :BLOCK] = full.reshape(n_blocks, BLOCK)
    flat = padded.reshape(-1)

    # The selector with the most values that fits at each place; 0 where none does.
    width = _widths(flat)
    held = np.zeros(len(flat), np.uint8)  # 15 - selector, the greater the more values a word holds
    widest, reach = width.copy(), 1
    for choice in range(14, 0, -1):
        count = int(_COUNTS[choice])
        while reach < count:
            step = min(reach, count - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        np.maximum(held, (widest <= _BITS[choice]) * np.uint8(15 - choice), out=held)
    selector = np.where(held > 0, np.uint8(15) - held, np.uint8(0))

    # Walk all blocks at once, a word at a time.
    ends = np.full(n_blocks, BLOCK)
    if n_blocks:
        ends[-1] = len(values) - (n_blocks - 1) * BLOCK
    at, alive = np.zeros(n_blocks, np.int64), np.arange(n_blocks)
    steps = []
    while len(alive):
        place = alive * (BLOCK + 60) + at[alive]
        steps.append(place)
        at[alive] += _COUNTS[selector[place]]
        alive = alive[at[alive] < ends[alive]]
    places = np.sort(np.concatenate(steps)) if steps else np.zeros(0, np.int64)

    chosen = selector[places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen[chosen > 0]).tolist():
        own = np.flatnonzero(chosen == choice)
        start, bits = places[own], int(_BITS[choice])
        total = np.zeros(len(own), np.uint64)
        for k in range(int(_COUNTS[choice])):
            total |= flat[start + k] << np.uint64(k * bits)
        words[own] |= total
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    offsets = np.searchsorted(places, np.arange(n_blocks) * (BLOCK + 60))
    return Packed(words, offsets.astype(np.uint32), flat[places[escaped]], len(values))


def unpack(packed: Packed) -> np.ndarray:
    """The values that ``pack`` was given."""
    words, offsets, escapes, n_values = packed
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = _COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    start = before - before[offsets[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n_values)
    values = np.zeros(n_values, np.uint64)
    for choice in np.unique(selector).tolist():
        own = np.flatnonzero(selector == choice)
        if choice == 0:
            values[start[own]] = escapes[words[own].astype(np.int64)]
            continue
        bits = int(_BITS[choice])
        mask = np.uint64((1 << bits) - 1)
        for k in range(int(_COUNTS[choice])):
            inside = start[own] + k < end[own]
            values[start[own][inside] + k] = (words[own][inside] >> np.uint64(k * bits)) & mask
    return values
