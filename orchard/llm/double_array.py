"""Double-array tries: the children of all nodes interleaved in two arrays.

A node is a place in the arrays, its state.  The child of state s by code c is
``t = BASE[s] + c`` if ``CHECK[t]`` is s, and s has no such child otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TRIED = 1 << 16  # places looked at together


class DoubleArray(NamedTuple):
    """BASE and CHECK by state, and the state of every node that went in."""

    base: np.ndarray
    check: np.ndarray
    states: np.ndarray


def pack(parent: np.ndarray, code: np.ndarray) -> DoubleArray:
    """Pack the trie whose node k + 1 is the child of node ``parent[k]`` by ``code[k]``; node 0 is the root.

    Nodes with several children are placed first, those with most before the
    others, each at the first offset where all children find room.  Only
    children fill the gaps, so hardly a place stays empty.
    """
    order = np.lexsort((code, parent))
    owner, codes = parent[order], code[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    size = np.diff(np.append(first, len(owner)))
    used = np.zeros(len(code) + int(code.max(initial=0)) + 2, bool)
    used[0] = True  # the root's own
    place = np.zeros(len(code), np.int64)
    low = 1
    several = np.flatnonzero(size > 1)
    for group in several[np.argsort(-size[several], kind="stable")].tolist():
        own = slice(first[group], first[group] + size[group])
        reach = codes[own] - codes[own][0]
        while low < len(used) and used[low]:
            low += 1
        start, step = low, max(_TRIED // len(reach), 1)
        while True:
            if start + step + reach[-1] >= len(used):
                used = np.concatenate([used, np.zeros(step + int(reach[-1]) + len(used), bool)])
            free = start + np.flatnonzero(~used[start : start + step])
            fits = np.flatnonzero(~used[free[:, None] + reach].any(axis=1))
            if len(fits):
                place[own] = free[fits[0]] + reach
                used[place[own]] = True
                break
            start += step
    alone = first[size == 1]
    if len(alone) > np.count_nonzero(~used):
        used = np.concatenate([used, np.zeros(len(alone), bool)])
    place[alone] = np.flatnonzero(~used)[: len(alone)]

    states = np.zeros(len(code) + 1, np.int64)
    states[order + 1] = place
    n_states = int(place.max(initial=0)) + 1
    base, check = np.zeros(n_states, np.int64), np.full(n_states, -1)
    base[states[owner[first]]] = place[first] - codes[first]
    check[place] = states[owner]
    return DoubleArray(base, check, states)


def step(trie: DoubleArray, state: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The children of some states by some codes; -1 where there is none."""
    child = trie.base[state] + code
    inside = (child > 0) & (child < len(trie.check))
    return np.where(inside & (trie.check[np.where(inside, child, 0)] == state), child, -1)
