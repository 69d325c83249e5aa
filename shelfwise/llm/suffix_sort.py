"""Deep-shallow sorting of suffixes by their first bytes.

Most suffixes differ early. A multikey quicksort orders them, eight bytes as one
character: only runs that are equal so far go on to the next eight. Those still equal
at a shallow depth share long prefixes, over which such steps would be slow. They go
into blind tries, whose nodes hold just the length of the shared prefix and whose
branches hold one byte, so shared stretches are skipped. All tries grow level by
level at once.
"""

from __future__ import annotations

import numpy as np

#: Steps of eight bytes before the tries take over.
SHALLOW_STEPS = 3


def wide_characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number; bytes beyond the end are zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.zeros(len(data), np.uint64)
    for place in range(8):
        wide = wide << np.uint64(8) | padded[place : place + len(data)]
    return wide


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _equal_bytes(difference: np.ndarray) -> np.ndarray:
    """Leading zero bytes of numbers of eight bytes."""
    return sum((difference < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8)) + (difference == 0)


def _shared_prefix(wide: np.ndarray, one: np.ndarray, other: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of suffixes that agree in ``known`` bytes, up to ``depth``."""
    length = known.copy()
    going = np.flatnonzero(length < depth)
    while len(going):
        at = length[going]
        equal = _equal_bytes(wide[one[going] + at] ^ wide[other[going] + at])
        length[going] += equal
        going = going[(equal == 8) & (length[going] < depth)]
    return np.minimum(length, depth)


def _sort_by_tries(wide: np.ndarray, suffixes: np.ndarray, new: np.ndarray, known: int, depth: int) -> None:
    """Order runs of suffixes that agree in ``known`` bytes, in place; ``new`` marks where runs start."""
    places = np.arange(len(suffixes))
    shared = np.full(len(suffixes), known)
    unread = np.ones(len(suffixes), bool)
    while len(places):
        items = suffixes[places]
        node = np.cumsum(new[places]) - 1
        first = np.flatnonzero(new[places])
        # A node's suffixes are compared with one of them; those that keep it keep their lengths.
        if unread.any():
            leader = items[first[node[unread]]]
            shared[unread] = _shared_prefix(wide, items[unread], leader, shared[unread], depth)
        branch = np.minimum.reduceat(shared, first)[node]
        inner = branch < depth
        places, items, node, branch, shared = (part[inner] for part in (places, items, node, branch, shared))
        byte = wide[items + branch] >> np.uint64(56)
        order = np.lexsort((byte, node))
        items, byte, branch, shared = (part[order] for part in (items, byte, branch, shared))
        suffixes[places] = items
        child = _run_starts(node, byte)
        new[places] = child
        size = np.diff(np.append(np.flatnonzero(child), len(child)))
        open_ = np.repeat(size > 1, size)
        unread = (shared == branch)[open_]
        shared = np.where(shared == branch, branch + 1, shared)[open_]
        places = places[open_]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` that begin at ``starts`` by their first ``depth`` bytes.

    Returns the sorted starts and, for each, whether it differs from the one before it
    within these bytes. At least ``depth`` bytes must follow every start.
    """
    wide = wide_characters(data)
    suffixes, new = starts.copy(), np.arange(len(starts)) == 0
    places = np.arange(len(starts))
    steps = min(SHALLOW_STEPS, depth // 8)
    for step in range(steps):
        run = np.cumsum(new[places])
        character = wide[suffixes[places] + 8 * step]
        order = np.lexsort((character, run)) if step else np.argsort(character)
        suffixes[places] = suffixes[places][order]
        new[places] = _run_starts(run, character[order])
        size = np.diff(np.append(np.flatnonzero(new), len(new)))
        places = np.flatnonzero(np.repeat(size > 1, size))
    deep, deep_new = suffixes[places], new[places]
    _sort_by_tries(wide, deep, deep_new, 8 * steps, depth)
    suffixes[places], new[places] = deep, deep_new
    return suffixes, new
