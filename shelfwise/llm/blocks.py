"""Texts of an Arrow column as numpy arrays of bytes.

The scans of this package run over blocks of whole texts, about a megabyte
each: one byte array and the offset of every text in it. Work is then a few
array operations per block instead of Python steps per word, and memory
depends on the block, not on the batch. A longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows; a NULL counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def byte_classes(**kinds: int) -> np.ndarray:
    """A table from byte to class: ``letters``, ``digits``, ``marks``, ``other`` (beyond ASCII); white space is 0."""
    table = np.zeros(256, np.uint8)
    for code in range(33, 127):
        name = "letters" if chr(code).isalpha() else "digits" if chr(code).isdigit() else "marks"
        table[code] = kinds.get(name, 0)
    table[128:] = kinds.get("other", kinds.get("letters", 0))
    return table


def stretches(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches of one class within a text; class 0 only separates."""
    size = len(classes)
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.ones(size + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=change[1:size])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = classes[edges[:-1]] > 0
    return edges[:-1][inside], edges[1:][inside]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_powers["up"]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, the same wherever the stretch stands."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, across all texts of the block."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total = (total + words[place : place + count]) * np.uint64(_PRIME)
    return mix(total)
