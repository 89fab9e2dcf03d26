"""Words of whole Arrow text columns as numpy arrays, without a Python step per word.

A word is a run of bytes outside blank, tab, line feed, vertical tab, form
feed and carriage return. Positions are byte positions in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together; bounds the memory of a task.
SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20260101)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of some consecutive texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        have = np.full(n, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sorted_order(values: np.ndarray, bits: int) -> np.ndarray:
    """The order that sorts integers below ``2 ** bits``, equal ones as they come.

    Values are sorted with their places in the lower bits, if these fit: that is much faster than ``argsort``.
    """
    place = len(values).bit_length()
    if bits + place > 64:
        return np.argsort(values, kind="stable")
    keys = values.astype(np.uint64) << np.uint64(place) | np.arange(len(values), dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64((1 << place) - 1)).astype(np.int64)


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last row, exclusive, of slices of at most ``SLICE_BYTES`` or one longer text."""
    row = 0
    while row < len(offsets) - 1:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, upto
        row = upto


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, the UTF-8 bytes and the text offsets of slices of a text column.

    A null text counts as empty. A slice holds whole texts of at most
    ``SLICE_BYTES`` together, or one longer text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for row, upto in slices(offsets):
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Where the words of each text lie."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = solid[cuts + 1]
    stops[cuts - 1] = solid[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, in order and apart; ``lower`` takes A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    table, at = _BYTE_LOWER if lower else _BYTE, 0
    while at < len(out):
        # windows end between spans, so that one long text needs no more memory than many short ones
        begin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        n = int(ends[upto - 1] - begin)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[begin:begin + n]] * _powers_of(_BASE, n), out=sums[1:])
        s, e = starts[at:upto] - begin, ends[at:upto] - begin
        out[at:upto] = mix((sums[e] - sums[s]) * _powers_of(pow(_BASE, -1, 1 << 64), max(n, 1))[np.minimum(s, n - 1)])
        at = upto
    return out


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks lie in each text."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring words (of one array, over text borders too)."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)
