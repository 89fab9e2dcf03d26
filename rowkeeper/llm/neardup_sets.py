"""Shingle sets of texts, and signatures by which similar sets meet.

Two sets are similar if their intersection has at least ``SIMILAR`` percent of
their union. Such sets differ in few elements, so if all elements are dealt to
more segments than that, the sets agree in at least one segment: its elements
in common, hashed, are a signature that both sets have.
"""

from __future__ import annotations

import functools
import math

import numpy as np

from rowkeeper.llm.texts import find_words, hash_spans, hash_windows, mix, sorted_order

SHINGLE_WORDS = 5
SIMILAR = 80
#: Size bands grow by the ratio of the smallest set to the largest that can be similar.
BAND = 100 / SIMILAR
#: More segments than the pigeonhole needs, so that a set may have some empty ones.
SPARE = 0.15
#: Deals of the elements: first without frequent ones, then of all, each with other segments.
DEALS = 5
SKETCH_WORDS = 8
#: Only the upper bits of a signature are used: equal lower bytes take no space in the shuffle.
#: The few signatures that meet by chance only cost a comparison.
SIGNATURE_BITS = 40


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a slice, and where those of each text begin.

    A shingle is five neighbouring words in lower case (A-Z), as a 64-bit hash;
    a text with fewer words has all of them as its only one, one without words none.
    """
    words = find_words(data, offsets)
    hashes = hash_spans(data, words.starts, words.ends, lower=True)
    sizes = np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    shingles = hash_windows(hashes, SHINGLE_WORDS)
    inside = text[:len(shingles)] == text[SHINGLE_WORDS - 1:] if len(shingles) else np.zeros(0, bool)
    found, of = [shingles[inside]], [text[:len(shingles)][inside]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        if len(short):
            whole = np.full(len(short), n, np.uint64)
            for k in range(n):
                whole = mix(whole) + hashes[words.first[short] + k]
            found.append(mix(whole))
            of.append(short)
    shingles, text = np.concatenate(found), np.concatenate(of)
    if len(found) > 1:
        order = np.argsort(text, kind="stable")
        shingles, text = shingles[order], text[order]
    # many short stretches sort faster than all at once
    first = np.searchsorted(text, np.arange(len(sizes) + 1)).tolist()
    for a, b in zip(first, first[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(sizes) + 1))


@functools.cache
def band_segments(band: int) -> tuple[int, int]:
    """The number of segments of a size band, and how many of a set's may be empty.

    The band holds sizes from ``BAND ** band`` on; sets of the band below may
    be similar to them. Similar sets of sizes a and b differ in at most
    (100 - SIMILAR) * (a + b) / (100 + SIMILAR) elements.
    """
    largest = math.ceil(BAND ** (band + 1) - 1e-9) - 1
    differ = (100 - SIMILAR) * 2 * largest // (100 + SIMILAR)
    spare = 1 + int(SPARE * differ)
    return differ + 1 + spare, spare


def bands_of(sizes: np.ndarray) -> np.ndarray:
    limits = np.array([math.ceil(BAND ** k - 1e-9) for k in range(120)])
    return np.searchsorted(limits, sizes, "right") - 1


def sums_of(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches, modulo 2 ** 64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def signatures(shingles: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set, and the set each belongs to.

    A set takes part in its own size band and the next. Similar sets agree in
    more segments than either may have empty, so one that isn't empty is among
    them. Sets with more empty segments take part in a further deal, the last
    of which uses empty segments too. Frequent elements are left out of the
    first deal: what many texts share then makes no signature of its own.
    """
    sizes = np.diff(first)
    out, owners = [], []
    rare = np.ones(len(shingles), bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        rare = frequent[at] != shingles
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for up in (0, 1):
        band = bands_of(np.maximum(sizes, 1)) + up
        segments, spare = np.array([band_segments(b) for b in band.tolist()]).reshape(-1, 2).T
        base = np.concatenate(([0], np.cumsum(segments)))
        todo = sizes > 0
        for deal in range(DEALS):
            use = todo[owner] & (rare if deal == 0 else True)
            values, of = shingles[use], owner[use]
            salt = mix(np.array([deal * 1000 + 1], np.uint64))
            place = (mix(values ^ salt) >> np.uint64(33)).astype(np.int64) % segments[of]
            spot = base[of] + place
            order = sorted_order(spot, int(base[-1]).bit_length())
            spot = spot[order]
            starts = np.flatnonzero(np.concatenate(([True], spot[1:] != spot[:-1]))) if len(spot) else spot
            content = sums_of(mix(values[order] + salt), np.append(starts, len(spot)))
            spot = spot[starts]
            of = np.searchsorted(base, spot, "right") - 1
            if deal == DEALS - 1:
                every = np.concatenate([np.arange(base[i], base[i + 1]) for i in np.flatnonzero(todo)] or [spot])
                all_content = np.zeros(len(every), np.uint64)
                all_content[np.searchsorted(every, spot)] = content
                spot, content = every, all_content
                of = np.searchsorted(base, spot, "right") - 1
            tag = (band[of] * DEALS + deal).astype(np.uint64) << np.uint64(32) | (spot - base[of]).astype(np.uint64)
            out.append(mix(content ^ mix(tag)) >> np.uint64(64 - SIGNATURE_BITS) << np.uint64(64 - SIGNATURE_BITS))
            owners.append(of)
            full = np.bincount(of, minlength=len(sizes))
            todo = todo & (segments - full > spare)
            if not todo.any():
                break
    return np.concatenate(out), np.concatenate(owners)


class FrequentShingles:
    """Counts the shingles of any number of sets in bounded memory, to find those that many sets have.

    When more than ``most`` different ones are held, all counts are lowered by
    that of the one in the middle, and those at zero go. So a count is never too
    high, and too low by at most twice the number of all shingles divided by ``most``.
    """

    def __init__(self, most: int = 1 << 18):
        self.most = most
        self.found, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.new: list[np.ndarray] = []

    def add(self, shingles: np.ndarray) -> None:
        self.new.append(shingles)
        if sum(map(len, self.new)) + len(self.found) > self.most:
            self._merge()
            if len(self.found) > self.most // 2:
                self.counts -= np.partition(self.counts, -(self.most // 2))[-(self.most // 2)]
                self._keep(1)

    def _merge(self) -> None:
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.new]), return_counts=True)
        self.new = []
        at = np.searchsorted(self.found, values)
        known = np.zeros(len(values), bool)
        inside = at < len(self.found)
        known[inside] = self.found[at[inside]] == values[inside]
        self.counts[at[known]] += counts[known]
        values, counts = np.concatenate((self.found, values[~known])), np.concatenate((self.counts, counts[~known]))
        order = np.argsort(values)
        self.found, self.counts = values[order], counts[order]

    def _keep(self, least: int) -> None:
        keep = self.counts >= least
        self.found, self.counts = self.found[keep], self.counts[keep]

    def result(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The shingles counted at least ``least`` times, and their counts."""
        self._merge()
        self._keep(least)
        return self.found, self.counts


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SKETCH_WORDS`` integers for each set: parities of 64 * SKETCH_WORDS groups of elements.

    Two sets differ in at least as many elements as their sketches in bits.
    """
    n, bits = len(first) - 1, 64 * SKETCH_WORDS
    owner = np.repeat(np.arange(n), np.diff(first))
    spot = owner * bits + (mix(shingles) >> np.uint64(40)).astype(np.int64) % bits
    odd = (np.bincount(spot, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)
