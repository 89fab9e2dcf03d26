"""A linear-chain conditional random field over word shapes, in numpy.

A word is seen only by its shape: how many digits it has, whether it has
letters, an at sign, dots, hyphens, and how it begins. The shape of a word and
of its two neighbours scores each label, pairs of neighbouring labels score
each other, and the best labels of a text are found by Viterbi's recursion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowkeeper.llm.texts import Words, find_words

#: Sizes of the shape's parts: digits, at sign, dots, letters, first character, hyphen.
PARTS = (8, 2, 4, 2, 4, 2)
SHAPES = int(np.prod(PARTS))
_DIGITS_UP_TO = np.array([0, 1, 2, 4, 8, 12, 19])

_FIRST = np.full(256, 3)
_FIRST[ord("0"):ord("9") + 1] = 0
_FIRST[[ord("+"), ord("(")]] = 1, 2
# two running sums hold five counts, each in bits of its own
_SUMS = np.zeros((2, 256), np.int64)
_SUMS[0, ord("0"):ord("9") + 1] = 1
_SUMS[0, ord(".")] = 1 << 21
_SUMS[0, ord("@")] = 1 << 42
_SUMS[1, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = 1
_SUMS[1, ord("-")] = 1 << 32


class Field(NamedTuple):
    """``shapes[k]``: label scores by the shape of the word before (0), itself (1), after (2)."""

    labels: list[str]
    shapes: np.ndarray
    pairs: np.ndarray


def shapes_of(words: Words) -> np.ndarray:
    """The shape of each word as one number."""
    counts = []
    for table in _SUMS:
        sums = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(table[words.data], out=sums[1:])
        counts.append(sums[words.ends] - sums[words.starts])
    digits, dots, ats = counts[0] & 0x1FFFFF, counts[0] >> 21 & 0x1FFFFF, counts[0] >> 42
    letters, hyphens = counts[1] & 0xFFFFFFFF, counts[1] >> 32
    first = _FIRST[words.data[words.starts]] if len(words.starts) else words.starts
    shape = np.searchsorted(_DIGITS_UP_TO, digits)
    for part, size in zip((ats > 0, np.minimum(dots, 3), letters > 0, first, hyphens > 0), PARTS[1:]):
        shape = shape * size + part
    return shape


def _scores(shapes: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Label scores of each word; no word stands beyond a text's ends."""
    out = weights[1][shapes]
    before, after = weights[0][shapes], weights[2][shapes]
    inner = np.ones(len(shapes) + 1, bool)
    inner[first] = False
    inner = inner[1:-1]
    out[1:] += before[:-1] * inner[:, None]
    out[:-1] += after[1:] * inner[:, None]
    return out


def decode(field: Field, words: Words) -> np.ndarray:
    """The best label number of each word; 0 means nothing.

    Where a word's own scores outweigh whatever its neighbours' labels could
    add, its label is 0 on every best path. The recursion runs over the
    stretches between such words, all of one length together.
    """
    n = len(words.starts)
    labels = np.zeros(n, np.int64)
    if not n:
        return labels
    scores, pairs = _scores(shapes_of(words), words.first, field.shapes), field.pairs
    swing = (pairs - pairs[:, :1]).max(axis=0) + (pairs - pairs[:1]).max(axis=1)
    open_ = (scores[:, 1:] + swing[1:] >= scores[:, :1]).any(axis=1)
    edge = np.zeros(n + 1, bool)
    edge[words.first] = True
    begins = np.flatnonzero(open_ & (edge[:-1] | ~np.concatenate(([False], open_[:-1]))))
    ends = np.flatnonzero(open_ & (edge[1:] | ~np.concatenate((open_[1:], [False])))) + 1
    lengths = ends - begins
    for length in np.unique(lengths):
        at = begins[lengths == length]
        best = scores[at] + pairs[0]
        back = np.zeros((length, len(at), len(pairs)), np.int8)
        for k in range(1, length):
            through = best[:, :, None] + pairs
            back[k] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[at + k]
        label = (best + pairs[:, 0]).argmax(axis=1)
        for k in range(length - 1, -1, -1):
            labels[at + k] = label
            label = back[k][np.arange(len(at)), label]
    return labels


def _parts_of(shapes: np.ndarray) -> np.ndarray:
    """Each shape's parts as zeros and ones."""
    columns, rest = [], shapes
    for size in reversed(PARTS):
        columns.append(np.eye(size)[rest % size])
        rest = rest // size
    return np.concatenate(columns, axis=-1)


def train(texts: list[bytes], labels: list[list[int]], names: list[str], steps: int = 250, rate: float = 0.3,
          decay: float = 1e-4) -> Field:
    """Fit the field to labelled texts by maximum likelihood.

    ``labels[i]`` has a label number for each word of ``texts[i]``; label 0 is
    none. Texts of the same shapes and labels are counted instead of repeated.
    """
    n_labels, longest = len(names), max([1, *map(len, labels)])
    rows = np.full((len(texts), 2, longest), -1)
    for i, text in enumerate(texts):
        words = find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        rows[i, 0, :len(labels[i])] = shapes_of(words)
        rows[i, 1, :len(labels[i])] = labels[i]
    rows, counts = np.unique(rows, axis=0, return_counts=True)
    weight = np.sqrt(counts)[:, None]  # frequent shapes count more, but don't drown rare ones
    weight /= max(1.0, weight.sum())
    shapes, wanted = rows[:, 0], rows[:, 1]
    here = shapes >= 0
    parts = np.where(here[:, :, None], _parts_of(np.maximum(shapes, 0)), 0.0)
    none = np.zeros_like(parts[:, :1])
    seen = np.concatenate((np.concatenate((none, parts[:, :-1]), 1), parts, np.concatenate((parts[:, 1:], none), 1)), 2)
    seen *= here[:, :, None]
    target = np.where(here[:, :, None], np.eye(n_labels)[np.maximum(wanted, 0)], 0.0)
    # beyond the last word the label is none, as before the first
    outside = np.where(here[:, :, None], 0.0, np.where(np.arange(n_labels) == 0, 0.0, -1e9))
    full = np.concatenate((np.eye(n_labels)[:1][None].repeat(len(rows), 0),
                           np.where(here[:, :, None], target, np.eye(n_labels)[0]),
                           np.eye(n_labels)[:1][None].repeat(len(rows), 0)), 1)
    pairs_wanted = np.einsum("b,bti,btj->ij", weight[:, 0], full[:, :-1], full[:, 1:])

    params = [np.zeros((seen.shape[2], n_labels)), np.zeros((n_labels, n_labels))]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        unit, pairs = params
        scores = seen @ unit + outside
        forward, norm = np.empty_like(scores), np.exp(pairs)
        state = np.eye(n_labels)[:1].repeat(len(rows), 0)
        lifted = np.exp(scores - scores.max(axis=2, keepdims=True))
        for t in range(longest):
            state = (state @ norm) * lifted[:, t]
            forward[:, t] = state = state / state.sum(axis=1, keepdims=True)
        backward = np.empty_like(scores)
        backward[:, -1] = state = norm[:, 0][None].repeat(len(rows), 0)
        for t in range(longest - 2, -1, -1):
            state = (lifted[:, t + 1] * state) @ norm.T
            backward[:, t] = state = state / state.sum(axis=1, keepdims=True)
        each = forward * backward
        each /= each.sum(axis=2, keepdims=True)
        left = np.concatenate((np.eye(n_labels)[:1][None].repeat(len(rows), 0), forward), 1)
        right = np.concatenate((lifted * backward, np.eye(n_labels)[:1][None].repeat(len(rows), 0)), 1)
        both = left[:, :, :, None] * norm * right[:, :, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        slopes = [np.einsum("bt,btf,btl->fl", weight * here, seen, target - each) - decay * unit,
                  pairs_wanted - np.einsum("b,btij->ij", weight[:, 0], both) - decay * pairs]
        for p, slope, mean, square in zip(params, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    table = np.stack([_parts_of(np.arange(SHAPES)) @ w for w in np.split(params[0], 3)])
    return Field(names, table, params[1])
