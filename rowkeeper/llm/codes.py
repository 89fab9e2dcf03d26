"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The parts of a batch that differ are put in order, so that they form a trie
over their components. The walk goes down this trie depth first and carries,
for the beginning that parts share, its distances to all entries: what many
parts have in common is computed once. At the leaves the nearest entry is
known, and its sums grow by the part as often as it occurs. Only these sums
leave a task, so no vector moves between machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import bounded_broadcast, cut_lineage

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Whole components beyond this, on either side, count as this; sums of squares so fit 64 bits.
LARGEST = 1 << 24
#: Leaves below one node of the trie that are finished together, a level at a time.
TOGETHER = 4_096
#: Vectors looked at together.
BATCH = 16_384
#: Most labels whose sums are sent to every task; more are joined by a shuffle.
MAX_LABELS = 200_000


class Nearest(NamedTuple):
    """For each leaf the number of its nearest entry and the squared distance."""

    entry: np.ndarray
    error: np.ndarray


def walk(leaves: np.ndarray, entries: np.ndarray) -> Nearest:
    """The nearest entry of each of the different ``leaves``, which are in lexicographic order.

    Of equally near entries the first counts.
    """
    out = Nearest(np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64))
    stack = [(0, len(leaves), 0, np.zeros((1, len(entries)), np.int64))]
    while stack:
        begin, end, depth, far = stack.pop()
        if end - begin > TOGETHER and depth < leaves.shape[1]:
            column = leaves[begin:end, depth]
            starts = begin + np.flatnonzero(np.diff(column, prepend=column[0] - 1))
            for a, b in zip(starts[::-1], [end, *starts[:0:-1]]):
                stack.append((a, b, depth + 1, far + (leaves[a, depth] - entries[:, depth]) ** 2))
            continue
        node = np.zeros(end - begin, np.int64)  # of each leaf, among those of its level
        for level in range(depth, leaves.shape[1]):
            column = leaves[begin:end, level]
            new = np.ones(end - begin, bool)
            new[1:] = (column[1:] != column[:-1]) | (node[1:] != node[:-1])
            far = far[node[new]] + (column[new, None] - entries[:, level]) ** 2
            node = np.cumsum(new) - 1
        nearest = far.argmin(axis=1)
        out.entry[begin:end], out.error[begin:end] = nearest[node], far[np.arange(len(far)), nearest][node]
    return out


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, one row each, zeros behind short ones."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    flat = np.clip(flat, -LARGEST, LARGEST).astype(np.int64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _parts(values: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the different parts in order, which one each vector has, and how often each occurs."""
    for part in np.split(values, n, axis=1):
        order = np.lexsort(part.T[::-1])
        new = np.ones(len(part), bool)
        new[1:] = (part[order[1:]] != part[order[:-1]]).any(axis=1)
        own = np.empty(len(part), np.int64)
        own[order] = np.cumsum(new) - 1
        yield part[order[new]], own, np.bincount(own, minlength=int(new.sum()))


def _batches(batches: Iterator[pa.RecordBatch], at: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            piece = batch.slice(start, BATCH)
            yield piece, _whole(piece.column(at), width)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    n, k, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n, k, size + 1), np.int64)
        for _, values in _batches(batches, 0, n * size):
            for i, (leaves, _, times) in enumerate(_parts(values, n)):
                found = walk(leaves, books[i]).entry
                np.add.at(sums[i], found, np.column_stack([leaves * times[:, None], times]))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    # one number for each component and count of each entry, however many vectors there are
    totals = vectors.select("vector").mapInArrow(add_up, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect()
    sums = np.zeros((n, k, size + 1), np.int64)
    for at, total in totals:
        sums.ravel()[at] = total
    times = sums[:, :, size:]
    return np.where(times > 0, sums[:, :, :size] // np.maximum(times, 1), books)


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of all vectors by codebooks learned from all of them.

    Vectors are cut into ``parts`` equal parts. The codebook of a part
    position (at most 256 entries) begins with that part of the vectors with the smallest keys,
    and is improved ``rounds`` times. Returns per vector: the key, ``code``
    (two hexadecimal digits for each part), ``error`` (squared distance to
    what the code stands for), ``label_error`` (errors summed over equal
    labels, null being one) and ``codebooks_sha256`` (a digest of all
    entries, for a check that two tables of codes belong together).

    Rows whose vector is null or holds null or non-finite components are left
    out. Shorter vectors count as filled up with zeros, as do all if their
    length isn't a multiple of ``parts``. Rows that share a key stay apart;
    where they are among the first, the smaller vector comes first. An empty
    table gives an empty result.
    """
    sound = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = rows.where(sound).select(F.col(vector).alias("vector"), F.col(key).alias("key"), F.col(label).alias("label"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-longest // parts))
    first = [r["vector"] for r in kept.select("key", "vector").orderBy("key", "vector").limit(entries).collect()]
    books = _whole(pa.array(first, pa.list_(pa.float64())), parts * size).reshape(-1, parts, size).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _improved(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _batches(batches, 0, parts * size):
            codes, errors = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for i, (leaves, own, _) in enumerate(_parts(values, parts)):
                found = walk(leaves, books[i])
                codes[:, i] = found.entry[own]
                errors += found.error[own]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                              pa.array(errors)], ["key", "label", "code", "error"])

    kinds = {c: kept.schema[c].dataType.simpleString() for c in ("key", "label")}
    coded = cut_lineage(kept.mapInArrow(encode, f"key {kinds['key']}, label {kinds['label']}, code string, error bigint"))
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(bounded_broadcast(sums, MAX_LABELS), F.col("label").eqNullSafe(F.col("_label"))) \
        .select(F.col("key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
