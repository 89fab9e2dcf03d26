"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Sets that share a signature (see ``neardup_sets``) are candidates. Neighbours
among the holders of a signature are compared first: small sketches rule out
most pairs, and the rest are compared exactly. Where a signature has many
holders that are not all connected by then, its holders are compared in blocks
by their sketches, but only across connected groups. So no pair within a large
group of copies is formed, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm import neardup_sets as sets
from rowkeeper.llm.texts import mix, slices, sorted_order, text_slices
from rowkeeper.operators.graph import linked_groups
from rowkeeper.session import bounded_broadcast, cut_lineage

#: A shingle is frequent if one in so many texts has it, and at least so many texts.
#: What is found changes the work, never the result.
ONE_IN, FREQUENT = 1_000, 5
#: Holders of one signature that are all compared with each other at once.
FEW = 8
#: Holders in one block, where a signature has more.
BLOCK = 2_048
#: Upper bits of a set's hash that move with its signatures. All sets with a mark
#: stand for it later, so sets that share one only cost comparisons.
MARK_BITS = 32
#: Signatures packed together, those expected in one range, and those held before their holders meet.
PACKED, IN_RANGE, HELD = 1 << 20, 1 << 18, 1 << 22
#: Texts whose keys are sent to all executors, so that only these texts are read again;
#: with more, they are found by a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000

SKETCH = [f"s{i}" for i in range(sets.SKETCH_WORDS)]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(docs: DataFrame) -> DataFrame:
    """For each document its number of shingles, a hash of its set and the set's sketch.

    Rows with ``held`` are no documents, but one for each task: the shingles that
    several of its texts have, and in ``times`` how many. So texts are read once for both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, columns = sets.FrequentShingles(), ["key", "n", "set", *SKETCH, "held", "times"]
        numbers = pa.list_(pa.int64())
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                shingles, first = sets.shingle_sets(data, offsets)
                counted.add(shingles)
                n = len(first) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(first)), _signed(sets.sums_of(mix(shingles), first)),
                     *map(pa.array, sets.sketches(shingles, first).T), pa.nulls(n, numbers), pa.nulls(n, numbers)], columns)
            kind = batch.schema.field(0).type
        found, held = counted.result(2)
        if len(found):
            none, whole = pa.nulls(1, pa.int64()), pa.array([0, len(found)], pa.int32())
            lists = [pa.ListArray.from_arrays(whole, x) for x in (_signed(found), pa.array(held))]
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), none, none, *[none] * len(SKETCH), *lists], columns)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(
        run, f"key {kind}, n bigint, set bigint, " + ", ".join(f"{s} bigint" for s in SKETCH) + ", held array<bigint>, times array<bigint>")


def _frequent_shingles(described: DataFrame) -> np.ndarray:
    """The shingles that many of all texts have, in order."""
    least = max(FREQUENT, described.where("held IS NULL").count() // ONE_IN)
    found = described.where("held IS NOT NULL").select(F.inline(F.arrays_zip("held", "times"))) \
        .groupBy("held").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return np.sort(found.select("held").toPandas()["held"].to_numpy(np.int64).view(np.uint64))


def _signatures(docs: DataFrame, frequent: np.ndarray, ranges: int) -> DataFrame:
    """The signatures of all sets with the sets' marks, packed by range of signatures; equal sets of a task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting = np.zeros(0, np.uint64), []
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                shingles, first = sets.shingle_sets(data, offsets)
                hashes = sets.sums_of(mix(shingles), first)
                new = np.zeros(len(hashes), bool)
                new[np.unique(hashes, return_index=True)[1]] = True
                new &= ~np.isin(hashes, seen)
                seen = np.union1d(seen, hashes)
                found, owner = sets.signatures(shingles, first, frequent)
                keep = new[owner]
                waiting.append((found[keep], hashes[owner[keep]] >> np.uint64(64 - MARK_BITS)))
                if sum(len(x) for x, _ in waiting) >= PACKED:
                    yield _pack(waiting, ranges)
                    waiting = []
        if waiting:
            yield _pack(waiting, ranges)

    return docs.select("text").mapInArrow(run, "range int, packed binary")


def _pack(found: list[tuple[np.ndarray, np.ndarray]], ranges: int) -> pa.RecordBatch:
    """Signatures in order, each as its distance from the one before, and their marks: one row for each range.

    Bytes of one place stand together, as the upper ones of the distances are mostly zero.
    """
    signature, mark = map(np.concatenate, zip(*found))
    signature = signature >> np.uint64(64 - sets.SIGNATURE_BITS)
    order = sorted_order(signature, sets.SIGNATURE_BITS)
    signature, mark = signature[order], mark[order]
    width = np.uint64((1 << sets.SIGNATURE_BITS) // ranges)
    of = signature // width
    first = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
    step = np.diff(signature, prepend=np.uint64(0))
    step[first] = signature[first] % width
    cells = np.stack((step, mark), axis=1).astype("<u4").view(np.uint8)
    packed = [cells[a:b].T.tobytes() for a, b in zip(first, np.append(first[1:], len(of)))]
    return pa.RecordBatch.from_arrays([pa.array(of[first].astype(np.int32)), pa.array(packed, pa.binary())], ["range", "packed"])


def _unpack(packed: pa.Scalar) -> np.ndarray:
    """For each signature its place in the range, in the upper half, and the mark of its set."""
    cells = np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T).view("<u4").astype(np.uint64)
    return np.cumsum(cells[:, 0]) << np.uint64(MARK_BITS) | cells[:, 1]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From packed signatures sorted by range: pairs of neighbours, and all holders of large signatures.

    One range is held at a time. If that grows long, its holders meet before it
    is complete, and only ``FEW`` and one of each signature wait for the others.
    """
    at, held, size, most = None, [], 0, HELD
    for batch in batches:
        for here, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if here != at and held:
                yield _meetings(at, np.unique(np.concatenate(held)))
                held, size, most = [], 0, HELD
            at = here
            held.append(_unpack(packed))
            size += len(held[-1])
            if size > most:
                found = np.unique(np.concatenate(held))
                yield _meetings(at, found)
                late = np.zeros(len(found), bool)
                late[FEW + 1:] = (found[FEW + 1:] ^ found[:-FEW - 1]) >> np.uint64(MARK_BITS) == 0
                held = [found[~late]]
                size = len(held[0])
                most = max(HELD, 2 * size)
    if held:
        yield _meetings(at, np.unique(np.concatenate(held)))


def _meetings(at: int, found: np.ndarray) -> pa.RecordBatch:
    """Each set meets the next two holders of a signature, and all others of at most ``FEW``."""
    signature = (found >> np.uint64(MARK_BITS)).astype(np.int64) + (at << MARK_BITS)
    low = np.uint64((1 << MARK_BITS) - 1)
    holder = found & low
    first = np.flatnonzero(np.diff(signature, prepend=-1))
    sizes = np.diff(first, append=len(signature))
    many = np.repeat(sizes > FEW, sizes)
    pairs = []
    for apart in range(1, FEW):
        near = np.flatnonzero(signature[apart:] == signature[:-apart])
        if apart > 2:
            near = near[~many[near]]
        one, other = holder[near], holder[near + apart]
        pairs.append(np.minimum(one, other) << np.uint64(MARK_BITS) | np.maximum(one, other))
    pairs = np.unique(np.concatenate(pairs))
    rows = np.flatnonzero(many)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((np.zeros(len(pairs), np.int64), signature[rows]))),
         _signed(np.concatenate((pairs >> np.uint64(MARK_BITS), holder[rows]))),
         _signed(np.concatenate((pairs & low, np.zeros(len(rows), np.uint64)))),
         pa.array(np.arange(len(pairs) + len(rows)) >= len(pairs))], ["signature", "a", "b", "many"])


def _may_be_similar() -> Column:
    bits = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in SKETCH), F.lit(0))
    return bits * (100 + sets.SIMILAR) <= (100 - sets.SIMILAR) * (F.col("a.n") + F.col("b.n"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each text and the text, compressed: a fifth of the size of its shingles."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            shingles, first = sets.shingle_sets(data, offsets)
            packed = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([_signed(sets.sums_of(mix(shingles), first)), pa.array(np.diff(offsets)),
                                              pa.array(packed, pa.binary())], ["set", "size", "packed"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each set with the set ``at``, which comes first; only that one is kept."""
    at, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        keep = []
        ats, own_sets, sizes, packed = [batch.column(k).to_pylist() for k in range(4)]
        offsets = np.cumsum([0, *sizes])
        for row, upto in slices(offsets):
            texts = [pa.decompress(packed[i], sizes[i], "zstd", asbytes=True) for i in range(row, upto)]
            shingles, first = sets.shingle_sets(np.frombuffer(b"".join(texts), np.uint8), offsets[row:upto + 1] - offsets[row])
            for here, own_set, a, b in zip(ats[row:upto], own_sets[row:upto], first[:-1].tolist(), first[1:].tolist()):
                found = shingles[a:b]
                if here == own_set:
                    at, own = here, found.copy()
                    keep.append(False)
                else:
                    common = len(np.intersect1d(own, found, assume_unique=True)) if here == at else 0
                    keep.append(100 * common >= sets.SIMILAR * (len(own) + len(found) - common))
        yield batch.filter(pa.array(keep, pa.bool_())).select([0, 1]).rename_columns(["a", "b"])


def _links(pairs: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of sets ``a`` and ``b`` that are similar, compared exactly.

    One text of each set that occurs in pairs is read again and moves to the
    first of every pair it is in. Sets are told apart by their contents, so
    texts that share a key aren't mixed up.
    """
    meet = cut_lineage(pairs.select(F.col("b").alias("set"), F.col("a").alias("at"))
                       .union(pairs.select("a", "a")).distinct())
    send = F.broadcast if meet.count() <= MAX_BROADCAST_KEYS else lambda df: df
    keys = firsts.join(send(meet.select("set")), "set", "left_semi")
    few = texts.join(send(keys.select("key")), "key", "left_semi")
    moved = few.select("text").mapInArrow(_packed, "set bigint, size bigint, packed binary") \
        .join(send(meet), "set").select("at", "set", "size", "packed")
    return cut_lineage(moved.repartition("at").sortWithinPartitions("at", F.col("set") != F.col("at"))
                       .mapInArrow(_compare, "a bigint, b bigint"))


def _across_groups(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose sets no links connect yet."""
    for end in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("set").alias(end), F.col("label").alias(f"{end}_label")).hint("merge"), end, "left")
    return pairs.where(F.coalesce("a_label", "a") != F.coalesce("b_label", "b")).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """``set`` and ``label``, one label for all sets that links lead to, for each linked set."""
    return linked_groups(links).withColumnRenamed("node", "set")


def _across(table: pa.Table) -> pa.Table:
    """Pairs of one block, from different connected groups, whose sketches are close enough."""
    own, other = table["own"].to_numpy(), table["other"].to_numpy()
    found_set, label, n = table["set"], table["label"].to_numpy(), table["n"].to_numpy()
    sketch = np.stack([table[s].to_numpy() for s in SKETCH], axis=1).view(np.uint64)
    left = np.flatnonzero(own == table["low"].to_numpy())
    right = left if (own == other).all() else np.flatnonzero(own == table["high"].to_numpy())
    found = []
    for i in left.tolist():
        near = right[(label[right] != label[i]) & ((right > i) if right is left else True)]
        bits = np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        near = near[bits * (100 + sets.SIMILAR) <= (100 - sets.SIMILAR) * (n[near] + n[i])]
        found.append(np.stack((np.full(len(near), i), near)))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": found_set.take(pa.array(a)), "b": found_set.take(pa.array(b))})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of shingles and the group of near-duplicates of each document.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of
    the documents reachable by links; a document without links is its own
    group. Documents without words, or null, have no shingles and no links.
    Equal documents form a group without being compared. One row per input row:
    texts that share a key are judged each on its own. A key may be of any type
    that has an order.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = cut_lineage(_describe(texts))
    frequent = _frequent_shingles(described)
    described = described.where("held IS NULL").drop("held", "times")
    # of equal sets, the document with the smallest key stands for all
    firsts = cut_lineage(described.where("n > 0").groupBy("set").agg(
        F.min("key").alias("key"), F.min("n").alias("n"), *[F.min(s).alias(s) for s in SKETCH]))

    # a set has fewer signatures than shingles, mostly; a place in a range has 32 bits
    n_shingles = firsts.agg(F.sum("n")).first()[0] or 0
    ranges = 1 << max(sets.SIGNATURE_BITS - 32, (n_shingles // IN_RANGE).bit_length())
    met = cut_lineage(_signatures(texts, frequent, ranges).repartition("range").sortWithinPartitions("range")
                      .mapInArrow(_neighbours, "signature bigint, a bigint, b bigint, many boolean"))
    marked = firsts.withColumn("mark", F.shiftrightunsigned("set", 64 - MARK_BITS))
    shared = marked.groupBy("mark").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low != high")
    pairs = met.where("NOT many").select(F.col("a").alias("x"), F.col("b").alias("y")).distinct().union(shared.select("mark", "mark"))
    close = pairs.join(marked.alias("a"), F.col("x") == F.col("a.mark")).join(marked.alias("b"), F.col("y") == F.col("b.mark")) \
        .where(((F.col("x") != F.col("y")) | (F.col("a.set") < F.col("b.set"))) & _may_be_similar()) \
        .select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b"))
    close = cut_lineage(close)
    # each set meets one other first; that connects most groups, and only pairs across groups are left to compare
    labels = _groups(_links(close.groupBy("b").agg(F.min("a").alias("a")), firsts, texts))
    rest = cut_lineage(_across_groups(close, labels))
    if not rest.isEmpty():
        labels = _groups(labels.union(_links(rest, firsts, texts)).toDF("a", "b"))

    # what is left: holders of large signatures that aren't connected yet
    holders = met.where("many").select("signature", F.col("a").alias("mark")).distinct().join(marked, "mark").drop("mark") \
        .join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    holders = cut_lineage(holders)
    open_ = holders.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size"),
                                             F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("holders")).where("low != high")
    # signatures with the same holders are looked at once
    open_ = open_.groupBy("holders", "size").agg(F.min("signature").alias("signature"))
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("set"), blocks)
    dealt = holders.join(open_.select("signature", "size"), "signature").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    across = dealt.select("signature", "set", "label", "n", "own", "other", "low", "high", *SKETCH) \
        .groupBy("signature", "low", "high").applyInArrow(_across, "a bigint, b bigint")
    more = cut_lineage(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if not more.isEmpty():
        labels = _groups(labels.union(_links(more, firsts, texts)).toDF("a", "b"))

    members = labels.join(firsts.select("set", "key"), "set")
    smallest = bounded_broadcast(members.groupBy("label").agg(F.min("key").alias("group")), MAX_BROADCAST_KEYS)
    of_set = firsts.select("set", F.col("key").alias("first")).join(labels.join(smallest, "label"), "set", "left") \
        .select("set", F.coalesce("group", "first").alias("group"))
    return described.withColumn("set", F.when(F.col("n") > 0, F.col("set"))).join(of_set, "set", "left") \
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("group", "key").alias("component_id"))
