"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams, most frequent
first. A text is given the language whose profile is nearest by out-of-place
distance: for each of the text's own most frequent n-grams, how many places
apart its ranks are, or the profile's length if the profile lacks it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.llm.texts import text_slices

#: n-grams of a profile. Rare ones beyond tell more about a topic than about a language.
PROFILE = 400
#: Texts learned from, per language; a fixed bound, as profiles settle after a few hundred.
SAMPLE = 2_000
UNKNOWN = "und"

_GAP = 0x20


class Profiles(NamedTuple):
    """Learned languages; ``ranks[i, j]`` is the place of n-gram ``grams[j]`` in language ``i``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a gap."""
    table = np.full(0x110000, _GAP, np.int64)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


def grams_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 1-, 2- and 3-grams of each text and where those of each text begin.

    Letters are lower-cased; anything else is a gap, which may begin or end
    an n-gram but stands inside none. An n-gram is its code points in 63 bits.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars_before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    borders = chars_before[offsets]
    letters = np.insert(_letters()[codes], borders, _GAP)
    borders = borders + np.arange(len(borders))
    gap = letters == _GAP
    keep = ~gap
    keep[0], keep[1:] = True, keep[1:] | keep[:-1]
    keep[borders] = True
    at = np.cumsum(keep) - 1
    letters, borders = letters[keep], at[borders]
    gap = letters == _GAP
    two = (letters[:-1] << 21) | letters[1:]
    three = (letters[:-2] << 42) | two[1:]
    grams = np.full((3, len(letters)), -1)
    grams[0] = np.where(gap, -1, letters)
    grams[1, :-1] = np.where(gap[:-1] & gap[1:], -1, two)
    grams[2, :-2] = np.where(gap[1:-1], -1, three)
    grams = grams.T.ravel()
    return grams, borders * 3


def _ranked(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts, most frequent first, ties by letters."""
    found, counts = np.unique(grams, return_counts=True)
    if len(found) and found[0] < 0:
        found, counts = found[1:], counts[1:]
    order = np.argsort(-counts, kind="stable")
    return found[order], counts[order]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Profiles:
    """Profiles of every language in ``lang`` from its texts.

    At most about ``SAMPLE`` texts of a language are read, those with the
    smallest hash of ``key``. Rows without text or language teach nothing; if
    none is left, no language is learned and every text is unknown.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    wanted = F.lit(False)
    for name, n in sizes.items():
        wanted = wanted | ((F.col("lang") == name) & (share <= min(1.0, SAMPLE / n)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in text_slices(batch.column(0)):
                grams, first = grams_of(data, offsets)
                own = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for name in set(langs[row:row + len(first) - 1]):
                    mine = langs[row:row + len(first) - 1] == name
                    found, counts = _ranked(grams[:len(own)][mine[own]])
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found),
                                                      pa.array(counts)], ["lang", "gram", "n"])

    counts = docs.where(wanted).select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE).collect()
    languages = sorted(sizes)
    grams = np.unique(np.array([r["gram"] for r in top], np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["place"] - 1
    return Profiles(languages, grams, ranks)


def nearest(profiles: Profiles, grams: np.ndarray) -> tuple[str, float]:
    """The nearest language of a text's n-grams and how near it is, from 0 to 1."""
    own = _ranked(grams)[0][:PROFILE]
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    places = np.where(known, profiles.ranks[:, at], PROFILE)
    apart = np.where(places == PROFILE, PROFILE, np.abs(places - np.arange(len(own)))).sum(axis=1)
    best = int(np.argmin(apart))
    return profiles.languages[best], 1 - float(apart[best]) / (PROFILE * len(own))


def predict_languages(docs: DataFrame, profiles: Profiles, text: str = "text", keep_text: bool = False) -> DataFrame:
    """All columns of ``docs``, the text only with ``keep_text``, with ``lang_pred`` and ``score``.

    The whole text counts. A null text, or one without a letter, is ``und``
    with score 0; equally near languages give the first by name. Columns that
    are already called ``lang_pred`` or ``score`` are replaced.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text)]
    at = rest.index(text) if keep_text else len(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch.column(at)):
                grams, first = grams_of(data, offsets)
                found += [nearest(profiles, grams[a:b]) for a, b in zip(first[:-1], first[1:])]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], [*rest, "lang_pred", "score"])

    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*rest, *([] if keep_text else [text])).mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from learning: one in three, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1
