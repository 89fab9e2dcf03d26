"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each rule rejects texts whose figure lies above a cutoff. Cutoffs are chosen
on labelled texts, per stratum: going through one fixed sequence of cutoffs of
all rules, the next one is taken while an exact binomial test shows, at the
corrected level, that all taken so far together reject less than the allowed
share of good texts. Strata too small for such a proof are tested as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.texts import SPACE, find_words, hash_spans, hash_windows, mix, per_text, text_slices
from rowkeeper.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20

#: Cutoffs in the order in which they are tried: first what hardly any prose reaches, then what
#: some good texts may. They don't depend on the data, as the tests need.
CUTOFFS = [(rule, cut) for rule, cuts in [
    ("symbols_per_word", [2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2]),
    ("chars_per_word", [40.0, 30.0, 20.0, 15.0]),
    ("dup_line_share", [0.9, 0.8, 0.7, 0.6, 0.5]),
    ("symbols_per_word", [0.15, 0.1, 0.05]),
    ("chars_per_word", [12.0, 10.0]),
    ("dup_line_share", [0.4, 0.3, 0.2, 0.1]),
    ("repeat_word_share", [0.3, 0.25, 0.2, 0.15, 0.1, 0.05]),
] for cut in cuts]
#: Of the good texts of a stratum, or of small ones tested as one, all rules together reject less than this share ...
MAX_FALSE = 0.01
#: ... in all strata at once, but for this probability.
RISK = 0.05

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _distinct_per_text(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=texts)


def count_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The figures of ``COUNTS`` for each text of a slice."""
    texts = len(offsets) - 1
    words = find_words(data, offsets)
    n_words = np.diff(words.first)
    solid = ~SPACE[data]

    # lines end at line feeds and at the texts' ends
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate((offsets[:-1], breaks + 1))
    ends = np.concatenate((offsets[1:], breaks))
    starts, ends = np.sort(starts), np.sort(ends)
    sums = np.concatenate(([0], np.cumsum(solid)))
    full = sums[np.maximum(ends, starts)] > sums[starts]
    starts, ends = starts[full], ends[full]
    of = np.searchsorted(offsets, starts, "right") - 1
    n_lines = np.bincount(of, minlength=texts)
    n_dup = n_lines - _distinct_per_text(hash_spans(data, starts, ends), of, texts)

    of = np.repeat(np.arange(texts), n_words)
    windows = hash_windows(hash_spans(data, words.starts, words.ends), WINDOW)
    inside = np.flatnonzero(of[:len(windows)] == of[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[inside] ^ mix(of[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    steps = np.zeros(len(of) + 1, np.int64)
    steps[inside[again]] += 1
    steps[inside[again] + WINDOW] -= 1
    repeated = np.cumsum(steps)[:-1] > 0
    return [n_words, per_text(solid & ((data & 0xC0) != 0x80), offsets), per_text(_SYMBOL[data], offsets),
            n_lines, n_dup, per_text(repeated, words.first)]


def count_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by the counts that the rules look at.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words in runs of eight that occur twice or
    more in the text). A null text has zeros. Columns of these names are replaced.
    """
    rest = [c for c in docs.columns if c not in (text, *COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_slice(data, offsets) for _, data, offsets in text_slices(batch.column(0))]
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *[pa.array(c, pa.int64()) for c in columns]],
                                             [*rest, *COUNTS])

    schema = docs.select(*rest).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(text, *rest).mapInArrow(run, schema)


def base_failed() -> Column:
    """Too few words, or more than 30 % of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_figures() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "dup_line_share": F.col("n_dup_lines") / lines,
            "repeat_word_share": F.col("n_repeat_words") / words, "chars_per_word": F.col("word_chars") / words}


def binomial_below(k: int, n: int, share: float) -> float:
    """The probability of at most ``k`` hits in ``n`` trials that each hit with probability ``share``."""
    if k >= n:
        return 1.0
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                     + i * math.log(share) + (n - i) * math.log1p(-share))
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(k + 1)))


def pool_strata(sizes: dict[str | None, int]) -> list[list[str | None]]:
    """Strata that are tested together: as few of the smallest as make every test able to succeed.

    A test can succeed if it does so when no good text is rejected. Only the
    numbers of good texts decide. Empty if all texts together are too few.
    """
    order = sorted(sizes, key=lambda s: (sizes[s], str(s)))
    for small in range(1, len(order) + 1):
        pools = [order[:small], *[[s] for s in order[small:]]]
        if all(binomial_below(0, sum(sizes[s] for s in pool), MAX_FALSE) <= RISK / len(pools) for pool in pools):
            return pools
    return []


def choose_cutoffs(good: DataFrame, stratum: str) -> dict[str | None, dict[str, float]]:
    """For each stratum, the tightest cutoffs of the rules that the tests allow.

    ``good`` holds figures of texts labelled as good. Every such text counts:
    Spark counts how many each cutoff is the first to reject, and only these
    counts come back. Rules without an allowed cutoff are left out.
    """
    figures = rule_figures()
    first = F.least(*[F.when(figures[rule] > cut, i) for i, (rule, cut) in enumerate(CUTOFFS)])
    counts: dict[str | None, dict[int | None, int]] = {}
    for name, step, n in good.groupBy(stratum, first.alias("first")).count().collect():
        counts.setdefault(name, {})[step] = n
    pools = pool_strata({name: sum(own.values()) for name, own in counts.items()})
    chosen: dict[str | None, dict[str, float]] = {}
    for pool in pools:
        n, hits, taken = sum(sum(counts[name].values()) for name in pool), 0, {}
        for i, (rule, cut) in enumerate(CUTOFFS):
            hits += sum(counts[name].get(i, 0) for name in pool)
            if hits >= MAX_FALSE * n or binomial_below(hits, n, MAX_FALSE) > RISK / len(pools):
                break
            taken[rule] = cut
        chosen |= dict.fromkeys(pool, taken)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  stratum: str = "lang") -> DataFrame:
    """Each text's counts, whether it fails the base rules, and whether it is kept.

    ``labels`` has ``key`` and ``quality`` (1: good). A stratum with few good
    texts shares its cutoffs with other small ones; one without any has no
    further rule, as nothing shows what its good texts look like. A null
    stratum is one of its own. One row per input row.
    """
    figures = cut_lineage(count_figures(docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"),
                                                    F.col(text).alias("text")), "text"))
    good = labels.where("quality = 1").select(F.col(key).alias("key")).distinct()
    chosen = choose_cutoffs(figures.where(~base_failed()).join(good, "key", "left_semi"), "stratum")
    rejected = F.lit(False)
    for rule, figure in rule_figures().items():
        for name, cuts in chosen.items():
            if rule in cuts:
                rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(name)) & (figure > cuts[rule]))
    return figures.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected) \
        .withColumnsRenamed({"key": key, "stratum": stratum})
