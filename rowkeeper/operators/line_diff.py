"""Line-by-line differences between two texts, in order."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks get this module's functions with their job, so executors need not have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_lines(text: str) -> list[str]:
    """Lines end at line feeds; a carriage return before one, or at the end, is no part of the line."""
    return [line.removesuffix("\r") for line in text.split("\n")]


def line_edits(old: list[str], new: list[str]) -> list[tuple[str, int, str]]:
    """The fewest removals and additions that make ``old`` into ``new``.

    Each is (action, line number from 1, line): ``removed`` with the number
    in ``old``, ``added`` with that in ``new``. From the top, equal lines are
    kept; else the old line is removed if that leaves the work as short, else
    the new one is added. Only the lines between the equal beginning and the
    equal end of both texts are compared with each other, one bit for each pair.
    """
    i, n, m = 0, len(old), len(new)
    while i < min(n, m) and old[i] == new[i]:
        i += 1
    j = begin = i
    while n > begin and m > begin and old[n - 1] == new[m - 1]:
        n, m = n - 1, m - 1
    # removable[a]: where removing the old line leaves as many lines in common
    number = {line: k for k, line in enumerate({*old[begin:n], *new[begin:m]})}
    b = np.array([number[x] for x in new[begin:m]], np.int64)
    common, removable = np.zeros(len(b) + 1, np.int64), []
    for line in reversed(old[begin:n]):
        best = common.copy()
        best[:-1] = np.maximum(best[:-1], np.where(b == number[line], common[1:] + 1, 0))
        best = np.maximum.accumulate(best[::-1])[::-1]
        removable.append(np.packbits(best == common))
        common = best
    removable.reverse()
    edits = []
    while i < len(old) or j < len(new):
        if i < len(old) and j < len(new) and old[i] == new[j]:
            i, j = i + 1, j + 1
            continue
        if i < n and j < m:
            k = j - begin
            remove = bool(removable[i - begin][k >> 3] >> (7 - (k & 7)) & 1)
        else:  # what is left of one text ends with all that is left of the other
            remove = len(old) - i > len(new) - j
        edits.append(("removed", i + 1, old[i]) if remove else ("added", j + 1, new[j]))
        i, j = i + remove, j + (not remove)
    return edits


def diff_lines(old: DataFrame, new: DataFrame, keys: list[str], text: str = "definition") -> DataFrame:
    """How to turn the texts of ``old`` into those of ``new``, for keys on both sides.

    Keys are unique on each side. Returns ``keys``, ``action``, ``line_no``,
    ``line`` as :func:`line_edits` gives them, and ``moved``: the same line
    was also removed elsewhere, or added. A null text counts as empty. Equal
    texts give no row and aren't sent to Python. Work on a changed text grows
    with the square of its changed middle part.
    """
    pairs = old.select(*keys, F.coalesce(text, F.lit("")).alias("_old")).join(
        new.select(*keys, F.coalesce(text, F.lit("")).alias("_new")), keys).where("_old != _new")
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                edits = line_edits(*[split_lines(batch.column(n + k)[row].as_py()) for k in (0, 1)])
                sides = Counter({(action, line) for action, _, line in edits})
                both = Counter(line for _, line in sides)
                actions, numbers, lines = zip(*edits) if edits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([batch.column(k)[row].as_py()] * len(edits), batch.column(k).type) for k in range(n)],
                     pa.array(actions, pa.string()), pa.array(numbers, pa.int64()), pa.array(lines, pa.string()),
                     pa.array([both[x] == 2 for x in lines], pa.bool_())], [*keys, "action", "line_no", "line", "moved"])

    schema = old.select(*keys).schema.add("action", "string").add("line_no", "long").add("line", "string").add("moved", "boolean")
    return pairs.mapInArrow(run, schema)
