"""Personal data in texts: exact patterns, and a trained field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm import crf
from rowkeeper.llm.texts import find_words, per_text, text_slices

KINDS = ["email", "ip", "card", "phone"]
#: Texts from which labelled examples are taken; a fixed bound, as there are few shapes to learn.
SAMPLE = 4_000
#: Words on either side of an example's middle.
AROUND = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TRIM = re.compile(r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", re.S)

_HINT = np.zeros(256, bool)
_HINT[[*b"0123456789@"]] = True

Span = tuple[int, int, int]  # kind's number, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is the longest local part before an at sign with a domain behind it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, after = at, at + 1
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = after = domain.end()
            yield start, done
        at = text.find("@", after)


def passes_luhn(digits: str) -> bool:
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns and their checks find, by kind, then start."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[k]}:{a}:{b}" for k, a, b in spans])


def _examples(text: str) -> Iterator[tuple[str, str]]:
    """Short pieces of a text around its first words with a digit or at sign, and around its middle."""
    words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    if words:
        hints = [i for i, (a, b) in enumerate(words) if any(c in "0123456789@" for c in text[a:b])][:5]
        for i in [*hints, len(words) // 2]:
            piece = text[words[max(0, i - AROUND)][0]:words[min(len(words) - 1, i + AROUND)][1]]
            yield piece, written(pattern_spans(piece))


def labelled_examples(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A small labelled table (``text``, ``spans``) made with the patterns.

    Pieces come from about ``SAMPLE`` texts, those with the smallest hash of
    ``key``; a table labelled by hand has the same columns.
    """
    docs = docs.where(F.col(text).isNotNull())
    share = min(1.0, SAMPLE / max(1, docs.count()))
    few = docs.where(F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53)) <= share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for t in batch.column(0).to_pylist() for x in _examples(t)]
            yield pa.RecordBatch.from_pylist([{"text": t, "spans": s} for t, s in rows],
                                             pa.schema([("text", pa.string()), ("spans", pa.string())]))

    return few.select(text).mapInArrow(run, "text string, spans string")


def learn_field(labelled: DataFrame) -> crf.Field:
    """Train the field on a small table of ``text`` and ``spans`` (``kind:start:end``, comma-joined).

    The same rows give the same field. Without rows it labels nothing.
    """
    texts, labels = [], []
    for row in labelled.groupBy("text").agg(F.max("spans").alias("spans")).orderBy("text").toLocalIterator():
        spans = [s.rsplit(":", 2) for s in (row["spans"] or "").split(",") if s]
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", row["text"] or "")]
        own = [0] * len(words)
        for kind, a, b in spans:
            for i, (start, end) in enumerate(words):
                if start < int(b) and int(a) < end:
                    own[i] = KINDS.index(kind) + 1
        texts.append((row["text"] or "").encode())
        labels.append(own)
    if not texts:
        flat = np.where(np.arange(len(KINDS) + 1) == 0, 1.0, 0.0)
        return crf.Field(["", *KINDS], np.tile(flat, (3, crf.SHAPES, 1)), np.zeros((len(flat), len(flat))))
    return crf.train(texts, labels, ["", *KINDS])


def _field_spans(text: str, found: list[tuple[int, int, int]], taken: list[Span]) -> list[Span]:
    """Spans of labelled byte ranges, without outer punctuation, that touch no span of the patterns.

    A card number must pass its check here too.
    """
    out, data = [], text.encode()
    for kind, a, b in found:
        start = len(data[:a].decode())
        if m := _TRIM.search(data[a:b].decode()):
            start, end = start + m.start(), start + m.end()
            digits = _NOT_DIGIT.sub("", m[0])
            sure = "@" in m[0] if kind == 0 else 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else len(digits) >= 4
            if sure and not any(s < end and start < e for _, s, e in taken):
                out.append((kind, start, end))
    return out


def spans_of(field: crf.Field, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """For each text with a span: its number, itself, the patterns' spans and all spans."""
    words = find_words(data, offsets)
    labels = crf.decode(field, words)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
    begins = np.flatnonzero(new & (labels > 0))
    ends = np.append(np.flatnonzero(new), len(labels))
    ends = ends[np.searchsorted(ends, begins, "right")] - 1 if len(begins) else begins
    ranges: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in zip(begins.tolist(), ends.tolist()):
        i = int(text_of[a])
        ranges.setdefault(i, []).append((int(labels[a]) - 1, int(words.starts[a] - offsets[i]), int(words.ends[b] - offsets[i])))
    for i in np.flatnonzero(per_text(_HINT[data], offsets)).tolist():
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
        base = pattern_spans(text)
        spans = sorted(base + _field_spans(text, ranges.get(i, []), base))
        if spans:
            yield i, text, base, spans


def find_personal_data(docs: DataFrame, field: crf.Field, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every span of personal data in every text, one row per input row.

    ``n_<kind>`` and ``base_spans`` tell of the patterns alone, ``spans`` of
    the field too. Spans are written ``kind:start:end`` in code points, end
    exclusive, by kind, then start, comma-joined. A null text has none. Other
    columns are not read.
    """
    names = [key, *[f"n_{k}" for k in KINDS], "base_spans", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((len(KINDS), batch.num_rows), np.int64)
            written_ = [[""] * batch.num_rows, [""] * batch.num_rows]
            for row, data, offsets in text_slices(batch.column(1)):
                for i, _, base, spans in spans_of(field, data, offsets):
                    for kind, _, _ in base:
                        counts[kind, row + i] += 1
                    written_[0][row + i], written_[1][row + i] = written(base), written(spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts),
                                              *[pa.array(w, pa.string()) for w in written_]], names)

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " \
        + "".join(f"n_{k} bigint, " for k in KINDS) + "base_spans string, spans string"
    return docs.select(key, text).mapInArrow(run, schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stays."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{KINDS[kind]}]"]
        else:  # what sticks out of an overlapping span goes too
            b = max(b, done)
        done = b
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, field: crf.Field, text: str = "text") -> DataFrame:
    """All columns as they are, but personal data in the text replaced by its kind, as ``[email]``."""
    names = docs.columns
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed = {row + i: masked(own, spans) for row, data, offsets in text_slices(batch.column(at))
                       for i, own, _, spans in spans_of(field, data, offsets)}
            if changed:
                texts = batch.column(at).to_pylist()
                for i, new in changed.items():
                    texts[i] = new
                batch = batch.set_column(at, names[at], pa.array(texts, batch.column(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


