"""Encoding into the pieces of a SentencePiece model by backtracking, and decoding.

The model joins the best neighbouring pieces until none can be joined. The
result is the only row of pieces in which each two neighbours, joined on their
own, come apart at the same border. So the longest piece is taken at each
place; where it doesn't go with the piece before, the next shorter one is
tried, and where none goes, the piece before is given up. Each beginning of a
text has one encoding, so a place that failed once is marked and never tried
again, and the work stays in proportion to the text. Words not seen lately take
these steps together, as numpy arrays; only long ones are cut one at a time.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

#: Words whose ids a Python worker keeps, those looked up together, and the letters from which a word counts as long.
CACHE_WORDS, TOGETHER, LONG = 500_000, 1 << 18, 64

SPACE = "▁"  # how pieces write a blank
LATIN = "A-Za-z\u00c0-\u024f"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NEVER = -float("inf")
#: A piece of one character has that character's number, longer ones have numbers from here on.
_LONGER = 0x110000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of one message in protocol buffer format."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at:at + size]
            at += size


class PieceEncoder:
    """Encodes and decodes texts with the pieces of a model file.

    The model must be of the merging kind, spell unknown characters as bytes,
    and take texts as they are but for a blank put in front; others raise a
    ``ValueError``.
    """

    def __init__(self, model: bytes):
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids, shown, first, last = {}, [], 1, 2
        trainer = normal = {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                text, kind = piece[1].decode(), piece.get(3, _NORMAL)
                if kind == _BYTE:
                    self.byte_ids[int(text[3:5], 16)] = len(shown)
                    shown.append(bytes([int(text[3:5], 16)]))
                elif kind == _NORMAL:
                    self.ids[text], self.scores[text] = len(shown), struct.unpack("<f", piece[2])[0]
                    shown.append(text.replace(SPACE, " ").encode())
                elif kind in (_UNKNOWN, _CONTROL):
                    shown.append(b"")
                else:
                    raise ValueError("pieces defined by the user are not supported")
            elif field == 2:
                trainer = dict(_fields(value))
                first, last = trainer.get(41, 1), trainer.get(42, 2)
            elif field == 3:
                normal = dict(_fields(value))
        if trainer.get(3) != 2 or len(self.byte_ids) != 256 or normal.get(2) or not normal.get(3, 1) or normal.get(4, 1) \
                or not normal.get(5, 1):
            raise ValueError("the model must merge pieces, spell bytes, and leave texts as they are")
        self.shown = pa.array(shown, pa.binary())
        self.begin, self.end = struct.pack("<I", first), struct.pack("<I", last)
        steps = {p: self.joins(p) for p in self.ids if len(p) > 1}
        whole = [p for p in steps if steps[p][-1][1] == p]
        number = {p: n for n, p in enumerate(whole, _LONGER)}
        self.longer, self.steps, self.none = whole, [steps[p] for p in whole], _LONGER + len(whole)
        # what a piece begins with has a number, too; the next character leads from one beginning to the next
        begins = {c: ord(c) for p in whole for c in p} | number
        for p in whole:
            for k in range(2, len(p)):
                begins.setdefault(p[:k], self.none + 1 + len(begins))
        self.next = {begins[p[:-1]] << 32 | ord(p[-1]): n for p, n in begins.items() if len(p) > 1}
        self.steps_from = np.array(sorted(self.next) + [1 << 62])
        self.steps_to = np.array([self.next.get(k, 0) for k in self.steps_from.tolist()])
        self.size = np.ones(self.none + 1, np.int32)
        self.size[_LONGER:-1] = [*map(len, whole)]
        # the next shorter piece with which a piece begins; one character always stands for itself
        self.shorter = np.full(self.none + 1, self.none, np.int32)
        self.shorter[_LONGER:-1] = [next((number[p[:k]] for k in range(len(p) - 1, 1, -1) if p[:k] in number), ord(p[0]))
                                    for p in whole]
        self.fits = functools.lru_cache(1 << 18)(self._fits)
        self.spell = functools.cache(self._spell)
        self.words, self.seen = self._borders(), {}

    def _borders(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: behind Latin letters, before a run of blanks and around controls.

        Blanks are not written as in pieces yet: words of plain letters take half the memory so.
        """
        if any(SPACE in p.lstrip(SPACE) or re.search(f"[{LATIN}][^{LATIN}]", p) for p in self.ids):
            return re.compile(".+", re.S)
        used = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join([re.escape(chr(c)) for c in range(32) if chr(c) not in used])
        other = f"[^{LATIN} {alone}]"
        return re.compile(f" *+{other}*+[{LATIN}]++| *+{other}++| ++|.", re.S)

    def joins(self, text: str) -> list[tuple[float, str, str]]:
        """What joining the best pair, the first of equal ones, again and again makes of a short text.

        For each join its score, and the first and last piece before it; the last row has those that stay.
        """
        parts, score, steps = list(text), self.scores.get, []
        while True:
            found = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = max(found, default=_NEVER)
            steps.append((best, parts[0], parts[-1]))
            if best == _NEVER:
                return steps
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _text(self, piece: int) -> str:
        return chr(piece) if piece < _LONGER else self.longer[piece - _LONGER]

    def _steps(self, piece: int) -> list[tuple[float, str, str]]:
        return self.joins(chr(piece)) if piece < _LONGER else self.steps[piece - _LONGER]

    def _fits(self, pair: int) -> bool:
        """Whether two neighbours, the first in the upper half of ``pair``, come apart at the same border.

        Both grow as they do alone, the better join first, unless one across the border comes before.
        """
        if pair >> 32 == self.none:
            return True
        left, right = iter(self._steps(pair >> 32)), iter(self._steps(pair & 0xFFFFFFFF))
        (a, _, last), (b, first, _) = next(left), next(right)
        while True:
            across = self.scores.get(last + first, _NEVER)
            if across > a and across >= b:
                return False
            if a == b == _NEVER:
                return True
            if a >= b:
                a, _, last = next(left)
            else:
                b, first, _ = next(right)

    def _spell(self, piece: int) -> bytes:
        """The id of a piece, or those of its bytes."""
        text = self._text(piece)
        ids = [self.ids[text]] if text in self.ids else [self.byte_ids[b] for b in text.encode()]
        return struct.pack(f"<{len(ids)}I", *ids)

    def split(self, word: str) -> list[int]:
        """The pieces of a text of any length, by backtracking."""
        word = word.replace(" ", SPACE)
        n, fits, size, shorter = len(word), self.fits, memoryview(self.size), memoryview(self.shorter)
        step, letters = self.next.get, [*map(ord, word)]

        def longest(at: int) -> int:
            piece = found = letters[at]
            while found is not None:
                if found < self.none:
                    piece = found
                at += 1
                found = step(found << 32 | letters[at]) if at < n else None
            return piece

        failed, out, at, piece = bytearray(n + 1), [], 0, longest(0)
        while at < n:
            end = at + size[piece]
            if not failed[end] and (not out or fits(out[-1] << 32 | piece)):
                out.append(piece)
                at, piece = end, longest(end) if end < n else 0
                continue
            piece = shorter[piece]
            while piece == self.none:  # nothing shorter is left here: give up the piece before
                failed[at] = 1
                gone = out.pop()
                at, piece = at - size[gone], shorter[gone]
        return out

    def _longest(self, letters: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each place and ends before its stop."""
        found = letters[at]
        piece, row, end = found.copy(), np.arange(len(at)), at + 1
        while len(row):
            more = end < stop[row]
            row, end, found = row[more], end[more], found[more]
            step = found << 32 | letters[end]
            to = np.searchsorted(self.steps_from, step)
            more = self.steps_from[to] == step
            row, end, found = row[more], end[more] + 1, self.steps_to[to[more]]
            whole = found < self.none
            piece[row[whole]] = found[whole]
        return piece

    def split_all(self, words: list[str]) -> Iterator[list[int]]:
        """The pieces of each of many short words, as ``split`` finds them, one step in all words at a time."""
        text, sizes = "".join(words).replace(" ", SPACE), np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        stops = np.cumsum(sizes)
        at, stop = stops - sizes, stops
        piece = self._longest(letters, at, stop)
        failed = np.zeros(len(text) + 1, bool)
        taken, left = np.full((2, len(text)), self.none)  # the pieces that begin and end at each place
        while len(at):
            end = at + self.size[piece]
            good = np.fromiter(map(self.fits, (left[at] << 32 | piece).tolist()), bool, len(at)) & ~failed[end]
            taken[at[good]] = piece[good]
            on = good & (end < stop)
            left[end[on]] = piece[on]
            todo = on | ~good
            at, stop, on, piece = np.where(on, end, at)[todo], stop[todo], on[todo], piece[todo]
            piece = self.shorter[piece]
            piece[on] = self._longest(letters, at[on], stop[on])
            while len(stuck := np.flatnonzero(piece == self.none)):
                here = at[stuck]
                failed[here] = True
                gone = left[here]
                at[stuck] = here = here - self.size[gone]
                taken[here], piece[stuck] = self.none, self.shorter[gone]
        used = taken != self.none
        found, upto = taken[used].tolist(), np.cumsum(used)[stops - 1].tolist()
        return (found[a:b] for a, b in zip([0, *upto], upto))

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        seen, spell = self.seen, self.spell
        if len(seen) >= CACHE_WORDS:
            seen.clear()
        ids = [*map(seen.get, words)]
        missing = [i for i, found in enumerate(ids) if found is None]
        new = [*{words[i] for i in missing if len(words[i]) < LONG}]
        if new:
            seen.update(zip(new, [b"".join(map(spell, found)) for found in self.split_all(new)]))
        for i in missing:
            ids[i] = seen.get(words[i]) or b"".join(map(spell, self.split(words[i])))
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text with those of its begin and end, as little-endian 32-bit integers."""
        words = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        every = [*chain.from_iterable(words)]
        ids = chain.from_iterable(self._look_up(every[i:i + TOGETHER]) for i in range(0, len(every), TOGETHER))
        for own in words:
            yield b"".join([self.begin, *islice(ids, len(own)), self.end])

    def decode(self, ids: bytes) -> bytes:
        """The text, in UTF-8, of ids that ``encode`` gave."""
        shown = self.shown.take(pa.array(np.frombuffer(ids, "<u4")))
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(shown)], shown), b"")[0].as_py()
        return text.removeprefix(b" ")


@functools.cache
def _encoder(name: str) -> PieceEncoder:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceEncoder(f.read())


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text",
                  with_text: bool = False) -> DataFrame:
    """Encode every text with begin and end ids, decode the ids again, and give counts and digests of both.

    ``model`` is the path of a model file on the driver; Spark sends it to the
    executors. Returns one row per input row: the key, ``n_tokens`` (all ids),
    ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` of the decoded text in UTF-8; ``with_text`` adds ``ids``
    (array) and ``decoded``. A null or empty text has the begin and end ids
    alone. Other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rstrip("/").rpartition("/")[2]
    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_text:
        fields += [pa.field("ids", pa.list_(pa.int64())), pa.field("decoded", pa.string())]
        schema += ", ids array<bigint>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            rows = []
            for ids in encoder.encode([text or "" for text in batch.column(1).to_pylist()]):
                shown = encoder.decode(ids)
                row = len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(shown).hexdigest()
                rows.append((*row, memoryview(ids).cast("I").tolist(), shown.decode()) if with_text else row)
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, f.type) for c, f in zip(columns, fields)]],
                                             [key, *[f.name for f in fields]])

    return docs.select(key, text).mapInArrow(run, schema)
