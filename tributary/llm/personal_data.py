"""Personal data in texts: patterns, and a conditional random field for the rest.

A linear-chain conditional random field labels the words around every digit
and at-sign from their shapes. It is trained on a small labelled table and
decoded with the Viterbi algorithm for many stretches of words at once. What
it finds beside the patterns is added if the digits or names are valid.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import materialize, text_of
from tributary.session import ship_package
from tributary.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# About so many rows that have digits or at-signs are labelled for training.
TRAINING_ROWS = 3_000
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CONTEXT_CHARS, _CONTEXT_WORDS, _MAX_WORDS = 48, 2, 24
# In longer shapes, parts that follow themselves are written once; runs of digits stay whole.
_LONG_SHAPE = 64
_REPEATED = re.compile(r"([^0].{0,31}?)\1+(?!(?<=0)0)", re.S)
Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    digits = _digits(text)
    if kind == 0:
        return True
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    return 16 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all pattern matches, by kind, then start."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, free))
        at = text.find("@", free)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of word spans: every word with a digit or at-sign, and its neighbours."""
    runs: list[list[tuple[int, int]]] = []
    for marked in _MARKED.finditer(text):
        low, high = max(0, marked.start() - _CONTEXT_CHARS), marked.end() + _CONTEXT_CHARS
        before = [m.span() for m in _WORD.finditer(text, low, marked.start())][-_CONTEXT_WORDS:]
        after = [m.span() for m in _WORD.finditer(text, marked.end(), high)][:_CONTEXT_WORDS]
        words = [*before, marked.span(), *after]
        if runs and runs[-1][-1][1] > words[0][0] and len(runs[-1]) < _MAX_WORDS:
            runs[-1] += [w for w in words if w[0] >= runs[-1][-1][1]]
        else:
            runs.append(words)
    return runs


def shape(word: str) -> str:
    """Letters as a, digits as 0 with their number up to four, other characters as they are."""
    plain = re.sub(r"[^\W\d_]+", "a", word)
    short = re.sub(r"[0-9]+", lambda m: "0" * min(4, len(m[0])), plain)
    return short if len(short) <= _LONG_SHAPE else _REPEATED.sub(r"\1", short)


class ShapeField:
    """The conditional random field: weights of shapes at, before and after a word, and of label pairs."""

    def __init__(self, shapes: dict[str, int], labels: int = len(KINDS) + 1):
        self.shapes = shapes
        self.emit = np.zeros((3, len(shapes) + 1, labels))
        self.move = np.zeros((labels, labels))

    def encode(self, texts: list[list[str]]) -> np.ndarray:
        """Shape numbers, padded to equal length with -1; 0 is an unknown shape."""
        ids = np.full((len(texts), max(map(len, texts), default=0) + 2), -1)
        for row, words in zip(ids, texts):
            row[1 : len(words) + 1] = [self.shapes.get(shape(w), 0) for w in words]
        return ids

    def potentials(self, ids: np.ndarray) -> np.ndarray:
        return self.emit[0][ids[:, 1:-1]] + self.emit[1][ids[:, :-2]] + self.emit[2][ids[:, 2:]]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Viterbi over all rows at once."""
        scores = self.potentials(ids)
        n, length, labels = scores.shape
        back, best = np.zeros((n, length, labels), dtype=np.int8), scores[:, 0]
        for t in range(1, length):
            paths = best[:, :, None] + self.move
            back[:, t], best = paths.argmax(axis=1), paths.max(axis=1) + scores[:, t]
        path = np.zeros((n, length), dtype=np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[np.arange(n), t, path[:, t]]
        return path

    def fit(self, ids: np.ndarray, truth: np.ndarray, steps: int = 120, rate: float = 0.3, penalty: float = 1e-4) -> None:
        """Gradient ascent on the likelihood, with expectations by forward and backward sums."""
        inside, n = ids[:, 1:-1] >= 0, max(1, len(ids))
        length, labels = truth.shape[1], len(self.move)
        given = np.eye(labels)[truth] * inside[:, :, None]
        sizes = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        add = lambda total, values: [np.add.at(total[k], ids[:, k_from], values) for k, k_from in enumerate((slice(1, -1), slice(None, -2), slice(2, None)))]
        for _ in range(steps):
            scores = np.exp(np.clip(self.potentials(ids), -30, 30)) * inside[:, :, None] + ~inside[:, :, None]
            move = np.exp(self.move)
            ahead, behind = np.empty_like(scores), np.ones_like(scores)
            ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, length):
                step = (ahead[:, t - 1] @ move) * scores[:, t]
                ahead[:, t] = step / step.sum(axis=1, keepdims=True)
            for t in range(length - 2, -1, -1):
                step = (behind[:, t + 1] * scores[:, t + 1]) @ move.T
                behind[:, t] = step / step.sum(axis=1, keepdims=True)
            single = ahead * behind
            single /= single.sum(axis=2, keepdims=True)
            emit, moved = np.zeros_like(self.emit), np.zeros_like(self.move)
            add(emit, given - single * inside[:, :, None])
            for t in range(1, length):
                pair = ahead[:, t - 1, :, None] * move * (scores[:, t] * behind[:, t])[:, None, :]
                pair /= pair.sum(axis=(1, 2), keepdims=True)
                both = inside[:, t][:, None, None]
                moved += ((given[:, t - 1, :, None] * given[:, t, None, :] - pair) * both).sum(axis=0)
            for weights, slope, size in zip((self.emit, self.move), (emit / n, moved / n), sizes):
                slope = slope - penalty * weights
                size += slope**2
                weights += rate * slope / (np.sqrt(size) + 1e-6)


def train_field(labelled: DataFrame) -> ShapeField:
    """Fit a field to a small table: ``text`` and ``spans``, an array of (kind, start, end)."""
    rows = labelled.select("text", "spans").toArrow().to_pylist()
    texts, truth = [], []
    for row in sorted(rows, key=lambda r: r["text"]):
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        for run in stretches(row["text"]):
            texts.append([row["text"][a:b] for a, b in run])
            truth.append([next((k + 1 for k, s, e in spans if s < b and e > a), 0) for a, b in run])
    seen = sorted({shape(w) for words in texts for w in words})
    field = ShapeField({s: i + 1 for i, s in enumerate(seen)})
    ids = field.encode(texts)
    labels = np.zeros((len(ids), ids.shape[1] - 2), dtype=np.int64)
    for row, known in zip(labels, truth):
        row[: len(known)] = known
    if len(ids):
        field.fit(ids, labels)
    return field


def added_spans(texts: list[str], base: list[list[Span]], field: ShapeField) -> list[list[Span]]:
    """For each text, valid spans that the field labels and no pattern touches."""
    runs = [(i, run) for i, text in enumerate(texts) for run in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for at in range(0, len(runs), 4096):
        part = runs[at : at + 4096]
        paths = field.decode(field.encode([[texts[i][a:b] for a, b in run] for i, run in part]))
        for (i, run), path in zip(part, paths):
            t = 0
            while t < len(run):
                label, first = path[t], t
                while t < len(run) and path[t] == label:
                    t += 1
                last = t - 1
                # Words without digits or at-signs at either end are no part of it.
                while first < last and not _MARKED.match(texts[i], *run[first]):
                    first += 1
                while first < last and not _MARKED.match(texts[i], *run[last]):
                    last -= 1
                text = texts[i][run[first][0] : run[last][1]]
                start = run[first][0] + len(text) - len(text.lstrip(".,;:!?'\"*%#$&|"))
                end = run[first][0] + len(text.rstrip(".,;:!?'\"*%#$&|"))
                if label and start < end and not any(s < end and e > start for _, s, e in base[i]) and valid(label - 1, texts[i][start:end]):
                    found[i].append((int(label) - 1, start, end))
    return found


def find_personal_data(docs: DataFrame, field: ShapeField, id_column: str = "doc_id") -> DataFrame:
    """(doc_id, base, added): arrays of (kind, start, end) in characters, end exclusive.

    ``kind`` is a place in KINDS. Null texts are empty; every row is searched
    by itself, so null ids and repeated rows need no care."""
    ship_package(docs.sparkSession, by_value=False)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        named = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows], kind)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            base = [pattern_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), named(base), named(added_spans(texts, base, field))], names=["doc_id", "base", "added"])

    texts = docs.select(F.col(id_column).alias("doc_id"), text_of().alias("text"))
    spans = "array<struct<kind: int, start: int, end: int>>"
    return texts.mapInArrow(searched, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, base {spans}, added {spans}")


def pattern_labelled(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """A small labelled table: sentences with digits or at-signs from about ``rows``
    documents, picked by a hash of the id, with their pattern matches."""
    ship_package(docs.sparkSession, by_value=False)
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    parts = 1_000_000
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < rows * parts // max(1, docs.count()))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line for text in batch.column(0).to_pylist() for line in text.split("\n") if _MARKED.search(line)]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in pattern_spans(line)] for line in lines]
            kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string()), pa.array(spans, kind)], names=["text", "spans"])

    return materialize(picked.select("text").mapInArrow(labelled, "text string, spans array<struct<kind: int, start: int, end: int>>"), "labelled-lines")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data by kind, with a digest of the pattern matches."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_personal_data(docs, train_field(pattern_labelled(docs)))
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s.kind)
    written = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s.start, s.end)), ",")
    of_kind = lambda kind: lambda s: s.kind == kind
    counts = [F.size(F.filter("base", of_kind(k))).cast("long").alias(f"n_{n}") for k, n in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans"))
