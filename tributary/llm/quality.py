"""Quality rules: fixed limits, then boosted trees over a text's statistics.

Each text is counted once: words, lines, repeats and kinds of characters. Fixed
limits reject what is too short or mostly repeats itself. The rest is judged by
gradient-boosted trees, trained on labelled documents. Chosen statistics may
only count against a text (more symbols never make it better), which keeps the
trees from learning oddities of their sample. The trees are laid out as arrays
of nodes, so that all texts of a batch walk down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import free_name, text_of
from tributary.llm.toxicity import training_sample
from tributary.session import ship_package
from tributary.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# About so many labelled rows train the trees; they are picked by a hash of the id.
TRAINING_ROWS = 12_000

# What the trees see, and in which direction alone it may change the verdict:
# 1 for the better, -1 for the worse, 0 for both.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "exclamations": -1,
    "digits": 0,
    "punctuation": 0,
    "distinct_words": 0,
    "words_per_line": 0,
    "ended_lines": 1,
}
TREES = 60
DEPTH = 4
RATE = 0.2
BINS = 64
_LEAST_WEIGHT = 5.0
_PENALTY = 1.0

_SPACE = b" \t\n\v\f\r"
_CLASSES = [_SPACE, b"#*$%&|<>", bytes(range(65, 91)), b"!", b"0123456789", b".,;:!?'\"()-", bytes(range(128, 192))]
_CLASS_OF = np.array([[byte in members for members in _CLASSES] for byte in range(256)], dtype=np.int64)
_STRETCH = 1 << 20


def _class_counts(data: bytes) -> np.ndarray:
    """How many bytes belong to each of the classes above."""
    found = np.zeros(256, dtype=np.int64)
    for start in range(0, len(data), _STRETCH):
        found += np.bincount(np.frombuffer(data, dtype=np.uint8, count=min(_STRETCH, len(data) - start), offset=start), minlength=256)
    return found @ _CLASS_OF


def repeated_words(numbers: np.ndarray) -> int:
    """How many words lie in a run of three that the text has twice or more; equal words have equal numbers."""
    if len(numbers) < 4:
        return 0
    n = len(numbers)
    pairs = np.unique(numbers[:-2] * n + numbers[1:-1], return_inverse=True)[1]
    _, run, times = np.unique(pairs * n + numbers[2:], return_inverse=True, return_counts=True)
    twice = np.concatenate([[False, False], times[run] > 1, [False, False]])
    return int((twice[2:] | twice[1:-1] | twice[:-2]).sum())


def measure(text: str) -> tuple[list[int], list[float]]:
    """The counts (words, their code points, symbols, duplicate lines, repeated words) and the features."""
    data = text.encode()
    words = data.split()
    number: dict[bytes, int] = {}
    n_repeat = repeated_words(np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    n_duplicate = len(lines) - len(set(lines))
    space, symbols, capitals, exclamations, digits, punctuation, continued = _class_counts(data).tolist()
    chars = len(data) - space - continued
    n, n_chars, n_lines = max(1, len(words)), max(1, chars), max(1, len(lines))
    ended = sum(line.rstrip()[-1:] in b".!?" for line in lines)
    shares = [symbols / n, n_duplicate / n_lines, n_repeat / n, capitals / n_chars, exclamations / n, digits / n_chars, punctuation / n_chars, len(number) / n, n / n_lines, ended / n_lines]
    return [len(words), chars, symbols, n_duplicate, n_repeat], [float(np.log1p(len(words))), chars / n, *shares]


_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"


def statistics(text: Column) -> Column:
    """A struct of the counts and ``features`` of each text."""

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [field.split()[0] for field in _STATISTICS.split(", ")]
        for texts in batches:
            found = [measure(t.as_py()) for t in texts]
            counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(names) - 1)
            yield pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array([f for _, f in found], pa.list_(pa.float64()))], names=names)

    return F.arrow_udf(measured, _STATISTICS)(text)


@dataclass
class Trees:
    """Complete binary trees: inner nodes level by level, then the leaves' values.

    The children of node i are 2i+1 and, for values above the threshold, 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    constant: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.leaf)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(self.leaf)), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.constant + self.leaf[tree, node - 2**DEPTH + 1].sum(axis=1)


def _best_split(grad: np.ndarray, hess: np.ndarray, low: float, high: float, signs: np.ndarray) -> tuple[float, int, int, float, float]:
    """(gain, feature, bin, left value, right value) from sums per feature and bin."""
    g, h = np.cumsum(grad, axis=1)[:, :-1], np.cumsum(hess, axis=1)[:, :-1]
    all_g, all_h = grad.sum(axis=1, keepdims=True), hess.sum(axis=1, keepdims=True)

    def value(g, h):
        return np.clip(-g / (h + _PENALTY), low, high)

    def loss(g, h, v):
        return g * v + (h + _PENALTY) * v**2 / 2

    left, right = value(g, h), value(all_g - g, all_h - h)
    gain = loss(all_g, all_h, value(all_g, all_h)) - loss(g, h, left) - loss(all_g - g, all_h - h, right)
    allowed = (h >= _LEAST_WEIGHT) & (all_h - h >= _LEAST_WEIGHT) & (signs[:, None] * (right - left) >= 0)
    gain = np.where(allowed, gain, 0)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[f, b], f, b, left[f, b], right[f, b]


def _grow(binned: np.ndarray, edges: np.ndarray, grad: np.ndarray, hess: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One tree as arrays, and the value that it gives each row."""
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    values, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    values[0] = -grad.sum() / (hess.sum() + _PENALTY)
    node = np.zeros(len(binned), dtype=np.int64)
    for i in range(inner):
        here = np.flatnonzero(node == i)
        children = slice(2 * i + 1, 2 * i + 3)
        values[children], low[children], high[children] = values[i], low[i], high[i]
        flat = binned[here] + np.arange(binned.shape[1]) * BINS
        sums = [np.bincount(flat.ravel(), weights=np.repeat(w[here], binned.shape[1]), minlength=flat.shape[1] * BINS).reshape(-1, BINS) for w in (grad, hess)]
        gain, f, b, left, right = _best_split(*sums, low[i], high[i], signs)
        node[here] = 2 * i + 1
        if gain > 1e-6:
            feature[i], threshold[i] = f, edges[f, b]
            node[here] += binned[here, f] > b
            values[children] = left, right
            if signs[f]:
                # Whatever grows below may not cross the middle.
                middle = (left + right) / 2
                (high if signs[f] > 0 else low)[2 * i + 1] = middle
                (low if signs[f] > 0 else high)[2 * i + 2] = middle
    return feature, threshold, values[inner:], values[node]


def train_trees(rows: np.ndarray, good: np.ndarray, signs: list[int], trees: int = TREES) -> Trees:
    """Boost trees on features and 0/1 labels. Their order does not matter.

    Without rows of both labels there are no trees, and the odds speak for the
    only label there is; without any rows, for good."""
    share = (good.sum() + 1) / (len(good) + 1)
    constant = float(np.log(share / (1 - share))) if 0 < share < 1 else 30.0
    none = np.zeros((0, 2**DEPTH - 1))
    if len(set(good.tolist())) < 2:
        return Trees(none.astype(np.int64), none, np.zeros((0, 2**DEPTH)), constant)
    order = np.lexsort((*rows.T, good))
    rows, good = rows[order], good[order].astype(float)
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    odds, grown = np.full(len(rows), constant), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        *tree, step = _grow(binned, edges, p - good, p * (1 - p), np.array(signs))
        odds += RATE * step
        grown.append(tree)
    feature, threshold, leaf = map(np.array, zip(*grown))
    return Trees(feature, threshold, RATE * leaf, constant)


def train_quality(labelled: DataFrame) -> Trees:
    """Trees from rows with a ``text`` and a 0/1 column ``quality``.

    The rows' features are gathered on the driver: give it a bounded sample.
    Rows with a null label are left out."""
    ship_package(labelled.sparkSession, by_value=False)
    rows = labelled.where(F.col("quality").isNotNull()).select(F.col("quality").cast("int").alias("good"), statistics(text_of()).alias("found"))
    table = rows.select("good", "found.features").collect()
    return train_trees(np.array([r.features for r in table]).reshape(-1, len(FEATURES)), np.array([r.good for r in table], dtype=int), list(FEATURES.values()))


def rate_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with the struct column ``quality``: the counts, ``base_failed``,
    ``odds`` (log-odds of being good) and ``kept``.

    A text fails the fixed limits with fewer than 50 words, or if more than half
    of its words lie in repeated runs of three. Null texts have no words. Every
    row is judged by itself, so repeated rows and null ids need no care. Where
    ``docs`` has a column ``quality``, the new one gets underscores appended.
    """
    ship_package(docs.sparkSession, by_value=False)

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            yield pa.array(trees.odds(features.flatten().to_numpy().reshape(-1, len(FEATURES))))

    rows = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("found", statistics(text_of("doc.text")))
    rows = rows.withColumn("odds", F.arrow_udf(judged, "double")(F.col("found.features")))
    failed = (F.col("found.n_words") < MIN_WORDS) | (100 * F.col("found.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("found.n_words"))
    counts = [F.col(f"found.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = F.struct(*counts, failed.alias("base_failed"), "odds", (~failed & (F.col("odds") >= 0)).alias("kept"))
    return rows.select("doc.*", verdict.alias(free_name(docs, "quality")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's statistics and whether it is worth keeping."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    rated = rate_quality(docs.select("doc_id", "text"), train_quality(training_sample(labels, docs, TRAINING_ROWS)))
    return rated.select("doc_id", "quality.*").drop("odds")
