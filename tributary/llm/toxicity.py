"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other. Each category's logistic
regression sees which telling terms a text contains, and the log-odds that
the chain gave to the categories before it. In training these come from
folds that did not see the row, as they will for new texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import materialize, text_of
from tributary.session import ship_package
from tributary.tables import read_table

# About so many labelled rows train a chain; they are picked by a hash of the id.
TRAINING_ROWS = 12_000
TERMS_PER_CATEGORY = 800
MIN_TERM_ROWS = 8
STEM_LENGTHS = (4, 5)
FOLDS = 5
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in bytes(range(256)).lower())
_MARK_SHARE = 0.01
_MEMO_WORDS = 200_000
_NO_ODDS = -20.0


def _words(data: bytes) -> set[bytes]:
    return set(data.translate(_LETTERS).split())


def _forms(word: bytes) -> list[bytes]:
    """A word and its beginnings."""
    return [word, *(word[:n] + b"-" for n in STEM_LENGTHS if len(word) > n)]


def _marks(data: bytes) -> list[bytes]:
    """Capitals, digits, white space and punctuation that a text is full of."""
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=128)[:128]
    return [b"#%c" % c for c in np.flatnonzero(counts > _MARK_SHARE * len(data)) if not 97 <= c <= 122]


def terms(text: str) -> set[bytes]:
    """What the classifiers see of a text: words of letters, their beginnings, frequent marks."""
    data = text.encode()
    return {form for word in _words(data) for form in _forms(word)} | set(_marks(data))


@dataclass
class Chain:
    """Weights of every category: one per term, one per earlier category, and a constant."""

    categories: list[str]
    index: dict[bytes, int]
    weights: np.ndarray
    links: np.ndarray
    constants: np.ndarray

    def probabilities(self, text: str, memo: dict[bytes, list[int]]) -> np.ndarray:
        """``memo`` keeps the known terms of words already met; start with an empty one."""
        data, known = text.encode(), set()
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        for word in _words(data):
            if (found := memo.get(word)) is None:
                found = memo[word] = [self.index[t] for t in _forms(word) if t in self.index]
            if found:
                known.update(found)
        known = sorted(known.union(self.index[t] for t in _marks(data) if t in self.index))
        odds = self.constants + self.weights[:, known].sum(axis=1)
        for k in range(len(odds)):
            odds[k] += self.links[k, :k] @ _bounded(odds[:k])
        return _sigmoid(odds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bounded(odds: np.ndarray) -> np.ndarray:
    return np.clip(odds, -5, 5)


def _fit(rows: np.ndarray, cols: np.ndarray, extra: np.ndarray, y: np.ndarray, n_terms: int, steps: int = 150, penalty: float = 0.1) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression by accelerated gradient steps, each weight scaled by
    how many rows have its term. (rows, cols): which row contains which term."""
    n = len(y)
    scale = np.sqrt(np.bincount(cols, minlength=n_terms) + 4 * penalty)
    extra_scale = np.sqrt((extra**2).sum(axis=0) + 1)
    w, v, c = np.zeros(n_terms), np.zeros(extra.shape[1]), 0.0
    look = (w, v, c)
    per_row = np.bincount(rows, minlength=n)
    rate = 4 / (max(per_row.max(initial=0), 1) + extra.shape[1] + 1)
    for step in range(steps):
        lw, lv, lc = look
        odds = np.bincount(rows, weights=(lw / scale)[cols], minlength=n) + extra @ (lv / extra_scale) + lc / np.sqrt(n)
        error = _sigmoid(odds) - y
        new = (
            lw - rate * (np.bincount(cols, weights=error[rows], minlength=n_terms) / scale + penalty * lw / scale**2),
            lv - rate * (extra.T @ error / extra_scale),
            lc - rate * error.sum() / np.sqrt(n),
        )
        gain = step / (step + 3)
        look = tuple(a + gain * (a - b) for a, b in zip(new, (w, v, c)))
        w, v, c = new
    return w / scale, v / extra_scale, c / np.sqrt(n)


def training_sample(labels: DataFrame, docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``training_rows`` labelled documents, picked evenly by a hash of ``doc_id``.

    Both tables are thinned before they are joined, so that only the sample's
    texts are moved."""
    parts = 1_000_000
    share = training_rows * parts // max(1, labels.count())
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share
    return materialize(labels.where(picked).join(docs.where(picked).select("doc_id", "text"), "doc_id"), "training-rows")


def train_chain(labelled: DataFrame, categories: list[str]) -> Chain:
    """Fit a chain to rows with a ``text`` and a 0/1 column per category.

    The rows' known terms are gathered on the driver: give it a bounded
    sample. Rows with a null label are left out. Terms are chosen by how much
    more often a category's rows contain them than chance would have it.
    Texts are dealt to folds by a hash, so that copies share one. Without rows,
    every category has a probability near zero.
    """
    ship_package(labelled.sparkSession, by_value=False)
    rows = labelled.select(text_of().alias("text"), *(F.col(c).cast("double").alias(c) for c in categories)).dropna(subset=categories)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, positive = Counter(), [Counter() for _ in categories]
        for batch in batches:
            for text, labels in zip(batch["text"], batch[categories].to_numpy()):
                found = terms(text)
                total.update(found)
                for counter, label in zip(positive, labels):
                    if label:
                        counter.update(found)
        yield pd.DataFrame({"term": list(total), "n": list(total.values())} | {f"n{k}": [c[t] for t in total] for k, c in enumerate(positive)})

    sums = rows.agg(F.count(F.lit(1)), *(F.sum(c) for c in categories)).first()
    schema = "term binary, n long, " + ", ".join(f"n{k} long" for k in range(len(categories)))
    counts = rows.mapInPandas(counted, schema).groupBy("term").agg(F.sum("n").alias("n"), *(F.sum(f"n{k}").alias(f"n{k}") for k in range(len(categories)))).where(F.col("n") >= MIN_TERM_ROWS)
    chosen: set[bytes] = set()
    for k in range(len(categories)):
        have, all_have = sums[k + 1] or 0, sums[0]
        expected = F.col("n") * (have / max(1, all_have))
        # How far the count lies from what chance gives, in standard deviations.
        surprise = F.abs(F.col(f"n{k}") - expected) / F.sqrt(expected * (1 - have / max(1, all_have)) + 1)
        chosen.update(bytes(r.term) for r in counts.orderBy(surprise.desc(), "term").limit(TERMS_PER_CATEGORY).select("term").collect())
    index = {t: i for i, t in enumerate(sorted(chosen))}

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(i for i in map(index.get, terms(t)) if i is not None) for t in batch["text"]]
            folds = [zlib.crc32(t.encode()) % FOLDS for t in batch["text"]]
            yield pd.DataFrame({"fold": folds, "found": found, "labels": batch[categories].to_numpy().tolist()})

    table = rows.mapInPandas(indexed, "fold int, found array<int>, labels array<double>").collect()
    table.sort()
    n, k = len(table), len(categories)
    at = np.repeat(np.arange(n), [len(r.found) for r in table]) if n else np.zeros(0, dtype=int)
    cols = np.array([i for r in table for i in r.found], dtype=int)
    labels = np.array([r.labels for r in table]).reshape(n, k)
    fold = np.array([r.fold for r in table], dtype=int)
    chain = Chain(categories, index, np.zeros((k, len(index))), np.zeros((k, k)), np.full(k, 0.0 if n else _NO_ODDS))
    earlier = np.zeros((n, 0))
    for j in range(k if n else 0):
        chain.weights[j], chain.links[j, :j], chain.constants[j] = _fit(at, cols, earlier, labels[:, j], len(index))
        if j + 1 < k:
            odds = np.zeros(n)
            for f in set(fold.tolist()) if len(set(fold.tolist())) > 1 else ():
                train, own = fold != f, fold[at] != f
                w, v, c = _fit((np.cumsum(train) - 1)[at[own]], cols[own], earlier[train], labels[train, j], len(index))
                given = np.bincount(at, weights=w[cols], minlength=n) + earlier @ v + c
                odds[~train] = given[~train]
            earlier = np.column_stack([earlier, _bounded(odds)])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with the column ``probabilities``: an array with one per category.

    Null texts count as empty. Every row is scored by itself, so repeated rows
    and null ids need no care.
    """
    ship_package(docs.sparkSession, by_value=False)

    @F.pandas_udf("array<double>")
    def chained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[bytes, list[int]] = {}
        for texts in batches:
            yield pd.Series([chain.probabilities(t, memo).tolist() for t in texts])

    return docs.withColumn("probabilities", chained(text_of()))


def corpus_chain(spark: SparkSession, sf_dir: str) -> Chain:
    """The chain from low quality to toxic, trained on the labelled documents."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train_chain(training_sample(labels, read_table(spark, sf_dir, "documents")), ["low_quality", "toxic"])


def drop_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that are more likely clean than toxic; columns as in ``docs``.

    A chain trained without labels keeps them all."""
    texts = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text"))
    return score_toxicity(texts, chain).where(F.element_at("probabilities", -1) < 0.5).select("doc.*")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and the verdict."""
    found = score_toxicity(read_table(spark, sf_dir, "documents").select("doc_id", "text"), corpus_chain(spark, sf_dir))
    low, toxic = F.element_at("probabilities", 1), F.element_at("probabilities", 2)
    return found.select("doc_id", low.alias("p_low_quality"), toxic.alias("p_toxic"), (toxic >= 0.5).alias("toxic"))
