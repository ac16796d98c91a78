"""Statistics against plain counting; trees keep their constraints and tell made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tributary.llm import quality

SPACE = "[^\x20\x09-\x0d]"
TEXTS = ["", "one", "a b c a b c a b c", "a b c d", "x y\nx y\n \nx y z\n\n", "é# 日本| *\x1cw", "ab " * 40_000, "A b! c? 12.\r\n" * 3]


def _counts(text):
    words = re.findall(f"{SPACE}+", text)
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_plain_counting():
    rng = random.Random(3)
    made = [" ".join(rng.choices(["a", "b", "é", "c\n", "d|"], k=rng.randint(0, 30))) for _ in range(300)]
    for text in TEXTS + made:
        counts, features = quality.measure(text)
        assert counts == _counts(text)
        assert len(features) == len(quality.FEATURES) and np.isfinite(features).all()


def _sample(n, seed):
    rows = np.random.default_rng(seed).random((n, len(quality.FEATURES)))
    # More symbols are worse, but noise says otherwise for some.
    good = (rows[:, 2] + 0.3 * np.sin(20 * rows[:, 2]) + 0.2 * rows[:, 7] < 0.6).astype(int)
    return rows, good


def test_trees_learn_and_never_reward_a_constrained_feature():
    signs = list(quality.FEATURES.values())
    trees = quality.train_trees(*_sample(3000, 1), signs)
    rows, good = _sample(1000, 2)
    assert ((trees.odds(rows) >= 0) == good).mean() > 0.85
    for f, sign in enumerate(signs):
        if sign:
            steps = np.repeat(rows[:50], 40, axis=0)
            steps[:, f] = np.tile(np.linspace(-0.5, 1.5, 40), 50)
            assert (np.diff(sign * trees.odds(steps).reshape(50, 40), axis=1) >= -1e-9).all()


def test_order_of_rows_does_not_matter():
    rows, good = _sample(500, 4)
    signs, order = list(quality.FEATURES.values()), np.random.default_rng(5).permutation(500)
    assert (quality.train_trees(rows, good, signs, 5).leaf == quality.train_trees(rows[order], good[order], signs, 5).leaf).all()


def _documents(seed):
    # Texts made up for this test: sentences, and the same words shouted or marked with symbols.
    rng = random.Random(seed)
    words = ["river", "stone", "and", "the", "walks", "slowly", "bright", "under", "house", "seven"]
    rows = []
    for i in range(200):
        text = ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(10)) + "."
        junk = i % 3 == 0
        rows.append((i, re.sub(" ", rng.choice(["$$$ ", "!! "]), text).upper() if junk else text, 0 if junk else 1))
    return rows


def test_unseen_documents_are_judged(spark):
    schema = "doc_id long, text string, quality int"
    trees = quality.train_quality(spark.createDataFrame([*_documents(1), (1, None, None)], schema))
    odd = [(None, None, 1), (1, "", 1), (1, "too short", 1), (2, "a b c " * 100, 1), (2, "a b c " * 100, 1)]
    rated = quality.rate_quality(spark.createDataFrame(_documents(2) + odd, schema), trees)
    assert rated.columns == ["doc_id", "text", "quality", "quality_"]
    found = rated.collect()
    assert np.mean([r["quality_"].kept == bool(r.quality) for r in found[:200]]) > 0.97
    assert [(r["quality_"].base_failed, r["quality_"].kept) for r in found[200:]] == [(True, False)] * 5


def test_without_labels_only_the_limits_reject(spark):
    trees = quality.train_quality(spark.createDataFrame([], "text string, quality int"))
    docs = spark.createDataFrame([(i, t) for i, t, _ in _documents(3)] + [(None, "short")], "doc_id long, text string")
    assert quality.rate_quality(docs, trees).where("quality.kept").count() == 200
    assert quality.rate_quality(docs.limit(0), trees).collect() == []
