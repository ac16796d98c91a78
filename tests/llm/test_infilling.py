"""Cuts and rearranged texts against slicing of Python strings."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import infilling

TEXTS = ["", None, "a", "é", "日本語テキスト", "plain words here", "mixed é 😀 x\n" * 30, "has a <S> inside", "<", "0123456" * 9, "😀" * 5000, "same text", "same text"]


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or "<S>" in text or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(d % (len(text) + 1) for d in draws[:2])
    if draws[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, t, "own", i) for i in range(40) for t in TEXTS[i % len(TEXTS) :][:1]] + [(None, "no id", None, None), (3, "é", "own", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infilling string, cuts long")
    found = infilling.fill_in_middle(docs)
    assert found.columns == [*docs.columns, "infilling_"]
    got = found.withColumn("back", infilling.restored(F.col("infilling_.output"), F.col("infilling_.form"))).collect()
    assert sorted((str(r.doc_id), tuple(r.infilling_)) for r in got) == sorted((str(i), _expected(i, t)) for i, t, *_ in rows)
    assert {r["infilling_"].form for r in got} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in got)


def test_empty_table(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sentinels_must_be_told_apart(spark):
    with pytest.raises(ValueError):
        infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), sentinels=("<P<", "<S>", "<M>"))


def test_every_cut_of_a_batch():
    texts = [t or "" for t in TEXTS[:10]]
    for step in range(70):
        first, second = np.full(len(texts), step), np.arange(len(texts)) * 3
        # The slice starts within the batch's buffers.
        found = infilling.cut_units(pa.array(["before é", *texts]).slice(1), first, second)
        for i, t in enumerate(texts):
            a, b = sorted((step % (len(t) + 1), 3 * i % (len(t) + 1)))
            expected = (len(t), a, b - a, len(t[:a].encode()), len(t[:b].encode()))
            assert tuple(int(v[i]) for v in found.values()) == expected
