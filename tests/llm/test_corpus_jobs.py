"""The ready-made corpus jobs return the digests and columns that they promise."""

from __future__ import annotations

import hashlib
import tempfile

import pytest

from tributary.llm import alignment, exact_dedup, infilling, quality

# Made-up documents: nulls, an empty and a repeated text, one outside ASCII.
TEXTS = [None, "", "the house by the river", "the house by the river", "été 日本 😀", "a <P> inside", "word " * 70]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="tributary-corpus-")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(2, 1), (6, 0), (99, 1)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def _rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_infilled_documents(spark, folder):
    found = _rows(infilling.infilled_documents(spark, folder))
    assert [found[i].restored_sha256 for i in range(len(TEXTS))] == [_digest(t or "") for t in TEXTS]
    assert [found[i].n for i in range(len(TEXTS))] == [len(t or "") for t in TEXTS]
    assert all((r.output_sha256 == r.restored_sha256) or r.form != "plain" for r in found.values())
    assert {found[i].form for i in (0, 1, 5)} == {"plain"} and found[5].prefix_chars is None


def test_aligned_tokenizers(spark, folder):
    found = _rows(alignment.aligned_tokenizers(spark, folder))
    groups = _rows(alignment.align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), *alignment.default_tokenizers()))
    assert [found[i].groups_sha256 for i in range(len(TEXTS))] == [_digest(groups[i].groups) if t else "" for i, t in enumerate(TEXTS)]
    assert found[0][1:] == (0, 0, 0, 0, 0, 0, "") and found[2][1:] == found[3][1:]
    assert found[2].count_sum >= 2 * found[2].n_links


def test_quality_verdicts(spark, folder):
    found = _rows(quality.quality_verdicts(spark, folder))
    assert [found[i].n_words for i in range(len(TEXTS))] == [len((t or "").split()) for t in TEXTS]
    assert all(r.base_failed and not r.kept for r in found.values())


def test_exact_duplicate_groups(spark, folder):
    found = _rows(exact_dedup.exact_duplicate_groups(spark, folder))
    assert [(found[i].keep_id, found[i].group_size, found[i].kept) for i in range(4)] == [(1, 2, False), (1, 2, True), (3, 2, False), (3, 2, True)]
    assert [found[i].text_sha256 for i in range(len(TEXTS))] == [_digest(t or "") for t in TEXTS]
