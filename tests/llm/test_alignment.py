"""Aligned tokens against a walk over both id lists, and the perfect hash against a dictionary."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tributary.llm import alignment

TEXTS = ["", None, "x", "The walkers' house isn't 12345 old.", "  two  spaces\n\nand lines\t", "日本語 é 😀", "<|endoftext|> and <s> as text", "a ▁ b", "the house " * 3000, "the house", "the house", " ", "\x00 \x85", "ends with space ", "tab\t x", "the ▁house", "no\u00a0 break"]


def _expected(texts):
    first_path, second_path = alignment.default_tokenizers()
    first, second = Tokenizer.from_file(first_path), sentencepiece.SentencePieceProcessor(model_file=second_path)
    first.encode_special_tokens = True
    with open(first_path, encoding="utf-8") as definition, open(second_path, "rb") as model:
        both = alignment.Tokenizers(definition.read(), model.read())
    rows, documents = [], Counter()
    for text in texts:
        data = (" " + text).encode() if text else b""
        a, b = first.encode(data.decode(), add_special_tokens=False).ids, second.encode(text or "")
        if any(b"".join(size[i] for i in ids) != data for ids, size in zip((a, b), both.bytes)):
            a = b = []
        # Which tokens cover each byte: neighbouring equal pairs are one link.
        cover = list(zip([k for k, i in enumerate(a) for _ in both.bytes[0][i]], [k for k, i in enumerate(b) for _ in both.bytes[1][i]]))
        links = list(dict.fromkeys(cover))
        groups, ids = [], ([], [])
        for k, (x, y) in enumerate(links):
            for held, new in zip(ids, (x, y)):
                if new not in held:
                    held.append(new)
            if k + 1 == len(links) or (links[k + 1][0] > x and links[k + 1][1] > y):
                groups.append(",".join(str(a[i]) for i in ids[0]) + "|" + ",".join(str(b[i]) for i in ids[1]))
                ids = ([], [])
        rows.append((a, b, groups, [(a[x], b[y]) for x, y in links]))
        documents.update(set(rows[-1][3]))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(g), len(l), sum(documents[p] == best[p[0]] for p in l), sum(documents[p] for p in l), ";".join(g)) for a, b, g, l in rows]


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 20])
def test_alignment_equals_a_walk_over_both(spark, pairs_at_once):
    rows = [(i if i % 4 else None, t, i) for i, t in enumerate(TEXTS)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, a long"), *alignment.default_tokenizers(), pairs_at_once=pairs_at_once)
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(_expected(TEXTS))


def test_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *alignment.default_tokenizers()).collect() == []


def test_first_tokenizer_gives_the_ids_of_its_definition():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as definition, open(alignment.default_tokenizers()[1], "rb") as model:
        both = alignment.Tokenizers(definition.read(), model.read())
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    ids, counts = both.encode(texts)
    for text, own in zip(texts, np.split(ids[0], np.cumsum(counts[0])[:-1])):
        assert len(own) == 0 or own.tolist() == plain.encode(" " + text, add_special_tokens=False).ids


def test_perfect_hash_places_every_pair_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 47, 5000))
    shards = []
    for shard in (0, 1, 2):
        own = keys[keys % 3 == shard]
        levels, placed = alignment.perfect_levels(own)
        shards.append((shard, [len(x) for x in levels], np.packbits(np.concatenate(levels), bitorder="little").tobytes(), placed.tobytes()))
    index = alignment.PairIndex(shards, 3)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.keys[index.find(keys)] == keys).all()
    assert (index.find(np.setdiff1d(keys + 1, keys)) == -1).all()
