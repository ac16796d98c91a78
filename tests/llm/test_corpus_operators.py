"""Corpus operators against brute-force versions, on small tables made up here."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import decontaminate, exact_dedup, packing, page_text, personal_data, repeats, secrets, simhash, suffix_tree, toxicity
from tributary.llm.common import materialize, short_lived_tables

SCHEMA = "doc_id long, text string, source string, row long"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: near and exact copies, repeated ids, nulls, an empty and a long text."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "mo", "ri", "Té", "su") for b in ("n", "lo", "x", "dé", "")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(3, 90))), f"s{i % 3}", i) for i in range(30)]
    rows += [(40 + i, rows[i][1], "s0", None) for i in range(8)] + [(60 + i, rows[i][1] + " end", None, 1) for i in range(5)]
    return rows + [(3, None, "s1", 3), (None, "", "s2", None), (None, rows[0][1], "s2", 0), rows[1], (90, "ka " * 9000, "s1", 2)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).cache()


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_duplicates_even_when_fingerprints_collide(docs, texts, primes):
    found = exact_dedup.exact_duplicates(docs, primes=primes).collect()
    sizes = Counter(t[1] or "" for t in texts)
    assert sorted(r.group_size for r in found) == sorted(n for n in sizes.values() for _ in range(n))
    assert sum(r.kept for r in found) == len(sizes)


def test_the_largest_id_of_equal_texts_stays(spark):
    rows = [(i, "the very same text") for i in range(60)] + [(None, "the very same text"), (7, ""), (9, None), (9, None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.row.id), r.keep_id, r.group_size) for r in found) == sorted((str(i), 59 if t else 9, 61 if t else 3) for i, t in rows)
    assert sorted(r.row.id for r in found if r.kept) == [9, 59]


def test_fingerprint_does_not_depend_on_chunks():
    data = np.arange(1, 5000, dtype=np.uint64) % np.uint64(256) + np.uint64(1)
    assert len({exact_dedup.Polynomial(exact_dedup.PRIMES[0], 69_069, chunk).of(data) for chunk in (7, 64, 1 << 16)}) == 1


@pytest.mark.parametrize("cell_rows", [0, 64])
@pytest.mark.parametrize("bits", [1, 2])
def test_near_links_connect_what_brute_force_connects(spark, cell_rows, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), bits, cell_rows=cell_rows)
    root = {p: p for p in signed}

    def joined(pairs):
        label = dict(root)
        for a, b in pairs:
            old, new = label[a], label[b]
            label = {k: new if v == old else v for k, v in label.items()}
        groups = {}
        for k, v in label.items():
            groups.setdefault(v, set()).add(k)
        return {frozenset(g) for g in groups.values()}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits]
    assert joined([(r.a, r.b) for r in links.collect()]) == joined(near)


def test_near_duplicates_keep_columns(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_near_duplicates_without_own_ids_stay_apart(spark):
    apart = [" ".join(f"{w}{i}" for w in ("ka", "mo", "ri", "su", "te")) for i in range(8)]
    rows = [(None, t) for t in apart[:4]] + [(7, t) for t in apart[4:7]] + [(8, apart[7]), (9, apart[7]), (9, apart[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in rows[:8])


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [(1, " ".join(texts[2][1].split()[:20])), (2, "ka"), (3, texts[4][1]), (3, "mon lo"), (None, texts[5][1]), (4, None), (5, "..")]

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {tuple(w[s : s + 13]) for w in (words(t) for _, t in items) if w for s in range(max(1, len(w) - 12))}
    expected = []
    for doc_id, text, *_ in texts:
        w, hit = words(text), set()
        for size in {len(x) for x in windows}:
            hit.update(p for s in range(len(w) - size + 1) if tuple(w[s : s + size]) in windows for p in range(s, s + size))
        expected.append((str(doc_id), len(w), len(hit)))
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.row.id), r.n_words, r.n_hit) for r in found) == sorted(expected)


def test_repeats_equal_brute_force(docs, texts):
    size = 60
    data = [(t[1] or "").encode() for t in texts]
    seen = Counter(d[s : s + size] for d in data for s in range(len(d) - size + 1))
    expected = []
    for d in data:
        gone = {p for s in range(len(d) - size + 1) if seen[d[s : s + size]] > 1 for p in range(s, s + size)}
        expected.append((len(d), len(gone), sum(p - 1 not in gone for p in gone), bytes(c for p, c in enumerate(d) if p not in gone)))
    found = repeats.remove_repeats(docs, size).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_secrets_are_told_by_owners(spark):
    # Credentials made up for this test.
    rows = [(i, f'x token = "abcdefghijkl{0 if i < 4 else i}" é', f"o{i}") for i in range(6)] + [(7, "secret: token : abcdefghijklmnop", "o1"), (8, None, None)]
    found = {r.row.id: r.spans for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source"), F.col("doc_id")).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in found[0]] == [("assign", 2, 24, False)]
    assert [s.live for s in found[5]] == [True] and found[7] == [] and found[8] == []


def test_secrets_in_many_repositories_are_examples(spark):
    # Credentials made up for this test.
    rows = [(i, f'token = "abcdefghijkl{0 if i < 20 else i}" and made1up2opaque3{"copied" if i < 20 else "single"}4run', "o") for i in range(22)]
    rows[21] = (21, "nothing", "o")
    found = {r.row.id: r.spans for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source"), F.col("doc_id")).collect()}
    assert [(s.kind, s.owners, s.repositories, s.live) for s in found[0]] == [("assign", 1, 20, False)]
    assert [(s.kind, s.repositories, s.live) for s in found[20]] == [("assign", 1, True), ("opaque", 1, True)]


def test_opaque_runs_may_have_their_digit_anywhere(spark):
    # Keys made up for this test.
    keys = ["abcdef7hijklmnopqrstuvwxy", "key_test_abcdefghijklmnopqrst5", "9bcdefghijklmnopqrst", "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqr5"]
    rows = [(i, f"é {k}. {'w' * 9}", f"o{i}") for i, k in enumerate(keys)]
    found = {r.row.id: r.spans for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source"), F.col("doc_id")).collect()}
    assert [[(s.kind, s.start, s.end) for s in found[i]] for i in range(5)] == [[("opaque", 2, 2 + len(k))] for k in keys[:3]] + [[], []]


def test_personal_data_patterns():
    # Addresses and numbers made up for this test.
    text = "é a.b@mail.example, 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 +1 (555) 010-9999."
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_shapes_cover_long_words():
    # Web addresses and numbers made up for this test.
    path = "https://h.example/" + "part/" * 30
    assert personal_data.shape(path + "?n=5550101234") == "a:/a.a/?a=0000" != personal_data.shape(path + "?n=12")
    assert personal_data.shape("x" * 70 + "@h1") == "a@a0"


def test_random_field_learns_a_shape(spark):
    # Telephone numbers made up for this test.
    lines = [f"call +1 555 010 {n} today or 12 times" for n in range(1000, 1040)]
    rows = [(t, [dict(zip(("kind", "start", "end"), s)) for s in personal_data.pattern_spans(t)]) for t in lines]
    field = personal_data.train_field(spark.createDataFrame(rows, "text string, spans array<struct<kind: int, start: int, end: int>>"))
    new = "call +1 555 010 7777 today or 12 times"
    assert personal_data.added_spans([new], [[]], field) == [[(3, 5, 20)]]


def test_page_text_follows_the_host(spark):
    page = '<body><nav><a href="/">Home</a></nav><div class="story"><h1>T{0}</h1><p>A &amp; b<br>c {1}</p><div class="comments">no</div></div><footer>f</footer>'
    rows = [(i, "http://h.example/x", page.format(i, "long text " * i)) for i in range(4)] + [(9, None, None)]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "T0\nA & b c" and found[9] == ""


LONG = "long text " * 40


@pytest.mark.parametrize("page", [
    f'<article><header class="entry-header"><h1>T</h1><p>lead</p></header><div class="content"><p>{LONG}</p></div><section>end</section></article>',
    f'<div class="post"><h1>T</h1><p>lead</p><div class="content"><p>{LONG}</p></div><section>end</section></div><div>other</div>',
])
def test_page_text_keeps_what_stands_beside_the_body(spark, page):
    pages = spark.createDataFrame([(1, "http://h.example/x", f"<body><nav>n</nav>{page}</body>")], "page_id long, url string, html string")
    assert page_text.extract_pages(pages).first().text == f"T\nlead\n{LONG.strip()}\nend"


@pytest.mark.parametrize("page", [
    "<head><title>no</title><meta charset=utf-8><article><h1>T</h1><p>text</p></article>",
    "<title>no</title><article><h1>T</h1><p>text</p></article>",
    "<body><article><h1>T</h1><button>no<p>text</p></article>",
    "<body><article><h1>T</h1><button>no<p>text</p><button>no</button></article>",
    "<body><article><h1>T</h1><button><div>no</div></button><template><template>no</template><p>no</p></template><p>text</p></article>",
    "<body><article><h1>T</h1><svg><path><p>text</p></article>",
])
def test_missing_end_tags_hide_no_text(page):
    assert [b[1] for b in page_text.page_blocks(page)] == ["T", "text"]


def test_wrappers_that_look_like_furniture_are_opened():
    story, comments = f"<h1>T</h1><p>{LONG}</p>", f'<div class="comments"><article>{LONG * 9}</article></div>'
    texts = lambda body: [b[1] for b in page_text.page_blocks(f"<body><p>Tagline</p>{body}<footer>f</footer></body>")]
    for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
        for wrapped in (f'<form><div class="menu">m</div>{inner}{comments}</form>', f'<div class="content-sidebar-wrap">{inner}<aside>a</aside></div>'):
            assert texts(wrapped) == ["Tagline", "T", LONG.strip()]
    assert texts(f"<main>{story}{comments}</main>") == texts(f"<div>{story}</div>{comments}") == ["Tagline", "T", LONG.strip()]
    assert texts(f'<div class="content-sidebar-wrap"><p>{LONG}</p></div>') == ["Tagline", LONG.strip()]


def test_scores_count_words(docs, texts):
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    counts = Counter(w for i, t, *_ in texts if not out(i) for w in (t or "").encode().lower().split())
    rows = suffix_tree.score_texts(docs).collect()
    assert {r.train_tokens for r in rows} == {sum(counts.values()) + sum(not out(t[0]) for t in texts)}
    expected = sorted((str(i), sum(w in counts for w in (t or "").encode().lower().split()) + 1) for i, t, *_ in texts)
    assert sorted((str(r.doc_id), r.n_known) for r in rows) == expected and all(r.score < 0 for r in rows)


def test_rare_contexts_stay_in_a_large_corpus(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("qzxé", (9, 3, 2, 1), k=rng.randint(1, 9))) for _ in range(6))) for i in range(40)]
    rows += [(50, "ka " * 600_000), (51, "w" * 3000)]
    out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    words = Counter(w for i, t in rows if i not in out for w in t.encode().split())
    ends, follow = len(rows) - len(out), {}
    for word, n in [*words.items(), (None, ends)]:
        marked = b"\n\n" if word is None else b"\n" + word + b" "
        for i in range(1, len(marked)):
            for at in range(max(0, i - suffix_tree.DEPTH), i + 1):
                follow.setdefault(marked[at:i], Counter())[marked[i]] += n

    def chance(context, byte):
        below = chance(context[1:], byte) if context else 1 / 256
        seen = follow.get(context, {})
        total = sum(seen.values())
        if context and total:
            shorter = follow[context[1:]]
            gain = 2 * sum(n * np.log(n / total / (shorter[b] / sum(shorter.values()))) for b, n in seen.items())
            if total < suffix_tree.LEAST_CONTEXT or gain <= suffix_tree.DIVERGENCE * len(seen):
                return below
        return (seen.get(byte, 0) + len(seen) * below) / (total + len(seen)) if seen else below

    tokens, pull = sum(words.values()) + ends, len(words)

    def score(word):
        marked = b"\n" + word + b" "
        spelled = sum(np.log10(chance(marked[max(0, i - suffix_tree.DEPTH) : i], marked[i])) for i in range(1, len(marked)))
        return (np.log10(words[word] + pull * 10**spelled) if word in words else np.log10(pull) + spelled) - np.log10(tokens + pull)

    own = {w: score(w) for _, t in rows for w in t.encode().split()}
    own[b""] = np.log10((ends + pull * chance(b"\n", 10)) / (tokens + pull))
    steps = {i: Counter(zip([b"", *t.encode().split()], [*t.encode().split(), b""])) for i, t in rows}
    after = {}
    for (before, word), n in sum((steps[i] for i, _ in rows if i not in out), Counter()).items():
        after.setdefault(before, Counter())[word] += n

    def change(before, word):
        seen = after.get(before, Counter())
        ratio = lambda w: np.log10((max(seen[w] - 1, 0) / 10 ** own[w] if seen[w] > 1 else 0) + len(seen)) - np.log10(sum(seen.values()))
        gain = 2 * np.log(10) * sum(n * ratio(w) for w, n in seen.items()) if seen else 0
        return ratio(word) if gain > suffix_tree.DIVERGENCE * sum(n > 1 for n in seen.values()) and max(seen.values()) > 1 else 0

    monkeypatch.setattr(suffix_tree, "PAIR_SHARE", 5e-6)  # of the pairs met again some are common, some not
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, _ in rows:
        assert found[i] == pytest.approx(sum(n * (own[w] + change(c, w)) for (c, w), n in steps[i].items()))


def test_scores_depend_on_the_order_of_words(spark):
    kept = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 != 1][:30]
    new = [i for i in range(60) if i not in kept and zlib.crc32(str(i).encode()) % 5 == 1][:2]
    rows = [(i, "one two three four five six") for i in kept] + list(zip(new, ["one two three four five six", "six three one five two four"]))
    found = {r.doc_id: r for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    learned, mixed = (found[i] for i in new)
    assert learned.base_score == pytest.approx(7 * np.log10(30.5 / (210 + 0.5 * 8))) == mixed.base_score
    assert learned.score > learned.base_score > mixed.score


def test_written_tables_leave_no_dead_files(spark):
    blocks = lambda: {b.name() for b in _listed(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()) if b.isShuffle()}
    numbers, before = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), blocks()
    with short_lived_tables(spark) as written:
        found = written(numbers, "rests")
        folder = os.path.dirname(os.path.dirname(found.inputFiles()[0])).removeprefix("file://")
        assert len(found.collect()) == 7 and os.path.isdir(folder)
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))
    assert len(materialize(numbers, "rests").collect()) == 7
    until = time.monotonic() + 20
    while (left := blocks() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left


def _listed(seq):
    return [seq.apply(i) for i in range(seq.size())]


def test_chain_finds_held_out_toxic_texts(spark):
    # Made-up words; "grobble" and its forms stand for insults.
    rng = random.Random(3)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join(rng.choices(plain, k=30) + [f"grobble{rng.choice('xyz')}"] * toxic), int(toxic), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, odd int")
    chain = toxicity.train_chain(frame.where("doc_id < 300"), ["odd", "toxic"])
    found = toxicity.score_toxicity(frame.where("doc_id >= 300"), chain).collect()
    assert all((r.probabilities[1] > 0.5) == bool(r.toxic) for r in found)


def test_packing_has_no_gaps_and_few_sequences(spark):
    rng = random.Random(2)
    pieces = [(i, rng.choice([100, rng.randint(1, 90)])) for i in range(700)]
    found = packing.pack(spark.createDataFrame(pieces, "number long, length int"), 100, cell_pieces=150).collect()
    length, held = dict(pieces), {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + length[r.number]
    assert len(found) == len(pieces) and max(held.values()) <= 100
    assert len(held) <= len(packing.best_fit([n for _, n in pieces], list(range(len(pieces))), [], 100)) + 1


def test_packing_ends_on_empty_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    empty = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "").alias("text"))
    found = packing.pack_documents(empty, path).groupBy("sequence_id").agg(F.count_distinct("offset").alias("n"), F.max("offset").alias("last")).collect()
    assert sum(r.n for r in found) == 9000 and all(r.last == r.n - 1 < 2048 for r in found) and len(found) == 5


@pytest.mark.parametrize("cell_pieces", [20, 150])
def test_packing_ends_where_cells_fill_few_sequences(spark, cell_pieces):
    found = packing.pack(spark.range(700).selectExpr("id number", "1 length"), 100, cell_pieces).groupBy("sequence_id").count().collect()
    assert sorted(r["count"] for r in found) == [100] * 7


def test_token_ids_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for i, t, *_ in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        expected.update((i, s, zlib.crc32(np.array(ids[s : s + 2048], "<u4").tobytes())) for s in range(0, len(ids), 2048))
    assert Counter((r.doc_id, r.start, r.ids_crc32) for r in packing.document_pieces(docs, path).collect()) == expected


def test_plain_words_need_the_model_alone():
    from tokenizers import Tokenizer

    from tributary.llm.tokens import WordIds

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    text = "Élan naïve STRASSE straße ÿ ªº µ thoughtfully zzxqj"
    expected = np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    ids = WordIds(definition)
    ids.tokenizer = None
    assert ids.of(text) == expected


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == simhash.near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0
    assert suffix_tree.score_texts(none).count() == 0
    assert decontaminate.contamination(docs, items).where("contaminated").count() == 0


def test_chain_without_labels_keeps_every_document(spark, docs):
    chain = toxicity.train_chain(spark.createDataFrame([], "text string, toxic int"), ["toxic"])
    assert toxicity.drop_toxic(docs, chain).count() == docs.count()


def test_chain_learns_from_copies_of_one_text(spark):
    # All copies fall into one fold, so that no other rows are left to predict it from.
    chain = toxicity.train_chain(spark.createDataFrame([("same words", 0, 1)] * 30, "text string, odd int, toxic int"), ["odd", "toxic"])
    assert np.isfinite(chain.weights).all() and np.isfinite(chain.links).all() and np.isfinite(chain.constants).all()
