"""Main text of web pages by the consensus of each host's pages.

Every page's containers are scored by how much unlinked text they hold. Each
page votes for the path of its best container, written as tags and classes
without numbers, and the path with most votes on a host says where that
host's pages keep their text. A container inside an article stands for the whole
article, so that its headline and lead stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import materialize
from tributary.session import ship_package
from tributary.tables import read_table

CONTAINERS = set("html body main article section div aside header footer nav form fieldset dialog table tbody tr td th ul ol dl menu blockquote figure details center".split())
BREAKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption summary caption".split())
UNSEEN = set("head script style noscript template iframe svg canvas object select button textarea title".split())
# What may stand in a head; anything else ends it, also without its end tag.
HEAD_PARTS = set("title meta link base basefont style script noscript template".split())
ASIDE = set("nav aside footer form menu dialog fieldset".split())
# Words in a class, id or role that mark a container as no part of the article.
FURNITURE = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|replies|cookies?|consent|disclaimer|footer|header|masthead|menu|nav\w*|newsletter|notice|pagination|popup|modal|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary)([\s_-]|$)",
    re.I,
)
_ARTICLE = re.compile(r"(.*/(?:article|main)(?:\.[^/]*)?/)")
_FALL_OFF = 0.8
Block = tuple[str, str, int, bool]


class _Blocks(HTMLParser):
    """Collects (path of the container, text, linked characters, whether it is a
    headline) in page order, and for each the open containers that look like furniture,
    by number and length of path.

    ``unclosed`` gathers hidden tags whose end is missing. Given as ``loose``, such
    tags end at the next container or paragraph."""

    def __init__(self, loose: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.loose = loose
        self.unclosed: set[str] = set()
        self.nested = 0
        self.blocks: list[Block] = []
        self.marks: list[tuple[tuple[int, int], ...]] = []
        self.stack: list[tuple[str, str, tuple[tuple[int, int], ...]]] = []
        self.opened = 0
        self.headline = False
        self.text: list[str] = []
        self.linked = self.in_link = 0
        self.unseen = ""

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, path, marks = self.stack[-1] if self.stack else ("", "/", ())
            self.blocks.append((path, text, self.linked, self.headline))
            self.marks.append(marks)
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen:
            if tag == self.unseen == "button":
                # Buttons do not nest: the first one was never closed.
                self.unclosed.add(tag)
            elif tag == self.unseen:
                self.nested += 1
            ended = tag not in HEAD_PARTS if self.unseen == "head" else self.unseen in self.loose and tag in CONTAINERS | BREAKS
            if tag != "body" and not ended:
                return
            self.unseen = ""
        if tag in UNSEEN:
            self.unseen, self.nested = tag, 0
        elif tag in CONTAINERS:
            self.flush()
            named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
            path, marks = self.stack[-1][1:] if self.stack else ("/", ())
            in_article = _ARTICLE.match(path)
            # An article's own header holds its headline.
            names = [v.lower().replace("header", "") if in_article else v for v in named.values()]
            out = tag in ASIDE or (tag == "header" and not in_article)
            out = out or (tag not in ("html", "body", "article", "main") and any(map(FURNITURE.search, names)))
            self.opened += 1
            classes = ".".join(sorted(re.sub(r"\d+", "", named.get("class", "")).split()))
            path = f"{path}{tag}{'.' + classes if classes else ''}/"
            self.stack.append((tag, path, (*marks, (self.opened, len(path))) if out else marks))
        elif tag in BREAKS:
            self.flush()
            self.headline = tag == "h1"
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen and self.nested:
                self.nested -= 1
            elif tag == self.unseen:
                self.unseen = ""
        elif tag in CONTAINERS:
            if any(t == tag for t, _, _ in self.stack):
                self.flush()
                while self.stack.pop()[0] != tag:
                    pass
        elif tag in BREAKS:
            self.flush()
            self.headline = False
        elif tag == "a":
            self.in_link = 0

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            self.linked += self.in_link * len(data)


def _unlinked(block: Block) -> int:
    return max(0, len(block[1]) - 2 * block[2])


def _wraps_story(inside: list[Block], outside: list[Block]) -> bool:
    """Whether a container that looks like furniture holds the story all the same.

    It must have more text than all that is seen without it, and the headline or
    the article. Without either it must have nearly all text, so that long
    comments or notices do not pass for a short story. Paths of ``inside`` start
    at the container."""
    text, rest = sum(map(_unlinked, inside)), sum(map(_unlinked, outside))
    if text <= rest:
        return False
    if any(b[3] or "/main" in b[0] for b in inside):
        return True
    if any(b[3] or _ARTICLE.match(b[0]) for b in outside):
        return False
    return text > 10 * rest or any(_ARTICLE.match(b[0]) for b in inside)


def _parsed(html: str, loose: frozenset[str] = frozenset()) -> _Blocks:
    parser = _Blocks(loose)
    parser.feed(html)
    parser.close()
    parser.flush()
    unclosed = parser.unclosed | ({parser.unseen} if parser.unseen else set())
    return parser if unclosed <= loose | {"head"} else _parsed(html, loose | unclosed)


def page_blocks(html: str) -> list[Block]:
    """The page's blocks outside furniture.

    Names alone do not make furniture: a form or a "sidebar-wrap" around the
    story is opened, and what looks like furniture inside it is judged anew."""
    parser = _parsed(html)
    opened: set[tuple[int, int]] = set()
    while True:
        seen, hidden = [], defaultdict(list)
        for block, marks in zip(parser.blocks, parser.marks):
            closed = next((m for m in marks if m not in opened), None)
            if closed is None:
                seen.append(block)
            else:
                hidden[closed].append((block[0][closed[1] - 1 :], *block[1:]))
        largest = max(hidden, key=lambda m: sum(map(_unlinked, hidden[m])), default=None)
        if largest is None or not _wraps_story(hidden[largest], seen):
            return seen
        opened.add(largest)


def best_path(blocks: list[Block]) -> str:
    """The container with most unlinked text; text further down counts less.

    It is widened to the article around it, or to the nearest container around it
    that has the headline beside it."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        path, weight = block[0], float(_unlinked(block))
        while path:
            scores[path] += weight
            weight *= _FALL_OFF
            path = path[: path.rstrip("/").rfind("/") + 1] if path != "/" else ""
    best = max(scores, key=lambda p: (scores[p], p), default="/")
    if article := _ARTICLE.match(best):
        return article[1]
    return max((b[0] for b in blocks if b[3] and best.startswith(b[0])), key=len, default=best)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text), blocks joined by newlines.

    Null or blank pages give an empty text. A page without its host's winning
    path falls back to its own best container; pages without a host vote
    together. Repeated rows stay.
    """
    ship_package(pages.sparkSession, by_value=False)
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    known = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [page_blocks(h) for h in batch.column(3).to_pylist()]
            blocks = pa.array([[{"path": p, "text": t} for p, t, *_ in b] for b in found], kind)
            best = pa.array([best_path(b) for b in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], blocks, best], names=["page_id", "url", "host", "blocks", "best"])

    kinds = {f.name: f.dataType.simpleString() for f in known.schema}
    schema = f"page_id {kinds['page_id']}, url string, host string, blocks array<struct<path: string, text: string>>, best string"
    found = materialize(known.mapInArrow(parsed, schema), "page-blocks")
    votes = found.where(F.size("blocks") > 0).groupBy("host", "best").agg(F.count(F.lit(1)).alias("votes"))
    winners = materialize(votes.groupBy("host").agg(F.max_by("best", F.struct("votes", "best")).alias("winner")), "host-paths")
    below = lambda path: F.filter("blocks", lambda b: F.startswith(b.path, F.col(path)))
    chosen = found.join(winners, "host", "left").withColumn("own", below("winner"))
    kept = F.when(F.size("own") > 0, F.col("own")).otherwise(below("best"))
    return chosen.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b.text), "\n").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    return extract_pages(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
