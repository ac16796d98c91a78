"""Secrets in texts, told from copied examples by who owns them.

Candidates are found by pattern. Their hashes are then counted over the whole
corpus: a value that several owners or many repositories have is an example that
people copy; one that a single owner has in few places looks live. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tributary.llm.common import materialize, row_key, text_of
from tributary.tables import read_table

# Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Long runs of letters with a digit anywhere count as secrets only where one owner alone has them, in few repositories.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}", 0, 20)
EXAMPLE_OWNERS = 3
# An owner uses a live secret in some repositories, but not in so many.
EXAMPLE_REPOSITORIES = 10


def _found(text: Column, kind: str, pattern: str, group: int) -> Column:
    """One struct per match: lengths of the match and of what precedes it, and the value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    measured = lambda texts: F.transform(texts, lambda x: F.length(x))
    hashes = F.transform(values, lambda v: F.struct(F.length(v).alias("length"), F.sha2(v, 256).alias("sha256")))
    parts = F.arrays_zip(measured(F.split(text, pattern, -1)).alias("before"), measured(matches).alias("size"), hashes.alias("value"))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), parts.alias("parts")))


def secret_spans(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Distinct spans (row, rank, kind, start, end, owners, repositories, live).

    ``start`` and ``end`` count characters, ``rank`` is the kind's place in the
    list of kinds, ``owners`` and ``repositories`` say how many have the value.
    Null owners and repositories are not counted."""
    kinds = [*PATTERNS, OPAQUE]
    least = F.create_map(*(F.lit(x) for kind, _, _, n in kinds for x in (kind, n)))
    texts = docs.select(row_key().alias("row"), text_of().alias("text"), owner.alias("owner"), repository.alias("repository"))
    found = F.array_compact(F.array(*(_found(F.col("text"), *kind[:3]) for kind in kinds)))
    rows = texts.select("row", "owner", "repository", F.monotonically_increasing_id().alias("scanned"), F.explode(found).alias("found"))
    parts = rows.select("row", "owner", "repository", "scanned", "found.kind", F.posexplode("found.parts").alias("at", "part"))
    so_far = W.partitionBy("scanned", "kind").orderBy("at")
    spans = parts.withColumn("end", F.sum(F.col("part.before") + F.coalesce("part.size", F.lit(0))).over(so_far))
    spans = spans.where(F.col("part.value.length") >= least[F.col("kind")])
    rank = F.array_position(F.array(*(F.lit(k[0]) for k in kinds)), F.col("kind"))
    spans = materialize(spans.select("row", "owner", "repository", rank.alias("rank"), "kind", (F.col("end") - F.col("part.size")).alias("start"), "end", F.col("part.value.sha256").alias("sha256")), "secret-spans")
    owners = spans.select("sha256", "owner").distinct().groupBy("sha256").agg(F.count("owner").alias("owners"))
    repositories = spans.select("sha256", "repository").distinct().groupBy("sha256").agg(F.count("repository").alias("repositories"))
    known = spans.drop("owner", "repository").distinct().join(owners.join(repositories, "sha256"), "sha256")
    return known.withColumn("live", (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES))


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per document: ``row`` (its key) and ``spans``, by start, then kind.

    Spans found by pattern always count. Opaque runs are added where they look
    live, a single owner has them and no other span covers them. Null texts count as empty;
    rows repeated whole all get the same spans."""
    spans = secret_spans(docs, owner, repository).withColumn("opaque", F.col("kind") == OPAQUE[0])
    by_row = spans.where(~F.col("opaque") | (F.col("live") & (F.col("owners") <= 1))).groupBy(F.col("row").alias("span_row")).agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "owners", "repositories", "live", "opaque"))).alias("spans")
    )
    apart = lambda s: F.exists("spans", lambda b: ~b.opaque & (b.start < s.end) & (b.end > s.start))
    by_row = materialize(by_row.withColumn("spans", F.filter("spans", lambda s: ~s.opaque | ~apart(s))), "row-secrets")
    return docs.select(row_key().alias("row")).join(by_row, F.col("row") == F.col("span_row"), "left").select("row", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def secrets_by_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets by kind, with how many look live and how many are examples."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"), F.col("source"), F.col("doc_id"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: lambda s: s.kind == kind
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    return found.select(
        F.col("row.id").alias("doc_id"), *(count(of_kind(k)).alias(f"n_{k}") for k, *_ in PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: ~s.opaque)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        count(lambda s: s.live).alias("n_live"), count(lambda s: ~s.live).alias("n_examples"),
    )
