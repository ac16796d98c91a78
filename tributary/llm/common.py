"""What the corpus operators share: rows, words and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_path

# Whether Spark drops a query's shuffle files as soon as the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that a lost executor costs no recomputation, and
    gives the optimiser the real size, so that it broadcasts the table only
    where that is small. Nothing reads the shuffle files after that, so they
    are dropped at once and not whenever the driver collects its garbage.
    """
    return _written(df, scratch_path(df.sparkSession, name))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``materialize`` for tables that nobody reads after the ``with`` block.

    They lie in a new folder of their own, which is removed at the end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "short-lived"))
    numbers = count()
    try:
        yield lambda df, name: _written(df, f"{folder.toString()}/{name}-{next(numbers)}")
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Identity of a row: its id together with a hash of its text.

    Rows that repeat an id with another text stay apart, a null id is an id
    like any other, and rows repeated whole share one key.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_of(text_column)).alias("hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Texts of ASCII characters take the fast path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key is in the column ``row`` of ``keys``, each
    once: of rows repeated whole one stays. Columns are those of ``docs``."""
    mark = free_name(docs, "row")
    kept = docs.withColumn(mark, row_key())
    kept = kept.join(keys.select(F.col("row").alias(f"{mark}_kept")).distinct(), F.col(mark) == F.col(f"{mark}_kept"), "left_semi")
    return kept.dropDuplicates([mark]).select(*docs.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
