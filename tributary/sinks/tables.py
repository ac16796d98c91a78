"""Insert the rows of a query into a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def insert_select(df: DataFrame, table: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """``INSERT INTO table SELECT ...``. A batch DataFrame is inserted now
    (columns by position, as in SQL). A streaming one starts a continuous
    append of each micro-batch into the table and returns the running
    query; ``checkpoint`` is required so that a restart resumes without
    losing or repeating batches."""
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming insert needs a checkpoint location")
        return df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).toTable(table)
    df.write.insertInto(table)
    return None


def replace_partitions(df: DataFrame, table: str) -> None:
    """``INSERT OVERWRITE``: the partitions that ``df`` has rows for get exactly
    these rows, all others stay. Repeating it changes nothing."""
    conf, name = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(name)
    conf.set(name, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(name, before)
