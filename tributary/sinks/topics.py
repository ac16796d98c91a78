"""Writing records to a message topic.

With a broker, records go through Spark's Kafka sink (at-least-once: a
retried task may write a record again, so each record carries a stable id
and readers drop repeats). Without one, a landed topic is a folder of
Parquet files in the same record layout written by the file sink, whose
commit log makes each micro-batch visible exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


@dataclass
class KafkaTopic:
    servers: str
    topic: str


@dataclass
class LandedTopic:
    path: str


def encode_text(text: Column, charset: str = "UTF-8") -> Column:
    """Text as bytes in ``charset`` (UTF-8 by default)."""
    return F.encode(text, charset)


def topic_records(df: DataFrame, value: Column, key: Column | None = None, ids: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows as topic records: key, value and identifying columns,
    which a broker sink carries as headers."""
    cols = [(key if key is not None else F.lit(None).cast("binary")).alias("key"), value.alias("value")]
    for name, col in (ids or {}).items():
        cols.append(col.alias(name))
    out = df.select(*cols)
    if ids:
        out = out.withColumn(
            "headers", F.array(*[F.struct(F.lit(n).alias("key"), F.encode(F.col(n).cast("string"), "UTF-8").alias("value")) for n in ids])
        )
    return out


def write_topic_stream(records: DataFrame, sink: KafkaTopic | LandedTopic) -> DataStreamWriter:
    if isinstance(sink, KafkaTopic):
        return records.writeStream.format("kafka").option("kafka.bootstrap.servers", sink.servers).option("topic", sink.topic)
    return records.drop("headers").writeStream.format("parquet").option("path", sink.path)


def read_records_once(records: DataFrame, id_cols: list[str]) -> DataFrame:
    """A reader's view of a topic without repeats of the same source record."""
    return records.dropDuplicates(id_cols)
