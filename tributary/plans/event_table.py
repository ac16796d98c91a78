"""One clean event table from both behaviour topics.

Producers send an event again when they are unsure, sometimes much later and
through the other topic. The table holds each event once all the same:
messages are first logged by topic, partition and offset, and the days that a
batch touches are then built anew from the log. A batch that is repeated after
a failure therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.strings import label
from tributary.functions.times import ts_to_ntz, utc_day
from tributary.plans.messages import JSON_TOPIC
from tributary.session import scratch_path
from tributary.sinks.tables import replace_partitions
from tributary.sources import topics as T
from tributary.streaming.runner import run_available
from tributary.tables import stream_table

EVENT = ["event_ms", "user_id", "item_id", "behavior"]
SOURCE = ["topic", "partition", "offset"]
EVENT_TABLE_COLUMNS = "event_ms bigint, user_id bigint, item_id bigint, behavior string, first_seen timestamp, messages bigint, event_date date"
# Days after the year 9999 have no date; such events share one partition.
_LAST_DATED_MS = 253_402_300_799_999


def _json_event(text: Column) -> Column:
    """The event of one complete JSON object whose numbers are whole and unquoted, else NULL."""
    value = F.try_parse_json(text)

    def field(name: str, kind: str, as_type: str) -> Column:
        found = F.try_variant_get(value, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(found) == kind, F.try_variant_get(value, f"$.{name}", as_type))

    numbers = [field(source, "BIGINT", "bigint").alias(name) for source, name in zip(("ts", "user_id", "item_id"), EVENT)]
    return F.when(T.is_json_object(text), F.struct(*numbers, label(field("behavior", "STRING", "string")).alias("behavior")))


def _csv_event(text: Column) -> Column:
    parts = T.parse_delimited_strict(text)
    return F.when(parts["ok"], F.struct(*(parts[name].alias(name) for name in EVENT[:3]), label(parts["behavior"]).alias("behavior")))


def decoded_events(records: DataFrame) -> DataFrame:
    """Topic records with their ``event``; it is NULL for every message that is
    not good: cut off, mistyped, or lacking one of the four fields."""
    text = T.value_text("value")
    event = F.when(F.col("topic") == JSON_TOPIC, _json_event(text)).otherwise(_csv_event(text))
    found = records.select(*SOURCE, "timestamp", "value", event.alias("event"))
    complete = F.lit(True)
    for name in EVENT:
        complete &= F.col(f"event.{name}").isNotNull()
    return found.withColumn("event", F.when(complete & (F.col("event.behavior") != ""), F.col("event")))


def create_event_table(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EVENT_TABLE_COLUMNS}) USING parquet PARTITIONED BY (event_date) LOCATION '{path}'")


def insert_events(batch: DataFrame, table: str, root: str) -> None:
    """Log a batch of topic records below ``root`` and bring ``table`` up to date.

    ``<root>/rejected`` keeps the messages that are no events. Both logs may
    hold a message twice after a failure; readers go by its source."""
    spark = batch.sparkSession
    decoded = decoded_events(batch).persist()
    try:
        decoded.where(F.col("event").isNull()).select(*SOURCE, "value").write.mode("append").parquet(f"{root}/rejected")
        good = decoded.where(F.col("event").isNotNull()).select(*SOURCE, "timestamp", "event.*")
        day = F.when(F.abs("event_ms") <= _LAST_DATED_MS, utc_day(F.when(F.abs("event_ms") <= _LAST_DATED_MS, F.col("event_ms"))))
        good = good.withColumn("event_date", day)
        good.write.mode("append").partitionBy("event_date").parquet(f"{root}/accepted")
        touched = good.select(F.col("event_date").alias("touched")).distinct()
        logged = spark.read.schema(good.schema).parquet(f"{root}/accepted")
        # Days are few, so Spark prunes the log by them.
        logged = logged.join(F.broadcast(touched), F.col("event_date").eqNullSafe(F.col("touched")), "left_semi")
        events = logged.dropDuplicates(SOURCE).groupBy("event_date", *EVENT).agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("messages"))
        replace_partitions(events.select(*EVENT, "first_seen", "messages", "event_date"), table)
    finally:
        decoded.unpersist()


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejected").dropDuplicates(SOURCE)


def behavior_topics_to_event_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert both behaviour topics into one event table partitioned by day.

    Give ``root`` to continue after a stop: the checkpoint, the logs and the
    table lie below it."""
    root = root or scratch_path(spark, "behavior-events")
    table = "behavior_events_" + "".join(c if c.isalnum() else "_" for c in root.rstrip("/").rsplit("/", 1)[-1])
    create_event_table(spark, table, f"{root}/table")
    stream = stream_table(spark, base_dir, "action_messages")
    run_available(stream.writeStream.foreachBatch(lambda batch, _i: insert_events(batch, table, root)), f"{root}/checkpoint")
    return spark.table(table).select("event_ms", "event_date", "user_id", "item_id", "behavior", ts_to_ntz(F.col("first_seen")).alias("first_seen"), "messages")


BEHAVIOR_TOPICS_TO_EVENT_TABLE_SQL = """
WITH m AS (SELECT *, decode(value) AS txt FROM action_messages),
j AS (SELECT *, CASE WHEN topic = 'user-behavior-json' AND json_valid(txt) THEN txt END AS js, CASE WHEN topic <> 'user-behavior-json' THEN string_split(txt, ',') END AS p FROM m),
e AS (SELECT "timestamp" AS seen,
  CASE WHEN js IS NOT NULL THEN CASE WHEN json_type(js::JSON, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js::JSON, '$.ts') AS BIGINT) END
       WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS event_ms,
  CASE WHEN js IS NOT NULL THEN CASE WHEN json_type(js::JSON, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js::JSON, '$.user_id') AS BIGINT) END
       WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS user_id,
  CASE WHEN js IS NOT NULL THEN CASE WHEN json_type(js::JSON, '$.item_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js::JSON, '$.item_id') AS BIGINT) END
       WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS item_id,
  lower(trim(CASE WHEN js IS NOT NULL THEN CASE WHEN json_type(js::JSON, '$.behavior') = 'VARCHAR' THEN json_extract_string(js::JSON, '$.behavior') END ELSE p[4] END, E' \\t\\n\\r\\x0b\\f')) AS behavior
  FROM j)
SELECT event_ms, make_timestamp(event_ms * 1000)::DATE AS event_date, user_id, item_id, behavior, make_timestamp(epoch_us(min(seen))) AS first_seen, count(*) AS messages
FROM e WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND behavior <> '' GROUP BY event_ms, user_id, item_id, behavior
"""
