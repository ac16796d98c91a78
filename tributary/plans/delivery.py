"""Streaming jobs that deliver to sinks: database tables, a key-value
hash, topics, files and several writers at once.

Each job runs its stream over everything available (``availableNow``),
then returns what a reader of the sink sees. Its checkpoint and its output
lie below ``root``: give the same folder again and the job continues where it
stopped. Without one it starts anew in a fresh folder under the cluster's
checkpoint directory. A live deployment uses the same writer with a
processing-time trigger (the ``*_TRIGGER`` constants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.numbers import cents, from_cents
from tributary.functions.strings import label
from tributary.functions.times import ts_to_ntz
from tributary.operators.running import Running, prefix_scan
from tributary.plans import messages
from tributary.plans.messages import CSV_TOPIC, JSON_TOPIC, decoded_csv, decoded_json
from tributary.plans.words import tokens
from tributary.session import local_path, scratch_path
from tributary.sinks import jdbc
from tributary.sinks.batch_log import BatchLog
from tributary.sinks.fanout import JsonLinesWriter, fan_out
from tributary.sinks.topics import LandedTopic, encode_text, read_records_once, topic_records, write_topic_stream
from tributary.sources import topics as T
from tributary.streaming.runner import run_available
from tributary.streaming.standing import add_changes, standing, standing_changes
from tributary.streaming.state import top_n_by_total_stream
from tributary.tables import files_per_portion, path_exists, read_table, stream_table

APPEND_TRIGGER = "1 second"  # flush at least every second (and every 100 rows)
TAIL_TRIGGER = "500 milliseconds"  # poll tailed files for growth
WATCH_TRIGGER = "1 second"  # poll a watched folder for new files
STANDING_PORTIONS = 4  # what has landed before a run is read in so many batches at most
DB_TOTALS_TRIGGER = "60 seconds"  # checkpoint interval of the database totals job


def _person_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "person_updates").select("seq", "id", "name", "age", "gender")


def _derby(root: str, table: str) -> jdbc.JdbcTable:
    return jdbc.JdbcTable(jdbc.derby_url(f"{local_path(root)}/db"), table)


# ---------------------------------------------------------- person records

def person_rows_to_db_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append person records to a table in batches of 100 rows with up to
    five retries per batch; a retried or replayed batch never duplicates rows."""
    root = root or scratch_path(spark, "person-append")
    target = _derby(root, "PERSONS")
    stream = _person_stream(spark, base_dir)
    jdbc.create_table(spark, target, stream.schema)
    writer = stream.writeStream.foreachBatch(lambda b, i: jdbc.exactly_once_batch(b, i, target, writer_id=root, batch_size=100, retries=5))
    run_available(writer, f"{root}/checkpoint")
    return jdbc.read_parallel(spark, target, "seq").select("seq", "id", "name", "age", "gender")


def person_rows_to_db_upsert(spark: SparkSession, base_dir: str, runs: int = 1) -> DataFrame:
    """Upsert person records by id; the row with the greatest seq wins,
    NULLs included. Running it again over the same input changes nothing."""
    root = scratch_path(spark, "person-upsert")
    target = _derby(root, "PERSONS")
    stream = _person_stream(spark, base_dir)
    jdbc.create_table(spark, target, stream.select("id", "seq", "name", "age", "gender").schema, primary_key=["id"])
    for run in range(runs):
        writer = stream.writeStream.foreachBatch(lambda b, _i: jdbc.upsert_batch(b, target, ["id"], order=["seq"]))
        run_available(writer, f"{root}/checkpoint-{run}")
    return jdbc.read_parallel(spark, target, "id").select("id", "name", "age", "gender")


def person_rows_to_db_exactly_once(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each batch and its id commit in one transaction; a replayed batch id
    is skipped, so every record is committed exactly once."""
    root = root or scratch_path(spark, "person-once")
    target = _derby(root, "PERSONS")
    stream = _person_stream(spark, base_dir)
    jdbc.create_table(spark, target, stream.schema)
    writer = stream.writeStream.foreachBatch(lambda b, i: jdbc.exactly_once_batch(b, i, target, writer_id=root))
    run_available(writer, f"{root}/checkpoint")
    return jdbc.read_parallel(spark, target, "seq").select("seq", "id", "name", "age", "gender")


PERSON_ROWS_TO_DB_APPEND_SQL = "SELECT seq, id, name, age, gender FROM person_updates"
PERSON_ROWS_TO_DB_EXACTLY_ONCE_SQL = PERSON_ROWS_TO_DB_APPEND_SQL
PERSON_ROWS_TO_DB_UPSERT_SQL = """
SELECT id, name, age, gender FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM person_updates) WHERE rn = 1
"""


# ------------------------------------------------------ behaviour topics

def _json_topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "action_messages").where(F.col("topic") == JSON_TOPIC)


def _kept_json(stream: DataFrame) -> DataFrame:
    d = decoded_json(stream)
    return d.where(F.col("valid") & T.keep_behavior(F.col("user_id"), F.col("behavior")))


def behavior_json_to_db_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Decoded, filtered JSON behaviour rows upserted by user_id; the
    message with the greatest (broker time, partition, offset) wins."""
    root = root or scratch_path(spark, "behavior-upsert")
    target = _derby(root, "USER_BEHAVIOR")
    rows = _kept_json(_json_topic_stream(spark, base_dir)).select(
        "user_id", "item_id", "behavior", F.col("timestamp").alias("broker_ts"),
        F.col("partition").cast("bigint").alias("src_partition"), F.col("offset").alias("src_offset"),
    )
    jdbc.create_table(spark, target, rows.schema, primary_key=["user_id"])
    writer = rows.writeStream.foreachBatch(lambda b, _i: jdbc.upsert_batch(b, target, ["user_id"], order=["broker_ts", "src_partition", "src_offset"]))
    run_available(writer, f"{root}/checkpoint")
    return jdbc.read_parallel(spark, target, "user_id").select("user_id", "item_id", "behavior")


BEHAVIOR_JSON_TO_DB_UPSERT_SQL = """
WITH m AS (SELECT *, decode(value) AS txt FROM action_messages WHERE topic = 'user-behavior-json'),
d0 AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM m),
j AS (SELECT *,
  CASE WHEN json_type(js::JSON) = 'OBJECT' AND json_type(js::JSON, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(js::JSON, '$.user_id')::BIGINT END AS user_id,
  CASE WHEN json_type(js::JSON) = 'OBJECT' AND json_type(js::JSON, '$.item_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(js::JSON, '$.item_id')::BIGINT END AS item_id,
  CASE WHEN json_type(js::JSON) = 'OBJECT' AND json_type(js::JSON, '$.behavior') = 'VARCHAR' THEN json_extract_string(js::JSON, '$.behavior') END AS behavior
  FROM d0),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
      FROM j WHERE user_id IS NOT NULL AND behavior IS NOT NULL AND behavior <> 'pay')
SELECT user_id, item_id, behavior FROM k WHERE rn = 1
"""


def behavior_json_to_db_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Decoded, filtered JSON behaviour rows appended to a keyless table;
    each micro-batch commits with its id, so a source offset lands once
    even across restarts."""
    root = root or scratch_path(spark, "behavior-append")
    target = _derby(root, "USER_BEHAVIOR")
    rows = _kept_json(_json_topic_stream(spark, base_dir)).select("user_id", "item_id", "behavior")
    jdbc.create_table(spark, target, rows.schema)
    writer = rows.writeStream.foreachBatch(lambda b, i: jdbc.exactly_once_batch(b, i, target, writer_id=root))
    run_available(writer, f"{root}/checkpoint")
    return jdbc.read_parallel(spark, target, "user_id").select("user_id", "item_id", "behavior")


BEHAVIOR_JSON_TO_DB_APPEND_SQL = BEHAVIOR_JSON_TO_DB_UPSERT_SQL.replace(
    ", row_number() OVER (PARTITION BY user_id ORDER BY \"timestamp\" DESC, partition DESC, \"offset\" DESC) AS rn", ""
).replace(" WHERE rn = 1", "")


def behavior_csv_topic_decode(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The CSV topic decoded with its declared schema and broker fields,
    filtered and written to an output table (file sink, exactly-once)."""
    root = root or scratch_path(spark, "behavior-csv")
    stream = stream_table(spark, base_dir, "action_messages").where(F.col("topic") == CSV_TOPIC)
    rows = decoded_csv(stream).where(T.keep_behavior(F.col("user_id"), F.col("behavior"))).select(
        "event_ms", "user_id", "item_id", "behavior", "partition", "offset", F.col("timestamp").alias("broker_ts")
    )
    run_available(rows.writeStream.format("parquet").option("path", f"{root}/table"), f"{root}/checkpoint")
    out = spark.read.parquet(f"{root}/table")
    return out.withColumn("broker_ts", ts_to_ntz(F.col("broker_ts")))


BEHAVIOR_CSV_TOPIC_DECODE_SQL = messages.BEHAVIOR_CSV_TOPIC_DECODE_SQL


def write_topic_encoded(spark: SparkSession, base_dir: str, charset: str = "UTF-8") -> DataFrame:
    """JSON behaviour records re-encoded in ``charset`` and produced as
    value-only records; delivery is at-least-once, so readers count
    distinct source ids."""
    root = scratch_path(spark, "topic-encoded")
    stream = _json_topic_stream(spark, base_dir).withColumn("__txt", T.value_text("value"))
    complete = stream.where(T.is_json_object(F.col("__txt")))
    records = topic_records(
        complete, encode_text(F.col("__txt"), charset),
        ids={"src_partition": F.col("partition").cast("bigint"), "src_offset": F.col("offset")},
    )
    run_available(write_topic_stream(records, LandedTopic(f"{root}/topic")), f"{root}/checkpoint")
    return read_records_once(spark.read.parquet(f"{root}/topic"), ["src_partition", "src_offset"]).select("src_partition", "src_offset", "value")


WRITE_TOPIC_ENCODED_SQL = """
WITH m AS (SELECT partition::BIGINT AS src_partition, "offset" AS src_offset, value, decode(value) AS txt FROM action_messages WHERE topic = 'user-behavior-json'),
d AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM m)
SELECT src_partition, src_offset, value FROM d WHERE coalesce(json_type(js::JSON) = 'OBJECT', false)
"""


def topic_relay_exactly_once(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Copy every record to an output topic with its source id; the
    landed topic's commit log and the id make each source record appear
    exactly once to readers, also after restarts."""
    root = root or scratch_path(spark, "topic-relay")
    stream = stream_table(spark, base_dir, "action_messages")
    records = topic_records(
        stream, F.col("value"), key=F.col("key"),
        ids={"src_topic": F.col("topic"), "src_partition": F.col("partition").cast("bigint"), "src_offset": F.col("offset")},
    )
    run_available(write_topic_stream(records, LandedTopic(f"{root}/topic")), f"{root}/checkpoint")
    out = read_records_once(spark.read.parquet(f"{root}/topic"), ["src_topic", "src_partition", "src_offset"])
    return out.select("src_topic", "src_partition", "src_offset", "key", "value")


TOPIC_RELAY_EXACTLY_ONCE_SQL = """
SELECT topic AS src_topic, partition::BIGINT AS src_partition, "offset" AS src_offset, key, value FROM action_messages
"""


def read_topic_from_offsets(spark: SparkSession, base_dir: str, starting: str | DataFrame = "earliest", root: str | None = None) -> DataFrame:
    """Consume the landed topics to their end and return all that was consumed.

    ``starting`` is 'earliest', 'latest' (only what lands after the start) or a
    table of committed offsets (topic, partition, next), for example
    ``sources.topics.next_offsets`` of what another consumer has stored. Give
    ``root`` to continue after a stop: the start position is then the first
    run's, and every partition goes on after the last offset consumed, also
    where its records have landed again in other files."""
    root = root or scratch_path(spark, "topic-read")
    out, start = f"{root}/out", f"{root}/start"
    if not path_exists(spark, start):
        nowhere = spark.createDataFrame([], "topic string, partition int, next long")
        chosen = {"earliest": nowhere, "latest": T.next_offsets(read_table(spark, base_dir, "action_messages"))}[starting] if isinstance(starting, str) else starting
        chosen.select("topic", "partition", "next").write.parquet(start)
    positions = spark.read.parquet(start)
    if path_exists(spark, out):
        positions = positions.unionByName(T.next_offsets(spark.read.parquet(out))).groupBy("topic", "partition").agg(F.max("next").alias("next"))
    # Fixed before the run: what it writes must not move its own start.
    positions = spark.createDataFrame(positions.collect(), "topic string, partition long, next long")
    rows = T.from_offsets(stream_table(spark, base_dir, "action_messages"), positions).select(
        "topic", F.col("partition").cast("bigint").alias("partition"), "offset",
        T.value_text("key").alias("key"), T.value_text("value").alias("value"), F.col("timestamp").alias("broker_ts"),
    )
    run_available(rows.writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(out).withColumn("broker_ts", ts_to_ntz(F.col("broker_ts")))


READ_TOPIC_FROM_OFFSETS_SQL = """
SELECT topic, partition::BIGINT AS partition, "offset", decode(key) AS key, decode(value) AS value, make_timestamp(epoch_us("timestamp")) AS broker_ts
FROM action_messages
"""


# ------------------------------------------------------------- rankings

def category_revenue_top3_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The three items with the most revenue of each category, in a table keyed
    by category and rank that is upserted whenever a ranking changes: of the rows
    written for a key the latest holds. Give ``root`` to continue after a stop."""
    root = root or scratch_path(spark, "category-top3")
    lines = stream_table(spark, base_dir, "order_lines").where(F.col("money").isNotNull()).select("category_id", "item_id", cents(F.col("money")).alias("cents"))
    ranked = top_n_by_total_stream(lines, "category_id", "item_id", "cents", 3)
    log = BatchLog(spark, f"{root}/log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id > log.last()[0]:
            log.write({"ranking": batch.withColumn("version", F.lit(batch_id).cast("long"))}, batch_id, None)

    run_available(ranked.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/checkpoint")
    rows = log.read("ranking", "category_id long, rank int, item_id long, total long, version long")
    return jdbc.latest_per_key(rows, ["category_id", "rank"], ["version"]).select("category_id", "rank", "item_id", from_cents(F.col("total")).alias("revenue"))


def revenue_by_order_status(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Orders and money that stand in each order status, with a grand total,
    updated whenever an order moves on. Give ``root`` to continue after a stop."""
    root = root or scratch_path(spark, "order-status-revenue")
    lines, events = (stream_table(spark, base_dir, name, files_per_portion(spark, base_dir, name, STANDING_PORTIONS)) for name in ("order_lines", "order_status"))
    lines = lines.select(F.col("order_id").alias("thing"), F.col("line_id").alias("part"), F.coalesce(cents(F.col("money")), F.lit(0)).alias("value"))
    events = events.where(F.col("status").isNotNull()).select(F.col("order_id").alias("thing"), F.col("status_id").alias("seq"), F.col("status_ms").alias("at"), label("status").alias("status"))
    log = BatchLog(spark, f"{root}/log")
    changes = standing_changes(lines, events)
    run_available(changes.writeStream.outputMode("update").foreachBatch(lambda batch, i: add_changes(batch, i, log)), f"{root}/checkpoint")
    return standing(log).select("status", "is_total", F.col("things").alias("orders"), from_cents(F.col("value")).alias("revenue"))


REVENUE_BY_ORDER_STATUS_SQL = """
WITH l AS (SELECT order_id, sum(c) AS c FROM (SELECT line_id, any_value(order_id) AS order_id, coalesce(round(any_value(money) * 100)::BIGINT, 0) AS c FROM order_lines GROUP BY line_id) GROUP BY order_id),
s AS (SELECT order_id, arg_max(lower(trim(status)), (status_ms, status_id)) AS status FROM order_status WHERE status IS NOT NULL GROUP BY order_id)
SELECT status, false AS is_total, count(*) AS orders, sum(c) / 100.0 AS revenue FROM l LEFT JOIN s USING (order_id) GROUP BY status
UNION ALL SELECT NULL, true, count(*), sum(c) / 100.0 FROM l HAVING count(*) > 0
"""


# ---------------------------------------------------------- word totals

def _word_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokens(stream_table(spark, base_dir, "word_lines")).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def upsert_word_totals(lines: DataFrame, target: jdbc.JdbcTable, checkpoint: str) -> None:
    """Count words of a stream of ``line`` rows (stateful, update mode) and
    upsert each changed total by word. Totals are written, never
    increments, so resuming from ``checkpoint`` after a stop at any point
    gives the same table as one uninterrupted run."""
    totals = tokens(lines.select(F.lit(0).alias("file_no"), F.lit(0).cast("bigint").alias("line_no"), "line")).groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
    jdbc.create_table(lines.sparkSession, target, totals.schema, primary_key=["word"])
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda b, _i: jdbc.upsert_batch(b, target, ["word"]))
    run_available(writer, checkpoint)


def word_totals_to_db_resumable(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Word totals from the text stream kept in a database table by word."""
    root = root or scratch_path(spark, "word-db")
    target = _derby(root, "WORD_TOTALS")
    upsert_word_totals(stream_table(spark, base_dir, "word_lines"), target, f"{root}/checkpoint")
    return jdbc.read_parallel(spark, target, "word", numeric=False).select("word", "counts")


_WORD_TOTALS_SQL = """
WITH t AS (SELECT line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM word_lines)
SELECT w AS word, count(*) AS counts FROM (SELECT unnest(p) AS w FROM t) GROUP BY w
"""
WORD_TOTALS_TO_DB_RESUMABLE_SQL = _WORD_TOTALS_SQL


# -------------------------------------------------------------- fan-out

def fan_out_to_sinks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every action delivered to two log folders by writers with open,
    per-row and close hooks; each micro-batch is read once for both."""
    root = scratch_path(spark, "fan-out")
    folders = [f"{root}/sink-1", f"{root}/sink-2"]
    stream = stream_table(spark, base_dir, "actions").select("action_id", "user_id", "item_id", "action")
    writers = [lambda f=f: JsonLinesWriter(local_path(f)) for f in folders]
    run_available(stream.writeStream.foreachBatch(lambda b, i: fan_out(b, i, writers)), f"{root}/checkpoint")
    schema = "action_id bigint, user_id bigint, item_id bigint, action string"
    outs = [spark.read.schema(schema).json(f).withColumn("sink_id", F.lit(i + 1)) for i, f in enumerate(folders)]
    return outs[0].unionByName(outs[1]).select("sink_id", "action_id", "user_id", "item_id", "action")


FAN_OUT_TO_SINKS_SQL = """
SELECT 1 AS sink_id, action_id, user_id, item_id, action FROM actions UNION ALL SELECT 2, action_id, user_id, item_id, action FROM actions
"""


# ------------------------------------------------------------ text files

def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files once, one row per line, exactly as written."""
    return spark.read.text(path, lineSep="\n")


def watch_lines(spark: SparkSession, path: str, out_root: str, files_per_batch: int = 1) -> DataFrame:
    """Emit the lines of each new file in ``path``; the file source's log
    in the checkpoint remembers processed files across restarts. Live runs
    poll with a one-second processing-time trigger."""
    stream = spark.readStream.option("maxFilesPerTrigger", str(files_per_batch)).option("lineSep", "\n").text(path)
    run_available(stream.writeStream.format("parquet").option("path", f"{out_root}/out"), f"{out_root}/checkpoint")
    return spark.read.parquet(f"{out_root}/out")


def tail_files_stream(spark: SparkSession, path: str, file_number_pattern: str = r"(\d+)\.txt$") -> DataFrame:
    """The tailing source as a streaming DataFrame (file_no, byte_offset,
    text); start it with ``streaming.runner.start_live(..., TAIL_TRIGGER)``."""
    from tributary.session import ship_package
    from tributary.sources.tail import TailFilesSource

    ship_package(spark)
    spark.dataSource.register(TailFilesSource)
    return spark.readStream.format("tail_files").option("path", path).option("fileNumberPattern", file_number_pattern).load()


def tail_files(spark: SparkSession, path: str, out_root: str, file_number_pattern: str = r"(\d+)\.txt$") -> DataFrame:
    """Tail growing files from checkpointed byte offsets, one reader per
    file; lines come out as 'file_no:text' and are numbered per file from
    their byte offsets (a chunked prefix count, not one task per file)."""
    stream = tail_files_stream(spark, path, file_number_pattern)
    run_available(stream.writeStream.format("parquet").option("path", f"{out_root}/out"), f"{out_root}/checkpoint")
    lines = spark.read.parquet(f"{out_root}/out").dropDuplicates(["file_no", "byte_offset"])
    numbered = prefix_scan(lines, ["file_no"], [F.col("byte_offset")], [Running("line_no", "count", F.lit(1))], chunk_by=F.col("byte_offset"), chunk_ms=1 << 20)
    return numbered.select("file_no", "line_no", "text")
