"""Tables that reports run on: complete order lines, user profiles and the daily
health of the message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.numbers import cents, from_cents
from tributary.functions.strings import label
from tributary.functions.times import ms_to_ntz, ts_to_ms, utc_day
from tributary.operators.joins import asof_changelog_join
from tributary.plans.enrichment import lines_in_areas
from tributary.plans.event_table import SOURCE, decoded_events
from tributary.session import scratch_path
from tributary.sinks.tables import replace_partitions
from tributary.tables import read_table

ORDER_FACT_COLUMNS = (
    "line_id bigint, order_id bigint, user_id bigint, item_id bigint, category_id bigint, category_name string, "
    "province string, city string, money double, status string, paid_at timestamp_ntz, order_date date"
)
_FIRST_CHANGE = -(2**63)
_OFFSETS_PER_CHUNK = 1_000_000


# ---------------------------------------------------------- order facts

def order_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line once, with its category's name at the time, the map area
    it lies in, and its order's latest status and first payment."""
    lines = read_table(spark, base_dir, "order_lines").dropDuplicates(["line_id"])
    lines = lines.select("line_id", "order_id", "event_ms", "user_id", "item_id", "category_id", "money")
    # The dimension table holds the names from before the change log; at equal times the log is right.
    first = read_table(spark, base_dir, "categories").select(
        "category_id", F.col("updated_ms").alias("change_ms"), F.lit(_FIRST_CHANGE).alias("change_id"), F.lit("INSERT").alias("op"), "name"
    )
    changes = first.unionByName(read_table(spark, base_dir, "category_changes").select("category_id", "change_ms", "change_id", label("op").alias("op"), "name"))
    named = asof_changelog_join(lines, changes, "category_id", "event_ms", change_ms="change_ms", change_seq="change_id", op="op", value="name", out="category_name")
    places = lines_in_areas(spark, base_dir).groupBy("line_id").agg(F.min_by(F.struct("province", "city"), "area_id").alias("place"))
    events = read_table(spark, base_dir, "order_status").where(F.col("status").isNotNull()).withColumn("status", label("status"))
    orders = events.groupBy("order_id").agg(
        F.max_by("status", F.struct("status_ms", "status_id")).alias("status"), ms_to_ntz(F.min(F.when(F.col("status") == "paid", F.col("status_ms")))).alias("paid_at")
    )
    found = named.join(places, "line_id", "left").join(orders, "order_id", "left")
    return found.select(
        "line_id", "order_id", "user_id", "item_id", "category_id", "category_name", F.col("place.province").alias("province"), F.col("place.city").alias("city"),
        "money", "status", "paid_at", utc_day(F.col("event_ms")).alias("order_date"),
    )


def order_line_facts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the order facts into a table partitioned by order date. With the same
    ``root`` a later run replaces the days it has rows for."""
    root = root or scratch_path(spark, "order-facts")
    table = "order_line_facts_" + "".join(c if c.isalnum() else "_" for c in root.rstrip("/").rsplit("/", 1)[-1])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ORDER_FACT_COLUMNS}) USING parquet PARTITIONED BY (order_date) LOCATION '{root}/table'")
    # One file or a few per day, however many tasks the joins had.
    replace_partitions(order_facts(spark, base_dir).repartition("order_date", F.pmod("line_id", F.lit(16))), table)
    rest = [c for c in spark.table(table).columns if c != "order_date"]
    return spark.table(table).select("order_date", *rest)


ORDER_LINE_FACTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, event_ms, user_id, item_id, category_id, money, longitude, latitude FROM order_lines),
c AS (SELECT category_id, updated_ms AS ms, -1 AS seq, name FROM categories
      UNION ALL SELECT category_id, change_ms, change_id, CASE WHEN lower(trim(op)) = 'delete' THEN NULL ELSE name END FROM category_changes),
n AS (SELECT line_id, name FROM l JOIN c ON c.category_id = l.category_id AND ms <= event_ms QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ms DESC, seq DESC) = 1),
g AS (SELECT line_id, province, city FROM l JOIN geo_areas ON longitude >= lon_min AND longitude < lon_max AND latitude >= lat_min AND latitude < lat_max
      QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY area_id) = 1),
s AS (SELECT order_id, arg_max(lower(trim(status)), (status_ms, status_id)) AS status, min(status_ms) FILTER (WHERE lower(trim(status)) = 'paid') AS paid
      FROM order_status WHERE status IS NOT NULL GROUP BY order_id)
SELECT make_timestamp(event_ms * 1000)::DATE AS order_date, line_id, order_id, user_id, item_id, category_id, name AS category_name, province, city, money,
       status, make_timestamp(paid * 1000) AS paid_at
FROM l LEFT JOIN n USING (line_id) LEFT JOIN g USING (line_id) LEFT JOIN s USING (order_id)
"""


# -------------------------------------------------------- user profiles

def user_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user over browsing, orders, ads and games. Each log is summed by
    user before they meet, so no total depends on another log."""
    known = lambda name: read_table(spark, base_dir, name).where(F.col("user_id").isNotNull())
    seen = [F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")]
    rows = F.count(F.lit(1))
    lines = known("order_lines").select("user_id", "order_id", "line_id", "event_ms", "money").dropDuplicates(["line_id"])
    # Two steps keep a user with very many rows spread over tasks until few are left.
    orders = lines.groupBy("user_id", "order_id").agg(F.sum(cents(F.col("money"))).alias("value"), *seen)
    actions = known("actions").groupBy("user_id", "action_id").agg(*seen)
    reach = [F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")]
    parts = [
        actions.groupBy("user_id").agg(F.count("action_id").alias("actions"), *reach),
        orders.groupBy("user_id").agg(F.count("order_id").alias("orders"), F.sum("value").alias("value"), *reach),
        known("ad_events").groupBy("user_id").agg(F.count_if(label("event") == "click").alias("ad_clicks"), *seen),
        known("gold_events").groupBy("user_id").agg(F.sum(F.col("gold").cast("long")).alias("gold"), *seen),
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    users = both.groupBy("user_id").agg(*map(total, ("actions", "orders", "value", "ad_clicks", "gold")), *reach)
    return users.select(
        "user_id", "actions", "orders", from_cents(F.col("value")).alias("spent"), "ad_clicks", "gold",
        ms_to_ntz(F.col("first_ms")).alias("first_seen"), ms_to_ntz(F.col("last_ms")).alias("last_seen"),
    )


USER_ACTIVITY_PROFILE_SQL = """
WITH a AS (SELECT user_id, count(DISTINCT action_id) AS actions FROM actions GROUP BY user_id),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders, sum(c) AS c FROM (SELECT DISTINCT line_id, order_id, user_id, round(money * 100)::BIGINT AS c FROM order_lines) GROUP BY user_id),
d AS (SELECT user_id, count(*) FILTER (WHERE lower(trim(event)) = 'click') AS ad_clicks FROM ad_events GROUP BY user_id),
g AS (SELECT user_id, sum(gold) AS gold FROM gold_events GROUP BY user_id),
u AS (SELECT user_id, min(event_ms) AS lo, max(event_ms) AS hi FROM (SELECT user_id, event_ms FROM actions UNION ALL SELECT user_id, event_ms FROM order_lines
      UNION ALL SELECT user_id, event_ms FROM ad_events UNION ALL SELECT user_id, event_ms FROM gold_events) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, coalesce(actions, 0) AS actions, coalesce(orders, 0) AS orders, coalesce(c, 0) / 100.0 AS spent, coalesce(ad_clicks, 0) AS ad_clicks,
       coalesce(gold, 0)::BIGINT AS gold, make_timestamp(lo * 1000) AS first_seen, make_timestamp(hi * 1000) AS last_seen
FROM u LEFT JOIN a USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN d USING (user_id) LEFT JOIN g USING (user_id)
"""


# --------------------------------------------------------- topic health

def lost_before(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, day) with ``lost``, the offsets missing directly before.

    A partition's offsets are put in order chunk by chunk, and each chunk gets the
    last offset before it, so that no task sorts a whole partition of the topic."""
    of = ["topic", "partition"]
    dealt = records.withColumn("chunk", F.floor(F.col("offset") / _OFFSETS_PER_CHUNK))
    ends = dealt.groupBy(*of, "chunk").agg(F.max("offset").alias("last"))
    ends = ends.withColumn("carried", F.lag("last").over(Window.partitionBy(*of).orderBy("chunk"))).drop("last")
    before = F.lag("offset").over(Window.partitionBy(*of, "chunk").orderBy("offset"))
    found = dealt.withColumn("before", before).join(ends, [*of, "chunk"])
    return found.select(*SOURCE, "day", F.coalesce(F.col("offset") - F.coalesce("before", "carried") - 1, F.lit(0)).alias("lost"))


def topic_daily_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, rejects, repeats, lost offsets and delays per topic and UTC day of the broker."""
    by, broker_ms = ["topic", "day"], ts_to_ms(F.col("timestamp"))
    records = read_table(spark, base_dir, "action_messages")
    decoded = decoded_events(records).select(*SOURCE, "timestamp", "event", utc_day(broker_ms).alias("day"))
    # Written once, so that payloads are parsed once for all the counts below.
    path = scratch_path(spark, "decoded-events")
    decoded.write.parquet(path)
    decoded = spark.read.schema(decoded.schema).parquet(path)
    counts = decoded.groupBy(*by).agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("event").isNull()).alias("rejected"))
    lost = lost_before(decoded.select(*SOURCE, "day")).groupBy(*by).agg(F.sum("lost").alias("lost"))
    good = decoded.where(F.col("event").isNotNull())
    # Every good message but an event's first is a repeat.
    firsts = good.groupBy("topic", "event").agg(F.min_by("day", F.struct("timestamp", "partition", "offset")).alias("day")).groupBy(*by).agg(F.count(F.lit(1)).alias("firsts"))
    delays = good.groupBy(*by, F.try_subtract(broker_ms, F.col("event.event_ms")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy(*by)
    upto = delays.withColumns({"upto": F.sum("n").over(day.orderBy("delay")), "all": F.sum("n").over(day)})
    reaching = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))
    delays = upto.groupBy(*by).agg(reaching(50).alias("median_delay_ms"), reaching(99).alias("p99_delay_ms"))
    joined = counts.join(lost, by, "left").join(firsts, by, "left").join(delays, by, "left")
    repeats = F.col("messages") - F.col("rejected") - F.coalesce("firsts", F.lit(0))
    return joined.select(*by, "messages", "rejected", repeats.alias("repeats"), "lost", "median_delay_ms", "p99_delay_ms")
