"""Jobs over ad impressions/clicks and in-game gold events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.numbers import cents, from_cents, math_columns
from tributary.functions.strings import label
from tributary.functions.times import ms_to_ntz, time_columns, utc_day
from tributary.operators.joins import last_event_join
from tributary.operators.rounds import until_done
from tributary.operators.running import BEFORE, Running, prefix_scan, with_chunks
from tributary.operators.windows import count_windows
from tributary.plans.common import GLOBAL_CHUNK_MS, KEY_CHUNK_MS, chunk_width
from tributary.tables import read_table

DAY_MS = 86_400_000

def _ads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_events")


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gold_events")


# --------------------------------------------------------------------- ads

def ad_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and exact distinct users per ad and event type. Spark first
    de-duplicates (ad, event, user) with partial aggregation, so a hot ad is
    spread over its users before the per-ad count."""
    a = _ads(spark, base_dir).where(F.col("event").isNotNull()).select("ad_id", label("event").alias("event"), "user_id")
    return a.groupBy("ad_id", "event").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


AD_EVENT_COUNTS_SQL = """
SELECT ad_id, lower(trim(event)) AS event, count(*) AS events, count(DISTINCT user_id) AS users
FROM ad_events WHERE event IS NOT NULL GROUP BY ALL
"""


def ad_event_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every ad event, the running event count and distinct-user count
    of its (ad, event type). A user's first row per (ad, event) is flagged by
    a prefix count per (ad, event, user); the flags are then summed in event
    order. Both scans are chunked by time, so a hot ad is never one task."""
    a = _ads(spark, base_dir).where(F.col("event").isNotNull()).select("ad_id", label("event").alias("event"), "user_id", "event_ms")
    order = [F.col("event_ms"), F.col("user_id")]
    width = chunk_width(a, ["ad_id", "event"], F.col("event_ms"), KEY_CHUNK_MS)
    a = with_chunks(a, ["ad_id", "event"], order, chunk_by=F.col("event_ms"), chunk_ms=width)
    seen = prefix_scan(a, ["ad_id", "event", "user_id"], order, [Running("__k", "count", F.lit(1))], chunk_by=F.col("event_ms"), chunk_ms=width)
    flagged = seen.withColumn("__new", (F.col("user_id").isNotNull() & (F.col("__k") == 1)).cast("int"))
    # Among identical rows the one that introduced the user comes first.
    out = prefix_scan(
        flagged, ["ad_id", "event"], [*order, F.col("__new").desc()],
        [Running("events", "count", F.lit(1)), Running("users", "sum", F.col("__new"))],
        chunk_by=F.col("event_ms"), chunk_ms=width,
    )
    return out.select("ad_id", "event", "event_ms", "user_id", "events", F.col("users").cast("bigint"))


AD_EVENT_RUNNING_COUNTS_SQL = """
WITH a AS (SELECT ad_id, lower(trim(event)) AS event, user_id, event_ms FROM ad_events WHERE event IS NOT NULL),
f AS (SELECT *, CASE WHEN user_id IS NOT NULL AND row_number() OVER (PARTITION BY ad_id, event, user_id ORDER BY event_ms) = 1 THEN 1 ELSE 0 END AS nw FROM a)
SELECT ad_id, event, event_ms, user_id,
       count(*) OVER w AS events, sum(nw) OVER w::BIGINT AS users
FROM f WINDOW w AS (PARTITION BY ad_id, event ORDER BY event_ms, user_id NULLS FIRST, nw DESC ROWS UNBOUNDED PRECEDING)
"""


def approx_distinct_ad_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per ad and UTC day from mergeable
    HyperLogLog++ sketches (about 1% relative error); repeats never raise
    the estimate and a huge ad needs no exact set."""
    a = _ads(spark, base_dir).where(F.col("user_id").isNotNull())
    return a.groupBy("ad_id", utc_day(F.col("event_ms")).alias("day")).agg(F.approx_count_distinct("user_id", 0.01).alias("users_est"))


def time_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch milliseconds as timestamps with and without milliseconds,
    formatted text and shifted by an interval."""
    a = _ads(spark, base_dir)
    return a.select("ad_id", "event_ms", *[v.alias(k) for k, v in time_columns(F.col("event_ms")).items()])


TIME_FUNCTIONS_SQL = """
SELECT ad_id, event_ms, make_timestamp(event_ms * 1000) AS ts_ms, make_timestamp(floor(event_ms / 1000)::BIGINT * 1000000) AS ts_s,
       strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS ts_text, make_timestamp(event_ms * 1000) - INTERVAL 2 SECOND AS minus_2s
FROM ad_events
"""


# -------------------------------------------------------------------- gold

def game_gold_salted_totals(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """Total gold per game in two steps: per (game, salt), then per game.
    The salt is a hash of the row, so a retried task salts the same way and
    the game holding half the rows is merged from ``salts`` partial sums."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    salt = F.pmod(F.xxhash64("user_id", "event_ms", "gold"), F.lit(salts))
    part = g.groupBy("game_id", salt.alias("salt")).agg(F.sum(F.col("gold").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("c"))
    return part.groupBy("game_id").agg(F.sum("s").alias("total_gold"), F.sum("c").alias("events"))


GAME_GOLD_SALTED_TOTALS_SQL = """
SELECT game_id, sum(gold)::BIGINT AS total_gold, count(*) AS events FROM gold_events WHERE gold IS NOT NULL GROUP BY game_id
"""


def iterate_countdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtract 3 until the value is at or below 0, at least once.

    The loop has a closed form -- ceil(v / 3) steps for positive v, one step
    otherwise -- so it runs as one column expression instead of a feedback
    loop whose depth would grow with the largest value (100 000 gold would
    need 33 334 rounds)."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    v = F.col("gold").cast("bigint")
    steps = F.when(v > 3, F.ceil(v / 3)).otherwise(F.lit(1)).cast("int")
    return g.select("game_id", "user_id", "gold", (v - steps * 3).cast("int").alias("result"), steps.alias("steps"))


ITERATE_COUNTDOWN_SQL = """
WITH RECURSIVE r(game_id, user_id, gold, v, steps) AS (
  SELECT game_id, user_id, gold, gold - 3, 1 FROM (SELECT *, row_number() OVER () AS k FROM gold_events WHERE gold IS NOT NULL AND gold <= 300)
  UNION ALL SELECT game_id, user_id, gold, v - 3, steps + 1 FROM r WHERE v > 0)
SELECT game_id, user_id, gold, v::INTEGER AS result, steps::INTEGER AS steps FROM r WHERE v <= 0
UNION ALL
SELECT game_id, user_id, gold, (gold - 3 * ceil(gold / 3))::INTEGER, ceil(gold / 3)::INTEGER FROM gold_events WHERE gold > 300
"""


def math_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times ten, remainder, division toward zero, ratio and a dice roll."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    return g.select("user_id", "gold", *[v.alias(k) for k, v in math_columns(F.col("gold")).items()])


def expiring_user_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-user running gold total whose whole value lapses after 30 s
    without an update: the sum since the latest reset, as the running sum
    minus the running sum before that reset."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull()).select("user_id", "event_ms", "game_id", "gold")
    order = [F.col("event_ms"), F.col("game_id"), F.col("gold")]
    width = chunk_width(g, ["user_id"], F.col("event_ms"), KEY_CHUNK_MS)
    g = with_chunks(g, ["user_id"], order, chunk_by=F.col("event_ms"), chunk_ms=width)
    s1 = prefix_scan(
        g, ["user_id"], order,
        [Running("__prev", "max", F.col("event_ms")), Running("__before", "sum", F.col("gold").cast("bigint")), Running("__pos", "count", F.lit(1))],
        chunk_by=F.col("event_ms"), chunk_ms=width, frame=BEFORE,
    )
    reset = F.col("__prev").isNull() | (F.col("event_ms") - F.col("__prev") >= 30_000)
    mark = F.when(reset, F.struct(F.col("__pos"), F.coalesce(F.col("__before"), F.lit(0)).alias("b")))
    # __pos (earlier rows of the user) keeps exact copies in the first scan's order.
    s2 = prefix_scan(
        s1.withColumn("__mark", mark), ["user_id"], [*order, F.col("__pos")], [Running("__last", "max", F.col("__mark"))],
        chunk_by=F.col("event_ms"), chunk_ms=width,
    )
    total = F.coalesce(F.col("__before"), F.lit(0)) + F.col("gold") - F.col("__last.b")
    return s2.select("user_id", "event_ms", "gold", total.cast("bigint").alias("total"))


EXPIRING_USER_SUM_SQL = """
WITH g AS (SELECT user_id, event_ms, game_id, gold FROM gold_events WHERE gold IS NOT NULL),
f AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, game_id, gold) < 30000 THEN 0 ELSE 1 END AS s FROM g),
h AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ms, game_id, gold ROWS UNBOUNDED PRECEDING) AS seg FROM f)
SELECT user_id, event_ms, gold, sum(gold) OVER (PARTITION BY user_id, seg ORDER BY event_ms, game_id, gold ROWS UNBOUNDED PRECEDING)::BIGINT AS total FROM h
"""


def keyed_count_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold per game over each run of five consecutive events."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    order = [F.col("event_ms"), F.col("user_id"), F.col("gold")]
    width = chunk_width(g, ["game_id"], F.col("event_ms"), KEY_CHUNK_MS)
    return count_windows(g, ["game_id"], order, 5, F.col("gold"), chunk_by=F.col("event_ms"), chunk_ms=width).select("game_id", "window_no", "total_gold")


KEYED_COUNT_WINDOW_SUM_SQL = """
WITH r AS (SELECT game_id, gold, row_number() OVER (PARTITION BY game_id ORDER BY event_ms, user_id, gold) AS rn FROM gold_events WHERE gold IS NOT NULL)
SELECT game_id, ((rn - 1) // 5 + 1)::BIGINT AS window_no, sum(gold)::BIGINT AS total_gold FROM r GROUP BY ALL HAVING count(*) = 5
"""


def global_count_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold over each run of five consecutive events across all games; row
    positions come from one-second chunks plus a carried offset, not from a
    single-task window over everything."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    order = [F.col("event_ms"), F.col("game_id"), F.col("user_id"), F.col("gold")]
    width = chunk_width(g, [], F.col("event_ms"), GLOBAL_CHUNK_MS)
    return count_windows(g, [], order, 5, F.col("gold"), chunk_by=F.col("event_ms"), chunk_ms=width).select("window_no", "total_gold")


GLOBAL_COUNT_WINDOW_SUM_SQL = """
WITH r AS (SELECT gold, row_number() OVER (ORDER BY event_ms, game_id, user_id, gold) AS rn FROM gold_events WHERE gold IS NOT NULL)
SELECT ((rn - 1) // 5 + 1)::BIGINT AS window_no, sum(gold)::BIGINT AS total_gold FROM r GROUP BY ALL HAVING count(*) = 5
"""


def periodic_flush_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold per game flushed at each 30 s boundary of processing time: the
    rows since the previous boundary, summed once per game and boundary."""
    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    flush = (F.floor(F.col("event_ms") / 30_000) * 30_000 + 30_000).cast("bigint")
    return g.groupBy("game_id", ms_to_ntz(flush).alias("flush_at")).agg(
        F.sum(F.col("gold").cast("bigint")).alias("total_gold"), F.count(F.lit(1)).alias("events")
    )


PERIODIC_FLUSH_TOTALS_SQL = """
SELECT game_id, make_timestamp((floor(event_ms / 30000)::BIGINT * 30000 + 30000) * 1000) AS flush_at, sum(gold)::BIGINT AS total_gold, count(*) AS events
FROM gold_events WHERE gold IS NOT NULL GROUP BY ALL
"""


def ad_daily_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad and UTC day: views, clicks, distinct viewing and clicking
    users, and the click-through rate (clicks over views). Labels are
    compared trimmed and lower-cased; other labels are ignored."""
    a = _ads(spark, base_dir).withColumn("ev", label("event")).where(F.col("ev").isin("view", "click"))
    is_view, is_click = F.col("ev") == "view", F.col("ev") == "click"
    g = a.groupBy("ad_id", utc_day(F.col("event_ms")).alias("day")).agg(
        F.count(F.when(is_view, 1)).alias("views"),
        F.count(F.when(is_click, 1)).alias("clicks"),
        F.countDistinct(F.when(is_view, F.col("user_id"))).alias("viewers"),
        F.countDistinct(F.when(is_click, F.col("user_id"))).alias("clickers"),
    )
    return g.withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))


AD_DAILY_CTR_SQL = """
WITH a AS (SELECT ad_id, make_timestamp(event_ms * 1000)::DATE AS day, user_id, lower(trim(event)) AS ev FROM ad_events WHERE lower(trim(event)) IN ('view', 'click'))
SELECT ad_id, day, count(*) FILTER (WHERE ev = 'view') AS views, count(*) FILTER (WHERE ev = 'click') AS clicks,
       count(DISTINCT user_id) FILTER (WHERE ev = 'view') AS viewers, count(DISTINCT user_id) FILTER (WHERE ev = 'click') AS clickers,
       CASE WHEN count(*) FILTER (WHERE ev = 'view') > 0 THEN count(*) FILTER (WHERE ev = 'click') / count(*) FILTER (WHERE ev = 'view') END AS ctr
FROM a GROUP BY ALL
"""


def ad_revenue_last_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order revenue per ad. Each order line is credited to the ad that its user
    clicked last before ordering, or to none; refunds count against the ad."""
    clicks = _ads(spark, base_dir).where(label("event") == "click").select("user_id", "event_ms", "ad_id")
    lines = read_table(spark, base_dir, "order_lines").where(F.col("money").isNotNull()).dropDuplicates(["line_id"])
    lines = lines.select("user_id", "event_ms", "order_id", cents(F.col("money")).alias("cents"))
    width = chunk_width(lines.select("user_id", "event_ms").unionByName(clicks.select("user_id", "event_ms")), ["user_id"], F.col("event_ms"), KEY_CHUNK_MS)
    credited = last_event_join(lines, clicks, "user_id", "event_ms", "ad_id", chunk_ms=width)
    # Per order first: an ad with many orders is spread over them.
    per_order = credited.groupBy("ad_id", "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("cents").alias("cents"))
    return per_order.groupBy("ad_id").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), from_cents(F.sum("cents")).alias("revenue"))


AD_REVENUE_LAST_CLICK_SQL = """
WITH c AS (SELECT user_id, event_ms, min(ad_id) AS ad_id FROM ad_events
           WHERE user_id IS NOT NULL AND lower(trim(event)) = 'click' GROUP BY ALL),
l AS (SELECT line_id, any_value(user_id) AS user_id, any_value(event_ms) AS event_ms, any_value(order_id) AS order_id, round(any_value(money) * 100)::BIGINT AS c
      FROM order_lines WHERE money IS NOT NULL GROUP BY line_id)
SELECT c.ad_id, count(*) AS lines, count(DISTINCT l.order_id) AS orders, sum(l.c) / 100.0 AS revenue
FROM l ASOF LEFT JOIN c ON l.user_id = c.user_id AND l.event_ms >= c.event_ms GROUP BY c.ad_id
"""


def game_top_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three users with the most gold per game (ties: smaller user).
    Gold is summed per (game, user) with partial aggregation, so the game
    holding half of all events is spread over its users before ranking."""
    from tributary.operators.ranking import top_n

    g = _gold(spark, base_dir).where(F.col("gold").isNotNull())
    per_user = g.groupBy("game_id", "user_id").agg(F.sum(F.col("gold").cast("bigint")).alias("total_gold"), F.count(F.lit(1)).alias("events"))
    ranked = top_n(per_user, ["game_id"], [F.col("total_gold").desc(), F.col("user_id").asc()], 3)
    return ranked.select("game_id", F.col("rank").cast("int"), "user_id", "total_gold", "events")


GAME_TOP_EARNERS_SQL = """
WITH u AS (SELECT game_id, user_id, sum(gold)::BIGINT AS total_gold, count(*) AS events FROM gold_events WHERE gold IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY total_gold DESC, user_id) AS rank FROM u)
SELECT game_id, rank::INTEGER AS rank, user_id, total_gold, events FROM r WHERE rank <= 3
"""


# ------------------------------------------------------- billable events

def _bill_first(rows: DataFrame) -> DataFrame:
    """The first row of every group is billable; those of the 24 hours after it are left out."""
    first = rows.groupBy("who").agg(F.min("event_ms").alias("first_ms"))
    since = F.col("event_ms") - F.col("first_ms")
    return rows.join(first, "who").where((since == 0) | (since >= DAY_MS)).withColumn("done", since == 0)


def billable_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per ad and day, and how many of them to bill: a user's views and clicks
    of an ad count at most once in 24 hours, reckoned from the last one billed."""
    rows = read_table(spark, base_dir, "ad_events").select("ad_id", label("event").alias("event"), "user_id", "event_ms").dropna(subset=["event", "user_id", "event_ms"])
    # As a struct, a missing ad equals itself.
    distinct = rows.select(F.struct("ad_id", "event", "user_id").alias("who"), "event_ms").distinct()
    billable = until_done(distinct, _bill_first).select("who.ad_id", "who.event", "event_ms", F.lit(0).alias("n"), F.lit(1).alias("billable"))
    both = rows.select("ad_id", "event", "event_ms", F.lit(1).alias("n"), F.lit(0).alias("billable")).unionByName(billable)
    return both.groupBy("ad_id", "event", utc_day(F.col("event_ms")).alias("day")).agg(F.sum("n").alias("events"), F.sum("billable").alias("billable"))


BILLABLE_AD_EVENTS_SQL = """
WITH RECURSIVE e AS (SELECT coalesce(ad_id, '-') AS ad, lower(trim(event)) AS event, user_id, event_ms FROM ad_events WHERE event IS NOT NULL AND user_id IS NOT NULL AND event_ms IS NOT NULL),
b AS (SELECT ad, event, user_id, min(event_ms) AS ms FROM e GROUP BY ad, event, user_id
      UNION ALL SELECT ad, event, user_id, min(event_ms) FROM b JOIN e USING (ad, event, user_id) WHERE event_ms >= ms + 86400000 GROUP BY ad, event, user_id)
SELECT nullif(ad, '-') AS ad_id, event, make_timestamp(ms * 1000)::DATE AS day, sum(n)::BIGINT AS events, sum(billed)::BIGINT AS billable
FROM (SELECT ad, event, event_ms AS ms, 1 AS n, 0 AS billed FROM e UNION ALL SELECT ad, event, ms, 0, 1 FROM b) GROUP BY ad, event, day
"""
