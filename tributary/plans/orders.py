"""Jobs over order lines, their status events and the category dimension.

order_lines: line_id, order_id, event_ms, user_id, item_id, category_id,
money (two decimals, may be NULL or negative), province, city, longitude,
latitude. Money is summed as exact integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.numbers import cents, from_cents
from tributary.functions.times import ms_to_ntz
from tributary.operators.joins import (
    asof_changelog_join,
    interval_join,
    lookup_join,
    tumbling_window_join,
    window_cogroup_sizes,
)
from tributary.operators.ranking import rank_all, top_n
from tributary.operators.running import Running, prefix_scan, with_chunks
from tributary.operators.windows import window_sums_by_panes, with_cumulate_windows, with_window
from tributary.plans.common import KEY_CHUNK_MS, chunk_width
from tributary.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def _paid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir).where(F.col("money").isNotNull())


def _line_order() -> list:
    return [F.col("event_ms"), F.col("line_id")]


def _trimmed_group(col: str) -> F.Column:
    """Trimmed text where NULL and empty both mean 'no value' (NULL)."""
    t = F.trim(F.col(col))
    return F.when(t == "", F.lit(None)).otherwise(t)


# ------------------------------------------------------------- aggregates

def province_income_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and line count per province plus one overall row, from one
    rollup aggregate: the total is a sum of rows, never of subtotals."""
    l = _paid_lines(spark, base_dir).select(_trimmed_group("province").alias("province"), cents(F.col("money")).alias("c"))
    r = l.rollup("province").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("orders"), F.grouping_id().alias("g"))
    return r.select(
        F.when(F.col("g") == 1, F.lit(None)).otherwise(F.col("province")).alias("province"),
        (F.col("g") == 1).alias("is_total"),
        from_cents(F.col("c")).alias("revenue"),
        "orders",
    )


PROVINCE_INCOME_WITH_TOTAL_SQL = """
WITH l AS (SELECT nullif(trim(province), '') AS province, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL)
SELECT province, false AS is_total, sum(c) / 100.0 AS revenue, count(*) AS orders FROM l GROUP BY province
UNION ALL SELECT NULL, true, sum(c) / 100.0, count(*) FROM l
"""


def city_province_running_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every line, the city's running revenue and its province's;
    both from the same chunked scan over base rows, so the province total is
    always the sum of its cities' latest totals."""
    l = _paid_lines(spark, base_dir).where(F.col("province").isNotNull() & F.col("city").isNotNull()).select(
        "line_id", "event_ms", F.trim("province").alias("province"), F.trim("city").alias("city"), cents(F.col("money")).alias("c")
    )
    # Copies of a repeated line are numbered so both scans order them alike.
    l = l.withColumn("__copy", F.row_number().over(Window.partitionBy("line_id").orderBy("event_ms")))
    order = [*_line_order(), F.col("__copy")]
    width = chunk_width(l, ["province"], F.col("event_ms"), KEY_CHUNK_MS)
    l = with_chunks(l, ["province"], order, chunk_by=F.col("event_ms"), chunk_ms=width)
    by_city = prefix_scan(l, ["province", "city"], order, [Running("cc", "sum", F.col("c"))], chunk_by=F.col("event_ms"), chunk_ms=width)
    both = prefix_scan(by_city, ["province"], order, [Running("pc", "sum", F.col("c"))], chunk_by=F.col("event_ms"), chunk_ms=width)
    return both.select("line_id", "province", "city", from_cents(F.col("cc")).alias("city_total"), from_cents(F.col("pc")).alias("province_total"))


CITY_PROVINCE_RUNNING_INCOME_SQL = """
WITH l0 AS (SELECT line_id, event_ms, trim(province) AS province, trim(city) AS city, round(money * 100)::BIGINT AS c
           FROM order_lines WHERE money IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY line_id) AS k FROM l0)
SELECT line_id, province, city,
  sum(c) OVER (PARTITION BY province, city ORDER BY event_ms, line_id, k ROWS UNBOUNDED PRECEDING) / 100.0 AS city_total,
  sum(c) OVER (PARTITION BY province ORDER BY event_ms, line_id, k ROWS UNBOUNDED PRECEDING) / 100.0 AS province_total
FROM l
"""


def _item_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    l = _paid_lines(spark, base_dir).select("category_id", "item_id", cents(F.col("money")).alias("c"))
    return l.groupBy("category_id", "item_id").agg(F.sum("c").alias("c"))


def category_revenue_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime top three items by revenue per category (ties: smaller item)."""
    ranked = top_n(_item_revenue(spark, base_dir), ["category_id"], [F.col("c").desc(), F.col("item_id").asc()], 3)
    return ranked.select("category_id", F.col("rank").cast("int"), "item_id", from_cents(F.col("c")).alias("revenue"))


CATEGORY_REVENUE_TOP3_SQL = """
WITH r AS (SELECT category_id, item_id, sum(round(money * 100)::BIGINT) AS c FROM order_lines WHERE money IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY c DESC, item_id) AS rank FROM r)
SELECT category_id, rank::INTEGER AS rank, item_id, c / 100.0 AS revenue FROM k WHERE rank <= 3
"""


def category_revenue_top3_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lifetime top three with the category name from the dimension."""
    top = category_revenue_top3(spark, base_dir)
    cats = read_table(spark, base_dir, "categories").select("category_id", "name")
    named = lookup_join(top, cats, "category_id", "name", "category_name")
    return named.select("category_id", "category_name", "rank", "item_id", "revenue")


CATEGORY_REVENUE_TOP3_NAMED_SQL = """
WITH r AS (SELECT category_id, item_id, sum(round(money * 100)::BIGINT) AS c FROM order_lines WHERE money IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY c DESC, item_id) AS rank FROM r)
SELECT k.category_id, c2.name AS category_name, rank::INTEGER AS rank, item_id, c / 100.0 AS revenue
FROM k LEFT JOIN categories c2 USING (category_id) WHERE rank <= 3
"""


def window_category_item_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items ranked by revenue within each category and 10 s window."""
    l = _paid_lines(spark, base_dir).select("category_id", "item_id", (F.floor(F.col("event_ms") / 10_000) * 10_000).cast("bigint").alias("ws"), cents(F.col("money")).alias("c"))
    sums = l.groupBy("ws", "category_id", "item_id").agg(F.sum("c").alias("c"))
    ranked = rank_all(sums, ["ws", "category_id"], [F.col("c").desc(), F.col("item_id").asc()])
    return ranked.select(
        ms_to_ntz(F.col("ws")).alias("window_start"), ms_to_ntz(F.col("ws") + 10_000).alias("window_end"),
        "category_id", "item_id", from_cents(F.col("c")).alias("money"), F.col("rn").cast("int"),
    )


WINDOW_CATEGORY_ITEM_RANK_SQL = """
WITH s AS (SELECT floor(event_ms / 10000)::BIGINT * 10000 AS ws, category_id, item_id, sum(round(money * 100)::BIGINT) AS c
           FROM order_lines WHERE money IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, category_id, item_id, c / 100.0 AS money,
       (row_number() OVER (PARTITION BY ws, category_id ORDER BY c DESC, item_id))::INTEGER AS rn
FROM s
"""


def group_sum_updating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total money per category (the final state of the updating table)."""
    l = _paid_lines(spark, base_dir).select("category_id", cents(F.col("money")).alias("c"))
    return l.groupBy("category_id").agg(from_cents(F.sum("c")).alias("money"))


GROUP_SUM_UPDATING_SQL = """
SELECT category_id, sum(round(money * 100)::BIGINT) / 100.0 AS money FROM order_lines WHERE money IS NOT NULL GROUP BY category_id
"""


def approx_money_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of line amounts per category (rank error well
    under 1%), from mergeable quantile sketches: each task summarises its
    rows, so a hot category never gathers its amounts in one place."""
    l = _paid_lines(spark, base_dir).select("category_id", "money")
    q = l.groupBy("category_id").agg(F.percentile_approx("money", [0.25, 0.5, 0.75], 10_000).alias("q"))
    return q.select("category_id", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


# ----------------------------------------------------------- running rows

def running_sum_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every line, the user's money so far."""
    l = _paid_lines(spark, base_dir).where(F.col("user_id").isNotNull()).select("line_id", "user_id", "event_ms", cents(F.col("money")).alias("c"))
    out = prefix_scan(l, ["user_id"], _line_order(), [Running("s", "sum", F.col("c"))], chunk_by=F.col("event_ms"), chunk_ms=chunk_width(l, ["user_id"], F.col("event_ms"), KEY_CHUNK_MS))
    return out.select("line_id", "user_id", from_cents(F.col("s")).alias("running_money"))


RUNNING_SUM_PER_USER_SQL = """
SELECT line_id, user_id, sum(round(money * 100)::BIGINT) OVER (PARTITION BY user_id ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING) / 100.0 AS running_money
FROM order_lines WHERE user_id IS NOT NULL AND money IS NOT NULL
"""


def running_reduce_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every line, the province's revenue and line count so far."""
    l = _paid_lines(spark, base_dir).select("line_id", "event_ms", _trimmed_group("province").alias("province"), cents(F.col("money")).alias("c"))
    out = prefix_scan(
        l, ["province"], _line_order(), [Running("s", "sum", F.col("c")), Running("lines", "count", F.lit(1))],
        chunk_by=F.col("event_ms"), chunk_ms=chunk_width(l, ["province"], F.col("event_ms"), KEY_CHUNK_MS),
    )
    return out.select("line_id", "province", from_cents(F.col("s")).alias("revenue"), "lines")


RUNNING_REDUCE_INCOME_SQL = """
WITH l AS (SELECT line_id, event_ms, nullif(trim(province), '') AS province, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL)
SELECT line_id, province, sum(c) OVER w / 100.0 AS revenue, count(*) OVER w AS lines FROM l
WINDOW w AS (PARTITION BY province ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING)
"""


def _province_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _paid_lines(spark, base_dir).where(F.col("province").isNotNull()).select(
        "line_id", "event_ms", F.trim("province").alias("province"), "city", "money"
    )


def running_max_first_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running largest amount per province; city stays that of the
    province's first row."""
    lines = _province_lines(spark, base_dir)
    out = prefix_scan(
        lines, ["province"], _line_order(),
        [Running("max_money", "max", F.col("money")), Running("first_city", "first", F.col("city"))],
        chunk_by=F.col("event_ms"), chunk_ms=chunk_width(lines, ["province"], F.col("event_ms"), KEY_CHUNK_MS),
    )
    return out.select("line_id", "province", F.col("first_city").alias("city"), "max_money")


RUNNING_MAX_FIRST_FIELDS_SQL = """
WITH l AS (SELECT line_id, event_ms, trim(province) AS province, city, money FROM order_lines WHERE money IS NOT NULL AND province IS NOT NULL)
SELECT line_id, province, first(city) OVER (PARTITION BY province ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING) AS city,
       max(money) OVER (PARTITION BY province ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING) AS max_money FROM l
"""


def running_max_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every line, the province's row with the largest amount so far;
    among equal amounts the later row wins (the struct compares amount,
    then order)."""
    best = F.struct(F.col("money"), F.col("event_ms"), F.col("line_id"), F.col("city"))
    lines = _province_lines(spark, base_dir)
    width = chunk_width(lines, ["province"], F.col("event_ms"), KEY_CHUNK_MS)
    out = prefix_scan(lines, ["province"], _line_order(), [Running("b", "max", best)], chunk_by=F.col("event_ms"), chunk_ms=width)
    return out.select("line_id", "province", F.col("b.line_id").alias("max_line_id"), F.col("b.city").alias("max_city"), F.col("b.money").alias("max_money"))


RUNNING_MAX_BY_ROW_SQL = """
WITH l AS (SELECT line_id, event_ms, trim(province) AS province, city, money FROM order_lines WHERE money IS NOT NULL AND province IS NOT NULL),
b AS (SELECT line_id, province, max({'m': money, 'e': event_ms, 'l': line_id, 'c': city}) OVER (PARTITION BY province ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING) AS s FROM l)
SELECT line_id, province, s.l AS max_line_id, s.c AS max_city, s.m AS max_money FROM b
"""


def subkey_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed by province, each city's running revenue after every line."""
    l = _paid_lines(spark, base_dir).where(F.col("province").isNotNull() & F.col("city").isNotNull()).select(
        "line_id", "event_ms", F.trim("province").alias("province"), F.trim("city").alias("city"), cents(F.col("money")).alias("c")
    )
    width = chunk_width(l, ["province", "city"], F.col("event_ms"), KEY_CHUNK_MS)
    out = prefix_scan(l, ["province", "city"], _line_order(), [Running("s", "sum", F.col("c"))], chunk_by=F.col("event_ms"), chunk_ms=width)
    return out.select("line_id", "province", "city", from_cents(F.col("s")).alias("city_money"))


SUBKEY_RUNNING_SUM_SQL = """
WITH l AS (SELECT line_id, event_ms, trim(province) AS province, trim(city) AS city, round(money * 100)::BIGINT AS c
           FROM order_lines WHERE money IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL)
SELECT line_id, province, city, sum(c) OVER (PARTITION BY province, city ORDER BY event_ms, line_id ROWS UNBOUNDED PRECEDING) / 100.0 AS city_money FROM l
"""


# ---------------------------------------------------------------- windows

def keyed_tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money per category in 5 s tumbling windows."""
    l = _paid_lines(spark, base_dir).select("category_id", "event_ms", cents(F.col("money")).alias("c"))
    w = with_window(l, F.col("event_ms"), 5_000)
    return w.groupBy("window_start", "window_end", "category_id").agg(from_cents(F.sum("c")).alias("money"))


KEYED_TUMBLING_SUM_SQL = """
WITH l AS (SELECT floor(event_ms / 5000)::BIGINT * 5000 AS ws, category_id, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, category_id, sum(c) / 100.0 AS money FROM l GROUP BY ALL
"""


def global_tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money and line count over all keys in 5 s tumbling windows."""
    l = _paid_lines(spark, base_dir).select("event_ms", cents(F.col("money")).alias("c"))
    w = with_window(l, F.col("event_ms"), 5_000)
    return w.groupBy("window_start", "window_end").agg(from_cents(F.sum("c")).alias("money"), F.count(F.lit(1)).alias("lines"))


GLOBAL_TUMBLING_SUM_SQL = """
WITH l AS (SELECT floor(event_ms / 5000)::BIGINT * 5000 AS ws, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, sum(c) / 100.0 AS money, count(*) AS lines FROM l GROUP BY ws
"""


def window_reduce_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and UTC day: line count, money and largest amount."""
    l = _paid_lines(spark, base_dir).select("category_id", "event_ms", "money", cents(F.col("money")).alias("c"))
    w = with_window(l, F.col("event_ms"), 86_400_000)
    return w.groupBy("window_start", "window_end", "category_id").agg(
        F.count(F.lit(1)).alias("lines"), from_cents(F.sum("c")).alias("money"), F.max("money").alias("max_money")
    )


WINDOW_REDUCE_STATS_SQL = """
WITH l AS (SELECT floor(event_ms / 86400000)::BIGINT * 86400000 AS ws, category_id, money, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 86400000) * 1000) AS window_end, category_id,
       count(*) AS lines, sum(c) / 100.0 AS money, max(money) AS max_money FROM l GROUP BY ALL
"""


def tumble_category_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window bounds attached to each row first, then money per category
    and 10 s window."""
    l = _paid_lines(spark, base_dir).select("category_id", "event_ms", cents(F.col("money")).alias("c"))
    start = (F.floor(F.col("event_ms") / 10_000) * 10_000).cast("bigint")
    rows = l.withColumn("window_start", ms_to_ntz(start)).withColumn("window_end", ms_to_ntz(start + 10_000))
    return rows.groupBy("window_start", "window_end", "category_id").agg(from_cents(F.sum("c")).alias("money"))


TUMBLE_CATEGORY_MONEY_SQL = KEYED_TUMBLING_SUM_SQL.replace("5000", "10000")


def hop_category_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money per category in 10 s windows starting every 3 s."""
    l = _paid_lines(spark, base_dir).select("category_id", "event_ms", cents(F.col("money")).alias("c"))
    w = window_sums_by_panes(l, ["category_id"], F.col("event_ms"), 10_000, 3_000, {"c": F.sum("c")})
    return w.select("window_start", "window_end", "category_id", from_cents(F.col("c")).alias("money"))


HOP_CATEGORY_MONEY_SQL = """
WITH l AS (SELECT event_ms, category_id, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL),
w AS (SELECT (floor(event_ms / 3000)::BIGINT - i) * 3000 AS ws, * FROM l, range(0, 4) t(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, category_id, sum(c) / 100.0 AS money
FROM w WHERE event_ms < ws + 10000 GROUP BY ws, category_id
"""


def cumulate_category_money(spark: SparkSession, base_dir: str, step_ms: int = 5_000, size_ms: int = 10_000) -> DataFrame:
    """Money per category in cumulating windows (5 s steps up to 10 s)."""
    l = _paid_lines(spark, base_dir).select("category_id", "event_ms", cents(F.col("money")).alias("c"))
    w = with_cumulate_windows(l, F.col("event_ms"), step_ms, size_ms)
    return w.groupBy("window_start", "window_end", "category_id").agg(from_cents(F.sum("c")).alias("money"))


CUMULATE_CATEGORY_MONEY_SQL = """
WITH l AS (SELECT event_ms, floor(event_ms / 10000)::BIGINT * 10000 AS base, category_id, round(money * 100)::BIGINT AS c FROM order_lines WHERE money IS NOT NULL),
w AS (SELECT base AS ws, base + k * 5000 AS we, category_id, c FROM l, range(1, 3) t(k) WHERE base + k * 5000 > event_ms)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end, category_id, sum(c) / 100.0 AS money FROM w GROUP BY ALL
"""


def top_values_per_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 30 s of event time, the three largest amounts per category."""
    l = _paid_lines(spark, base_dir).select("category_id", "line_id", "money", (F.floor(F.col("event_ms") / 30_000) * 30_000).cast("bigint").alias("b"))
    ranked = top_n(l, ["category_id", "b"], [F.col("money").desc(), F.col("line_id").asc()], 3)
    return ranked.select("category_id", ms_to_ntz(F.col("b")).alias("bucket_start"), F.col("rank").cast("int"), "line_id", "money")


TOP_VALUES_PER_BUCKET_SQL = """
WITH r AS (SELECT category_id, floor(event_ms / 30000)::BIGINT * 30000 AS b, line_id, money,
                  row_number() OVER (PARTITION BY category_id, floor(event_ms / 30000) ORDER BY money DESC, line_id) AS rank
           FROM order_lines WHERE money IS NOT NULL)
SELECT category_id, make_timestamp(b * 1000) AS bucket_start, rank::INTEGER AS rank, line_id, money FROM r WHERE rank <= 3
"""


# ------------------------------------------------------------------ joins

def _status(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_status")


def order_status_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events paired with lines of the same order in the same 5 s window."""
    s = _status(spark, base_dir).select("order_id", "status_id", "status", "status_ms")
    l = _lines(spark, base_dir).select("order_id", "line_id", "money", "event_ms")
    j = tumbling_window_join(s, l, ["order_id"], "status_ms", "event_ms", 5_000)
    return j.select("window_start", "order_id", "status_id", "status", "line_id", "money")


ORDER_STATUS_WINDOW_JOIN_SQL = """
SELECT make_timestamp(floor(s.status_ms / 5000)::BIGINT * 5000000) AS window_start, s.order_id, s.status_id, s.status, l.line_id, l.money
FROM order_status s JOIN order_lines l ON s.order_id = l.order_id AND floor(s.status_ms / 5000) = floor(l.event_ms / 5000)
"""


def order_lines_status_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its order's status events in the same 5 s window, or NULLs."""
    l = _lines(spark, base_dir).select("line_id", "order_id", "money", "event_ms")
    s = _status(spark, base_dir).select("order_id", "status_id", "status", "status_ms")
    j = tumbling_window_join(l, s, ["order_id"], "event_ms", "status_ms", 5_000, how="left")
    return j.select("window_start", "line_id", "order_id", "money", "status_id", "status")


ORDER_LINES_STATUS_LEFT_JOIN_SQL = """
SELECT make_timestamp(floor(l.event_ms / 5000)::BIGINT * 5000000) AS window_start, l.line_id, l.order_id, l.money, s.status_id, s.status
FROM order_lines l LEFT JOIN order_status s ON s.order_id = l.order_id AND floor(s.status_ms / 5000) = floor(l.event_ms / 5000)
"""


def order_window_cogroup_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order and 5 s window on either side: status and line counts."""
    s = _status(spark, base_dir).select("order_id", "status_ms")
    l = _lines(spark, base_dir).select("order_id", "event_ms")
    g = window_cogroup_sizes(s, l, ["order_id"], "status_ms", "event_ms", 5_000, "statuses", "lines")
    return g.select("order_id", "window_start", "statuses", "lines")


ORDER_WINDOW_COGROUP_SIZES_SQL = """
WITH u AS (SELECT order_id, floor(status_ms / 5000)::BIGINT AS w, 1 AS s, 0 AS l FROM order_status
           UNION ALL SELECT order_id, floor(event_ms / 5000)::BIGINT, 0, 1 FROM order_lines)
SELECT order_id, make_timestamp(w * 5000000) AS window_start, sum(s)::BIGINT AS statuses, sum(l)::BIGINT AS lines FROM u GROUP BY order_id, w
"""


def order_status_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events with lines of the order from 1 s before to just under
    1 s after them."""
    s = _status(spark, base_dir).select("status_id", "order_id", "status_ms")
    l = _lines(spark, base_dir).select(F.col("order_id").alias("l_order_id"), "line_id", "event_ms").withColumnRenamed("l_order_id", "order_id")
    j = interval_join(s, l, ["order_id"], "status_ms", "event_ms", -1_000, 1_000)
    return j.select("status_id", s["order_id"], "status_ms", "line_id", "event_ms")


ORDER_STATUS_INTERVAL_JOIN_SQL = """
SELECT s.status_id, s.order_id, s.status_ms, l.line_id, l.event_ms
FROM order_status s JOIN order_lines l ON s.order_id = l.order_id AND l.event_ms >= s.status_ms - 1000 AND l.event_ms < s.status_ms + 1000
"""


def connect_status_and_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events and order lines mapped to one shape and merged."""
    s = _status(spark, base_dir).select(
        F.lit("status").alias("kind"), "order_id", F.col("status_ms").alias("ts"), F.col("status").alias("detail"), F.lit(None).cast("double").alias("amount")
    )
    l = _lines(spark, base_dir).select(
        F.lit("line").alias("kind"), "order_id", F.col("event_ms").alias("ts"), F.col("category_id").cast("string").alias("detail"), F.col("money").alias("amount")
    )
    return s.unionByName(l)


CONNECT_STATUS_AND_LINES_SQL = """
SELECT 'status' AS kind, order_id, status_ms AS ts, status AS detail, NULL::DOUBLE AS amount FROM order_status
UNION ALL SELECT 'line', order_id, event_ms, category_id::VARCHAR, money FROM order_lines
"""


def category_changelog_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line with the category name in force at its time, from the
    insert/update/delete log of categories (an as-of join)."""
    l = _lines(spark, base_dir).select("line_id", "category_id", "event_ms")
    ch = read_table(spark, base_dir, "category_changes")
    out = asof_changelog_join(l, ch, "category_id", "event_ms", change_ms="change_ms", change_seq="change_id", op="op", value="name", out="category_name")
    return out.select("line_id", "category_id", "event_ms", "category_name")


CATEGORY_CHANGELOG_ENRICH_SQL = """
WITH c AS (SELECT category_id, change_ms, change_id, CASE WHEN upper(trim(op)) = 'DELETE' THEN NULL ELSE name END AS name FROM category_changes),
m AS (SELECT l.line_id, l.category_id, l.event_ms, l.rowid AS r,
             arg_max(c.name, (c.change_ms, c.change_id)) AS category_name, count(c.change_id) AS n
      FROM (SELECT *, row_number() OVER () AS rowid FROM order_lines) l
      LEFT JOIN c ON c.category_id = l.category_id AND c.change_ms <= l.event_ms GROUP BY l.line_id, l.category_id, l.event_ms, l.rowid)
SELECT line_id, category_id, event_ms, category_name FROM m
"""


def category_lookup_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's category name, or 'unknown' when the category is missing."""
    l = _lines(spark, base_dir).select("line_id", "category_id")
    cats = read_table(spark, base_dir, "categories").select("category_id", "name")
    return lookup_join(l, cats, "category_id", "name", "category_name", default="unknown").select("line_id", "category_id", "category_name")


CATEGORY_LOOKUP_DEFAULT_SQL = """
SELECT l.line_id, l.category_id, CASE WHEN c.category_id IS NULL THEN 'unknown' ELSE c.name END AS category_name
FROM order_lines l LEFT JOIN categories c USING (category_id)
"""


def udf_concat_province_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """'province-city' through a registered SQL function; a missing part
    reads 'null'."""
    from tributary.functions.udfs import register_concat

    register_concat(spark)
    l = _lines(spark, base_dir).select("line_id", "province", "city")
    return l.selectExpr("line_id", "concat_parts('-', province, city) AS place")


UDF_CONCAT_PROVINCE_CITY_SQL = """
SELECT line_id, coalesce(province, 'null') || '-' || coalesce(city, 'null') AS place FROM order_lines
"""


def order_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's current status: the normalised status of its latest
    status event (by time, then id), with the number of events seen and
    whether any line of the order arrived. A max-by aggregate keeps it one
    partial-aggregated shuffle."""
    s = _status(spark, base_dir).where(F.col("status").isNotNull())
    latest = s.groupBy("order_id").agg(
        F.max_by(F.lower(F.trim("status")), F.struct("status_ms", "status_id")).alias("status"),
        F.max("status_ms").alias("status_ms"),
        F.count(F.lit(1)).alias("events"),
    )
    has_lines = _lines(spark, base_dir).select("order_id").distinct().withColumn("has_lines", F.lit(True))
    return latest.join(has_lines, "order_id", "left").select(
        "order_id", "status", ms_to_ntz(F.col("status_ms")).alias("status_at"), "events", F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines")
    )


ORDER_LATEST_STATUS_SQL = """
WITH s AS (SELECT order_id, arg_max(lower(trim(status)), (status_ms, status_id)) AS status, max(status_ms) AS ms, count(*) AS events
           FROM order_status WHERE status IS NOT NULL GROUP BY order_id)
SELECT s.order_id, s.status, make_timestamp(s.ms * 1000) AS status_at, s.events,
       EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = s.order_id) AS has_lines FROM s
"""


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items bought in one order, with how often, and how much more
    often than by chance. Pairs are made within orders only; an item that is in
    very many orders is counted before the shuffle."""
    held = read_table(spark, base_dir, "order_lines").select("order_id", "item_id").distinct()
    per_item = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    orders = held.agg(F.count_distinct("order_id")).scalar()
    items = held.groupBy("order_id").agg(F.array_sort(F.collect_list("item_id")).alias("items")).where(F.size("items") > 1)
    first = items.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
    named = both.join(per_item.select(F.col("item_id").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
    named = named.join(per_item.select(F.col("item_id").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return named.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, item_id FROM order_lines),
i AS (SELECT item_id, count(*) AS n FROM h GROUP BY item_id),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_both FROM h a JOIN h b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, orders_both, ia.n AS orders_a, ib.n AS orders_b, orders_both * (SELECT count(DISTINCT order_id) FROM h) / (ia.n * ib.n) AS lift
FROM p JOIN i ia ON ia.item_id = item_a JOIN i ib ON ib.item_id = item_b
"""
