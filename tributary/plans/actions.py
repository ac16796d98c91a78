"""Jobs over the landed behaviour log ``actions``.

Columns: action_id, event_ms (client event time), arrival_ts (landing
time), user_id, item_id, category_id, action (a label with case and space
variants), client_ip. Exact re-deliveries share action_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.addresses import ip_to_long
from tributary.functions.strings import label
from tributary.functions.times import ms_to_ntz, ms_to_ntz_seconds, ntz_from_micros, ts_to_ms, ts_to_ntz, utc_day
from tributary.operators.joins import range_lookup
from tributary.operators.lateness import is_late, with_watermark_before
from tributary.operators.ranking import top_n
from tributary.operators.running import Running, prefix_scan, running_list, with_chunks
from tributary.operators.windows import session_agg, window_agg, window_sums_by_panes, with_window
from tributary.plans.common import GLOBAL_CHUNK_MS, KEY_CHUNK_MS, chunk_width
from tributary.sources.rules import read_ip_rules
from tributary.session import scratch_path
from tributary.sinks.routes import write_routes
from tributary.tables import read_table


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "actions")


def _arrival_ms() -> F.Column:
    return ts_to_ms(F.col("arrival_ts"))


# ---------------------------------------------------------------- rankings

def hot_items_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot items: the three most acted-on items per category and action in
    10 s event-time windows sliding every 2 s (ties: smaller item first).

    Counting happens per (window, category, action, item) with partial
    aggregation before the shuffle; the ranking keeps three rows per group
    through a group limit, so a hot item never gathers raw rows."""
    a = (
        _actions(spark, base_dir)
        .where(F.col("event_ms").isNotNull() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull() & F.col("action").isNotNull())
        .select("event_ms", "item_id", "category_id", label("action").alias("action"))
    )
    counts = window_sums_by_panes(a, ["category_id", "action", "item_id"], F.col("event_ms"), 10_000, 2_000, {"n": F.count(F.lit(1))})
    ranked = top_n(counts, ["window_start", "category_id", "action"], [F.col("n").desc(), F.col("item_id").asc()], 3)
    return ranked.select("window_start", "window_end", "category_id", "action", "item_id", "n", F.col("rank").cast("int"))


HOT_ITEMS_TOP3_SQL = """
WITH a AS (
  SELECT event_ms, item_id, category_id, lower(trim(action)) AS action FROM actions
  WHERE event_ms IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND action IS NOT NULL),
w AS (
  SELECT (floor(event_ms / 2000)::BIGINT - i) * 2000 AS ws, category_id, action, item_id
  FROM a, range(0, 5) t(i)),
c AS (SELECT ws, category_id, action, item_id, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws, category_id, action ORDER BY n DESC, item_id) AS rank FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       category_id, action, item_id, n, rank::INTEGER AS rank
FROM r WHERE rank <= 3
"""


# ---------------------------------------------------------------- windows

def sliding_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per action type in 10 s windows sliding every 2 s."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("action").isNotNull()).select("event_ms", label("action").alias("action"))
    return window_sums_by_panes(a, ["action"], F.col("event_ms"), 10_000, 2_000, {"n": F.count(F.lit(1))}).select(
        "window_start", "window_end", "action", "n"
    )


SLIDING_WINDOW_COUNTS_SQL = """
WITH a AS (SELECT event_ms, lower(trim(action)) AS action FROM actions WHERE event_ms IS NOT NULL AND action IS NOT NULL),
w AS (SELECT (floor(event_ms / 2000)::BIGINT - i) * 2000 AS ws, action FROM a, range(0, 5) t(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, action, count(*) AS n
FROM w GROUP BY ALL
"""


def session_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions closed by more than 5 s of event-time inactivity."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_id").isNotNull()).select("user_id", "event_ms")
    return session_agg(a, ["user_id"], F.col("event_ms"), 5_000).select("user_id", "session_start", "session_end", "n")


SESSION_WINDOW_COUNTS_SQL = """
WITH a AS (SELECT user_id, event_ms FROM actions WHERE event_ms IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) <= 5000 THEN 0 ELSE 1 END AS s FROM a),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp((max(event_ms) + 5000) * 1000) AS session_end, count(*) AS n
FROM g GROUP BY user_id, sid
"""


def arrival_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per action type in 10 s processing-time windows, plus one
    overall row per window with action '*'. Both levels come from one
    grouping-sets aggregate, reading and shuffling the input once."""
    a = _actions(spark, base_dir).select(_arrival_ms().alias("ms"), label("action").alias("action"))
    w = with_window(a, F.col("ms"), 10_000)
    g = w.rollup("window_start", "window_end", "action").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("__g"))
    return g.where(F.col("__g") <= 1).where(F.col("window_start").isNotNull()).select(
        "window_start", "window_end", F.when(F.col("__g") == 1, F.lit("*")).otherwise(F.col("action")).alias("action"), "n"
    )


ARRIVAL_TUMBLING_COUNTS_SQL = """
WITH a AS (SELECT floor(epoch_us(arrival_ts) / 1000 / 10000)::BIGINT * 10000 AS ws, lower(trim(action)) AS action FROM actions)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, action, count(*) AS n FROM a GROUP BY ALL
UNION ALL
SELECT make_timestamp(ws * 1000), make_timestamp((ws + 10000) * 1000), '*', count(*) FROM a GROUP BY ws
"""


def arrival_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per item in 20 s processing-time windows sliding every 10 s."""
    a = _actions(spark, base_dir).select(_arrival_ms().alias("ms"), "item_id")
    return window_sums_by_panes(a, ["item_id"], F.col("ms"), 20_000, 10_000, {"n": F.count(F.lit(1))}).select(
        "window_start", "window_end", "item_id", "n"
    )


ARRIVAL_SLIDING_COUNTS_SQL = """
WITH a AS (SELECT floor(epoch_us(arrival_ts) / 1000) AS ms, item_id FROM actions),
w AS (SELECT (floor(ms / 10000)::BIGINT - i) * 10000 AS ws, item_id FROM a, range(0, 2) t(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 20000) * 1000) AS window_end, item_id, count(*) AS n FROM w GROUP BY ALL
"""


def arrival_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of arrivals with a 10 s gap: over all traffic (scope 'all')
    and per user (scope 'user')."""
    a = _actions(spark, base_dir).select("user_id", F.unix_micros("arrival_ts").alias("us"))
    every = a.select(F.lit("all").alias("scope"), F.lit(None).cast("bigint").alias("user_id"), "us")
    per_user = a.where(F.col("user_id").isNotNull()).select(F.lit("user").alias("scope"), "user_id", "us")
    return session_agg(every.union(per_user), ["scope", "user_id"], F.col("us"), 10_000_000, to_timestamp=ntz_from_micros)


ARRIVAL_SESSION_COUNTS_SQL = """
WITH a AS (SELECT 'all' AS scope, NULL::BIGINT AS user_id, make_timestamp(epoch_us(arrival_ts)) AS t FROM actions
           UNION ALL SELECT 'user', user_id, make_timestamp(epoch_us(arrival_ts)) FROM actions WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY scope, user_id ORDER BY t) <= INTERVAL 10 SECOND THEN 0 ELSE 1 END AS s FROM a),
g AS (SELECT *, sum(s) OVER (PARTITION BY scope, user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT scope, user_id, min(t) AS session_start, max(t) + INTERVAL 10 SECOND AS session_end, count(*) AS n FROM g GROUP BY scope, user_id, sid
"""


def window_apply_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day, the day's action labels as one ordered list.

    The list is built by sorting collected (event_ms, action_id, label)
    structs; the group is one user-day, and the crawler's day is the
    largest such list the result itself must hold."""
    a = (
        _actions(spark, base_dir)
        .where(F.col("event_ms").isNotNull() & F.col("user_id").isNotNull() & F.col("action").isNotNull())
        .select("user_id", "event_ms", "action_id", label("action").alias("label"))
    )
    w = with_window(a, F.col("event_ms"), 86_400_000)
    g = w.groupBy("user_id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("event_ms", "action_id", "label"))).alias("__l")
    )
    return g.select(
        "user_id", "window_start", "window_end", F.transform("__l", lambda e: e["label"]).alias("actions"), F.size("__l").cast("bigint").alias("n")
    )


WINDOW_APPLY_LISTS_SQL = """
WITH a AS (SELECT user_id, event_ms, action_id, lower(trim(action)) AS label, floor(event_ms / 86400000)::BIGINT * 86400000 AS ws
           FROM actions WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND action IS NOT NULL)
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 86400000) * 1000) AS window_end,
       list(label ORDER BY event_ms, action_id, label) AS actions, count(*) AS n
FROM a GROUP BY user_id, ws
"""


def window_counts_with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and behaviour: the count in each 10 s tumbling window and
    the lifetime total up to that window. The running total runs over the
    small per-window counts, chunked so a hot item is not one task."""
    a = (
        _actions(spark, base_dir)
        .where(F.col("event_ms").isNotNull() & F.col("item_id").isNotNull() & F.col("action").isNotNull())
        .select("item_id", label("action").alias("action"), (F.floor(F.col("event_ms") / 10_000) * 10_000).cast("bigint").alias("ws"))
    )
    counts = a.groupBy("item_id", "action", "ws").agg(F.count(F.lit(1)).alias("n"))
    hist = prefix_scan(counts, ["item_id", "action"], [F.col("ws")], [Running("total", "sum", F.col("n"))], chunk_by=F.col("ws"), chunk_ms=3_600_000)
    return hist.select(
        "item_id", "action", ms_to_ntz(F.col("ws")).alias("window_start"), ms_to_ntz(F.col("ws") + 10_000).alias("window_end"), "n", "total"
    )


WINDOW_COUNTS_WITH_HISTORY_SQL = """
WITH c AS (SELECT item_id, lower(trim(action)) AS action, floor(event_ms / 10000)::BIGINT * 10000 AS ws, count(*) AS n
           FROM actions WHERE event_ms IS NOT NULL AND item_id IS NOT NULL AND action IS NOT NULL GROUP BY ALL)
SELECT item_id, action, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end, n,
       sum(n) OVER (PARTITION BY item_id, action ORDER BY ws ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM c
"""


# ------------------------------------------------------ watermarks, lateness

def _arrival_order() -> list:
    return [F.col("arrival_ts"), F.col("action_id")]


def current_watermark_per_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the watermark (2 s delay) that held when it arrived
    and whether it was late for it."""
    a = _actions(spark, base_dir).select("action_id", "event_ms", "arrival_ts")
    wm = with_watermark_before(a, _arrival_order(), _arrival_ms(), F.col("event_ms"), 2_000, chunk_ms=chunk_width(a, [], _arrival_ms(), GLOBAL_CHUNK_MS))
    return wm.select(
        "action_id",
        "event_ms",
        ms_to_ntz(F.col("watermark_ms")).alias("current_watermark"),
        (F.col("event_ms").isNotNull() & F.coalesce(F.col("event_ms") < F.col("watermark_ms"), F.lit(False))).alias("is_late"),
    )


_WM_SQL = """
p AS (SELECT arrival_ts, action_id, max(event_ms) AS e FROM actions GROUP BY ALL),
q AS (SELECT arrival_ts, action_id, max(e) OVER (ORDER BY arrival_ts, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM p),
x AS (SELECT a.*, q.m FROM actions a JOIN q USING (arrival_ts, action_id))
"""

CURRENT_WATERMARK_PER_ACTION_SQL = (
    "WITH" + _WM_SQL + """
SELECT action_id, event_ms, make_timestamp((m - 2000) * 1000) AS current_watermark,
       coalesce(event_ms IS NOT NULL AND event_ms < m - 2000, false) AS is_late FROM x
"""
)


def watermarked_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per item in 5 s windows, with a 2 s out-of-order allowance;
    rows whose window had closed when they arrived are dropped."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull()).select("action_id", "event_ms", "arrival_ts", "item_id")
    wm = with_watermark_before(a, _arrival_order(), _arrival_ms(), F.col("event_ms"), 2_000, chunk_ms=chunk_width(a, [], _arrival_ms(), GLOBAL_CHUNK_MS))
    kept = wm.where(~is_late(F.col("event_ms"), F.col("watermark_ms"), 5_000))
    return window_agg(kept, ["item_id"], F.col("event_ms"), 5_000, [F.count(F.lit(1)).alias("n")]).select("window_start", "window_end", "item_id", "n")


WATERMARKED_TUMBLING_COUNTS_SQL = (
    "WITH" + _WM_SQL.replace("FROM actions GROUP", "FROM actions WHERE event_ms IS NOT NULL GROUP").replace(
        "FROM actions a JOIN", "FROM (SELECT * FROM actions WHERE event_ms IS NOT NULL) a JOIN"
    )
    + """,
k AS (SELECT floor(event_ms / 5000)::BIGINT * 5000 AS ws, item_id FROM x WHERE m IS NULL OR m - 2000 < floor(event_ms / 5000)::BIGINT * 5000 + 5000)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, item_id, count(*) AS n FROM k GROUP BY ALL
"""
)


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-item counts in 5 s windows from on-time rows (route 'window')
    plus every late row on its own (route 'late'); together they account
    for every input row. The route column lets a writer send each side to
    its own output with ``partitionBy('route')``."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull()).select("action_id", "event_ms", "arrival_ts", "item_id")
    wm = with_watermark_before(a, _arrival_order(), _arrival_ms(), F.col("event_ms"), 0, chunk_ms=chunk_width(a, [], _arrival_ms(), GLOBAL_CHUNK_MS))
    tagged = wm.withColumn("__late", is_late(F.col("event_ms"), F.col("watermark_ms"), 5_000)).withColumn(
        "window_start", ms_to_ntz((F.floor(F.col("event_ms") / 5_000) * 5_000).cast("bigint"))
    )
    on_time = tagged.where(~F.col("__late")).groupBy("window_start", "item_id").agg(F.count(F.lit(1)).alias("n"))
    late = tagged.where(F.col("__late")).select("window_start", "item_id", "action_id", F.lit(1).cast("bigint").alias("n"))
    routed = on_time.select(F.lit("window").alias("route"), "window_start", "item_id", F.lit(None).cast("bigint").alias("action_id"), "n").unionByName(
        late.select(F.lit("late").alias("route"), "window_start", "item_id", "action_id", "n")
    )
    return write_routes(routed, "route", scratch_path(spark, "late-rows"))


LATE_ROWS_SIDE_OUTPUT_SQL = (
    "WITH" + _WM_SQL.replace("FROM actions GROUP", "FROM actions WHERE event_ms IS NOT NULL GROUP").replace(
        "FROM actions a JOIN", "FROM (SELECT * FROM actions WHERE event_ms IS NOT NULL) a JOIN"
    )
    + """,
t AS (SELECT *, floor(event_ms / 5000)::BIGINT * 5000 AS ws, coalesce(m >= floor(event_ms / 5000)::BIGINT * 5000 + 5000, false) AS late FROM x)
SELECT 'window' AS route, make_timestamp(ws * 1000) AS window_start, item_id, NULL::BIGINT AS action_id, count(*) AS n FROM t WHERE NOT late GROUP BY ws, item_id
UNION ALL
SELECT 'late', make_timestamp(ws * 1000), item_id, action_id, 1 FROM t WHERE late
"""
)


# ---------------------------------------------------------- keyed state

def _labelled_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        _actions(spark, base_dir)
        .where(F.col("user_id").isNotNull() & F.col("action").isNotNull())
        .select("action_id", "user_id", "arrival_ts", label("action").alias("action"))
    )


def keyed_value_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user counter after every action (arrival order)."""
    a = _actions(spark, base_dir).where(F.col("user_id").isNotNull()).select("action_id", "user_id", "arrival_ts")
    width = chunk_width(a, ["user_id"], _arrival_ms(), KEY_CHUNK_MS)
    out = prefix_scan(a, ["user_id"], _arrival_order(), [Running("seen", "count", F.lit(1))], chunk_by=_arrival_ms(), chunk_ms=width)
    return out.select("action_id", "user_id", "seen")


KEYED_VALUE_STATE_COUNTS_SQL = """
SELECT action_id, user_id, count(*) OVER (PARTITION BY user_id ORDER BY arrival_ts, action_id ROWS UNBOUNDED PRECEDING) AS seen
FROM actions WHERE user_id IS NOT NULL
"""


def recent_actions_last10(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every action, the user's last ten labels, oldest first."""
    a = _labelled_actions(spark, base_dir)
    width = chunk_width(a, ["user_id"], _arrival_ms(), KEY_CHUNK_MS)
    out = running_list(a, ["user_id"], _arrival_order(), F.col("action"), "recent", chunk_by=_arrival_ms(), chunk_ms=width, last_n=10)
    return out.select("action_id", "user_id", "recent")


RECENT_ACTIONS_LAST10_SQL = """
SELECT action_id, user_id,
       list(lower(trim(action))) OVER (PARTITION BY user_id ORDER BY arrival_ts, action_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS recent
FROM actions WHERE user_id IS NOT NULL AND action IS NOT NULL
"""


def full_action_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every action, the user's whole label history so far (uncut)."""
    a = _labelled_actions(spark, base_dir)
    out = running_list(a, ["user_id"], _arrival_order(), F.col("action"), "history")
    return out.select("action_id", "user_id", "history", F.size("history").cast("bigint").alias("n"))


FULL_ACTION_HISTORY_SQL = """
SELECT action_id, user_id, h AS history, len(h)::BIGINT AS n FROM (
  SELECT action_id, user_id,
         list(lower(trim(action))) OVER (PARTITION BY user_id ORDER BY arrival_ts, action_id ROWS UNBOUNDED PRECEDING) AS h
  FROM actions WHERE user_id IS NOT NULL AND action IS NOT NULL)
"""


def expiring_subkey_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, action) a running count whose entry expires 30 s after its
    last write; each write renews it. Two prefix scans: the previous write's
    time and count, then the count at the latest restart."""
    a = _labelled_actions(spark, base_dir).withColumn("__us", F.unix_micros("arrival_ts"))
    keys = ["user_id", "action"]
    width = chunk_width(a, keys, _arrival_ms(), KEY_CHUNK_MS)
    a = with_chunks(a, keys, _arrival_order(), chunk_by=_arrival_ms(), chunk_ms=width)
    s1 = prefix_scan(
        a, keys, _arrival_order(),
        [Running("__prev", "max", F.col("__us")), Running("__before", "count", F.lit(1))],
        chunk_by=_arrival_ms(), chunk_ms=width, frame="before",
    )
    restart = F.col("__prev").isNull() | (F.col("__us") - F.col("__prev") >= 30_000_000)
    # __before counts earlier rows, so it also orders exact copies as the first scan did.
    s2 = prefix_scan(
        s1.withColumn("__restart_at", F.when(restart, F.col("__before"))), keys, [*_arrival_order(), F.col("__before")],
        [Running("__base", "max", F.col("__restart_at"))], chunk_by=_arrival_ms(), chunk_ms=width,
    )
    return s2.select("action_id", "user_id", "action", (F.col("__before") + 1 - F.col("__base")).alias("count"))


EXPIRING_SUBKEY_SUM_SQL = """
WITH a AS (SELECT action_id, user_id, lower(trim(action)) AS action, epoch_us(arrival_ts) AS us, arrival_ts FROM actions
           WHERE user_id IS NOT NULL AND action IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER w < 30000000 THEN 0 ELSE 1 END AS s FROM a
      WINDOW w AS (PARTITION BY user_id, action ORDER BY arrival_ts, action_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id, action ORDER BY arrival_ts, action_id ROWS UNBOUNDED PRECEDING) AS seg FROM f)
SELECT action_id, user_id, action,
       count(*) OVER (PARTITION BY user_id, action, seg ORDER BY arrival_ts, action_id ROWS UNBOUNDED PRECEDING) AS count
FROM g
"""


def expiring_action_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each action, the user's labels from the last 30 s, each label
    expiring on its own."""
    from tributary.operators.running import recent_within

    a = _labelled_actions(spark, base_dir)
    out = recent_within(a, ["user_id"], _arrival_order(), F.unix_micros("arrival_ts"), 30_000_000, F.col("action"), "alive")
    return out.select("action_id", "user_id", "alive")


EXPIRING_ACTION_HISTORY_SQL = """
WITH a AS (SELECT action_id, user_id, lower(trim(action)) AS action, arrival_ts, epoch_us(arrival_ts) AS us FROM actions
           WHERE user_id IS NOT NULL AND action IS NOT NULL),
l AS (SELECT action_id, user_id, us,
             list({'t': us, 'v': action}) OVER (PARTITION BY user_id ORDER BY arrival_ts, action_id ROWS UNBOUNDED PRECEDING) AS h FROM a)
SELECT action_id, user_id, [e.v FOR e IN h IF e.t > us - 30000000] AS alive FROM l
"""


def delayed_followup_per_cart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A follow-up due 20 s after each cart action; equal (user, due time)
    requests fire once, with the number of requests."""
    a = _actions(spark, base_dir).where(F.col("user_id").isNotNull() & (label("action") == "cart"))
    due = ts_to_ntz(F.col("arrival_ts")) + F.expr("INTERVAL 20 SECONDS")
    return a.groupBy("user_id", due.alias("due_at")).agg(F.count(F.lit(1)).alias("requests"))


DELAYED_FOLLOWUP_PER_CART_SQL = """
SELECT user_id, make_timestamp(epoch_us(arrival_ts)) + INTERVAL 20 SECOND AS due_at, count(*) AS requests
FROM actions WHERE user_id IS NOT NULL AND lower(trim(action)) = 'cart' GROUP BY ALL
"""


# ---------------------------------------------------- per-row expressions

def collection_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: action count, distinct labels (count and sorted list) and
    the 'view' count read from a label-to-count map. Counting per (user,
    label) first shrinks even the crawler to a handful of rows."""
    a = _labelled_actions(spark, base_dir)
    per_label = a.groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("c"))
    g = per_label.groupBy("user_id").agg(
        F.sum("c").alias("n_actions"),
        F.sort_array(F.collect_list("action")).alias("kinds"),
        F.map_from_entries(F.collect_list(F.struct("action", "c"))).alias("__m"),
    )
    return g.select(
        "user_id",
        F.col("n_actions").cast("bigint"),
        F.size("kinds").cast("int").alias("n_kinds"),
        "kinds",
        F.coalesce(F.try_element_at("__m", F.lit("view")), F.lit(0)).cast("bigint").alias("views"),
    )


COLLECTION_FUNCTIONS_SQL = """
SELECT user_id, count(*) AS n_actions, count(DISTINCT lower(trim(action)))::INTEGER AS n_kinds,
       list_sort(list(DISTINCT lower(trim(action)))) AS kinds,
       count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views
FROM actions WHERE user_id IS NOT NULL AND action IS NOT NULL GROUP BY user_id
"""


def map_columns_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: the upper-cased label and a constant 1 to count with."""
    return _actions(spark, base_dir).select("action_id", F.upper("action").alias("action_upper"), F.lit(1).alias("one"))


MAP_COLUMNS_UPPER_SQL = "SELECT action_id, upper(action) AS action_upper, 1 AS one FROM actions"


def computed_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived time columns next to the originals: event time with and
    without milliseconds, and processing (arrival) time."""
    return _actions(spark, base_dir).select(
        "action_id",
        "event_ms",
        ms_to_ntz(F.col("event_ms")).alias("event_time"),
        ms_to_ntz_seconds(F.col("event_ms")).alias("event_second"),
        ts_to_ntz(F.col("arrival_ts")).alias("proc_time"),
    )


COMPUTED_TIME_COLUMNS_SQL = """
SELECT action_id, event_ms, make_timestamp(event_ms * 1000) AS event_time,
       make_timestamp(floor(event_ms / 1000)::BIGINT * 1000000) AS event_second, make_timestamp(epoch_us(arrival_ts)) AS proc_time
FROM actions
"""


def query_streaming_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the action rows as a view and answer a nested SQL query over
    it: items paid for at least twice. The same text runs unchanged over a
    streaming view."""
    view = "tributary_actions_view"
    _actions(spark, base_dir).select("item_id", "action").createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT item_id, pays FROM (
          SELECT item_id, count(*) AS pays FROM {view}
          WHERE lower(trim(action)) = 'pay' GROUP BY item_id)
        WHERE pays >= 2
        """
    )


QUERY_STREAMING_VIEW_SQL = """
SELECT item_id, count(*) AS pays FROM actions WHERE lower(trim(action)) = 'pay' GROUP BY item_id HAVING count(*) >= 2
"""


def dedupe_redelivered_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per action_id: re-deliveries are exact copies, so any copy
    may stand for the action. The streaming form keeps its state only for
    a bounded horizon (see ``tributary.streaming.dedupe``)."""
    a = _actions(spark, base_dir).select("action_id", "event_ms", "arrival_ts", "user_id", "item_id", "action")
    return a.dropDuplicates(["action_id"]).withColumn("arrival_ts", ts_to_ntz(F.col("arrival_ts")))


DEDUPE_REDELIVERED_ACTIONS_SQL = """
SELECT DISTINCT action_id, event_ms, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, user_id, item_id, action FROM actions
"""


def union_action_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two overlapping slices of the log merged with duplicates kept."""
    a = _actions(spark, base_dir).select("action_id", "arrival_ts", "user_id", "action")
    first = a.where(F.unix_micros("arrival_ts") < _micros_of("2026-03-05T12:00:00"))
    second = a.where(F.unix_micros("arrival_ts") >= _micros_of("2026-03-04T12:00:00"))
    return first.unionByName(second).withColumn("arrival_ts", ts_to_ntz(F.col("arrival_ts")))


def _micros_of(utc_text: str) -> int:
    import datetime as _dt

    t = _dt.datetime.fromisoformat(utc_text).replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


UNION_ACTION_STREAMS_SQL = """
SELECT action_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, user_id, action FROM actions
WHERE epoch_us(arrival_ts) < epoch_us(TIMESTAMPTZ '2026-03-05 12:00:00+00')
UNION ALL
SELECT action_id, make_timestamp(epoch_us(arrival_ts)), user_id, action FROM actions
WHERE epoch_us(arrival_ts) >= epoch_us(TIMESTAMPTZ '2026-03-04 12:00:00+00')
"""


# ------------------------------------------------------------ partitioning

def partition_by_key(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """Hash-partition by user so each user's actions share one partition."""
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    a = _actions(spark, base_dir).select("action_id", "user_id")
    return a.repartition(n, "user_id").withColumn("part", F.spark_partition_id())


def spread_rows_evenly(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Round-robin the rows over ``n`` partitions whatever the key skew.
    Spark sorts each input partition before dealing rows out, so a retried
    task sends the same rows to the same partitions."""
    a = _actions(spark, base_dir).select("action_id", "item_id")
    return a.repartition(n).withColumn("part", F.spark_partition_id())


# Partition per label for the rule-based partitioner; everything else goes to 0.
RULE_PARTITIONS = {"view": 1, "click": 2, "pay": 3}


def partition_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send 'view', 'click' and 'pay' to partitions 1 to 3 and the rest to
    0, placing rows by the computed id rather than by a hash of it."""
    a = _actions(spark, base_dir).select("action_id", "action")
    lab = label("action")
    pid = F.lit(0)
    for name, part in RULE_PARTITIONS.items():
        pid = F.when(lab == name, F.lit(part)).otherwise(pid)
    return a.repartitionById(4, pid).withColumn("part", F.spark_partition_id())


PARTITION_BY_RULE_SQL = """
SELECT action_id, action, CASE lower(trim(action)) WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'pay' THEN 3 ELSE 0 END AS part FROM actions
"""


# ------------------------------------------------------- address lookups

def ip_to_long_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action's client address folded into its 64-bit number."""
    return _actions(spark, base_dir).select("action_id", "client_ip", ip_to_long(F.col("client_ip")).alias("ip_num"))


IP_TO_LONG_NUMBERS_SQL = """
SELECT action_id, client_ip,
  CASE WHEN regexp_matches(client_ip, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$')
        AND list_bool_and([TRY_CAST(p AS BIGINT) <= 255 FOR p IN string_split(client_ip, '.')])
       THEN (string_split(client_ip, '.')[1]::BIGINT * 16777216 + string_split(client_ip, '.')[2]::BIGINT * 65536
             + string_split(client_ip, '.')[3]::BIGINT * 256 + string_split(client_ip, '.')[4]::BIGINT) END AS ip_num
FROM actions
"""


def ip_province_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province of each action's client address from the inclusive ranges
    of the rules file, as a bucketed range join (never a nested loop)."""
    a = _actions(spark, base_dir).select("action_id", "client_ip")
    return range_lookup(a, ip_to_long(F.col("client_ip")), read_ip_rules(spark, base_dir), "lo", "hi", "province", "province")


_RULES_SQL = """
r AS (SELECT string_split(line, '|')[3]::BIGINT AS lo, string_split(line, '|')[4]::BIGINT AS hi, string_split(line, '|')[7] AS province FROM ip_rules),
n AS (SELECT *,
  CASE WHEN regexp_matches(client_ip, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$')
        AND list_bool_and([TRY_CAST(p AS BIGINT) <= 255 FOR p IN string_split(client_ip, '.')])
       THEN (string_split(client_ip, '.')[1]::BIGINT * 16777216 + string_split(client_ip, '.')[2]::BIGINT * 65536
             + string_split(client_ip, '.')[3]::BIGINT * 256 + string_split(client_ip, '.')[4]::BIGINT) END AS num
  FROM actions)
"""

IP_PROVINCE_LOOKUP_SQL = "WITH" + _RULES_SQL + """
SELECT n.action_id, n.client_ip, r.province FROM n LEFT JOIN r ON n.num BETWEEN r.lo AND r.hi
"""


def daily_actions_per_ip_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions and distinct users per address province and UTC day."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull()).select("user_id", "event_ms", "client_ip")
    located = range_lookup(a, ip_to_long(F.col("client_ip")), read_ip_rules(spark, base_dir), "lo", "hi", "province", "province")
    return located.groupBy(utc_day(F.col("event_ms")).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("users")
    )


DAILY_ACTIONS_PER_IP_PROVINCE_SQL = "WITH" + _RULES_SQL.replace("FROM actions)", "FROM actions WHERE event_ms IS NOT NULL)") + """
SELECT make_timestamp(n.event_ms * 1000)::DATE AS day, r.province, count(*) AS actions, count(DISTINCT n.user_id) AS users
FROM n LEFT JOIN r ON n.num BETWEEN r.lo AND r.hi GROUP BY ALL
"""


# ------------------------------------------------------------- funnels

def item_daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day of event time: distinct users who viewed, put
    in the cart and paid, and the share of viewers who paid. Users are
    first reduced to one row per (item, day, user) with partial
    aggregation, so the hot item is spread over its users before the
    per-item count."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_id").isNotNull() & F.col("action").isNotNull())
    lab = label("action")
    per_user = a.groupBy("item_id", utc_day(F.col("event_ms")).alias("day"), "user_id").agg(
        F.max((lab == "view").cast("int")).alias("v"), F.max((lab == "cart").cast("int")).alias("c"), F.max((lab == "pay").cast("int")).alias("p")
    )
    g = per_user.groupBy("item_id", "day").agg(
        F.sum("v").cast("bigint").alias("viewers"), F.sum("c").cast("bigint").alias("carters"), F.sum("p").cast("bigint").alias("payers")
    )
    return g.withColumn("pay_rate", F.when(F.col("viewers") > 0, F.col("payers") / F.col("viewers")))


ITEM_DAILY_FUNNEL_SQL = """
WITH a AS (SELECT item_id, make_timestamp(event_ms * 1000)::DATE AS day, user_id, lower(trim(action)) AS act FROM actions
           WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND action IS NOT NULL)
SELECT item_id, day, count(DISTINCT user_id) FILTER (WHERE act = 'view') AS viewers, count(DISTINCT user_id) FILTER (WHERE act = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE act = 'pay') AS payers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE act = 'view') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE act = 'pay') / count(DISTINCT user_id) FILTER (WHERE act = 'view') END AS pay_rate
FROM a GROUP BY ALL
"""


def user_retention_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day.
    Rows are reduced to a user's days before the shuffle."""
    a = _actions(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_id").isNotNull())
    days = a.select("user_id", utc_day(F.col("event_ms")).alias("day")).groupBy("user_id").agg(F.collect_set("day").alias("days"))
    seen = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(F.count(F.lit(1)).alias("users"))
    # A cohort's largest number is that of its first day, when all of it was there.
    sized = counts.withColumn("cohort_size", F.max("users").over(Window.partitionBy("cohort_day")))
    return sized.withColumn("rate", F.col("users") / F.col("cohort_size"))


USER_RETENTION_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT user_id, make_timestamp(event_ms * 1000)::DATE AS day FROM actions WHERE event_ms IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
z AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS users, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS rate
FROM d JOIN c USING (user_id) JOIN z USING (cohort_day) GROUP BY cohort_day, day
"""
