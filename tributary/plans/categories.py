"""Jobs over the category dimension and person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.strings import label, string_columns
from tributary.functions.times import ms_to_ntz
from tributary.functions.udfs import average
from tributary.operators.running import BEFORE, Running, prefix_scan
from tributary.plans.common import KEY_CHUNK_MS, chunk_width
from tributary.tables import read_table


def string_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper case, prefix and substring tests, equality, concatenation and
    first word of each category name."""
    c = read_table(spark, base_dir, "categories")
    return c.select("category_id", *[v.alias(k) for k, v in string_columns(F.col("name"), F.col("parent_name")).items()])


STRING_FUNCTIONS_SQL = """
SELECT category_id, upper(name) AS upper_name, starts_with(name, 'Ka') AS starts_ka, contains(name, 'ka') AS has_ka,
       name = parent_name AS same_parent, parent_name || '/' || name AS label, split_part(name, ' ', 1) AS first_word
FROM categories
"""


def project_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns chosen by position: the third column, then the first."""
    p = read_table(spark, base_dir, "person_updates")
    cols = p.columns
    return p.select(cols[2], cols[0])


PROJECT_BY_POSITION_SQL = "SELECT name, seq FROM person_updates"


def udaf_average_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age per gender as sum over count, with the number of ages."""
    p = read_table(spark, base_dir, "person_updates")
    return p.groupBy("gender").agg(average(F.col("age")).alias("avg_age"), F.count("age").alias("ages"))


UDAF_AVERAGE_AGE_SQL = "SELECT gender, sum(age)::DOUBLE / count(age) AS avg_age, count(age) AS ages FROM person_updates GROUP BY gender"


def category_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name a category has had and from when to when it held, from the
    dimension's rows and its change log. A version ends with the next setting or
    removal; the scan for it runs back in time and is cut into chunks, so a
    category that changes all the time is spread over tasks."""
    rows = read_table(spark, base_dir, "categories").select("category_id", F.col("updated_ms").alias("at"), F.lit(None).cast("bigint").alias("seq"), "name", F.lit(True).alias("sets"))
    changes = read_table(spark, base_dir, "category_changes").select(
        "category_id", F.col("change_ms").alias("at"), F.col("change_id").alias("seq"), "name", (label("op") != "delete").alias("sets")
    )
    both = rows.unionByName(changes).withColumn("back", -F.col("at"))
    # At one time the dimension's row, which has no number, comes before the changes.
    order = [F.col("back"), F.col("seq").isNull(), -F.col("seq")]
    width = chunk_width(both, ["category_id"], F.col("back"), KEY_CHUNK_MS)
    ended = prefix_scan(both, ["category_id"], order, [Running("until", "min", F.col("at"))], chunk_by=F.col("back"), chunk_ms=width, frame=BEFORE)
    versions = ended.where("sets").where(F.col("until").isNull() | (F.col("until") > F.col("at")))
    return versions.select("category_id", "name", ms_to_ntz(F.col("at")).alias("valid_from"), ms_to_ntz(F.col("until")).alias("valid_to"))


CATEGORY_VERSION_HISTORY_SQL = """
WITH s AS (SELECT category_id, updated_ms AS t, -1 AS seq, name, true AS sets FROM categories
           UNION ALL SELECT category_id, change_ms, change_id, name, upper(trim(op)) <> 'DELETE' FROM category_changes),
v AS (SELECT *, lead(t) OVER (PARTITION BY category_id ORDER BY t, seq) AS until FROM s)
SELECT category_id, name, make_timestamp(t * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM v WHERE sets AND (until IS NULL OR until > t)
"""
