"""Click-to-category attribution: product clicks against the product catalog.

Clicks ``(uid, pid)`` are the fact table; the catalog ``(ppid, cid,
updated_at)`` is a dimension with one row per product version.  Product ids
are text and match exactly, so ``07`` does not match ``7`` and a trailing
space prevents a match; a null id matches nothing.

The joins differ on purpose:

* ``clicked_categories`` / ``clicks_with_category`` are plain inner joins, so a
  product with two catalog versions doubles its clicks;
* ``clicks_on_known_products`` is a semi join and never multiplies clicks;
* ``click_category_lookup`` joins a one-row-per-product lookup of the current
  category, so it never multiplies clicks either.

The catalog side is broadcast only after its size is checked
(``size_checked_broadcast``); above the bound Spark shuffles both sides and
adaptive execution splits partitions of very popular products.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.operators.joins import (DEFAULT_BROADCAST_ROWS, left_join_keeping_null_keys,
                                        null_columns, size_checked_broadcast)
from trafficlab.operators.ranking import top_k, top_n_per_group

CLICK_KEY = "pid"
CATALOG_KEY = "ppid"


def _on():
    return F.col(CLICK_KEY) == F.col(CATALOG_KEY)


def latest_category(catalog: DataFrame) -> DataFrame:
    """One row per product: the version with the greatest ``updated_at``.

    Among versions recorded at the same time the greatest ``cid`` wins, a null
    ``cid`` counting as lowest.  ``max`` over a struct orders field by field
    with nulls lowest, and it is a partial aggregate, so repeated versions are
    combined before the shuffle.
    """
    best = F.max(F.struct("updated_at", "cid")).alias("best")
    return (catalog.groupBy(CATALOG_KEY).agg(best)
                   .select(CATALOG_KEY, "best.cid", "best.updated_at"))


CURRENT_CATEGORY_PER_PRODUCT_SQL = """
SELECT ppid, cid, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ppid ORDER BY updated_at DESC, cid DESC NULLS LAST) AS rn
  FROM product_catalog)
WHERE rn = 1
"""


def clicked_categories(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (click, catalog row) pair on equal product id: uid, pid, cid."""
    dim = size_checked_broadcast(catalog.select(CATALOG_KEY, "cid"))
    return clicks.join(dim, _on(), "inner").select("uid", "pid", "cid")


CLICKED_CATEGORIES_SQL = """
SELECT c.uid, c.pid, p.cid FROM product_clicks c JOIN product_catalog p ON c.pid = p.ppid
"""

# The SQL job: the click and catalog views are named in the text; the names
# ignore case.
CLICKS_WITH_CATEGORY_QUERY = """
SELECT c.uid, c.pid, p.ppid, p.cid
FROM {clicks} c JOIN {catalog} p ON c.pid = p.ppid
WHERE p.cid IS NOT NULL
"""

CLICKS_WITH_CATEGORY_SQL = CLICKS_WITH_CATEGORY_QUERY.format(
    clicks="product_clicks", catalog="product_catalog")


def clicks_with_category(spark: SparkSession, clicks: DataFrame, catalog: DataFrame,
                         clicks_view: str = "product_clicks",
                         catalog_view: str = "product_catalog") -> DataFrame:
    """The inner join with ``cid IS NOT NULL``, run as SQL over named views."""
    clicks.createOrReplaceTempView(clicks_view)
    catalog.createOrReplaceTempView(catalog_view)
    return spark.sql(CLICKS_WITH_CATEGORY_QUERY.format(clicks=clicks_view, catalog=catalog_view))


def clicks_with_cached_catalog(spark: SparkSession, clicks: DataFrame, catalog: DataFrame,
                               cached_name: str = "product_catalog_cached",
                               clicks_view: str = "product_clicks") -> DataFrame:
    """Cache the catalog as a named table, then run the SQL join against it.

    ``CACHE TABLE`` is eager: the catalog is read once into columnar memory and
    later queries over the name read the cache.  The broadcast hint makes the
    join a broadcast hash join once the cached size is known to be small;
    ``uncache_catalog`` releases it.
    """
    uncache_catalog(spark, cached_name)
    catalog.createOrReplaceTempView(cached_name + "_source")
    spark.sql(f"CACHE TABLE {cached_name} AS SELECT ppid, cid FROM {cached_name}_source")
    clicks.createOrReplaceTempView(clicks_view)
    query = f"""
        SELECT /*+ BROADCAST(p) */ c.uid, c.pid, p.ppid, p.cid
        FROM {clicks_view} c JOIN {cached_name} p ON c.pid = p.ppid
        WHERE p.cid IS NOT NULL"""
    if spark.table(cached_name).count() > DEFAULT_BROADCAST_ROWS:
        query = query.replace("/*+ BROADCAST(p) */", "")
    return spark.sql(query)


def uncache_catalog(spark: SparkSession, cached_name: str = "product_catalog_cached") -> None:
    spark.sql(f"UNCACHE TABLE IF EXISTS {cached_name}")
    spark.catalog.dropTempView(cached_name)


def clicks_on_known_products(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks whose pid is a catalog ppid, each click once: pid, uid."""
    keys = size_checked_broadcast(catalog.select(CATALOG_KEY))
    return clicks.join(keys, _on(), "left_semi").select("pid", "uid")


CLICKS_ON_KNOWN_PRODUCTS_SQL = """
SELECT pid, uid FROM product_clicks c
WHERE EXISTS (SELECT 1 FROM product_catalog p WHERE p.ppid = c.pid)
"""


def click_category_lookup(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each click on a known product with the product's current category: pid, cid."""
    lookup = size_checked_broadcast(latest_category(catalog).select(CATALOG_KEY, "cid"))
    return clicks.join(lookup, _on(), "inner").select("pid", "cid")


CLICK_CURRENT_CATEGORY_SQL = """
SELECT c.pid, l.cid FROM product_clicks c JOIN (
  SELECT ppid, cid FROM (
    SELECT *, row_number() OVER (PARTITION BY ppid ORDER BY updated_at DESC, cid DESC NULLS LAST) AS rn
    FROM product_catalog) WHERE rn = 1) l ON c.pid = l.ppid
"""


# --- outer joins ---------------------------------------------------------------

def clicks_left_catalog(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every click with its catalog matches, or one row with null ppid and cid."""
    dim = size_checked_broadcast(catalog.select(CATALOG_KEY, "cid"))
    joined = left_join_keeping_null_keys(clicks.select("uid", "pid"), dim, CLICK_KEY, CATALOG_KEY)
    return joined.select("uid", "pid", "ppid", "cid")


CLICKS_LEFT_JOIN_CATALOG_SQL = """
SELECT c.uid, c.pid, p.ppid, p.cid FROM product_clicks c LEFT JOIN product_catalog p ON c.pid = p.ppid
"""


def _never_clicked(catalog: DataFrame, clicks: DataFrame) -> DataFrame:
    """Catalog rows whose ppid no click names, with null uid and pid.

    The clicked ids are reduced to distinct values first (a partial aggregate),
    so a product with millions of clicks is one row in this anti join.
    """
    clicked = clicks.where(F.col(CLICK_KEY).isNotNull()).select(CLICK_KEY).distinct()
    rest = catalog.select(CATALOG_KEY, "cid").join(clicked, _on(), "left_anti")
    return null_columns(rest, [("uid", "string"), ("pid", "string")])


def catalog_right_clicks(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog row with the clicks it got, or one row with null uid and pid.

    Built as inner pairs plus never-clicked catalog rows: the same rows as a
    right outer join, without sending a hot product's clicks to one task.
    """
    dim = size_checked_broadcast(catalog.select(CATALOG_KEY, "cid"))
    pairs = clicks.select("uid", "pid").join(dim, _on(), "inner")
    cols = ["uid", "pid", "ppid", "cid"]
    return pairs.select(cols).unionByName(_never_clicked(catalog, clicks).select(cols))


CATALOG_RIGHT_JOIN_CLICKS_SQL = """
SELECT c.uid, c.pid, p.ppid, p.cid FROM product_clicks c RIGHT JOIN product_catalog p ON c.pid = p.ppid
"""


def clicks_full_catalog(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full outer join: matched pairs, unmatched clicks and never-clicked catalog rows."""
    cols = ["uid", "pid", "ppid", "cid"]
    left = clicks_left_catalog(clicks, catalog).select(cols)
    return left.unionByName(_never_clicked(catalog, clicks).select(cols))


CLICKS_FULL_JOIN_CATALOG_SQL = """
SELECT c.uid, c.pid, p.ppid, p.cid FROM product_clicks c FULL JOIN product_catalog p ON c.pid = p.ppid
"""


# --- cogroup -----------------------------------------------------------------------

def _expanded_list(value: str):
    """Sorted list of ``value`` rebuilt from (value, n) counts, repeats kept."""
    counts = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n").alias("n"))))
    return F.flatten(F.transform(counts, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))


def cogroup_lists(left: DataFrame, left_key: str, left_value: str,
                  right: DataFrame, right_key: str, right_value: str,
                  key_name: str, left_name: str, right_name: str) -> DataFrame:
    """One row per non-null key of either side with both value lists.

    Values are first counted per (key, value), so a list is built from distinct
    values and their counts rather than from every row; a missing side gives
    an empty list.  Lists are sorted ascending with nulls first.
    """
    def side(df, key, value, name):
        counted = (df.where(F.col(key).isNotNull())
                     .groupBy(F.col(key).alias(key_name), F.col(value).alias("v0"))
                     .agg(F.count(F.lit(1)).alias("n"))
                     .withColumnRenamed("v0", value))
        return counted.groupBy(key_name).agg(_expanded_list(value).alias(name))

    joined = side(left, left_key, left_value, left_name).join(
        side(right, right_key, right_value, right_name), key_name, "full")
    empty = F.array().cast("array<string>")
    return joined.select(key_name,
                         F.coalesce(left_name, empty).alias(left_name),
                         F.coalesce(right_name, empty).alias(right_name))


def cogroup_clicks_catalog(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """pid, the uids of its clicks and the cids of its catalog rows."""
    return cogroup_lists(clicks, CLICK_KEY, "uid", catalog, CATALOG_KEY, "cid",
                         "pid", "uids", "cids")


COGROUP_CLICKS_CATALOG_SQL = """
WITH u AS (SELECT pid, list(uid ORDER BY uid) AS uids FROM product_clicks WHERE pid IS NOT NULL GROUP BY pid),
     c AS (SELECT ppid, list(cid ORDER BY cid NULLS FIRST) AS cids FROM product_catalog GROUP BY ppid)
SELECT coalesce(u.pid, c.ppid) AS pid, coalesce(u.uids, []::VARCHAR[]) AS uids,
       coalesce(c.cids, []::VARCHAR[]) AS cids
FROM u FULL JOIN c ON u.pid = c.ppid
"""


# --- category reports ----------------------------------------------------------------

def attributed_clicks(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks on known products with a non-null current category: uid, pid, cid."""
    current = latest_category(catalog).where(F.col("cid").isNotNull()).select(CATALOG_KEY, "cid")
    return (clicks.join(size_checked_broadcast(current), _on(), "inner")
                  .select("uid", "pid", "cid"))


ATTRIBUTED_CLICKS_CTE = """
WITH cur AS (
  SELECT ppid, cid FROM (
    SELECT *, row_number() OVER (PARTITION BY ppid ORDER BY updated_at DESC, cid DESC NULLS LAST) AS rn
    FROM product_catalog) WHERE rn = 1 AND cid IS NOT NULL),
att AS (SELECT c.uid, c.pid, cur.cid FROM product_clicks c JOIN cur ON c.pid = cur.ppid)
"""


def category_click_counts(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attributed clicks and distinct clicking users per category."""
    return attributed_clicks(clicks, catalog).groupBy("cid").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("uid").alias("users"))


CLICKS_AND_USERS_PER_CATEGORY_SQL = ATTRIBUTED_CLICKS_CTE + """
SELECT cid, count(*) AS clicks, count(DISTINCT uid) AS users FROM att GROUP BY cid
"""


def top_clicked_categories(clicks: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most attributed clicks; ties by cid ascending."""
    counts = attributed_clicks(clicks, catalog).groupBy("cid").agg(F.count(F.lit(1)).alias("clicks"))
    return top_k(counts, [F.col("clicks").desc(), F.col("cid").asc()], k).select("rank", "cid", "clicks")


TOP_TEN_CATEGORIES_SQL = ATTRIBUTED_CLICKS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cid ASC) AS INTEGER) AS rank, cid, count(*) AS clicks
FROM att GROUP BY cid ORDER BY clicks DESC, cid ASC LIMIT 10
"""


def top_categories_per_user(clicks: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` categories each user clicked most; ties by cid ascending."""
    per_user = attributed_clicks(clicks, catalog).groupBy("uid", "cid").agg(
        F.count(F.lit(1)).alias("clicks"))
    ranked = top_n_per_group(per_user, "uid", [F.col("clicks").desc(), F.col("cid").asc()], n)
    return ranked.select("uid", "rank", "cid", "clicks")


TOP_CATEGORIES_PER_USER_SQL = ATTRIBUTED_CLICKS_CTE + """
SELECT uid, CAST(rank AS INTEGER) AS rank, cid, clicks FROM (
  SELECT uid, cid, count(*) AS clicks,
         row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, cid ASC) AS rank
  FROM att GROUP BY uid, cid)
WHERE rank <= 3
"""


def user_categories(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """``uid, cid, clicks``: how often each user clicked products of each category.

    A product listed under several categories counts for each; repeated catalog
    rows change nothing.  Empty and null ids and categories match nothing.
    """
    named = lambda *columns: reduce(and_, [F.col(c) != "" for c in columns])
    per_product = (clicks.where(named("uid", CLICK_KEY)).groupBy("uid", CLICK_KEY)
                         .agg(F.count(F.lit(1)).alias("n")))
    listed = catalog.where(named(CATALOG_KEY, "cid")).select(CATALOG_KEY, "cid").distinct()
    return (per_product.join(size_checked_broadcast(listed), _on())
                       .groupBy("uid", "cid").agg(F.sum("n").alias("clicks")))
