"""What is known of each user and product over time, from several logs together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlab.functions.users import is_identified
from trafficlab.operators.attribution import ATTRIBUTED_CLICKS_CTE, attributed_clicks
from trafficlab.operators.journeys import latest_before
from trafficlab.operators.sets import id_text


def _summary(rows: DataFrame, uid: Column, time: Column, name: str) -> DataFrame:
    """Number of rows and first and last time per user."""
    return rows.groupBy(uid.alias("uid")).agg(F.count(F.lit(1)).alias(name), F.min(time).alias("first_seen"),
                                              F.max(time).alias("last_seen"))


def _favourite(rows: DataFrame, uid: Column, value: str, name: str) -> DataFrame:
    """The most frequent ``value`` of each user, the first by code point among equals."""
    return (rows.groupBy(uid.alias("uid"), value).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("uid").agg(F.min(F.struct(-F.col("n"), F.col(value).alias("value"))).alias(name)))


def user_profiles(access: DataFrame, user_log: DataFrame, clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per identified user of any log: activity, first and last sighting, favourite site and category.

    Every log is reduced to a row per user before the logs meet, so a busy user
    is no larger than any other.  A click has its product's current category.
    """
    access = access.where("user_id IS NOT NULL")
    parts = [_summary(access, id_text(), F.timestamp_millis("ts_ms"), "requests"),
             _summary(user_log.where(is_identified("user_id")), F.col("user_id"), F.timestamp_millis("ts_ms"), "page_events"),
             _summary(clicks.where("uid IS NOT NULL"), F.col("uid"), F.col("click_ts"), "clicks"),
             _favourite(access.where("site IS NOT NULL"), id_text(), "site", "top_site"),
             _favourite(attributed_clicks(clicks.where("uid IS NOT NULL"), catalog), F.col("uid"), "cid", "top_category")]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return together.groupBy("uid").agg(
        count("requests"), count("page_events"), count("clicks"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.min("top_site")["value"].alias("top_site"),
        F.min("top_category")["value"].alias("top_category"))


USER_PROFILES_SQL = ATTRIBUTED_CLICKS_CTE + """,
s AS (SELECT CAST(user_id AS VARCHAR) AS uid, 1 AS log, make_timestamp(ts_ms * 1000) AS t FROM access_log WHERE user_id IS NOT NULL
      UNION ALL SELECT user_id, 2, make_timestamp(ts_ms * 1000) FROM user_log
      WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null')
      UNION ALL SELECT uid, 3, click_ts AT TIME ZONE 'UTC' FROM product_clicks WHERE uid IS NOT NULL),
site AS (SELECT CAST(user_id AS VARCHAR) AS uid, site, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, site) AS place
         FROM access_log WHERE user_id IS NOT NULL GROUP BY user_id, site),
cat AS (SELECT uid, cid, row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, cid) AS place FROM att GROUP BY uid, cid)
SELECT s.uid, count(*) FILTER (log = 1) AS requests, count(*) FILTER (log = 2) AS page_events,
       count(*) FILTER (log = 3) AS clicks, min(t) AS first_seen, max(t) AS last_seen,
       any_value(site.site) AS top_site, any_value(cat.cid) AS top_category
FROM s LEFT JOIN site ON s.uid = site.uid AND site.place = 1 LEFT JOIN cat ON s.uid = cat.uid AND cat.place = 1
GROUP BY s.uid
"""


def product_category_history(catalog: DataFrame, clicks: DataFrame) -> DataFrame:
    """The periods in which each product was in a category, and the clicks it drew in each.

    A period begins with a product's first version and wherever the category
    changes, null being a category like any other.  Of versions recorded at the
    same time the greatest category counts.
    """
    by_time = Window.partitionBy("ppid").orderBy("updated_at")
    versions = catalog.groupBy("ppid", "updated_at").agg(F.max("cid").alias("cid"))
    starts = (versions.withColumns({"_before": F.lag("cid").over(by_time), "_first": F.row_number().over(by_time) == 1})
                      .where(F.col("_first") | ~F.col("cid").eqNullSafe(F.col("_before"))))
    periods = starts.select("ppid", F.col("updated_at").alias("valid_from"),
                            F.lead("updated_at").over(by_time).alias("valid_to"), "cid")
    # The period of a click is the latest one that began at or before it.
    micros = lambda column: F.unix_micros(column).alias("at")
    per_moment = clicks.where("pid IS NOT NULL").groupBy(F.col("pid").alias("ppid"), micros("click_ts")).agg(
        F.count(F.lit(1)).alias("n"))
    drawn = (latest_before(per_moment, periods.select("ppid", micros("valid_from"), "valid_from"), "ppid", "at", "valid_from",
                           bucket_ms=86_400_000_000)
             .where("valid_from IS NOT NULL").groupBy("ppid", "valid_from").agg(F.sum("n").alias("clicks")))
    return (periods.join(drawn, ["ppid", "valid_from"], "left")
                   .select("ppid", "valid_from", "valid_to", "cid", F.coalesce("clicks", F.lit(0)).alias("clicks")))


PRODUCT_CATEGORY_HISTORY_SQL = """
WITH v AS (SELECT ppid, updated_at, max(cid) AS cid FROM product_catalog GROUP BY ALL),
b AS (SELECT *, lag(cid) OVER w AS before, row_number() OVER w AS place FROM v WINDOW w AS (PARTITION BY ppid ORDER BY updated_at)),
p AS (SELECT ppid, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY ppid ORDER BY updated_at) AS valid_to, cid
      FROM b WHERE place = 1 OR cid IS DISTINCT FROM before)
SELECT p.ppid, valid_from, valid_to, cid, count(c.pid) AS clicks
FROM p LEFT JOIN product_clicks c ON c.pid = p.ppid AND c.click_ts >= valid_from AND (valid_to IS NULL OR c.click_ts < valid_to)
GROUP BY ALL
"""
