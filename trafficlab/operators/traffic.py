"""Web-traffic reports over the access log and the user log.

Page views (PV) count rows; unique visitors (UV) count distinct client
addresses or user ids.  Every report is a ``groupBy`` with partial
aggregation, so only per-key partial counts cross the shuffle.  Exact distinct
counts are planned by Spark as a partial aggregate on (key, value) followed by
a count per key: a site with a quarter of all rows is spread over many tasks
by its addresses, so no single task sees all of it.

Keys are compared exactly as stored: nothing is trimmed or case-folded.
The ``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests run them in DuckDB against these operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.functions.users import is_identified
from trafficlab.operators.joins import size_checked_broadcast
from trafficlab.operators.ranking import top_n_per_group


# --- page views and visitors per site -------------------------------------

def site_pv(access: DataFrame) -> DataFrame:
    """Rows per site, every action, date and user included."""
    return access.groupBy("site").agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEWS_PER_SITE_SQL = """
SELECT site, count(*) AS pv FROM access_log GROUP BY site
"""


def site_daily_views(access: DataFrame, action: str = "View") -> DataFrame:
    """Rows whose action equals ``action`` exactly, per log date and site."""
    return (access.where(F.col("action") == action)
                  .groupBy("event_date", "site")
                  .agg(F.count(F.lit(1)).alias("pv")))


DAILY_VIEWS_PER_SITE_SQL = """
SELECT event_date, site, count(*) AS pv FROM access_log
WHERE action = 'View' GROUP BY event_date, site
"""


def site_uv(access: DataFrame) -> DataFrame:
    """Distinct client addresses per site (a visitor is an IP, not a user id)."""
    return access.groupBy("site").agg(F.count_distinct("ip").alias("uv"))


UNIQUE_ADDRESSES_PER_SITE_SQL = """
SELECT site, count(DISTINCT ip) AS uv FROM access_log GROUP BY site
"""


def site_pv_uv(access: DataFrame) -> DataFrame:
    """Rows, distinct addresses and distinct non-null user ids per site."""
    return access.groupBy("site").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("ip").alias("uv_ip"),
        F.count_distinct("user_id").alias("uv_user"))


SITE_VIEWS_AND_VISITORS_SQL = """
SELECT site, count(*) AS pv, count(DISTINCT ip) AS uv_ip, count(DISTINCT user_id) AS uv_user
FROM access_log GROUP BY site
"""


def daily_site_pv_uv(access: DataFrame) -> DataFrame:
    """Rows and distinct addresses per log date and site."""
    return access.groupBy("event_date", "site").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("ip").alias("uv"))


DAILY_SITE_VIEWS_AND_ADDRESSES_SQL = """
SELECT event_date, site, count(*) AS pv, count(DISTINCT ip) AS uv
FROM access_log GROUP BY event_date, site
"""


def daily_traffic_report(access: DataFrame) -> DataFrame:
    """Page views, distinct addresses and the leading region of every site and log date.

    ``top_region`` has the most rows, the first by code point among equals;
    null when no row names a region.
    """
    key = ["event_date", "site"]
    regions = (access.where(F.col("region").isNotNull()).groupBy(*key, "region").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy(*key).agg(F.min(F.struct(-F.col("n"), F.col("region").alias("region"))).alias("top")))
    return (daily_site_pv_uv(access).join(regions, key, "left")
            .select(*key, "pv", "uv", F.col("top.region").alias("top_region")))


def hourly_site_pv(access: DataFrame) -> DataFrame:
    """Rows per site and UTC hour of the request time (not the log date)."""
    # Epoch arithmetic keeps the hour in UTC whatever the session time zone.
    hour = F.timestamp_millis(F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))).alias("hour_start")
    return access.groupBy("site", hour).agg(F.count(F.lit(1)).alias("pv"))


HOURLY_VIEWS_PER_SITE_SQL = """
SELECT site, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour_start, count(*) AS pv
FROM access_log GROUP BY 1, 2
"""


def site_action_mix(access: DataFrame) -> DataFrame:
    """Rows per site and action, actions compared exactly."""
    return access.groupBy("site", "action").agg(F.count(F.lit(1)).alias("n"))


REQUESTS_PER_SITE_AND_ACTION_SQL = """
SELECT site, action, count(*) AS n FROM access_log GROUP BY site, action
"""


# --- regions ----------------------------------------------------------------

def site_region_visits(access: DataFrame) -> DataFrame:
    """Rows per (site, region); a null region is a group of its own."""
    return access.groupBy("site", "region").agg(F.count(F.lit(1)).alias("visits"))


VISITS_PER_SITE_AND_REGION_SQL = """
SELECT site, region, count(*) AS visits FROM access_log GROUP BY site, region
"""


def site_regions_ranked(access: DataFrame, n: int = 3, most: bool = True) -> DataFrame:
    """The ``n`` regions with the most (or fewest) visits per site.

    Ties are broken by region name in code-point order; null regions are left
    out.  The counting is a partial aggregate, so only (site, region, count)
    rows reach the window.
    """
    visits = site_region_visits(access.where(F.col("region").isNotNull()))
    order = [F.col("visits").desc() if most else F.col("visits").asc(), F.col("region").asc()]
    return (top_n_per_group(visits, "site", order, n)
            .select("site", "rank", "region", "visits"))


def site_top_regions(access: DataFrame, n: int = 3) -> DataFrame:
    return site_regions_ranked(access, n, most=True)


def site_bottom_regions(access: DataFrame, n: int = 3) -> DataFrame:
    return site_regions_ranked(access, n, most=False)


TOP_REGIONS_PER_SITE_SQL = """
SELECT site, CAST(rank AS INTEGER) AS rank, region, visits FROM (
  SELECT site, region, count(*) AS visits,
         row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, region ASC) AS rank
  FROM access_log WHERE region IS NOT NULL GROUP BY site, region)
WHERE rank <= 3
"""

BOTTOM_REGIONS_PER_SITE_SQL = """
SELECT site, CAST(rank AS INTEGER) AS rank, region, visits FROM (
  SELECT site, region, count(*) AS visits,
         row_number() OVER (PARTITION BY site ORDER BY count(*) ASC, region ASC) AS rank
  FROM access_log WHERE region IS NOT NULL GROUP BY site, region)
WHERE rank <= 3
"""


def region_pv_uv(access: DataFrame) -> DataFrame:
    """Rows and distinct non-null user ids per region (null region included)."""
    return access.groupBy("region").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("user_id").alias("uv"))


REGION_VIEWS_AND_USERS_SQL = """
SELECT region, count(*) AS pv, count(DISTINCT user_id) AS uv FROM access_log GROUP BY region
"""


def top_sites_per_region(access: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most visited sites of every non-null region."""
    pv = (access.where(F.col("region").isNotNull())
                .groupBy("region", "site").agg(F.count(F.lit(1)).alias("pv")))
    ranked = top_n_per_group(pv, "region", [F.col("pv").desc(), F.col("site").asc()], n)
    return ranked.select("region", "rank", "site", "pv")


TOP_SITES_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, site, pv FROM (
  SELECT region, site, count(*) AS pv,
         row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, site ASC) AS rank
  FROM access_log WHERE region IS NOT NULL GROUP BY region, site)
WHERE rank <= 3
"""


def shared_ips(access: DataFrame, min_users: int = 2) -> DataFrame:
    """Addresses used by at least ``min_users`` distinct users, with their row count."""
    per_ip = access.groupBy("ip").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("row_count"))
    return per_ip.where(F.col("users") >= min_users)


SHARED_ADDRESSES_SQL = """
SELECT ip, count(DISTINCT user_id) AS users, count(*) AS row_count
FROM access_log GROUP BY ip HAVING count(DISTINCT user_id) >= 2
"""


def daily_new_visitors(access: DataFrame) -> DataFrame:
    """Addresses seen on a site for the first time, per site and log date.

    Each (site, ip) pair is reduced to its first log date (a partial
    aggregate, so a busy address is one row per task), then the first dates
    are counted.  Summed over dates, ``new_visitors`` equals the site's UV.
    """
    first_seen = access.groupBy("site", "ip").agg(F.min("event_date").alias("event_date"))
    return first_seen.groupBy("site", "event_date").agg(F.count(F.lit(1)).alias("new_visitors"))


DAILY_NEW_VISITORS_SQL = """
SELECT site, event_date, count(*) AS new_visitors FROM (
  SELECT site, ip, min(event_date) AS event_date FROM access_log GROUP BY site, ip)
GROUP BY site, event_date
"""


# --- user log ----------------------------------------------------------------

def known_user_log(user_log: DataFrame) -> DataFrame:
    """Rows of identified visitors (see ``is_identified``), unchanged."""
    return user_log.where(is_identified("user_id"))


KNOWN_USER_ROWS_SQL = """
SELECT * FROM user_log WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null')
"""


def page_uv(user_log: DataFrame) -> DataFrame:
    """Distinct identified user ids per page; pages without any are absent."""
    return (known_user_log(user_log).groupBy("page_id")
            .agg(F.count_distinct("user_id").alias("uv")))


UNIQUE_VISITORS_PER_PAGE_SQL = """
SELECT page_id, count(DISTINCT user_id) AS uv FROM user_log
WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null') GROUP BY page_id
"""


def page_view_count(user_log: DataFrame) -> DataFrame:
    """Rows per page, anonymous visits included."""
    return user_log.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))


VIEWS_PER_PAGE_SQL = """
SELECT page_id, count(*) AS views FROM user_log GROUP BY page_id
"""


def page_pv_uv(user_log: DataFrame) -> DataFrame:
    """Rows per page and distinct identified user ids (0 when none)."""
    known_id = F.when(is_identified("user_id"), F.col("user_id"))
    return user_log.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(known_id).alias("uv"))


PAGE_VIEWS_AND_VISITORS_SQL = """
SELECT page_id, count(*) AS pv,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND NOT contains(user_id, 'null')
                           THEN user_id END) AS uv
FROM user_log GROUP BY page_id
"""


def daily_page_uv(user_log: DataFrame) -> DataFrame:
    """Distinct identified user ids per log date and page."""
    return (known_user_log(user_log).groupBy("event_date", "page_id")
            .agg(F.count_distinct("user_id").alias("uv")))


DAILY_VISITORS_PER_PAGE_SQL = """
SELECT event_date, page_id, count(DISTINCT user_id) AS uv FROM user_log
WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null') GROUP BY event_date, page_id
"""


def channel_action_counts(user_log: DataFrame) -> DataFrame:
    """Rows per (channel, action); a null channel is a group of its own."""
    return user_log.groupBy("channel", "action").agg(F.count(F.lit(1)).alias("n"))


EVENTS_PER_CHANNEL_AND_ACTION_SQL = """
SELECT channel, action, count(*) AS n FROM user_log GROUP BY channel, action
"""


def top_pages_per_channel(user_log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` pages with the most identified visitors in each non-null channel."""
    uv = (user_log.where(is_identified("user_id") & F.col("channel").isNotNull())
                  .groupBy("channel", "page_id")
                  .agg(F.count_distinct("user_id").alias("uv")))
    ranked = top_n_per_group(uv, "channel", [F.col("uv").desc(), F.col("page_id").asc()], n)
    return ranked.select("channel", "rank", "page_id", "uv")


TOP_PAGES_PER_CHANNEL_SQL = """
SELECT channel, CAST(rank AS INTEGER) AS rank, page_id, uv FROM (
  SELECT channel, page_id, count(DISTINCT user_id) AS uv,
         row_number() OVER (PARTITION BY channel ORDER BY count(DISTINCT user_id) DESC, page_id ASC) AS rank
  FROM user_log
  WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null') AND channel IS NOT NULL
  GROUP BY channel, page_id)
WHERE rank <= 3
"""


def crawler_traffic(access: DataFrame, hours: int = 12) -> DataFrame:
    """Traffic of every site without crawlers, ``pv, uv``, and what crawlers made, ``crawler_pv``.

    A crawler is an address that made requests in at least ``hours`` different
    UTC hours of one day, over all sites; all its requests count as a crawler's.
    """
    hour = F.floor(F.col("ts_ms") / F.lit(3_600_000))
    crawlers = (access.select("ip", hour.alias("hour")).distinct()
                      .groupBy("ip", F.floor(F.col("hour") / F.lit(24)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= hours).select("ip", F.lit(True).alias("crawler")).distinct())
    other = F.col("crawler").isNull()
    return (access.select("site", "ip").join(size_checked_broadcast(crawlers), "ip", "left").groupBy("site")
                  .agg(F.count_if(other).alias("pv"), F.count_distinct(F.when(other, F.col("ip"))).alias("uv"),
                       F.count_if(~other).alias("crawler_pv")))


CRAWLER_TRAFFIC_SQL = """
WITH c AS (SELECT DISTINCT ip FROM (
  SELECT ip, ts_ms // 86400000 AS day FROM access_log GROUP BY ALL HAVING count(DISTINCT ts_ms // 3600000) >= 12))
SELECT site, count(*) FILTER (c.ip IS NULL) AS pv, count(DISTINCT a.ip) FILTER (c.ip IS NULL) AS uv,
       count(c.ip) AS crawler_pv
FROM access_log a LEFT JOIN c ON a.ip = c.ip GROUP BY site
"""
