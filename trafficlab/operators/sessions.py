"""Visit sessions: a visitor's requests on a site, split where they pause.

A session is a run of one visitor's requests on one site in which no two
consecutive requests are more than ``gap_ms`` apart (30 minutes by default);
a longer pause starts a new session.  Requests with equal times belong to the
same session.  Per site the report gives the number of sessions, of distinct
visitors and of requests, the mean requests per session and the mean session
length in seconds (last request minus first).

Every figure follows from each request's previous request by the same visitor
on the same site: a request starts a session when it has none or the pause
exceeds the gap, and a session's length is the sum of the pauses inside it.

The previous request is found without ordering a visitor's whole history in
one task, which a crawler with a third of all requests would otherwise force.
Requests are cut into time buckets of ``gap_ms``:

1. inside a (site, visitor, bucket) group, ``lag`` gives the previous request;
2. the first request of a bucket takes the last request of the bucket before
   (one aggregate row per group, joined on the shifted bucket); if that bucket
   is empty the pause is longer than the gap, so the request starts a session.

A window partition therefore holds one visitor's requests of one gap-length
period, and the final per-site figures are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MS = 30 * 60 * 1000


def sessions_per_site(access: DataFrame, visitor: str = "user_id", gap_ms: int = SESSION_GAP_MS,
                      site: str = "site", ts: str = "ts_ms") -> DataFrame:
    """``site, sessions, visitors, events, avg_events, avg_seconds``.

    Requests without a ``visitor`` (anonymous) or without a time are left out.
    """
    gap = F.lit(int(gap_ms))
    events = (access.where(F.col(visitor).isNotNull() & F.col(ts).isNotNull())
                    .select(F.col(site).alias("_s"), F.col(visitor).alias("_v"), F.col(ts).alias("_t"))
                    .withColumn("_b", ((F.col("_t") - F.pmod(F.col("_t"), gap)) / gap).cast("long")))
    in_bucket = Window.partitionBy("_s", "_v", "_b").orderBy("_t")
    events = events.withColumn("_prev", F.lag("_t").over(in_bucket))
    # Spark plans this as its own partial aggregate over the scan, so only one
    # row per group and task crosses the shuffle.
    carried = (events.groupBy("_s", "_v", "_b").agg(F.max("_t").alias("_carried"))
                     .select(F.col("_s").alias("_cs"), F.col("_v").alias("_cv"),
                             (F.col("_b") + 1).alias("_cb"), "_carried"))
    on = (F.col("_s").eqNullSafe(F.col("_cs")) & (F.col("_v") == F.col("_cv"))
          & (F.col("_b") == F.col("_cb")))
    joined = events.join(carried, on, "left")
    prev = F.coalesce("_prev", "_carried")
    starts = prev.isNull() | ((F.col("_t") - prev) > gap)
    marked = joined.select("_s", "_v", starts.alias("_start"),
                           F.when(starts, F.lit(0)).otherwise(F.col("_t") - prev).alias("_pause"))
    totals = marked.groupBy("_s").agg(
        F.sum(F.col("_start").cast("long")).alias("sessions"),
        F.count_distinct("_v").alias("visitors"),
        F.count(F.lit(1)).alias("events"),
        F.sum("_pause").alias("_pauses"))
    return totals.select(
        F.col("_s").alias(site), "sessions", "visitors", "events",
        (F.col("events") / F.col("sessions")).alias("avg_events"),
        (F.col("_pauses") / F.col("sessions") / F.lit(1000.0)).alias("avg_seconds"))


SESSIONS_PER_SITE_SQL = """
WITH e AS (
  SELECT site, user_id, ts_ms,
         lag(ts_ms) OVER (PARTITION BY site, user_id ORDER BY ts_ms) AS prev
  FROM access_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
m AS (
  SELECT site, user_id,
         CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 1 ELSE 0 END AS is_start,
         CASE WHEN prev IS NULL OR ts_ms - prev > 1800000 THEN 0 ELSE ts_ms - prev END AS pause
  FROM e)
SELECT site, CAST(sum(is_start) AS BIGINT) AS sessions, count(DISTINCT user_id) AS visitors,
       count(*) AS events, CAST(count(*) AS DOUBLE) / sum(is_start) AS avg_events,
       CAST(sum(pause) AS DOUBLE) / sum(is_start) / 1000.0 AS avg_seconds
FROM m GROUP BY site
"""
