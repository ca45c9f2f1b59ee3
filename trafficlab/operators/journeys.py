"""How visitors move: what led to a click, who went on to buy, who came back.

* ``latest_before`` is an as-of join: each event gets the latest value that was
  recorded for its key at or before its time.
* ``steps_reached`` counts how many steps of a sequence each visitor did in order.
* ``visitor_retention`` follows each day's first-time visitors through later days.

None of them gathers or sorts a busy visitor's whole history in one task, so a
crawler with a third of all requests costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlab.functions.users import is_identified
from trafficlab.operators.joins import join_to_few
from trafficlab.operators.sets import id_text

BUCKET_MS = 60 * 60 * 1000
# A key is busy when it holds more than 1 / (this × partitions) of all rows.
BUSY_PER_PARTITION = 8
# Four times as many are counted, which is the most that Spark's sketch can hold.
MAX_BUSY = 250_000


# --- as-of join ----------------------------------------------------------------------

def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """``_busy``: hashes of the keys that hold more than an eighth of an average shuffle partition.

    There are at most eight per partition.  A sketch counts them in one pass; a
    key that it takes for busy or not by mistake is handled right either way.
    """
    most = min(BUSY_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_BUSY)
    counts = rows.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("_busy")).agg(
        F.expr(f"approx_top_k(_busy, {most}, {4 * most})").alias("top"), F.count("_busy").alias("total"))
    return (counts.select("total", F.explode("top").alias("k")).where(F.col("k.count") * most > F.col("total"))
                  .select(F.col("k.item").alias("_busy")))


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, value: str,
                  bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``events`` with ``value``: the one that ``states`` holds for the same ``key`` latest at or before ``time``.

    Both inputs have ``key`` and ``time`` (milliseconds).  Among states of the
    same key and time the smallest ``value`` counts.  Every event row is kept;
    one without an earlier state, a key or a time gets a null.

    A running ``last`` over the rows of a key finds the state, after one shuffle.
    Only the rows of busy keys are cut into time buckets as well.  The first
    events of a bucket take the last state of the buckets before, which are one
    row each.  So no task sorts all rows of a busy key, and its buckets grow with
    time, not with its traffic.
    """
    kept, (k, t) = events.columns, (F.col(key), F.col(time))
    # Ascending order puts the value that counts first, a null last.
    state = F.struct(F.col(value).isNull().alias("none"), F.col(value).alias("value"))
    points = states.where(k.isNotNull() & t.isNotNull()).select(k.alias("_key"), t.alias("_time"), state.alias("_state"))
    asked = events.select(k.alias("_key"), t.alias("_time"), F.struct(*[c for c in kept if c != key]).alias("_event"))
    rows = points.unionByName(asked, allowMissingColumns=True)
    rows = rows.join(F.broadcast(busy_keys(rows, "_key")), F.xxhash64("_key") == F.col("_busy"), "left")
    # Events that can have no state are spread instead of meeting in one place.
    stray = F.pmod(F.xxhash64("_event"), F.lit(1000)) - F.lit(2 ** 62)
    together = rows.withColumn("_bucket", F.when(F.col("_key").isNull() | F.col("_time").isNull(), stray)
                               .when(F.col("_busy").isNotNull(), F.col("_time") - F.pmod("_time", F.lit(int(bucket_ms))))
                               .otherwise(0))

    # At equal times the states come before the event, and the one that counts is the last of them.
    running = (Window.partitionBy("_key", "_bucket").orderBy("_time", F.desc_nulls_last("_state"))
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = together.select("_key", "_bucket", "_event", F.last("_state", ignorenulls=True).over(running).alias("_near"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.min(F.when(F.col("_state").isNotNull(), F.struct(F.bitwise_not("_time"), "_state")))["_state"]
    carried = (together.where(F.col("_busy").isNotNull()).groupBy("_key", "_bucket").agg(latest.alias("_last"))
                       .select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_far")))
    found = within.where(F.col("_event").isNotNull()).join(carried, ["_key", "_bucket"], "left")
    return found.select(*[(F.col("_key") if c == key else F.col("_event")[c]).alias(c) for c in kept],
                        F.coalesce("_near", "_far")["value"].alias(value))


def click_source_sites(clicks: DataFrame, access: DataFrame) -> DataFrame:
    """Clicks and clicking users per source: the site that the user requested last before clicking.

    Clicks without an earlier request have the source null.  Repeated requests
    change nothing, repeated clicks count each.
    """
    asked = clicks.select("uid", F.unix_millis("click_ts").alias("ts_ms"))
    requests = access.select(id_text().alias("uid"), "ts_ms", "site")
    return (latest_before(asked, requests, "uid", "ts_ms", "site").groupBy("site")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("uid").alias("users")))


CLICK_SOURCE_SITES_SQL = """
WITH requests AS (
  SELECT CAST(user_id AS VARCHAR) AS uid, ts_ms, min(site) AS site FROM access_log
  WHERE user_id IS NOT NULL GROUP BY ALL),
c AS (SELECT uid, epoch_ms(click_ts) AS ts_ms FROM product_clicks)
SELECT r.site, count(*) AS clicks, count(DISTINCT c.uid) AS users
FROM c ASOF LEFT JOIN requests r ON c.uid = r.uid AND c.ts_ms >= r.ts_ms
GROUP BY r.site
"""


# --- page to page --------------------------------------------------------------------

def page_transitions(user_log: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Moves of identified users from a page to the next: ``from_page, to_page, moves, users, share``.

    Rows with the same user, time and page are one visit, and visits at the same
    time go by page.  ``share`` is of all moves that start at ``from_page``.  A
    visit finds the one before it inside its time bucket, and a bucket's first
    visit in the last earlier bucket.
    """
    time = F.col("ts_ms")
    visits = (user_log.where(is_identified("user_id") & time.isNotNull() & F.col("page_id").isNotNull())
                      .select("user_id", "ts_ms", "page_id", (time - F.pmod(time, F.lit(int(bucket_ms)))).alias("_bucket"))
                      .distinct())
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts_ms", "page_id")
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    carried = (visits.groupBy("user_id", "_bucket").agg(F.max(F.struct("ts_ms", "page_id"))["page_id"].alias("_last"))
                     .select("user_id", "_bucket", F.lag("_last").over(by_bucket).alias("_earlier")))
    moves = (visits.withColumn("_near", F.lag("page_id").over(in_bucket)).join(carried, ["user_id", "_bucket"])
                   .select("user_id", F.coalesce("_near", "_earlier").alias("from_page"), F.col("page_id").alias("to_page"))
                   .where("from_page <> to_page"))
    counts = moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"),
                                                       F.count_distinct("user_id").alias("users"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


PAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, ts_ms, page_id FROM user_log
           WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null') AND page_id IS NOT NULL),
m AS (SELECT user_id, page_id AS to_page, lag(page_id) OVER (PARTITION BY user_id ORDER BY ts_ms, page_id) AS from_page FROM v),
c AS (SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users FROM m
      WHERE from_page <> to_page GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM c
"""


# --- ordered steps -------------------------------------------------------------------

def steps_reached(events: DataFrame, keys: list[str], time: str, steps: list[Column]) -> DataFrame:
    """How many of ``steps`` each key did in order: ``keys``, ``steps`` (1 or more).

    A step counts when one of its events is no earlier than the earliest event
    that completed the step before.  Rows with a null key or time are left out.

    One pass reduces the events to the first and last time of every step per
    key, which settles most keys.  Only where a step's first event came too
    early, and its last did not, are that key's events looked at again.
    """
    whole = F.col(time).isNotNull()
    for name in keys:
        whole = whole & F.col(name).isNotNull()
    events = events.where(whole)
    times = [F.when(step, F.col(time)) for step in steps]
    reached = (events.groupBy(*keys)
                     .agg(*[F.min(t).alias(f"_first{i}") for i, t in enumerate(times)],
                          *[F.max(t).alias(f"_last{i}") for i, t in enumerate(times)])
                     .where(F.col("_first0").isNotNull())
                     .withColumns({"steps": F.lit(1), "_at": F.col("_first0")}))
    for i in range(1, len(steps)):
        goes_on = (F.col("steps") == i) & (F.col(f"_last{i}") >= F.col("_at"))
        count = F.when(goes_on, i + 1).otherwise(F.col("steps"))
        if i == len(steps) - 1:
            reached = reached.withColumn("steps", count)
            break
        unclear = goes_on & (F.col(f"_first{i}") < F.col("_at"))
        again = (join_to_few(events.where(steps[i]).select(*keys, F.col(time).alias("_time")),
                             reached.where(unclear).select(*keys, "_at"), keys, "_time")
                 .where(F.col("_time") >= F.col("_at"))
                 .groupBy(*keys).agg(F.min("_time").alias("_found")))
        reached = (reached.join(again, keys, "left")
                          .withColumns({"steps": count, "_at": F.coalesce("_found", f"_first{i}")}).drop("_found"))
    return reached.select(*keys, "steps")


def purchase_funnel(access: DataFrame) -> DataFrame:
    """Per site, the users who viewed, then clicked, then bought there."""
    actions = ["View", "Click", "Buy"]
    steps = steps_reached(access.where(F.col("action").isin(actions)), ["site", "user_id"], "ts_ms",
                          [F.col("action") == action for action in actions])
    return steps.groupBy("site").agg(
        *[F.count_if(F.col("steps") >= n).alias(name) for n, name in enumerate(("viewed", "clicked", "bought"), 1)])


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT site, user_id, min(ts_ms) AS t FROM access_log
           WHERE action = 'View' AND user_id IS NOT NULL GROUP BY ALL),
c AS (SELECT a.site, a.user_id, min(a.ts_ms) AS t FROM access_log a
      JOIN v ON a.site = v.site AND a.user_id = v.user_id AND a.ts_ms >= v.t WHERE a.action = 'Click' GROUP BY ALL),
b AS (SELECT DISTINCT a.site, a.user_id FROM access_log a
      JOIN c ON a.site = c.site AND a.user_id = c.user_id AND a.ts_ms >= c.t WHERE a.action = 'Buy')
SELECT v.site, count(*) AS viewed, count(c.user_id) AS clicked, count(b.user_id) AS bought
FROM v LEFT JOIN c USING (site, user_id) LEFT JOIN b USING (site, user_id) GROUP BY v.site
"""


# --- retention -----------------------------------------------------------------------

def visitor_retention(user_log: DataFrame) -> DataFrame:
    """First-time visitors by day, and how many of them came ``days_after`` days later.

    A visit's day is the UTC date of its time.  ``share`` is of the day's
    first-time visitors.  A user's days are at most as many as the log's, so the
    list that joins them to the first one stays short however busy the user is.
    """
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    users = (user_log.where(is_identified("user_id") & F.col("ts_ms").isNotNull())
                     .select("user_id", day.alias("day")).groupBy("user_id")
                     .agg(F.min("day").alias("cohort_date"), F.collect_set("day").alias("days")))
    visits = users.select("cohort_date", F.explode("days").alias("day"))
    counts = (visits.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after"))
                    .agg(F.count(F.lit(1)).alias("users")))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counts.select("cohort_date", "days_after", "users", (F.col("users") / cohort).alias("share"))


VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM user_log
           WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null')),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_date FROM v),
c AS (SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, count(*) AS users FROM f GROUP BY ALL)
SELECT cohort_date, days_after, users,
       users / max(CASE WHEN days_after = 0 THEN users END) OVER (PARTITION BY cohort_date) AS share
FROM c
"""
