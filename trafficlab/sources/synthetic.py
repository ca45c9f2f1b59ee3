"""Synthetic access logs of any size with fixed visitor and request distributions.

Every visitor has one client address (four octets from 0 to 222), one region
and one non-negative 64-bit user id, fixed across its events, and makes 1, 3
or 5 requests with probabilities 0.4, 0.4 and 0.2 (a uniform draw from 0-4
with the lowest bit set).  Each request draws its site uniformly from the
given sites and its action uniformly from the six actions below; its time
falls within the given date (UTC).

Randomness is a hash of (seed, purpose, visitor, event) with ``xxhash64``, so
the rows depend only on the seed and the visitor count: no driver-side random
state, no ordering, and any partitioning gives the same rows.  Visitors come
from ``spark.range``, so the work is spread over ``num_partitions`` tasks.

Sites and regions are lists of any length: they are numbered 0..k-1
(``ordered_index``) and joined back by number, broadcast only when the list is
counted and found small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.operators.joins import size_checked_broadcast
from trafficlab.operators.positional import ordered_index

# The six actions a generated request can have, drawn uniformly.
ACTIONS = ["View", "Click", "Login", "Buy", "Comment", "Register"]

MS_PER_DAY = 86_400_000
_NON_NEGATIVE = 0x7FFFFFFFFFFFFFFF


def _draw(seed: int, purpose: str, *cols) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(purpose), *cols)


def _pick(seed: int, purpose: str, modulus, *cols) -> Column:
    return F.pmod(_draw(seed, purpose, *cols), F.lit(modulus) if isinstance(modulus, int) else modulus)


def _vocabularies(sites: DataFrame, regions: DataFrame) -> tuple[DataFrame, dict]:
    """Distinct non-null sites and regions numbered from 0 within each kind.

    Both lists are numbered by one ``ordered_index`` pass; their sizes and
    first indexes come back in one small aggregate (two rows).
    """
    vocab = (sites.select(F.lit("site").alias("kind"), F.col("site").alias("value"))
                  .unionByName(regions.select(F.lit("region").alias("kind"), F.col("region").alias("value")))
                  .where(F.col("value").isNotNull())
                  .distinct())
    numbered = ordered_index(vocab, ["kind", "value"], "_tl_i")
    spans = {r.kind: (r.first, r.n) for r in
             numbered.groupBy("kind").agg(F.min("_tl_i").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    return numbered, spans


def generate_access_log(spark: SparkSession, sites: DataFrame, regions: DataFrame,
                        visitors: int, seed: int = 42, date: str = "2026-03-01",
                        num_partitions: int | None = None) -> DataFrame:
    """Synthetic rows ``ip, region, event_date, ts_ms, user_id, site, action``.

    ``sites`` and ``regions`` are DataFrames with a ``site`` / ``region``
    column; their distinct non-null values are the vocabularies.
    """
    vocab, spans = _vocabularies(sites, regions)
    if "site" not in spans or "region" not in spans:
        raise ValueError("need at least one site and one region to draw from")
    (first_site, n_sites), (first_region, n_regions) = spans["site"], spans["region"]
    day_start = int(dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    parts = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    v = F.col("id")
    people = spark.range(0, visitors, 1, parts).select(
        v.alias("visitor"),
        F.concat_ws(".", *[_pick(seed, f"ip{i}", 223, v).cast("string") for i in range(4)]).alias("ip"),
        _pick(seed, "region", n_regions, v).alias("_region_i"),
        _draw(seed, "user", v).bitwiseAND(F.lit(_NON_NEGATIVE)).alias("user_id"),
        _pick(seed, "events", 5, v).bitwiseOR(F.lit(1)).alias("_events"),
    )
    e = F.col("_event")
    events = people.select("*", F.explode(F.sequence(F.lit(0), F.col("_events").cast("int") - 1)).alias("_event"))
    actions = F.array(*[F.lit(a) for a in ACTIONS])
    events = events.select(
        "ip", "_region_i", "user_id",
        F.lit(date).cast("date").alias("event_date"),
        (F.lit(day_start) + _pick(seed, "time", MS_PER_DAY, "visitor", e)).alias("ts_ms"),
        _pick(seed, "site", n_sites, "visitor", e).alias("_site_i"),
        F.element_at(actions, (_pick(seed, "action", len(ACTIONS), "visitor", e) + 1).cast("int")).alias("action"),
    )
    site_names = size_checked_broadcast(vocab.where(F.col("kind") == "site").select(
        (F.col("_tl_i") - F.lit(first_site)).alias("_site_i"), F.col("value").alias("site")), rows=n_sites)
    region_names = size_checked_broadcast(vocab.where(F.col("kind") == "region").select(
        (F.col("_tl_i") - F.lit(first_region)).alias("_region_i"), F.col("value").alias("region")), rows=n_regions)
    return (events.join(site_names, "_site_i").join(region_names, "_region_i")
                  .select("ip", "region", "event_date", "ts_ms", "user_id", "site", "action"))
