"""As-of join, ordered steps and retention against direct computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficlab.operators import journeys


@pytest.mark.parametrize("bucket_ms", [1, 7, 10_000])
def test_latest_before_equals_a_search_of_all_states(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    # User "a" makes most of the rows; times tie often, and some are before the epoch.
    user = lambda: rng.choice(["a"] * 6 + ["b", "c", None])
    states = [(user(), rng.choice([None, *range(-20, 60)]), rng.choice("xyz")) for _ in range(150)]
    events = [(i, user(), rng.choice([None, *range(-25, 70)])) for i in range(300)] * 2
    want = []
    for i, key, time in events:
        known = [(-t, v) for k, t, v in states if None not in (k, t, time) and k == key and t <= time]
        want.append((i, min(known)[1] if known else None))
    got = journeys.latest_before(spark.createDataFrame(events, "n long, who string, at long"),
                                 spark.createDataFrame(states, "who string, at long, site string"),
                                 "who", "at", "site", bucket_ms)
    assert got.columns == ["n", "who", "at", "site"]
    order = lambda pair: (pair[0], pair[1] or "")
    assert sorted(((r.n, r.site) for r in got.collect()), key=order) == sorted(want, key=order)


def test_a_busy_user_is_not_sorted_in_one_task(spark):
    rows = spark.range(20_000).select(F.lit("crawler").alias("who"), (F.col("id") * 60_000).alias("at"), F.lit("s").alias("site"))
    got = journeys.latest_before(rows.select("who", "at"), rows, "who", "at", "site")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_key#" in plan and "_bucket#" in plan.split("hashpartitioning(_key#", 1)[1][:40]
    assert got.where("site = 's'").count() == 20_000


def test_only_busy_keys_are_cut_by_time(spark):
    rng = random.Random(8)
    user = lambda: rng.choice(["crawler", f"u{rng.randrange(400)}"])
    hour = journeys.BUCKET_MS
    states = [(user(), rng.randrange(6) * hour // 2, rng.choice([None, "x", "y", "z"])) for _ in range(1500)] * 2
    events = [(user(), rng.randrange(-1, 7) * hour // 2) for _ in range(1500)] * 2
    want = []
    for key, time in events:
        # The latest time counts, then a value before a null, then the smallest value.
        known = [(-t, v is None, v or "") for k, t, v in states if k == key and t <= time]
        want.append((key, time, (min(known)[2] or None) if known else None))
    left, right = spark.createDataFrame(events, "who string, at long"), spark.createDataFrame(states, "who string, at long, site string")
    assert [r[0] for r in journeys.busy_keys(right, "who").collect()] == [
        spark.range(1).select(F.xxhash64(F.lit("crawler"))).first()[0]]
    got = journeys.latest_before(left, right, "who", "at", "site")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_click_sources_shuffle_all_rows_once(spark):
    clicks = spark.createDataFrame([("1", dt.datetime(2026, 3, 1)), ("7", dt.datetime(2026, 3, 1))] * 2, "uid string, click_ts timestamp")
    access = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 5, "a"), (None, 6, "c")], "user_id long, ts_ms long, site string")
    got = journeys.click_source_sites(clicks, access)
    plan = got._jdf.queryExecution().executedPlan().toString()
    # All rows once, three for the last states of busy users, and two for the report.
    assert plan.count("Exchange hashpartitioning") == 6
    assert {tuple(r) for r in got.collect()} == {("a", 2, 1), (None, 2, 1)}


def test_steps_count_only_in_order(spark):
    rng = random.Random(3)
    actions = ["View", "Click", "Basket", "Buy"]
    rows = [(rng.choice("pq"), rng.choice([*range(60), None]), rng.randrange(9), rng.choice([*actions, "view"])) for _ in range(900)]
    of_user = defaultdict(list)
    for site, user, time, action in rows:
        if user is not None:
            of_user[site, user].append((time, action))
    want = {}
    for who, done in of_user.items():
        after = -1
        for action in actions:
            times = [t for t, a in done if a == action and t >= after]
            if not times:
                break
            after = min(times)
            want[who] = want.get(who, 0) + 1
    table = spark.createDataFrame(rows, "site string, user_id long, ts_ms long, action string")
    got = journeys.steps_reached(table, ["site", "user_id"], "ts_ms", [F.col("action") == a for a in actions])
    assert {(r.site, r.user_id): r.steps for r in got.collect()} == want
    assert set(want.values()) == {1, 2, 3, 4}


def test_equal_times_complete_a_step(spark):
    rows = [("s", 1, 5, "View"), ("s", 1, 5, "Click"), ("s", 1, 5, "Buy"), ("s", 2, 5, "View"), ("s", 2, 4, "Click"),
            ("s", 3, 5, "Click"), ("s", None, 5, "View")]
    table = spark.createDataFrame(rows, "site string, user_id long, ts_ms long, action string")
    assert [tuple(r) for r in journeys.purchase_funnel(table).collect()] == [("s", 2, 1, 1)]


def test_retention_adds_up(spark):
    day = 86_400_000
    rows = [("a", 0), ("a", day - 1), ("a", day), ("b", 5), ("c", 2 * day), ("c", -1), ("null", 0), (None, 0), ("NULL", 3 * day)]
    table = spark.createDataFrame(rows, "user_id string, ts_ms long")
    got = {tuple(r) for r in journeys.visitor_retention(table.unionByName(table)).collect()}
    first = dt.date(1970, 1, 1)
    assert got == {(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first - dt.timedelta(1), 0, 1, 1.0),
                   (first - dt.timedelta(1), 3, 1, 1.0), (first + dt.timedelta(3), 0, 1, 1.0)}
