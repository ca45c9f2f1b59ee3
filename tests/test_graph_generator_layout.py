"""Connected user groups, the synthetic generator and TSV round trip, layout and samples."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from trafficlab.operators import graph, layout, sampling, sketches
from trafficlab.plans import layout as layout_jobs
from trafficlab.sources import logfiles, synthetic
from trafficlab.sources.tables import ACCESS_LOG, read_table


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for user, link in pairs:
        parent.setdefault(user, user)
        if link is not None:
            if link in by_link:
                a, b = find(user), find(by_link[link])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_link[link] = user
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    return {u: (min(ms), len(ms)) for ms in members.values() for u in ms}


@pytest.mark.parametrize("hot_rows", [None, 1, 2])
def test_linked_groups_small_chain(spark, hot_rows):
    pairs = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "b"), (1, "c"), (7, None), (None, "a"),
             (20, "d"), (21, "e"), (22, "e"), (20, "e")]
    df = spark.createDataFrame(pairs, "user_id bigint, ip string")
    got = {r.user_id: (r.group_id, r.size)
           for r in graph.shared_address_groups(df, hot_rows=hot_rows).collect()}
    assert got == union_find_groups([p for p in pairs if p[0] is not None])
    assert got[9] == (3, 3) and got[7] == (7, 1) and got[22] == (20, 3)


@pytest.mark.parametrize("hot_rows", [None, 2])
def test_linked_groups_match_brute_force_on_table(spark, sf001, hot_rows):
    access = read_table(spark, sf001, "access_log")
    pairs = [(r.user_id, r.ip) for r in access.select("user_id", "ip").where(F.col("user_id").isNotNull())
             .distinct().collect()]
    got = {r.user_id: (r.group_id, r.size)
           for r in graph.shared_address_groups(access, hot_rows=hot_rows).collect()}
    assert got == union_find_groups(pairs)


def test_linked_groups_with_a_gateway_address_and_a_crawler(spark):
    # Made-up ids and addresses: one address is shared by a third of the users
    # (a gateway), and one user id is seen from a third of the addresses (a
    # crawler); the rest are pairs and chains.
    pairs = [(u, "gw") for u in range(100, 160)]
    pairs += [(7, f"c{i}") for i in range(60)]
    pairs += [(200 + i, f"c{i}") for i in range(0, 60, 7)]
    pairs += [(300 + i, f"x{i}") for i in range(40)] + [(300 + i, f"x{i + 1}") for i in range(0, 40, 2)]
    pairs += [(400, None), (None, "gw"), (150, "gw"), (7, "c3")]
    df = spark.createDataFrame(pairs, "user_id bigint, ip string")
    expected = union_find_groups([p for p in pairs if p[0] is not None])
    for hot_rows in (None, 20):
        got = {r.user_id: (r.group_id, r.size)
               for r in graph.shared_address_groups(df, hot_rows=hot_rows).collect()}
        assert got == expected
    assert expected[159] == (100, 60) and expected[207] == (7, 10) and expected[400] == (400, 1)


def test_linked_groups_leave_few_links_to_later_rounds(spark, monkeypatch):
    # A chain of made-up users, each sharing an address with the next, and pairs that one round settles.
    pairs = [(u, f"c{a}") for u in range(600) for a in (u, u + 1)]
    pairs += [(1000 + u, f"p{u // 2}") for u in range(600)]
    sizes, save = [], graph.saved

    def counted(df, name):
        kept = save(df, name)
        if name in ("linked_nodes", "remaining_links"):
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "saved", counted)
    got = {r.user_id: (r.group_id, r.size)
           for r in graph.shared_address_groups(spark.createDataFrame(pairs, "user_id bigint, ip string")).collect()}
    assert got == union_find_groups(pairs)
    assert sizes[0] == 899 and sizes[-1] == 0 and sum(sizes) < 5 * sizes[0]


def sites_and_regions(spark):
    sites = spark.createDataFrame([(f"s{i}.example",) for i in range(7)] + [(None,)], "site string")
    regions = spark.createDataFrame([(f"r{i}",) for i in range(33)] + [("r1",)], "region string")
    return sites, regions


def test_generator_distributions_and_repeatability(spark):
    sites, regions = sites_and_regions(spark)
    v = 20000
    gen = synthetic.generate_access_log(spark, sites, regions, v, seed=7, date="2026-03-05")
    rows = gen.collect()
    per_visitor = Counter(r.user_id for r in rows)
    assert len(per_visitor) == v
    shares = Counter(per_visitor.values())
    for k, p in {1: 0.4, 3: 0.4, 5: 0.2}.items():
        assert abs(shares[k] / v - p) < 0.02
    n = len(rows)
    actions = Counter(r.action for r in rows)
    assert set(actions) == set(synthetic.ACTIONS)
    assert all(abs(c / n - 1 / 6) < 0.02 for c in actions.values())
    site_counts = Counter(r.site for r in rows)
    assert len(site_counts) == 7 and all(abs(c / n - 1 / 7) < 0.02 for c in site_counts.values())
    fixed = {}
    for r in rows:
        assert fixed.setdefault(r.user_id, (r.ip, r.region)) == (r.ip, r.region)
        assert all(0 <= int(o) <= 222 for o in r.ip.split("."))
        assert r.user_id >= 0
        assert 1772668800000 <= r.ts_ms < 1772668800000 + 86_400_000
    again = synthetic.generate_access_log(spark, sites, regions, v, seed=7, date="2026-03-05")
    assert again.exceptAll(gen).count() == 0 and gen.exceptAll(again).count() == 0


def test_tsv_round_trip_and_rejects(spark, fresh_dir):
    # Made-up rows: a null region and user, an empty region, and two unwritable rows.
    rows = [("1.2.3.4", "North", __import__("datetime").date(2026, 3, 1), 5, 6, "a.example", "View"),
            ("1.2.3.4", None, __import__("datetime").date(2026, 3, 1), 5, None, "a.example", "View"),
            ("1.2.3.4", "", __import__("datetime").date(2026, 3, 1), 5, 6, "a.example", "View"),
            ("1.2.3.4", "No\trth", __import__("datetime").date(2026, 3, 1), 5, 6, "a.example", "View"),
            ("1.2.3.4", "North", __import__("datetime").date(2026, 3, 1), 5, 6, "a\nexample", "View")]
    df = spark.createDataFrame(rows, ACCESS_LOG)
    path = os.path.join(fresh_dir, "tsv")
    report = logfiles.write_access_log(df, path)
    assert (report.written, report.rejected) == (3, 2)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert "\r" not in text and text.count("\n") == 3
    assert "1.2.3.4\t\t2026-03-01\t5\t\ta.example\tView\n" in text
    back = sorted(map(repr, logfiles.read_access_log_files(spark, path).collect()))
    expected = sorted(map(repr, df.limit(3).withColumn("region", F.expr("nullif(region, '')")).collect()))
    assert back == expected
    with pytest.raises(Exception):
        logfiles.write_access_log(df.limit(1), path)
    logfiles.write_access_log(df.limit(1), path, replace=True)
    assert logfiles.read_access_log_files(spark, path).count() == 1


def test_partition_by_site_and_resize(spark, sf001):
    access = read_table(spark, sf001, "access_log")
    laid = layout.partition_by_key(access, 5, "site")
    assert layout.partition_count(laid) == 5
    spread = (laid.withColumn("part", F.spark_partition_id())
                  .groupBy("site").agg(F.countDistinct("part").alias("p")))
    assert spread.where("p > 1").count() == 0
    raised, n = layout.resize_partitions(access, 12)
    assert n == 12 and raised.count() == access.count()
    lowered, m = layout.resize_partitions(raised, 3)
    assert m == 3 and layout.partition_count(lowered) == 3
    lowered_more, k = layout.resize_partitions(access.coalesce(1), 4)
    assert k == 4


def shuffled_bytes(df):
    """Bytes that the one shuffle of ``df`` writes."""
    df.collect()
    stage = df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves().head()
    return stage.shuffle().metrics().apply("shuffleBytesWritten").value()


def test_partition_by_site_sends_compact_rows(spark, fresh_dir):
    part = lambda seed: F.floor(F.rand(seed) * 256)
    pick = lambda seed, *values: F.element_at(F.array(*map(F.lit, values)), (F.rand(seed) * len(values)).cast("int") + 1)
    (spark.range(0, 40_000, 1, 2)
          .select(F.concat_ws(".", part(1), part(2), part(3), part(4)).alias("ip"),
                  pick(5, "North", "South", "East", "West").alias("region"),
                  F.date_add(F.lit("2026-03-01"), (F.rand(6) * 10).cast("int")).alias("event_date"),
                  (F.lit(1772323200000) + F.floor(F.rand(7) * 864000000)).alias("ts_ms"),
                  F.xxhash64("id").alias("user_id"), F.lit("www.a.example").alias("site"),
                  pick(8, "View", "Click", "Login").alias("action"))
          .write.parquet(os.path.join(fresh_dir, "access_log.parquet")))
    plain = read_table(spark, fresh_dir, "access_log").repartition(4, "site")
    laid = layout_jobs.partition_by_site(spark, fresh_dir, 4)
    assert shuffled_bytes(laid) < 0.55 * shuffled_bytes(plain)
    assert Counter(laid.collect()) == Counter(plain.collect())


def test_partition_by_site_keeps_every_address_and_its_partitioning(spark, fresh_dir):
    addresses = ["1.2.3.4", "255.255.255.255", "0.0.0.0", "128.0.0.1", "01.2.3.4", "1.256.3.4", "300.1.1.1", "1.2.3",
                 "1.2.3.4.5", " 1.2.3.4", "1.2.3.4 ", "1..3.4", "-1.2.3.4", "+1.2.3.4", "::1", "1.2.3.4\n", "x", "", None,
                 "99999999999999999999.1.1.1"]
    day = datetime.date(2026, 3, 1)
    rows = [(ip, region, day, at, None, site, "View") for at, ip in enumerate(addresses)
            for region in ("North", None) for site in ("a.example", "b.example", None)]
    spark.createDataFrame(rows + rows[:5], ACCESS_LOG).write.parquet(os.path.join(fresh_dir, "access_log.parquet"))
    laid = layout_jobs.partition_by_site(spark, fresh_dir, 5)
    assert laid.columns == ACCESS_LOG.names and layout.partition_count(laid) == 5
    assert Counter(map(tuple, laid.collect())) == Counter(rows + rows[:5])
    spread = (laid.withColumn("part", F.spark_partition_id())
                  .groupBy("site").agg(F.countDistinct("part").alias("parts")))
    assert {r.parts for r in spread.collect()} == {1}
    per_site = laid.groupBy("site").count()._jdf.queryExecution().executedPlan().toString()
    assert per_site.count("Exchange") == 1


def test_persist_release_checkpoint_and_observe(spark, sf001):
    access = read_table(spark, sf001, "access_log")
    cached = layout.persist_table(access, "disk")
    assert cached.storageLevel == StorageLevel.DISK_ONLY
    assert cached.count() == access.count()
    assert "InMemoryRelation" in cached._jdf.queryExecution().optimizedPlan().toString()
    layout.release_table(cached)
    reread = read_table(spark, sf001, "access_log")
    assert "InMemoryRelation" not in reread._jdf.queryExecution().optimizedPlan().toString()
    saved = layout.checkpoint_table(access.where("site is not null"))
    assert "parquet" not in saved._jdf.queryExecution().executedPlan().toString().lower()
    observed, obs = layout.observed_counts(access, "t1", **layout.row_and_null_counters())
    observed.groupBy("site").count().write.format("noop").mode("overwrite").save()
    first = obs.get
    observed2, obs2 = layout.observed_counts(access, "t2", **layout.row_and_null_counters())
    observed2.write.format("noop").mode("overwrite").save()
    assert first == obs2.get and first["row_count"] == access.count()
    assert first["null_users"] == access.where("user_id is null").count()


def test_samples_stay_within_bounds(spark, sf001):
    access = read_table(spark, sf001, "access_log")
    n = access.count()
    s = sampling.bernoulli_sample(access, 0.01)
    assert abs(s.count() - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert s.exceptAll(access).count() == 0
    p = sampling.poisson_sample(access, 0.5)
    assert abs(p.count() - n * 0.5) <= 4 * math.sqrt(n * 0.5)
    assert p.subtract(access).count() == 0
    lines = read_table(spark, sf001, "text_lines")
    a = sampling.repeatable_sample(lines, ["file_name", "line_no"])
    b = sampling.repeatable_sample(lines.repartition(9), ["file_name", "line_no"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approx_distinct_within_bounds(spark, sf001, data_root):
    for sf in (sf001, os.path.join(data_root, "sf0.1")):
        access = read_table(spark, sf, "access_log")
        exact = {r.site: r.uv for r in access.groupBy("site").agg(F.countDistinct("ip").alias("uv")).collect()}
        est = {r.site: r.uv_est for r in sketches.approx_distinct_per_key(access, "site", "ip").collect()}
        assert set(est) == set(exact)
        errors = [abs(est[s] - exact[s]) / exact[s] for s in exact]
        assert max(errors) <= 0.15
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert all(abs(est[s] - exact[s]) / exact[s] <= 0.05 for s in exact if exact[s] < 100)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_page_uv_within_bounds(spark, data_root, sf):
    from trafficlab.functions.users import is_identified
    from trafficlab.plans import sketches as jobs
    folder = os.path.join(data_root, sf)
    known = read_table(spark, folder, "user_log").where(is_identified("user_id"))
    exact = {r.page_id: r.uv for r in known.groupBy("page_id").agg(F.countDistinct("user_id").alias("uv")).collect()}
    est = {r.page_id: r.uv_est for r in jobs.approx_page_uv(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_checkpoint_partitioned_keeps_its_hash_partitioning(spark, sf001):
    access = read_table(spark, sf001, "access_log").select("site", "ip")
    saved = layout.checkpoint_partitioned(access, 8, "site")
    plan = saved.groupBy("site").agg(F.count_distinct("ip"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(site" not in plan
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert sorted(saved.collect()) == sorted(access.collect())


def test_checkpoint_partitioned_restores_the_setting_when_the_save_fails(spark):
    failing = spark.range(10).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"),
                                     F.col("id"))
    with pytest.raises(Exception, match="made-up failure"):
        layout.checkpoint_partitioned(failing, 4, "id")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
