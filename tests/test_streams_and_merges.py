"""Streaming jobs resumed after a stop, and merged tables loaded out of order and twice."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from trafficlab.operators import attribution, traffic, words
from trafficlab.plans import merges, streams
from trafficlab.sources import landing
from trafficlab.sources.tables import read_table


def split_table(spark, data_dir, name, parts, out_dir):
    """Write table ``name`` as ``parts`` Parquet files and return their paths."""
    tmp = os.path.join(out_dir, f"{name}-parts")
    read_table(spark, data_dir, name).repartition(parts).write.parquet(tmp)
    return sorted(glob.glob(os.path.join(tmp, "part-*.parquet")))


def deliver(files, source_dir, name, tag):
    """Copy files into the streamed folder of table ``name`` under new names."""
    target = os.path.join(source_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(target, f"{tag}-{i}.parquet"))


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_running_counts_resume_without_loss_or_double_count(spark, sf001, fresh_dir):
    files = split_table(spark, sf001, "access_log", 4, fresh_dir)
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "job")
    deliver(files[:2], src, "access_log", "first")
    partial = streams.stream_site_pv(spark, src, root)
    assert partial.agg(F.sum("pv")).first()[0] < read_table(spark, sf001, "access_log").count()
    deliver(files[2:], src, "access_log", "second")
    final = streams.stream_site_pv(spark, src, root)
    assert same_rows(final, traffic.site_pv(read_table(spark, sf001, "access_log")))
    again = streams.stream_site_pv(spark, src, root)
    assert same_rows(again, final)


def test_stream_uv_and_ranking_resume(spark, sf001, fresh_dir):
    files = split_table(spark, sf001, "access_log", 3, fresh_dir)
    src = os.path.join(fresh_dir, "src")
    uv_root, rank_root = os.path.join(fresh_dir, "uv"), os.path.join(fresh_dir, "rank")
    deliver(files[:1], src, "access_log", "first")
    streams.stream_site_uv(spark, src, uv_root)
    streams.stream_site_top_regions(spark, src, rank_root)
    deliver(files[1:], src, "access_log", "second")
    access = read_table(spark, sf001, "access_log")
    assert same_rows(streams.stream_site_uv(spark, src, uv_root), traffic.site_uv(access))
    assert same_rows(streams.stream_site_top_regions(spark, src, rank_root), traffic.site_top_regions(access))


def test_stream_word_count_and_page_uv(spark, sf001, fresh_dir):
    src = os.path.join(fresh_dir, "src")
    deliver(split_table(spark, sf001, "text_lines", 2, fresh_dir), src, "text_lines", "a")
    deliver(split_table(spark, sf001, "user_log", 2, fresh_dir), src, "user_log", "a")
    assert same_rows(streams.stream_word_count(spark, src, os.path.join(fresh_dir, "wc")),
                     words.word_count(read_table(spark, sf001, "text_lines")))
    assert same_rows(streams.stream_page_uv(spark, src, os.path.join(fresh_dir, "pu")),
                     traffic.page_uv(read_table(spark, sf001, "user_log")))


def test_ingest_is_exactly_once_under_redelivery_and_restart(spark, sf001, fresh_dir):
    files = split_table(spark, sf001, "landing_lines", 3, fresh_dir)
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "ingest")
    deliver(files[:2], src, "landing_lines", "first")
    streams.ingest_landing_stream(spark, src, root)
    deliver(files[2:] + files[:1], src, "landing_lines", "second")   # the first file arrives again
    got = streams.ingest_landing_stream(spark, src, root)
    lines = read_table(spark, sf001, "landing_lines")
    valid, rejected = landing.parse_feed(lines, "access")
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert same_rows(got, valid)
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).select("file_name", "line_no", "value", "reason")
    assert same_rows(quarantined, rejected)


def test_click_stream_resumes(spark, sf001, fresh_dir):
    files = split_table(spark, sf001, "product_clicks", 2, fresh_dir)
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "clicks")
    deliver(files[:1], src, "product_clicks", "first")
    shutil.copy(os.path.join(sf001, "product_catalog.parquet"), os.path.join(src, "product_catalog.parquet"))
    streams.stream_click_categories(spark, src, root)
    deliver(files[1:], src, "product_clicks", "second")
    got = streams.stream_click_categories(spark, src, root)
    expected = attribution.clicks_with_category(spark, read_table(spark, sf001, "product_clicks"),
                                                read_table(spark, sf001, "product_catalog"))
    assert same_rows(got, expected)


def test_windowed_counts_drop_rows_behind_the_watermark(spark, fresh_dir):
    from trafficlab.sources.tables import ACCESS_LOG
    import datetime as dt
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "win")
    base = 1772409600000  # 2026-03-02 00:00 UTC
    minute = 60_000

    def batch(tag, times):
        # Made-up requests at the given minutes after midnight.
        rows = [("1.1.1.1", "r", dt.date(2026, 3, 2), base + m * minute, 1, "s.example", "View") for m in times]
        spark.createDataFrame(rows, ACCESS_LOG).coalesce(1).write.parquet(os.path.join(fresh_dir, tag))
        deliver(glob.glob(os.path.join(fresh_dir, tag, "part-*.parquet")), src, "access_log", tag)

    batch("b1", [1, 2, 15])
    streams.stream_windowed_site_pv(spark, src, root)
    batch("b2", [200])
    streams.stream_windowed_site_pv(spark, src, root)
    batch("b3", [3, 400])        # minute 3 arrives behind the watermark (200 - 60) and is dropped
    streams.stream_windowed_site_pv(spark, src, root)
    batch("b4", [600])
    got = {(r.window_start.hour * 60 + r.window_start.minute): r.pv
           for r in streams.stream_windowed_site_pv(spark, src, root).collect()}
    assert got[0] == 2 and got[10] == 1 and got[200] == 1


def test_catalog_merge_ignores_order_and_repeats(spark, sf001, fresh_dir):
    catalog = read_table(spark, sf001, "product_catalog").withColumn("delivery", F.date_format("updated_at", "yyyy-MM"))
    months = sorted(r[0] for r in catalog.select("delivery").distinct().collect())
    root = os.path.join(fresh_dir, "versions")
    for month in [*reversed(months), months[len(months) // 2]]:
        merges.deliver_catalog(catalog.where(F.col("delivery") == month), root)
    current = merges.current_categories(spark, root)
    assert same_rows(current.select("ppid", "cid", "updated_at"), attribution.latest_category(catalog))
    assert spark.read.parquet(root).count() == catalog.count()


def test_daily_stats_reload_replaces_only_its_date(spark, sf001, fresh_dir):
    access, root = read_table(spark, sf001, "access_log"), os.path.join(fresh_dir, "stats")
    days = [r[0] for r in access.select("event_date").distinct().orderBy("event_date").limit(4).collect()]
    for day in reversed(days):
        merges.load_daily_stats(access.where(F.col("event_date") == day), root)
    expected = traffic.daily_site_pv_uv(access.where(F.col("event_date").isin(days))).select("event_date", "site", "pv", "uv")
    assert same_rows(merges.daily_stats(spark, root), expected)
    files = lambda: {day: sorted(os.listdir(f"{root}/event_date={day}")) for day in days}
    before = files()
    merges.load_daily_stats(access.where(F.col("event_date") == days[1]), root)
    assert [day for day in days if files()[day] != before[day]] == [days[1]]
    assert same_rows(merges.daily_stats(spark, root), expected)
    # A corrected log has fewer rows of that day.
    merges.load_daily_stats(access.where((F.col("event_date") == days[1]) & (F.col("action") == "View")), root)
    assert merges.daily_stats(spark, root).where(F.col("event_date") == days[1]).agg(F.sum("pv")).first()[0] == access.where(
        (F.col("event_date") == days[1]) & (F.col("action") == "View")).count()


def test_counts_are_read_from_the_last_whole_result(spark, sf001, fresh_dir):
    from trafficlab.streaming import jobs
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "job")
    for i, file in enumerate(split_table(spark, sf001, "access_log", 3, fresh_dir)):
        deliver([file], src, "access_log", str(i))
        jobs.publish_updates(jobs.site_pv_stream(jobs.table_stream(spark, src, "access_log")), f"{root}/result",
                             f"{root}/checkpoint", ["site"], whole_every=2)
    assert os.listdir(f"{root}/result/whole=1") == ["batch=1"]
    shutil.rmtree(f"{root}/result/whole=0/batch=0")    # no longer needed
    assert same_rows(jobs.read_latest(spark, f"{root}/result", ["site"]), traffic.site_pv(read_table(spark, sf001, "access_log")))


def test_late_first_deliveries_are_ingested(spark, fresh_dir):
    from trafficlab.sources.tables import LANDING_LINES
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "ingest")
    # Made-up lines of two files; the older file arrives a week after the newer one.
    for tag, day in (("new", "2026-03-10"), ("old", "2026-03-03"), ("again", "2026-03-03")):
        rows = [(f"logs/user/{day}/a.log", n, "user", f"{day} 177240960000{n} {n} 7 shop View" if n < 4 else "short")
                for n in range(1, 5)]
        spark.createDataFrame(rows, LANDING_LINES).coalesce(1).write.parquet(os.path.join(fresh_dir, tag))
        deliver(glob.glob(os.path.join(fresh_dir, tag, "part-*.parquet")), src, "landing_lines", tag)
        got = streams.ingest_user_log_stream(spark, src, root)
    assert sorted((r.file_name[10:20], r.line_no) for r in got.collect()) == \
        [(day, n) for day in ("2026-03-03", "2026-03-10") for n in (1, 2, 3)]
    assert spark.read.parquet(f"{root}/quarantine").count() == 2


def test_windows_of_one_delivery_hold_every_row(spark, sf001, fresh_dir):
    got = streams.stream_windowed_site_pv(spark, sf001, os.path.join(fresh_dir, "w"))
    assert got.agg(F.sum("pv")).first()[0] == read_table(spark, sf001, "access_log").count()


def test_command_line_runs_a_job_to_a_written_table(spark, sf001, fresh_dir):
    from trafficlab.cli import main
    out = os.path.join(fresh_dir, "out")
    assert main(["site_pv", "--input", sf001, "--output", out]) == 0
    assert same_rows(spark.read.parquet(out), traffic.site_pv(read_table(spark, sf001, "access_log")))


def test_empty_stream_gives_empty_counts(spark, fresh_dir):
    from trafficlab.sources.tables import ACCESS_LOG
    src = os.path.join(fresh_dir, "src", "access_log.parquet")
    spark.createDataFrame([], ACCESS_LOG).write.parquet(src)
    assert streams.stream_site_pv(spark, os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "pv")).count() == 0


def test_sessions_are_emitted_once_closed(spark, fresh_dir):
    from trafficlab.sources.tables import ACCESS_LOG
    import datetime as dt
    src, root = os.path.join(fresh_dir, "src"), os.path.join(fresh_dir, "sessions")
    base = 1772409600000  # 2026-03-02 00:00 UTC
    minute = 60_000

    def batch(tag, visits):
        # Made-up requests: (user, minute after midnight).
        rows = [("1.1.1.1", "r", dt.date(2026, 3, 2), base + m * minute, u, "s.example", "View")
                for u, m in visits]
        spark.createDataFrame(rows, ACCESS_LOG).coalesce(1).write.parquet(os.path.join(fresh_dir, tag))
        deliver(glob.glob(os.path.join(fresh_dir, tag, "part-*.parquet")), src, "access_log", tag)

    # user 1: 0, 10, 40 is one session (a pause of exactly 30 minutes stays), 71 starts another
    batch("b1", [(1, 0), (1, 10), (1, 40), (1, 71), (2, 5), (None, 7)])
    streams.stream_site_sessions(spark, src, root)
    batch("b2", [(3, 300)])
    streams.stream_site_sessions(spark, src, root)
    batch("b3", [(3, 310)])
    got = sorted((r.user_id, (r.first_ms - base) // minute, (r.last_ms - base) // minute, r.requests)
                 for r in streams.stream_site_sessions(spark, src, root).collect())
    assert got == [(1, 0, 40, 3), (1, 71, 71, 1), (2, 5, 5, 1)]


def test_streamed_sessions_match_the_table_until_the_watermark(spark, sf001, fresh_dir):
    from collections import defaultdict
    from trafficlab.operators.sessions import SESSION_GAP_MS
    rows = read_table(spark, sf001, "access_log").select("site", "user_id", "ts_ms").collect()
    times = defaultdict(list)
    for r in rows:
        if r.user_id is not None:
            times[(r.site, r.user_id)].append(r.ts_ms)
    expected = set()
    for (site, user), ts in times.items():
        ts.sort()
        first = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > SESSION_GAP_MS:
                expected.add((site, user, first, prev, n))
                first, n = t, 0
            prev, n = t, n + 1
        expected.add((site, user, first, prev, n))
    got = {tuple(r) for r in streams.stream_site_sessions(spark, sf001, os.path.join(fresh_dir, "s")).collect()}
    assert got <= expected
    watermark = max(r.ts_ms for r in rows) - 3_600_000
    # Whatever is not out yet is still open: its end lies beyond the watermark.
    assert all(last + SESSION_GAP_MS + 1 > watermark for _, _, _, last, _ in expected - got)
    assert len(got) > 0.9 * len(expected)
