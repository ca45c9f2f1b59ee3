"""Traffic reports on small made-up logs with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

from trafficlab.operators import traffic
from trafficlab.sources.tables import ACCESS_LOG, USER_LOG

DAY1, DAY2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
T0 = 1772323200000  # 2026-03-01 00:00 UTC


def access(spark, rows):
    return spark.createDataFrame(rows, ACCESS_LOG)


def test_pv_uv_count_addresses_not_users(spark):
    # Made-up requests: one address shared by two users, one user on two addresses,
    # a repeated row, a null user, and site names that differ only by case or a trailing space.
    rows = [("1.1.1.1", "North", DAY1, T0, 1, "a.example", "View"),
            ("1.1.1.1", "North", DAY1, T0, 2, "a.example", "Click"),
            ("2.2.2.2", "North", DAY1, T0, 2, "a.example", "view"),
            ("2.2.2.2", "North", DAY1, T0, 2, "a.example", "view"),
            ("3.3.3.3", None, DAY2, T0, None, "a.example", "Buy"),
            ("1.1.1.1", "North", DAY1, T0, 1, "A.example", "View"),
            ("1.1.1.1", "North", DAY1, T0, 1, "a.example ", "View")]
    df = access(spark, rows)
    pv = {r.site: r.pv for r in traffic.site_pv(df).collect()}
    assert pv == {"a.example": 5, "A.example": 1, "a.example ": 1}
    uv = {r.site: r.uv for r in traffic.site_uv(df).collect()}
    assert uv["a.example"] == 3
    both = {r.site: (r.pv, r.uv_ip, r.uv_user) for r in traffic.site_pv_uv(df).collect()}
    assert both["a.example"] == (5, 3, 2)
    views = {(r.event_date, r.site): r.pv for r in traffic.site_daily_views(df).collect()}
    assert views == {(DAY1, "a.example"): 1, (DAY1, "A.example"): 1, (DAY1, "a.example "): 1}
    shared = [(r.ip, r.users, r.row_count) for r in traffic.shared_ips(df).collect()]
    assert shared == [("1.1.1.1", 2, 4)]
    regions = {r.region: (r.pv, r.uv) for r in traffic.region_pv_uv(df).collect()}
    assert regions == {"North": (6, 2), None: (1, 0)}


def test_region_rankings_break_ties_by_name_and_skip_null_regions(spark):
    # Made-up visits: ties at the cut, a decomposed spelling, and null regions.
    counts = {"B": 3, "A": 3, "C": 3, "D": 1, "Öland": 2, "Öland": 2}
    rows = [("1.1.1.1", region, DAY1, T0, 1, "s", "View") for region, n in counts.items() for _ in range(n)]
    rows += [("1.1.1.1", None, DAY1, T0, 1, "s", "View")] * 9
    rows += [("1.1.1.1", None, DAY1, T0, 1, "only-null", "View")]
    df = access(spark, rows)
    top = [(r.rank, r.region, r.visits) for r in traffic.site_top_regions(df).orderBy("rank").collect()]
    assert top == [(1, "A", 3), (2, "B", 3), (3, "C", 3)]
    bottom = [(r.rank, r.region, r.visits) for r in traffic.site_bottom_regions(df).orderBy("rank").collect()]
    assert bottom == [(1, "D", 1), (2, "Öland", 2), (3, "Öland", 2)]
    assert traffic.site_top_regions(df).where("site = 'only-null'").count() == 0
    visits = {(r.site, r.region): r.visits for r in traffic.site_region_visits(df).collect()}
    assert visits[("s", None)] == 9


def test_user_log_identified_visitors(spark):
    # Made-up page events with every kind of anonymous or odd user id.
    ids = ["null", "NULL", "", None, "xnullx", "42", "42", "7"]
    rows = [(DAY1, T0, u, "1", "web", "View") for u in ids] + [(DAY1, T0, "9", "07", None, "view")]
    df = spark.createDataFrame(rows, USER_LOG)
    assert {r.page_id: r.uv for r in traffic.page_uv(df).collect()} == {"1": 4, "07": 1}
    assert {r.page_id: (r.pv, r.uv) for r in traffic.page_pv_uv(df).collect()} == {"1": (8, 4), "07": (1, 1)}
    assert {r.page_id: r.views for r in traffic.page_view_count(df).collect()} == {"1": 8, "07": 1}
    assert traffic.known_user_log(df).count() == 6
    top = [(r.channel, r.rank, r.page_id, r.uv) for r in traffic.top_pages_per_channel(df).collect()]
    assert top == [("web", 1, "1", 4)]
    pairs = {(r.channel, r.action): r.n for r in traffic.channel_action_counts(df).collect()}
    assert pairs == {("web", "View"): 8, (None, "view"): 1}


def test_hours_follow_request_time_not_log_date(spark):
    rows = [("1.1.1.1", "r", DAY2, T0 + 59 * 60_000, 1, "s", "View"),
            ("1.1.1.1", "r", DAY1, T0 + 60 * 60_000, 1, "s", "View")]
    got = sorted((r.hour_start, r.pv) for r in traffic.hourly_site_pv(access(spark, rows)).collect())
    assert [pv for _, pv in got] == [1, 1] and (got[1][0] - got[0][0]).total_seconds() == 3600
