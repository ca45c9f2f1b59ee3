"""Visit sessions per site against a direct computation over sorted requests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from trafficlab.operators import sessions
from trafficlab.sources.tables import ACCESS_LOG, read_table

MIN = 60_000
GAP = sessions.SESSION_GAP_MS


def brute_force(rows, gap=GAP):
    """Sort each (site, user)'s times and walk them."""
    times = defaultdict(list)
    for site, user, ts in rows:
        if user is not None and ts is not None:
            times[(site, user)].append(ts)
    out = {}
    for (site, user), ts_list in times.items():
        ts_list.sort()
        starts, pauses = 0, 0
        for i, t in enumerate(ts_list):
            if i == 0 or t - ts_list[i - 1] > gap:
                starts += 1
            else:
                pauses += t - ts_list[i - 1]
        s = out.setdefault(site, [0, set(), 0, 0])
        s[0] += starts
        s[1].add(user)
        s[2] += len(ts_list)
        s[3] += pauses
    return {site: (s[0], len(s[1]), s[2], s[2] / s[0], s[3] / s[0] / 1000.0) for site, s in out.items()}


def as_dict(df):
    return {r.site: (r.sessions, r.visitors, r.events, r.avg_events, r.avg_seconds) for r in df.collect()}


def access_rows(spark, triples):
    rows = [("10.0.0.1", "North", None, ts, user, site, "View") for site, user, ts in triples]
    return spark.createDataFrame(rows, ACCESS_LOG)


def test_pauses_at_and_over_the_gap_and_across_buckets(spark):
    base = 1_700_000_000_000 - (1_700_000_000_000 % GAP)
    triples = [
        # exactly the gap apart: one session; one millisecond more: two
        ("a.example", 1, base), ("a.example", 1, base + GAP), ("a.example", 1, base + 2 * GAP + 1),
        # equal times and a pause crossing a bucket boundary
        ("a.example", 2, base + GAP - 1), ("a.example", 2, base + GAP - 1), ("a.example", 2, base + GAP + 5 * MIN),
        # several empty buckets between two requests
        ("a.example", 3, base), ("a.example", 3, base + 10 * GAP),
        # the same user on another site is another visitor there
        ("b.example", 1, base + 3 * MIN),
        # anonymous requests and a request without a time are left out
        ("b.example", None, base), ("b.example", None, base + MIN), ("b.example", 4, None),
        # a site without a name still gets its sessions
        (None, 5, base), (None, 5, base + 29 * MIN), (None, 5, base + 90 * MIN),
        # before 1970: negative times fall in the right buckets too
        ("c.example", 6, -GAP - 1), ("c.example", 6, -1), ("c.example", 6, GAP - 2),
    ]
    got = as_dict(sessions.sessions_per_site(access_rows(spark, triples)))
    assert got == brute_force(triples)
    assert got["a.example"][:3] == (5, 3, 8)
    assert got["c.example"][:3] == (1, 1, 3)


def test_one_crawler_with_a_third_of_the_requests(spark):
    # Made-up traffic: user 99 makes every third request, one per minute for a
    # day; the others visit a few times each.
    base = 1_700_000_000_000
    triples = []
    for i in range(3 * 1440):
        if i % 3 == 0:
            triples.append(("a.example", 99, base + (i // 3) * MIN))
        else:
            triples.append(("a.example" if i % 2 else "b.example", i % 50, base + i * 7 * MIN))
    triples += [("a.example", 99, base + 3 * 1440 * MIN), ("a.example", 99, base + 3 * 1440 * MIN)]
    got = as_dict(sessions.sessions_per_site(access_rows(spark, triples)))
    want = brute_force(triples)
    assert got.keys() == want.keys()
    for site in want:
        assert got[site][:3] == want[site][:3]
        assert got[site][3:] == pytest.approx(want[site][3:], rel=1e-12)


def test_matches_direct_computation_on_table(spark, sf001):
    access = read_table(spark, sf001, "access_log")
    triples = [(r.site, r.user_id, r.ts_ms) for r in access.select("site", "user_id", "ts_ms").collect()]
    got = as_dict(sessions.sessions_per_site(access))
    want = brute_force(triples)
    assert got.keys() == want.keys()
    for site in want:
        assert got[site][:3] == want[site][:3]
        assert got[site][3:] == pytest.approx(want[site][3:], rel=1e-12)


def test_sessions_by_client_address(spark, sf001):
    access = read_table(spark, sf001, "access_log")
    triples = [(r.site, r.ip, r.ts_ms) for r in access.select("site", "ip", "ts_ms").collect()]
    got = as_dict(sessions.sessions_per_site(access, visitor="ip"))
    want = brute_force(triples)
    assert got.keys() == want.keys()
    for site in want:
        assert got[site][:3] == want[site][:3]
        assert got[site][3:] == pytest.approx(want[site][3:], rel=1e-12)
