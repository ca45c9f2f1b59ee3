"""Properties on generated inputs: totals, bounds and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trafficlab.operators import positional, sets, traffic, words
from trafficlab.sources.tables import ACCESS_LOG, TEXT_LINES

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

sites = st.sampled_from(["a.example", "A.example", "b.test", "b.test ", "c.example"])
ips = st.sampled_from(["1.1.1.1", "2.2.2.2", "3.3.3.3", "4.4.4.4"])
regions = st.one_of(st.none(), st.sampled_from(["North", "South", "Öland", "Öland"]))
users = st.one_of(st.none(), st.integers(0, 5))
request = st.tuples(ips, regions, st.just(dt.date(2026, 3, 1)), st.integers(0, 10**12), users,
                    sites, st.sampled_from(["View", "view", "Click"]))


def rows_of(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(request, min_size=0, max_size=40), st.integers(1, 5))
def test_pv_totals_uv_bounds_and_layout_independence(spark, rows, parts):
    df = spark.createDataFrame(rows, ACCESS_LOG)
    report = traffic.site_pv_uv(df).collect()
    assert sum(r.pv for r in report) == len(rows)
    assert all(r.uv_ip <= r.pv and r.uv_user <= r.pv and r.uv_ip >= 1 for r in report)
    assert rows_of(traffic.site_pv_uv(df.repartition(parts))) == rows_of(traffic.site_pv_uv(df))
    assert rows_of(traffic.site_top_regions(df.repartition(parts))) == rows_of(traffic.site_top_regions(df))
    assert sum(r.visits for r in traffic.site_region_visits(df).collect()) == len(rows)


line_text = st.text(alphabet=st.sampled_from(["a", "b", "B", " ", "é", "\t"]), max_size=12)


def java_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(line_text, max_size=15))
def test_word_counts_match_plain_tokenizer(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], TEXT_LINES)
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == dict(Counter(t for v in lines for t in java_split(v)))
    assert words.tokenize_lines(df).count() == sum(got.values())


ids = st.lists(st.one_of(st.none(), st.sampled_from(["1", "2", "3", "07"])), max_size=12)


@SETTINGS
@given(ids, ids)
def test_subtract_and_intersection_are_multiset_operations(spark, left, right):
    l_df = spark.createDataFrame([(v,) for v in left], "uid string")
    r_df = spark.createDataFrame([(v,) for v in right], "uid string")
    kept = Counter(v for v in left if v not in set(right))
    assert Counter(r.uid for r in sets.rows_without_match(l_df, r_df, "uid").collect()) == kept
    common = {v for v in left if v is not None} & {v for v in right if v is not None}
    assert {r.uid for r in sets.common_ids(l_df, r_df).collect()} == common


@SETTINGS
@given(st.lists(st.integers(-50, 50), unique=True, max_size=60), st.integers(1, 6), st.integers(1, 9))
def test_indexes_and_slices_are_gap_free(spark, values, parts, n):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = sorted((r.v, r.idx) for r in positional.ordered_index(df, ["v"]).collect())
    assert got == [(v, i) for i, v in enumerate(sorted(values))]
    sliced = positional.assign_slices(df, ["v"], n).collect()
    per_slice = {}
    for r in sliced:
        per_slice.setdefault(r.slice, []).append(r.pos)
    assert all(sorted(p) == list(range(len(p))) for p in per_slice.values())
    assert all(0 <= s < n for s in per_slice)
