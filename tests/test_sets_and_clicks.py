"""Set operations on visitor ids and the click-to-category joins on small made-up rows."""

from __future__ import annotations

import datetime as dt

from trafficlab.operators import attribution as A
from trafficlab.operators import sets
from trafficlab.sources.tables import PRODUCT_CATALOG, PRODUCT_CLICKS

T0 = dt.datetime(2026, 3, 1)
T1 = dt.datetime(2026, 3, 2)


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "uid string")


def test_subtract_keeps_left_repeats(spark):
    got = sets.rows_without_match(ints(spark, ["1", "1", "2", "2"]), ints(spark, ["2"]), "uid")
    assert sorted(r.uid for r in got.collect()) == ["1", "1"]


def test_subtract_null_matches_only_null(spark):
    left = ints(spark, ["1", None, None])
    assert sorted(map(str, (r.uid for r in sets.rows_without_match(left, ints(spark, ["1"]), "uid").collect()))) == \
        ["None", "None"]
    assert [r.uid for r in sets.rows_without_match(left, ints(spark, [None]), "uid").collect()] == ["1"]


def test_intersection_is_distinct_and_drops_nulls(spark):
    got = sets.common_ids(ints(spark, ["1", "1", "2", None]), ints(spark, ["1", "1", None, "3"]))
    assert [r.uid for r in got.collect()] == ["1"]


def test_ids_render_as_plain_decimal(spark):
    access = spark.createDataFrame([(7,), (None,), (9223372036854775807,)], "user_id bigint")
    clicks = ints(spark, ["07", "7", " 9223372036854775807"])
    assert [r.uid for r in sets.visitors_who_clicked(access, clicks).collect()] == ["7"]
    assert sets.all_sightings(access, clicks).count() == 6


def clicks_and_catalog(spark):
    # Made-up clicks: repeats, an unknown product, a leading zero, a trailing space, a null pid.
    clicks = spark.createDataFrame(
        [("u1", "100", T0), ("u1", "100", T0), ("u2", "200", T0), ("u3", "999", T0),
         ("u4", "0100", T0), ("u5", "100 ", T0), ("u6", None, T0), ("u7", "300", T0)], PRODUCT_CLICKS)
    # Product 100 has two versions, 200 is re-categorised to null, 300 has a null category,
    # 400 is never clicked.
    catalog = spark.createDataFrame(
        [("100", "c1", T0), ("100", "c2", T1), ("200", "c1", T0), ("200", None, T1),
         ("300", None, T0), ("400", "c9", T0)], PRODUCT_CATALOG)
    return clicks, catalog


def test_join_forms_differ_as_documented(spark):
    clicks, catalog = clicks_and_catalog(spark)
    assert A.clicked_categories(clicks, catalog).count() == 2 * 2 + 2 + 1
    assert sorted((r.pid, r.uid) for r in A.clicks_on_known_products(clicks, catalog).collect()) == \
        [("100", "u1"), ("100", "u1"), ("200", "u2"), ("300", "u7")]
    lookup = sorted((r.pid, str(r.cid)) for r in A.click_category_lookup(clicks, catalog).collect())
    assert lookup == [("100", "c2"), ("100", "c2"), ("200", "None"), ("300", "None")]
    latest = {r.ppid: r.cid for r in A.latest_category(catalog).collect()}
    assert latest == {"100": "c2", "200": None, "300": None, "400": "c9"}


def test_outer_joins_keep_unmatched_sides(spark):
    clicks, catalog = clicks_and_catalog(spark)
    left = A.clicks_left_catalog(clicks, catalog)
    assert left.count() == 7 + 4            # 7 inner pairs + 4 unmatched clicks
    right = A.catalog_right_clicks(clicks, catalog)
    assert right.count() == 7 + 1           # + product 400
    full = A.clicks_full_catalog(clicks, catalog)
    assert full.count() == 7 + 4 + 1


def test_cogroup_lists(spark):
    clicks, catalog = clicks_and_catalog(spark)
    got = {r.pid: (list(r.uids), list(r.cids)) for r in A.cogroup_clicks_catalog(clicks, catalog).collect()}
    assert got["100"] == (["u1", "u1"], ["c1", "c2"])
    assert got["200"] == (["u2"], [None, "c1"])
    assert got["400"] == ([], ["c9"])
    assert got["999"] == (["u3"], [])
    assert None not in got


def test_category_reports_use_current_category(spark):
    clicks, catalog = clicks_and_catalog(spark)
    counts = {r.cid: (r.clicks, r.users) for r in A.category_click_counts(clicks, catalog).collect()}
    assert counts == {"c2": (2, 1)}
    top = A.top_categories_per_user(clicks, catalog).collect()
    assert [(r.uid, r.rank, r.cid, r.clicks) for r in top] == [("u1", 1, "c2", 2)]


def test_cached_catalog_join_equals_plain_sql_join(spark):
    clicks, catalog = clicks_and_catalog(spark)
    a = sorted(tuple(r) for r in A.clicks_with_category(spark, clicks, catalog).collect())
    b = sorted(tuple(r) for r in A.clicks_with_cached_catalog(spark, clicks, catalog).collect())
    A.uncache_catalog(spark)
    assert a == b == [("u1", "100", "100", "c1"), ("u1", "100", "100", "c1"),
                      ("u1", "100", "100", "c2"), ("u1", "100", "100", "c2"), ("u2", "200", "200", "c1")]
