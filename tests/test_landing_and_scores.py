"""Landed-line validation and score parsing on made-up lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from trafficlab.operators import scores
from trafficlab.sources import landing
from trafficlab.sources.tables import CLASS_SCORES, LANDING_LINES

GOOD_ACCESS = "10.0.0.1\tNorth\t2026-03-02\t1772409600000\t42\tshop.example\tView"


def landed(spark, feed, values, file_name="land/x/2026-03-02/a.log"):
    return spark.createDataFrame([(file_name, i + 1, feed, v) for i, v in enumerate(values)], LANDING_LINES)


def test_access_lines_rules_and_reasons(spark):
    # Made-up landed lines, each broken in one way.
    values = [
        "﻿" + GOOD_ACCESS + "\r",                                  # BOM and CR are stripped
        GOOD_ACCESS.replace("\t42\t", "\t\t"),                          # empty user id -> null
        GOOD_ACCESS.replace("\t42\t", "\tnull\t"),                      # text null -> null
        GOOD_ACCESS.replace("North", ""),                               # empty region -> null
        "",                                                             # empty
        "\r",                                                           # empty after CR
        "ip\tregion\tdate\tts\tuser\tsite\taction",                     # header: date
        GOOD_ACCESS + "\textra",                                        # fields
        GOOD_ACCESS.replace("2026-03-02", "2026-02-30"),                # date
        GOOD_ACCESS.replace("1772409600000", "17724x9600000"),          # number
        GOOD_ACCESS.replace("1772409600000", "-1"),                     # number (sign)
        GOOD_ACCESS.replace("\t42\t", "\t99999999999999999999\t"),      # number (too big)
        GOOD_ACCESS.replace("shop.example", ""),                        # text
        GOOD_ACCESS.replace("\t", "\t\t", 1),                           # fields (doubled tab)
    ]
    df = landed(spark, "access", values)
    valid, rejected = landing.parse_feed(df.unionByName(df), "access")
    rows = {r.line_no: r for r in valid.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].user_id == 42 and rows[1].action == "View" and rows[1].event_date == dt.date(2026, 3, 2)
    assert rows[2].user_id is None and rows[3].user_id is None and rows[4].region is None
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {5: "empty", 6: "empty", 7: "date", 8: "fields", 9: "date", 10: "number",
                       11: "number", 12: "number", 13: "text", 14: "fields"}
    report = {(r.reason): r.n for r in landing.invalid_lines_report(df.unionByName(df)).collect()}
    assert report == {"empty": 2, "date": 2, "fields": 2, "number": 3, "text": 1}


def test_user_lines_rules(spark):
    values = [
        "2026-03-02 1772409600000 null 7 shop View",
        "2026-03-02 1772409600000 12 07 shop View\r",
        "event_date   ts   user_id   page_id   channel   action   ",      # padded header
        "2026-03-02 1772409600000 12  7 shop View",                         # doubled space
        "2026-03-02 1772409600000 12 7 shop",                               # too few
        "2026-03-02 17724096x0000 12 7 shop View",                          # number
    ]
    valid, rejected = landing.parse_feed(landed(spark, "user", values), "user")
    got = {r.line_no: (r.user_id, r.page_id) for r in valid.collect()}
    assert got == {1: ("null", "7"), 2: ("12", "07")}
    assert {r.line_no: r.reason for r in rejected.collect()} == {3: "fields", 4: "fields", 5: "fields", 6: "number"}


def test_score_parsing(spark):
    # Made-up score lines in every written form.
    texts = ["95", " 087 ", "87.5", "n/a", "", None, "+5", "99999999999", "0", "1 2"]
    df = spark.createDataFrame([("c", t) for t in texts], CLASS_SCORES)
    valid, rejected = scores.parse_scores(df)
    assert sorted(r.score for r in valid.collect()) == [0, 87, 95]
    assert valid.count() + rejected.count() == len(texts)


def test_top_scores_keep_equal_scores_as_places(spark):
    rows = [("a", "95"), ("a", "95"), ("a", "95"), ("a", "90"), ("b", "10"), ("c", "x")]
    df = spark.createDataFrame(rows, CLASS_SCORES)
    got = [(r.grp, r.rank, r.score) for r in scores.top_scores_per_class(df).orderBy("grp", "rank").collect()]
    assert got == [("a", 1, 95), ("a", 2, 95), ("a", 3, 95), ("b", 1, 10)]
    lists = {r.grp: (list(r.scores), r.n) for r in scores.class_score_lists(df).collect()}
    assert lists == {"a": ([90, 95, 95, 95], 4), "b": ([10], 1)}
    top = [(r.rank, r.grp, r.score) for r in scores.top_k_scores(df, 2).orderBy("rank").collect()]
    assert top == [(1, "a", 95), (2, "a", 95)]
    ordered = [(r.pos, r.grp, r.score) for r in scores.sorted_scores(df).orderBy("pos").collect()]
    assert ordered == [(1, "a", 95), (2, "a", 95), (3, "a", 95), (4, "a", 90), (5, "b", 10)]


def test_hours_and_days_are_utc_whatever_the_session_zone(spark):
    from trafficlab.operators import rows, traffic
    from trafficlab.sources.tables import ACCESS_LOG
    # Made-up requests just before and after midnight UTC, filed a day late.
    day = dt.date(2026, 3, 3)
    data = [("1.1.1.1", "r", day, 1772409600000 - 1, 1, "s", "View"),
            ("1.1.1.1", "r", day, 1772409600000 + 1, 1, "s", "View")]
    df = spark.createDataFrame(data, ACCESS_LOG)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        lags = sorted(r.lag_days for r in rows.late_rows(df).collect())
        hours = sorted(r.hour_start for r in traffic.hourly_site_pv(df).collect())
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        hours_utc = sorted(r.hour_start for r in traffic.hourly_site_pv(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert lags == [1, 2]
    assert len(hours) == 2 and hours == hours_utc


def test_batch_append_is_idempotent(spark, sf001, fresh_dir):
    import os
    from trafficlab.operators import ingest
    from trafficlab.sources.tables import read_table
    lines = read_table(spark, sf001, "landing_lines")
    table, quarantine = os.path.join(fresh_dir, "access"), os.path.join(fresh_dir, "bad")
    first = ingest.append_landed(spark, lines.where("line_no % 2 = 0"), "access", table, quarantine)
    second = ingest.append_landed(spark, lines, "access", table, quarantine)
    third = ingest.append_landed(spark, lines, "access", table, quarantine)
    valid, rejected = landing.parse_feed(lines, "access")
    assert first.valid + second.valid == valid.count() and third.valid == 0 and third.rejected == 0
    stored = spark.read.parquet(table).select(*valid.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, valid.collect()))
    assert spark.read.parquet(quarantine).count() == rejected.count()


def test_invalid_scores_are_quarantined_unchanged(spark, sf001, fresh_dir):
    from trafficlab.plans import scores as jobs
    from trafficlab.sources.tables import read_table
    valid = jobs.parse_class_scores(spark, sf001, f"{fresh_dir}/rejected")
    rejected, table = spark.read.parquet(f"{fresh_dir}/rejected"), read_table(spark, sf001, "class_scores")
    assert rejected.count() > 0 and valid.count() + rejected.count() == table.count()
    assert rejected.exceptAll(table).count() == 0
