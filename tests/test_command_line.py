"""The command-line runner from raw files to written tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from trafficlab.cli import main
from trafficlab.operators import traffic
from trafficlab.sources import landing
from trafficlab.sources.tables import read_table

# Made-up log lines: two good ones in each file, and some that do not fit.
ACCESS = {
    "2026-03-01/a.log": ["﻿1.1.1.1\tNorth\t2026-03-01\t5\t7\ts.test\tView", "1.1.1.1\tSouth\t2026-03-01\t6\t\ts.test\tBuy\r",
                         "ip\tregion\tdate\ttime\tuser\tsite\taction", ""],
    "2026-03-02/b.log": ["2.2.2.2\tSouth\t2026-03-01\t5\tnull\ts.test\tView", "2.2.2.2\t\t2026-03-02\t5\t7\tt.test\tView", "short\tline"],
}
USERS = ["2026-03-01 5 7 1 shop View", "2026-03-01 6 null 1 shop View", "2026-03-01 6 8 01 shop View", " too  many  spaces "]


def write(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines))
    return folder


def run(spark, *argv):
    """The rows that a job has written."""
    assert main(list(argv)) == 0
    return [tuple(r) for r in spark.read.parquet(argv[argv.index("--output") + 1]).collect()]


def test_daily_report_from_log_files(spark, fresh_dir):
    logs, bad = write(f"{fresh_dir}/logs", ACCESS), f"{fresh_dir}/bad"
    rows = run(spark, "traffic_report_from_logs", "--logs", logs, "--quarantine-root", bad, "--output", f"{fresh_dir}/out")
    assert {(str(day), *rest) for day, *rest in rows} == {("2026-03-01", "s.test", 3, 2, "South"), ("2026-03-02", "t.test", 1, 1, None)}
    assert {(os.path.basename(r.file_name), r.value, r.reason) for r in spark.read.parquet(bad).collect()} == {
        ("a.log", ACCESS["2026-03-01/a.log"][2], "date"), ("b.log", "short\tline", "fields")}


def test_site_and_page_reports_from_log_files(spark, fresh_dir):
    logs = write(f"{fresh_dir}/logs", ACCESS)
    assert set(run(spark, "site_bottom_regions", "--logs", logs, "--output", f"{fresh_dir}/bottom")) == {
        ("s.test", 1, "North", 1), ("s.test", 2, "South", 2)}
    users = write(f"{fresh_dir}/users", {"u.log": USERS})
    assert set(run(spark, "page_uv", "--logs", users, "--output", f"{fresh_dir}/pages")) == {("1", 1), ("01", 1)}


def test_user_categories_from_two_files(spark, fresh_dir):
    # Made-up ids; one product is in two categories, and one line has a field too many.
    write(fresh_dir, {"clicks.csv": ["u1,p1", "u1,p1", "u2,p1", "u2,p2", "u3,", ",p1", "u1,p1 ", '"u1",p1', "u1,p1,x"],
                      "catalog.csv": ["p1,a", "p1,a", "p1,b", "p2,", "p3,a", "p4"]})
    rows = run(spark, "user_categories_from_files", "--clicks", f"{fresh_dir}/clicks.csv", "--catalog",
               f"{fresh_dir}/catalog.csv", "--quarantine-root", f"{fresh_dir}/bad", "--output", f"{fresh_dir}/out")
    assert set(rows) == {("u1", "a", 2), ("u1", "b", 2), ("u2", "a", 1), ("u2", "b", 1), ('"u1"', "a", 1), ('"u1"', "b", 1)}
    assert {tuple(r) for r in spark.read.parquet(f"{fresh_dir}/bad").collect()} == {("clicks", "u1,p1,x"), ("catalog", "p4")}


def test_a_written_log_can_be_replaced(spark, sf0001, fresh_dir, capsys):
    again = ["generate_access_log", "--input", sf0001, "--visitors", "20", "--out-path", f"{fresh_dir}/log",
             "--output", f"{fresh_dir}/out"]
    first = run(spark, *again)
    assert first and all(row[0].count(".") == 3 for row in first)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        main(again)
    assert sorted(map(repr, run(spark, *again, "--replace"))) == sorted(map(repr, first))
    assert len(run(spark, "write_access_log", "--input", sf0001, "--out-path", f"{fresh_dir}/log",
                   "--output", f"{fresh_dir}/out", "--replace")) > len(first)
    assert "; 0 rejected" in capsys.readouterr().out
    assert len(spark.read.text(f"{fresh_dir}/log").collect()) > len(first)


def test_the_partition_count_is_printed(spark, sf0001, fresh_dir, capsys):
    run(spark, "resize_partitions", "--input", sf0001, "--n", "5", "--output", f"{fresh_dir}/out")
    assert "resized to 5 partitions" in capsys.readouterr().out


def test_jobs_tell_what_they_need(capsys):
    for argv in (["site_pv"], ["site_pv", "--output", "x"], ["no_such_job"], ["user_categories_from_files", "--output", "x"]):
        with pytest.raises(SystemExit):
            main(argv)
    assert main(["--list"]) == 0
    assert "traffic_report_from_logs" in capsys.readouterr().out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_from_landed_lines(spark, data_root, folder):
    from trafficlab.plans.landing import traffic_report_from_logs
    data_dir = os.path.join(data_root, folder)
    report = traffic_report_from_logs(spark, data_dir)
    assert assert_same(report, data_dir, landing.DAILY_REPORT_FROM_LINES_SQL)
    assert report.where("uv > pv").count() == 0


def test_report_of_a_table_without_regions(spark, sf0001):
    access = read_table(spark, sf0001, "access_log").selectExpr("event_date", "site", "ip", "string(null) AS region")
    assert traffic.daily_traffic_report(access).where("top_region IS NOT NULL").count() == 0
