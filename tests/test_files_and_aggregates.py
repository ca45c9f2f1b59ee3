"""Plain-file sources, literal tables and keyed aggregates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlab.operators import aggregates, positional
from trafficlab.sources import files

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_separated_lines_keep_fields_as_written(spark):
    lines = ["1, a ", ",", '2,"b"', "x,c", "3", "4,d,e", "", "5,"]
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("k", T.StringType())])
    rows, malformed = files.split_lines(spark.createDataFrame([(v,) for v in lines], "value string"), schema)
    assert {tuple(r) for r in rows.collect()} == {(1, " a "), (None, ""), (2, '"b"'), (5, "")}
    assert {r.value for r in malformed.collect()} == {"x,c", "3", "4,d,e", ""}


def test_read_lines_strips_crlf(spark, fresh_dir):
    path = write(os.path.join(fresh_dir, "w.txt"), "a b\r\n c\r\n\r\nlast")
    assert [r.value for r in files.read_lines(spark, path).collect()] == ["a b", " c", "", "last"]


def test_read_delimited_quotes_nulls_and_malformed_rows(spark, fresh_dir):
    # Made-up delimited lines: good, short, non-numeric, long, quoted, empty key.
    path = write(os.path.join(fresh_dir, "d.csv"), 'a,1\nb\nc,x\nd,2,3\n"e,f",4\n,5\n')
    kept = files.read_delimited(spark, path, SCHEMA, on_malformed="drop")
    assert sorted((str(r.k), r.n) for r in kept.collect()) == [("None", 5), ("a", 1), ("e,f", 4)]
    assert kept.count() == 3
    with pytest.raises(Exception, match="malformed row"):
        files.read_delimited(spark, path, SCHEMA).count()
    good = write(os.path.join(fresh_dir, "g.tsv"), "x\t1\ny\t2\n")
    assert files.read_delimited(spark, good, SCHEMA, sep="\t").count() == 2


def test_literal_tables(spark):
    assert [r.v for r in files.from_range(spark, 1, 5, 2).collect()] == [1, 2, 3, 4, 5]
    df = files.from_rows(spark, [(1, "a")], "id int, name string")
    assert df.collect()[0].name == "a"


def visits(spark):
    # Made-up page visits with their seconds: unequal values, one repeated row, one without a page.
    return spark.createDataFrame([("home", 40), ("cart", 7), ("cart", 7), ("home", 2), (None, 9), ("help", 0)],
                                 "k string, v int")


def test_keyed_aggregates(spark):
    df = visits(spark)
    assert {r.k: r.total for r in aggregates.sum_by_key(df, "k", "v").collect()} == \
        {"home": 42, "cart": 14, None: 9, "help": 0}
    assert {r.k: r.n for r in aggregates.count_by_key(df, "k").collect()} == {"home": 2, "cart": 2, None: 1, "help": 1}
    assert {(r.k, r.v): r.n for r in aggregates.count_by_value(df).collect()}[("cart", 7)] == 2
    lists = {r.k: list(r["values"]) for r in aggregates.group_values(df, "k", "v").collect()}
    assert lists["home"] == [2, 40] and lists["cart"] == [7, 7]
    assert aggregates.count_rows(df).first().n == 6
    assert aggregates.distinct_rows(df).count() == 5


def test_group_values_keeps_nulls_first(spark):
    df = spark.createDataFrame([("a", 3), ("a", None), ("a", 3), ("a", 1)], "k string, v int")
    assert list(aggregates.group_values(df, "k", "v").first()["values"]) == [None, 1, 3, 3]


def test_frequency_map(spark):
    df = spark.createDataFrame([("s", "r1"), ("s", "r1"), ("s", "r2"), ("s", None), ("t", None)],
                               "site string, region string")
    got = {r.site: dict(r.counts) for r in aggregates.frequency_map(df, "site", "region").collect()}
    assert got == {"s": {"r1": 2, "r2": 1}}


def test_unique_ids_by_slice(spark):
    six = spark.range(1, 7, 1, 2).select(F.col("id").alias("v"))
    got = [r.uid for r in positional.unique_ids_by_slice(six, ["v"], 2).orderBy("v").collect()]
    assert got == [0, 2, 4, 1, 3, 5]


def test_site_region_map_agrees_with_visit_table(spark, sf001):
    from trafficlab.plans import traffic as jobs
    maps = {r.site: dict(r.visits) for r in jobs.site_region_map(spark, sf001).collect()}
    table = {}
    for r in jobs.site_region_visits(spark, sf001).where("region is not null").collect():
        table.setdefault(r.site, {})[r.region] = r.visits
    assert maps == table


def test_user_log_files_round_trip(spark, fresh_dir):
    from trafficlab.sources import logfiles
    # Made-up user-log lines: a valid one with the text null, and a padded header.
    write(os.path.join(fresh_dir, "u.log"),
          "2026-03-02 1772409600000 null 7 shop View\nevent_date ts user page channel action  \n")
    got = logfiles.read_user_log_files(spark, fresh_dir + "/u.log").collect()
    assert [(r.user_id, r.page_id) for r in got] == [("null", "7")]


def test_checkpoint_root_is_stable(spark):
    from trafficlab.session import checkpoint_root
    first = checkpoint_root(spark)
    assert checkpoint_root(spark) == first == spark.sparkContext.getCheckpointDir().rstrip("/")
