"""Gap-free indexes, slices, zips and physical positions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlab.operators import positional


def single_space_split(line):
    """Split at every space, drop trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def numbers(spark, n, parts=3):
    return spark.range(0, n, 1, parts).select(F.col("id").alias("v"))


def slice_of(j, n, total):
    return ((j + 1) * n - 1) // total


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordered_index_is_gap_free_whatever_the_partitioning(spark, parts):
    df = numbers(spark, 1000, parts).select((F.lit(999) - F.col("v")).alias("v"))
    got = sorted((r.idx, r.v) for r in positional.ordered_index(df, ["v"]).collect())
    assert got == [(i, i) for i in range(1000)]


def test_ordered_index_of_empty_input(spark):
    assert positional.ordered_index(numbers(spark, 0), ["v"]).count() == 0


@pytest.mark.parametrize("rows,n", [(5, 2), (6, 2), (5, 8), (1, 8), (100, 7)])
def test_slices_follow_the_sequence_rule(spark, rows, n):
    got = sorted((r.v, r.slice, r.pos) for r in positional.assign_slices(numbers(spark, rows), ["v"], n).collect())
    expected = []
    for j in range(rows):
        s = slice_of(j, n, rows)
        expected.append((j, s, j - (s * rows) // n))
    assert got == expected


def test_small_examples_of_slices_and_heads(spark):
    six = spark.createDataFrame([(i, c) for i, c in enumerate("ABCDEF", 1)], "v int, c string")
    heads = positional.slice_heads(six, ["v"], 2).orderBy("slice").collect()
    assert [r.c for r in heads] == ["A", "D"]
    five = positional.assign_slices(numbers(spark, 5), ["v"], 2).orderBy("v").collect()
    assert [r.slice for r in five] == [0, 0, 1, 1, 1]
    labels = positional.slice_labels(six, ["v"], "c", 2).orderBy("v").collect()
    assert [r.label for r in labels] == ["0|A", "0|B", "0|C", "1|D", "1|E", "1|F"]


def test_zip_pairs_rows_in_order_and_rejects_unequal_counts(spark):
    left = spark.createDataFrame([(i,) for i in [3, 1, 2]], "v int")
    right = spark.createDataFrame([(c,) for c in "cab"], "c string")
    got = [(r.idx, r.left_v, r.right_c) for r in
           positional.zip_ordered(left, ["v"], right, ["c"]).orderBy("idx").collect()]
    assert got == [(0, 1, "a"), (1, 2, "b"), (2, 3, "c")]
    with pytest.raises(ValueError):
        positional.zip_ordered(left, ["v"], right.limit(2), ["c"])


def test_zip_slices_gives_every_slice_pair(spark):
    left = positional.assign_slices(numbers(spark, 10), ["v"], 4)
    right = positional.assign_slices(numbers(spark, 3), ["v"], 4)

    def sizes(a, b):
        import pandas as pd
        s = int(a["slice"].iloc[0]) if len(a) else int(b["slice"].iloc[0])
        return pd.DataFrame({"slice": [s], "left": [len(a)], "right": [len(b)]})

    got = sorted(tuple(r) for r in positional.zip_slices(left, right, sizes,
                                                          "slice int, left long, right long").collect())
    assert got == [(0, 2, 0), (1, 3, 1), (2, 2, 1), (3, 3, 1)]


def test_unique_ids_and_partition_positions(spark):
    from trafficlab.operators.rows import with_unique_ids
    df = numbers(spark, 500, 7)
    ids = [r.id for r in with_unique_ids(df).collect()]
    assert len(set(ids)) == 500 and min(ids) >= 0
    pos = positional.with_partition_positions(df)
    per_part = pos.groupBy("partition").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                            F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_part)


def test_zip_ordered_rows_on_the_table_matches_plain_pairing(spark, sf001):
    from trafficlab.plans import text
    from trafficlab.sources.tables import read_table
    rows = [(r.file_name, r.line_no, r.value) for r in read_table(spark, sf001, "text_lines").collect()]
    by_position = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    by_text = sorted(rows, key=lambda r: (r[2].encode(), r[0].encode(), r[1]))
    expected = [(i, a[0], a[1], b[0], b[1]) for i, (a, b) in enumerate(zip(by_position, by_text))]
    got = sorted((r.idx, r.left_file_name, r.left_line_no, r.right_file_name, r.right_line_no)
                 for r in text.zip_ordered_rows(spark, sf001).collect())
    assert got == expected


def test_zip_slices_on_the_table_matches_plain_slicing(spark, sf001):
    from trafficlab.plans import text
    from trafficlab.sources.tables import read_table
    lines = sorted(((r.file_name.encode(), r.line_no, r.value) for r in
                    read_table(spark, sf001, "text_lines").collect()))
    toks = [t for _, _, v in lines for t in single_space_split(v)]
    n = text.SLICES

    def cut(total):
        return [((i + 1) * n - 1) // total for i in range(total)]

    line_sizes, tok_sizes = {}, {}
    for s in cut(len(lines)):
        line_sizes[s] = line_sizes.get(s, 0) + 1
    for s in cut(len(toks)):
        tok_sizes[s] = tok_sizes.get(s, 0) + 1
    got = {r.slice: (r.lines, r.tokens) for r in text.zip_slices(spark, sf001).collect()}
    assert got == {s: (line_sizes.get(s, 0), tok_sizes.get(s, 0)) for s in set(line_sizes) | set(tok_sizes)}


def test_equal_rows_are_spread_over_tasks(spark):
    from trafficlab.operators.positional import ordered_index_of_repeats
    # A third of the rows are the same one.
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") % 100).alias("score"),
                                      F.when(F.col("id") % 3 == 0, "hot").otherwise("cold").alias("grp"))
    got = ordered_index_of_repeats(rows, [F.col("score").desc(), "grp"], "pos", start=1, piece=500)
    held = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(held) < 30_000 / 6
    found = [(r.score, r.grp) for r in got.orderBy("pos").collect()]
    assert found == sorted(((r.score, r.grp) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()[:] == (1, 30_000, 30_000)
    assert ordered_index_of_repeats(rows.where("score < 0"), ["score", "grp"]).count() == 0
    null = ordered_index_of_repeats(rows.select(F.lit(None).cast("int").alias("x")).limit(3), ["x"])
    assert sorted(r.idx for r in null.collect()) == [0, 1, 2]
