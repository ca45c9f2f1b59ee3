"""Tokenization, word counts, top words, samples of words and frequent words."""

from __future__ import annotations

from collections import Counter
import math

from pyspark.sql import functions as F

from trafficlab.functions.text import single_space_tokens
from trafficlab.operators import sketches, words
from trafficlab.sources.tables import TEXT_LINES, read_table


def lines_df(spark, values, file_name="f.txt"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], TEXT_LINES)


def java_split(line):
    """The single-space rule written out plainly: split, then drop trailing empties."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ODD_LINES = ["", "   ", " lead", "a  b", "trail  ", "tab\there", "Word word WORD",
             "café café", "\U0001F600 x", "a b c a"]


def test_single_space_rule_matches_plain_definition(spark):
    got = (lines_df(spark, ODD_LINES)
           .select("line_no", single_space_tokens("value").alias("t"))
           .orderBy("line_no").collect())
    assert [list(r.t) for r in got] == [java_split(v) for v in ODD_LINES]


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([("f", 1, None)], TEXT_LINES)
    assert words.tokens(df).count() == 0


def test_word_count_counts_empty_tokens_case_sensitive(spark):
    got = {r.word: r.n for r in words.word_count(lines_df(spark, ODD_LINES)).collect()}
    expected = Counter(t for v in ODD_LINES for t in java_split(v))
    assert got == dict(expected)
    assert got[""] == 3  # the empty line, the leading space, the doubled space


def test_top_words_ties_go_to_greater_word(spark):
    df = lines_df(spark, ["b a c", "a b c", "d"])
    got = [(r.rank, r.word, r.n) for r in words.top_words(df, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "b", 2), (3, "a", 2)]


def test_tokenize_lines_positions(spark):
    got = [(r.line_no, r.pos, r.word) for r in
           words.tokenize_lines(lines_df(spark, [" x y", "   ", ""])).orderBy("line_no", "pos").collect()]
    assert got == [(1, 0, ""), (1, 1, "x"), (1, 2, "y"), (3, 0, "")]


def test_top_words_per_file_drops_empty_and_files_without_words(spark):
    df = lines_df(spark, ["a a b", "  c"], "one").unionByName(lines_df(spark, ["   ", ""], "two"))
    got = [(r.file_name, r.rank, r.word, r.n) for r in
           words.top_words_per_file(df).orderBy("file_name", "rank").collect()]
    assert got == [("one", 1, "a", 2), ("one", 2, "c", 1), ("one", 3, "b", 1)]


def test_suffix_values_keeps_rows_and_handles_empty(spark):
    df = lines_df(spark, ["x", "", "y z"]).repartition(3)
    got = sorted((r.line_no, r.value) for r in words.suffix_values(df).collect())
    assert got == [(1, "x_P"), (2, "_P"), (3, "y z_P")]


def test_vocabulary_sample_exact_counts_and_size(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact = {r.word: r.n for r in words.word_count(lines, non_empty=True).collect()}
    got = words.vocabulary_sample(lines).collect()
    assert len({r.word for r in got}) == len(got)
    assert all(exact[r.word] == r.n for r in got)
    assert [r.word for r in got] == sorted((r.word for r in got), key=lambda w: w.encode(), reverse=True)
    assert [r.pos for r in got] == list(range(1, len(got) + 1))
    n, f = len(exact), 0.01
    assert abs(len(got) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    again = words.vocabulary_sample(lines.repartition(5))
    assert sorted(r.word for r in again.collect()) == sorted(r.word for r in got)


def test_frequent_words_guarantees(spark, sf001):
    toks = words.tokens(read_table(spark, sf001, "text_lines")).where(F.col("word") != "")
    exact = {r.word: r.n for r in toks.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in sketches.frequent_words(toks.repartition(7), 0.01).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.005 * total
        assert abs(est - exact[w]) <= 0.005 * total


def test_frequent_words_leave_out_the_long_tail(spark):
    # Made-up skewed token stream: one dominant word and a long tail.
    rows = [("hot",)] * 500 + [(f"w{i}",) for i in range(1500)] + [("warm",)] * 120
    toks = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r.word: r.n_est for r in sketches.frequent_words(toks, support=0.05).collect()}
    total = len(rows)
    assert "hot" in got and abs(got["hot"] - 500) <= total / 50
    assert all(w in ("hot", "warm") for w in got)
