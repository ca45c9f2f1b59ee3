"""Text jobs over ``text_lines``: word counts, tokens, positions and slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlab.operators import positional, sampling, words
from trafficlab.sources.tables import read_table

LINE_ORDER = ["file_name", "line_no"]
SLICES = 8


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every single-space token."""
    return words.word_count(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent tokens."""
    return words.top_words(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its line and place."""
    return words.tokenize_lines(_lines(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's three most frequent non-empty words."""
    return words.top_words_per_file(_lines(spark, data_dir))


def vocabulary_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of the distinct non-empty words with exact counts."""
    return words.vocabulary_sample(_lines(spark, data_dir))


def map_partitions_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition transformation appending ``_P`` to every line."""
    return words.suffix_values(_lines(spark, data_dir))


def sample_text_lines_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of lines, fixed by the seed, independent of layout."""
    return sampling.repeatable_sample(_lines(spark, data_dir), LINE_ORDER, 0.01, 42)


def index_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free index from 0 in file and line order."""
    return positional.ordered_index(_lines(spark, data_dir), LINE_ORDER, "idx")


def position_in_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice (of 8) and position within the slice of every ordered line."""
    sliced = positional.assign_slices(_lines(spark, data_dir), LINE_ORDER, SLICES)
    return sliced.select("file_name", "line_no", "slice", "pos")


def slice_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first line of each non-empty slice (of 8)."""
    heads = positional.slice_heads(_lines(spark, data_dir), LINE_ORDER, SLICES)
    return heads.select("slice", "file_name", "line_no", "value")


def slice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered line labelled ``slice|text``."""
    return positional.slice_labels(_lines(spark, data_dir), LINE_ORDER, "value", SLICES)


def zip_ordered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each line in file order with the line of the same rank in text order.

    The right side is the same lines sorted by their text (then file and line),
    as a sorted copy of the corpus would list them; zipping the two shows which
    line of the sorted copy stands at each place of the original.
    """
    lines = _lines(spark, data_dir)
    right = lines.select("value", "file_name", "line_no")
    zipped = positional.zip_ordered(lines.select("file_name", "line_no", "value"), LINE_ORDER,
                                    right, ["value", "file_name", "line_no"])
    return zipped.select("idx", "left_file_name", "left_line_no", "left_value",
                         "right_file_name", "right_line_no", "right_value")


SLICE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("slice", T.IntegerType()),
    T.StructField("lines", T.LongType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("first_line", T.StringType()),
    T.StructField("first_token", T.StringType()),
])


def summarize_slice_pair(lines, toks):
    """User function of ``zip_slices``: one row from the summaries of a pair of slices."""
    import pandas as pd
    pair = {"slice": int((lines if len(lines) else toks)["slice"].iloc[0])}
    for side, count, first in ((lines, "lines", "first_line"), (toks, "tokens", "first_token")):
        pair |= {count: int(side["n"].iloc[0]) if len(side) else 0, first: side["first"].iloc[0] if len(side) else None}
    return pd.DataFrame([pair])[["slice", "lines", "tokens", "first_line", "first_token"]]


def zip_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine same-numbered slices of the ordered lines and of their tokens.

    Lines are sliced in file and line order, tokens in file, line and place
    order, into eight slices each; slice sizes differ between the two.  Spark
    summarizes every slice, and the user function gets one row per side.
    """
    lines = _lines(spark, data_dir)
    toks = words.tokenize_lines(lines)
    left = positional.assign_slices(lines, LINE_ORDER, SLICES)
    right = positional.assign_slices(toks, ["file_name", "line_no", "pos"], SLICES, pos_col="tpos")
    summary = lambda side, pos, value: side.groupBy("slice").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(value, pos).alias("first"))
    return positional.zip_slices(summary(left, "pos", "value"), summary(right, "tpos", "word"),
                                 summarize_slice_pair, SLICE_SUMMARY_SCHEMA)


REPEATABLE_LINE_SAMPLE_SQL = """
SELECT file_name, line_no, value FROM text_lines
WHERE CAST(('0x' || substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS BIGINT)
      / 4294967296.0 < 0.01
"""

LINE_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS idx, file_name, line_no, value FROM text_lines
"""

_SLICED_LINES_SQL = """
WITH ix AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS j,
                   count(*) OVER () AS total FROM text_lines),
sl AS (SELECT *, CAST(((j + 1) * 8 - 1) // total AS INTEGER) AS slice FROM ix)
SELECT *, j - (slice * total) // 8 AS pos FROM sl
"""

LINE_SLICES_SQL = f"""
SELECT file_name, line_no, slice, pos FROM ({_SLICED_LINES_SQL})
"""

SLICE_HEADS_SQL = f"""
SELECT slice, file_name, line_no, value FROM ({_SLICED_LINES_SQL}) WHERE pos = 0
"""

SLICE_LABELS_SQL = f"""
SELECT file_name, line_no, CAST(slice AS VARCHAR) || '|' || coalesce(value, '') AS label FROM ({_SLICED_LINES_SQL})
"""
