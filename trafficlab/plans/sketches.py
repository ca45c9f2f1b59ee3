"""Approximate reports for inputs too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.functions.users import is_identified
from trafficlab.operators import sketches, words
from trafficlab.sources.tables import read_table


def approx_site_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per site."""
    return sketches.approx_distinct_per_key(read_table(spark, data_dir, "access_log"), "site", "ip")


def approx_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identified visitors per page."""
    known = read_table(spark, data_dir, "user_log").where(is_identified("user_id"))
    return sketches.approx_distinct_per_key(known, "page_id", "user_id")


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Non-empty words with at least ``support`` of all tokens, estimated in one pass."""
    toks = words.tokens(read_table(spark, data_dir, "text_lines")).where(F.col("word") != "")
    return sketches.frequent_words(toks, support)
