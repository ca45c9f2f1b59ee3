"""Approximate answers in bounded memory: distinct counts and frequent words.

Both use Spark's own sketches, which are merged across tasks like any partial
aggregate, so memory does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 12 registers: a standard error of about 1.6 %, and exact counts for small groups.
LOG_REGISTERS = 12
TRACKED_WORDS = 8192


def approx_distinct_per_key(df: DataFrame, keys, value: str, out: str = "uv_est") -> DataFrame:
    """Estimated distinct non-null ``value`` per key, as a double."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    # The sketch ignores empty strings, so every value gets a first letter.
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(value).cast("string")), LOG_REGISTERS)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


APPROX_SITE_UV_EXACT_SQL = """
SELECT site, CAST(count(DISTINCT ip) AS DOUBLE) AS uv_est FROM access_log GROUP BY site
"""

APPROX_PAGE_UV_EXACT_SQL = """
SELECT page_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS uv_est FROM user_log
WHERE user_id IS NOT NULL AND NOT contains(user_id, 'null') GROUP BY page_id
"""


def frequent_words(words: DataFrame, support: float = 0.01, column: str = "word") -> DataFrame:
    """``word, n_est`` of the words that make up at least ``support`` of all tokens.

    ``words`` has one row per token.  Fewer than ``2 / support`` words can hold
    half that share, so asking the sketch for as many loses none.  Estimates are
    off by a few tokens in ``TRACKED_WORDS`` at most; a word that misses the
    share by no more than that may be reported too.
    """
    most = int(2 / support)
    top = words.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {most}, {TRACKED_WORDS})").alias("top"), F.count(column).alias("total"))
    return (top.select("total", F.explode("top").alias("w"))
               .where(F.col("w.count") >= (support - 4 / TRACKED_WORDS) * F.col("total"))
               .select(F.col("w.item").alias("word"), F.col("w.count").cast("long").alias("n_est")))
