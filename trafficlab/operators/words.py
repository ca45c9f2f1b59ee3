"""Word counts, top words and token positions over lines of text.

Tokens follow the single-space rule of ``functions.text.single_space_tokens``.
Counting is ``explode`` plus a partial aggregate: each task combines its own
counts before the shuffle, so a very frequent token (the empty one, say) costs
one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlab.functions.hashing import uniform_from_key
from trafficlab.functions.text import single_space_tokens
from trafficlab.operators.positional import ordered_index
from trafficlab.operators.ranking import top_k, top_n_per_group

# DuckDB form of the single-space token rule, for the SQL statements below.
TOKENS_SQL_EXPR = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
                   "ELSE string_split(rtrim(value, ' '), ' ') END")


def tokens(lines: DataFrame, value_col: str = "value", keep: tuple = ()) -> DataFrame:
    """One row per token: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(single_space_tokens(value_col)).alias("word"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, the token's place from 0 in its line, and the token."""
    return lines.select("file_name", "line_no",
                        F.posexplode(single_space_tokens("value")).alias("pos", "word"))


TOKENS_WITH_PLACES_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_name, line_no, {TOKENS_SQL_EXPR} AS t FROM text_lines)
"""


def word_count(lines: DataFrame, value_col: str = "value", non_empty: bool = False) -> DataFrame:
    """Occurrences of every token (the empty token included unless ``non_empty``)."""
    words = tokens(lines, value_col)
    if non_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word
"""


def top_words(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the greater token."""
    counts = word_count(lines)
    return top_k(counts, [F.col("n").desc(), F.col("word").desc()], k).select("rank", "word", "n")


TOP_THREE_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n FROM (
  SELECT word, count(*) AS n FROM (SELECT unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines) GROUP BY word)
ORDER BY n DESC, word DESC LIMIT 3
"""


def top_words_per_file(lines: DataFrame, n: int = 3) -> DataFrame:
    """Each file's ``n`` most frequent non-empty words; ties to the greater word."""
    words = tokens(lines, keep=("file_name",)).where(F.col("word") != "")
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_n_per_group(counts, "file_name", [F.col("n").desc(), F.col("word").desc()], n)
    return ranked.select("file_name", "rank", "word", "n")


TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT file_name, word, count(*) AS n,
         row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word DESC) AS rank
  FROM (SELECT file_name, unnest({TOKENS_SQL_EXPR}) AS word FROM text_lines)
  WHERE word <> '' GROUP BY file_name, word)
WHERE rank <= 3
"""


def vocabulary_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the distinct non-empty words, with exact counts.

    A word is kept when ``uniform_from_key(seed, word) < fraction``: each word
    is kept independently, and the same seed keeps the same words however the
    input is partitioned.  The choice is made after counting, so kept counts
    are exact.  Rows are numbered by word descending (``pos`` from 1).
    """
    counts = word_count(lines, non_empty=True)
    kept = counts.where(uniform_from_key(seed, "word") < fraction)
    return ordered_index(kept, [F.col("word").desc()], "pos", start=1).select("pos", "word", "n")


def map_partitions(df: DataFrame, func, schema) -> DataFrame:
    """Run ``func`` over each partition as a stream of Arrow record batches.

    ``func`` takes an iterator of ``pyarrow.RecordBatch`` and yields batches
    matching ``schema``; batches are bounded in size
    (``spark.sql.execution.arrow.maxRecordsPerBatch``), so a large partition is
    never held in memory at once.
    """
    return df.mapInArrow(func, schema)


def append_suffix(column: str, suffix: str = "_P"):
    """A ``map_partitions`` function appending ``suffix`` to ``column``."""
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        for batch in batches:
            idx = batch.schema.get_field_index(column)
            values = pc.binary_join_element_wise(
                pc.fill_null(batch.column(idx), ""), pa.scalar(suffix), "")
            cols = list(batch.columns)
            cols[idx] = values
            yield pa.RecordBatch.from_arrays(cols, schema=batch.schema)
    return run


def suffix_values(lines: DataFrame, column: str = "value", suffix: str = "_P") -> DataFrame:
    """The per-partition demo: every value followed by ``suffix``."""
    schema = T.StructType([f for f in lines.schema.fields])
    return map_partitions(lines, append_suffix(column, suffix), schema)


VALUES_WITH_SUFFIX_SQL = """
SELECT file_name, line_no, coalesce(value, '') || '_P' AS value FROM text_lines
"""
