"""Class scores: parsing with a quarantine, rankings and score lists.

Score text is valid when, without leading and trailing spaces, it is one or
more ASCII digits; anything else (empty, ``n/a``, ``87.5``, null, a number too
large for an int) is set aside unchanged in a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.operators.positional import ordered_index_of_repeats
from trafficlab.operators.ranking import top_k, top_n_per_group

_DIGITS = "\\A[0-9]+\\z"


def _parsed_score():
    text = F.trim(F.col("score_text"))  # trim removes U+0020 only
    return F.when(text.rlike(_DIGITS), F.expr("try_cast(trim(score_text) AS INT)"))


def parse_scores(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid ``grp, score int`` rows, quarantined input rows)."""
    tagged = scores.withColumn("_score", _parsed_score())
    valid = tagged.where(F.col("_score").isNotNull()).select("grp", F.col("_score").alias("score"))
    rejected = tagged.where(F.col("_score").isNull()).select(*scores.columns)
    return valid, rejected


def valid_scores(scores: DataFrame) -> DataFrame:
    return parse_scores(scores)[0]


VALID_SCORES_SQL = """
SELECT grp, CAST(trim(score_text, ' ') AS INTEGER) AS score FROM class_scores
WHERE regexp_full_match(trim(score_text, ' '), '[0-9]+') AND TRY_CAST(trim(score_text, ' ') AS INTEGER) IS NOT NULL
"""


def top_scores_per_class(scores: DataFrame, n: int = 3) -> DataFrame:
    """Each class's ``n`` highest valid scores; equal scores each take a place."""
    ranked = top_n_per_group(valid_scores(scores), "grp", [F.col("score").desc()], n)
    return ranked.select("grp", "rank", "score")


TOP_THREE_SCORES_PER_CLASS_SQL = f"""
SELECT grp, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT grp, score, row_number() OVER (PARTITION BY grp ORDER BY score DESC) AS rank
  FROM ({VALID_SCORES_SQL}))
WHERE rank <= 3
"""


def top_k_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` greatest (score, grp) rows: score then class, both descending."""
    ranked = top_k(valid_scores(scores), [F.col("score").desc(), F.col("grp").desc()], k)
    return ranked.select("rank", "grp", "score")


TOP_TEN_SCORES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, grp DESC) AS INTEGER) AS rank, grp, score
FROM ({VALID_SCORES_SQL}) ORDER BY score DESC, grp DESC LIMIT 10
"""


def sorted_scores(scores: DataFrame) -> DataFrame:
    """Every valid score in one order (score descending, class ascending), pos from 1.

    Rows that are equal in (grp, score) are interchangeable, so the order is
    total for the output.  Positions come from ``ordered_index_of_repeats``, so
    one score that a third of the rows have is spread over tasks like any other.
    """
    order = [F.col("score").desc(), F.col("grp").asc()]
    return ordered_index_of_repeats(valid_scores(scores), order, "pos", start=1).select("pos", "grp", "score")


SORTED_SCORES_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, grp ASC) AS pos, grp, score FROM ({VALID_SCORES_SQL})
"""


def class_score_lists(scores: DataFrame) -> DataFrame:
    """Each class with the sorted list of its valid scores, repeats kept.

    Scores are counted per (class, score) first, so the list is built from at
    most one entry per distinct score and expanded at the end; a class holding a
    tenth of all rows still shuffles only its distinct scores.
    """
    counted = valid_scores(scores).groupBy("grp", "score").agg(F.count(F.lit(1)).alias("c"))
    per_class = counted.groupBy("grp").agg(
        F.sort_array(F.collect_list(F.struct("score", "c"))).alias("_sc"),
        F.sum("c").alias("n"))
    expanded = F.flatten(F.transform("_sc", lambda x: F.array_repeat(x["score"], x["c"].cast("int"))))
    return per_class.select("grp", expanded.alias("scores"), F.col("n").cast("long").alias("n"))


SCORE_LISTS_SQL = f"""
SELECT grp, list(score ORDER BY score) AS scores, count(*) AS n FROM ({VALID_SCORES_SQL}) GROUP BY grp
"""
