"""Score jobs over ``class_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.operators import scores
from trafficlab.session import work_path
from trafficlab.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def parse_class_scores(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Valid integer scores per class.

    Invalid rows are appended, unchanged, to ``quarantine_root``, by default in the work folder.
    """
    valid, rejected = scores.parse_scores(_scores(spark, data_dir))
    rejected.write.mode("append").parquet(quarantine_root or work_path(spark, "class_scores_quarantine"))
    return valid


def top_scores_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest scores of every class."""
    return scores.top_scores_per_class(_scores(spark, data_dir))


def top_k_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten greatest (score, class) rows."""
    return scores.top_k_scores(_scores(spark, data_dir))


def sorted_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid scores in one order with their position."""
    return scores.sorted_scores(_scores(spark, data_dir))


def class_score_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class with its sorted score list."""
    return scores.class_score_lists(_scores(spark, data_dir))
