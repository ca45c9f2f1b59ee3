"""Ingestion of landed lines into append-only tables, safe to rerun.

Valid rows go to the feed's table and rejected lines to its quarantine table,
both partitioned by the date in the landed file's path.  Before appending,
the batch's line keys are compared with the keys already stored for the same
file dates only (partition pruning), so rerunning a batch, or receiving a
file again, adds nothing twice while the comparison reads a few partitions,
not the whole table.  The streaming jobs append every micro-batch in the same
way, so batch and stream can feed one table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trafficlab.session import path_exists
from trafficlab.sources.landing import KEY, checked_feed, file_date, rejected_lines, valid_rows

DATE_COL = "file_date"


@dataclass
class AppendReport:
    valid: int
    rejected: int


def _only_new(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    dated = rows.withColumn(DATE_COL, file_date("file_name"))
    if not path_exists(spark, root):
        return dated
    dates = [r[0] for r in dated.select(DATE_COL).distinct().collect()]
    present = F.col(DATE_COL).isin(*[d for d in dates if d is not None])
    if None in dates:
        present = present | F.col(DATE_COL).isNull()
    # The declared schema also reads a table that has no row yet.
    stored = spark.read.schema(dated.schema).parquet(root).where(present).select(*KEY)
    return dated.join(stored, KEY, "left_anti")


def append_checked(spark: SparkSession, checked: DataFrame, feed: str, table_root: str,
                   quarantine_root: str) -> AppendReport:
    """Append the not-yet-stored ones of checked lines; returns the counts added, taken from the writes."""
    counts = []
    for rows, root in ((valid_rows(checked, feed), table_root), (rejected_lines(checked), quarantine_root)):
        written = Observation()
        (_only_new(spark, rows, root).observe(written, F.count(F.lit(1)).alias("n"))
             .write.mode("append").partitionBy(DATE_COL).parquet(root))
        counts.append(written.get["n"])
    return AppendReport(*counts)


def append_landed(spark: SparkSession, landing: DataFrame, feed: str, table_root: str,
                  quarantine_root: str) -> AppendReport:
    """Parse ``feed`` lines once and append the not-yet-stored ones; returns the counts added."""
    checked = checked_feed(landing, feed).persist()
    report = append_checked(spark, checked, feed, table_root, quarantine_root)
    checked.unpersist()
    return report
