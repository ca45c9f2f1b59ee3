"""Access logs as folders of headerless tab-separated text files.

Writing turns each row into one line: the seven fields in table order joined by
a tab, dates as ``yyyy-MM-dd``, integers in decimal, a null as an empty field;
no quoting and no trimming (Spark's CSV writer would trim and quote).  A row
with a tab or a line break inside a field cannot be written faithfully, so it
is left out and counted as a reject; the count is collected during the write
itself with an observation, so the table is read once.

Reading applies the landed-line rules of ``sources.landing`` to every line of
the folder, so a round trip gives back the written rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trafficlab.sources.landing import ACCESS_FIELDS, USER_FIELDS, check_access_lines, check_user_lines


@dataclass
class WriteReport:
    path: str
    written: int
    rejected: int


def _field_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _unwritable(fields: list[str]) -> Column:
    bad = F.lit(False)
    for c in fields:
        bad = bad | F.coalesce(F.col(c).cast("string").rlike("[\\t\\n\\r]"), F.lit(False))
    return bad


def access_log_lines(access: DataFrame) -> DataFrame:
    """``value`` lines of the writable rows plus a boolean ``_tl_reject`` column."""
    line = F.concat_ws("\t", *[_field_text(c) for c in ACCESS_FIELDS])
    return access.select(line.alias("value"), _unwritable(ACCESS_FIELDS).alias("_tl_reject"))


def write_access_log(access: DataFrame, path: str, replace: bool = False) -> WriteReport:
    """Write ``access`` as TSV part files under ``path``.

    An existing ``path`` is an error unless ``replace`` is set, in which case
    its contents are replaced: the caller decides that data may be removed.
    """
    obs = Observation("access_log_write")
    lines = access_log_lines(access).observe(
        obs,
        F.sum(F.when(F.col("_tl_reject"), 0).otherwise(1)).cast("long").alias("written"),
        F.sum(F.when(F.col("_tl_reject"), 1).otherwise(0)).cast("long").alias("rejected"))
    (lines.where(~F.col("_tl_reject")).select("value")
          .write.mode("overwrite" if replace else "errorifexists").option("lineSep", "\n").text(path))
    got = obs.get
    return WriteReport(path, int(got.get("written") or 0), int(got.get("rejected") or 0))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value``: every line of the text files under ``path``, folders within it included."""
    return (spark.read.option("recursiveFileLookup", "true").text(path)
                 .select(F.col("_metadata.file_path").alias("file_name"), "value"))


def read_access_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Valid access rows of every line under ``path`` (empty region, user id → null)."""
    checked = check_access_lines(read_log_lines(spark, path))
    return checked.where(F.col("reason").isNull()).select(*ACCESS_FIELDS)


def read_user_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Valid user-log rows of every line under ``path`` (six space-separated fields)."""
    checked = check_user_lines(read_log_lines(spark, path))
    return checked.where(F.col("reason").isNull()).select(*USER_FIELDS)


WRITABLE_ACCESS_ROWS_SQL = """
SELECT ip, NULLIF(region, '') AS region, event_date, ts_ms, user_id, site, action FROM access_log
WHERE NOT regexp_matches(ip || coalesce(region, '') || site || action, '[\t\n\r]')
"""
