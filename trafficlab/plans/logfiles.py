"""Jobs that write access logs as text and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.session import work_path
from trafficlab.sources import logfiles, synthetic
from trafficlab.sources.tables import read_table


def generate_access_log(spark: SparkSession, data_dir: str, visitors: int | None = None,
                        seed: int = 42, date: str = "2026-03-01",
                        out_path: str | None = None, replace: bool = False) -> DataFrame:
    """A synthetic log drawing sites and regions from the stored access log.

    The visitor count defaults to the number of distinct users of the stored
    log, so the synthetic log has about its size.  The log is written as TSV
    to ``out_path`` (a fresh work folder if not given; replaced only with
    ``replace=True``) and the written files are read back.
    """
    access = read_table(spark, data_dir, "access_log")
    if visitors is None:
        visitors = access.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    generated = synthetic.generate_access_log(spark, access.select("site"), access.select("region"),
                                              visitors, seed, date)
    path = out_path or work_path(spark, "generated_access_log")
    logfiles.write_access_log(generated, path, replace)
    return logfiles.read_access_log_files(spark, path)


def write_access_log(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     replace: bool = False) -> DataFrame:
    """Write the stored access log as TSV, print how many rows were rejected, and return the rows read back."""
    path = out_path or work_path(spark, "access_log_tsv")
    report = logfiles.write_access_log(read_table(spark, data_dir, "access_log"), path, replace)
    print(f"wrote {report.written} access-log rows to {path}; {report.rejected} rejected")
    return logfiles.read_access_log_files(spark, path)
