"""Layout, reuse, counting and sampling jobs over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.functions.addresses import address_number, address_text
from trafficlab.operators import layout, sampling
from trafficlab.session import work_path
from trafficlab.sources.tables import read_table


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by_site(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The access log in ``n`` partitions, each site's rows in one of them.

    One task receives all rows of the busiest site, so rows are sent in a form
    that compresses well: similar ones together, and addresses as numbers.
    """
    access = _access(spark, data_dir)
    numbered = access.withColumn("ip_number", address_number(F.col("ip")))
    compact = numbered.select(F.when(F.col("ip_number").isNull(), F.col("ip")).alias("ip"), "ip_number", "user_id",
                              "ts_ms", "event_date", "region", "site", "action")
    laid = layout.partition_by_key(compact, n or _default_partitions(spark), "site",
                                   alike=["event_date", "region", "action"])
    return laid.withColumn("ip", F.coalesce("ip", address_text(F.col("ip_number")))).select(*access.columns)


def resize_partitions(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """The access log in ``n`` partitions (twice the default if not given); prints their number."""
    resized, count = layout.resize_partitions(_access(spark, data_dir), n or 2 * _default_partitions(spark))
    print(f"access log resized to {count} partitions")
    return resized


def cache_access_log(spark: SparkSession, data_dir: str, level: str = "memory_and_disk") -> DataFrame:
    """The access log marked for caching at ``level``."""
    return layout.persist_table(_access(spark, data_dir), level)


def checkpoint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log saved to the checkpoint folder; the result reads the saved copy."""
    return layout.checkpoint_table(_access(spark, data_dir))


def observed_row_count(spark: SparkSession, data_dir: str, archive_path: str | None = None) -> DataFrame:
    """Row and null-user counts collected while the access log is archived.

    The pass that fills the counters writes a copy of the log partitioned by
    log date to ``archive_path`` (a fresh folder under the checkpoint root if
    not given).  That write has no shuffle, so the counters sit in the job's
    final stage, where Spark applies each task's update once even if tasks
    are retried; counters before a shuffle could count a re-run map task twice.
    """
    observed, obs = layout.observed_counts(_access(spark, data_dir), "access_log_rows",
                                           **layout.row_and_null_counters())
    observed.write.partitionBy("event_date").parquet(archive_path or work_path(spark, "access_log_archive"))
    got = obs.get
    return spark.createDataFrame([(int(got["row_count"]), int(got["null_users"] or 0))],
                                 "row_count bigint, null_users bigint")


def sample_access_log(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                      seed: int | None = None) -> DataFrame:
    """About ``fraction`` of the rows, each kept independently."""
    return sampling.bernoulli_sample(_access(spark, data_dir), fraction, seed)


def sample_with_replacement(spark: SparkSession, data_dir: str, mean: float = 0.5,
                            seed: int | None = None) -> DataFrame:
    """Each row repeated a Poisson(``mean``) number of times."""
    return sampling.poisson_sample(_access(spark, data_dir), mean, seed)
