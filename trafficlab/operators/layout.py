"""Table layout and reuse: partitioning, resizing, caching, checkpoints, counters.

These are thin on purpose: the storage and shuffle machinery is Spark's.  What
they add is the choice of the right call and its side conditions.

* ``partition_by_key`` hash-partitions on the key, so every row of a key sits
  in one partition.  That is the point of the layout, so a hot key (a site
  with a quarter of the rows) makes one large partition; size ``n`` so that the
  hot key's partition still fits a task, or salt the key when co-location is
  not required.  Naming columns in which many rows are ``alike`` makes the
  partition smaller to send: Spark compresses shuffled rows in small blocks,
  where a row that differs in few bytes from the one before takes little room.
* ``resize_partitions`` raises with a round-robin ``repartition`` and lowers
  with ``coalesce``, which merges partitions without a shuffle.
* ``persist_table`` takes a storage level by name.
* ``checkpoint_table`` writes to the session's checkpoint folder and returns the
  new DataFrame that reads the saved copy; ``checkpoint_partitioned`` also
  keeps a hash partitioning that later joins can rely on.
* ``observed_counts`` fills counters during a pass that another action makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trafficlab.session import checkpoint_root

STORAGE_LEVELS = {
    "memory": StorageLevel.MEMORY_ONLY,
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK,
    "disk": StorageLevel.DISK_ONLY,
    # PySpark stores cached rows serialized at every level; this is the
    # compact in-memory level without the disk fallback.
    "serialized": StorageLevel.MEMORY_ONLY,
    "replicated": StorageLevel.MEMORY_AND_DISK_2,
}


def partition_by_key(df: DataFrame, n: int, *keys: str, alike: Sequence[str] = ()) -> DataFrame:
    """``n`` hash partitions with all rows of a key value in one of them.

    Rows with the same key and the same values in ``alike`` are sent side by
    side, which changes no row.  Name columns with few values there.
    """
    if not alike:
        return df.repartition(n, *keys)
    same = [*alike, *keys]
    # What neighbours share stands together at the end of the row.
    columns = [name for name in df.columns if name not in same] + same
    return df.select(*columns).sortWithinPartitions(F.xxhash64(*same)).repartition(n, *keys).select(*df.columns)


def partition_count(df: DataFrame) -> int:
    """Number of partitions of ``df``.  If its plan has a shuffle, adaptive execution runs it to tell."""
    return df.rdd.getNumPartitions()


def resize_partitions(df: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Raise to ``n`` partitions (shuffle) or lower to ``n`` (merge, no shuffle).

    Returns the resized DataFrame and its partition count.
    """
    return (df.repartition(n) if n > partition_count(df) else df.coalesce(n)), n


def persist_table(df: DataFrame, level: str = "memory_and_disk") -> DataFrame:
    """Mark ``df`` for caching at ``level``; the first full action fills the cache."""
    if level not in STORAGE_LEVELS:
        raise ValueError(f"unknown storage level {level!r}; use one of {sorted(STORAGE_LEVELS)}")
    return df.persist(STORAGE_LEVELS[level])


def release_table(df: DataFrame) -> DataFrame:
    """Drop ``df`` from the cache; later queries read the source again."""
    return df.unpersist(blocking=True)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Save ``df`` under the session's checkpoint folder and return the saved copy.

    The checkpoint is eager and reliable (written to shared storage), so a lost
    executor re-reads the saved files instead of re-running the steps before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_partitioned(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``n`` partitions and checkpoint it.

    The saved copy keeps its partitioning, so later joins and aggregates on
    ``keys`` with ``n`` partitions read it without another shuffle.  Spark
    records a checkpoint's partitioning only when the saving plan ran without
    adaptive execution, so adaptive execution is switched off for this one
    save; the plan being saved ends in the explicit repartition, which
    adaptive execution would keep as it is anyway.  The setting is the
    session's, so queries that other threads run on the same session during
    the save are planned without adaptive execution too.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.repartition(n, *keys).checkpoint(eager=True)
    finally:
        spark.conf.set(key, before)


def observed_counts(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate counters to ``df``.

    The counters are filled by the first action on the returned DataFrame and
    read with ``observation.get``; a new Observation per call means a re-run
    never adds to earlier values.  Keep the observed DataFrame in the action's
    final stage (no shuffle after it): Spark applies final-stage task updates
    once, while a map stage re-run after a lost executor could add twice.
    """
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def row_and_null_counters(user_col: str = "user_id") -> dict[str, Column]:
    return {"row_count": F.count(F.lit(1)),
            "null_users": F.sum(F.when(F.col(user_col).isNull(), 1).otherwise(0)).cast("long")}


OBSERVED_ROW_COUNT_SQL = """
SELECT count(*) AS row_count, CAST(count(*) - count(user_id) AS BIGINT) AS null_users FROM access_log
"""

# Layout and caching change no row: the result is the table itself.
ACCESS_ROWS_SQL = """
SELECT ip, region, event_date, ts_ms, user_id, site, action FROM access_log
"""
