"""Join helpers that stay safe when a dimension grows or a key is hot.

* ``size_checked_broadcast`` broadcasts a side only after counting it; above
  the bound the join is left to Spark's shuffle join, where adaptive execution
  splits skewed partitions.
* ``join_to_few`` joins many rows to one row per key and splits the hot keys.
* ``left_join_keeping_null_keys`` and ``rows_without_match`` spread rows with a
  null key, which would otherwise all hash to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A broadcast side is sent whole to every executor and held there as a hash
# table.  Two million narrow dimension rows (two short ids) stay around
# 100 MB, well under executor memory and the 8 GB broadcast limit.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows with a null key are dealt over this many parts.
NULL_PARTS = 1_000


def size_checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                           rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    Pass ``rows`` when the count is already known; otherwise one job counts the
    (dimension-sized) input.  When the bound is exceeded the caller's join
    stays a shuffle join.
    """
    if (df.count() if rows is None else rows) <= max_rows:
        return F.broadcast(df)
    return df


def join_to_few(many: DataFrame, few: DataFrame, keys: list[str], spread_by: str, copies: int = 16) -> DataFrame:
    """Inner join of ``many`` with ``few``, which has one row per key.

    Unless Spark finds ``few`` small enough to broadcast, a key's rows in
    ``many`` go to as many as ``copies`` tasks, by the hash of ``spread_by``,
    and the key's one row is copied to each.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(copies)).alias("_part")
    parts = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")).alias("_part")
    return many.select("*", part).join(few.select("*", parts), [*keys, "_part"]).drop("_part")


def null_columns(df: DataFrame, names_types: list[tuple[str, str]]) -> DataFrame:
    """Add typed null columns."""
    return df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in names_types])


def spread_nulls(key: str, parts: int = NULL_PARTS) -> Column:
    """0, or for a null key a number that deals the rows with null keys evenly over ``parts``.

    Joined on as a second key, it keeps them from all hashing to one task.
    """
    return F.when(F.col(key).isNull(), F.monotonically_increasing_id() % parts).otherwise(F.lit(0).cast("long"))


def left_join_keeping_null_keys(left: DataFrame, right: DataFrame, left_key: str,
                                right_key: str) -> DataFrame:
    """Left outer join on ``left_key == right_key`` in one pass over each side.

    Left rows with a null key match nothing and are spread over all tasks.
    """
    left, right = left.withColumn("_left_part", spread_nulls(left_key)), right.withColumn("_right_part", spread_nulls(right_key))
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_left_part") == F.col("_right_part"))
    return left.join(right, on, "left").drop("_left_part", "_right_part")


def rows_without_match(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Rows of ``left`` whose ``col`` does not occur in ``right[col]``, repeats kept, in one pass over each side.

    A null on the left is removed only if the right holds a null.  Null rows are
    spread over tasks, so the right's one null is copied to each of them.
    """
    every = F.sequence(F.lit(0), F.lit(NULL_PARTS - 1)).cast("array<long>")
    known = (right.select(F.col(col).alias("_known")).distinct()
                  .select("_known", F.explode(F.when(F.col("_known").isNull(), every)
                                               .otherwise(F.array(F.lit(0).cast("long")))).alias("_known_part")))
    on = F.col(col).eqNullSafe(F.col("_known")) & (F.col("_part") == F.col("_known_part"))
    return left.withColumn("_part", spread_nulls(col)).join(known, on, "left_anti").drop("_part")
