"""Keyed aggregates: reductions, value lists, counts per key, per item and per row.

All are ``groupBy`` aggregates, so Spark combines partial results inside each
task before the shuffle (a key holding a third of the rows sends one partial
row per task).  ``group_values`` is the exception by nature: its result is the
whole list of a key's values, so one key's list is built in one task; use it
only when the list itself is the result, never as a step towards a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def reduce_by_key(df: DataFrame, keys, *aggregates: Column) -> DataFrame:
    """One row per key with the given aggregate columns (a sum, a max, ...)."""
    return df.groupBy(*_keys(keys)).agg(*aggregates)


def sum_by_key(df: DataFrame, keys, value: str, out: str = "total") -> DataFrame:
    """The sum of ``value`` per key; the values are never gathered into a list."""
    return reduce_by_key(df, keys, F.sum(value).alias(out))


def group_values(df: DataFrame, keys, value: str, out: str = "values") -> DataFrame:
    """All values of each key as a sorted list, repeats and nulls kept (nulls first).

    Values are counted per (key, value) first, so the list is assembled from
    distinct values and expanded once at the end.
    """
    k = _keys(keys)
    counted = df.groupBy(*k, F.col(value).alias("_tl_v")).agg(F.count(F.lit(1)).alias("_tl_n"))
    pairs = F.sort_array(F.collect_list(F.struct("_tl_v", "_tl_n")))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["_tl_v"], p["_tl_n"].cast("int"))))
    return counted.groupBy(*k).agg(expanded.alias(out))


def count_by_key(df: DataFrame, keys, out: str = "n") -> DataFrame:
    """Rows per key, whatever the other columns hold."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, out: str = "n") -> DataFrame:
    """Occurrences of every whole row (two nulls are equal)."""
    return count_by_key(df, df.columns, out)


def frequency_map(df: DataFrame, key: str, item: str, out: str = "counts",
                  keep_null_items: bool = False) -> DataFrame:
    """One row per key with a map from each item to its number of rows.

    Counting happens per (key, item) with partial aggregation; only the
    (item, count) entries of a key are gathered, one per distinct item.
    """
    rows = df if keep_null_items else df.where(F.col(item).isNotNull())
    counted = rows.groupBy(key, item).agg(F.count(F.lit(1)).alias("_tl_n"))
    return counted.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(item, "_tl_n"))).alias(out))


def count_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """A one-row table with the row count."""
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(subset)) if subset else df.distinct()
