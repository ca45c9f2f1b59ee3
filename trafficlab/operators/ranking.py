"""Ranking: top N per group, global top k and ordered positions.

``top_n_per_group`` numbers rows inside each group with ``row_number`` and keeps
the first ``n``.  Spark plans it as a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task forwards at most ``n`` rows per group: a group that
holds a third of all rows costs no more shuffle than a small one.
``top_k`` is a global ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject`` (a bounded heap per task, then a merge of k rows per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def top_n_per_group(df: DataFrame, group_cols, order_cols: Sequence, n: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_cols`` order.

    Equal sort keys each take a place (``row_number``, not ``rank``), so a group
    keeps exactly ``min(n, rows)`` rows.  ``rank_col`` is an int from 1.
    """
    window = Window.partitionBy(*_cols(group_cols)).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order_cols: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, with their place from 1.

    The limit is applied before the numbering, so the single-partition window
    only ever sees ``k`` rows.
    """
    limited = df.orderBy(*order_cols).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
