"""Row positions without a single-partition pass.

DataFrames have no row order, so every positional operator takes an explicit
total order.  ``ordered_index`` gives each row its gap-free position in that
order:

1. range-partition the rows on the order columns and sort each partition,
   so partition ``p`` holds a contiguous run of the order;
2. tag every row with its partition and its position inside the partition
   (``monotonically_increasing_id`` keeps the position in its low 33 bits);
3. checkpoint once: range bounds are sampled, and a second evaluation could
   draw different bounds, so the tagged rows are saved to reliable storage;
4. count the rows of each partition (one row per partition) and turn the
   counts into starting offsets with a running sum over that small table;
5. broadcast the offsets (their size is the partition count) and add them.

A global ``row_number()`` would instead move every row into one task.

Slices follow Spark's rule for cutting a sequence of N rows into n parts:
row ``j`` lies in slice ``((j + 1) * n - 1) div N`` at position
``j - (slice * N) div n``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlab.session import checkpoint_root

_PART = "_tl_part"
_LOCAL = "_tl_local"
_START = "_tl_start"
_COUNT = "_tl_count"

REPEATS_PER_PIECE = 10_000


def _order_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ordered_index(df: DataFrame, order: Sequence, idx_col: str = "idx",
                  num_partitions: int | None = None, start: int = 0) -> DataFrame:
    """Add ``idx_col``: the row's position in ``order`` counting from ``start``.

    ``order`` must be a total order (ties would make positions arbitrary).
    The result is checkpointed, so its positions are fixed for later use.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    part = F.spark_partition_id()
    tagged = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn(_PART, part)
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(part.cast("long"), 33)))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_START))
    indexed = tagged.join(F.broadcast(offsets), _PART)
    return indexed.select(
        (F.col(_START) + F.col(_LOCAL) + F.lit(start)).alias(idx_col), *df.columns)


def ordered_index_of_repeats(df: DataFrame, order: Sequence, idx_col: str = "idx", start: int = 0,
                             piece: int = REPEATS_PER_PIECE) -> DataFrame:
    """Like ``ordered_index`` for rows that repeat: equal rows take consecutive positions.

    ``order`` must leave no tie but between equal rows.  A range of the order
    cannot split equal rows, so a row that makes a third of the table would fill
    one task.  Here equal rows are counted before anything is shuffled, the
    distinct rows are put in order with their counts, and each is written out
    again in pieces of at most ``piece`` rows that any task can take.
    """
    columns, spark = df.columns, df.sparkSession
    checkpoint_root(spark)
    parts, cols = int(spark.conf.get("spark.sql.shuffle.partitions")), _order_cols(order)
    placed = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COUNT))
                .repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
                .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_LOCAL))
                .checkpoint(eager=True))
    before = lambda window: F.coalesce(F.sum(_COUNT).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per part: the rows in all parts before it.
    offsets = (placed.groupBy(_PART).agg(F.sum(_COUNT).alias(_COUNT))
                     .select(_PART, before(Window.orderBy(_PART)).alias(_START)))
    first = F.col(_START) + before(Window.partitionBy(_PART).orderBy(_LOCAL)) + F.lit(start)
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.col(_COUNT) - 1, F.lit(piece).cast("long")))
    cut = (placed.join(F.broadcast(offsets), _PART).select(*columns, _COUNT, first.alias(_START))
                 .select(*columns, _COUNT, _START, pieces.alias(_LOCAL)).repartition(parts))
    last = F.least(F.col(_COUNT), F.col(_LOCAL) + F.lit(piece)) - 1
    places = F.sequence(F.col(_START) + F.col(_LOCAL), F.col(_START) + last)
    return cut.select(F.explode(places).alias(idx_col), *columns)


def assign_slices(df: DataFrame, order: Sequence, n: int = 8, slice_col: str = "slice",
                  pos_col: str = "pos", keep_index: bool = False) -> DataFrame:
    """Cut the ordered rows into ``n`` contiguous slices: add slice and position."""
    indexed = ordered_index(df, order, "_tl_idx")
    total = indexed.count()
    if total == 0:
        slice_expr, pos_expr = F.lit(0), F.lit(0)
    else:
        slice_expr = F.expr(f"((_tl_idx + 1) * {int(n)} - 1) div {total}")
        pos_expr = F.expr(f"_tl_idx - (CAST({slice_col} AS BIGINT) * {total}) div {int(n)}")
    sliced = indexed.withColumn(slice_col, slice_expr.cast("int"))
    sliced = sliced.withColumn(pos_col, pos_expr.cast("long"))
    cols = df.columns + [slice_col, pos_col] + (["_tl_idx"] if keep_index else [])
    return sliced.select(*cols)


def slice_heads(df: DataFrame, order: Sequence, n: int = 8) -> DataFrame:
    """The first row of every non-empty slice."""
    return assign_slices(df, order, n).where(F.col("pos") == 0).drop("pos")


def slice_labels(df: DataFrame, order: Sequence, value_col: str, n: int = 8,
                 label_col: str = "label") -> DataFrame:
    """Label each row ``"<slice>|<value>"``; a null value gives ``"<slice>|"``."""
    sliced = assign_slices(df, order, n)
    label = F.concat(F.col("slice").cast("string"), F.lit("|"), F.coalesce(F.col(value_col), F.lit("")))
    return sliced.withColumn(label_col, label).drop("slice", "pos", value_col)


def zip_ordered(left: DataFrame, left_order: Sequence, right: DataFrame, right_order: Sequence,
                left_prefix: str = "left_", right_prefix: str = "right_") -> DataFrame:
    """Pair the i-th rows of two ordered inputs; unequal row counts are an error.

    Output: ``idx`` and the columns of both sides under the given prefixes.
    """
    li = ordered_index(left, left_order, "idx")
    ri = ordered_index(right, right_order, "idx")
    n_left, n_right = li.count(), ri.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip inputs of {n_left} and {n_right} rows")
    lp = li.select("idx", *[F.col(c).alias(left_prefix + c) for c in left.columns])
    rp = ri.select("idx", *[F.col(c).alias(right_prefix + c) for c in right.columns])
    return lp.join(rp, "idx")


def zip_slices(left: DataFrame, right: DataFrame, func: Callable, schema: str,
               slice_col: str = "slice") -> DataFrame:
    """Apply ``func(left_slice, right_slice)`` to same-numbered slices.

    Both inputs carry ``slice_col`` (see ``assign_slices``); each call gets the
    two pandas frames of one slice number, either of which may be empty.  Spark
    runs one call per slice number in parallel.
    """
    return (left.groupBy(slice_col)
                .cogroup(right.groupBy(slice_col))
                .applyInPandas(func, schema))


def unique_ids_by_slice(df: DataFrame, order: Sequence, n: int, id_col: str = "uid") -> DataFrame:
    """Ids ``pos * n + slice`` over ``n`` ordered slices: unique, with gaps when slices differ in size."""
    sliced = assign_slices(df, order, n)
    uid = (F.col("pos") * F.lit(n) + F.col("slice")).cast("long").alias(id_col)
    return sliced.select(*df.columns, uid)


def with_partition_positions(df: DataFrame, part_col: str = "partition",
                             pos_col: str = "pos") -> DataFrame:
    """Physical layout: each row's partition and position inside it (no shuffle)."""
    part = F.spark_partition_id()
    return df.select(part.alias(part_col),
                     (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(pos_col),
                     *df.columns)
