"""Approximate nearest neighbours from a few stable projections.

Vectors are projected to a handful of dimensions with a Gaussian matrix.  If
two vectors lie at distance ``d``, their squared projected distance divided by
``d * d`` follows a chi-square distribution, whatever the data.  Each block of
vectors is indexed by a kd-tree over the projections.  A query visits the
tree's leaves from the nearest projected box outwards, verifies every vector in
them with the original coordinates, and stops once the chi-square test says
that a vector beyond the next box is closer than the ``k``-th found so far with
probability below ``miss``.

Largest inner product becomes smallest distance by one extra coordinate that
brings every indexed vector to the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlab.llm.corpus import read

DIMENSIONS = 8
LEAF = 64
INDEX_BLOCK = 16_000
QUERY_BLOCK = 4_000
# Pairs of vectors that are multiplied at a time.
PAIRS = 8_000


def chi_square_share(x: np.ndarray) -> np.ndarray:
    """Share of a chi-square distribution with ``DIMENSIONS`` (even) degrees that lies below ``x``."""
    half = np.minimum(x, 1e3) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest side of each box."""
    open_boxes, leaves = [np.arange(len(points))], []
    while open_boxes:
        rows = open_boxes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        inside = points[rows]
        axis = int(np.ptp(inside, axis=0).argmax())
        order = np.argpartition(inside[:, axis], len(rows) // 2)
        open_boxes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return starts, np.diff(np.r_[starts, len(values)])


def exact_products(queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows.  Sums along the last axis give equal vectors exactly equal products."""
    products = np.empty(len(row))
    for i in range(0, len(row), PAIRS):
        products[i:i + PAIRS] = (vectors[row[i:i + PAIRS]] * queries[query[i:i + PAIRS]]).sum(-1)
    return products


def keep_best(best: np.ndarray, best_ids: np.ndarray, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
    """Merge the ``found`` ids into the best of each ``query``, whose rows lie side by side."""
    if not len(query):
        return
    k = best.shape[1]
    starts, counts = runs(query)
    changed = query[starts]
    line, column = np.repeat(np.arange(len(starts)), counts), k + np.arange(len(query)) - np.repeat(starts, counts)
    scores = np.pad(best[changed], ((0, 0), (0, counts.max())), constant_values=-np.inf)
    ids = np.pad(best_ids[changed], ((0, 0), (0, counts.max())), constant_values=np.iinfo(np.int64).max)
    scores[line, column], ids[line, column] = score, found
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    best[changed] = np.take_along_axis(scores, order, 1)
    best_ids[changed] = np.take_along_axis(ids, order, 1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 longest: float, k: int, miss: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids and inner products per query in one block; -inf where there are fewer."""
    squares = (vectors**2).sum(1)
    extra = np.sqrt(np.maximum(longest**2 - squares, 0))
    matrix = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    points = np.column_stack([vectors, extra]) @ matrix
    seeds = queries @ matrix[:-1]
    leaves = kd_leaves(points)
    low = np.array([points[rows].min(0) for rows in leaves])
    high = np.array([points[rows].max(0) for rows in leaves])
    gaps = sum(np.maximum(np.maximum(low[:, j] - seeds[:, j:j + 1], seeds[:, j:j + 1] - high[:, j]), 0)**2
               for j in range(DIMENSIONS))
    visit = gaps.argsort(1)
    gaps = np.take_along_axis(gaps, visit, 1)
    # The vectors of a leaf lie side by side.
    sizes = np.array([len(rows) for rows in leaves])
    places = np.arange(sizes.max())
    starts = np.cumsum(sizes) - sizes
    ids, vectors = ids[np.concatenate(leaves)], vectors[np.concatenate(leaves)]
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    query_squares = (queries**2).sum(1)
    lengths = query_squares + longest**2
    # More than the rounding error of a product, in whatever order it is summed.
    slack = 4 * (vectors.shape[1] + 1) * np.finfo(float).eps * np.sqrt(query_squares * squares.max())
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        if step:
            # Squared distance of the k-th found; unknown (infinite) while there are fewer.
            reach = np.maximum(lengths[active] - 2 * best[active, -1], 1e-12)
            active = active[chi_square_share(gaps[active, step] / reach) < 1 - miss]
        if not len(active):
            break
        # One matrix product compares a leaf with all queries that visit it now.
        active = active[visit[active, step].argsort()]
        leaf = visit[active, step]
        score = np.zeros((len(active), len(places)))
        for first, count in zip(*runs(leaf)):
            start, size = starts[leaf[first]], sizes[leaf[first]]
            score[first:first + count, :size] = queries[active[first:first + count]] @ vectors[start:start + size].T
        # Only vectors that may be among the best are multiplied again, exactly.
        far = score < (best[active, -1] - slack[active])[:, None]
        at, place = np.nonzero(~far & (places < sizes[leaf][:, None]))
        query, row = active[at], starts[leaf[at]] + place
        other = ids[row] != query_ids[query]
        query, row = query[other], row[other]
        keep_best(best, best_ids, query, ids[row], exact_products(queries, query, vectors, row))
    return best_ids, best


def extent(vectors: DataFrame, is_query) -> DataFrame:
    """``n, longest, queries``: how many vectors there are, the greatest length, and how many are queries.

    A vector's length stands in for it when repeated ids are dropped, so that
    the vectors themselves are not shuffled.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    return (vectors.withColumns({"size": F.size("embedding"), "length": F.sqrt(square)}).dropDuplicates(["vec_id"])
                   .agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest"),
                        F.count_if(is_query).alias("queries")))


def nearest(vectors: DataFrame, is_query, k: int = 20, miss: float = 0.03) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found per query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is the condition
    that picks the queries.  A query never finds its own row, ties go to the
    smaller ``vec_id``, and a query with fewer than ``k`` others gets them all.
    Vectors that are null, zero, or hold null or non-finite components take no
    part; vectors of different lengths are not compared.  ``miss`` bounds the
    chance to overlook any one true neighbour.

    Index and queries are dealt into blocks and every pair of blocks is one
    task, so memory stays bounded.  Of equal vectors only the ``k + 1``
    smallest ids can ever be among the ``k`` nearest, so the index keeps those.
    """
    wide = F.col("embedding").cast("array<double>")
    filled = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
                     .select(F.col("vec_id").cast("long").alias("vec_id"), wide.alias("embedding"))
                     .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                            & F.exists("embedding", lambda x: x != 0)))
    usable = filled.dropDuplicates(["vec_id"]).withColumn("size", F.size("embedding"))
    facts = extent(filled, is_query).first()
    blocks = max(1, math.ceil(facts.n / INDEX_BLOCK))
    query_blocks = max(1, math.ceil(facts.queries / QUERY_BLOCK))
    longest = facts.longest or 1.0

    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = (usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
                   .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                   .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (usable.where(is_query)
                     .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
                     .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids = right["vec_id"].to_numpy()
        ids, scores = search_block(left["vec_id"].to_numpy(), np.stack(left["embedding"]), query_ids,
                                   np.stack(right["embedding"]), longest, k, miss)
        out = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": ids.ravel(), "score": scores.ravel()})
        return out[np.isfinite(out["score"])]

    keys = ["size", "block", "query_block"]
    found = (index.groupBy(*keys).cogroup(queries.groupBy(*keys))
                  .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
