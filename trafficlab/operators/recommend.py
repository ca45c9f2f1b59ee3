"""Products to suggest to each user, learned from who clicked what.

Users and products get factors by alternating least squares on click counts
(Spark's ``ALS`` for implicit feedback), and a user's suggestions are the best
scored products that the user has not clicked.  How far the factors may depart
from what everybody clicks is a matter of regularization, and the right amount
differs between logs.  It is therefore chosen by trial: each candidate learns from
the log without its last day and is judged by how many of that day's users it
would have suggested something that they then clicked.

Scoring every product for every user would take users times products.  A score is
at most the length of the user's factors times that of the product's, and the
factors of most products are short.  So the products with the longest factors are
scored first; a user whose best among them beat all that the others can reach is
done, and only the rest are scored against every product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.operators.joins import size_checked_broadcast
from trafficlab.operators.positional import ordered_index
from trafficlab.session import saved

REGULARIZATIONS = (3.0, 10.0)
# This many products, those with the longest factors, are scored for every user.
LONGEST = 2_048
# Users whose scores are in memory at a time.
USERS_AT_ONCE = 1_000


def _fitted(pairs: DataFrame, items: DataFrame, regularization: float) -> ALSModel:
    """Factors from ``user, item, n``.  Every item gets some, those that nobody clicked factors of zero."""
    users = pairs.agg(F.max("user")).first()[0] + 1
    unclicked = items.select((F.col("item") % users).cast("int").alias("user"), "item", F.lit(0).cast("long").alias("n"))
    als = ALS(rank=8, maxIter=5, alpha=10.0, regParam=regularization, implicitPrefs=True, seed=1,
              userCol="user", itemCol="item", ratingCol="n")
    return als.fit(pairs.select("user", "item", "n").unionByName(unclicked))


def _score_longest(items: np.ndarray, factors: np.ndarray, reach: float | None, n: int):
    """A function from ``user, features, seen`` to the user's ``n`` best unseen ``items``, and whether they are ``sure``.

    ``items`` ascend.  ``reach`` is the length of the longest factors among all other items, None if there are none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, USERS_AT_ONCE):
                batch = whole.slice(start, USERS_AT_ONCE)
                users, seen = np.arange(batch.num_rows), batch.column("seen")
                own = batch.column("features").flatten().to_numpy().reshape(len(users), -1).astype(np.float64)
                scores = own @ factors.T
                clicked = seen.flatten().to_numpy()
                place = np.searchsorted(items, clicked).clip(max=len(items) - 1)
                known = items[place] == clicked
                scores[np.repeat(users, seen.value_lengths().to_numpy())[known], place[known]] = -np.inf
                best = np.argpartition(-scores, min(n, len(items)) - 1)[:, :n]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), 1, kind="stable"), 1)
                found = np.take_along_axis(scores, best, 1)
                sure = np.full(len(users), True) if reach is None else (
                    (found.shape[1] == n) & (found[:, -1] >= np.linalg.norm(own, axis=1) * reach))
                yield pa.record_batch({
                    "user": batch.column("user"), "sure": pa.array(sure),
                    "items": pa.array([items[b[f > -np.inf]] for b, f in zip(best, found)], pa.list_(pa.int32()))})

    return run


def _unseen_best(model: ALSModel, pairs: DataFrame, n: int, users: DataFrame | None = None) -> DataFrame:
    """``user, items``: the ``n`` best scored items of each user that are not among the user's ``pairs``.

    Users for whom the items with the longest factors do not settle it are scored
    against all.  One who has seen k items then needs the best n + k; users are
    taken in classes by the number of digits of k, so that one who has seen
    nearly everything does not make the others' lists long.
    """
    seen = pairs.groupBy("user").agg(F.collect_set("item").alias("seen"))
    if users is not None:
        seen = seen.join(users, "user", "left_semi")
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    longest = (model.itemFactors.select("id", "features", length.alias("length"))
                    .orderBy(F.desc("length"), "id").limit(LONGEST + 1).collect())
    reach = longest[LONGEST].length if len(longest) > LONGEST else None
    head = sorted(longest[:LONGEST], key=lambda r: r.id)
    score = _score_longest(np.array([r.id for r in head], np.int32), np.array([r.features for r in head]), reach, n)
    scored = saved(seen.join(model.userFactors.withColumnRenamed("id", "user"), "user").select("user", "features", "seen")
                       .mapInArrow(score, "user int, sure boolean, items array<int>"), "scored_users")
    done, open_users = scored.where("sure").select("user", "items"), scored.where("NOT sure").select("user")
    if open_users.isEmpty():
        return done
    seen = saved(seen.join(open_users, "user", "left_semi")
                     .withColumn("digits", F.length(F.size("seen").cast("string"))), "seen_products")
    classes = [r.digits for r in seen.select("digits").distinct().collect()]
    best = reduce(DataFrame.unionByName, [model.recommendForUserSubset(seen.where(F.col("digits") == d), n + 10 ** d)
                                          for d in sorted(classes)])
    ranked = F.transform("recommendations", lambda r: r["item"])
    return done.unionByName(
        best.join(seen, "user").select("user", F.slice(F.array_except(ranked, "seen"), 1, n).alias("items")))


def _hits(regularization: float, past: DataFrame, later: DataFrame, items: DataFrame, n: int) -> int:
    """How many users clicked one of their suggestions on the day kept out."""
    best = _unseen_best(_fitted(past, items, regularization), past, n, later.select("user").distinct())
    return (best.select("user", F.explode("items").alias("item")).join(later, ["user", "item"], "left_semi")
                .select("user").distinct().count())


def recommend_products(clicks: DataFrame, products: DataFrame, n: int = 10,
                       regularizations: tuple[float, ...] = REGULARIZATIONS) -> DataFrame:
    """``uid, rank, pid``: the ``n`` products to suggest to every user of ``clicks``, best first.

    ``clicks`` has ``uid, pid, click_ts`` and ``products`` the ``pid`` that may
    be suggested; other clicks, and those without a user, are left out.  A
    suggested product is new to the user; if fewer than ``n`` are, all of them
    are given.  Users and products may each number up to two billion.
    """
    items = ordered_index(products.select("pid").where("pid IS NOT NULL").distinct(), ["pid"], "item")
    items = items.withColumn("item", F.col("item").cast("int"))
    known = clicks.where("uid IS NOT NULL").join(size_checked_broadcast(items), "pid")
    last_day = known.select(F.date_trunc("day", F.max("click_ts"))).first()[0]
    if last_day is None:
        return clicks.sparkSession.createDataFrame([], "uid string, rank int, pid string")
    counts = known.groupBy("uid", "item").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_if(F.col("click_ts") < F.lit(last_day)).alias("before"))
    counts = saved(counts, "product_click_counts")
    users = ordered_index(counts.select("uid").distinct(), ["uid"], "user")
    pairs = saved(counts.join(users.withColumn("user", F.col("user").cast("int")), "uid"), "product_click_pairs")

    past = pairs.where("before > 0").select("user", "item", F.col("before").alias("n"))
    later = pairs.where("before = 0").join(past.select("user").distinct(), "user", "left_semi").select("user", "item")
    chosen = regularizations[0]
    if len(regularizations) > 1 and not later.isEmpty():
        chosen = max(regularizations, key=lambda value: _hits(value, past, later, items, n))
    best = _unseen_best(_fitted(pairs, items, chosen), pairs, n)
    return (best.join(users.withColumn("user", F.col("user").cast("int")), "user")
                .select("uid", F.posexplode("items").alias("place", "item"))
                .join(size_checked_broadcast(items), "item")
                .select("uid", (F.col("place") + 1).alias("rank"), "pid"))
