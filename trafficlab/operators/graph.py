"""Connected groups of users linked through shared values (addresses).

Two users are in one group when a chain of shared addresses links them.  The
group is named by its smallest user id.  Groups are found by contraction:

1. every address that several users share links each of them to the smallest
   one, so a shared address costs one link per user, not one per pair;
2. every user moves to the first of itself and its neighbours, in an order that
   is shuffled anew each round, and the links move along.  Links whose ends meet are
   done and drop out; the next round works on those that remain.

A round leaves a fraction of the users, whatever the shape of the graph, so the
rounds grow with the logarithm of the data and all of them together handle a
small multiple of the links.  The moves are then followed from the last round
back to the first, which gives every user the place where its group ended.

Hot keys.  An address that millions of users share, or a user seen from
millions of addresses, would put all its rows into one task of a join.  Keys
with more than ``hot_rows`` rows are therefore joined by broadcast.  At most
``HOT_KEYS_PER_PARTITION`` times the partition count keys can be hot, which
bounds every broadcast here.  Where users are joined to the place where their group
ended, both sides are shuffled on it, so adaptive execution's skew-join handling
splits a giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlab.session import saved

# A key is hot when it holds more than 1 / (this × partitions) of all edges,
# so at most this many keys per partition are hot.
HOT_KEYS_PER_PARTITION = 4
# Keys with at most this many edges are never treated as hot.
MIN_HOT_ROWS = 10_000


def _joined(rows: DataFrame, values: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``: one row per key, with the number ``n`` of rows that the key has."""
    hot = values.where(F.col("n") > hot_rows).drop("n")
    if hot.isEmpty():
        return rows.join(values.drop("n"), key)
    cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return (rows.join(F.broadcast(hot), key)
                .unionByName(cold.join(values.where(F.col("n") <= hot_rows).drop("n"), key)))


def _ends(links: DataFrame, hot_rows: int) -> DataFrame:
    """``node, end`` for every node of the links ``a, b``; linked nodes have the same end."""
    moves: list[DataFrame] = []
    while not links.isEmpty():
        # The first round goes by the nodes themselves: around one shared address it finishes at once.
        def place(name: str, seed: int = len(moves)) -> Column:
            return F.xxhash64(F.lit(seed), name) if seed else F.col(name)

        both = links.toDF("node", "near").unionByName(links.toDF("near", "node"))
        first = both.groupBy("node").agg(F.min_by("near", place("near")).alias("first"), F.count(F.lit(1)).alias("n"))
        end = F.when(place("first") < place("node"), F.col("first")).otherwise(F.col("node"))
        moved = saved(first.select("node", end.alias("end"), "n"), "moved_nodes")
        moves.append(moved.drop("n"))
        links = _joined(links, moved.toDF("a", "a_end", "n"), "a", hot_rows)
        links = _joined(links, moved.toDF("b", "b_end", "n"), "b", hot_rows).where("a_end <> b_end")
        links = saved(links.select(F.least("a_end", "b_end").alias("a"), F.greatest("a_end", "b_end").alias("b"))
                           .distinct(), "remaining_links")
    ends = moves.pop() if moves else links.toDF("node", "end")
    for moved in reversed(moves):
        ends = (moved.join(ends.toDF("end", "later"), "end", "left")
                     .select("node", F.coalesce("later", "end").alias("end")))
    return saved(ends, "group_ends")


def linked_groups(df: DataFrame, node: str, link: str, partitions: int | None = None,
                  hot_rows: int | None = None) -> DataFrame:
    """``node, group_id, size`` for every distinct non-null ``node``.

    ``group_id`` is the smallest node of the group; ``size`` its node count.
    Nodes without a non-null ``link`` form groups of one.

    ``hot_rows`` overrides the number of edges above which a key is hot (see
    the module notes), which by default follows from the edges and ``partitions``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = df.where(F.col(node).isNotNull()).select(F.col(node).alias("node"), F.col(link).alias("link"))
    edges = saved(nodes.where(F.col("link").isNotNull()).distinct(), "group_edges")
    hot_rows = hot_rows or max(MIN_HOT_ROWS, edges.count() // (HOT_KEYS_PER_PARTITION * n))
    shared = saved(edges.groupBy("link").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1"), "shared_links")
    links = saved(_joined(edges, shared, "link", hot_rows).where("node <> least")
                  .select(F.col("least").alias("a"), F.col("node").alias("b")), "linked_nodes")
    ends = _ends(links, hot_rows)
    groups = ends.groupBy("end").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("size"))
    return (nodes.select("node").distinct().join(ends.join(groups, "end"), "node", "left")
                 .select(F.col("node").alias(node), F.coalesce("group_id", "node").alias("group_id"),
                         F.coalesce("size", F.lit(1).cast("long")).alias("size")))


def shared_address_groups(access: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Users linked through shared client addresses: user_id, group_id, size."""
    return linked_groups(access, "user_id", "ip", hot_rows=hot_rows)
