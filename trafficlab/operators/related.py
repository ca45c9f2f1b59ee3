"""Products that the same users click, for an "also viewed" list.

Counting the users that two products share takes a row for every two products
of a user.  That is little work for people, who look at a few products, but a
crawler that opens the whole catalog would pair every product with every other.
The few busiest users are therefore taken out of the pairing and noted at each
product as bits of a number, one bit a user; how many of them two products share
is then the count of common bits, whatever pairs are looked at.

What remains are pairs that only busy users share.  All products with the same
bits are alike in this, so the ones with the fewest users come first, and a
product needs to be compared with the first few for each number of common bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.operators.joins import size_checked_broadcast
from trafficlab.operators.ranking import top_n_per_group
from trafficlab.session import saved

# With 8 busy users there are at most 2 ** 8 different sets of them.
BUSY_USERS = 8

RELATED_PRODUCTS_SQL = """
WITH seen AS (SELECT DISTINCT uid, pid FROM product_clicks WHERE uid IS NOT NULL AND pid IS NOT NULL),
     sizes AS (SELECT pid, count(*) AS users FROM seen GROUP BY pid),
     shared AS (SELECT a.pid, b.pid AS related, count(*) AS common
                FROM seen a JOIN seen b ON a.uid = b.uid AND a.pid <> b.pid
                GROUP BY a.pid, b.pid HAVING count(*) >= 2),
     scored AS (SELECT shared.*, common / (a.users + b.users - common)::DOUBLE AS similarity
                FROM shared JOIN sizes a ON a.pid = shared.pid JOIN sizes b ON b.pid = shared.related)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY similarity DESC, common DESC, related)::INT AS rank,
       related, common, similarity
FROM scored QUALIFY rank <= 5
"""


def _shared_by_busy_users(products: DataFrame, n: int) -> DataFrame:
    """``pid, related``: for each product the best ``n`` others, and maybe more, of those that only busy users share.

    Among products with equally many busy users in common, fewer users mean a
    greater similarity.
    """
    # Sets of busy users meet where they have two users in common.
    twos = [1 << a | 1 << b for a, b in combinations(range(BUSY_USERS), 2)]
    two = F.explode(F.array_compact(F.array(*[F.when(F.col("busy").bitwiseAND(two) == two, two) for two in twos])))
    known = products.where(F.bit_count("busy") >= 2)
    first = top_n_per_group(known, "busy", ["users", "pid"], n + 1)
    met = (known.select("busy").distinct().select(F.col("busy").alias("own"), two.alias("two"))
                .join(first.select("busy", "users", F.col("pid").alias("related"), two.alias("two")), "two")
                .select("own", "busy", "users", "related").distinct()
                .withColumn("common", F.bit_count(F.col("own").bitwiseAND(F.col("busy")))))
    best = top_n_per_group(met, ["own", "common"], ["users", "related"], n + 1)
    # At most n + 1 rows for each set of busy users and number of common ones.
    return (known.join(F.broadcast(best.select(F.col("own").alias("busy"), "related")), "busy")
                 .where("pid <> related").select("pid", "related"))


def related_products(clicks: DataFrame, n: int = 5) -> DataFrame:
    """``pid, rank, related, common, similarity``: the ``n`` products most clicked by the same users.

    ``common`` users clicked both products, however often, and ``similarity`` is
    their share of the users of either.  Products with fewer than two common
    users are unrelated.  Equal similarities go by more common users, then by
    ``related``.  Clicks without a user or a product are left out.

    The work grows with the squares of the numbers of products that single users
    clicked, the ``BUSY_USERS`` busiest excepted.
    """
    seen = saved(clicks.select("uid", "pid").where("uid IS NOT NULL AND pid IS NOT NULL").distinct(), "user_products")
    busiest = [r.uid for r in seen.groupBy("uid").count().orderBy(F.desc("count"), "uid").limit(BUSY_USERS).collect()]
    is_busy = F.col("uid").isin(busiest) if busiest else F.lit(False)
    bit = F.coalesce(*[F.when(F.col("uid") == uid, 1 << i) for i, uid in enumerate(busiest)], F.lit(0))
    products = saved(seen.groupBy("pid").agg(F.count(F.lit(1)).alias("users"), F.bit_or(bit).alias("busy")),
                     "product_users")
    quiet = seen.where(~is_busy)
    pairs = (quiet.join(quiet.select("uid", F.col("pid").alias("related")), "uid").where("pid <> related")
                  .select("pid", "related", F.lit(1).alias("shared"))
                  .unionByName(_shared_by_busy_users(products, n).withColumn("shared", F.lit(0)))
                  .groupBy("pid", "related").agg(F.sum("shared").alias("shared")))
    sizes = size_checked_broadcast(products)
    others = size_checked_broadcast(products.toDF("related", "related_users", "related_busy"))
    either = F.col("users") + F.col("related_users") - F.col("common")
    scored = (pairs.join(sizes, "pid").join(others, "related")
                   .withColumn("common", F.col("shared") + F.bit_count(F.col("busy").bitwiseAND(F.col("related_busy"))))
                   .where("common >= 2")
                   .withColumn("similarity", F.col("common") / either))
    return (top_n_per_group(scored, "pid", [F.desc("similarity"), F.desc("common"), "related"], n)
            .select("pid", "rank", "related", "common", "similarity"))
