"""Set operations over visitor ids seen in requests and in product clicks.

The access log stores ``user_id`` as a 64-bit integer, the click table as text;
ids are compared as text, the integer rendered in plain decimal.

* ``all_sightings`` is ``UNION ALL``: duplicates stay.
* ``common_ids`` is ``INTERSECT``: each id present on both sides, once.  Both
  sides are reduced to distinct ids first (partial aggregates), so a user with
  millions of requests crosses the shuffle once per map task.
* ``rows_without_match`` is the multiset difference that keeps every remaining
  left row (unlike ``DataFrame.subtract``, which also removes duplicates).  It
  is an anti join against the distinct right ids (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlab.operators.joins import rows_without_match


def id_text(user_id: str | Column = "user_id") -> Column:
    """A 64-bit user id as plain decimal text (null stays null)."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return c.cast("string")


def all_sightings(access: DataFrame, clicks: DataFrame) -> DataFrame:
    """source ('access' or 'click') and uid of every request and every click."""
    return (access.select(F.lit("access").alias("source"), id_text().alias("uid"))
                  .unionByName(clicks.select(F.lit("click").alias("source"), F.col("uid"))))


ALL_SIGHTINGS_SQL = """
SELECT 'access' AS source, CAST(user_id AS VARCHAR) AS uid FROM access_log
UNION ALL
SELECT 'click' AS source, uid FROM product_clicks
"""


def common_ids(left: DataFrame, right: DataFrame, col: str = "uid") -> DataFrame:
    """Distinct non-null values of ``col`` present in both inputs."""
    lids = left.select(col).where(F.col(col).isNotNull()).distinct()
    rids = right.select(col).where(F.col(col).isNotNull()).distinct()
    return lids.join(rids, col, "left_semi")


def visitors_who_clicked(access: DataFrame, clicks: DataFrame) -> DataFrame:
    return common_ids(access.select(id_text().alias("uid")), clicks.select("uid"))


VISITORS_WHO_CLICKED_SQL = """
SELECT CAST(user_id AS VARCHAR) AS uid FROM access_log WHERE user_id IS NOT NULL
INTERSECT
SELECT uid FROM product_clicks
"""


def visitors_without_clicks(access: DataFrame, clicks: DataFrame) -> DataFrame:
    return rows_without_match(access.select(id_text().alias("uid")), clicks.select("uid"), "uid")


VISITORS_WITHOUT_CLICKS_SQL = """
SELECT CAST(a.user_id AS VARCHAR) AS uid FROM access_log a
WHERE NOT EXISTS (SELECT 1 FROM product_clicks c WHERE c.uid IS NOT DISTINCT FROM CAST(a.user_id AS VARCHAR))
"""
