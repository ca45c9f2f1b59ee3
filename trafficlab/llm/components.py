"""Connected groups of documents from their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.llm.corpus import saved


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``doc_id, component``: the smallest id that links lead to, for every linked document.

    Each round a document takes the smallest label among its neighbours, and then
    that label's own label, which halves the distance still to go.  Every round
    is saved.  Joins have no group on one side only, so Spark can split a
    document with very many links over several tasks.
    """
    edges = saved(links.select(F.col(a).alias("doc_id"), F.col(b).alias("other"))
                       .unionByName(links.select(F.col(b).alias("doc_id"), F.col(a).alias("other"))).distinct(), "edges")
    labels = saved(edges.groupBy("doc_id").agg(F.min("other").alias("least"))
                        .select("doc_id", F.least("doc_id", "least").alias("component")), "labels")
    while True:
        around = (edges.join(labels.select(F.col("doc_id").alias("other"), F.col("component").alias("near")), "other")
                       .groupBy("doc_id").agg(F.min("near").alias("near")))
        stepped = labels.join(around, "doc_id").select(
            "doc_id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        heads = labels.select(F.col("doc_id").alias("component"), F.col("component").alias("head"))
        moved = saved(stepped.join(heads, "component").select(
            "doc_id", "before", F.least("component", "head").alias("component")), "labels")
        labels = moved.select("doc_id", "component")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
