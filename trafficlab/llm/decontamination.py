"""Finding short benchmark items inside long documents.

Documents and items are compared as sets of five-word shingles, and a document
leaks an item when it contains at least three quarters of the item's shingles.
An item of fewer words is one shingle as a whole, looked up among the documents'
runs of as many words.

A document's own MinHash signature says nothing about a passage that makes up a
thousandth of it, so the search runs from the items: they are partitioned by
size, and each is represented by the smallest shingle hashes that its partition
needs.  A document that contains the share ``threshold`` of ``n`` shingles
misses at most ``(1 - threshold) * n``, so it must contain at least one of any
``(1 - threshold) * n + 1`` of them: no leak escapes the signatures.  Documents
that hit one are then verified by counting the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import id_and_text, let, read, saved
from trafficlab.operators.joins import size_checked_broadcast

SHINGLE_WORDS = 5
THRESHOLD = 0.75


def _words(text: Column) -> Column:
    """The runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _runs(words: Column, length: Column | int) -> Column:
    """Hashes of all runs of ``length`` words; none if there are fewer."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(F.array().cast("array<bigint>"))


def with_shingles(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Replace the column ``text`` by ``shingles``, the hashes of its word runs of the given lengths."""
    return df.withColumn("shingles", let(_words(F.col("text")), lambda words: F.concat(
        *[_runs(words, length) for length in lengths]))).drop("text")


def item_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """``item_id, words, shingles, signature`` of every item with a word.

    ``words`` is the length of its shingles: five, or the item's own length if
    that is less.  A size partition holds the items with up to ``2 ** k``
    shingles and more than half of that.  Its upper bound sets the length of
    the signatures.
    """
    length = lambda words: F.least(F.size(words), F.lit(SHINGLE_WORDS))
    sets = (items.where(F.col("item_id").isNotNull())
                 .select("item_id", let(_words(F.col("text")), lambda words: F.when(F.size(words) > 0, F.struct(
                     length(words).alias("words"), _runs(words, length(words)).alias("shingles")))).alias("cut"))
                 .where(F.col("cut").isNotNull()).groupBy("item_id")
                 .agg(F.array_distinct(F.flatten(F.collect_list("cut.shingles"))).alias("shingles"),
                      F.collect_set("cut.words").alias("words"))
                 .withColumn("shingles", F.array_sort("shingles")))
    bound = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    length = (F.floor(bound * (1 - threshold)) + 1).cast("int")
    return sets.withColumn("signature", F.slice("shingles", F.lit(1), length))


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, item_id, containment`` for every item that a document contains.

    Containment is the share of the item's distinct shingles found in the
    document.  Null texts and texts without a word give no rows on either side.
    An item of one to four words is found wherever these words stand in a row,
    so a single common word should not be an item.  Rows that repeat an
    ``item_id`` are one item, and rows that repeat a ``doc_id`` are compared
    each, the best containment counting.
    """
    texts = id_and_text(docs)
    # The items are a stated set, far smaller than the corpus; past the helper's
    # bound their signatures are joined by a shuffle instead of a broadcast.
    signatures = saved(item_signatures(items, threshold), "item-signatures")
    # At most five lengths.
    lengths = sorted(row.words for row in signatures.select(F.explode("words").alias("words")).distinct().collect())
    probes = size_checked_broadcast(
        signatures.select("item_id", F.explode("signature").alias("shingle")))
    # explode_outer, because explode would first test the shingles in a filter that computes them again.
    hits = saved(with_shingles(texts, lengths or [SHINGLE_WORDS])
                 .select("doc_id", F.explode_outer("shingles").alias("shingle"))
                 .join(probes, "shingle").select("doc_id", "item_id").distinct(), "hits")
    # Few documents hit an item, so the texts are filtered where they are read.
    hit = texts.join(size_checked_broadcast(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    found = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    return (hits.join(signatures.select("item_id", F.col("shingles").alias("item_shingles")), "item_id")
                .join(with_shingles(hit, lengths or [SHINGLE_WORDS]), "doc_id")
                .select("doc_id", "item_id", found.alias("containment"))
                .where(F.col("containment") >= threshold)
                .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without a ``doc_id`` stay."""
    return docs.join(leaked_items(docs, items, threshold).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with their number and the highest containment."""
    return (leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
            .groupBy("doc_id").agg(F.count("item_id").alias("n_items"), F.max("containment").alias("containment")))
