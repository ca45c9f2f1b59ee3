"""Removing lines that repeat, exactly or but for one word, across a corpus.

The first occurrence of a line, by ``doc_id`` and then line number, stays; every
later line that equals it or lies within one word of it goes.  One word may be
replaced, inserted or deleted, and only in lines of at least ten words, so that
short lines are removed only when they are equal.

Near repeats are found by their deletion neighbourhoods: each line emits one
hashed key per word, the line without that word, and lines with an equal key
differ in one word at most.  Every group of equal keys is reduced to its
earliest line, so a template that fills a third of the corpus costs one row per
line and word, not one per pair.  Only lines that share a long start or end with
a different line emit keys: one edit always leaves one of the two untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlab.llm.corpus import free_name, id_and_text, let, read, saved

MIN_WORDS = 10


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of every line that has a visible character."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
                .withColumn("line", F.trim("line")).where(F.col("line") != ""))


def _part_keys(words: Column) -> Column:
    """Hashes of the line's first and last ``q`` words, with ``q`` a power of two between a quarter and half of it.

    A line also emits the ``q`` of a line one word shorter, so that lines whose
    lengths differ by one share a ``q``.  Lines of fewer than ``MIN_WORDS`` words have no keys.
    """
    half = lambda n: F.pow(F.lit(2), F.floor(F.log2(n)) - 1).cast("int")
    sizes = F.array_distinct(F.array(half(F.size(words)), half(F.size(words) - 1)))
    return F.when(F.size(words) >= MIN_WORDS, F.flatten(F.transform(sizes, lambda q: F.array(
        F.xxhash64(F.lit("start"), q, F.slice(words, 1, q)), F.xxhash64(F.lit("end"), q, F.slice(words, -q, q))))))


def _near_candidates(distinct: DataFrame) -> DataFrame:
    """Places of the distinct lines that share a long start or end with another one."""
    keys = distinct.where(F.col("parts").isNotNull()).select("doc_id", "line_no", F.explode("parts").alias("part"))
    shared = keys.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(shared, "part", "left_semi").select("doc_id", "line_no").distinct()


def _deletion_keys(lines: DataFrame) -> DataFrame:
    """``doc_id, line_no, key, replaced, whole``: each line without one of its words, as a hash.

    The hash of a word sequence is a sum of hashes of (word, position), so all
    variants of a line follow from running sums over its words.  A variant is
    emitted twice: with the missing word's position as ``slot``, to meet lines
    that have another word there, and with slot -1, to meet whole lines that
    are one word shorter.  Every line also emits itself as a whole.
    """
    term = lambda seed, at: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "word", at), 24)
    line = Window.partitionBy("doc_id", "line_no")
    upto = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = lines.select("doc_id", "line_no", F.size("words").alias("length"),
                         F.posexplode("words").alias("at", "word"))
    # Words before the missing one keep their positions, words after it move up by one.
    sums = words.select(
        "doc_id", "line_no", "length", "at",
        *[(F.sum(term(seed, F.col("at"))).over(upto) - term(seed, F.col("at"))
           + F.sum(term(seed, F.col("at") - 1)).over(line)
           - F.sum(term(seed, F.col("at") - 1)).over(upto)).alias(f"rest{seed}") for seed in (1, 2)],
        *[F.sum(term(seed, F.col("at"))).over(line).alias(f"all{seed}") for seed in (1, 2)])
    key = lambda length, sums_of, slot, replaced, whole: F.struct(
        F.xxhash64(length, f"{sums_of}1", f"{sums_of}2", slot).alias("key"),
        F.lit(replaced).alias("replaced"), F.lit(whole).alias("whole"))
    variants = [key(F.col("length"), "rest", F.col("at"), True, False),
                key(F.col("length") - 1, "rest", F.lit(-1), False, False)]
    whole = key(F.col("length"), "all", F.lit(-1), False, True)
    return (sums.select("doc_id", "line_no", F.explode(
                F.when(F.col("at") == 0, F.array(*variants, whole)).otherwise(F.array(*variants))).alias("key"))
                .select("doc_id", "line_no", "key.*"))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays become equal by replacing, inserting or deleting at most one word."""
    long, short = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differ = F.zip_with(long, short, lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differ, True).cast("int")
    rest = F.slice(long, at + 1, F.size(long))
    return ((F.size(long) - F.size(short) <= 1)
            & ((at == 0) | F.when(F.size(long) == F.size(short), rest == F.slice(short, at + 1, F.size(short)))
                            .otherwise(rest == F.slice(short, at, F.size(short)))))


def _near_repeats(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Places of distinct lines that lie within one word of an earlier line."""
    places = _near_candidates(distinct).groupBy("doc_id").agg(F.collect_list("line_no").alias("wanted"))
    split = (texts.join(places, "doc_id")
                  .select("doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
                  .where(F.array_contains("wanted", F.col("line_no")))
                  .select("doc_id", "line_no", F.split(F.trim("line"), " ").alias("words")))
    lines = saved(split, "near-lines")
    keys = saved(_deletion_keys(lines), "deletion-keys")
    place = F.struct("doc_id", "line_no")
    groups = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"),
                                    F.min(F.when(F.col("whole"), place)).alias("first_whole"),
                                    F.min(F.when(~F.col("whole"), place)).alias("first_variant"))
                  .where("n > 1"))
    earlier = (F.when(F.col("replaced"), F.col("first"))
                .when(F.col("whole"), F.col("first_variant")).otherwise(F.col("first_whole")))
    pairs = (keys.join(groups, "key").withColumn("earlier", earlier).where(F.col("earlier") < place)
                 .select("doc_id", "line_no", "earlier").distinct())
    sources = lines.select(place.alias("earlier"), F.col("words").alias("earlier_words"))
    return (pairs.join(lines, ["doc_id", "line_no"]).join(sources, "earlier")
                 .where(_one_word_apart(F.col("words"), F.col("earlier_words")))
                 .select("doc_id", "line_no").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, repeats``: the numbers (from 0) of each document's lines that repeat an earlier one.

    Documents without such lines have no row.  Lines are compared without
    leading and trailing spaces; lines without a visible character never
    repeat.  Rows that share a ``doc_id`` are one document, of which equal
    line numbers count as one place.
    """
    texts = id_and_text(docs)
    distinct = saved(
        _lines(texts).select("doc_id", "line_no", F.xxhash64("line").alias("hash1"),
                             F.xxhash64(F.lit("line"), "line").alias("hash2"),
                             let(F.split("line", " "), _part_keys).alias("parts")),
        "line-hashes")
    same = ["hash1", "hash2"]
    firsts = distinct.groupBy(*same).agg(F.min(F.struct("doc_id", "line_no", "parts")).alias("first"),
                                         F.count(F.lit(1)).alias("n"))
    repeats = (distinct.join(firsts.where("n > 1"), same)
                       .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("line_no") != F.col("first.line_no")))
                       .select("doc_id", "line_no"))
    near = _near_repeats(texts, firsts.select("first.*"))
    return repeats.unionByName(near).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("repeats"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all columns stay.

    A document that had text and loses its last line with a visible character
    is left out.
    """
    gone = free_name(docs, "repeats")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(gone, at)), "\n")
    return (docs.join(repeated_lines(docs).withColumnRenamed("repeats", gone), "doc_id", "left")
                .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept))
                .where(F.col(gone).isNull() | (F.trim("text") != "")).select(*docs.columns))


def document_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus, exactly or but for one word."""
    return repeated_lines(read(spark, data_dir, "documents")).withColumn("n_repeats", F.size("repeats"))
