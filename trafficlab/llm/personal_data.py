"""Finding personal data and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  They are the protected entities.  A word may reveal an entity even
when the entity itself is masked: if most documents with the word also show the
entity, anywhere in the text, reading the word is nearly as good as reading the
entity.  Over the whole corpus this is measured as the share of the entity's
information that the word carries,

    log(P(entity | word) / P(entity)) / log(1 / P(entity)),

with ``P(entity) = n(entity) / N`` for ``N`` documents, ``n`` counting documents, and

    P(entity | word) = (n(word, entity) + P(entity)) / (n(word) + 1),

as if one more document had the word and showed the entity as often as any
other.  This tempers what a few documents say, so entities and words of a single
document are scored like all others: a word that hardly any other document has
points to its document, and so to whoever is named there.  Words that carry more
than the threshold are marked too, at every place in the documents with that entity.

Everything here is built from SQL functions, so it runs inside Spark's own
execution without a Python process.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import free_name, id_and_text, let, read, saved

KINDS = ["email", "ip", "card", "phone"]
THRESHOLD = 0.8

# Control characters that mark matches; a text's own are replaced first.
_EDGE, _JOINT, _OTHER = "\x01", "\x02", "\x03"

# A match can only start where a run of its characters starts or the last match
# ended.  Saying so keeps long runs without a match from being tried at every character.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = rf"(?<![0-9{_JOINT}])[0-9](?:{_JOINT}?[0-9]){{13,18}}+(?![0-9{_JOINT}])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# The start and the end of a text are borders of words too.
WORD = r"(?<!\p{L})\p{L}{3,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

_SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Array of ``start, end, value`` of the pattern's ``wanted`` matches, in characters from 0."""
    parts = F.split(F.regexp_replace(text, pattern, f"{_EDGE}$0{_EDGE}"), _EDGE)
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~seen["hit"]).alias("hit"),
                        F.when(seen["hit"] & wanted(part), F.array_append(seen["found"], span)).otherwise(seen["found"]).alias("found"))

    return F.aggregate(parts, begin, step, lambda seen: seen["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _named(found: Column, kind: str) -> Column:
    """The matches as ``start, rank, end, kind, entity``; numbers count by their digits, other entities in any case."""
    name = F.lower if kind in ("email", "ip") else _digits
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
        F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), name(m["value"])).alias("entity")))


def _entities(text: Column) -> Column:
    """Array of ``start, rank, end, kind, entity`` of all valid entities, in that order."""
    none = F.array().cast(f"array<{_SPAN}>")
    if_has = lambda sign, found: F.when(F.contains(text, F.lit(sign)), found).otherwise(none)
    joined = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", _JOINT)
    found = {
        "email": if_has("@", matches(text, EMAIL)),
        "ip": F.filter(matches(text, IP), lambda m: m["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(matches(joined, CARD), lambda m: F.call_function("luhn_check", _digits(m["value"]))),
        "phone": if_has("+", F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(10, 15)))}
    named = [_named(spans, kind) for kind, spans in found.items()]
    return F.array_sort(F.concat(*named))


def _without_entities(text: Column, entities: Column) -> Column:
    """The text with every character of an entity replaced, so that all other characters keep their places."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(seen: Column, entity: Column) -> Column:
        start, end = F.greatest(entity["start"], seen["at"]), F.greatest(entity["end"], seen["at"])
        return F.struct(end.alias("at"), F.concat(seen["kept"], F.array(
            F.substring(text, seen["at"] + 1, start - seen["at"]), F.repeat(F.lit(_OTHER), end - start))).alias("kept"))

    return F.aggregate(entities, begin, step, lambda seen: F.concat(
        F.array_join(seen["kept"], ""), F.substring(text, seen["at"] + 1, F.length(text))))


def _words(text: Column) -> Column:
    """Hashes of the different words of three letters or more, in any case."""
    long = F.filter(F.split(F.lower(text), r"\P{L}+"), lambda word: F.length(word) >= 3)
    return F.array_distinct(F.transform(long, lambda word: F.xxhash64(word)))


def _carried(both: Column, total: Column) -> Column:
    """Share of an entity's information that a word carries when they share ``both`` documents."""
    share = F.col("with_entity") / total
    return F.log((both + share) / (F.col("with_word") + 1) / share) / -F.log(share)


def _revealing(found: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``doc_id, revealing``: hashes of the document's words that carry more than ``threshold`` of one of its entities.

    Entities that stand in the same documents share all their counts, so each
    such set of documents is scored once, however many entities it has.  Words
    too common to pass even if they stood beside every mention go before any pairing.
    """
    total = F.lit(float(max(texts.count(), 1)))
    mentions = found.select("doc_id", F.explode("entities.entity").alias("entity")).distinct()
    entities = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"),
                                              F.bit_xor(F.xxhash64("doc_id")).alias("places"))
    entities = (mentions.join(entities.where(F.col("with_entity") < total), "entity")
                        .select("doc_id", "places", "with_entity").distinct())
    counts = (texts.select(F.explode(_words(F.col("text"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("with_word")))
    words = found.select("doc_id", F.explode(_words(F.col("rest"))).alias("word")).distinct().join(counts, "word")
    pairs = saved(words.join(entities, "doc_id")
                       .where(_carried(F.least("with_word", "with_entity"), total) > threshold), "words-and-entities")
    same = ["places", "with_entity", "word", "with_word"]
    passed = (pairs.groupBy(*same).agg(F.count(F.lit(1)).alias("both"))
                   .where(_carried(F.col("both"), total) > threshold))
    return pairs.join(passed, same, "left_semi").groupBy("doc_id").agg(F.collect_set("word").alias("revealing"))


def personal_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, entities, words``: the personal data in every text and the words that reveal it.

    ``entities`` holds ``start, rank, end, kind``, ``words`` holds ``start,
    end``; places count characters from 0 and exclude the end.  A null or empty
    text has neither.  Rows that repeat a ``doc_id`` give a row each, and each
    is searched for the revealing words of all of them.
    """
    own = F.translate("text", _EDGE + _JOINT, _OTHER + _OTHER)
    texts = id_and_text(docs).withColumn("text", own)
    text = F.col("text")
    found = saved(texts.select("doc_id", let(_entities(text), lambda entities: F.struct(
        entities.alias("entities"),
        F.when(F.size(entities) > 0, _without_entities(text, entities)).alias("rest"))).alias("found")),
        "entities").select("doc_id", "found.*")
    revealing = saved(_revealing(found.where(F.col("rest").isNotNull()), texts, threshold), "revealing")
    words = F.when(F.col("revealing").isNotNull(), F.transform(
        matches(F.col("rest"), WORD, lambda word: F.array_contains("revealing", F.xxhash64(F.lower(word)))),
        lambda word: F.struct(word["start"].alias("start"), word["end"].alias("end"))))
    return (found.join(revealing, "doc_id", "left")
                 .select("doc_id", "entities",
                         F.coalesce(words, F.array().cast("array<struct<start:int,end:int>>")).alias("words")))


def sanitised(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with each entity generalised to its kind, as in ``[email]``, and revealing words removed.

    Where entities overlap, the first one stands for both.  Rows without a
    ``doc_id`` go, and ``doc_id`` must be unique.
    """
    found = free_name(docs, "spans")
    spans = personal_spans(docs, threshold).select("doc_id", F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"),
                                                   F.concat(F.lit("["), e["kind"], F.lit("]")).alias("label"))),
        F.transform("words", lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"),
                                                F.lit("").alias("label"))))).alias(found))
    text = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    step = lambda seen, span: F.when(span["start"] < seen["at"], F.struct(
        F.greatest(seen["at"], span["end"]).alias("at"), seen["kept"].alias("kept"))).otherwise(F.struct(
            span["end"].alias("at"), F.concat(seen["kept"], F.array(
                F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), span["label"])).alias("kept")))
    cleaned = F.aggregate(found, begin, step, lambda seen: F.concat(
        F.array_join(seen["kept"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
    return docs.join(spans, "doc_id").withColumn("text", cleaned).select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its personal data by kind and place, and the words that reveal it."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    words = F.transform("words", lambda w: F.struct(
        w["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), w["end"].alias("end"), F.lit("word").alias("kind")))
    entities = F.transform("entities", lambda e: F.struct(
        e["start"].alias("start"), e["rank"].alias("rank"), e["end"].alias("end"), e["kind"].alias("kind")))
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_spans(read(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(written(entities), 256).alias("base_sha256"),
        written(F.array_sort(F.concat(entities, words))).alias("spans"))
