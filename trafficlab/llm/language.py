"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  For each bit a binary classifier
over hashed byte trigrams tells the languages with +1 from those with -1.  A
text is given the language whose codeword has the smallest loss against the
classifiers' outputs, where a bit counts by how well its classifier separated
the training texts; one wrong bit is outvoted by the others.  When the two best
codewords are nearly as good, the prediction is flagged as ambiguous.

The codewords always name a learned language.  Whether a text is in it is told
by its letter trigrams: a text that is far less likely in the language of its
codeword than labelled texts kept out of training are is in another language.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlab.llm.corpus import read, saved, text_slices, utf8_buffer

log = logging.getLogger(__name__)

# The classifiers are fitted on at most this many texts of each language.
TEXTS_PER_LANGUAGE = 1_000
TABLE_BITS = 16
UNKNOWN = "und"
# A text's surprise counts as if it had this many more letter trigrams of the usual kind, so that short texts vary less.
USUAL_TRIGRAMS = 30
# A foreign text is more surprising, by the margin, than this share of the kept-out texts that are given the same
# language, so wrong labels do no harm while they are fewer than the rest.
USUAL_SHARE = 0.9
# That share counts as at least this surprising (natural logarithms).
LEAST_SURPRISE, MARGIN = 2.0, 1.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram starting at every byte but the last two, with A-Z as a-z."""
    low = _LOWER[data].astype(np.uint32)
    mixed = low[:-2] * np.uint32(73856093) ^ low[1:-1] * np.uint32(19349663) ^ low[2:] * np.uint32(83492791)
    return (mixed * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of +1 and -1, one per row.

    Up to seven languages get every possible two-way split of the languages;
    more get random splits, about ten bits per doubling.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]).T
    rng = np.random.default_rng(seed)
    columns: set[tuple[int, ...]] = set()
    while len(columns) < int(10 * np.ceil(np.log2(n))):
        column = rng.choice((-1, 1), n)
        if abs(column.sum()) < n:
            columns.add(tuple(column * column[0]))
    return np.array(sorted(columns)).T


class LanguageModel:
    """Codewords and one table of trigram weights per bit.

    ``counts`` has a row of trigram counts for each language.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        plus, minus = (self.codes > 0).astype(float), (self.codes < 0).astype(float)
        self.weights = np.stack(
            [np.log(plus[:, j] @ shares / max(plus[:, j].sum(), 1) + 1e-12)
             - np.log(minus[:, j] @ shares / max(minus[:, j].sum(), 1) + 1e-12)
             for j in range(self.codes.shape[1])], 1).astype(np.float32)
        self.rarity = -np.log(shares).astype(np.float32)
        self.trust = np.full(self.codes.shape[1], 1 / self.codes.shape[1])
        self.usual = 0.0

    def calibrate(self, right: np.ndarray, rarities: np.ndarray) -> None:
        """Weigh each bit by the share of training texts it got ``right``; set the usual rarity of a text's trigrams."""
        if len(self.languages) > 1:
            right = right.clip(0.5, 0.999)
            trust = np.log(right / (1 - right)) + 1e-6
            self.trust = trust / trust.sum()
        self.usual = float(np.median(rarities)) if len(rarities) else 0.0

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, score from 0 to 1 and ambiguity for every row of bit outputs."""
        loss = np.logaddexp(0, -outputs[:, None, :] * self.codes[None]) @ self.trust
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        score = 1 / odds.sum(1)
        near = np.sort(odds, 1)[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))
        return loss.argmin(1), score, near > 0.8

    def outputs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Damped log odds of every bit for each of the texts in a UTF-8 buffer."""
        found = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        sizes = np.diff(offsets) - 2
        full = np.flatnonzero(sizes > 0)
        if len(full):
            grams = trigrams(data)
            # A text's trigrams end two bytes before the next text starts.
            edges = np.stack([offsets[full], offsets[full] + sizes[full]], 1).ravel()
            sums = np.add.reduceat(np.vstack([self.weights[grams], np.zeros((1, self.weights.shape[1]), np.float32)]),
                                   edges, axis=0, dtype=np.float64)[::2]
            found[full] = sums / np.sqrt(sizes[full])[:, None]
        return found

    def letter_sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of each text's codeword, the summed rarity in it of the text's letter trigrams, and their number."""
        best, _, _ = self.decode(self.outputs(data, offsets))
        rarity, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        sizes = np.diff(offsets) - 2
        full = np.flatnonzero(sizes > 0)
        if len(full):
            low = _LOWER[data]
            letter = ((low >= 97) & (low <= 122)) | (low >= 128)
            inside = letter[:-2] & letter[1:-1] & letter[2:]
            spoken = np.repeat(best, np.diff(offsets))[:-2]
            edges = np.stack([offsets[full], offsets[full] + sizes[full]], 1).ravel()
            per_text = lambda values: np.add.reduceat(np.append(values, np.float32(0)), edges, dtype=np.float64)[::2]
            count[full] = per_text(inside.astype(np.float32))
            rarity[full] = per_text(self.rarity[spoken, trigrams(data)] * inside)
        return best.astype(np.int32), rarity, count

    def surprise(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codeword's language, and how much rarer than usual a text's trigrams are in it (a mean of logarithms)."""
        best, rarity, count = self.letter_sums(data, offsets)
        return best, (rarity - self.usual * count) / (count + USUAL_TRIGRAMS)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: the checksum of its id leaves remainder 2."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_texts(docs: DataFrame) -> DataFrame:
    """``lang, text`` of at most ``TEXTS_PER_LANGUAGE`` labelled documents of each language that are not held out.

    A share of each language is drawn by the hash of ``doc_id``, somewhat more
    than needed, so that ranking them never meets a whole language.  Rows that
    repeat a ``doc_id`` are one document, with the smallest of their texts.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
                        & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    # One row for each language.
    share = F.lit(1.5 * TEXTS_PER_LANGUAGE) / F.approx_count_distinct("doc_id")
    shares = usable.groupBy("lang").agg(share.alias("share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id"))
    chosen = (usable.select("lang", "doc_id").join(F.broadcast(shares), "lang").where(draw < F.col("share"))
                    .distinct().withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE))
    return (usable.join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"], "left_semi")
                  .groupBy("lang", "doc_id").agg(F.min("text").alias("text")).select("lang", "text"))


def train(docs: DataFrame) -> LanguageModel:
    """Fit the model on the whole texts of a bounded sample of labelled documents.

    Trigrams are counted in tasks; only the counts of each language come back.
    """
    texts = saved(training_texts(docs), "training-texts")
    languages = [row.lang for row in texts.select("lang").distinct().orderBy("lang").collect()]
    places = {language: place for place, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8_buffer(batch.column("text"))
            found: dict[int, np.ndarray] = {}
            for language, start, end in zip(batch.column("lang").to_pylist(), offsets, offsets[1:]):
                if end - start > 2:
                    counts = found.setdefault(places[language], np.zeros(1 << TABLE_BITS, np.int64))
                    counts += np.bincount(trigrams(data[start:end]), minlength=1 << TABLE_BITS)
            for place, counts in found.items():
                grams = np.flatnonzero(counts)
                yield pa.record_batch({"place": pa.array(np.full(len(grams), place, np.int32)),
                                       "gram": pa.array(grams.astype(np.int32)), "n": pa.array(counts[grams])})

    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    found = (texts.mapInArrow(count, "place int, gram int, n long")
                  .groupBy("place", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts[found["place"].to_numpy(), found["gram"].to_numpy()] = found["n"].to_numpy()
    model = LanguageModel(languages, counts)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buffer = utf8_buffer(batch.column("text"))
            codes = model.codes[[places[language] for language in batch.column("lang").to_pylist()]]
            _, rarity, letters = model.letter_sums(*buffer)
            yield pa.record_batch({
                "right": pa.array([(np.sign(model.outputs(*buffer)) == codes).sum(0)], pa.list_(pa.int64())),
                "texts": pa.array([len(codes)], pa.int64()),
                "rarities": pa.array([rarity[letters > 0] / letters[letters > 0]], pa.list_(pa.float64()))})

    # One number for each training text, and one for each bit of a codeword.
    judged = texts.mapInArrow(judge, "right array<long>, texts long, rarities array<double>").collect()
    if judged:
        model.calibrate(np.sum([row.right for row in judged], 0) / sum(row.texts for row in judged),
                        np.concatenate([row.rarities for row in judged]))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` from the whole text of every document.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when the model knows no language.  Rows that repeat a
    ``doc_id`` are predicted each.
    """
    texts = (docs.where(F.col("doc_id").isNotNull())
                 .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                 .withColumn("lettered", F.col("text").rlike(r"\p{L}")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in text_slices(batches):
            lettered = np.array(batch.column("lettered").to_pylist(), bool)
            if model.languages:
                best, score, near = model.decode(model.outputs(*utf8_buffer(batch.column("text"))))
            else:
                lettered[:] = False
                best, score, near = np.zeros(len(lettered), int), np.zeros(len(lettered)), lettered
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(names[np.where(lettered, best, -1)], pa.string()),
                "score": pa.array(np.where(lettered, score, 0.0)), "ambiguous": pa.array(near & lettered)})

    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def surprises(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, kept_out, best, surprise`` of every text with a letter.

    ``kept_out`` texts are labelled but not trained on; ``best`` is the number of the language that ``identify`` gives.
    """
    texts = (docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
                 .select("doc_id", "text", (F.col("lang").isNotNull() & held_out(F.col("doc_id"))).alias("kept_out")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            best, surprise = model.surprise(*utf8_buffer(batch.column("text")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept_out": batch.column("kept_out"),
                                   "best": pa.array(best), "surprise": pa.array(surprise)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, kept_out boolean, best int, surprise double")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents in no learned language, and without rows that have no ``doc_id``.

    A text without a letter is in no language.  Any other is given a language by
    its codeword, and goes when it is more surprising in it, by a margin, than
    ``USUAL_SHARE`` of the labelled texts kept out of training that are given the
    same.  Without any label nothing is known about languages: then every text
    with a letter stays, with a warning.
    """
    model = train(docs)
    if not model.languages:
        log.warning("No document has a text and a language label: only texts without a letter are dropped")
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = saved(surprises(docs, model), "surprises")
    # One row for each language.
    limits = (found.where("kept_out").groupBy("best")
                   .agg(F.percentile_approx("surprise", USUAL_SHARE, 10_000).alias("usual")))
    limit = F.greatest(F.coalesce("usual", F.lit(LEAST_SURPRISE)), F.lit(LEAST_SURPRISE)) + MARGIN
    known = found.join(F.broadcast(limits), "best", "left").where(F.col("surprise") <= limit)
    return docs.join(known.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, data_dir, "documents")
    return (identify(docs, train(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous"))
