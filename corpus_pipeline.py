"""Preparing a corpus for language-model training, from raw documents to token ids.

Every stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last one returns the encoded documents.
The stages' results are written as Parquet and read again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.llm.corpus import read, saved, tokenizer_path
from trafficlab.llm.decontamination import without_leaks
from trafficlab.llm.language import in_known_languages
from trafficlab.llm.lines import without_repeated_lines
from trafficlab.llm.pieces import encode_documents
from trafficlab.llm.similar import one_of_each_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in a language that no label names, and those without a letter."""
    return in_known_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of the corpus, exactly or but for one word."""
    return without_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_leaks(docs, read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids and check each by decoding it."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
