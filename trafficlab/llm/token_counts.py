"""Token counts of documents without their token ids.

A text is cut where a byte-level tokenizer never joins pre-tokens.  The distinct
pieces of a block of documents are tokenized once each, their lengths are joined
to the pieces of every document by number, and a document's count is their sum.
No id leaves the tokenizer's step, and no row leaves its task, so neither a
piece that every document has nor a very busy source makes any task larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import id_and_text, read, tokenizer_path
from trafficlab.llm.pretokens import byte_level_pieces, shared_encoder, text_blocks


def _counter(definition: str):
    """A function from documents to their numbers of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for block in text_blocks(batches):
            counts = encoder.counts(byte_level_pieces(block.column("text")))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "n_bytes": block.column("n_bytes"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    return run


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``definition`` is the JSON text of a byte-level tokenizer.  Counts are the
    library's for the whole text, without added special tokens.  Empty and null
    texts have 0 tokens.  Rows that repeat a ``doc_id`` are counted each.
    ``over_limit`` tells whether the document has more than ``limit`` tokens.
    """
    texts = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return (texts.mapInArrow(_counter(definition), "doc_id long, n_bytes long, n_tokens long")
                 .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        return count_tokens(read(spark, data_dir, "documents"), file.read())
