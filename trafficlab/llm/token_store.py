"""Token ids of a corpus in a compact file format with access to single documents.

A store is a folder with two Parquet tables:

``dictionary``
    one row: the hash and the bytes of a zstandard dictionary trained on
    serialized id arrays;
``blocks``
    runs of documents in ascending ``doc_id`` order.  ``data`` holds one
    zstandard frame per document, each compressed on its own with the shared
    dictionary, back to back.  ``doc_ids`` and ``offsets`` are the index:
    document ``i`` of the block is ``data[offsets[i]:offsets[i + 1]]``.
    ``part`` and ``block`` give the order, ``first_doc`` and ``last_doc`` the
    range, ``dictionary_hash`` the dictionary that the frames need,
    ``n_tokens`` the ids in the block and ``before`` those in the part's
    earlier blocks.

Ids are little-endian unsigned 32-bit integers.  To read one document, the scan
skips row groups by ``first_doc`` and ``last_doc``, then one frame is cut out
and decompressed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlab.llm.corpus import id_and_text, read, tokenizer_path
from trafficlab.llm.pretokens import PieceEncoder, shared_encoder, spaceless_pieces, text_blocks
from trafficlab.session import work_path

# The dictionary is trained on about this many documents, and on at most this
# many ids of each; neither bound touches what is stored.
SAMPLE_DOCS = 1_000
SAMPLE_IDS = 2_048
DICTIONARY_BYTES = 64_000
# A block is closed at this many compressed bytes.
BLOCK_BYTES = 1_000_000

_BLOCKS = ("part int, block int, first_doc long, last_doc long, dictionary_hash string, "
           "n_tokens long, before long, doc_ids binary, offsets binary, data binary")


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A zstandard dictionary from a bounded sample of the documents' id arrays.

    Too few or too short samples to train on give an empty dictionary, which
    compresses each document by itself.
    """
    count = docs.count()
    share = min(1.0, SAMPLE_DOCS / max(count, 1))
    highest = min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)  # of the hash's whole range
    sample = (docs.where(F.xxhash64("doc_id") <= highest)
                  .select(F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")).limit(2 * SAMPLE_DOCS))
    texts = pa.array([row.text for row in sample.collect()], pa.string())
    arrays = [np.append(ids, end_id).astype("<u4")[:SAMPLE_IDS].tobytes()
              for ids in PieceEncoder(definition).encode(spaceless_pieces(texts))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _block_writer(definition: str, dictionary: bytes, digest: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, block = TaskContext.get().partitionId(), 0
        ids, frames, size, tokens, before = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_doc": ids[0], "last_doc": ids[-1],
                "dictionary_hash": digest, "n_tokens": tokens, "before": before,
                "doc_ids": np.array(ids, "<i8").tobytes(),
                "offsets": np.cumsum([0, *map(len, frames)]).astype("<i8").tobytes(), "data": b"".join(frames)}],
                schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()),
                                  ("last_doc", pa.int64()), ("dictionary_hash", pa.string()),
                                  ("n_tokens", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.binary()),
                                  ("offsets", pa.binary()), ("data", pa.binary())]))

        for batch in text_blocks(batches):
            codes = encoder.encode(spaceless_pieces(batch.column("text")))
            for doc_id, code in zip(batch.column("doc_id").to_pylist(), codes):
                frame = packer.compress(np.append(code, end_id).astype("<u4").tobytes())
                ids.append(doc_id)
                frames.append(frame)
                size += len(frame)
                tokens += len(code) + 1
                if size >= BLOCK_BYTES:
                    yield closed()
                    block, before = block + 1, before + tokens
                    ids, frames, size, tokens = [], [], 0, 0
        if ids:
            yield closed()

    return run


def write_store(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write a new token store at ``path``.

    ``definition`` is the JSON text of a tokenizer that drops white space
    between words; ``end_id`` closes every document.  An empty or null text
    becomes the end id alone.  Rows that repeat a ``doc_id`` are stored each.
    The texts are dealt into ranges of ``doc_id``, so every task writes one
    sorted run and no task sees the whole order.
    """
    texts = id_and_text(docs)
    dictionary = train_dictionary(texts, definition, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
          .mapInArrow(_block_writer(definition, dictionary, digest, end_id), _BLOCKS)
          .write.parquet(f"{path}/blocks"))
    (spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary")
          .coalesce(1).write.parquet(f"{path}/dictionary"))


def _frames(dictionaries: dict[str, bytes], digest_only: bool):
    """A function from blocks to documents: their ids, or only the ids' number and checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
                   for name, raw in dictionaries.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                doc_ids, offsets = np.frombuffer(get("doc_ids"), "<i8"), np.frombuffer(get("offsets"), "<i8")
                data, reader = memoryview(get("data")), readers[get("dictionary_hash")]
                ids = [reader.decompress(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                out = {"part": pa.array(np.full(len(ids), get("part"), np.int32)), "doc_id": pa.array(doc_ids),
                       "start": pa.array(get("first_token") + np.cumsum(sizes) - sizes), "n_tokens": pa.array(sizes)}
                if digest_only:
                    out["ids_crc32"] = pa.array([zlib.crc32(x) for x in ids], pa.int64())
                else:
                    out["ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int64) for x in ids],
                                          pa.list_(pa.int64()))
                yield pa.record_batch(out)

    return run


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None,
               digest_only: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` of the stored documents.

    ``start`` counts the ids of all documents before it.  With ``digest_only``
    the column ``ids_crc32`` (checksum of the stored ids) replaces ``ids``.
    ``doc_ids`` reads only the blocks that can hold those documents.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionaries = {r.dictionary_hash: bytes(r.dictionary)
                    for r in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row per task of the writer, so the running total stays small however long the corpus is.
    so_far = F.sum("tokens").over(Window.orderBy("part"))
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
                   .select("part", (so_far - F.col("tokens")).alias("part_start")))
    if doc_ids is not None:
        blocks = blocks.where(reduce(or_, [F.lit(i).between(F.col("first_doc"), F.col("last_doc")) for i in doc_ids],
                                     F.lit(False)))
    kind = "ids_crc32 long" if digest_only else "ids array<long>"
    found = (blocks.join(F.broadcast(parts), "part")
                   .withColumn("first_token", F.col("before") + F.col("part_start"))
                   .mapInArrow(_frames(dictionaries, digest_only),
                               f"part int, doc_id long, start long, n_tokens long, {kind}")
                   .drop("part"))
    return found if doc_ids is None else found.where(F.col("doc_id").isin(doc_ids))


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store of all documents and report each document as read back from it."""
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = work_path(spark, "token-store")
    write_store(read(spark, data_dir, "documents"), path, definition, end_id=2)
    return read_store(spark, path, digest_only=True)
