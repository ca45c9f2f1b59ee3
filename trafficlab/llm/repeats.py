"""Removing long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus fits in no task, so the corpus is first cut
into blocks that repeat together.  Every ``min_length`` window is assigned to
the smallest hash of the ``GRAM``-byte strings inside it; equal windows get an
equal string at an equal distance.  The windows of one such anchor lie side by
side and form a block of a few hundred bytes.

Equal blocks are counted, however often they occur, and one of them stands for
all.  Blocks that share an anchor but differ go to one task, which builds an
enhanced suffix array over them.  A stack scan of its common-prefix lengths
gives the tree of intervals; an interval whose suffixes are preceded by
different bytes is a maximal repeat, and all suffixes in it are its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.corpus import id_and_text, read, saved, text_slices, utf8_buffer

MIN_LENGTH = 400
GRAM = 128
# Longer texts are cut into pieces of this many window starts.
PIECE = 1 << 21
# Shorter texts are cut into blocks side by side, about this many bytes at a time: what a processor's cache can hold.
TEXT_BYTES = 1 << 17
# A suffix array covers about this many bytes, so that sorting it stays within a processor's cache.
ARRAY_BYTES = 30_000
# Anchors with more different blocks than this are compared window by window.
MAX_BLOCKS = 1_500

_PLACE = "doc_id long, start long, size int"
_BLOCK = f"{_PLACE}, gram long, hash1 long, hash2 long"


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes, where its smallest ``GRAM``-byte string is; and the strings' hashes.

    Order is by hash, and the first of equal strings counts.
    """
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < GRAM:
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        step *= 2
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    bits = np.uint64(PIECE.bit_length() + 1)
    keys = (mixed >> bits << bits) | np.arange(len(mixed), dtype=np.uint64)
    # Minimum over a sliding window: the end of one stretch and the start of the next.
    width = length - GRAM + 1
    full = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    full[:len(keys)] = keys
    stretches = full.reshape(-1, width)
    ahead = np.minimum.accumulate(stretches, axis=1).ravel()
    behind = np.minimum.accumulate(stretches[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - length + 1
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    return (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64), mixed


def _pieces(batches: Iterator[pa.RecordBatch], length: int):
    """``ids, bytes, edges, base``: texts side by side, or one part of a long text from ``base`` on."""
    for batch in text_slices(batches, TEXT_BYTES):
        data, edges = utf8_buffer(batch.column("text"))
        ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
        for base in range(0, max(len(data) - length + 1, 0), PIECE):
            part = data[base:base + PIECE + length - 1]
            yield (ids, part, edges, base) if len(ids) > 1 else (ids, part, np.array([0, len(part)]), base)
            if len(ids) > 1:
                break


def _cut(length: int):
    """A function from texts to their blocks: place, anchor string and content hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, edges, base in _pieces(batches, length):
            at, grams = anchors(data, length)
            starts = np.arange(len(at))
            text = np.searchsorted(edges, starts, "right") - 1
            inside = starts + length <= edges[text + 1]
            starts, at, text = starts[inside], at[inside], text[inside]
            if not len(starts):
                continue
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
            first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1] + length
            view = memoryview(np.ascontiguousarray(data))
            digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(view[a:b])
                                              for a, b in zip(first.tolist(), last.tolist())]), np.int64).reshape(-1, 2)
            yield pa.record_batch({
                "doc_id": pa.array(ids[text[new]]), "start": pa.array(first - edges[text[new]] + base),
                "size": pa.array((last - first).astype(np.int32)), "gram": pa.array(grams[at[new]].view(np.int64)),
                "hash1": pa.array(digests[:, 0].copy()), "hash2": pa.array(digests[:, 1].copy())})

    return run


def suffix_array(blocks: list[bytes], shortest: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, ends, order, common`` of the blocks laid side by side.

    ``text`` holds bytes plus one with a zero after every block, ``ends`` the
    zero that ends each position's block, ``order`` the positions by suffix,
    and ``common[i]`` the prefix length that suffixes ``i - 1`` and ``i`` share.
    Suffixes end with their block; those under ``shortest`` bytes are left out
    of ``order``.
    """
    sizes = np.array([len(block) + 1 for block in blocks])
    text = np.zeros(sizes.sum(), np.int64)
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    order = here = np.arange(len(text))
    text[here != ends] = np.frombuffer(b"".join(blocks), np.uint8).astype(np.int64) + 1
    # Ranks by the first ``step`` bytes.  As many of them as fit into a sort key give the ranks by a longer prefix.
    ranks, step, bits, count = text, 1, 9, 7
    levels = []
    while step < sizes.max():
        levels.append((step, count, ranks))
        key = ranks.astype(np.int64)
        for k in range(1, count):
            key = (key << bits) | ranks[np.minimum(here + k * step, ends)]
        order = np.argsort(key)
        ordered = key[order]
        ranks = np.empty(len(key), np.int32)
        ranks[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        step *= count
        bits = len(text).bit_length()
        count = 63 // bits
    order = order[ends[order] - order >= shortest]
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for step, count, ranks in reversed(levels):
        for _ in range(count - 1):
            room = np.minimum(ends[left] - left, ends[right] - right)
            move = np.where(ranks[left] == ranks[right], np.minimum(step, room), 0)
            common, left, right = common + move, left + move, right + move
    return text, ends, order, np.r_[0, common]


def maximal_repeats(text: np.ndarray, order: np.ndarray, common: np.ndarray,
                    length: int) -> Iterator[tuple[int, int, int]]:
    """``first, last, depth`` of every interval of suffixes that is a maximal repeat of at least ``length``.

    The suffixes ``order[first:last + 1]`` share ``depth`` bytes, no suffix
    outside shares as many, and not all are preceded by the same byte.  A block's
    first byte counts as preceded by a byte of its own.
    """
    before = np.where(order > 0, text[order - 1], 0)
    changes = np.cumsum(np.r_[0, (before[1:] != before[:-1]) | (before[1:] == 0)])
    deep = common >= length
    opens = np.flatnonzero(deep & ~np.r_[False, deep[:-1]]) - 1
    closes = np.flatnonzero(deep & ~np.r_[deep[1:], False])
    varied = changes[opens] != changes[closes]
    for first, last in zip(opens[varied].tolist(), closes[varied].tolist()):
        stack: list[tuple[int, int]] = []
        for at, depth in enumerate([*common[first + 1:last + 1].tolist(), 0], first):
            begin = at
            while stack and stack[-1][1] > depth:
                begin, reach = stack.pop()
                if changes[begin] != changes[at]:
                    yield begin, at, reach
            if depth and (not stack or stack[-1][1] < depth):
                stack.append((begin, depth))


def _repeats_in(blocks: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``block, start, end`` of the stretches that maximal repeats cover in each block."""
    text, ends, order, common = suffix_array(blocks, length)
    reach = np.zeros(len(text), np.int64)
    for first, last, depth in maximal_repeats(text, order, common, length):
        members = order[first:last + 1]
        reach[members] = np.maximum(reach[members], depth)
    starts = np.flatnonzero(reach)
    until = np.maximum.accumulate(starts + reach[starts]) if len(starts) else starts
    new = np.flatnonzero(np.r_[True, starts[1:] > until[:-1]]) if len(starts) else starts
    finish = until[np.r_[new[1:], len(starts)] - 1] if len(starts) else starts
    bounds = np.r_[-1, np.flatnonzero(text == 0)]
    block = np.searchsorted(bounds, starts[new], "left") - 1
    origin = bounds[block] + 1
    return block, starts[new] - origin, finish - origin


def _scan(length: int):
    """A function from blocks, sorted by anchor, to the repeated stretches in them."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        block, first, last = _repeats_in([row[3] for row in rows], length)
        return pa.record_batch({
            "doc_id": pa.array(np.array([row[1] for row in rows], np.int64)[block]),
            "start": pa.array(np.array([row[2] for row in rows], np.int64)[block] + first),
            "size": pa.array((last - first).astype(np.int32))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("gram", "doc_id", "start", "bytes"))):
                if held > ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield found(rows)

    return run


def _windows(length: int):
    """A function from blocks to the content hash of every window in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, block in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "start", "bytes"))):
                view, count = memoryview(block), len(block) - length + 1
                digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(view[i:i + length]) for i in range(count)]),
                                        np.int64).reshape(-1, 2)
                yield pa.record_batch({
                    "doc_id": pa.array(np.full(count, doc_id)), "start": pa.array(start + np.arange(count)),
                    "size": pa.array(np.full(count, length, np.int32)),
                    "hash1": pa.array(digests[:, 0].copy()), "hash2": pa.array(digests[:, 1].copy())})

    return run


def repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``doc_id, start, size``: byte stretches that together cover everything that repeats.

    A byte is covered when some string of ``min_length`` bytes around it starts
    anywhere else too, in the same document or another.  Stretches may overlap.
    ``min_length`` must be over 128.  ``doc_id`` must be unique here.
    """
    texts = id_and_text(docs)
    blocks = saved(texts.mapInArrow(_cut(min_length), _BLOCK), "blocks")
    content = ["gram", "hash1", "hash2"]
    place = F.struct("doc_id", "start", "size")
    different = saved(blocks.groupBy(*content).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")),
                      "different-blocks")
    shared = blocks.join(different.where("n > 1").select(*content), content).select("doc_id", "start", "size")

    per_anchor = different.groupBy("gram").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    wanted = (different.join(per_anchor, "gram").select("gram", "blocks", "first.*")
                       .groupBy("doc_id").agg(F.collect_list(F.struct("gram", "blocks", "start", "size")).alias("wanted")))
    contents = saved(
        texts.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(wanted, "doc_id")
             .select("doc_id", "bytes", F.explode("wanted").alias("w"))
             .select("doc_id", "w.gram", "w.blocks", "w.start",
                     F.substring(F.col("bytes"), (F.col("w.start") + 1).cast("int"), F.col("w.size")).alias("bytes")),
        "block-contents")
    partly = (contents.where(F.col("blocks") <= max_blocks).select("gram", "doc_id", "start", "bytes")
                      .repartition("gram").sortWithinPartitions("gram").mapInArrow(_scan(min_length), _PLACE))
    windows = (contents.where(F.col("blocks") > max_blocks).select("doc_id", "start", "bytes")
                       .mapInArrow(_windows(min_length), f"{_PLACE}, hash1 long, hash2 long"))
    twice = windows.groupBy("hash1", "hash2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    crowded = windows.join(twice, ["hash1", "hash2"]).select("doc_id", "start", "size")
    return shared.unionByName(partly).unionByName(crowded)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of texts with their stretches."""
    for batch in batches:
        rows = []
        for doc_id, data, spans in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "bytes", "spans"))):
            kept, end, removed, runs = [], 0, 0, 0
            for span in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
                if span[0] > end or not runs:
                    kept.append(data[end:span[0]])
                    runs += 1
                    end = span[0]
                removed += max(span[1] - end, 0)
                end = max(end, span[1])
            kept.append(data[end:])
            rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
        yield pa.record_batch({name: pa.array(values, kind) for name, kind, values in zip(
            ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"),
            (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), zip(*rows) if rows else [[]] * 5)})


def without_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text's bytes without those that repeat.

    Null and empty texts have no bytes.  ``kept`` is binary, as a removed
    stretch may end inside a character.
    """
    spans = (repeated_spans(docs, min_length).groupBy("doc_id", "start").agg(F.max("size").alias("size"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    texts = id_and_text(docs).select("doc_id", F.col("text").cast("binary").alias("bytes"))
    return (texts.join(spans, "doc_id", "left")
                 .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in 400-byte strings, and a digest of the rest."""
    return (without_repeats(read(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
