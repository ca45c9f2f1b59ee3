"""Exact Jaccard similarity join of documents on their five-word shingles.

Jaccard distance is a metric, so a corpus can be cut into the regions of pivot
documents and joined region by region.  Unrelated documents all lie at distance
1 from each other, where distance alone would copy every document into every
region.  Pivots are therefore tied to shingles:

1. Shingles are put into one order for the whole corpus, frequent ones last.
   Two linked documents share a known number of shingles among their first
   ones.  The smallest document with a shingle is its pivot, and a document
   belongs to the regions of the pivots that it shares enough shingles with;
   documents near a border thus stand in several regions.
2. Each region is dealt into chunks, which all get the region's pivot.  A chunk
   is joined exactly by a sweep of pivots: two documents whose distances to a
   common pivot differ by more than the threshold cannot be linked, and two
   that are already connected need not be compared.
3. What does not belong to the pivot's own group in its chunk is compared with
   the other chunks of the region.

Documents with equal shingle sets count once from the start, however many there
are, and no step emits the pairs of a group: links form stars.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.llm.components import connected_groups
from trafficlab.llm.corpus import id_and_text, read, saved, text_slices, utf8_buffer
from trafficlab.operators.joins import size_checked_broadcast

WORDS = 5
PERCENT = 75
# A shingle found in more than this share of the documents counts as frequent.
# At most the mean set size divided by the share can be, which bounds the list.
FREQUENT = 1 / 1000
# Shingles that one task handles at a time.
BUCKET_KEYS = 1_000_000
CHUNK_SHINGLES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_ODD = np.random.default_rng(6).integers(1, 2**63, WORDS + 1, np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, 0x9E3779B97F4A7C15, np.uint64))


def shingle_sets(data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text in a UTF-8 buffer.

    Words are runs of other bytes than white space, with A-Z as a-z.  A text of
    fewer than five words is one shingle, one without words has none.
    """
    inside = ~_SPACE[data]
    opening = inside.copy()
    opening[1:] &= ~inside[:-1]
    cuts = edges[1:-1][edges[1:-1] < len(data)]
    opening[cuts] = inside[cuts]
    starts = np.flatnonzero(opening)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(edges) - 1)
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    lengths = np.diff(np.r_[first, len(letters)])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    words = _mixed(np.add.reduceat(_CODES[_LOWER[data[letters]]] * _powers(int(lengths.max()))[place], first))
    bounds = np.searchsorted(starts, edges)
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        runs += words[k:k + len(runs)] * _ODD[k]
    runs = _mixed(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            short = (words[a:b] * _ODD[:b - a]).sum(dtype=np.uint64, keepdims=True) + _ODD[WORDS:] * np.uint64(b - a)
            sets.append(_mixed(short) if b > a else np.zeros(0, np.uint64))
    return sets


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in text_slices(batches):
        yield batch, shingle_sets(*utf8_buffer(batch.column("text")))


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n_shingles, set_id`` of every text."""
    for batch, sets in _with_sets(batches):
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                               "set_id": pa.array([_set_id(s) for s in sets], pa.int64())})


def _common_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, n`` for the shingles that may be frequent, counted over all texts of a block."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        often = n >= max(2, len(held) * FREQUENT / 2)
        return pa.record_batch({"shingle": pa.array(shingles[often].view(np.int64)), "n": pa.array(n[often])})

    for _, sets in _with_sets(batches):
        held += sets
        size += sum(map(len, sets))
        if size > 4 * BUCKET_KEYS:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _first_shingles(frequent: np.ndarray, buckets: int):
    """A function from texts to the first shingles of each distinct set, packed by bucket.

    A set of ``n`` shingles can miss ``n // 4`` of its own in a linked set.  The
    next ``n // 12 + 1`` then make sure that linked sets share several.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, owners, size = [], [], 0

        def packed() -> pa.RecordBatch:
            key, owner = np.concatenate(keys), np.concatenate(owners)
            bucket = (key & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            key, owner, bucket = key[order], owner[order], bucket[order]
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
            return pa.record_batch({
                "bucket": pa.array(bucket[cuts[:-1]].astype(np.int64)),
                "keys": pa.array([key[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "owners": pa.array([owner[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

        for _, sets in _with_sets(batches):
            for shingles in sets:
                if not len(shingles) or (name := _set_id(shingles)) in seen:
                    continue
                if len(seen) < BUCKET_KEYS:
                    seen.add(name)
                n = len(shingles)
                late = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
                chosen = np.r_[shingles[~late], shingles[late]][:n // 4 + n // 12 + 1]
                keys.append(chosen)
                owners.append(np.full(len(chosen), name, np.int64))
                size += len(chosen)
            if size > 2 * BUCKET_KEYS:
                yield packed()
                keys, owners, size = [], [], 0
        if keys:
            yield packed()

    return run


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """Rows that arrive sorted by ``keys``, one group at a time, as lists by column."""
    rows, last = {}, None
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        for i, key in enumerate(zip(*(columns[k] for k in keys))):
            if key != last and rows:
                yield rows
                rows = {}
            last = key
            for name, values in columns.items():
                rows.setdefault(name, []).append(values[i])
    if rows:
        yield rows


def _pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set_id, pivot, n``: with how many shingles a set follows each pivot."""
    for rows in _grouped(batches, ["bucket"]):
        key = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        owner = np.frombuffer(b"".join(rows["owners"]), np.int64)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]
        key, owner = key[new], owner[new]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[first, len(key)])
        shared = np.repeat(sizes, sizes) > 1
        pivot, owner = np.repeat(owner[first], sizes)[shared], owner[shared]
        order = np.lexsort((pivot, owner))
        pivot, owner = pivot[order], owner[order]
        new = np.flatnonzero(np.r_[True, (pivot[1:] != pivot[:-1]) | (owner[1:] != owner[:-1])][:len(owner)])
        yield pa.record_batch({"set_id": pa.array(owner[new]), "pivot": pa.array(pivot[new]),
                               "n": pa.array(np.diff(np.r_[new, len(owner)]))})


class Chunk:
    """Shingle sets that are compared with each other or with sets from outside."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat)
        self.flat, self.owner = flat[order], owner[order]

    def distances(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of every set to ``shingles``, and whether it is linked."""
        low = np.searchsorted(self.flat, shingles, "left")
        count = np.searchsorted(self.flat, shingles, "right") - low
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        common = np.bincount(self.owner[at], minlength=len(self.sizes))
        union = self.sizes + len(shingles) - common
        return 1 - common / union, 100 * common >= PERCENT * union


def sweep(sets: list[np.ndarray]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect everything connected among ``sets``, and each set's group.

    Every set is the pivot once, unless nothing outside its group is as far from
    the earlier pivots as it is, give or take the threshold.
    """
    chunk = Chunk(sets)
    group = np.arange(len(sets))
    seen: list[np.ndarray] = []
    links = []
    reach = 1 - PERCENT / 100 + 1e-9
    for pivot in range(len(sets)):
        open_sets = group != group[pivot]
        for distance in seen:
            open_sets &= np.abs(distance - distance[pivot]) <= reach
        if not open_sets.any():
            continue
        distance, linked = chunk.distances(sets[pivot])
        if len(seen) < 16:
            seen.append(distance)
        new = np.flatnonzero(linked & (group != group[pivot]))
        links += [(pivot, int(other)) for other in new]
        group[np.isin(group, group[new])] = group[pivot]
    return links, group


def _texts_as_sets(texts: list[str]) -> list[np.ndarray]:
    return shingle_sets(*utf8_buffer(pa.array(texts, pa.string())))


def _links_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, other``: links within each chunk.  A link to null marks a document outside the pivot's group."""
    for rows in _grouped(batches, ["region", "chunk"]):
        ids = rows["doc_id"]
        links, group = sweep(_texts_as_sets(rows["text"]))
        apart = [i for i in np.flatnonzero(group != group[0]).tolist() if rows["chunks"][0] > 1]
        yield pa.record_batch({
            "region": pa.array([rows["region"][0]] * (len(links) + len(apart)), pa.int64()),
            "doc_id": pa.array([ids[b] for _, b in links] + [ids[i] for i in apart], pa.int64()),
            "other": pa.array([ids[a] for a, _ in links] + [None] * len(apart), pa.int64())})


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``region, doc_id, other``: links between a chunk and the documents that are apart in other chunks."""
    for rows in _grouped(batches, ["region", "chunk", "block"]):
        sets, apart, ids = _texts_as_sets(rows["text"]), np.array(rows["apart"]), np.array(rows["doc_id"])
        if apart.all() or not apart.any():
            continue
        chunk, own = Chunk([s for s, a in zip(sets, apart) if not a]), ids[~apart]
        found = [(int(ids[i]), int(other)) for i in np.flatnonzero(apart) for other in own[chunk.distances(sets[i])[1]]
                 if other != ids[i]]
        yield pa.record_batch({"region": pa.array([rows["region"][0]] * len(found), pa.int64()),
                               "doc_id": pa.array([a for a, _ in found], pa.int64()),
                               "other": pa.array([b for _, b in found], pa.int64())})


def _regions(texts: DataFrame, sets: DataFrame, total: int, documents: int) -> DataFrame:
    """``region, set_id``: which pivots' regions each distinct set belongs to."""
    frequent = (texts.mapInArrow(_common_shingles, "shingle long, n long")
                     .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > max(20, documents * FREQUENT))
                     .select("shingle").toPandas()["shingle"].to_numpy(np.int64))
    frequent = np.sort(np.r_[frequent.view(np.uint64), np.uint64(2**64 - 1)])
    buckets = math.ceil(total / 3 / BUCKET_KEYS) + 1
    followed = (texts.mapInArrow(_first_shingles(frequent, buckets), "bucket long, keys binary, owners binary")
                     .repartition(buckets, "bucket").sortWithinPartitions("bucket")
                     .mapInArrow(_pivots, "set_id long, pivot long, n long")
                     .groupBy("set_id", "pivot").agg(F.sum("n").alias("n")))
    # Linked sets share n // 16 + 1 of their first shingles at least, so some pivot has an even part of them.
    followed = saved(followed, "pivots")
    enough = (followed.groupBy("set_id").agg(F.sum("n").alias("all"), F.count("pivot").alias("pivots"))
                      .join(sets.select("set_id", (F.floor(F.col("n_shingles") / 16) + 1).alias("least")), "set_id")
                      .where(F.col("all") >= F.col("least"))
                      .select("set_id", (F.col("least") / F.col("pivots")).alias("part")))
    return (followed.join(enough, "set_id").where(F.col("n") >= F.col("part"))
                    .select(F.col("pivot").alias("region"), "set_id"))


def links(texts: DataFrame, sets: DataFrame, total: int, documents: int,
          chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """``doc_id, other``: links that connect the documents of every group of linked sets."""
    members = saved(_regions(texts, sets, total, documents).join(sets, "set_id")
                    .select("region", "doc_id", "n_shingles", (F.col("region") == F.col("set_id")).alias("pivot")),
                    "regions")
    regions = (members.groupBy("region").agg(F.count("doc_id").alias("n"), F.sum("n_shingles").alias("total"),
                                             F.max_by("doc_id", "pivot").alias("pivot"))
                      .where("n > 1").select("region", "pivot", F.ceil(F.col("total") / chunk_shingles).alias("chunks")))
    placed = (members.select("region", "doc_id").join(regions, "region")
                     .withColumn("chunk", F.when(F.col("doc_id") == F.col("pivot"),
                                                 F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
                                           .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("chunks")))))
                     .groupBy("doc_id").agg(F.collect_list(F.struct("region", "pivot", "chunks", "chunk")).alias("at")))
    dealt = saved(texts.join(size_checked_broadcast(saved(placed, "places"), 200_000), "doc_id")
                       .select("doc_id", "text", F.explode("at").alias("at"))
                       .select("doc_id", "text", "at.*").withColumn("chunk", F.explode("chunk")), "region-texts")
    result = "region long, doc_id long, other long"
    first = saved(dealt.withColumn("behind", F.col("doc_id") != F.col("pivot"))
                       .repartition("region", "chunk").sortWithinPartitions("region", "chunk", "behind", "doc_id")
                       .select("region", "chunk", "chunks", "doc_id", "text").mapInArrow(_links_in_chunks, result),
                  "links")

    # Documents apart from the pivot's group meet the other chunks, in blocks of bounded size.
    apart = first.where(F.col("other").isNull()).select("region", "doc_id").distinct()
    blocks = (apart.join(members, ["region", "doc_id"]).groupBy("region")
                   .agg(F.ceil(F.sum("n_shingles") / chunk_shingles).alias("blocks")))
    spread = dealt.join(blocks, "region")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = spread.select("region", "chunk", every("blocks").alias("block"), "doc_id", "text", F.lit(False).alias("apart"))
    visitors = (spread.dropDuplicates(["region", "doc_id"]).join(apart, ["region", "doc_id"])
                      .select("region", every("chunks").alias("chunk"),
                              F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"),
                              "doc_id", "text", F.lit(True).alias("apart")))
    place = ["region", "chunk", "block"]
    across = (own.unionByName(visitors).repartition(*place).sortWithinPartitions(*place)
                 .mapInArrow(_links_across, result))
    return first.where(F.col("other").isNotNull()).unionByName(across).select("doc_id", "other")


def similar_groups(docs: DataFrame, link: Callable[..., DataFrame] = links) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when their shingle sets overlap in at least 75 % of
    their union.  ``component_id`` is the smallest ``doc_id`` that links lead
    to.  A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a ``doc_id`` give one row each.
    """
    texts = id_and_text(docs)
    facts = saved(texts.mapInArrow(_facts, "doc_id long, n_shingles long, set_id long"), "shingle-facts")
    sets = saved(facts.where("n_shingles > 0").groupBy("set_id")
                      .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "shingle-sets")
    size = facts.agg(F.sum("n_shingles").alias("total"), F.count("doc_id").alias("documents")).first()
    groups = connected_groups(link(texts, sets, size.total or 0, size.documents), "doc_id", "other")
    heads = (sets.select("set_id", F.col("doc_id")).join(groups, "doc_id", "left")
                 .select("set_id", F.coalesce("component", "doc_id").alias("component")))
    return (facts.join(heads, "set_id", "left")
                 .select("doc_id", "n_shingles",
                         F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` go; rows that repeat a kept ``doc_id`` stay.
    """
    kept = similar_groups(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similar_groups(read(spark, data_dir, "documents"))
