"""Which openings do conversations share?  A prefix trie over their turns.

Every distinct sequence of first turns is a node, and the conversations that
start with it are its members; the root stands for no turn.  The trie shows how
much of a corpus is repeated system prompts and openings, and what a model would
save by computing each shared opening once.

A turn is known by a 20-byte code, its digest and length, so texts are read once
and never shuffled.  The rest follows from one global order of conversations:

1. Conversations are sorted by their codes and cut into blocks of bounded size.
   Equal conversations are ordered by id, so any number of them can be split.
2. A block indexes its conversations vertically: one bitset of conversations per
   (position, turn), and one per length.  From the root down, a node's bitset
   is intersected with the turns that follow; the results are its children, and
   their population counts are their members.
3. Only the openings that a block's first and last conversation have can go on in
   another block.  Every block knows the conversation after it, so each node is
   finished in exactly one block, all figures are plain sums, and just those few
   nodes are summed over blocks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlab.llm.corpus import saved
from trafficlab.operators.joins import size_checked_broadcast

CODE_BYTES = 20
# A block is closed at this many conversations, or at this many turns.
BLOCK_CONVERSATIONS = 2_048
BLOCK_TURNS = 100_000

_BLOCKS = "part int, first_path binary, next_path binary, conv_ids array<long>, paths array<binary>"
_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("shared", pa.bool_()), ("ends", pa.list_(pa.int64()))])
_NODES_DDL = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, shared boolean, ends array<long>")


class Trie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: the conversations that end at a node, in lists of bounded size."""

    nodes: DataFrame
    ends: DataFrame


def _paths(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """``conv_id, path``: the codes of each conversation's turns in order, back to back."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.concat(digest, F.lpad(F.hex(F.length(text).cast("long")), 8, "0"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    turns = conversations.select(conv_id, F.struct("turn", code.alias("code")).alias("one"))
    if members is not None:
        turns = turns.unionByName(members.select(conv_id), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("one")), lambda one: one["code"])
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
                 .agg(F.unhex(F.array_join(in_order, "")).alias("path")))


def _packer(block_conversations: int):
    """A function from sorted conversations to blocks, each with the path that follows it in the same task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids, paths, size = [], [], 0

        def block(next_path: bytes | None) -> pa.RecordBatch:
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "first_path": pa.array([paths[0]], pa.binary()),
                "next_path": pa.array([next_path], pa.binary()), "conv_ids": pa.array([ids], pa.list_(pa.int64())),
                "paths": pa.array([paths], pa.list_(pa.binary()))})

        for batch in batches:
            for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                if len(ids) == block_conversations or size > BLOCK_TURNS * CODE_BYTES:
                    yield block(path)
                    ids, paths, size = [], [], 0
                ids.append(conv_id)
                paths.append(path)
                size += len(path)
        if ids:
            yield block(None)

    return run


def _codes(path: bytes) -> list[bytes]:
    return [path[i:i + CODE_BYTES] for i in range(0, len(path), CODE_BYTES)]


def _places(bits: int) -> Iterator[int]:
    """The positions of a bitset's ones, lowest first."""
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def block_nodes(ids: list[int], paths: list[bytes], next_path: bytes | None) -> list[dict]:
    """The nodes of a block of sorted conversations, with what this block adds to each."""
    turns = [_codes(path) for path in paths]
    with_turn: dict[tuple[int, bytes], int] = defaultdict(int)
    with_length: dict[int, int] = defaultdict(int)
    for i, codes in enumerate(turns):
        with_length[len(codes)] |= 1 << i
        for position, code in enumerate(codes):
            with_turn[position, code] |= 1 << i
    # Openings of up to this many turns go on in the next block.
    ahead = -1
    if next_path is not None:
        ahead = next((k for k, (a, b) in enumerate(zip(turns[-1], _codes(next_path))) if a != b),
                     min(len(turns[-1]), len(next_path) // CODE_BYTES))

    first, last = 1, 1 << (len(ids) - 1)
    nodes, waiting = [], [((1 << len(ids)) - 1, 0, None, b"")]
    while waiting:
        members, depth, parent, code = waiting.pop()
        unfinished = bool(members & last) and depth <= ahead
        above = b"" if parent is None else nodes[parent]["node"]
        size = int.from_bytes(code[16:], "big")
        count = members.bit_count()
        ends = members & with_length[depth]
        ending = [ids[i] for i in _places(ends)]
        me, rest = len(nodes), members ^ ends
        nodes.append({
            "node": hashlib.blake2b(above + code, digest_size=16).digest(), "parent": above or None, "depth": depth,
            "conv_id": ending[0] if ending else None, "parent_conv_id": None, "n_convs": count, "n_children": 0,
            "n_leaves": int(not rest and not unfinished), "saved_tokens": (count - (not unfinished)) * size,
            "shared": bool(members & first) or unfinished, "ends": ending,
            "above": parent, "finished": not unfinished})
        while rest:
            code = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & with_turn[depth, code]
            waiting.append((child, depth + 1, me, code))
            rest ^= child
    for node in reversed(nodes):  # children stand behind their parents
        if node["above"] is not None:
            parent = nodes[node["above"]]
            parent["n_children"] += node["finished"]
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            if parent["conv_id"] is None or node["conv_id"] < parent["conv_id"]:
                parent["conv_id"] = node["conv_id"]
    for node in nodes:
        if node["above"] is not None and not nodes[node["above"]]["shared"]:
            node["parent_conv_id"] = nodes[node["above"]]["conv_id"]
    return nodes


def _block_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            nodes = block_nodes(*(batch.column(name)[row].as_py() for name in ("conv_ids", "paths", "next_path")))
            for start in range(0, len(nodes), 10_000):
                yield pa.RecordBatch.from_pylist(nodes[start:start + 10_000], _NODES)


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None,
                      block_conversations: int = BLOCK_CONVERSATIONS) -> Trie:
    """The trie over ``conv_id, turn, role, text``.

    A conversation's turns go by ``turn``, a null one first; rows with the same
    number are turns of their own, in an order that their content fixes.  Turns
    are the same when role and text are, a null one counting as empty.  Rows
    without a ``conv_id`` are left out.  ``members`` may name conversations
    (``conv_id``) that have no turn at all; they are members of the root alone.
    Without any conversation there is no node.

    ``nodes`` has ``node`` (an id that depends on the turns alone), ``depth``,
    ``conv_id`` (the smallest member), ``parent_conv_id`` (the parent's; null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes at or below it) and ``saved_tokens``: over it and all nodes below, the
    characters of the last turn times the members but one.

    ``ends`` has ``node, conv_ids``: the members that end there, ascending; a
    node with very many has several rows, each above the one before.
    """
    spark = conversations.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = saved(_paths(conversations, members), "conversation-paths")
    blocks = saved(paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(_packer(block_conversations), _BLOCKS), "conversation-blocks")
    # One row per task of the step before: the last block of a part is followed by the next part's first.
    following = blocks.groupBy("part").agg(F.min("first_path").alias("first_path")).select(
        "part", F.lead("first_path").over(Window.orderBy("part")).alias("later_path"))
    linked = blocks.join(following, "part").select(
        "conv_ids", "paths", F.coalesce("next_path", "later_path").alias("next_path"))
    found = saved(linked.mapInArrow(_block_nodes, _NODES_DDL), "conversation-nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", *figures]
    summed = saved(found.where("shared").groupBy("node", "parent", "depth")
                        .agg(F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
                             *[F.sum(name).alias(name) for name in figures]), "shared-nodes")
    above = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    nodes = (found.where("NOT shared").select(columns).unionByName(summed.select(columns))
                  .join(size_checked_broadcast(above), "parent", "left")
                  .select("node", "depth", "conv_id",
                          F.coalesce("shared_conv_id", "parent_conv_id").alias("parent_conv_id"), *figures))
    return Trie(nodes, found.where(F.size("ends") > 0).select("node", F.col("ends").alias("conv_ids")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node from its lists in order, however many they are."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist()):
            if key != node:
                if running is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256()
            else:
                running.update(b",")
            running.update(",".join(map(str, ids)).encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()),
                               "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if running is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [running.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end at each node, ascending and joined by commas."""
    return (ends.repartition("node").sortWithinPartitions("node", F.col("conv_ids")[0])
                .mapInArrow(_digests, "node binary, ends_sha256 string"))


def trie_report(conversations: DataFrame, members: DataFrame | None = None,
                block_conversations: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """The trie's nodes, each with a checksum of the conversations that end there."""
    nodes, ends = conversation_trie(conversations, members, block_conversations)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
