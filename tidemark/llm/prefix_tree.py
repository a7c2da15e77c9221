"""The tree of shared conversation openings, with totals of every subtree.

A node stands for a sequence of first turns. Conversations that begin with it are its
members, so what they share needs to be processed once and not once for each. Totals
of subtrees are passed upwards by time-forward processing: each shard holds whole
conversations, goes through its nodes from the deepest level to the root, and sends
each node's totals to the parent through a priority queue that spills. A node that
several shards hold gets the sum of what they found.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import look_up, map_batches, written

NODE = ["depth", "key_1", "key_2"]
PARENT = ["parent_1", "parent_2"]
WORD = r"[^\x20\x09-\x0D]+"
# Messages held in memory by one task's queue, at about 300 bytes each.
QUEUED_MESSAGES = 1 << 18


class MessageQueue:
    """Messages in ascending order of their address, which is their first three fields.

    Beyond ``limit`` messages, those in memory are sorted and written to a file that
    vanishes with the task. It lies in the folders that Spark spills to itself.
    """

    def __init__(self, limit: int = QUEUED_MESSAGES):
        self.limit, self.held, self.heads, self.runs = limit, [], [], []

    def push(self, message: tuple) -> None:
        heappush(self.held, message)
        if len(self.held) > self.limit:
            self._spill()

    def _spill(self) -> None:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        run = TemporaryFile(dir=folder or None)
        self.held.sort()
        for start in range(0, len(self.held), 4096):
            pickle.dump(self.held[start:start + 4096], run)
        run.seek(0)
        self.runs.append(self._read(run))
        self.held = []
        heappush(self.heads, (next(self.runs[-1]), len(self.runs) - 1))

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return the messages to ``address``, which must not lie before an earlier one."""
        while self.held and self.held[0][:3] == address:
            yield heappop(self.held)
        while self.heads and self.heads[0][0][:3] == address:
            message, run = heappop(self.heads)
            following = next(self.runs[run], None)
            if following is not None:
                heappush(self.heads, (following, run))
            yield message


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield _batch(held, names, types)
            held = []
    if held:
        yield _batch(held, names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=names)


def _passed_upwards(rows: Iterator[tuple], queue: MessageQueue) -> Iterator[tuple]:
    """Subtree totals of each node of a shard; ``rows`` come deepest level first, those of a node together."""
    node = parent = None
    own = children = leaves = saved = 0

    def finished() -> tuple:
        nonlocal children, leaves, saved
        for *_, a, b, c in queue.take((-node[0], *node[1:])):
            children, leaves, saved = children + a, leaves + b, saved + c
        if node[0]:
            queue.push((1 - node[0], *parent, own, leaves, saved))
        return *node, children, leaves, saved

    for depth, key_1, key_2, parent_1, parent_2, first, leaf, extra in rows:
        if node != (depth, key_1, key_2):
            if node:
                yield finished()
            node, parent = (depth, key_1, key_2), (parent_1, parent_2)
            own = children = leaves = saved = 0
        own, leaves, saved = own + first, leaves + leaf, saved + extra
    if node:
        yield finished()


def _subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(_passed_upwards(_rows(batches), MessageQueue()),
                        [*NODE, "n_children", "n_leaves", "saved_tokens"], [pa.int32()] + [pa.int64()] * 5)


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids, comma-joined, that belong to each node; they arrive sorted and are never held."""
    def digests() -> Iterator[tuple]:
        node = digest = None
        for *found, conv_id in _rows(batches):
            if found == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                yield *node, digest.hexdigest()
            node, digest = found, sha256(b"%d" % conv_id)
        if node:
            yield *node, digest.hexdigest()
    return _batches(digests(), [*NODE, "ends_sha256"], [pa.int32(), pa.int64(), pa.int64(), pa.string()])


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn: the node it leads to, that node's parent, its words, and whether the conversation ends there.

    A node is known by its depth and two 64-bit hashes of its turns, each the parent's
    hash combined with a hash of the last turn and its place. Texts are not shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("hash_1"), F.xxhash64(text, role, F.lit(1)).alias("hash_2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "hash_1", "hash_2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def combined(part: str) -> Column:
        return F.bit_xor(F.xxhash64("depth", part)).over(so_far)

    return (coded.withColumn("depth", F.row_number().over(order))
            .withColumns({"key_1": combined("hash_1"), "key_2": combined("hash_2"),
                          "ends": F.lead("conv_id").over(order).isNull()})
            .withColumns({"parent_1": F.lag("key_1", 1, 0).over(order), "parent_2": F.lag("key_2", 1, 0).over(order)})
            .select("conv_id", *NODE, *PARENT, "words", "ends"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per distinct sequence of first turns, the empty one included, the totals of the tree below it.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are in
    ascending order with null first, equal ones by role and text hash; a null role or
    text counts as empty, and a repeated row is another turn. Rows without conv_id are
    left out. ``conversations`` may list conv_ids that count even if they have no turns.
    Empty tables give no rows.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id;
    null for the root), n_convs (members), n_children, n_leaves (nodes without children
    in the subtree, itself included), saved_tokens (words that a cache of shared openings
    saves in the subtree: those of each node's last turn, for every member but one) and
    ends_sha256 (of the members that end here: ascending ids joined by commas).
    """
    paths = written(_paths(turns), "paths")
    root = {"depth": F.lit(0), "key_1": F.lit(0).cast("long"), "key_2": F.lit(0).cast("long"), "parent_1": F.lit(0).cast("long"),
            "parent_2": F.lit(0).cast("long"), "words": F.lit(0).cast("long")}
    roots = paths.where("depth = 1").withColumns(root | {"ends": F.lit(False)})
    if conversations is not None:
        silent = (conversations.select("conv_id").where("conv_id is not null").distinct()
                  .join(paths.where("depth = 1"), "conv_id", "left_anti"))
        roots = roots.union(silent.withColumns(root | {"ends": F.lit(True)}).select(paths.columns))
    paths = roots.union(paths)

    nodes = written(paths.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        *[F.max(name).alias(name) for name in PARENT]), "nodes")

    # Each node is counted for its smallest member, which has all nodes from some depth on to itself.
    first = nodes.groupBy("conv_id").agg(F.min("depth").alias("first_depth"), F.max(F.expr("n_ends = n_convs")).alias("leaf"))
    counted = F.coalesce(F.expr("depth >= first_depth"), F.lit(False))
    shards = (paths.join(first, "conv_id", "left").repartition("conv_id")
              .select(*NODE, *PARENT, counted.cast("long").alias("first"), (counted & F.col("ends") & F.col("leaf")).cast("long").alias("leaf"),
                      F.when(counted, 0).otherwise(F.col("words")).cast("long").alias("extra"))
              .sortWithinPartitions(F.desc("depth"), "key_1", "key_2"))
    totals = (map_batches(shards, _subtree_totals, "depth int, key_1 long, key_2 long, n_children long, n_leaves long, saved_tokens long")
              .groupBy(NODE).agg(*[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]))
    ends = map_batches(paths.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id"),
                       _member_digests, "depth int, key_1 long, key_2 long, ends_sha256 string")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"),
                           F.col("conv_id").alias("parent_conv_id"))
    below = look_up(nodes.where("depth > 0"), parents, ["depth", *PARENT])
    return (below.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
            .join(totals, NODE).join(ends, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
