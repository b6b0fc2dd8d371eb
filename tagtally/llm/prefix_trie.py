"""Trie of the openings that conversations share.

A node stands for a distinct sequence of first turns, and is named by its
depth and the smallest conversation with these turns. Totals over subtrees
come by time-forward processing: nodes are sorted from the deepest level up,
and each sends its totals to its parent through a priority queue that spills
to disk. Subtrees with few conversations are whole shards for that; the nodes
above them follow once the shards' roots are known.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.mixing import word_count
from tagtally.session import new_run_dir

# A subtree with more conversations is split over shards.
SHARD_CONVERSATIONS = 500
# Messages that a queue holds in memory.
QUEUE_ROOM = 200_000
_MESSAGE = "<5q"


class Inbox:
    """Priority queue of messages ``(level, node, children, leaves, saved)``."""

    def __init__(self, room: int = QUEUE_ROOM) -> None:
        self.room, self.held, self.runs = room, [], []

    def send(self, *message: int) -> None:
        heappush(self.held, message)
        if len(self.held) > self.room:
            run = TemporaryFile()
            run.writelines(struct.pack(_MESSAGE, *m) for m in sorted(self.held))
            run.seek(0)
            self.held = []
            self._next(run)

    def _next(self, run: BinaryIO) -> None:
        if data := run.read(struct.calcsize(_MESSAGE)):
            heappush(self.runs, (struct.unpack(_MESSAGE, data), id(run), run))

    def take(self, level: int, node: int) -> tuple[int, int, int]:
        """Sums of the messages to a node, the first that has any."""
        children = leaves = saved = 0
        while True:
            spilled = bool(self.runs) and (not self.held or self.runs[0][0] < self.held[0])
            if not spilled and not self.held:
                break
            first = self.runs[0][0] if spilled else self.held[0]
            if first[:2] != (level, node):
                break
            if spilled:
                self._next(heappop(self.runs)[2])
            else:
                heappop(self.held)
            children, leaves, saved = children + first[2], leaves + first[3], saved + first[4]
        return children, leaves, saved


def _pass_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, inbox = None, Inbox()
    for batch in batches:
        columns = ("shard", "depth", "conv_id", "parent_conv_id", "top", "n_children", "n_leaves", "saved_tokens")
        totals = []
        for own_shard, depth, node, parent, top, children, leaves, saved in zip(*(batch.column(c).to_pylist() for c in columns)):
            if own_shard != shard:
                shard, inbox = own_shard, Inbox()
            got = inbox.take(-depth, node)
            children, leaves, saved = children + got[0], leaves + got[1], saved + got[2]
            leaves = leaves if children else 1
            totals.append((children, leaves, saved))
            if not top:
                inbox.send(1 - depth, parent, 1, leaves, saved)
        for name, values in zip(columns[-3:], zip(*totals)):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def _joined_ids_digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's pieces of text, which come in order."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key_a": node[0], "key_b": node[1], "ends_sha256": state.hexdigest()}])

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids"))):
            if (a, b) != node:
                if node:
                    yield done()
                node, state = (a, b), sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if node:
        yield done()


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.

    Ids are joined in ranges first, so that of a node where very many end,
    one task only reads long texts.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = ends.groupBy("key_a", "key_b", F.floor(F.col("conv_id") / 4096).alias("range")).agg(ids.alias("ids"))
    ordered = ranges.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "range")
    return ordered.mapInArrow(_joined_ids_digest, "key_a long, key_b long, ends_sha256 string")


def _steps(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each turn's node and parent, named by two hashes of all turns up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        word_count(text).alias("words"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # With its place hashed in, each turn changes the sum by itself.
    placed = rows.select("*", F.row_number().over(in_order).cast("long").alias("depth"), F.lead("words").over(in_order).isNull().alias("last"))
    placed = placed.withColumns({c: F.xxhash64("depth", c) for c in ("a", "b")})
    by_depth = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = {f"key_{c}": F.bit_xor(c).over(by_depth) for c in ("a", "b")}
    return placed.select("conv_id", "depth", "words", "last", "a", "b", *(k.alias(n) for n, k in keys.items())).select(
        "conv_id", "depth", "words", "last", "key_a", "key_b", *(F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in ("a", "b"))
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_conversations: int = SHARD_CONVERSATIONS,
) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``
    (turns), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (words that needn't be
    read again if the subtree's shared turns are read once) and
    ``ends_sha256`` (over the ascending, comma-joined ids of conversations
    without a further turn).

    Turns go by ``turn_col``, null first; turns in the same place go by role
    and a hash of their text. A null role or text counts as empty. Rows
    without a conversation are ignored, and so are other columns.
    ``conversations`` may name conversations without turns. No conversations
    give no rows.
    """
    spark = turns.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "trie")
        df.write.parquet(path)
        return spark.read.parquet(path)

    steps = stored(_steps(turns, id_col, turn_col, role_col, text_col))
    members = (conversations if conversations is not None else turns).select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    silent = members.join(steps.select("conv_id"), "conv_id", "left_anti")
    at_root = (F.lit(0).cast("long").alias(c) for c in ("key_a", "key_b"))
    ends = _ends(steps.where("last").select("key_a", "key_b", "conv_id").union(silent.select(*at_root, "conv_id")))

    first = {c: F.min(c).alias(c) for c in ("depth", "up_a", "up_b")}
    own = (F.count("*") - 1) * F.max("words")
    grouped = steps.groupBy("key_a", "key_b").agg(F.min("conv_id").alias("conv_id"), *first.values(), F.count("*").alias("n_convs"), own.alias("saved_tokens"))
    zero = F.lit(0).cast("long")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(zero.alias("key_a"), zero.alias("key_b"), "conv_id", zero.alias("depth"), zero.alias("up_a"), zero.alias("up_b"), "n_convs", zero.alias("saved_tokens"))
    nodes = stored(grouped.union(root).join(ends, ["key_a", "key_b"], "left"))

    # Large nodes form the trie's upper part; what hangs below them are shards.
    is_large = (F.col("n_convs") > shard_conversations) | (F.col("depth") == 0)
    large = nodes.where(is_large).select("key_a", "key_b")
    shard_of = steps.join(large, ["key_a", "key_b"], "left_anti").groupBy("conv_id").agg(F.min_by("key_a", "depth").alias("shard"), F.min("depth").alias("shard_depth"))
    parents = nodes.where("depth > 0").select(F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    first_id = nodes.where("depth = 0").select("conv_id").scalar()
    parent = F.when(F.col("depth") == 1, first_id).when(F.col("depth") > 1, F.col("parent_conv_id"))
    linked = nodes.join(parents, ["up_a", "up_b"], "left").withColumn("parent_conv_id", parent)
    empty = {"n_children": zero, "n_leaves": zero}
    columns = ["shard", "depth", "conv_id", "parent_conv_id", "top", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    small = linked.where(~is_large).join(shard_of, "conv_id").withColumns({**empty, "top": F.col("depth") == F.col("shard_depth")})
    totals = _totals(small.select(columns).repartition("shard"))
    totals = stored(totals)

    sent = totals.where("top").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    sent = sent.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
    upper = linked.where(is_large).join(sent, ["depth", "conv_id"], "left").fillna(0, ["n_children", "n_leaves", "below"])
    upper = upper.withColumns({"shard": zero, "top": F.col("depth") == 0, "saved_tokens": F.col("saved_tokens") + F.col("below")})
    both = totals.union(_totals(upper.select(columns).repartition(1)))
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return both.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)


def _totals(nodes: DataFrame) -> DataFrame:
    """Totals of whole shards, each in one partition of ``nodes``."""
    return nodes.sortWithinPartitions("shard", F.desc("depth"), "conv_id").mapInArrow(_pass_totals, nodes.schema)
