"""Merkle manifest of a table: a root over all rows, and a proof for each row.

Rows of a group are the leaves of its tree, in order. Every 16 consecutive
nodes hash to their parent until one is left, and the groups' tops form one
more tree in the same way. A parent keeps a copy of its SHA-256 state from
before each child. To fold a changed child in, the copy before it is resumed
with the new digest and the children to the right; nothing on the left is
hashed again.

Trees are built and folded in blocks of 4,096 nodes, so that a task holds one
block, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.session import new_run_dir

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS


def record_digest(*columns: Column) -> Column:
    """SHA-256 over columns: ``-`` for null, else byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Step(NamedTuple):
    """One level of a node's way to the root."""

    before: object  # SHA-256 state of the parent before this node
    right: bytes
    siblings: bytes


def _levels(nodes: int) -> int:
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def grow(digests: list[bytes], nodes: int) -> list[list[bytes]]:
    """The levels over a block's digests, for a tree of ``nodes`` such nodes."""
    levels = [digests]
    for _ in range(min(BLOCK_LEVELS, _levels(nodes))):
        below = levels[-1]
        levels.append([sha256(b"".join(below[i : i + ARITY])).hexdigest().encode() for i in range(0, len(below), ARITY)])
    return levels


def ways_up(levels: list[list[bytes]], above: list[Step]) -> list[list[Step]]:
    """For each node of the lowest level its steps to the root."""
    ways = [above]
    for below in reversed(levels[:-1]):
        lower = []
        for i, way in enumerate(ways):
            run, state = below[i * ARITY : (i + 1) * ARITY], sha256()
            for slot, digest in enumerate(run):
                right = b"".join(run[slot + 1 :])
                lower.append([Step(state.copy(), right, b"".join(run[:slot]) + right), *way])
                state.update(digest)
        ways = lower
    return ways


def fold(digest: bytes, way: list[Step]) -> bytes:
    """The root that a tree has with ``digest`` at the start of ``way``."""
    for step in way:
        state = step.before.copy()
        state.update(digest)
        state.update(step.right)
        digest = state.hexdigest().encode()
    return digest


def _tops(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    nodes = table["nodes"][0].as_py()
    top = grow([d.encode() for d in table["digest"].to_pylist()], nodes)[-1][0]
    more = -(-nodes // BLOCK)
    return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "nodes": [more], "digest": [top.decode()]})


def _above(row: pa.Table) -> list[Step]:
    lefts, rights = (row[c][0].as_py() for c in ("lefts", "rights"))
    return [Step(sha256(a.encode()), b.encode(), (a + b).encode()) for a, b in zip(lefts, rights)]


def _lower_ways(nodes: pa.Table, way: pa.Table) -> pa.Table:
    """Ways of a block's nodes as text, for the blocks below them."""
    nodes = nodes.sort_by("place")
    digests = [d.encode() for d in nodes["digest"].to_pylist()]
    ways = ways_up(grow(digests, nodes["nodes"][0].as_py()), _above(way))
    left = pa.array([[s.siblings[: len(s.siblings) - len(s.right)].decode() for s in w] for w in ways], pa.list_(pa.string()))
    right = pa.array([[s.right.decode() for s in w] for w in ways], pa.list_(pa.string()))
    same = {c: pa.repeat(way[c][0], len(ways)) for c in ("subroot", "root")}
    return pa.table({"tree": nodes["tree"], "block": nodes["place"], "lefts": left, "rights": right, **same})


def _proofs(leaves: pa.Table, way: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    digests = [d.encode() for d in leaves["digest"].to_pylist()]
    proofs, roots = [], []
    ways = ways_up(grow(digests, leaves["nodes"][0].as_py()), _above(way))
    for digest, other, steps in zip(digests, leaves["replacement"].to_pylist(), ways):
        proof = sha256()
        for step in steps:
            proof.update(step.siblings)
        proofs.append(proof.hexdigest())
        roots.append(fold(other.encode() if other else digest, steps).decode())
    same = {c: pa.repeat(way[c][0], len(ways)) for c in ("subroot", "root")}
    return pa.table({"id": leaves["id"], "leaf": leaves["digest"], **same, "proof_sha256": proofs, "folded_root": roots})


_NODES = "tree string, place long, nodes long, digest string"
_WAYS = "tree string, block long, lefts array<string>, rights array<string>, subroot string, root string"


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 and add the tree's size.

    Rows are sorted across tasks and written; only counts for each tree and
    task are summed up, so that a large tree never meets in one task.
    """
    path = new_run_dir(rows.sparkSession, "manifest")
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    laid = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (
        laid.groupBy("tree", "part")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    )
    return laid.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, up to one node for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        path = new_run_dir(nodes.sparkSession, "manifest")
        _blocks(tiers[-1]).select("tree", "place", "nodes", "digest", "block").groupBy("tree", "block").applyInArrow(_tops, _NODES).write.parquet(path)
        tiers.append(nodes.sparkSession.read.parquet(path))
    return tiers


def _descend(tiers: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Ways of the blocks of the lowest tier, from those of the trees' tops."""
    for nodes in reversed(tiers[1:]):
        blocks = _blocks(nodes).groupBy("tree", "block")
        ways = blocks.cogroup(ways.groupBy("tree", "block")).applyInArrow(_lower_ways, _WAYS)
    return ways


def merkle_manifest(rows: DataFrame, id_col: str, group_col: str, digest_col: str, replacement_col: str | None = None) -> DataFrame:
    """Prove each row of ``rows`` against one root.

    A group's leaves are the digests (lowercase hex) of its rows by ascending
    ``id_col``; groups follow each other by the bytes of their names, null
    first. Returns for each row ``id_col``, ``leaf``, ``subroot`` (its
    group's), ``root``, ``proof_sha256`` (over the siblings on its way to the
    root), ``folded_root`` (the root with the row's replacement digest in the
    place of its own, if there is one) and ``verified`` (whether that is the
    root).

    Rows that repeat or lack an id are leaves like others, in the order of
    their digests. An empty table gives no rows. Other columns are ignored.
    """
    other = F.col(replacement_col) if replacement_col else F.lit(None)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).cast("long").alias("id"), F.col(digest_col).alias("digest"), other.cast("string").alias("replacement"))
    groups = _tiers(_numbered(leaves, "id", "digest"))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _tiers(_numbered(subroots, "name"))
    none = F.array().cast("array<string>")
    start = top[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("block"), none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _blocks(top[0]).select("tree", "place", "nodes", "digest", "block").groupBy("tree", "block")
    ways = above.cogroup(_descend(top, start).groupBy("tree", "block")).applyInArrow(_lower_ways, _WAYS)
    named = ways.drop("tree", "subroot").join(top[0].select(F.col("place").alias("block"), "name", F.col("digest").alias("subroot")), "block")
    in_groups = _descend(groups, named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "lefts", "rights", "subroot", "root"))
    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proofs = _blocks(groups[0]).groupBy("tree", "block").cogroup(in_groups.groupBy("tree", "block")).applyInArrow(_proofs, schema)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)
