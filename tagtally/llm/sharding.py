"""Shards of near equal size by histogram sort.

Groups of rows are ordered by a hash of their key. The bytes below candidate
boundaries are counted exactly over the whole table, and the candidates are
refined around each wanted boundary until it is close enough. Only then do
rows move, once, to their shards. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.session import ensure_checkpoint_dir

# Candidates around each boundary and round, and rows numbered by one task.
CANDIDATES = 256
SLICE_ROWS = 10_000
_KEYS = 1 << 62


def find_boundaries(groups: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut ``groups`` (key, size) into ``shards`` of equal size.

    Each round counts the bytes between candidates in the one interval that
    holds each boundary. A boundary is final within ``tolerance`` of a
    shard's size, or when its interval is a single key.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    intervals = dict.fromkeys(wanted, (0, _KEYS, 0))  # first key, end key, bytes below
    found: dict[int, int] = {}
    while open_ := sorted({intervals[i] for i in wanted if i not in found}):
        part = F.lit(None).cast("long")
        for number, (low, high, _) in enumerate(open_):
            step = -(-(high - low) // CANDIDATES)
            inside = (F.col("key") >= low) & (F.col("key") < high)
            part = F.when(inside, number * CANDIDATES + F.floor((F.col("key") - low) / F.lit(step)) if step > 1 else number * CANDIDATES + F.col("key") - low).otherwise(part)
        counts = dict(groups.groupBy(part.cast("long").alias("part")).agg(F.sum("size")).where("part is not null").collect())
        for i in [i for i in wanted if i not in found]:
            low, high, below = intervals[i]
            number, step = open_.index(intervals[i]), -(-(high - low) // CANDIDATES)
            for k in range(CANDIDATES):
                here = counts.get(number * CANDIDATES + k, 0)
                if below + here >= wanted[i]:
                    break
                below += here
            start, end = low + k * step, low + (k + 1) * step
            near, key = min((wanted[i] - below, start), (below + here - wanted[i], end))
            intervals[i] = (start, end, below)
            if near <= tolerance * total / shards or step == 1:
                found[i] = key
    return [found[i] for i in sorted(found)]


def shard_rows(rows: DataFrame, size: Column, group: Column, order: list[str], shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``; shards have near equal sizes.

    Rows with an equal ``group`` share a shard, so that a shard can exceed
    the others by its last group. ``slot`` counts a shard's rows from 0
    without gaps; ``order`` settles the order of slots. A null size counts
    as 0, and null groups are one group. An empty table stays empty.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    key = F.shiftrightunsigned(F.xxhash64(group), 2)
    keyed = rows.withColumns({"shard_key": key, "shard_size": F.coalesce(size.cast("long"), F.lit(0))})
    groups = keyed.groupBy(F.col("shard_key").alias("key")).agg(F.sum("shard_size").alias("size"), F.count("*").alias("n")).checkpoint()
    boundaries = find_boundaries(groups, shards, tolerance)
    slices = (groups.agg(F.sum("n")).first()[0] or 0) // (shards * SLICE_ROWS) + 1
    shard = sum(((F.col("shard_key") >= b).cast("int") for b in boundaries), F.lit(0))
    dealt = keyed.withColumns({"shard": shard, "shard_slice": F.pmod(F.xxhash64(*order), F.lit(slices))})
    counted = dealt.groupBy("shard", "shard_slice").count()
    earlier = Window.partitionBy("shard").orderBy("shard_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("shard", "shard_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shard_offset"))
    within = Window.partitionBy("shard", "shard_slice").orderBy("shard_key", *order)
    return (
        dealt.withColumn("slot", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "shard_slice"])
        .withColumn("slot", F.col("slot") + F.col("shard_offset"))
        .select(*(c for c in rows.columns if c not in ("shard", "slot")), "shard", "slot")
    )
