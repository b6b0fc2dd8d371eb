"""Exact top-k search by inner product, with one threshold for all lists.

Vectors are cut into halves. Each half is a list of partial scores, held in
slices by different tasks, and a score is the sum over the lists:

1. Each list names the best candidates by its own partial scores. Their full
   scores give a cutoff that the k-th best score can't be below.
2. With two lists, a score of at least the cutoff needs a partial score of at
   least half of it in one of them. The lists name all such candidates.
3. Only these are scored in full, with whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.session import new_run_dir

LISTS = 2
# Candidates and queries that one task compares, and queries at a time.
SLICE = 16_384
QUERY_BLOCK = 4_096
AT_ONCE = 64

_ENTRY = pa.schema([("query", pa.int64()), ("class", pa.int64()), ("partial", pa.float64())])


def whole_numbers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null for vectors without a
    direction: null ones, and those with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table) -> np.ndarray:
    parts = table["part"].combine_chunks()
    return parts.flatten().to_numpy(zero_copy_only=False).reshape(len(parts), -1)


def _list_entries(best: int | None) -> Callable[[pa.Table], pa.Table]:
    """Pairs that a slice of a list names: the ``best`` of each query, or all
    whose partial score reaches the query's share of its cutoff."""

    def entries(table: pa.Table) -> pa.Table:
        asked, held = table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))
        if not asked.num_rows or not held.num_rows:
            return _ENTRY.empty_table()
        queries, vectors = _matrix(asked), _matrix(held).T
        names, others = (t["class"].to_numpy() for t in (asked, held))
        found = [], [], []
        # Scores of large numbers are rounded; what is near enough also counts.
        longest = np.linalg.norm(vectors, axis=0).max()
        for i in range(0, len(names), AT_ONCE):
            scores = queries[i : i + AT_ONCE] @ vectors
            if best:
                k = min(best, len(others))
                at = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                row = np.repeat(np.arange(len(scores)), k)
                column = at.ravel()
            else:
                least = asked["cutoff"].to_numpy()[i : i + AT_ONCE]
                slack = 1e-12 * (np.linalg.norm(queries[i : i + AT_ONCE], axis=1) * longest + np.abs(least))
                row, column = np.nonzero(scores >= (least / LISTS - slack)[:, None])
            for out, values in zip(found, (names[i + row], others[column], scores[row, column])):
                out.append(values)
        return pa.table([np.concatenate(f) for f in found], schema=_ENTRY)

    return entries


def inner_products(a: pa.ListArray, b: pa.ListArray) -> pa.Array:
    """Exact inner products of whole-number vectors, held within 64 bits."""
    x, y = (v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1) for v in (a, b))
    most = [float(np.abs(v.astype(float)).max(initial=0)) for v in (x, y)]
    if most[0] * most[1] * x.shape[1] < 2**62:
        return pa.array(np.einsum("ij,ij->i", x, y), pa.int64())
    exact = (x.astype(object) * y.astype(object)).sum(axis=1)
    return pa.array([max(-(2**63), min(2**63 - 1, s)) for s in exact], pa.int64())


def _score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            scores = inner_products(batch.column("asking"), batch.column("vector"))
            columns = [batch.column(c) for c in ("query", "class", "first_id")]
            yield pa.RecordBatch.from_arrays([*columns, scores], ["query", "class", "first_id", "score"])


def _scored(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    asking = classes.where("asks").select(F.col("class").alias("query"), F.col("vector").alias("asking"))
    held = classes.select("class", "vector", F.element_at("ids", 1).alias("first_id"))
    joined = pairs.join(held, "class").join(asking, "query").select("query", "class", "first_id", "asking", "vector")
    return joined.mapInArrow(_score, "query long, class long, first_id long, score long")


def _classes(rows: DataFrame, most: int) -> DataFrame:
    """Each different vector once, with its ``most`` smallest ids."""
    place = F.dense_rank().over(Window.partitionBy("vector", "asks").orderBy("id"))
    first_ids = F.slice(F.array_sort(F.collect_set("id")), 1, most)
    grouped = rows.withColumn("place", place).where(F.col("place") <= most).groupBy("vector").agg(first_ids.alias("ids"), F.max("asks").alias("asks"))
    path = new_run_dir(rows.sparkSession, "vectors")
    grouped.withColumn("class", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    Queries are the rows where ``queries`` holds; candidates are all rows but
    the query's own. Components count as ``floor(scale * x)`` in 64 bits.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; of equal
    scores the smaller id comes first, and fewer candidates give fewer rows.

    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without an id. Missing components of shorter vectors count as
    0. Repeated rows count once. Scores beyond 64 bits count as the nearest
    number within.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where("id is not null and vector is not null")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, LISTS)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    # A query's own id is among its best, so that one more is looked for.
    rows, most = rows.withColumn("vector", padded), k + 1
    classes = _classes(rows, most)
    n, asking = classes.agg(F.count("*"), F.count_if("asks")).first()
    slices, blocks = n // SLICE + 1, asking // QUERY_BLOCK + 1

    def entries(asked: DataFrame, best: int | None) -> DataFrame:
        half = -(-width // LISTS)
        parts = F.array(*[F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), half * LISTS - width)), i * half + 1, half).cast("array<double>") for i in range(LISTS)])
        part = lambda df: df.select("*", F.posexplode(parts).alias("list", "part")).drop("vector")
        own_slice, own_block = (F.pmod(F.xxhash64("class"), F.lit(c)).cast("int") for c in (slices, blocks))
        everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        held = part(classes.select("class", "vector")).select("list", own_slice.alias("slice"), everywhere(blocks).alias("block"), F.lit(False).alias("asks"), "class", "part", F.lit(0.0).alias("cutoff"))
        asks = part(asked).select("list", everywhere(slices).alias("slice"), own_block.alias("block"), F.lit(True).alias("asks"), "class", "part", F.col("cutoff").cast("double"))
        return held.union(asks).groupBy("list", "slice", "block").applyInArrow(_list_entries(best), "query long, class long, partial double")

    asked = classes.where("asks").select("class", "vector")
    by_partial = Window.partitionBy("query", "list").orderBy(F.desc("partial"), "class")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    named = entries(asked.withColumn("cutoff", F.lit(0)), most).select("query", "class").distinct()
    place = F.row_number().over(by_score)
    cutoffs = _scored(named, classes).withColumn("place", place).where(F.col("place") <= most).groupBy("query").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    least = F.when(F.col("n") == most, F.col("cutoff").cast("double")).otherwise(float("-inf"))
    with_cutoff = asked.join(cutoffs.select(F.col("query").alias("class"), least.alias("cutoff")), "class")
    enough = entries(with_cutoff, None).select("query", "class").distinct()
    best = _scored(enough, classes).withColumn("place", place).where(F.col("place") <= most)
    answers = (
        best.join(classes.select("class", "ids"), "class")
        .select("query", "score", F.explode("ids").alias("found"))
        .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found")))
        .where(F.col("place") <= most)
    )
    ids = rows.where("asks").select("id", "vector").distinct().join(classes.where("asks").select("vector", F.col("class").alias("query")), "vector").select("query", F.col("id").alias("query_id"))
    ranked = answers.join(ids, "query").where("found != query_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(id_col), "score")
