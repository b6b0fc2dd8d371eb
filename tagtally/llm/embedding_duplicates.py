"""Near-duplicate embeddings by product quantisation.

Vectors are put into inverted lists around coarse centres, and what is left
of them is coded by the nearest codeword in each of several subspaces. Each
vector visits the lists that can hold its neighbours, compares itself with
the codes there by table lookups, and with exact cosines where those allow a
link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.components import UnionFind, connected_components
from tagtally.llm.words import lean
from tagtally.session import ensure_checkpoint_dir

SUBSPACES, CODEWORDS = 8, 64
# Vectors for each inverted list, as far as the sample has centres for them.
LIST_VECTORS = 100
# A neighbour is looked for in every list whose border is nearer than this
# many times the way it may lie, on average, in the direction of the border.
REACH = 4.0
# Stored vectors compared by one task at a time.
BLOCK_VECTORS = 256


class Index(NamedTuple):
    """Coarse centres, and the codewords of each subspace."""

    centres: np.ndarray
    codewords: np.ndarray


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(1) - 2 * points @ centres.T, axis=1)


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        held = np.bincount(own, minlength=k)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Fit an index to unit vectors; ``lists`` is at most a tenth of them."""
    centres = _means(sample, max(1, min(lists, len(sample) // 10)))
    rest = sample - centres[_nearest(sample, centres)]
    parts = np.array_split(np.arange(sample.shape[1]), SUBSPACES)
    width = max(map(len, parts))
    codewords = np.zeros((SUBSPACES, min(CODEWORDS, len(sample)), width))
    for i, part in enumerate(parts):
        if len(part):
            codewords[i, :, : len(part)] = _means(rest[:, part], codewords.shape[1])
    return Index(centres, codewords)


def _split(vectors: np.ndarray, index: Index) -> np.ndarray:
    """The subspaces of vectors, padded to one width: (subspace, row, width)."""
    out = np.zeros((SUBSPACES, len(vectors), index.codewords.shape[2]))
    for i, part in enumerate(np.array_split(np.arange(vectors.shape[1]), SUBSPACES)):
        out[i, :, : len(part)] = vectors[:, part]
    return out


def visited_lists(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each vector's own list, and all lists its neighbours can lie in."""
    way = np.sqrt(2 - 2 * similarity)
    reach = min(1.0, REACH / np.sqrt(vectors.shape[1])) * way
    squares = np.square(centres).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares[None, :] - 2 * centres @ centres.T, 1e-12))
    far = squares - 2 * vectors @ centres.T
    for row, own in zip(far, np.argmin(far, axis=1).tolist()):
        yield own, np.flatnonzero((row - row[own]) / (2 * apart[own]) <= reach)


def linked(queries: np.ndarray, stored: np.ndarray, centre: np.ndarray, index: Index, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, stored) of one list with a cosine of ``similarity``.

    A code stands for its vector up to a known error, so that no pair is
    lost between the table lookups and the exact cosines.
    """
    parts = _split(stored - centre, index)
    codes = np.stack([_nearest(p, c) for p, c in zip(parts, index.codewords)])
    error = np.sqrt(sum(np.square(p - c[k]).sum(1) for p, c, k in zip(parts, index.codewords, codes)))
    distance = np.zeros((len(queries), len(stored)))
    for q, c, k in zip(_split(queries - centre, index), index.codewords, codes):
        table = np.square(q).sum(1)[:, None] - 2 * q @ c.T + np.square(c).sum(1)
        distance += table[:, k]
    near = np.sqrt(np.maximum(distance, 0)) <= np.sqrt(2 - 2 * similarity) + error + 1e-6
    a, b = np.nonzero(near)
    exact = np.einsum("ij,ij->i", queries[a], stored[b]) >= similarity
    return a[exact], b[exact]


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _namer(index: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_nearest(_unit(batch.column("vector")), index.value[0]), pa.int32())], ["list"])

    return name


def _visitor(index: Broadcast, blocks: dict[int, int], similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each vector to its own list and to the later ones it visits.

    A list is stored in blocks. A vector is ``stored`` in one block of its
    own list, where it is at ``home``, and compared with all blocks.
    """

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids, rows, visits = batch.column("id").to_pylist(), [], []
                for row, (own, near) in enumerate(visited_lists(_unit(batch.column("vector")), index.value[0], similarity)):
                    for k in near[near >= own].tolist():
                        for block in range(blocks.get(k, 0)):
                            rows.append(row)
                            visits.append((k, block, k == own, k == own and ids[row] % blocks[k] == block))
                lists, parts, home, stored = zip(*visits)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows, pa.int64())).columns, pa.array(lists, pa.int32()), pa.array(parts, pa.int32()), pa.array(home), pa.array(stored)],
                    [*batch.schema.names, "list", "block", "home", "stored"],
                )

    return visit


def _comparer(index: Broadcast, similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares sorted blocks; gives (a, links, b): how often ``a`` is linked, and to whom it leads."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, stored = None, None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in ("list", "block")], axis=1)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, stop - start)
                vectors, ids, copies = _unit(part.column("vector")), part.column("id").to_numpy(), part.column("copies").to_numpy()
                home, held = (part.column(c).to_numpy(zero_copy_only=False) for c in ("home", "stored"))
                if place != tuple(places[start]):
                    place, stored = tuple(places[start]), (vectors[:0], ids[:0], copies[:0])
                # Stored vectors come first, and may go on in the next batch.
                stored = tuple(np.concatenate([a, b[held]]) for a, b in zip(stored, (vectors, ids, copies)))
                if not len(stored[1]):
                    continue
                a, b = linked(vectors, stored[0], index.value[0][place[0]], Index(*index.value), similarity)
                once = ~home[a] | (ids[a] < stored[1][b])
                a, b = a[once], b[once]
                groups = UnionFind()
                for x, y in zip(ids[a].tolist(), stored[1][b].tolist()):
                    groups.join(x, y)
                ends = np.concatenate([ids[a], stored[1][b]])
                nodes, at = np.unique(ends, return_inverse=True)
                links = np.bincount(at, np.concatenate([stored[2][b], copies[a]]), len(nodes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links), pa.array([groups.root(x) for x in nodes.tolist()], pa.int64())], ["a", "links", "b"])

    return compare


def near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = 0.95,
    max_sample: int = 20_000,
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links, its
    own included) and ``kept`` (it has that id).

    The index is fitted to at most ``max_sample`` vectors, chosen by a hash;
    every vector is then stored in it. Equal vectors are compared once.

    * A vector that is null, empty or zero, or holds null, NaN or infinite
      components, links with nothing.
    * Missing components of shorter vectors count as 0.
    * A row without an id links with nothing; its component is null and it is
      kept. Other columns are ignored.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    given = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("vector", F.abs))
    usable = given.where(F.col("id").isNotNull() & finite & (largest > 0))
    # Squares of very large or small components leave the range of doubles.
    in_range = F.transform("vector", lambda x: F.when(largest.between(1e-100, 1e100), x).otherwise(x / largest))
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat(in_range, F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    usable = usable.withColumn("vector", padded).withColumn("digest", F.xxhash64("vector"))
    # Equal vectors: the digest finds them, the vector itself keeps them apart.
    firsts = usable.groupBy("digest", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector", "digest").checkpoint()

    sample = firsts.orderBy(F.xxhash64("digest")).limit(max_sample).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return given.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    shared = spark.sparkContext.broadcast(tuple(fit_index(_unit(sample), firsts.count() // LIST_VECTORS)))

    vectors = firsts.select("id", "copies", "vector")
    sizes = vectors.mapInArrow(lean(_namer(shared)), "list int").groupBy("list").count().collect()
    blocks = {r["list"]: -(-r["count"] // BLOCK_VECTORS) for r in sizes}
    visits = vectors.mapInArrow(lean(_visitor(shared, blocks, similarity)), "id long, copies long, vector array<double>, list int, block int, home boolean, stored boolean")
    found = (
        visits.repartition("list", "block")
        # A pair of stored vectors counts where the smaller id meets the larger, which must be there by then.
        .sortWithinPartitions("list", "block", F.desc("stored"), F.desc("id"))
        .mapInArrow(lean(_comparer(shared, similarity)), "a long, links long, b long")
        .checkpoint()
    )
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    classes = firsts.select("digest", F.col("vector").alias("same"), F.col("id").alias("first"), "copies")
    named = usable.join(classes, (usable.digest == classes.digest) & (usable.vector == classes.same)).select("id", "first", "copies")
    component = F.coalesce("component", "first", "id")
    return (
        given.select("id")
        .join(named, "id", "left")
        .join(links, "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
