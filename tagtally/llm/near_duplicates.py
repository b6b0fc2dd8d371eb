"""Near-duplicate documents by SuperMinHash signatures.

Each document becomes a set of word shingles and each set a signature.
Signatures are cut into bands; sets that share a band are candidates, and
groups of candidates are compared on their full sets. Links that hold are
grouped by union-find, first inside each task, then across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.components import UnionFind, connected_components
from tagtally.llm.words import WordHashes, lean, scramble, shingle_set, text_slices
from tagtally.session import ensure_checkpoint_dir

# With 36 bands of 7 values, sets of similarity 0.80 miss every band once in
# 5,000 pairs, and sets of similarity 0.85 once in a million.
BANDS, BAND_ROWS = 36, 7
SLOTS = BANDS * BAND_ROWS
# Sets compared by one task at a time, and cells of its comparison table.
BLOCK_SETS = 128
TABLE_CELLS = 8_000_000
# Shingles whose permutations are held at once.
CHUNK_SHINGLES = 200_000
_EMPTY = np.uint32(0xFFFFFFFF)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of each non-empty set, one row per set.

    Every shingle walks through one random permutation of the slots and
    offers the value ``step + random`` at each. A later step can't beat an
    earlier one, so a set is finished as soon as all its slots are filled:
    after one or two steps for long texts.
    """
    out = np.full((len(sets), slots), _EMPTY, np.uint32)
    start = 0
    while start < len(sets):
        stop, n = start, 0
        while stop < len(sets) and (stop == start or n + len(sets[stop]) <= CHUNK_SHINGLES):
            n += len(sets[stop])
            stop += 1
        _fill(out[start:stop], sets[start:stop], slots)
        start = stop
    return out


def _fill(out: np.ndarray, sets: list[np.ndarray], slots: int) -> None:
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat = out.reshape(-1)
    order = None  # order[i]: the permutation of shingle i so far
    for step in range(slots):
        random = scramble(values + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + (((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(values))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, step]
        np.minimum.at(flat, owner * slots + slot, (np.uint32(step) << np.uint32(24)) | (random >> np.uint64(40)).astype(np.uint32))
        open_sets = (out == _EMPTY).any(axis=1)
        if not open_sets.any():
            return
        left = open_sets[owner]
        if order is None:
            values, owner, pick = values[left], owner[left], pick[left]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(values), 1))
            order[np.arange(len(values)), pick] = 0
        elif not left.all():
            values, owner, order = values[left], owner[left], order[left]


def band_keys(signature_rows: np.ndarray) -> np.ndarray:
    """One long per band of each signature; the band's number is part of it."""
    parts = signature_rows.reshape(len(signature_rows), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)


def _sketcher(shingle_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = [shingle_set(hashes.of((t or "").encode("utf-8", "replace").lower()), shingle_words) for t in batch.column("text").to_pylist()]
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys = band_keys(signatures([sets[i] for i in filled])) if filled else np.empty((0, BANDS), np.int64)
                digest = np.zeros(len(sets), np.uint64)
                for i in filled:
                    digest[i] = scramble(sets[i] * np.uint64(0xD6E8FEB86659FD93)).sum()
                lengths = np.zeros(len(sets), np.int64)
                lengths[filled] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digest.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(keys.reshape(-1))),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return sketch


def _set_reader(shingle_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = [shingle_set(hashes.of((t or "").encode("utf-8", "replace").lower()), shingle_words).tobytes() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), batch.column("blocks"), pa.array(sets, pa.binary())], ["id", "group", "blocks", "shingles"])

    return read


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs (i < j) whose sets overlap by ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    new = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], new[column[shared]]
    common = np.zeros((len(sets), len(sets)))
    width = max(1, TABLE_CELLS // len(sets))
    total = int((seen > 1).sum())
    for low in range(0, total, width):
        part = (column >= low) & (column < low + width) if total > width else slice(None)
        table = np.zeros((len(sets), min(width, total - low)), np.float32)
        table[owner[part], column[part] - low] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.argwhere(np.triu(100 * common >= percent * union, 1))


def _comparer(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            found = UnionFind()
            for i, j in linked_pairs(sets, percent).tolist():
                found.join(ids[i], ids[j])
            nodes = list(found)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([found.root(x) for x in nodes], pa.int64())], ["a", "b"])

        task, ids, sets = None, [], []
        for batch in batches:
            for key, doc, shingles in zip(batch.column("task").to_pylist(), batch.column("id").to_pylist(), batch.column("shingles")):
                if key != task:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    task, ids, sets = key, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
        if len(ids) > 1:
            yield links(ids, sets)

    return compare


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Returns one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, the row's own
    included) and ``kept`` (the row has that id).

    * A null or empty text has no shingles and links with nothing.
    * Equal sets are compared once, under their smallest id.
    * A row without an id links with nothing; its component is null, and it
      is kept.
    * Rows that repeat an id are compared by their own texts.
    * Other columns are ignored.

    Candidates are gathered over whole bands, without a limit. Large groups
    are compared block by block in separate tasks, so that no task holds
    more than two blocks; the work for one group grows with the square of
    its number of different sets.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = texts.mapInArrow(lean(_sketcher(shingle_words)), "id long, n_shingles long, digest long, bands array<long>").checkpoint()

    named = sketched.where("id is not null and n_shingles > 0")
    classes = named.groupBy("digest", "n_shingles").agg(F.min("id").alias("first"))
    firsts = named.join(classes, ["digest", "n_shingles"]).where("id = first")

    banded = firsts.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = banded.join(buckets, "band").where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    groups = connected_components(near)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group"), "blocks")
    sets = texts.join(members, "id").mapInArrow(lean(_set_reader(shingle_words)), "id long, group long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (
        sets.withColumn("own", own)
        .withColumn("other", other)
        .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "id", "shingles")
        .repartition("task")
        .sortWithinPartitions("task")
    )
    links = tasks.mapInArrow(lean(_comparer(percent)), "a long, b long")
    components = connected_components(links)
    component = F.coalesce("component", "first", "id")
    return (
        sketched.join(classes, ["digest", "n_shingles"], "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
