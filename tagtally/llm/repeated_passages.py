"""Removal of repeated passages by merging sorted suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier in the corpus. Comparing every suffix of every text would multiply
the data, so that only anchors are sorted: in each string of ``LENGTH`` bytes
the place whose next ``GRAM`` bytes have the smallest hash. Equal strings
have equal anchors at equal distances, so no repeat is lost.

Each task sorts the suffixes at its anchors into runs and writes them front
coded: a suffix holds only what its predecessor does not. Tasks that receive
the runs merge them with a loser tree, which compares two suffixes only
beyond the prefix they are known to share. In merged order, strings are equal
if their suffixes share enough and the bytes left of their anchors agree.

Runs are dealt to tasks by the bytes at their anchors. Where very many anchors
have the same bytes, such as in a line that most documents have, their strings
are dealt and compared one by one, by hashes, so that no task gets them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.words import lean, scramble, text_slices

LENGTH, GRAM = 100, 16
REACH = LENGTH - GRAM
# Bytes of text whose suffixes a task sorts into one run.
RUN_BYTES = 16_000_000
# Bytes whose anchors are found at once; this takes about 80 times their memory.
SLICE_BYTES = 1_000_000
# Text for each part of the runs; a task holds the anchors of one part.
PART_BYTES = 16_000_000
# Anchors with the same bytes that one task may get, and the share of documents they are counted in.
MOST_ANCHORS, COUNTED = 20_000, 1 / 64
_FACTOR = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_FACTOR, -1, 2**64))
_LOW = np.uint64((1 << 32) - 1)
_SPANS = "id long, tie int, start long, stop long"


class Anchors(NamedTuple):
    """Anchors of one slice of text, each for all its strings at once.

    The strings that share an anchor start from ``most`` to ``least`` bytes
    before it. ``at`` is the anchor's place in the slice, ``place`` in its
    document; ``text`` is a hash of all bytes from the first to the last
    string, ``gram`` one of the bytes that made it the anchor.
    """

    doc: np.ndarray
    at: np.ndarray
    place: np.ndarray
    least: np.ndarray
    most: np.ndarray
    text: np.ndarray
    gram: np.ndarray


def find_anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Anchors:
    """Anchors of texts that lie one after the other in ``data``."""
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    words = np.ndarray((len(data) + 8,), "<u8", padded.tobytes() + bytes(8), strides=(1,))
    gram = scramble(scramble(words[: len(data)] + np.uint64(1)) + words[8:])
    keys, width = (gram & ~_LOW) | (_LOW - np.arange(len(data), dtype=np.uint64)), 1
    while width < REACH + 1:
        step = min(width, REACH + 1 - width)
        keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
        width += step
    long = ends - starts >= LENGTH
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, starts[long], 1)
    np.add.at(edges, ends[long] - LENGTH + 1, -1)
    strings = np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))
    at = (_LOW - (keys[strings] & _LOW)).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(strings, prepend=-2) != 1))
    first, last, at = strings[new], strings[np.append(new[1:], len(strings)) - 1] if len(new) else strings, at[new]

    # Hash of any range: difference of running sums, moved back to power 0.
    powers = np.multiply.accumulate(np.full(len(data) + 1, _FACTOR, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(data + np.uint64(1)) * powers[:-1])])
    moved = np.multiply.accumulate(np.full(len(data) + 1, _BACK, np.uint64))
    text = scramble((sums[last + LENGTH] - sums[first]) * moved[first] + (last - first).astype(np.uint64))
    doc = np.searchsorted(starts, first, "right") - 1
    return Anchors(doc, at, at - starts[doc], at - last, at - first, text, gram[at])


def _planes(values: np.ndarray) -> bytes:
    """Bytes of numbers with equal places together, which packs well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplanes(data: bytes, start: int, n: int, kind: str) -> tuple[np.ndarray, int]:
    stop = start + n * np.dtype(kind).itemsize
    return np.frombuffer(data[start:stop], np.uint8).reshape(-1, n).T.copy().view(kind).reshape(-1), stop


def front_code(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bytes that each sorted, zero-padded row shares with the row before."""
    differ = rows[1:] != rows[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    return np.concatenate([[0], np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))]).astype(np.uint8)[: len(rows)]


def _anchored(batch: pa.RecordBatch) -> tuple[np.ndarray, Anchors]:
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    return data, find_anchors(data, np.concatenate([[0], ends[:-1]]), ends)


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(_anchored(batch)[1].gram.view(np.int64))], ["gram"])


def _sorter(parts: int, common: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted runs for each part, and spans that repeat inside a run.

    Strings at anchors with a gram in ``common`` go to parts of their own,
    numbered from ``parts``.
    """

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for whole in batches:
            for batch in text_slices(whole, "text", SLICE_BYTES):
                data, found = _anchored(batch)
                ids, ties = batch.column("id").to_numpy()[found.doc], batch.column("tie").to_numpy()[found.doc]
                held.append((data, found, ids, ties))
                size += len(data)
                if size >= RUN_BYTES:
                    yield from _run(held, parts, common)
                    held, size = [], 0
        if held:
            yield from _run(held, parts, common)

    return sort


def oldest_first(ids: np.ndarray, ties: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Order of anchors by document and place.

    Rows that repeat a document have its anchors again; these are given once,
    so that no document is a repeat of itself.
    """
    order = np.lexsort((place, ties, ids))
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(c[order]) != 0 for c in (ids, ties, place)], axis=0)
    return order[new]


def first_and_again(text: np.ndarray, ids: np.ndarray, ties: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are the first with their ``text``, and which repeat it."""
    order = oldest_first(ids, ties, place)
    first, again = np.zeros((2, len(text)), bool)
    again[order] = True
    first[order[np.unique(text[order], return_index=True)[1]]] = True
    return first, again & ~first


def strings_at(data: np.ndarray, at: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each string of the anchors: (anchor, bytes before it, hash)."""
    powers = np.multiply.accumulate(np.full(REACH + LENGTH, _FACTOR, np.uint64))
    back = np.multiply.accumulate(np.full(REACH + 1, _BACK, np.uint64))
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for low in range(0, len(at), 10_000):
        some = slice(low, low + 10_000)
        near = data[np.clip(at[some, None] + np.arange(-REACH, LENGTH), 0, len(data) - 1)]
        sums = np.pad(np.cumsum(scramble(near + np.uint64(1)) * powers, axis=1), ((0, 0), (1, 0)))
        before = REACH - np.arange(REACH + 1)
        row, column = np.nonzero((least[some, None] <= before) & (before <= most[some, None]))
        out.append((row + low, before[column], scramble((sums[row, column + LENGTH] - sums[row, column]) * back[column])))
    return tuple(np.concatenate(c) for c in zip(*out))


def _run(held: list, parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    shift = np.cumsum([0, *(len(d) for d, *_ in held)])
    data = np.concatenate([*(d for d, *_ in held), np.zeros(LENGTH, np.uint8)])
    at = np.concatenate([f.at + s for (_, f, _, _), s in zip(held, shift)])
    ids, ties = (np.concatenate([h[i] for h in held]) for i in (2, 3))
    place, least, most, text, gram = (np.concatenate([getattr(f, name) for _, f, _, _ in held]) for name in ("place", "least", "most", "text", "gram"))
    first, again = first_and_again(text, ids, ties, place)
    rows = [(-1, spans) for spans in _packed_spans(ids[again], ties[again], place[again] - most[again], place[again] - least[again] + LENGTH)]

    split = np.flatnonzero(first & np.isin(gram, common))
    if len(split):
        first[split] = False
        anchor, before, string = strings_at(data, at[split], least[split], most[split])
        columns = ids[split[anchor]], ties[split[anchor]], place[split[anchor]] - before
        new, old = first_and_again(string, *columns)
        rows += [(-1, spans) for spans in _packed_spans(*(c[old] for c in columns), columns[2][old] + LENGTH)]
        part = (string % np.uint64(parts)).astype(np.int64)
        new = np.flatnonzero(new)
        new = new[np.argsort(part[new], kind="stable")]
        numbers, starts = np.unique(part[new], return_index=True)
        for number, own in zip(numbers.tolist(), np.split(new, starts[1:])):
            rows.append((parts + number, (len(own), b"".join(_planes(c[own]) for c in (string, *columns)))))

    part = (scramble(gram) % np.uint64(parts)).astype(np.int64)
    grouped = np.flatnonzero(first)
    grouped = grouped[np.argsort(part[grouped], kind="stable")]
    cuts = np.searchsorted(part[grouped], np.arange(parts + 1))
    columns = np.arange(LENGTH)
    for number in range(parts):
        own = grouped[cuts[number] : cuts[number + 1]]
        if not len(own):
            continue
        own = own[np.argsort(-least[own], kind="stable")]
        sizes = LENGTH - least[own]
        right = np.where(columns < sizes[:, None], data[at[own, None] + columns], 0).astype(np.uint8)
        sorted_ = np.argsort(right.view(f"S{LENGTH}").reshape(-1), kind="stable")
        own, sizes, right = own[sorted_], sizes[sorted_], right[sorted_]
        shared = front_code(right, sizes)
        before = np.arange(REACH)
        left = data[np.maximum(at[own, None] - 1 - before, 0)][before < most[own, None]]
        packed = b"".join(
            (
                shared.tobytes(),
                sizes.astype(np.uint8).tobytes(),
                most[own].astype(np.uint8).tobytes(),
                *map(_planes, (ids[own], ties[own], place[own])),
                right[(columns >= shared[:, None]) & (columns < sizes[:, None])].tobytes(),
                left.tobytes(),
            )
        )
        rows.append((number, (len(own), packed)))
    codec = pa.Codec("zstd", compression_level=6)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([p for p, _ in rows], pa.int32()),
            pa.array([n for _, (n, _) in rows], pa.int32()),
            pa.array([len(b) for _, (_, b) in rows], pa.int64()),
            pa.array([codec.compress(b, asbytes=True) for _, (_, b) in rows], pa.binary()),
        ],
        ["part", "n", "size", "packed"],
    )


def _packed_spans(ids: np.ndarray, ties: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, bytes]]:
    ids, ties, start, stop = merge_spans(ids, ties, start, stop)
    if len(ids):
        yield len(ids), b"".join(map(_planes, (ids, ties, start, stop)))


def merge_spans(ids: np.ndarray, ties: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted spans, those that touch or overlap in a document made one."""
    order = np.lexsort((start, ties, ids))
    ids, ties, start, stop = ids[order], ties[order], start[order], stop[order]
    new = np.ones(len(ids), bool)
    # Each document gets its own range of numbers, so that one running maximum serves all.
    other = (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1])
    doc = np.concatenate([[0], np.cumsum(other)]) if len(ids) else np.empty(0, np.int64)
    wide = int(stop.max()) + 1 if len(ids) else 1
    reach = np.maximum.accumulate(stop + doc * wide)
    new[1:] = start[1:] + doc[1:] * wide > reach[:-1]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(ids)) - 1 if len(ids) else firsts
    return ids[firsts], ties[firsts], start[firsts], reach[lasts] - doc[lasts] * wide


def _common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix, known to be at least ``start``."""
    stop = min(len(a), len(b))
    while start < stop and a[start : start + 16] == b[start : start + 16]:
        start += 16
    while start < stop and a[start] == b[start]:
        start += 1
    return min(start, stop)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings by a loser tree.

    A run is its strings and how much each shares with the one before.
    Gives (run, index, shared): ``shared`` is what the string has in common
    with the one given before. Every waiting string knows what it shares with
    the last one given. The one that shares more comes first; only if both
    share the same are they compared, from there on.
    """
    leaves = 1 << (len(runs) - 1).bit_length()
    texts = [run[0][0] if run[0] else None for run in runs] + [None] * (leaves - len(runs))
    index, shared = [0] * leaves, [0] * leaves

    def first_of(a: int, b: int) -> tuple[int, int]:
        x, y = texts[a], texts[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = _common(x, y, shared[a])
        if common == len(x) or common < len(y) and x[common] < y[common]:
            shared[b] = common
            return a, b
        shared[a] = common
        return b, a

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = first_of(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while texts[winner] is not None:
        yield winner, index[winner], shared[winner]
        strings, known = runs[winner]
        index[winner] += 1
        at = index[winner]
        texts[winner], shared[winner] = (strings[at], known[at]) if at < len(strings) else (None, 0)
        node = (winner + leaves) >> 1
        while node:
            winner, losers[node] = first_of(winner, losers[node])
            node >>= 1


def _unpack(n: int, data: bytes) -> tuple:
    """Strings, what they share with the one before, and their other columns."""
    shared, sizes, most = (np.frombuffer(data, np.uint8, n, i * n).astype(np.int64) for i in range(3))
    start = 3 * n
    ids, start = _unplanes(data, start, n, "i8")
    ties, start = _unplanes(data, start, n, "i4")
    place, start = _unplanes(data, start, n, "i8")
    text, strings = b"", []
    for keep, size in zip(shared.tolist(), sizes.tolist()):
        stop = start + size - keep
        text = text[:keep] + data[start:stop]
        strings.append(text)
        start = stop
    left = np.zeros((n, REACH), np.uint8)
    left[np.arange(REACH) < most[:, None]] = np.frombuffer(data, np.uint8, int(most.sum()), start)
    return strings, shared.tolist(), (ids, ties, place, LENGTH - sizes, most, left)


def repeated_in(runs: list[tuple]) -> tuple[np.ndarray, ...]:
    """Spans of the strings that start earlier in these runs, too."""
    grams = Counter(s[:GRAM] for strings, *_ in runs for s in strings)
    kept, columns = [], []
    for strings, shared, rest in runs:
        at, known, low = [], [], LENGTH
        for i, (s, k) in enumerate(zip(strings, shared)):
            low = min(low, k)
            if grams[s[:GRAM]] > 1:
                at.append(i)
                known.append(low)
                low = LENGTH
        kept.append(([strings[i] for i in at], known))
        columns.append([c[at] for c in rest])
    merged = np.array(list(merge_runs(kept)), np.int64).reshape(-1, 3)
    offsets = np.cumsum([0, *(len(s) for s, _ in kept)])
    rows, shared = offsets[merged[:, 0]] + merged[:, 1], merged[:, 2]
    ids, ties, place, least, most, left = (np.concatenate(c)[rows] for c in zip(*columns))

    oldest = oldest_first(ids, ties, place)
    later = np.zeros((len(rows), REACH + 3), bool)  # a column for each distance, between empty ones
    before = np.zeros(len(rows), np.uint64)
    for distance in range(REACH + 1):
        if distance:
            before = scramble(before * np.uint64(_FACTOR) + left[:, distance - 1] + np.uint64(1))
        group = np.cumsum(shared < LENGTH - distance).astype(np.uint64)
        has = oldest[((least <= distance) & (distance <= most))[oldest]]
        key = before[has] * np.uint64(_FACTOR) + scramble(group[has])
        repeats = np.ones(len(has), bool)
        repeats[np.unique(key, return_index=True)[1]] = False
        later[has[repeats], distance + 1] = True
    edge = np.diff(later.astype(np.int8), axis=1)
    row, near = np.nonzero(edge == 1)
    _, far = np.nonzero(edge == -1)
    return merge_spans(ids[row], ties[row], place[row] - (far - 1), place[row] - near + LENGTH)


def repeated_strings(runs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Spans of the strings whose hash occurs earlier in these runs, too."""
    string, ids, ties, start = (np.concatenate(c) for c in zip(*runs))
    _, again = first_and_again(string, ids, ties, start)
    return merge_spans(ids[again], ties[again], start[again], start[again] + LENGTH)


def _merger(parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spans(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "tie", "start", "stop"])

    def columns(data: bytes, n: int, kinds: tuple[str, ...]) -> tuple[np.ndarray, ...]:
        out, start = [], 0
        for kind in kinds:
            column, start = _unplanes(data, start, n, kind)
            out.append(column)
        return tuple(out)

    def repeated(part: int, runs: list[tuple]) -> pa.RecordBatch:
        return spans(repeated_in(runs) if part < parts else repeated_strings(runs))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, runs = None, []
        for batch in batches:
            for number, n, size, packed in zip(*(batch.column(c).to_pylist() for c in ("part", "n", "size", "packed"))):
                data = pa.decompress(packed, size, "zstd", asbytes=True)
                if number < 0:
                    yield spans(columns(data, n, ("i8", "i4", "i8", "i8")))
                    continue
                if number != part and runs:
                    yield repeated(part, runs)
                    runs = []
                part = number
                runs.append(_unpack(n, data) if number < parts else columns(data, n, ("u8", "i8", "i4", "i8")))
        if runs:
            yield repeated(part, runs)

    return merge


def _to_characters(data: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans without the characters that they cut apart."""
    inner = np.append((np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False)
    for _ in range(3):
        start, stop = start + inner[start], stop - inner[stop]
    some = start < stop
    return start[some], stop[some]


def _remover(whole_characters: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                yield cut(batch)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, spans = [], []
        for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops"))):
            data = (text or "").encode()
            zeros = np.zeros(len(starts or ()), np.int64)
            _, _, start, stop = merge_spans(zeros, zeros, np.array(starts or (), np.int64), np.array(stops or (), np.int64))
            if whole_characters:
                start, stop = _to_characters(data, start, stop)
            cuts = [0, *np.stack([start, stop], axis=1).reshape(-1).tolist(), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist())])
        names = [n for n in batch.schema.names if n not in ("text", "starts", "stops")]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(spans, kind)], [*names, "kept_bytes", "removed"])

    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Cut passages of ``LENGTH`` bytes or more that occur earlier.

    Texts are UTF-8 bytes, earlier means a smaller id or an earlier start in
    the same text, and repeats are judged on the texts as given. Returns the
    columns of ``docs`` but for its text, with ``kept_bytes`` (what is left)
    and ``removed`` (its cut spans, as bytes from ``start`` to ``stop``); these two
    replace columns of the same name. With ``whole_characters``, a character
    of which only a part would go is kept, so that the rest is valid UTF-8.

    * A null text is an empty one, and nothing is cut from it.
    * Rows without an id come first, as if they had the smallest.
    * Rows that repeat an id are ordered by a hash of their text; if the text
      is repeated as well, both rows are the same document and lose the same.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(place.alias("id"), F.hash(text).alias("tie"), text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (4 * PART_BYTES)))
    parts = 4 * tasks
    counted = texts.where(F.pmod(F.xxhash64("id", "tie"), F.lit(round(1 / COUNTED))) == 0)
    grams = counted.mapInArrow(lean(_grams), "gram long").groupBy("gram").count().where(F.col("count") > MOST_ANCHORS * COUNTED)
    common = np.array([r["gram"] for r in grams.collect()], np.int64).view(np.uint64)
    runs = texts.mapInArrow(lean(_sorter(parts, common)), "part int, n int, size long, packed binary")
    # Spans found inside a run belong to no part and can go anywhere.
    target = F.when(F.col("part") < 0, -F.abs(F.xxhash64("packed") % 1_000_003) - 1).otherwise(F.col("part").cast("long"))
    spans = runs.repartition(tasks, target).sortWithinPartitions("part").mapInArrow(lean(_merger(parts)), _SPANS)
    cut = spans.groupBy("id", "tie").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).select(F.col("id").alias("repeat_id"), F.col("tie").alias("repeat_tie"), F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    others = [docs[c] for c in docs.columns if c not in (text_col, "kept_bytes", "removed")]
    rows = docs.select(F.struct(*others).alias("row"), place.alias("id"), F.hash(text).alias("tie"), text.alias("text"))
    joined = rows.join(cut, (F.col("id") == F.col("repeat_id")) & (F.col("tie") == F.col("repeat_tie")), "left").select("row", "text", "starts", "stops")
    empty = {"kept_bytes": F.lit(None).cast("binary"), "removed": F.lit(None).cast("array<struct<start:bigint,stop:bigint>>")}
    schema = joined.select("row").withColumns(empty).schema
    return joined.mapInArrow(lean(_remover(whole_characters)), schema).select("row.*", "kept_bytes", "removed")
