"""Packing of examples into training sequences (vector bin packing).

A sequence has room for so many tokens, segments and loss-bearing tokens.
The next example is the one whose needs have the largest dot product with
the room left, among those that fit; when none fits, one is cut to fill it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.tokens import worker_encoder
from tagtally.llm.words import lean, text_slices

# Examples and tokens that a task packs together.
BLOCK_EXAMPLES = 1024
BLOCK_TOKENS = 4_000_000


class Limits(NamedTuple):
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def pack_block(sizes: np.ndarray, prompts: np.ndarray, limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Sequences of (example, start, length) that hold every token once.

    ``prompts`` counts the leading tokens of each example that bear no loss.
    A sequence that can't be filled is cut back to a power of two, a length
    that needs no padding, and the rest is packed again.
    """
    start = np.zeros(len(sizes), np.int64)
    sequences = []
    while (open_ := np.flatnonzero(start < sizes)).size:
        left, free = (sizes - start)[open_], np.maximum(prompts - start, 0)[open_]
        loss = left - free
        room, pieces = np.array(limits, np.int64), []
        while room[0] and room[1]:
            fits = (left > 0) & (left <= room[0]) & (loss <= room[2])
            if fits.any():
                share = room / np.square(np.array(limits, float))
                at = int(np.argmax(np.where(fits, left * share[0] + share[1] + loss * share[2], -1)))
                length = int(left[at])
            else:
                part = np.minimum(np.minimum(left, room[0]), free + room[2])
                at = int(np.argmax(part))
                length = int(part[at])
                if not length:
                    break
            pieces.append((int(open_[at]), int(start[open_[at]]), length))
            start[open_[at]] += length
            bearing = length - min(length, int(free[at]))
            room -= (length, 1, bearing)
            left[at], loss[at], free[at] = 0, 0, 0
        total = limits.tokens - int(room[0])
        spare = total - (1 << (total.bit_length() - 1)) if room[0] else 0
        while spare:
            example, begin, length = pieces.pop()
            kept = max(0, length - spare)
            start[example] = begin + kept
            spare -= length - kept
            if kept:
                pieces.append((example, begin, kept))
        sequences.append(pieces)
    return sequences


def _packer(tokenizer: str, end_id: int, limits: Limits) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        names, prompts, tokens = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal sequence
            sizes = np.array([len(t) for t in tokens])
            rows = []
            for pieces in pack_block(sizes, np.array(prompts), limits):
                offset = 0
                for example, start, length in pieces:
                    bearing = length - min(length, max(0, prompts[example] - start))
                    rows.append((names[example], start, length, tokens[example][start : start + length].tobytes(), int(sizes[example]), bearing, sequence, offset))
                    offset += length
                sequence += 1
            names.clear(), prompts.clear(), tokens.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

        held = 0
        for whole in batches:
            for batch in text_slices(whole, "text", encoder.slice_bytes):
                ids = encoder.ids([*batch.column("prompt").to_pylist(), *batch.column("text").to_pylist()])
                for name, prompt, text in zip(batch.column("id").to_pylist(), ids, ids[batch.num_rows :]):
                    names.append(name)
                    prompts.append(len(prompt))
                    tokens.append(np.concatenate([prompt, text, [end_id]]).astype("<u4"))
                    held += len(tokens[-1])
                    if len(names) == BLOCK_EXAMPLES or held >= BLOCK_TOKENS:
                        yield block()
                        held = 0
        if names:
            yield block()

    return pack


_PIECE = pa.schema(
    [
        ("id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("loss_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Pieces of examples, laid out in sequences within ``limits``.

    An example is its prompt, if there is such a column, its text and
    ``end_id``; only the prompt bears no loss. Returns one row per piece:
    ``id_col``, ``start`` (the example's tokens before it), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens`` (of the example),
    ``loss_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Every token lies in exactly one piece. A sequence is full or its length
    is a power of two. A null or empty text is an example of its end token.
    Rows are packed one by one, also those that repeat or lack an id; other
    columns are ignored. Each task packs its own rows, block by block.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), prompt.cast("string").alias("prompt"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(lean(_packer(tokenizer, end_id, limits)), schema).withColumnRenamed("id", id_col)
