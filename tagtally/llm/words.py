"""Words of a text as 64-bit hashes, and sets of word shingles."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words a worker remembers before it starts afresh, and text handled at once.
REMEMBERED_WORDS = 250_000
SLICE_BYTES = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word (bytes), worked out once per worker and word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 100:
            self[word] = value
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words between ASCII white space, in text order."""
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words.

    A shorter text is one shingle of all its words; no words give no shingle.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = rolled * _FACTOR + words[i : i + len(rolled)]
        rolled ^= rolled >> np.uint64(29)
    return np.unique(scramble(rolled))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch, each with about ``size`` bytes of text."""
    sizes = batch.column(column).cast(pa.large_binary())
    ends = np.cumsum(np.nan_to_num(np.array(pc.binary_length(sizes).to_numpy(zero_copy_only=False), dtype=float)))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0.0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def lean(step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step`` for an Arrow function, giving freed memory back to the system.

    Workers outlive their tasks and share an executor's memory with its JVM,
    while allocators keep what was freed for themselves. It is given back
    before each batch and after the last.
    """

    def trim() -> None:
        pa.default_memory_pool().release_unused()
        if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):  # only in glibc
            libc.malloc_trim(0)

    def trimmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trim()
            yield batch

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(trimmed(batches))
        trim()

    return run
