"""Quality of texts by logistic regression on hashed word n-grams.

The model is trained by follow-the-regularised-leader updates (FTRL-Proximal)
and scores a text by one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.words import WordHashes, lean, scramble, text_slices

WEIGHT_BITS = 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(words: np.ndarray) -> np.ndarray:
    """Weight numbers of a text: one for the bias, each word and word pair.

    All pairs of a word with itself share one weight.
    """
    shift = np.uint64(64 - WEIGHT_BITS)
    pairs = np.where(words[:-1] == words[1:], _FACTOR, scramble(words[:-1] * _FACTOR + words[1:]))
    return np.concatenate([[0], scramble(words) >> shift, pairs >> shift]).astype(np.int64)


def ftrl(examples: Iterable[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.5) -> np.ndarray:
    """Weights after ``passes`` over (slots, label) examples in their order."""
    z = np.zeros(1 << WEIGHT_BITS)
    n = np.zeros(1 << WEIGHT_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    sparse = []
    for slots, label in examples:
        at, times = np.unique(slots, return_counts=True)
        sparse.append((at, times / np.sqrt(len(slots)), label))
    for _ in range(passes):
        for at, x, label in sparse:
            w = weights(at)
            gradient = (_chance(w @ x) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def _chance(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fitter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    examples = (
        (ngram_slots(hashes.of((text or "").encode())), label)
        for batch in batches
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
    )
    yield pa.RecordBatch.from_arrays([pa.array([ftrl(examples).tobytes()])], ["weights"])


def label_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_examples: int = 8_000) -> DataFrame:
    """``docs`` joined with at most ``max_examples`` rows of ``labels``.

    Labels are chosen by a hash of their id before texts are looked up, so
    that texts stay where they are and the few labels go to them.
    """
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(max_examples)
    return docs.join(F.broadcast(chosen), id_col)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", max_examples: int = 8_000) -> np.ndarray:
    """Weights learnt from (text, 0 or 1) rows; without rows, all zero.

    At most ``max_examples`` rows are used, chosen and ordered by a hash of
    their text, so that equal tables give equal weights. Rows with a null
    label are left out; a null text is an empty one.
    """
    text = F.col(text_col).cast("string")
    sample = (
        labelled.where(F.col(label_col).isNotNull())
        .select(text.alias("text"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label")
        .limit(max_examples)
    )
    found = sample.coalesce(1).mapInArrow(lean(_fitter), "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(1 << WEIGHT_BITS, np.float32)


def _scorer(weights: Callable[[], np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, hashes = weights(), WordHashes()
        for whole in batches:
            for batch in text_slices(whole, "quality_text"):
                slots = [ngram_slots(hashes.of((t or "").encode())) for t in batch.column("quality_text").to_pylist()]
                score = _chance(np.array([w[s].sum(dtype=float) / np.sqrt(len(s)) for s in slots]))
                names = [n for n in batch.schema.names if n != "quality_text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], [*names, "score"])

    return score


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is of label 1.

    Only the text matters. A null or empty text gets the score of a text
    without words. A column of ``docs`` named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.drop("score")
    schema = rows.schema.add("score", "double")
    return rows.withColumn("quality_text", F.col(text_col).cast("string")).mapInArrow(lean(_scorer(lambda: shared.value)), schema)
