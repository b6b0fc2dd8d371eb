"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a hash, and each window of ``WINDOW``
consecutive hashes keeps its smallest, the rightmost of equals. Two texts
that share ``GRAM + WINDOW - 1`` characters in a row so share a hash, found
at known positions in both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.words import scramble

GRAM, WINDOW = 16, 48
# Rows whose neighbours are looked up by one task.
RUN_ROWS = 5_000
_PLACES = np.uint64((1 << 32) - 1)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit hashes in rising order and the last position of each.

    A text shorter than a gram has one hash, of all of it; an empty one none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    grams, width, gram = codes + np.uint64(1), 1, min(GRAM, len(codes))
    while width < gram:
        step = min(width, gram - width)
        grams = grams[: len(grams) - step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 2**64)) + grams[step:]
        width += step
    keys = (scramble(grams) & ~_PLACES) | (_PLACES - np.arange(len(grams), dtype=np.uint64))
    width, window = 1, min(WINDOW, len(keys))
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        width += step
    keys = np.unique(keys)
    hashes = (keys >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    return hashes[first], (_PLACES - (keys[first] & _PLACES)).astype(np.int32)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column: ``hashes`` and their ``positions``.

    Equal texts have equal fingerprints. A null text counts as empty.
    """

    @F.pandas_udf("hashes array<int>, positions array<int>")
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        found = [winnow(text or "") for text in texts]
        return pd.DataFrame(
            {
                "hashes": [h.view(np.int32) for h, _ in found],
                "positions": [p for _, p in found],
            }
        )

    return fingerprints(text)


def code(hashes: Column) -> Column:
    """Hashes as one hexadecimal string, eight digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.right(F.concat(F.lit("0000000"), F.hex(h)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' hashes that both have; 1 if both are empty."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next(docs: DataFrame, id_col: str, *columns: str) -> tuple[DataFrame, Window]:
    """Rows in runs of falling ids, each run followed by the row after it.

    The last run is followed by the first row of all. Returns the rows with
    ``run`` and ``follows`` (true for the row after a run), and the window
    over which ``lead`` gives the next row. Null ids come last.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(id_col, *columns, place.alias("place"))
    count = rows.count()
    shares = [i * RUN_ROWS / count for i in range(1, count // RUN_ROWS + 1)]
    cuts = rows.agg(F.max("place"), F.percentile_approx("place", shares or [1.0], 10_000)).first()
    tops = np.unique([cuts[0], *cuts[1]]) if count else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def runs(places: pd.Series) -> pd.Series:
        own = np.searchsorted(tops, places)
        return pd.Series([[i, (i + 1) % len(tops)] if tops[i] == p else [i] for i, p in zip(own.tolist(), places)])

    dealt = rows.select("*", F.posexplode(runs("place")).alias("follows", "run")).withColumn("follows", F.col("follows") == 1)
    return dealt, Window.partitionBy("run").orderBy("follows", F.desc("place"), *columns)
