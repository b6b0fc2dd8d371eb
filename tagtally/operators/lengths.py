"""Text lengths and length bands.

Length is counted in UTF-16 code units of the untrimmed text, the unit of
posting-length limits; bands are inclusive ranges of ``width`` units
(``1 to 5``, ``6 to 10``, ...), with empty text in ``-4 to 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.text import band_label, length_band, utf16_length


def tweet_length_bands(tweets: DataFrame, width: int = 5, text_col: str = "text") -> DataFrame:
    """Add ``text_len``, ``bucket_lo``, ``bucket_hi`` and ``bucket``."""
    with_len = tweets.withColumn("text_len", utf16_length(text_col))
    lo, hi, label = length_band(F.col("text_len"), width)
    return with_len.select("*", lo.alias("bucket_lo"), hi.alias("bucket_hi"), label.alias("bucket"))


def length_histogram(tweets: DataFrame, width: int = 5, by: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """Tweets per band (and per ``by`` columns); bands without tweets have no row.

    The aggregate groups on the numeric upper bound only; the label is added
    to the (small) result afterwards.
    """
    hi = F.ceil(utf16_length(text_col) / F.lit(width)).cast("bigint") * F.lit(width)
    counts = (
        tweets.where(F.col(text_col).isNotNull())
        .groupBy(*by, hi.alias("bucket_hi"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lo = F.col("bucket_hi") - F.lit(width - 1)
    return counts.select(
        *by,
        band_label(lo, F.col("bucket_hi")).alias("bucket"),
        lo.alias("bucket_lo"),
        "bucket_hi",
        "n",
    )
