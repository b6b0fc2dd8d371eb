"""Parsing and validating dump lines into tweets.

A line is a tweet when, after every trailing ';' is removed, it splits on
';' into exactly four fields: ``epoch_raw``, ``tweet_id``, ``text`` and
``device``, kept as unchanged strings. A tweet has a valid epoch when
``epoch_raw`` is a strict signed decimal integer of milliseconds within years
1 to 9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.text import semicolon_fields
from tagtally.functions.time import EPOCH_MS_MAX, EPOCH_MS_MIN, epoch_day

TWEET_FIELDS = ("epoch_raw", "tweet_id", "text", "device")
_STRICT_INTEGER = r"\A[+-]?[0-9]+\z"

REASON_FIELDS = "fields"
REASON_EPOCH = "epoch"
REASON_OK = "ok"


def _with_fields(lines: DataFrame) -> DataFrame:
    """Lines with the array ``_fields``, for which each line is split once.

    Filters on fields would otherwise be moved below the split, and then split
    the line anew for every use of a field; they aren't moved below an explode.
    """
    return lines.select("*", F.explode(F.array(semicolon_fields("value"))).alias("_fields"))


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Keep four-field lines and split them; other columns pass through.

    ``value`` is replaced by the four fields. Lines with fewer or more fields
    (empty lines, a missing device, a ';' inside the text) are dropped
    silently.
    """
    keep = [c for c in lines.columns if c != "value"]
    return (
        _with_fields(lines)
        .where(F.size("_fields") == 4)
        .select(*keep, *[F.get("_fields", i).alias(name) for i, name in enumerate(TWEET_FIELDS)])
    )


def epoch_millis(epoch_raw: Column | str) -> Column:
    """The epoch field as BIGINT when it is valid, else null.

    Valid means an optional sign, ASCII digits and nothing else (no padding,
    decimals or exponents), within years 1 to 9999.
    """
    raw = F.col(epoch_raw) if isinstance(epoch_raw, str) else epoch_raw
    value = F.when(raw.rlike(_STRICT_INTEGER), raw.try_cast("bigint"))
    return F.when(value.between(EPOCH_MS_MIN, EPOCH_MS_MAX), value)


def valid_epochs(tweets: DataFrame) -> DataFrame:
    """Keep tweets with a valid epoch, replacing ``epoch_raw`` by ``epoch_ms``."""
    keep = [c for c in tweets.columns if c != "epoch_raw"]
    with_ms = tweets.select("*", epoch_millis("epoch_raw").alias("epoch_ms"))
    ordered = []
    for c in keep:
        if c == "tweet_id":
            ordered.append("epoch_ms")
        ordered.append(c)
    if "epoch_ms" not in ordered:
        ordered.append("epoch_ms")
    return with_ms.where(F.col("epoch_ms").isNotNull()).select(*ordered)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give every line a ``reason`` and its field count ``fields``.

    ``reason`` is ``'fields'`` for a line that is not a tweet, ``'epoch'`` for
    a tweet with an invalid epoch and ``'ok'`` otherwise. ``fields`` counts
    the pieces of the line with trailing ';' removed (an empty line has one).
    """
    n = F.size("_fields")
    reason = (
        F.when(n != 4, F.lit(REASON_FIELDS))
        .when(epoch_millis(F.get("_fields", 0)).isNull(), F.lit(REASON_EPOCH))
        .otherwise(F.lit(REASON_OK))
    )
    return _with_fields(lines).select(*lines.columns, reason.alias("reason"), n.alias("fields"))


REPAIR_TEXT = "text"
REPAIR_DEVICE = "device"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Recover the tweet in lines that aren't one by their number of fields.

    Adds ``epoch_ms``, ``tweet_id``, ``text``, ``device``, ``day`` (UTC) and
    ``repair``; all are null for lines that stay rejected. ``repair`` is

    * ``'text'`` for more than four fields: the text held a ';', and is all
      between the second and the last ';', unchanged;
    * ``'device'`` for three fields and a ';' after them: the device is null.

    Either way the epoch must be valid and the id all ASCII digits.
    """
    value = F.rtrim("value", F.lit(";"))
    fields = F.split(value, ";")
    n = F.size(fields)
    epoch = epoch_millis(F.get(fields, 0))
    kind = F.when(n > 4, REPAIR_TEXT).when((n == 3) & (value != F.col("value")), REPAIR_DEVICE)
    repair = F.when(epoch.isNotNull() & F.get(fields, 1).rlike(r"\A[0-9]+\z"), kind)
    inner = F.array_join(F.slice(fields, 3, F.greatest(n - 3, F.lit(0))), ";")
    return lines.withColumns({"_f": fields, "repair": repair}).withColumns(
        {
            "epoch_ms": F.when(F.col("repair").isNotNull(), epoch_millis(F.get("_f", 0))),
            "tweet_id": F.when(F.col("repair").isNotNull(), F.get("_f", 1)),
            "text": F.when(F.col("repair") == REPAIR_TEXT, inner).when(F.col("repair") == REPAIR_DEVICE, F.get("_f", 2)),
            "device": F.when(F.col("repair") == REPAIR_TEXT, F.get("_f", n - 1)),
            "day": F.when(F.col("repair").isNotNull(), epoch_day(epoch)),
        }
    ).drop("_f")
