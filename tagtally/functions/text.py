"""String expressions: field splitting, trimming and UTF-16 length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters U+0000..U+0020, the set a JVM String.trim()
# removes. Spark's own trim() removes spaces only.
_CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends of a string."""
    return F.regexp_replace(_col(col), _CONTROL_EDGES, "")


def semicolon_fields(col: Column | str) -> Column:
    """Split a dump line on ';' after dropping every trailing ';'.

    This is the field list a plain ``split(";")`` yields when trailing empty
    fields are discarded: ``1;2;hi;d;;`` has four fields, ``1;2;hi;`` three.
    There is no quoting. An empty remainder is one (empty) field. Trimming
    walks through the whole line, so lines that end otherwise are spared it.
    """
    line = _col(col)
    return F.split(F.when(line.endswith(";"), F.rtrim(line, F.lit(";"))).otherwise(line), ";")


def tab_fields(col: Column | str) -> Column:
    """Split a count line on TAB after dropping trailing empty fields."""
    return F.split(F.rtrim(_col(col), F.lit("\t")), "\t")


def utf16_length(col: Column | str) -> Column:
    """Length of a string in UTF-16 code units, as BIGINT.

    A character outside the Basic Multilingual Plane (an emoji, say) counts
    two, which is what text-length limits of posting platforms measure.
    """
    return (F.octet_length(F.encode(_col(col), "UTF-16BE")) / F.lit(2)).cast("bigint")


def length_band(length: Column | str, width: int = 5) -> tuple[Column, Column, Column]:
    """Inclusive band (lo, hi, label) of a length: 1-5, 6-10, ... for width 5.

    ``hi = width * ceil(length / width)`` and ``lo = hi - width + 1``, so an
    empty text falls in ``-4 to 0``. There is no upper cap.
    """
    if width < 1:
        raise ValueError("width must be positive")
    n = _col(length)
    hi = F.ceil(n / F.lit(width)).cast("bigint") * F.lit(width)
    lo = hi - F.lit(width - 1)
    return lo, hi, band_label(lo, hi)


def band_label(lo: Column, hi: Column) -> Column:
    """Label ``'<lo> to <hi>'`` in plain decimal."""
    return F.concat(lo.cast("string"), F.lit(" to "), hi.cast("string"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
