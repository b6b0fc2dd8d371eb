"""The hashtag grammar.

A hashtag is '#' at the start of the text or right after an ASCII whitespace
character, followed by the longest run of ASCII letters, digits, '_' and the
Latin letters U+00C0..U+01FF except the signs U+00D7 and U+00F7. So ``a#b``,
``(#c)`` and ``#`` followed by Cyrillic give nothing, ``#a#b`` gives ``A`` and
``#go-team`` gives ``GO``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: group 1 is the character before '#' (or the text start),
# group 2 the tag body. \s and \w are ASCII-only in Java regex.
HASHTAG_PATTERN = r"(\s|\A)#([\w\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{01FF}]+)"


def hashtag_matches(text: Column | str) -> Column:
    """Array of whole matches, each with its leading whitespace and '#'."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0)


def hashtag_from_match(match: Column | str, clean: bool = False) -> Column:
    """Normalised tag of one match: upper case, full Unicode case mapping.

    By default the leading space and '#' are removed, but after any other
    whitespace only that character goes, so a tag after a TAB or newline keeps
    its '#' (``x<TAB>#tab`` gives ``#TAB``). ``clean=True`` always strips
    through the '#', which suits texts held in tables, whose texts carry tabs
    and newlines.
    """
    m = _col(match)
    if clean:
        start = F.instr(m, "#") + F.lit(1)
    else:
        start = F.when(m.startswith(" "), F.lit(3)).otherwise(F.lit(2))
    return F.upper(F.substring(m, start, F.lit(1 << 30)))


def spelling_from_match(match: Column | str) -> Column:
    """The tag body exactly as written, without whitespace or '#'."""
    m = _col(match)
    return F.substring(m, F.instr(m, "#") + F.lit(1), F.lit(1 << 30))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
