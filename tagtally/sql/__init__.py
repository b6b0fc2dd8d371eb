"""DuckDB reference SQL for the named queries.

Each ``<query>.sql`` file states what the query of that name returns, over
the input tables registered as views under their own names. The files share
the steps below (tweets, valid epochs, hashtag occurrences, lookups, count
lines), written once here and spliced in where a file names them as
``@NAME@``. The tests run the Spark query and the SQL on the same tables and
compare the rows.

DuckDB differs from Spark in a few places the SQL works around: its ``\\s``
lacks the vertical tab, it upper-cases 'ß' to 'ẞ' rather than 'SS', and its
casts accept padded numbers and exponents, so epochs are checked by pattern
before the cast.
"""

from __future__ import annotations

from importlib import resources

# The four-field tweets of the dump.
TWEETS = """
  SELECT dump_date, file, line_no, f[1] AS epoch_raw, f[2] AS tweet_id, f[3] AS text, f[4] AS device
  FROM (SELECT dump_date, file, line_no, string_split(rtrim(value, ';'), ';') AS f FROM tweet_lines)
  WHERE len(f) = 4
"""

# Tweets with a valid epoch, with the UTC day of the epoch.
VALID = """
  SELECT dump_date, file, line_no, epoch_ms, tweet_id, text, device,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS day
  FROM (SELECT *, CASE WHEN regexp_full_match(epoch_raw, '[+-]?[0-9]+')
                       THEN TRY_CAST(epoch_raw AS BIGINT) END AS epoch_ms
        FROM (@TWEETS@))
  WHERE epoch_ms BETWEEN -62135596800000 AND 253402300799999
"""

HASHTAG_RE = (
    r"([\t\n\x0B\f\r ]|\A)#([0-9A-Za-z_\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{01FF}]+)"
)

# Hashtag occurrences of the tweets: file, line_no, pos, hashtag, spelling.
OCCURRENCES = """
  SELECT file, line_no, pos, m AS raw_match,
         upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS hashtag,
         substr(m, strpos(m, '#') + 1) AS spelling
  FROM (SELECT file, line_no, unnest(ms) AS m, unnest(range(1, len(ms) + 1)) AS pos
        FROM (SELECT file, line_no, regexp_extract_all(text, '@HASHTAG_RE@') AS ms FROM (@TWEETS@)))
"""

# Both lookups, parsed: lookup, line_no, key, country. Keys and countries lose
# characters U+0000..U+0020 at both ends.
LOOKUP_ROWS = r"""
  SELECT lookup, line_no,
         regexp_replace(f[1], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS key,
         regexp_replace(f[2], '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS country
  FROM (SELECT 'code' AS lookup, line_no, string_split(rtrim(value, ','), ',') AS f
        FROM code_lines WHERE line_no <> 1
        UNION ALL
        SELECT 'alias', line_no, string_split(rtrim(value, ','), ',')
        FROM alias_lines WHERE line_no <> 1)
  WHERE len(f) = 2
"""

# One row per (lookup, key), the later line winning.
LOOKUPS = """
  SELECT lookup, key, arg_max(country, line_no) AS country FROM (@LOOKUP_ROWS@) GROUP BY lookup, key
"""

# Alias needles: first six characters of non-empty alias keys.
NEEDLES = """
  SELECT substr(key, 1, 6) AS needle, length(substr(key, 1, 6)) AS nlen, key, country
  FROM (@LOOKUPS@) WHERE lookup = 'alias' AND key <> ''
"""

# Count lines: file, line_no, hashtag, n.
COUNT_LINES = """
  SELECT file, line_no, f[1] AS hashtag, CAST(CAST(f[2] AS INTEGER) AS BIGINT) AS n
  FROM (SELECT file, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM tag_count_lines)
"""

# The relation tags_in (a CTE with a column tag) with its nation: the code
# whose key equals the trimmed tag of three characters, else the alias with
# the longest needle inside the trimmed tag (then the smallest key), else
# 'none'.
LABELLED_TAGS = r"""
  SELECT r.*, coalesce(
      (SELECT c.country FROM (@LOOKUPS@) c
        WHERE c.lookup = 'code' AND length(r.t) = 3 AND c.key = r.t),
      (SELECT a.country FROM (@NEEDLES@) a
        WHERE contains(r.t, a.needle) ORDER BY a.nlen DESC, a.key LIMIT 1),
      'none') AS country
  FROM (SELECT *, regexp_replace(tag, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t FROM tags_in) r
"""

# First arrival of each feed tweet id, with the UTC day of its epoch.
FIRST_ARRIVALS = """
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS day
  FROM (SELECT DISTINCT ON (tweet_id) tweet_id, epoch_ms, text, device, arrived_at
        FROM tweet_stream
        ORDER BY tweet_id, arrived_at, epoch_ms NULLS LAST, text NULLS LAST, device NULLS LAST)
"""

# Hashtag occurrences of first arrivals: tweet_id, arrived_at, pos, hashtag.
FEED_OCCURRENCES = """
  SELECT tweet_id, arrived_at, pos,
         upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS hashtag
  FROM (SELECT tweet_id, arrived_at, unnest(ms) AS m, unnest(range(1, len(ms) + 1)) AS pos
        FROM (SELECT tweet_id, arrived_at, regexp_extract_all(text, '@HASHTAG_RE@') AS ms
              FROM (@FIRST_ARRIVALS@) WHERE text IS NOT NULL))
"""

_FRAGMENTS = {
    "FIRST_ARRIVALS": FIRST_ARRIVALS,
    "FEED_OCCURRENCES": FEED_OCCURRENCES,
    "TWEETS": TWEETS,
    "VALID": VALID,
    "OCCURRENCES": OCCURRENCES,
    "LOOKUP_ROWS": LOOKUP_ROWS,
    "LOOKUPS": LOOKUPS,
    "NEEDLES": NEEDLES,
    "COUNT_LINES": COUNT_LINES,
    "LABELLED_TAGS": LABELLED_TAGS,
    "HASHTAG_RE": HASHTAG_RE,
}


def expand(sql: str) -> str:
    """Splice the shared steps into SQL that names them as ``@NAME@``."""
    while "@" in sql:
        before = sql
        for name, body in _FRAGMENTS.items():
            sql = sql.replace(f"@{name}@", body)
        if sql == before:
            break
    return sql


def oracle(name: str) -> str:
    """The expanded DuckDB SQL of one query."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return expand(text)


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
    return {n: oracle(n) for n in names}
