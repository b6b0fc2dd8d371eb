"""Property tests: random lines and texts, compared with plain Python models
of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtally.functions.text import utf16_length
from tagtally.operators import hashtags
from tagtally.operators import tweets as tw

# Characters that exercise the rules: separators, whitespace kinds, the
# Latin-1/Extended-A range, signs excluded from tags, other scripts, emoji.
ALPHABET = st.sampled_from(
    list("ab#;_ Z9\t\n\x0b\x0c\r") + [" ", "é", "ß", "×", "÷", "ǰ", "Ж", "五", "😀", "ſ"]
)
TEXTS = st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=25)

RUN_CHARS = "0-9A-Za-z_À-ÖØ-öø-ǿ"
TAG = re.compile(r"([ \t\n\x0b\x0c\r]|\A)#([" + RUN_CHARS + "]+)")


def java_split_fields(line: str) -> list[str]:
    """A plain split on ';' with trailing empty fields removed."""
    parts = line.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts else [""]


def model_tags(text: str) -> list[str]:
    out = []
    for m in TAG.finditer(text):
        whole = m.group(0).upper()
        out.append(whole[2:] if whole.startswith(" ") else whole[1:])
    return out


def model_epoch(raw: str):
    if not re.fullmatch(r"[+-]?[0-9]+", raw, flags=re.ASCII):
        return None
    value = int(raw)
    return value if -62135596800000 <= value <= 253402300799999 else None


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXTS)
def test_parse_matches_split_model(spark, values):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file string, line_no bigint, value string")
    got = {r.line_no: (r.epoch_raw, r.tweet_id, r.text, r.device) for r in tw.parse_tweets(df).collect()}
    want = {}
    for i, v in enumerate(values):
        fields = java_split_fields(v)
        if len(fields) == 4:
            want[i] = tuple(fields)
    assert got == want


@SETTINGS
@given(TEXTS)
def test_hashtags_match_regex_model(spark, texts):
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, text string")
    rows = hashtags.extract_hashtags(df).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.line_no, r.pos)):
        got.setdefault(r.line_no, []).append(r.hashtag)
    want = {i: model_tags(t) for i, t in enumerate(texts) if model_tags(t)}
    assert got == want


@SETTINGS
@given(TEXTS)
def test_utf16_length_matches_encoding(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", utf16_length("t").alias("n")).collect()}
    assert got == {i: len(t.encode("utf-16-le")) // 2 for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.one_of(st.integers(-10**20, 10**20).map(str),
                          st.text(st.sampled_from(list("+-0123456789 .e١")), max_size=22)),
                min_size=1, max_size=25))
def test_epochs_match_strict_integer_model(spark, raws):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, e string")
    got = {r.i: r.m for r in df.select("i", tw.epoch_millis("e").alias("m")).collect()}
    assert got == {i: model_epoch(r) for i, r in enumerate(raws)}


KEYS = st.lists(st.text(st.sampled_from(list("ABCÉ")), min_size=0, max_size=8), min_size=1, max_size=12, unique=True)
TAGS = st.lists(
    st.builds(lambda pre, body, post: pre + body + post,
              st.sampled_from(["", " ", "\t"]), st.text(st.sampled_from(list("ABCÉx")), max_size=12),
              st.sampled_from(["", " ", "\n"])),
    min_size=1, max_size=20,
)


def model_label(tag: str, codes: dict, aliases: dict) -> str:
    t = tag.strip("".join(chr(c) for c in range(0x21)))
    if len(t) == 3 and t in codes:
        return codes[t]
    best = None
    for key, country in aliases.items():
        if key == "":
            continue
        needle = key[:6]
        if needle in t:
            rank = (-len(needle), key.encode())
            if best is None or rank < best[0]:
                best = (rank, country)
    return best[1] if best else "none"


@SETTINGS
@given(KEYS, KEYS, TAGS)
def test_labels_match_brute_force(spark, code_keys, alias_keys, tags):
    from tagtally.operators import countries

    codes = {k: f"C{i}" for i, k in enumerate(code_keys)}
    aliases = {k: f"A{i}" for i, k in enumerate(alias_keys)}
    lookups = spark.createDataFrame(
        [("code", k, v) for k, v in codes.items()] + [("alias", k, v) for k, v in aliases.items()],
        "lookup string, key string, country string",
    )
    df = spark.createDataFrame([(t, i) for i, t in enumerate(tags)], "hashtag string, n bigint")
    got = {r.n: r.country for r in countries.label_countries(df, lookups).collect()}
    assert got == {i: model_label(t, codes, aliases) for i, t in enumerate(tags)}
