"""Edge cases of each step, on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagtally.functions.text import length_band, utf16_length
from tagtally.operators import countries, days, hashtags, lengths
from tagtally.operators import tweets as tw
from tagtally.sources import lookups as lk
from tagtally.sources.tag_counts import parse_tag_count_lines


def lines_df(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def test_parse_keeps_exactly_four_fields(spark):
    # Made-up dump lines, some deliberately malformed.
    kept = ["1;2;hi;d", "1;2;hi;d;;", "1;2;hi; ", "1;2;;d", ";;;d", "1;2;a;b;"]
    dropped = ["1;2;hi;", ";;;", "", "1;2;a;b;d", '1;2;"a;b";d']
    out = tw.parse_tweets(lines_df(spark, kept + dropped)).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [1, 2, 3, 4, 5, 6]
    assert [r.text for r in out] == ["hi", "hi", "hi", "", "", "a"]
    assert out[1].device == "d" and out[2].device == " " and out[5].device == "b"


@pytest.mark.parametrize(
    "text,length,band",
    [("", 0, "-4 to 0"), ("é", 1, "1 to 5"), ("abcde", 5, "1 to 5"), ("abcd😀", 6, "6 to 10"),
     ("a" * 140, 140, "136 to 140"), ("a" * 141, 141, "141 to 145")],
)
def test_utf16_length_and_band(spark, text, length, band):
    df = spark.createDataFrame([(text,)], "t string")
    lo, hi, label = length_band(utf16_length("t"))
    row = df.select(utf16_length("t").alias("n"), lo.alias("lo"), hi.alias("hi"), label.alias("b")).first()
    assert (row.n, row.b, row.hi - row.lo) == (length, band, 4)


def test_length_histogram_sums_to_tweets(spark):
    values = [f"1;2;{'x' * k};d" for k in range(0, 30)] + ["bad"]
    tweets = tw.parse_tweets(lines_df(spark, values))
    hist = lengths.length_histogram(tweets).collect()
    assert sum(r.n for r in hist) == 30
    assert {r.bucket for r in hist} >= {"-4 to 0", "26 to 30"}


@pytest.mark.parametrize(
    "raw,expected",
    [("1470439800000", 1470439800000), ("+12", 12), ("-1", -1), (" 12", None), ("12 ", None),
     ("1.5", None), ("1e3", None), ("", None), ("n/a", None), ("9223372036854775808", None),
     ("757570957502394369", None), ("١٢", None), ("-62135596800000", -62135596800000),
     ("-62135596800001", None), ("253402300799999", 253402300799999), ("253402300800000", None)],
)
def test_epoch_validity(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "e string")
    assert df.select(tw.epoch_millis("e").alias("m")).first().m == expected


def test_days_ignore_session_zone(spark):
    df = spark.createDataFrame([(1470439800000,), (12,), (-1,)], "epoch_ms bigint")
    utc = {r.epoch_ms: (r.day, r.day_label) for r in days.tweet_days(df).collect()}
    assert utc[1470439800000] == (dt.date(2016, 8, 5), "05/08/2016")
    assert utc[12][1] == "01/01/1970" and utc[-1][1] == "31/12/1969"
    extremes = spark.createDataFrame([(-62135596800000,), (253402300799999,)], "epoch_ms bigint")
    labels = sorted(r.day_label for r in days.tweet_days(extremes).collect())
    assert labels == ["01/01/0001", "31/12/9999"]
    london = {r.epoch_ms: r.day_label for r in days.tweet_days(df, "Europe/London").collect()}
    assert london[1470439800000] == "06/08/2016"
    kolkata = {r.epoch_ms: r.day_label for r in days.tweet_days(df, "Asia/Kolkata").collect()}
    assert kolkata[-1] == "01/01/1970"


@pytest.mark.parametrize(
    "text,tags",
    [("#Rio2016 go #rio2016", ["RIO2016", "RIO2016"]), ("#go-team #a_b #100", ["GO", "A_B", "100"]),
     ("#Fußball #seleção", ["FUSSBALL", "SELEÇÃO"]), ("#a#b", ["A"]), ("#a×b", ["A"]),
     ("#rio五輪", ["RIO"]), ("x\t#tab", ["#TAB"]), ("a#b (#c) ##d", []), ("# x", []),
     ("#Рио", []), ("x #nbsp", []), ("x\n#nl y\x0b#vt", ["#NL", "#VT"])],
)
def test_hashtag_grammar(spark, text, tags):
    df = spark.createDataFrame([("f", 1, text)], "file string, line_no bigint, text string")
    got = [r.hashtag for r in hashtags.extract_hashtags(df).orderBy("pos").collect()]
    assert got == tags


def test_clean_hashtags_strip_marker(spark):
    df = spark.createDataFrame([(1, "x\t#tab #a#b"), (2, None)], "tweet_id bigint, text string")
    got = [r.hashtag for r in hashtags.extract_hashtags(df, keep=("tweet_id",), clean=True).orderBy("pos").collect()]
    assert got == ["TAB", "A"]


def test_threshold_is_inclusive(spark):
    occ = spark.createDataFrame([("A",)] * 50 + [("B",)] * 49, "hashtag string")
    kept = hashtags.popular_hashtags(hashtags.hashtag_counts(occ)).collect()
    assert [(r.hashtag, r.n) for r in kept] == [("A", 50)]


def test_lookup_parsing(spark):
    # Made-up lookup lines, several deliberately malformed.
    code_lines = spark.createDataFrame(
        [(1, "code,country"), (2, " USA ,\tA"), (3, "X,"), (4, "X,Y,Z"), (5, 'KOR,"KOREA, SOUTH"'),
         (6, ""), (7, "USA,B"), (8, ",EMPTY")],
        "line_no bigint, value string",
    )
    alias_lines = spark.createDataFrame([(1, "alias,country")], "line_no bigint, value string")
    parsed = lk.read_lookups(code_lines, alias_lines)
    assert sorted((r.line_no, r.key, r.country) for r in parsed.collect()) == [
        (2, "USA", "A"), (7, "USA", "B"), (8, "", "EMPTY")
    ]
    deduped = {r.key: r.country for r in lk.dedupe_lookups(parsed).collect()}
    assert deduped == {"USA": "B", "": "EMPTY"}
    assert lk.lookup_row_count(code_lines, alias_lines).first().n == 7


def test_count_lines_parse_and_fail(spark):
    # Made-up count lines; the bad ones are corrupted on purpose.
    ok = spark.createDataFrame([("A\t5\textra",), ("B\t057",)], "value string")
    assert [(r.hashtag, r.n) for r in parse_tag_count_lines(ok).collect()] == [("A", 5), ("B", 57)]
    for bad in ["A", "A\tx", "A\t", "A\t99999999999"]:
        df = spark.createDataFrame([(bad,)], "value string")
        with pytest.raises(Exception):
            parse_tag_count_lines(df).collect()


@pytest.fixture()
def fixture_lookups(spark):
    rows = [("code", "USA", "UNITED STATES"), ("code", "BRA", "BRAZIL"), ("code", "AUS", "AUSTRALIA"),
            ("code", "GBR", "GREAT BRITAIN AND NI"),
            ("alias", "JAPAN", "JAPAN"), ("alias", "NIGERIA", "NIGERIA"), ("alias", "NIGER", "NIGER"),
            ("alias", "TEAMGB", "GREAT BRITAIN AND NI"), ("alias", "ARGENTINA", "ARGENTINA"),
            ("alias", "BRASIL", "BRAZIL"), ("alias", "USA", "UNITED STATES"), ("alias", "OMAN", "OMAN"),
            ("alias", "", "EVERYWHERE")]
    return spark.createDataFrame(rows, "lookup string, key string, country string")


def test_label_countries_cases(spark, fixture_lookups):
    tags = ["BRA", "HKG", "AUSVBRA", "GOTEAMGB", "ARGENT", "USAINBOLT", "WOMAN", "NIGER", "NIGERIA",
            "NIGERIAVSJAPAN", "GOLD", "BRA ", "bra", "BRA"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(tags)], "hashtag string, n bigint")
    out = countries.label_countries(df, fixture_lookups).orderBy("n").collect()
    assert len(out) == len(tags)
    assert [r.country for r in out] == [
        "BRAZIL", "none", "none", "GREAT BRITAIN AND NI", "ARGENTINA", "UNITED STATES", "OMAN", "NIGER",
        "NIGERIA", "NIGERIA", "none", "BRAZIL", "none", "BRAZIL"]
    assert out[11].hashtag == "BRA "


def test_code_match_beats_equal_alias(spark, fixture_lookups):
    extra = spark.createDataFrame([("alias", "BRA", "OTHER")], "lookup string, key string, country string")
    df = spark.createDataFrame([("BRA", 1), ("XBRAX", 2)], "hashtag string, n bigint")
    got = {r.hashtag: r.country for r in countries.label_countries(df, fixture_lookups.unionByName(extra)).collect()}
    assert got == {"BRA": "BRAZIL", "XBRAX": "OTHER"}


def test_alias_ties_prefer_longest_then_smallest_key(spark):
    lookups = spark.createDataFrame(
        [("alias", "KESSMARK", "K1"), ("alias", "KESSMARA", "K2"), ("alias", "GRAN", "G")],
        "lookup string, key string, country string",
    )
    df = spark.createDataFrame([("GOKESSMARX", 1), ("GRANDSTAND", 2), ("KESSMAGRAN", 3)], "hashtag string, n bigint")
    got = {r.hashtag: r.alias_country for r in countries.match_aliases(df, lookups).collect()}
    assert got == {"GOKESSMARX": "K2", "GRANDSTAND": "G", "KESSMAGRAN": "K2"}


def test_plans_stay_in_the_jvm(spark, sf001, capsys):
    from tagtally import catalog

    for name in ["label_countries", "hashtag_counts", "daily_counts", "hashtag_pairs"]:
        getattr(catalog, name)(spark, sf001).explain()
        plan = capsys.readouterr().out
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_count_lines_reach_the_scan_pruned(spark, sf001, capsys):
    from tagtally import catalog

    catalog.daily_counts(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<value:string>" in plan


def test_candidates_keep_only_texts_with_a_marker(spark):
    df = spark.createDataFrame([("a #b",), ("no tag",), ("x#y",), (None,)], "text string")
    assert sorted(r.text for r in hashtags.hashtag_candidates(df).collect()) == ["a #b", "x#y"]


def test_sort_by_key_orders_each_partition_by_bytes(spark):
    from tagtally.plans.sinks import sort_by_key

    keys = ["51 to 55", "101 to 105", "É", "Z", "a", "#TAB", "6 to 10"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    parts = sort_by_key(df, "k", 3).rdd.glom().collect()
    assert sum(len(p) for p in parts) == len(keys)
    for part in parts:
        got = [r.k.encode() for r in part]
        assert got == sorted(got)


def test_lookup_file_line_numbers_and_line_ends(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes(b"code,country\r\nUSA,A\r\n\r\nBRA , B\nLAST,C\n")
    lines = lk.read_lookup_file(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in lines] == [
        (1, "code,country"), (2, "USA,A"), (3, ""), (4, "BRA , B"), (5, "LAST,C")
    ]
    parsed = lk.parse_lookup_lines(spark.createDataFrame(lines), "code").orderBy("line_no").collect()
    assert [(r.key, r.country) for r in parsed] == [("USA", "A"), ("BRA", "B"), ("LAST", "C")]
