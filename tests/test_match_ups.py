import datetime as dt

import pytest

from tagtally.operators.match_ups import match_ups
from tagtally.operators.misspellings import merge_misspellings

# Made-up nations; 'CVC' and 'VSB' allow several readings of a tag.
LOOKUPS = [
    ("code", "ALD", "ALDORIA"), ("code", "BRV", "BREVANIA"), ("code", "VSB", "VESBIA"), ("code", "TOOLONG", "NOWHERE"),
    ("alias", "ALDORIA", "ALDORIA"), ("alias", "BREVANIA", "BREVANIA"), ("alias", "BRV", "OTHER"), ("alias", "SBRV", "SABRIA"),
    ("alias", "ALDVBRV", "ODDLAND"), ("alias", "BRVVALD", "LASTLAND"), ("alias", "", "EMPTY"),
]
DAY, LATER = dt.date(2030, 8, 1), dt.date(2030, 8, 2)


def test_match_ups(spark):
    texts = [
        ("#ALDVBRV #aldvbrv", LATER), ("#BREVANIAVSALDORIA", DAY), ("#BrvVAldoria #AldVBrv", None), ("#BrvVAldoria", None), ("#BrvVAldoria", None),
        # The same nation twice, another word in front, one side alone, and nothing.
        ("#AldVAldoria #GOALDORIAVSBREVANIA #ALDV #VBRV #V #VS", DAY), ("", DAY), (None, DAY),
        # 'VS' counts before 'V' and SBRV; a code can hold a V itself.
        ("#AldVSBrv", DAY), ("#VsbVBrv", DAY), ("#TOOLONGVBRV", DAY),
        # The shorter first name counts: not ODDLAND.
        ("#AldVBrvVAld", DAY),
    ]
    tweets = spark.createDataFrame(texts, "text string, day date")
    got = {tuple(r) for r in match_ups(tweets, spark.createDataFrame(LOOKUPS, "lookup string, key string, country string")).collect()}
    assert got == {
        ("ALDORIA", "BREVANIA", 4, 8, 6, DAY),
        ("BREVANIA", "VESBIA", 1, 1, 1, DAY),
        ("ALDORIA", "LASTLAND", 1, 1, 1, DAY),
    }
    assert match_ups(tweets.limit(0), spark.createDataFrame(LOOKUPS, "lookup string, key string, country string")).count() == 0


@pytest.mark.parametrize("slip", ["VELMORA2300", "VELMORA203", "ELMORA2030", "VELMORA20300", "XVELMORA2030", "VELMÓRA2030", "EVLMORA2030", "VELLMORA2030"])
def test_one_slip_is_a_misspelling(spark, slip):
    counts = spark.createDataFrame([("VELMORA2030", 200), (slip, 2), ("VELMORA", 1), ("VELMORA2", 1)], "hashtag string, n long")
    got = {r.hashtag: (r.own_n, r.n, r.misspellings) for r in merge_misspellings(counts).collect()}
    assert got == {"VELMORA2030": (200, 202, [slip]), "VELMORA": (1, 1, []), "VELMORA2": (1, 1, [])}


def test_misspellings_of_misspellings_and_limits(spark):
    rows = [
        # Each is one slip from the one before and a hundredth of it.
        ("ABCDEFGH", 100_000_000), ("ABCDEFG", 1_000_000), ("ABCDEF", 10_000), ("ABCDEX", 100), ("ABCDYX", 1),
        # Two slips; just too frequent; too short; two equally frequent tags are meant.
        ("STADIUMS", 500), ("TSADIUMZ", 1), ("STADIUMZ", 6), ("GOALS", 900), ("GOALZ", 1), ("MATCHA", 300), ("MATCHB", 300), ("MATCHC", 3), ("É" * 5000, 1),
    ]
    got = {r.hashtag: (r.own_n, r.n, r.misspellings) for r in merge_misspellings(spark.createDataFrame(rows, "hashtag string, n long")).collect()}
    assert got.pop("ABCDEFGH") == (100_000_000, 101_010_101, ["ABCDEF", "ABCDEFG", "ABCDEX", "ABCDYX"])
    assert got.pop("MATCHA") == (300, 303, ["MATCHC"])
    assert all(own == n and not merged for own, n, merged in got.values()) and len(got) == 7
    assert merge_misspellings(spark.createDataFrame([], "hashtag string, n long")).count() == 0
