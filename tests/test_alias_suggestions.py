import pytest
from pyspark.sql import functions as F

from tagtally.operators.alias_suggestions import suggest_aliases
from tagtally.operators.countries import label_countries
from tagtally.operators.hashtags import extract_hashtags
from tagtally.operators.tweets import parse_tweets
from tagtally.plans import jobs
from tagtally.sources.lookups import dedupe_lookups, read_lookup_file, read_lookups
from tagtally.tables import read_table


def test_suggestions_at_their_limits(spark):
    # Made-up tweets: how often each text stands in the dump.
    texts = {
        "#ALD #Fivefold #fivefold": 5, "#ALD #Fourfold": 4, "#Fourfold": 9,
        # Half of the tweets are not more than half; two nations in every tweet tie.
        "#ALD #Halfway": 3, "#BRV #Halfway": 3, "#ALD #BRV #Bothsides": 6,
        # The needle 'SHARED' also matches a hashtag without a nation, and one of another nation.
        "#ALD #SharedOne": 5, "#SharedTwo": 1, "#BRV #ALD #BrevanShared": 1, "": 3,
    }
    tweets = spark.createDataFrame([(t,) for t, n in texts.items() for _ in range(n)] + [(None,)], "text string")
    lookups = spark.createDataFrame([("code", "ALD", "ALDORIA"), ("code", "BRV", "BREVANIA"), ("alias", "BREVANIA", "BREVANIA")], "lookup string, key string, country string")
    got = {tuple(r) for r in suggest_aliases(tweets, lookups).collect()}
    assert got == {("FIVEFOLD", "ALDORIA", 5, 5, 0), ("SHAREDONE", "ALDORIA", 5, 5, 2)}
    assert suggest_aliases(tweets.limit(0), lookups).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_extended_lookup_labels_only_what_was_suggested(spark, data_root, tmp_path, tables):
    lines, codes, aliases = (read_table(spark, f"{data_root}/{tables}", t) for t in ("supporter_lines", "code_lines", "alias_lines"))
    found = jobs.extend_alias_lookup(spark, lines, codes, aliases, f"{tmp_path}/aliases")
    new = read_lookup_file(spark, f"{tmp_path}/aliases")
    before = [r.value for r in aliases.orderBy("line_no").collect()]
    after = [r.value for r in new.orderBy("line_no").collect()]
    added = {r.alias: r.country for r in found.where("side_hits = 0").collect()}
    assert after[: len(before)] == before and sorted(after[len(before) :]) == sorted(f"{a},{c}" for a, c in added.items())

    tags = extract_hashtags(parse_tweets(lines)).select("hashtag").distinct()
    old = label_countries(tags, dedupe_lookups(read_lookups(codes, aliases))).withColumnRenamed("country", "old")
    both = old.join(label_countries(tags, dedupe_lookups(read_lookups(codes, new))), "hashtag")
    assert {r.hashtag: r.country for r in both.where(F.col("old") != F.col("country")).collect()} == added != {}
