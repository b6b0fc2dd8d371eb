"""Every named query as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet file per table:
``tweet_lines`` (dump lines with ``dump_date``, ``file``, ``line_no``,
``value``), ``tweet_stream`` (the message feed), ``tag_count_lines`` (an
earlier ``TAG<TAB>COUNT`` result), ``code_lines`` and ``alias_lines`` (the
two lookup files, one row per line). Each function reads the tables it
needs and returns a DataFrame; only the jobs write files, below the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.text import java_trim, utf16_length
from tagtally.functions.time import epoch_day
from tagtally.operators import cooccurrence, countries, days, hashtags, lengths, match_ups, misspellings, models, nation_words, quality
from tagtally.operators import tweets as tw
from tagtally.plans import jobs, reports, totals
from tagtally.session import ensure_checkpoint_dir, new_run_dir
from tagtally.sources import lookups as lk
from tagtally.sources.tag_counts import parse_tag_count_lines
from tagtally.streaming import feed
from tagtally.tables import (
    ALIAS_LINES,
    CODE_LINES,
    SUPPORTER_LINES,
    TAG_COUNT_LINES,
    TWEET_LINES,
    TWEET_STREAM,
    read_table,
    table_path,
)

# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TWEET_LINES)


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tw.parse_tweets(_lines(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tw.valid_epochs(_tweets(spark, tables_dir))


def _valid_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days.tweet_days(_valid(spark, tables_dir))


def _occurrences(spark: SparkSession, tables_dir: str, keep=("file", "line_no"), **kw) -> DataFrame:
    return hashtags.extract_hashtags(_tweets(spark, tables_dir), keep=keep, **kw)


def _lookup_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, CODE_LINES), read_table(spark, tables_dir, ALIAS_LINES)


def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.dedupe_lookups(lk.read_lookups(*_lookup_lines(spark, tables_dir)))


def _count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_tag_count_lines(read_table(spark, tables_dir, TAG_COUNT_LINES))


# ---------------------------------------------------------------- lines and tweets


def read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line as it is stored: empty and repeated lines kept."""
    return _lines(spark, tables_dir).select("value")


def parse_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-field dump lines split into epoch_raw, tweet_id, text, device."""
    return _tweets(spark, tables_dir).select(
        "file", "line_no", "epoch_raw", "tweet_id", "text", "device"
    )


def valid_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets whose epoch is a strict integer of milliseconds in years 1-9999."""
    return _valid(spark, tables_dir).select(
        "file", "line_no", "epoch_ms", "tweet_id", "text", "device"
    )


def tweet_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tweet's UTF-16 length and five-unit length band."""
    return lengths.tweet_length_bands(_tweets(spark, tables_dir)).select(
        "file", "line_no", "text_len", "bucket_lo", "bucket_hi", "bucket"
    )


def tweet_days(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each valid tweet's calendar day in ``tz`` as a date and a dd/MM/yyyy label."""
    return days.tweet_days(_valid(spark, tables_dir), tz).select(
        "file", "line_no", "epoch_ms", "day", "day_label"
    )


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence in dump tweets, upper-cased."""
    return _occurrences(spark, tables_dir).select("file", "line_no", "pos", "hashtag")


def extract_hashtags_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences in feed texts, the '#' always stripped."""
    feed = read_table(spark, tables_dir, TWEET_STREAM)
    return hashtags.extract_hashtags(feed, keep=("tweet_id", "arrived_at"), clean=True).select(
        "tweet_id", "arrived_at", "pos", "hashtag"
    )


# ---------------------------------------------------------------- counts


def length_histogram(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    """Tweets per text-length band."""
    return lengths.length_histogram(_tweets(spark, tables_dir), width).select(
        "bucket", "bucket_lo", "bucket_hi", "n"
    )


def daily_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Tweets with a valid epoch per calendar day in ``tz``."""
    return days.daily_counts(_valid(spark, tables_dir), tz)


def daily_counts_in_zone(spark: SparkSession, tables_dir: str, tz: str = "Asia/Kolkata") -> DataFrame:
    """Daily counts as seen in a zone with a half-hour offset."""
    return days.daily_counts(_valid(spark, tables_dir), tz)


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every hashtag over the whole dump."""
    return hashtags.hashtag_counts(_occurrences(spark, tables_dir, keep=()))


def popular_hashtags(spark: SparkSession, tables_dir: str, min_count: int = 50) -> DataFrame:
    """Hashtags used at least ``min_count`` times in total."""
    return hashtags.popular_hashtags(hashtag_counts(spark, tables_dir), min_count)


# ---------------------------------------------------------------- count files and lookups


def read_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines typed as (file, line_no, hashtag, n); a bad count fails."""
    return _count_lines(spark, tables_dir).select("file", "line_no", "hashtag", "n")


def read_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lookups parsed naively: header skipped, two-field lines, trimmed."""
    return lk.read_lookups(*_lookup_lines(spark, tables_dir)).select(
        "lookup", "line_no", "key", "country"
    )


def dedupe_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup row per key, the later line winning."""
    return _lookups(spark, tables_dir).select("lookup", "key", "country")


def lookup_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines of both lookups together."""
    return lk.lookup_row_count(*_lookup_lines(spark, tables_dir))


def match_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines with the nation whose code equals the whole trimmed tag."""
    return countries.match_codes(_count_lines(spark, tables_dir), _lookups(spark, tables_dir)).select(
        "file", "line_no", "hashtag", "n", "code_country"
    )


def match_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines with the nation of the best alias found inside the tag."""
    return countries.match_aliases(_count_lines(spark, tables_dir), _lookups(spark, tables_dir)).select(
        "file", "line_no", "hashtag", "n", "alias_country"
    )


def label_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines labelled: code match, else alias match, else 'none'."""
    return countries.label_countries(_count_lines(spark, tables_dir), _lookups(spark, tables_dir)).select(
        "hashtag", "country", "n"
    )


def combine_tag_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All count files merged: one total per trimmed tag, with its line count."""
    return (
        _count_lines(spark, tables_dir)
        .groupBy(java_trim("hashtag").alias("hashtag"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("lines"))
    )


def alias_needle_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases sharing a six-character needle, and the nation that wins."""
    return countries.alias_needle_conflicts(_lookups(spark, tables_dir))


def country_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many count lines and occurrences the lookups label."""
    labelled = countries.label_countries(_count_lines(spark, tables_dir), _lookups(spark, tables_dir))
    return countries.coverage(labelled)


def country_support_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count lines and summed counts per labelled nation, 'none' included."""
    labelled = countries.label_countries(_count_lines(spark, tables_dir), _lookups(spark, tables_dir))
    return countries.support_totals(labelled)


# ---------------------------------------------------------------- data quality


def dropped_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and files per validation outcome: 'fields', 'epoch' or 'ok'."""
    return quality.dropped_line_report(tw.classify_lines(_lines(spark, tables_dir)))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected dump line with its reason and field count."""
    return quality.quarantine(tw.classify_lines(_lines(spark, tables_dir)))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines stored more than once, with copies, files and dump-date span."""
    return quality.repeated_lines(_lines(spark, tables_dir))


def deduped_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tweet ids and lines per UTC day."""
    return quality.deduped_daily_volume(_valid_with_day(spark, tables_dir))


def late_collected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet lines filed under a dump day other than their own day."""
    return quality.late_collected_lines(_valid_with_day(spark, tables_dir))


# ---------------------------------------------------------------- volume views


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per whole UTC hour."""
    return days.hourly_counts(_valid(spark, tables_dir))


def daily_volume_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's count with the sum and mean of its trailing seven calendar days."""
    daily = days.daily_counts(_valid(spark, tables_dir)).select("day", "n")
    return days.rolling_week(daily).select("day", "n", "n_7d", "avg_7d")


def length_histogram_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per (posting app, length band)."""
    return lengths.length_histogram(_tweets(spark, tables_dir), by=("device",)).select(
        "device", "bucket", "bucket_lo", "bucket_hi", "n"
    )


def device_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting app's tweets and share per UTC day."""
    return days.device_share_by_day(_valid_with_day(spark, tables_dir))


def length_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per (UTC day, length band)."""
    return lengths.length_histogram(_valid_with_day(spark, tables_dir), by=("day",)).select(
        "day", "bucket", "bucket_lo", "bucket_hi", "n"
    )


# ---------------------------------------------------------------- hashtag profiles


def merge_misspelt_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts with those of their likely misspellings added."""
    return misspellings.merge_misspellings(hashtag_counts(spark, tables_dir))


def hashtags_per_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tweets carry k hashtag occurrences, for each k."""
    return hashtags.hashtags_per_tweet(_tweets(spark, tables_dir))


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: occurrences, lines, distinct ids, first and last UTC day."""
    tweets = _tweets(spark, tables_dir).withColumn(
        "day", F.when(tw.epoch_millis("epoch_raw").isNotNull(), days.epoch_day(tw.epoch_millis("epoch_raw")))
    )
    per_line = hashtags.line_hashtag_counts(tweets, keep=("tweet_id", "day"))
    return hashtags.hashtag_reach(per_line).select("hashtag", "n", "tweets", "ids", "first_day", "last_day")


def hashtag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings behind each normalised hashtag, with counts."""
    occ = _occurrences(spark, tables_dir, keep=(), with_spelling=True)
    return hashtags.hashtag_spellings(occ)


def _daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_line = hashtags.line_hashtag_counts(days.tweet_days(_valid(spark, tables_dir)), keep=("day",))
    return hashtags.daily_hashtag_counts(per_line)


def daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC day, hashtag): occurrences and tweet lines."""
    return _daily_hashtag_counts(spark, tables_dir).select("day", "hashtag", "n", "tweets")


def top_hashtags_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each UTC day, ties sharing a rank."""
    ranked = hashtags.top_per_group(_daily_hashtag_counts(spark, tables_dir), "day", "n", k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "hashtag", "n")


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a tag is used at least three times its previous-week mean."""
    return hashtags.trending(_daily_hashtag_counts(spark, tables_dir))


def hashtag_pairs(spark: SparkSession, tables_dir: str, min_lines: int = 50) -> DataFrame:
    """Pairs of different hashtags sharing at least ``min_lines`` tweet lines."""
    sets = hashtags.line_hashtag_sets(_tweets(spark, tables_dir))
    return cooccurrence.pair_counts_from_sets(sets, min_lines)


# ---------------------------------------------------------------- countries in tweets


def _labelled_line_tags(spark: SparkSession, tables_dir: str, tweets: DataFrame, line_cols) -> DataFrame:
    """``(line_cols..., hashtag, k, country)`` for lines using nation-labelled tags.

    Occurrences are folded per (line, tag) first; the distinct tags to label
    come from that same folded table, so the plan shuffles the occurrences
    once and reuses the exchange instead of scanning the dump twice.
    """
    occ = hashtags.extract_hashtags(tweets, keep=line_cols).where(F.col("hashtag").isNotNull())
    per_line = occ.groupBy(*line_cols, "hashtag").agg(F.count(F.lit(1)).alias("k"))
    # Totals per tag keep the per-line aggregate in this branch too (a plain
    # distinct would be planned straight from the occurrences again).
    tags = per_line.groupBy("hashtag").agg(F.sum("k").alias("_n")).where(F.col("_n") > 0)
    labels = countries.label_countries(tags, _lookups(spark, tables_dir), distinct=True).where(
        F.col("country") != countries.NO_COUNTRY
    )
    return per_line.join(labels.select("hashtag", "country"), "hashtag")


def country_daily_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC day, nation): labelled occurrences and tweet lines using them."""
    tweets = days.tweet_days(_valid(spark, tables_dir))
    tagged = _labelled_line_tags(spark, tables_dir, tweets, ("day", "file", "line_no"))
    per_line = tagged.groupBy("day", "country", "file", "line_no").agg(F.sum("k").alias("_k"))
    return per_line.groupBy("day", "country").agg(
        F.sum("_k").alias("n"), F.count(F.lit(1)).alias("tweets")
    )


def country_rivalries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet lines naming two different nations, per unordered pair of nations."""
    tagged = _labelled_line_tags(spark, tables_dir, _tweets(spark, tables_dir), ("file", "line_no"))
    per_line = tagged.select("file", "line_no", F.col("country").alias("hashtag"))
    pairs = cooccurrence.pair_counts(per_line)
    return pairs.select(
        F.col("tag_a").alias("country_a"), F.col("tag_b").alias("country_b"), "tweets"
    )


def country_typical_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words at least twice as frequent in tweets about a nation as in all."""
    supporters = tw.parse_tweets(read_table(spark, tables_dir, SUPPORTER_LINES))
    return nation_words.typical_words(supporters, _lookups(spark, tables_dir))


def country_match_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches between two nations, by how much was tweeted about them."""
    day = epoch_day(tw.epoch_millis("epoch_raw"))
    return match_ups.match_ups(_tweets(spark, tables_dir).select("text", day.alias("day")), _lookups(spark, tables_dir))


# ---------------------------------------------------------------- approximate answers


def approx_distinct_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct hashtags per UTC day (1% standard error)."""
    occ = hashtags.extract_hashtags(days.tweet_days(_valid(spark, tables_dir)), keep=("day",))
    return occ.groupBy("day").agg(
        F.approx_count_distinct("hashtag", rsd=0.01).cast("double").alias("distinct_est")
    )


def approx_distinct_tweets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tweet ids per UTC day (0.5% standard error)."""
    return (
        days.tweet_days(_valid(spark, tables_dir))
        .groupBy("day")
        .agg(F.approx_count_distinct("tweet_id", rsd=0.005).cast("double").alias("tweets_est"))
    )


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of UTF-16 text length with rank error far below one percent."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    est = _tweets(spark, tables_dir).agg(
        F.percentile_approx(utf16_length("text"), qs, 10_000).alias("_v")
    )
    probs = F.array(*[F.lit(q) for q in qs])
    return est.select(F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("text_len"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.text_len").cast("bigint").alias("text_len")
    )


def approx_hashtag_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of all occurrences.

    Counted exactly: a distributed hash aggregate keeps per-task memory
    bounded by spilling, and the exact count meets any error bound. The total
    is a scalar subquery, not a join.
    """
    counts = hashtag_counts(spark, tables_dir)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "hashtag", F.col("n").cast("double").alias("n_est")
    )


def stratified_tweet_sample(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``k`` tweet lines per UTC day, drawn uniformly at random.

    Each line gets a pseudo-random key hashed from the seed and the line's
    identity, so the draw does not depend on partitioning; the ``k`` smallest
    keys of a day are kept, a partial top-k before the shuffle.
    """
    tweets = days.tweet_days(_valid(spark, tables_dir))
    key = F.xxhash64(F.lit(seed), "file", "line_no")
    w = Window.partitionBy("day").orderBy(key, "file", "line_no")
    return (
        tweets.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("day", "file", "line_no", "text")
    )


# ---------------------------------------------------------------- co-occurrence graphs


def _popular_graph(spark: SparkSession, tables_dir: str, min_edge: int):
    occ = _occurrences(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # Checkpointed, since every round of a graph algorithm reads both again.
    popular = hashtags.popular_hashtags(hashtags.hashtag_counts(occ.select("hashtag"))).select("hashtag").checkpoint()
    pairs = cooccurrence.pair_counts(occ.select("file", "line_no", "hashtag"), min_edge, keep=popular).checkpoint()
    return popular, pairs


def hashtag_components(spark: SparkSession, tables_dir: str, min_edge: int = 5) -> DataFrame:
    """Connected components of popular hashtags linked by shared tweet lines."""
    popular, pairs = _popular_graph(spark, tables_dir, min_edge)
    nodes = popular.select(F.col("hashtag").alias("node"))
    comp = cooccurrence.connected_components(nodes, cooccurrence.undirected(pairs))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("hashtag"), "component", "size"
    )


def hashtag_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of popular hashtags on the co-occurrence graph, weights = shared lines."""
    popular, pairs = _popular_graph(spark, tables_dir, 1)
    nodes = popular.select(F.col("hashtag").alias("node"))
    ranks = cooccurrence.pagerank(nodes, cooccurrence.undirected(pairs, weight="tweets"))
    return ranks.select(F.col("node").alias("hashtag"), "rank")


# ---------------------------------------------------------------- jobs


def _run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)


def length_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-band counts of the whole dump, written as three sorted TSV files."""
    out = _run_dir(spark, "length_band_job")
    return jobs.length_band_job(spark, [table_path(tables_dir, TWEET_LINES)], out, input_format="parquet")


def daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tweet counts of the whole dump, written as three sorted TSV files."""
    out = _run_dir(spark, "daily_volume_job")
    return jobs.daily_volume_job(spark, [table_path(tables_dir, TWEET_LINES)], out, input_format="parquet")


def popular_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used at least 50 times, written as three sorted TSV files."""
    out = _run_dir(spark, "popular_hashtags_job")
    return jobs.popular_hashtags_job(spark, [table_path(tables_dir, TWEET_LINES)], out, input_format="parquet")


def country_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count line labelled with its nation, written as one sorted file."""
    out = _run_dir(spark, "country_label_job")
    codes, aliases = _lookup_lines(spark, tables_dir)
    result = jobs.country_label_job(
        spark, [table_path(tables_dir, TAG_COUNT_LINES)], codes, aliases, out, input_format="parquet"
    )
    return result.rows


def hashtag_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular hashtags counted and labelled in one run, written as one sorted file."""
    out = _run_dir(spark, "hashtag_country_job")
    codes, aliases = _lookup_lines(spark, tables_dir)
    result = jobs.hashtag_country_job(
        spark, [table_path(tables_dir, TWEET_LINES)], codes, aliases, out, input_format="parquet"
    )
    return result.rows


def hashtag_country_labels(spark: SparkSession, tables_dir: str, min_count: int = 50) -> DataFrame:
    """Popular hashtags with their probable nation, computed without writing."""
    popular = popular_hashtags(spark, tables_dir, min_count)
    return countries.label_countries(popular, _lookups(spark, tables_dir), distinct=True).select(
        "hashtag", "country", "n"
    )


def dump_to_tweet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tweets written as a day-partitioned table, other lines quarantined."""
    out = _run_dir(spark, "dump_to_tweet_table")
    return jobs.dump_to_tweet_table(spark, [table_path(tables_dir, TWEET_LINES)], out, input_format="parquet")


def repair_rejected_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines moved from quarantine to the tweet table, with what was repaired."""
    out = _run_dir(spark, "repair_rejected_tweets")
    jobs.dump_to_tweet_table(spark, [table_path(tables_dir, TWEET_LINES)], out, input_format="parquet")
    return jobs.repair_rejected_tweets(spark, out)


def extend_alias_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested aliases for unknown hashtags; a longer alias lookup is written."""
    supporters = read_table(spark, tables_dir, SUPPORTER_LINES)
    return jobs.extend_alias_lookup(spark, supporters, *_lookup_lines(spark, tables_dir), f"{_run_dir(spark, 'extend_alias_lookup')}/aliases")


def tweet_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports of the dump, written in one run."""
    out = _run_dir(spark, "tweet_reports_job")
    return reports.tweet_reports_job(
        spark, [table_path(tables_dir, TWEET_LINES)], *_lookup_lines(spark, tables_dir), out, input_format="parquet"
    )


def unified_tweet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump and feed as one table with one row per tweet."""
    feed_rows = read_table(spark, tables_dir, TWEET_STREAM)
    return jobs.unified_tweet_table(spark, _lines(spark, tables_dir), feed_rows, _run_dir(spark, "unified_tweet_table"))


def published_totals_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier published hashtag totals against a recount of the dump."""
    return hashtags.audit_totals(combine_tag_count_files(spark, tables_dir), hashtag_counts(spark, tables_dir))


def merge_hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag totals kept by upserting each dump date's counts."""
    out = _run_dir(spark, "merge_hashtag_totals")
    return totals.merge_hashtag_totals(spark, _lines(spark, tables_dir), out)


# ---------------------------------------------------------------- streaming over the feed


def _feed_path(tables_dir: str) -> str:
    """The feed table, a file or a folder of files; a stream finds a single file only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{TWEET_STREAM}[.]parquet"


def stream_tweet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ingested as a stream: one row per tweet id, from its first arrival."""
    work = _run_dir(spark, "stream_tweet_ingest")
    return feed.ingest_feed(spark, _feed_path(tables_dir), f"{work}/tweets", f"{work}/checkpoint")


def stream_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct-tweet counts per UTC day over the feed."""
    return feed.stream_daily_volume(spark, _feed_path(tables_dir), _run_dir(spark, "stream_daily_volume"))


def stream_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hashtag occurrence and tweet counts over the feed."""
    return feed.stream_hashtag_counts(spark, _feed_path(tables_dir), _run_dir(spark, "stream_hashtag_counts"))


def stream_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running length-band counts over the feed."""
    return feed.stream_length_histogram(spark, _feed_path(tables_dir), _run_dir(spark, "stream_length_histogram"))


def stream_device_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tweet counts per UTC event hour and posting app over the feed."""
    return feed.stream_device_hourly_volume(spark, _feed_path(tables_dir), _run_dir(spark, "stream_device_hourly_volume"))


def stream_country_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running nation-labelled hashtag counts over the feed."""
    return feed.stream_country_support(spark, _feed_path(tables_dir), _lookups(spark, tables_dir), _run_dir(spark, "stream_country_support"))


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: feed tweets, those over an hour late, and the largest delay."""
    return feed.stream_late_arrivals(spark, _feed_path(tables_dir), _run_dir(spark, "stream_late_arrivals"))


def stream_popular_hashtag_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per hashtag when its running count over the feed reaches 50."""
    return feed.stream_popular_hashtag_alerts(spark, _feed_path(tables_dir), _run_dir(spark, "stream_popular_hashtag_alerts"))


# ---------------------------------------------------------------- models


def daily_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Tweet volume forecast for the seven days after the last day of the dump."""
    daily = days.daily_counts(_valid(spark, tables_dir)).select("day", "n")
    return models.forecast_daily_volume(daily, horizon)


def hashtag_country_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation predicted for every hashtag from the words and hashtags around it.

    Trained on the lookup-labelled tags; ``split`` tells which tags were
    trained on, held out for the accuracy estimate, or had no lookup label.
    """
    ensure_checkpoint_dir(spark)
    # Labels and features both need the tags; the dump is read once for both.
    vectors = models.tag_context_vectors(_tweets(spark, tables_dir)).checkpoint()
    labels = countries.label_countries(vectors.select("hashtag"), _lookups(spark, tables_dir), distinct=True)
    result, _ = models.hashtag_country_model(vectors, labels)
    return result


def hashtag_country_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation: hashtags that the lookups label so, that the model predicts
    so without their own label, and those where both agree."""
    ensure_checkpoint_dir(spark)
    supporters = tw.parse_tweets(read_table(spark, tables_dir, SUPPORTER_LINES))
    vectors = models.tag_context_vectors(supporters).checkpoint()
    labels = countries.label_countries(vectors.select("hashtag"), _lookups(spark, tables_dir), distinct=True)
    return models.country_confusion(models.held_out_countries(vectors, labels))


def tweet_topic_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Topic clusters of tweets by words and hashtags: size and top terms."""
    _, summary = models.topic_clusters(_tweets(spark, tables_dir), k=k)
    return summary


def country_label_propagation(spark: SparkSession, tables_dir: str, min_edge: int = 5) -> DataFrame:
    """Nations spread from lookup-labelled popular hashtags to unlabelled ones
    over the co-occurrence graph (edges: tags sharing ``min_edge`` lines)."""
    popular, pairs = _popular_graph(spark, tables_dir, min_edge)
    labelled = countries.label_countries(popular, _lookups(spark, tables_dir), distinct=True)
    nodes = labelled.select(F.col("hashtag").alias("node"), F.col("country").alias("label"))
    spread = cooccurrence.propagate_labels(nodes, cooccurrence.undirected(pairs, weight="tweets"))
    return spread.select(
        F.col("node").alias("hashtag"), F.col("label").alias("country"), "source", "round"
    )


def stream_windowed_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts per one-hour event-time window of the feed, closed by a watermark."""
    return feed.stream_windowed_hashtag_counts(spark, _feed_path(tables_dir), _run_dir(spark, "stream_windowed_hashtag_counts"))


def stream_trending_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for hashtags surging in a sliding ten-minute window of the feed."""
    return feed.stream_trending_alerts(spark, _feed_path(tables_dir), _run_dir(spark, "stream_trending_alerts"))
