"""Models over tweets, trained with Spark ML.

* ``forecast_daily_volume``: next days' tweet volume from a log-linear model
  of the recent daily counts with a trend and a weekday effect.
* ``hashtag_country_model``: predicts the nation a hashtag supports from the
  words and hashtags it is used with, learning from tags the lookups label;
  reports held-out accuracy.
* ``topic_clusters``: k-means over TF-IDF vectors of tweet words and
  hashtags, with each cluster's size and most frequent terms.

Term vectors use feature hashing into a fixed number of buckets, so the
vocabulary never passes through the driver and per-tag vectors are bounded
whatever a tag's popularity.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.hashtags import HASHTAG_PATTERN, hashtag_from_match, hashtag_matches
from tagtally.operators.hashtags import hashtag_candidates, hashtags_in_text
from tagtally.session import ensure_checkpoint_dir

_WORD_SPLIT = r"[^\p{L}\p{N}_]+"


def text_terms(text: Column | str) -> Column:
    """Lower-cased words of the text, plus its hashtags as ``#TAG`` terms."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(t), _WORD_SPLIT), lambda w: w != "")
    tags = F.transform(hashtag_matches(t), lambda m: F.concat(F.lit("#"), hashtag_from_match(m, clean=True)))
    return F.concat(words, tags)


# ---------------------------------------------------------------- forecast


def forecast_daily_volume(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast ``horizon`` days after the last day of ``daily`` (day, n).

    Fits ``log1p(n) ~ trend + weekday`` by least squares on all days; a day
    counts half as much as one four weeks later. Missing days are not
    filled: a day without tweets has no row. Returns ``(day, n_forecast)``.
    """
    spark = daily.sparkSession
    ensure_checkpoint_dir(spark)
    # The series is small; materialising it once spares recomputing the
    # daily counts from the dump for every pass the fit makes.
    daily = daily.select("day", "n").checkpoint()
    last = daily.agg(F.max("day")).scalar()
    day_no = F.unix_date("day")
    weight = F.pow(F.lit(0.5), F.date_diff(last, "day") / F.lit(28.0))
    labelled = daily.withColumns({"label": F.log1p(F.col("n").cast("double")), "weight": weight})
    features = _forecast_features(labelled, day_no)
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01).fit(features)
    future = (
        spark.range(1, horizon + 1)
        .select(F.date_add(last, F.col("id").cast("int")).alias("day"))
    )
    predicted = model.transform(_forecast_features(future, day_no))
    return predicted.select(
        "day", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("n_forecast")
    ).orderBy("day")


def _forecast_features(df: DataFrame, day_no: Column) -> DataFrame:
    weekday = F.dayofweek("day")
    dummies = [F.when(weekday == d, 1.0).otherwise(0.0) for d in range(2, 8)]
    cols = [day_no.cast("double")] + dummies
    return df.withColumn("features", array_to_vector(F.array(*cols)))


# ---------------------------------------------------------------- hashtag nation model


def tag_context_vectors(tweets: DataFrame, buckets: int = 1 << 12) -> DataFrame:
    """``(hashtag, features)`` for each hashtag of ``tweets`` (column ``text``):
    in how many tweets with the tag each word and each other hashtag stands.

    The tag's own letters are no feature, since lookup labels follow from
    them. Counts are hashed into ``buckets``, log-scaled and brought to unit
    length. They are aggregated before any per-tag vector is built, so a tag
    used in a third of all tweets still yields one bounded vector.
    """
    words = F.split(F.lower(F.regexp_replace("text", HASHTAG_PATTERN, " ")), _WORD_SPLIT)
    lines = hashtag_candidates(tweets).select(
        F.array_distinct(hashtags_in_text("text")).alias("tags"),
        F.array_remove(F.array_distinct(words), "").alias("words"),
    )
    tagged = lines.select(F.explode("tags").alias("hashtag"), "tags", "words")
    others = F.transform(F.array_remove("tags", F.col("hashtag")), lambda t: F.concat(F.lit("#"), t))
    around = F.concat(F.array_remove("words", F.lower("hashtag")), others)
    counts = (
        tagged.select("hashtag", F.explode_outer(around).alias("term"))
        .groupBy("hashtag", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"))
        .agg(F.count("term").alias("n"))
    )
    # A bucket is listed once more each time its count doubles.
    times = F.ceil(F.log2(F.col("n") + 1)).cast("int")
    listed = counts.groupBy("hashtag").agg(F.flatten(F.collect_list(F.array_repeat("bucket", times))).alias("terms"))
    sparse = HashingTF(inputCol="terms", outputCol="tf", numFeatures=2 * buckets).transform(listed)
    return Normalizer(inputCol="tf", outputCol="features", p=2.0).transform(sparse).select("hashtag", "features")


def hashtag_country_model(vectors: DataFrame, labels: DataFrame, test_share: float = 0.2, seed: int = 7):
    """Train on lookup-labelled tags; return (predictions, held-out accuracy).

    ``labels`` are ``(hashtag, country)`` with ``'none'`` for unlabelled
    tags. Labelled tags are split by a hash of the tag into train and test;
    every tag gets a prediction and a ``split`` of 'train', 'test' or
    'unlabelled'.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # Training makes many passes; checkpointing the per-tag vectors (bounded
    # by tags x buckets) runs the extraction from the dump once.
    data = vectors.join(labels, "hashtag").checkpoint()
    is_labelled = F.col("country") != "none"
    in_test = (F.pmod(F.xxhash64(F.lit(seed), "hashtag"), F.lit(1000)) < F.lit(int(test_share * 1000)))
    data = data.withColumn(
        "split", F.when(~is_labelled, "unlabelled").when(in_test, "test").otherwise("train")
    )
    train = data.where(F.col("split") == "train")
    if train.limit(1).count() == 0:
        # Nothing to learn from: every tag is returned without a prediction.
        unpredicted = data.select(
            "hashtag",
            F.when(is_labelled, F.col("country")).alias("lookup_country"),
            F.lit(None).cast("string").alias("predicted_country"),
            F.lit(None).cast("double").alias("confidence"),
            "split",
        )
        return unpredicted, None
    scored = _predict_countries(train, data)
    result = scored.select(
        "hashtag",
        F.when(is_labelled, F.col("country")).alias("lookup_country"),
        "predicted_country",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "split",
    )
    test = result.where(F.col("split") == "test")
    accuracy = test.agg(F.avg((F.col("lookup_country") == F.col("predicted_country")).cast("double"))).first()[0]
    return result, accuracy


def _predict_countries(train: DataFrame, data: DataFrame) -> DataFrame:
    """``data`` with ``predicted_country`` and ``probability``, learnt from ``train``."""
    indexer = StringIndexer(inputCol="country", outputCol="label", handleInvalid="keep")
    clf = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    model = Pipeline(stages=[indexer, clf]).fit(train)
    # Unknown labels have an index of their own, which no nation stands for.
    names = F.array(*[F.lit(c) for c in model.stages[0].labels])
    known = F.slice(vector_to_array("probability"), 1, F.size(names))
    best = F.array_position(known, F.array_max(known)).cast("int")
    return model.transform(data).withColumn("predicted_country", F.element_at(names, best))


def held_out_countries(vectors: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every labelled hashtag by a model that didn't see its label.

    Labelled tags are dealt into ``folds`` parts, those of a nation evenly.
    Each part is predicted by the model of :func:`hashtag_country_model`
    trained on the others. Returns ``(hashtag, country, predicted_country)``.
    A single labelled tag leaves nothing to learn from and isn't predicted.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    place = F.row_number().over(Window.partitionBy("country").orderBy(F.xxhash64("hashtag"), "hashtag"))
    dealt = F.pmod(place + F.xxhash64("country"), F.lit(folds))
    parts = labels.where(F.col("country") != "none").select("hashtag", "country", dealt.alias("part"))
    data = vectors.join(parts, "hashtag").checkpoint()
    found = []
    for part in [r[0] for r in data.select("part").distinct().collect()]:
        train = data.where(F.col("part") != part)
        if not train.isEmpty():
            found.append(_predict_countries(train, data.where(F.col("part") == part)).select("hashtag", "country", "predicted_country"))
    empty = data.select("hashtag", "country", F.lit(None).cast("string").alias("predicted_country"))
    return reduce(DataFrame.union, found) if found else empty


def country_confusion(predicted: DataFrame) -> DataFrame:
    """Per nation: ``tags`` labelled so, ``predicted`` so, and ``agreed`` on."""
    same = F.col("country") == F.col("predicted_country")
    by_label = predicted.groupBy("country").agg(F.count(F.lit(1)).alias("tags"), F.count_if(same).alias("agreed"))
    by_guess = predicted.groupBy(F.col("predicted_country").alias("country")).agg(F.count(F.lit(1)).alias("predicted"))
    return by_label.join(by_guess, "country", "left").select("country", "tags", F.coalesce("predicted", F.lit(0)).alias("predicted"), "agreed")


# ---------------------------------------------------------------- topic clusters


# Bytes of text whose vectors one task reads again in each round of clustering.
PART_BYTES = 8_000_000


def _in_equal_parts(tweets: DataFrame) -> DataFrame:
    """``tweets`` in partitions of about ``PART_BYTES`` of text, however large
    the files are that they come from. Parts are sorted, so that a rerun with
    the same seed draws the same first centres."""
    size = tweets.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= PART_BYTES:
        return tweets
    return tweets.repartition(ceil(size / PART_BYTES)).sortWithinPartitions("file", "line_no", "text")


def topic_clusters(tweets: DataFrame, k: int = 8, top_terms: int = 10, seed: int = 11, buckets: int = 1 << 14):
    """Cluster tweets by TF-IDF of their terms; return (assignments, summary).

    ``assignments`` is ``(file, line_no, cluster)``; ``summary`` is
    ``(cluster, size, top_terms)`` with the cluster's most frequent terms.
    """
    parts = _in_equal_parts(tweets.select("file", "line_no", "text"))
    docs = parts.select("file", "line_no", text_terms("text").alias("terms")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=buckets)
    idf = IDF(inputCol="tf", outputCol="tfidf")
    unit = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[tf, idf, unit, km]).fit(docs)
    assigned = model.transform(docs).select("file", "line_no", "terms", "cluster")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    term_counts = assigned.select("cluster", F.explode("terms").alias("term")).groupBy("cluster", "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("term"))
    top = (
        term_counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top_terms)
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_t"))
        .select("cluster", F.transform("_t", lambda x: x["term"]).alias("top_terms"))
    )
    summary = sizes.join(top, "cluster").select(
        F.col("cluster").cast("int").alias("cluster"), "size", "top_terms"
    )
    return assigned.select("file", "line_no", F.col("cluster").cast("int").alias("cluster")), summary
