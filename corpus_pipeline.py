"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.mixing import mix_sources
from tagtally.llm.near_duplicates import near_duplicates
from tagtally.llm.packing import pack_sequences
from tagtally.llm.quality import fit_quality, label_sample, score_quality
from tagtally.llm.repeated_passages import remove_repeats
from tagtally.session import new_run_dir
from tagtally.tables import table_path

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where("quality is not null")
    known = label_sample(docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").alias("label")))
    weights = fit_quality(known)
    return score_quality(docs, weights).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Each group keeps one row, with the smallest id. Rows without an id are
    compared like all others and come last. Rows are told apart by a hash of
    id and text, because ids can be missing or repeated.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, "row_key").select("row_key", "component_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return keyed.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier; documents that were nothing else go."""
    cut = remove_repeats(docs, whole_characters=True).where("size(removed) = 0 or length(kept_bytes) > 0")
    text = F.decode("kept_bytes", "UTF-8")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    mixed = mix_sources(docs)
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return mixed.where("mix_copies > 0").select(*docs.columns, copies.alias("mix_copy")).drop("mix_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the mix into sequences of up to 2048 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
