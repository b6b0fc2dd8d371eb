"""Each corpus step applied to the whole of its table, as (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.embedding_duplicates import near_duplicate_vectors
from tagtally.llm.fingerprints import code, fingerprint, likeness, with_next
from tagtally.llm.mixing import mix_sources
from tagtally.llm.near_duplicates import near_duplicates
from tagtally.llm.packing import pack_sequences
from tagtally.llm.page_text import page_texts
from tagtally.llm.quality import fit_quality, label_sample, score_quality
from tagtally.llm.repeated_passages import remove_repeats
from tagtally.llm.sharding import shard_rows
from tagtally.llm.tokens import token_counts
from tagtally.llm.vector_search import top_inner_products
from tagtally.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped where 85 % of their five-word shingles agree."""
    return near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    counts = token_counts(_table(spark, tables_dir, "documents"), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document for a mix of sources by 1, 2, 3, ..."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of up to 2048 tokens."""
    pieces = pack_sequences(_table(spark, tables_dir, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in eight shards of near equal bytes; equal texts stay together."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    sharded = shard_rows(rows, F.col("size"), F.col("text_hash"), ["doc_id"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from four fifths of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learnt = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    texts = docs.select("doc_id", "text")
    scored = score_quality(texts, fit_quality(label_sample(texts, learnt)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of documents and of their edited texts, compared.

    The edit replaces the last third of a text by the start of the next
    document's, going down in ``doc_id`` and round from the last to the first.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, in_order = with_next(docs.withColumn("own", fingerprint("text")["hashes"]), "doc_id", "text", "own")
    n_chars, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - third)"), F.expr("left(next_text, third)"))
    printed = (
        rows.withColumns({"third": third, "next_text": F.lead("text").over(in_order), "next": F.lead("own").over(in_order)})
        .where("not follows")
        .withColumn("edited", F.coalesce(edited, F.lit("")))
        .select("*", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
        .withColumn("other", fingerprint("edited")["hashes"])
    )
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        code(F.col("own")).alias("fingerprint"),
        code(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked where their cosine is 0.95 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length("kept_bytes") + F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page."""
    return page_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products, for every 50th id."""
    return top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
