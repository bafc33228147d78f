"""Ready-made jobs over the standard corpus tables, each a function of (spark, data_dir).

``documents`` holds doc_id, text, lang, source and n_chars; ``labels`` marks some documents
with quality and toxic; ``benchmark`` holds the test items that must stay out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforest.llm import (
    copied, curve_shards, decontamination, host_rules, line_dedup, mixing, pitman_yor, quality, simhash, surrogates, toxicity,
)

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """The fold of a document, from its id alone: the same in every table and on every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every text under a model learnt from the documents outside fold 2 of 7."""
    return pitman_yor.score_texts(_table(spark, data_dir, "documents"), fold(7) != 2).withColumn("held_out", fold(7) == 2)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_labelled(docs, _table(spark, data_dir, "labels").filter(fold(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("quality").alias("score"), F.col("is_good").cast("int").alias("predicted")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, its host's record included."""
    return host_rules.judge(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_labelled(docs, _table(spark, data_dir, "labels").filter(fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted")
    )


def curve_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document when files follow a curve through its metadata."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "source", *text_size())
    placed = curve_shards.shard_by_curve(docs, SHARDS, ties=("text_crc32", "doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def text_size() -> tuple[Column, Column]:
    """``size`` in bytes with 16 for the row itself, and ``text_crc32``; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text with its personal data replaced by surrogates.

    The key comes from the setting ``spark.trendforest.surrogate.key``.
    """
    key = spark.conf.get("spark.trendforest.surrogate.key", "corpus")
    return surrogates.replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text without the lines that an earlier line of the corpus repeats."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def uncopied_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are copied from smaller ids, and a checksum of the others."""
    kept = copied.drop_copied(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
