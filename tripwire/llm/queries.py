"""The corpus operators applied to whole landed tables, with compact results.

Each function takes the Spark session and the folder of the tables. Positions
and texts are returned as counts and digests, from which two runs can be
compared; the operators themselves return the spans, texts and placements.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import decontaminate, language_model, licences, packing, pii, quality, secret_scan, sharding, simhash, substrings, url_filter
from tripwire.llm.text import prefer_small_batches
from tripwire.llm.url_filter import Rule

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prefer_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.assign_shards(docs, ["doc_id", "size", "text_crc32"], SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = quality.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), quality.failed(F.col("measures")).alias("base_failed"), "kept")


def _digest(docs: DataFrame, found: str, base: tuple[str, ...]) -> DataFrame:
    """Counts by kind, and spans as ``kind:start:end`` lists: those of the base kinds as a digest, all in full."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(found, lambda s: s["kind"].isin(*kinds))

    counts = (F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base)
    return docs.select("doc_id", *counts, F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col(found)).alias("spans"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data."""
    docs = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return _digest(docs, "personal_data", pii.BASE)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    docs = secret_scan.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return _digest(docs, "secrets", secret_scan.KINDS[:3])


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that decides it and its verdict."""
    return url_filter.filter_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return simhash.near_copies(table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it contains."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.find_licences(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an earlier one has."""
    return substrings.remove_repeats(table(spark, folder, "documents"), with_text=False)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a language model trained on six sevenths of them, chosen by id."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2)
    model = language_model.train(docs.where("NOT held_out"))
    scored = docs.select("doc_id", "held_out", model.scores("text").alias("found"))
    counts = ("n_tokens", "n_known")
    return scored.select(
        "doc_id", "held_out", *(f"found.{c}" for c in counts), F.lit(model.train_tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score"
    )
