"""One function per text job: ``(spark, data_folder) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.llm.decontamination import find_benchmark_text, judge_contamination
from docledger.llm.encoded_secrets import find_secrets
from docledger.llm.language_model import score_texts
from docledger.llm.licenses import find_licenses
from docledger.llm.packing import pack_documents
from docledger.llm.privacy import find_personal_data
from docledger.llm.quality import MEASURES, judge_quality, ngram_ratios
from docledger.llm.resampling import draw_documents
from docledger.llm.simhash import near_duplicates
from docledger.llm.token_counts import count_tokens
from docledger.llm.toxicity import score_toxicity
from docledger.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and which exceed 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and whether that is 5 % of its words or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = judge_contamination(find_benchmark_text(docs, _table(spark, folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "benchmark_items"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return judge_quality(docs, ngram_ratios(docs, trusted)).select("doc_id", *MEASURES, "base_failed", "ratio", "kept")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words beside it that give it away."""
    return find_personal_data(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, in plain sight or in encoded layers."""
    return find_secrets(_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    """The document's fold by the checksum of its id; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model that holds out fold 1 of 5."""
    return score_texts(_table(spark, folder, "documents"), _fold(5) != 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a network that never learns from fold 1 of 3."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold(3) != 1)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names or quotes, and where it names them."""
    found = find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("licenses", lambda x: x["named"])
    labels = lambda held: F.array_join(F.array_sort(F.array_distinct(F.transform(held, lambda x: x["label"]))), ",")
    starts = F.transform(named, lambda x: x["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["containment"])), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components, one row for each component."""
    done = whiten(_table(spark, folder, "embeddings"))
    each = done.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "row.vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much they read like the benchmark."""
    return draw_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
