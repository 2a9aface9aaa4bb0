"""Prepare a document corpus for training: filter, deduplicate, clean and pack it.

Each stage takes what its predecessor kept. All but the last return documents
with their own columns; the last returns their places in training sequences.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from docledger.llm.decontamination import decontaminate
from docledger.llm.packing import pack_documents
from docledger.llm.privacy import sanitise
from docledger.llm.quality import keep_good
from docledger.llm.simhash import drop_near_duplicates
from docledger.sources.tables import output_dir, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read unlike trusted ones."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with 5 % or more of their words in benchmark passages."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the words that give it away."""
    return sanitise(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), output_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{out}/{number}_{name.replace(' ', '_')}")
    return docs
