"""Prepare the documents table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it leaves.
:func:`run` writes the result of a stage as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veloledger.llm import near_documents, piece_tokens, quality_rules, secret_scan, source_mix
from veloledger.session import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from the labels table."""
    return quality_rules.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_documents.drop_near_copies(docs, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts; every document stays."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources have their target share of words."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return piece_tokens.encode_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
