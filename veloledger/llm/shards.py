"""Deal documents into shards that all have the sources' mixture.

Proportional stratified interleaving: the rows of each source are ranked in a
shuffled order, and a row of rank r in a source of n rows gets the fractional
rank (r + 0.5) / n. In the order of fractional ranks every stretch holds each
source in proportion, so cutting that order into equal runs gives shards that
match the mixture and differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.ranking import running_sum, uniform
from veloledger.session import saved

SHARDS = 24


def interleave(rows: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    ``rows`` has row_id (unique), doc_id, size, text_crc32 and source (null is a
    source of its own). The order depends on them alone, not on how rows are read.
    """
    source_rows = rows.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_source_rows"))
    keyed = (rows.join(source_rows, rows["source"].eqNullSafe(F.col("_source")))
             .withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .withColumn("_position", uniform(F.col("doc_id"), F.col("size"), seed=seed)))
    ranked = running_sum(keyed, "_source", "_position", "_source_rows", ["doc_id", "text_crc32", "row_id"],
                         F.lit(1), "_rank")
    total = rows.count()
    spread = saved(ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_source_rows"))
                   .withColumn("_all", F.lit(0)).withColumn("_total", F.lit(total)), "shard-fractions")
    dealt = running_sum(spread, "_all", "_fraction", "_total", ["_source", "doc_id", "row_id"],
                        F.lit(1), "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(max(total, 1)))
    return (dealt.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.ceil(F.col("shard") * F.lit(total) / shards))
            .drop(*[c for c in dealt.columns if c.startswith("_")]))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text and 8 more; null counts as
    none), text_crc32, law (always ``rows``), shard, slot and grown_shard (null:
    shards aren't chosen by key). Repeated rows are dealt one by one; an empty
    table gives an empty result.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = saved(documents.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "source",
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
        "shard-rows")
    return interleave(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
