"""Landed HTTP responses: batch and streaming readers.

A landing table holds one row per landed message (the raw body plus fetch
metadata). Tables are read with the declared schema, never inferred, so a
scan reads only the columns a job projects and pushes feed and time filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.schemas import FEED_TABLES, LANDING_COLUMNS, LANDING_SCHEMA
from veloledger.session import configure

#: Session setting: the number of tasks that parse a landing table.
PARSE_PARTITIONS = "spark.veloledger.parsePartitions"


def landing_path(landing_dir: str, table: str) -> str:
    """Location of one landing table under a landing folder."""
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 fmt: str = "parquet", spread: bool = True) -> DataFrame:
    """Read one landing table with the declared landing schema.

    Parsing bodies is CPU-bound. Where a table is stored as few large splits,
    set PARSE_PARTITIONS on the session to spread its rows over so many tasks
    first. Unset, the table is parsed as it is scanned, without a shuffle.
    """
    configure(spark)
    df = spark.read.format(fmt).schema(LANDING_SCHEMA).load(landing_path(landing_dir, table))
    df = df.select(*LANDING_COLUMNS)
    partitions = spark.conf.get(PARSE_PARTITIONS, None) if spread else None
    return df.repartition(int(partitions)) if partitions else df


def read_feed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Landed messages of one feed from its landing table."""
    return read_landing(spark, landing_dir, FEED_TABLES[feed]).where(F.col("feed") == feed)


def read_all_landing(spark: SparkSession, landing_dir: str, spread: bool = True) -> DataFrame:
    """All four landing tables, with a ``source`` column naming the table.

    Reports that only read metadata columns pass ``spread=False``: without
    bodies to parse there is nothing to gain from spreading the scan.
    """
    frames = [read_landing(spark, landing_dir, table, spread=spread).withColumn("source", F.lit(table))
              for table in FEED_TABLES.values()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stream_landing(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder as a stream of newly landed files.

    The file source remembers every file it has read in its checkpoint, so a
    restarted query resumes after the last completed batch and never reads a
    file twice.
    """
    configure(spark)
    reader = spark.readStream.format(fmt).schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*LANDING_COLUMNS)
