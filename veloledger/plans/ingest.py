"""Bronze ingest jobs: landed messages -> typed, stamped, append-only tables.

One job per feed. Each reads its landing table with the declared schema,
judges every landed message whole (see :mod:`veloledger.operators.parse`),
stamps each record with the message's ``fetched_at`` and appends the rows of
valid messages in bronze column order. Rejected messages go to a quarantine
table with their reason and raw body. Every landed copy counts: the bronze
layer is a faithful, append-only record of what landed; deduplication belongs
to the history tables built on top of it.

The plan is one scan and one projection per feed, with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date, ny_date_bounds
from veloledger.operators.parse import fail_on_reject, feed_rows, kept_for_writes, parse_feed
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.schemas import FEED_TABLES
from veloledger.sinks import tables
from veloledger.sources.landing import read_feed

QUARANTINE_COLUMNS = ["source", "response_id", "feed", "fetched_at", "landed_at",
                      "status_code", "reason", "body"]


def feed_bronze_rows(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Bronze rows of one feed over its whole landing table."""
    return feed_rows(parse_feed(read_feed(spark, landing_dir, feed), feed), feed)


def ingest_station_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze station status rows: one per record of every valid landed page."""
    return feed_bronze_rows(spark, landing_dir, "station_status")


def ingest_station_information(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze station information rows, arrays and map kept."""
    return feed_bronze_rows(spark, landing_dir, "station_information")


def ingest_system_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze region rows: one per region of every valid landed response."""
    return feed_bronze_rows(spark, landing_dir, "system_regions")


def ingest_weather_observations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze weather rows: one per valid landed weather message."""
    return feed_bronze_rows(spark, landing_dir, "weather")


def quarantine_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Rejected messages with their reason and raw body."""
    return (parsed.where(F.col("reason").isNotNull())
            .withColumn("source", F.lit(FEED_TABLES[feed]))
            .select(*QUARANTINE_COLUMNS))


def run_ingest(messages: DataFrame, feed: str, bronze_path: str, quarantine_path: str,
               fmt: str = "parquet", table: str | None = None,
               quarantine_table: str | None = None, strict: bool = False) -> dict[str, int]:
    """Judge ``messages``, append valid rows and quarantine the rest.

    With ``strict``, a rejected message fails the load instead, with an error
    naming its feed and fetch time, and nothing is appended.

    Returns ``{"rows_appended": n, "quarantined": m}``. The parsed messages are
    persisted so that both writes share one parse; the rows are counted by an
    observation on the write (no extra pass). A failed write appends nothing
    to the quarantine either, since the bronze write happens first.
    """
    parsed = parse_feed(messages, feed)
    if strict:
        parsed = fail_on_reject(parsed)
    parsed = kept_for_writes(parsed)
    try:
        appended = tables.append(feed_rows(parsed, feed), bronze_path, fmt=fmt, table=table)
        rejected = tables.append(quarantine_rows(parsed, feed), quarantine_path, fmt=fmt,
                                 table=quarantine_table)
    finally:
        parsed.unpersist()
    return {"rows_appended": appended, "quarantined": rejected}


def messages_of_ny_date(spark: SparkSession, landing_dir: str, feed: str,
                        day: dt.date) -> DataFrame:
    """Landed messages of a feed fetched on one New York calendar date.

    The UTC range of the date is pushed down to the scan; the exact local
    date test keeps the result right at clock changes.
    """
    start, end = ny_date_bounds(day)
    msgs = read_feed(spark, landing_dir, feed)
    return msgs.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
                      & (local_date("fetched_at") == F.lit(day)))


def messages_of_ny_dates(spark: SparkSession, landing_dir: str, feed: str,
                         first: dt.date, last: dt.date) -> DataFrame:
    """Landed messages of a feed fetched on New York dates ``first``..``last``."""
    start, _ = ny_date_bounds(first)
    _, end = ny_date_bounds(last)
    day = local_date("fetched_at")
    msgs = read_feed(spark, landing_dir, feed)
    return msgs.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
                      & (day >= F.lit(first)) & (day <= F.lit(last)))


def latest_ny_date(spark: SparkSession, landing_dir: str, feed: str) -> dt.date | None:
    """New York date of the latest fetch of a feed (one aggregate value)."""
    msgs = read_feed(spark, landing_dir, feed)
    row = msgs.agg(F.max(local_date("fetched_at")).alias("d")).first()
    return row["d"] if row else None


def station_information_for_date(spark: SparkSession, landing_dir: str, day: dt.date) -> DataFrame:
    """Bronze station information rows of messages fetched on New York date ``day``."""
    msgs = messages_of_ny_date(spark, landing_dir, "station_information", day)
    return feed_rows(parse_feed(msgs, "station_information"), "station_information")


def system_regions_for_date(spark: SparkSession, landing_dir: str, day: dt.date) -> DataFrame:
    """Bronze region rows of messages fetched on New York date ``day``."""
    msgs = messages_of_ny_date(spark, landing_dir, "system_regions", day)
    return feed_rows(parse_feed(msgs, "system_regions"), "system_regions")


def daily_load(spark: SparkSession, landing_dir: str, feed: str, day: dt.date, bronze_path: str,
               quarantine_path: str, fmt: str = "parquet", table: str | None = None) -> dict[str, int]:
    """Load one New York date's messages of a feed: append valid rows, quarantine the rest.

    Only messages fetched on ``day`` (New York time) are read, whenever they
    landed; runs for different dates and feeds are independent.
    """
    return run_ingest(messages_of_ny_date(spark, landing_dir, feed, day), feed, bronze_path,
                      quarantine_path, fmt=fmt, table=table)


def daily_station_information_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily information load for the latest New York date in the landing table."""
    day = latest_ny_date(spark, landing_dir, "station_information")
    return station_information_for_date(spark, landing_dir, day)


def daily_system_regions_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The daily regions load for the latest New York date in the landing table."""
    day = latest_ny_date(spark, landing_dir, "system_regions")
    return system_regions_for_date(spark, landing_dir, day)


# --- reference SQL (DuckDB over the landing tables), used by the tests --------

INGEST_STATION_INFORMATION_SQL = with_ctes("info_rows") + "SELECT * FROM info_rows"
INGEST_SYSTEM_REGIONS_SQL = with_ctes("region_rows") + "SELECT * FROM region_rows"
INGEST_WEATHER_OBSERVATIONS_SQL = with_ctes("weather_rows") + "SELECT * FROM weather_rows"

DAILY_STATION_INFORMATION_LOAD_SQL = with_ctes("info_rows") + f"""
SELECT * FROM info_rows WHERE {_ny_date_sql('_extracted_at')} =
  (SELECT max({_ny_date_sql("fetched_at AT TIME ZONE 'UTC'")}) FROM information_pages WHERE feed = 'station_information')"""

DAILY_SYSTEM_REGIONS_LOAD_SQL = with_ctes("region_rows") + f"""
SELECT * FROM region_rows WHERE {_ny_date_sql('_extracted_at')} =
  (SELECT max({_ny_date_sql("fetched_at AT TIME ZONE 'UTC'")}) FROM region_responses WHERE feed = 'system_regions')"""
