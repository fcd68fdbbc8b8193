"""Keyed tables kept current by merging batches, and date-range reprocessing.

Without a transactional table format, a keyed table is kept as numbered
versions: each merge reads the current version, combines it with the batch,
and writes the next version into a new folder; readers take the highest
complete version (one with a ``_SUCCESS`` marker), so they never see a
half-written table. Keyed tables here are small (one row per station or
region), so a merge rewrites them whole. Every merge keeps the best row per
key under a total order, so applying a batch twice, or batches in any
order, gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date
from veloledger.operators.parse import feed_rows, kept_for_writes, parse_feed
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.plans.directory import (CURRENT_STATION_DIRECTORY_SQL, DIRECTORY_COLUMNS, _LISTING,
                                        merge_information_history)
from veloledger.plans.history import (LATEST_STATION_STATUS_SQL, VALUE_COLUMNS, station_status_history,
                                      write_status_history)
from veloledger.plans.ingest import (ingest_station_information, messages_of_ny_dates, quarantine_rows,
                                     system_regions_for_date, station_information_for_date)
from veloledger.schemas import EXTRACTED_AT, STATUS_COLUMNS
from veloledger.sinks import tables
from veloledger.session import saved, work_folder
from veloledger.sources.landing import read_feed


# --- versioned keyed tables -------------------------------------------------

def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The latest complete version of a keyed table, or None if there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return tables.read_table(spark, f"{path}/v={versions[-1]}", fmt)


def write_next(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` as the next version; returns its number."""
    versions = _versions(df.sparkSession, path)
    n = (versions[-1] + 1) if versions else 0
    df.write.format(fmt).mode("overwrite").save(f"{path}/v={n}")
    return n


# --- current station status -------------------------------------------------

def merge_current_status(current: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Latest reading per station from the stored table and a batch of readings.

    A stored row is replaced only by a reading with a greater _extracted_at,
    or an equal one with a greater last_reported (remaining ties by the other
    columns, so the result does not depend on batch boundaries).
    """
    both = readings.select(*STATUS_COLUMNS)
    if current is not None:
        both = current.select(*STATUS_COLUMNS).unionByName(both)
    order = [EXTRACTED_AT, "last_reported"] + [c for c in VALUE_COLUMNS if c != "last_reported"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_b")
    return (both.groupBy("station_id").agg(best)
            .select(*[F.col("station_id") if c == "station_id" else F.col(f"_b.{c}").alias(c)
                      for c in STATUS_COLUMNS]))


def upsert_status_batch(spark: SparkSession, table_path: str, messages: DataFrame, fmt: str = "parquet") -> int:
    """Merge one batch of landed status messages into the current-status table."""
    rows = feed_rows(parse_feed(messages, "station_status"), "station_status")
    merged = merge_current_status(read_current(spark, table_path, fmt), rows)
    return write_next(merged, table_path, fmt)


# --- station directory --------------------------------------------------------

_STATION_STATE = ["station_id", EXTRACTED_AT] + _LISTING


def merge_station_state(current: DataFrame | None, info_rows: DataFrame) -> DataFrame:
    """Each station's listing from the newest snapshot seen so far."""
    both = info_rows.select(*_STATION_STATE)
    if current is not None:
        both = current.select(*_STATION_STATE).unionByName(both)
    return (both.groupBy("station_id").agg(F.max(F.struct(EXTRACTED_AT, *_LISTING)).alias("_m"))
            .select("station_id", F.col(f"_m.{EXTRACTED_AT}").alias(EXTRACTED_AT),
                    *[F.col(f"_m.{c}").alias(c) for c in _LISTING]))


def merge_region_state(current: DataFrame | None, region_rows: DataFrame) -> DataFrame:
    """Each region's name from the newest regions snapshot listing it."""
    both = region_rows.select("region_id", EXTRACTED_AT, "name")
    if current is not None:
        both = current.select("region_id", EXTRACTED_AT, "name").unionByName(both)
    return (both.groupBy("region_id").agg(F.max(F.struct(EXTRACTED_AT, "name")).alias("_m"))
            .select("region_id", F.col(f"_m.{EXTRACTED_AT}").alias(EXTRACTED_AT), F.col("_m.name").alias("name")))


def directory_view(stations: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Directory rows from the station and region states (active = in the newest snapshot)."""
    latest = stations.agg(F.max(EXTRACTED_AT).alias("_latest"))
    out = (stations.withColumnRenamed(EXTRACTED_AT, "listed_at")
           .join(F.broadcast(latest), F.col("listed_at") == F.col("_latest"), "left")
           .withColumn("active", F.col("_latest").isNotNull()))
    if regions is not None:
        out = out.join(regions.select("region_id", F.col("name").alias("region_name")), "region_id", "left")
    else:
        out = out.withColumn("region_name", F.lit(None).cast("string"))
    return out.select(*DIRECTORY_COLUMNS)


def apply_directory_load(spark: SparkSession, state_dir: str, landing_dir: str, day: dt.date,
                         fmt: str = "parquet") -> None:
    """Merge one New York date's information and regions snapshots into the directory state."""
    info = station_information_for_date(spark, landing_dir, day)
    regions = system_regions_for_date(spark, landing_dir, day)
    write_next(merge_station_state(read_current(spark, f"{state_dir}/stations", fmt), info),
               f"{state_dir}/stations", fmt)
    write_next(merge_region_state(read_current(spark, f"{state_dir}/regions", fmt), regions),
               f"{state_dir}/regions", fmt)


def read_directory(spark: SparkSession, state_dir: str, fmt: str = "parquet") -> DataFrame:
    """The persistent station directory."""
    return directory_view(read_current(spark, f"{state_dir}/stations", fmt),
                          read_current(spark, f"{state_dir}/regions", fmt))


def _ny_dates(spark: SparkSession, landing_dir: str, feeds: list[str]) -> list[dt.date]:
    dates = set()
    for feed in feeds:
        for r in read_feed(spark, landing_dir, feed).select(local_date("fetched_at").alias("d")).distinct().collect():
            dates.add(r["d"])
    return sorted(dates)


def upsert_station_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the persistent directory by applying every date's load, newest date first,
    and the newest date a second time; the result equals the directory built in one pass."""
    state_dir = work_folder(spark, "station-directory")
    dates = _ny_dates(spark, landing_dir, ["station_information", "system_regions"])
    for day in list(reversed(dates)) + dates[-1:]:
        apply_directory_load(spark, state_dir, landing_dir, day)
    return read_directory(spark, state_dir)


# --- history tables ------------------------------------------------------------

def apply_information_history(table_path: str, info: DataFrame, fmt: str = "parquet") -> None:
    """Merge new station information snapshots into the stored history (see ``merge_information_history``)."""
    stored = read_current(info.sparkSession, table_path, fmt)
    write_next(merge_information_history(stored, info), table_path, fmt)


def station_information_history_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The station attribute history as a table: all snapshots but those of the last
    New York date in one load, then that date's merged in, as a daily load does."""
    path = work_folder(spark, "station-history")
    info = saved(ingest_station_information(spark, landing_dir), "station-listings")
    last = info.agg(F.max(local_date(EXTRACTED_AT))).first()[0]
    apply_information_history(path, info.where(local_date(EXTRACTED_AT) < F.lit(last)))
    apply_information_history(path, info.where(local_date(EXTRACTED_AT) == F.lit(last)))
    return read_current(spark, path)


def station_status_history_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The status history written by New York date and read back; reports then read only the dates they need."""
    path = work_folder(spark, "status-history")
    write_status_history(station_status_history(spark, landing_dir), path,
                         _ny_dates(spark, landing_dir, ["station_status"]))
    stored = tables.read_dates(spark, path, "ny_date")
    return (station_status_history(spark, landing_dir) if stored is None else stored).select(*STATUS_COLUMNS)


# --- date-range reprocessing -------------------------------------------------

def reprocess_status_dates(spark: SparkSession, landing_dir: str, bronze_path: str, quarantine_path: str,
                           first: dt.date, last: dt.date, fmt: str = "parquet") -> None:
    """Rebuild the bronze status rows of New York dates ``first``..``last`` from the landing table.

    Each date is replaced whole, also when it has no valid message any more;
    other dates are untouched and readers never see half a date. Rejected
    messages of the range are quarantined the same way. Rerunning the same
    range gives the same table.
    """
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    msgs = messages_of_ny_dates(spark, landing_dir, "station_status", first, last)
    parsed = kept_for_writes(parse_feed(msgs, "station_status"))
    try:
        rows = feed_rows(parsed, "station_status").withColumn("ny_date", local_date(EXTRACTED_AT))
        tables.replace_dates(rows, bronze_path, "ny_date", dates, fmt)
        rejected = quarantine_rows(parsed, "station_status").withColumn("ny_date", local_date("fetched_at"))
        tables.replace_dates(rejected, quarantine_path, "ny_date", dates, fmt)
    finally:
        parsed.unpersist()


def reprocess_date_range(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load all status dates into a date-partitioned bronze table, then rebuild the
    first two New York dates twice; returns the table's rows for those dates."""
    root = work_folder(spark, "status-reprocess")
    bronze, quarantine = f"{root}/bronze", f"{root}/quarantine"
    dates = _ny_dates(spark, landing_dir, ["station_status"])
    reprocess_status_dates(spark, landing_dir, bronze, quarantine, dates[0], dates[-1])
    first, last = dates[0], dates[min(1, len(dates) - 1)]
    reprocess_status_dates(spark, landing_dir, bronze, quarantine, first, last)
    reprocess_status_dates(spark, landing_dir, bronze, quarantine, first, last)
    return (tables.read_dates(spark, bronze, "ny_date").where(F.col("ny_date").between(first, last))
            .select(*STATUS_COLUMNS))


def current_status_stream(spark: SparkSession, landing_path: str, table_path: str, checkpoint_path: str,
                          trigger: str | None = "availableNow", max_files_per_trigger: int | None = None,
                          fmt: str = "parquet"):
    """Start a stream that merges each micro-batch of landed status messages into
    the current-status table (see :func:`upsert_status_batch`)."""
    from veloledger.sources.landing import stream_landing
    from veloledger.streaming.bronze import _trigger
    messages = stream_landing(spark, landing_path, max_files_per_trigger=max_files_per_trigger)
    messages = messages.where(F.col("feed") == "station_status")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_status_batch(spark, table_path, batch, fmt)

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path).queryName("current_status"))
    return _trigger(writer, trigger).start()


# --- reference SQL (DuckDB over the landing tables), used by the tests --------

UPSERT_STATION_DIRECTORY_SQL = CURRENT_STATION_DIRECTORY_SQL
UPSERT_CURRENT_STATION_STATUS_SQL = LATEST_STATION_STATUS_SQL

REPROCESS_DATE_RANGE_SQL = with_ctes("status_rows") + f"""
, dates AS (SELECT DISTINCT {_ny_date_sql("fetched_at AT TIME ZONE 'UTC'")} AS d FROM status_pages
            WHERE feed = 'station_status' ORDER BY d LIMIT 2)
SELECT * FROM status_rows WHERE {_ny_date_sql('_extracted_at')} IN (SELECT d FROM dates)"""
