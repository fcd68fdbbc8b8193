"""Streaming hourly availability with hours closed by landing time.

An hour of readings (``hour_start`` = fetch time truncated to the hour) has a
deadline ``close_after_hours`` (default 3) past its start. A reading counts
toward its hour if a message carrying it landed before the deadline. Files may
arrive slightly out of landing order, so an hour is emitted only when messages
landed ``slack_minutes`` past its deadline have been seen. Each hour is emitted
once, final. Readings that did not count go to a side table when their hour
closes, or at once if it is closed already; further copies of a reading that
counted go nowhere, whichever copy is read first.

State lives in tables (see :mod:`veloledger.streaming.status`):

* ``counted``: on-time readings, deduplicated per (station, fetch) and
  partitioned by New York date;
* ``progress``: one row per completed micro-batch with the latest landing
  time seen (the landing-time watermark);
* ``waiting``: readings of messages that landed too late, whose hour is still
  open, so that a copy that landed in time may follow;
* ``late`` and ``hours`` (the output): written per batch id with overwrite,
  so a retried batch replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloledger.functions.timefn import hour_start, local_date
from veloledger.operators.parse import parse_feed
from veloledger.plans.history import hourly_availability
from veloledger.schemas import EXTRACTED_AT, STATUS_COLUMNS
from veloledger.sinks import tables
from veloledger.sources.landing import stream_landing
from veloledger.streaming.bronze import BATCH_COLUMN, _trigger, write_batch_folder
from veloledger.streaming.status import DATE, merge_history

HOUR_COLUMNS = ["station_id", "hour_start", "readings", "avg_bikes", "min_bikes", "max_bikes", "avg_docks"]


def _watermark(spark: SparkSession, progress_path: str, before_batch: int, fmt: str):
    if not tables.path_exists(spark, progress_path):
        return None
    row = (tables.read_table(spark, progress_path, fmt)
           .where(F.col(BATCH_COLUMN) < before_batch)
           .agg(F.max("watermark").alias("w")).first())
    return row["w"] if row else None


def _status_rows_with_landing(batch: DataFrame) -> DataFrame:
    parsed = parse_feed(batch, "station_status")
    names = [c for c in STATUS_COLUMNS if c != EXTRACTED_AT]
    return (parsed.select("landed_at", F.col("fetched_at").alias(EXTRACTED_AT), F.inline("records"))
            .select(*names, EXTRACTED_AT, "landed_at"))


def _dates_between(low, high, close_after_hours: int) -> tuple:
    """New York dates that readings of hours closing in (low, high] can fall on (padded a day)."""
    lo = (low - dt.timedelta(hours=24 + close_after_hours)).date() if low is not None else None
    hi = (high + dt.timedelta(days=1)).date() if high.year < 9999 else None
    return lo, hi


def _deadline(close_after_hours: int) -> Column:
    return hour_start(EXTRACTED_AT) + F.expr(f"INTERVAL {close_after_hours} HOURS")


def _waiting(spark: SparkSession, out_dir: str, low, high, close_after_hours: int, fmt: str) -> DataFrame:
    """Waiting readings whose hour's deadline falls in (low, high]."""
    rows = tables.read_table(spark, f"{out_dir}/waiting", fmt).drop(BATCH_COLUMN)
    if low is not None:  # the first filter reaches the files
        rows = (rows.where(F.col(EXTRACTED_AT) > F.lit(low - dt.timedelta(hours=close_after_hours)))
                .where(_deadline(close_after_hours) > F.lit(low)))
    return rows.where(_deadline(close_after_hours) <= F.lit(high))


def _not_counted(rows: DataFrame, out_dir: str, fmt: str) -> DataFrame:
    """Rows whose reading isn't counted; only the dates that they fall on are read."""
    dates = [r[0] for r in rows.select(local_date(EXTRACTED_AT)).distinct().collect()]
    counted = tables.read_dates(rows.sparkSession, f"{out_dir}/counted", DATE, dates, fmt)
    if counted is None:
        return rows
    return rows.join(counted.select("station_id", EXTRACTED_AT), ["station_id", EXTRACTED_AT], "left_anti")


def emit_hours(counted: DataFrame, low, high, close_after_hours: int = 3) -> DataFrame:
    """Hours whose deadline falls in (low, high]: aggregated counted readings.

    Only the date partitions those hours can fall on are read.
    """
    lo, hi = _dates_between(low, high, close_after_hours)
    if lo is not None:
        counted = counted.where(F.col(DATE) >= F.lit(lo))
    if hi is not None:
        counted = counted.where(F.col(DATE) <= F.lit(hi))
    deadline = _deadline(close_after_hours)
    rows = counted.drop(DATE).where(deadline <= F.lit(high))
    if low is not None:
        rows = rows.where(deadline > F.lit(low))
    return hourly_availability(rows).select(*HOUR_COLUMNS)


def hourly_availability_stream(spark: SparkSession, landing_path: str, out_dir: str,
                               checkpoint_path: str, trigger: str | None = "availableNow",
                               max_files_per_trigger: int | None = None,
                               close_after_hours: int = 3, slack_minutes: int = 60,
                               fmt: str = "parquet") -> StreamingQuery:
    """Start the stream; results go to ``out_dir/hours``, late readings to ``out_dir/late``."""
    counted_path, progress_path = f"{out_dir}/counted", f"{out_dir}/progress"
    hours_path, late_path = f"{out_dir}/hours", f"{out_dir}/late"
    messages = stream_landing(spark, landing_path, max_files_per_trigger=max_files_per_trigger)
    messages = messages.where(F.col("feed") == "station_status")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _status_rows_with_landing(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = _watermark(spark, progress_path, batch_id, fmt)
            deadline = _deadline(close_after_hours)
            in_time = F.col("landed_at") < deadline
            is_open = F.lit(True) if before is None else deadline > F.lit(before)
            merge_history(rows.where(in_time & is_open).select(*STATUS_COLUMNS), counted_path, fmt)
            counted = tables.read_dates(spark, counted_path, DATE, fmt=fmt)
            write_batch_folder(rows.where(~in_time & is_open), f"{out_dir}/waiting", batch_id, fmt)
            seen = rows.agg(F.max("landed_at").alias("m")).first()["m"]
            if seen is not None:
                seen -= dt.timedelta(minutes=slack_minutes)
            after = max([w for w in (before, seen) if w is not None], default=None)
            late = rows.where(~is_open)
            if after is not None:
                late = late.unionByName(_waiting(spark, out_dir, before, after, close_after_hours, fmt))
            write_batch_folder(_not_counted(late, out_dir, fmt), late_path, batch_id, fmt)
            if after is not None and counted is not None:
                write_batch_folder(emit_hours(counted, before, after, close_after_hours), hours_path, batch_id, fmt)
            progress = spark.createDataFrame([(after,)], "watermark timestamp")
            write_batch_folder(progress, progress_path, batch_id, fmt)
        finally:
            rows.unpersist()

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path).queryName("hourly_availability"))
    return _trigger(writer, trigger).start()


def close_remaining_hours(spark: SparkSession, out_dir: str, close_after_hours: int = 3,
                          fmt: str = "parquet") -> None:
    """At the end of a finite input, emit the hours still open and their late readings (as if time moved on)."""
    if not tables.path_exists(spark, f"{out_dir}/waiting"):
        return
    before = _watermark(spark, f"{out_dir}/progress", 1 << 40, fmt)
    far = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    late = _waiting(spark, out_dir, before, far, close_after_hours, fmt)
    write_batch_folder(_not_counted(late, out_dir, fmt), f"{out_dir}/late", 1 << 40, fmt)
    counted = tables.read_dates(spark, f"{out_dir}/counted", DATE, fmt=fmt)
    if counted is None:
        return
    write_batch_folder(emit_hours(counted, before, far, close_after_hours), f"{out_dir}/hours", 1 << 40, fmt)


def read_hours(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Emitted hours."""
    return tables.read_table(spark, f"{out_dir}/hours", fmt).select(*HOUR_COLUMNS)


def read_late(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Readings set aside as late."""
    return tables.read_table(spark, f"{out_dir}/late", fmt).drop(BATCH_COLUMN)
