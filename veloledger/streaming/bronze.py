"""Incremental bronze ingest: landed files read as a stream.

The file source records every file it has read in the query's checkpoint, so
a stopped query resumes after the last completed micro-batch: no landed file
is lost or read twice by the job. Each micro-batch is judged exactly like the
batch ingest jobs; valid rows go to the bronze table and rejected messages to
the quarantine, both written into a folder named by the batch id with
overwrite, so a retried batch replaces its own output instead of appending it
twice. Lateness plays no part: a message landing hours late is ingested like
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloledger.operators.parse import feed_rows, kept_for_writes, parse_feed
from veloledger.plans.ingest import quarantine_rows
from veloledger.schemas import (INFORMATION_COLUMNS, REGION_COLUMNS, STATUS_COLUMNS,
                                WEATHER_COLUMNS)
from veloledger.sinks import tables
from veloledger.sources.landing import stream_landing

BRONZE_COLUMNS = {
    "station_status": STATUS_COLUMNS,
    "station_information": INFORMATION_COLUMNS,
    "system_regions": REGION_COLUMNS,
    "weather": WEATHER_COLUMNS,
}
BATCH_COLUMN = "batch_id"


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_batch_folder(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a retried attempt."""
    df.write.format(fmt).mode("overwrite").save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def ingest_stream(spark: SparkSession, landing_path: str, feed: str, bronze_path: str,
                  quarantine_path: str, checkpoint_path: str, trigger: str | None = "availableNow",
                  max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start the incremental ingest of one feed; returns the running query.

    ``trigger`` is ``"availableNow"`` (process everything landed, then stop)
    or a processing-time interval such as ``"10 minutes"``.
    """
    messages = stream_landing(spark, landing_path, max_files_per_trigger=max_files_per_trigger)
    messages = messages.where(F.col("feed") == feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = kept_for_writes(parse_feed(batch, feed))
        try:
            write_batch_folder(feed_rows(parsed, feed), bronze_path, batch_id, fmt)
            write_batch_folder(quarantine_rows(parsed, feed), quarantine_path, batch_id, fmt)
        finally:
            parsed.unpersist()

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path)
              .queryName(f"ingest_{feed}"))
    return _trigger(writer, trigger).start()


def fill_table(messages: DataFrame, feed: str, table: str, quarantine_table: str, load: str) -> None:
    """Load a batch of landed messages into named tables; repeating the load adds nothing."""
    parsed = kept_for_writes(parse_feed(messages, feed))
    try:
        tables.load_once(feed_rows(parsed, feed), table, load)
        tables.load_once(quarantine_rows(parsed, feed), quarantine_table, load)
    finally:
        parsed.unpersist()


def fill_table_stream(spark: SparkSession, landing_path: str, feed: str, table: str, quarantine_table: str,
                      checkpoint_path: str, load_prefix: str = "stream", trigger: str | None = "availableNow",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that appends to the named tables that :func:`fill_table` fills.

    Each micro-batch is a load of its own. A stream with a new checkpoint
    counts its batches from 0 again and needs a ``load_prefix`` of its own.
    """
    messages = stream_landing(spark, landing_path, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        fill_table(batch, feed, table, quarantine_table, f"{load_prefix}-{batch_id}")

    writer = (messages.where(F.col("feed") == feed).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path).queryName(f"fill_{feed}"))
    return _trigger(writer, trigger).start()


def read_stream_output(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Rows written by a stream into batch folders, without the batch column."""
    return spark.read.format(fmt).load(path).select(*columns)
