"""Continuously maintained status tables, fed by the landing stream.

Messages may land hours late or be redelivered, and none may be dropped for
lateness. Spark's built-in streaming state would have to keep every key
forever to honour that, so these jobs keep their state in the output tables
themselves, partitioned by New York date: each micro-batch (``foreachBatch``)
merges its rows into the dates it touches and recomputes derived rows for
those dates only. Every merge is idempotent (best row per key), so a retried
batch changes nothing, and the query checkpoint makes a restart resume after
the last completed batch.

Tables maintained (all optional except the history):

* status history: one reading per (station, fetch), tie rule as in batch;
* snapshot totals: system totals per snapshot, recomputed per touched date;
* empty-station alerts: 'became_empty' / 'refilled' events, recomputed from
  the earliest touched date on, so an alert that a late message shows to be
  wrong is corrected;
* weather-joined readings: each reading with the observation current then.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veloledger.functions.timefn import local_date
from veloledger.operators.parse import feed_rows, parse_feed
from veloledger.operators.sequence import with_previous
from veloledger.plans.history import snapshot_totals, status_history
from veloledger.plans.weather import LAST_SECOND, OBSERVATION_VALUES, snapshot_weather
from veloledger.schemas import EXTRACTED_AT, STATUS_COLUMNS, WEATHER_COLUMNS
from veloledger.sinks import tables
from veloledger.sources.landing import stream_landing
from veloledger.streaming.bronze import _trigger

DATE = "ny_date"
ALERT_COLUMNS = ["station_id", "event_at", "event", "num_bikes_available"]
JOINED_COLUMNS = ["station_id", EXTRACTED_AT, "num_bikes_available", "num_docks_available",
                  "observed_at", "temp", "rain_1h", "wind_speed", "weather_main"]


def _dated(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(DATE, local_date(ts))


def _history_combine(df: DataFrame) -> DataFrame:
    return _dated(status_history(df.drop(DATE)), EXTRACTED_AT)


def merge_history(rows: DataFrame, history_path: str, fmt: str = "parquet") -> list:
    """Merge bronze status rows into the date-partitioned history; returns touched dates."""
    updates = _dated(status_history(rows), EXTRACTED_AT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tables.merge_dates(updates, history_path, DATE, _history_combine, fmt)
    finally:
        updates.unpersist()


def read_history(spark: SparkSession, history_path: str, dates=None, fmt: str = "parquet") -> DataFrame:
    """History rows (all, or of some dates), with the ``ny_date`` column."""
    return tables.read_dates(spark, history_path, DATE, dates, fmt)


def refresh_totals(spark: SparkSession, history_path: str, totals_path: str, dates,
                   fmt: str = "parquet") -> None:
    """Recompute snapshot totals of the given dates from the history."""
    totals = _dated(snapshot_totals(read_history(spark, history_path, dates, fmt).drop(DATE)), EXTRACTED_AT)
    tables.replace_dates(totals, totals_path, DATE, dates, fmt)


def refresh_alerts(spark: SparkSession, history_path: str, alerts_path: str, dates,
                   fmt: str = "parquet") -> None:
    """Recompute emptiness events for every date from the earliest touched date on.

    A station's state just before that date is the last event it had before
    it ('became_empty' means it was empty), read from the alerts table; so a
    late reading changes exactly the events that depend on it. Every date in
    the recomputed range is replaced, so stale events cannot survive.
    """
    start = min(dates)
    hist = read_history(spark, history_path, None, fmt).where(F.col(DATE) >= F.lit(start))
    recomputed = [r[0] for r in hist.select(DATE).distinct().collect()]
    hist = hist.where(F.col("num_bikes_available").isNotNull())
    stored = tables.read_dates(spark, alerts_path, DATE, fmt=fmt)
    known = stored is not None
    if known:
        before = (stored.where(F.col(DATE) < F.lit(start))
                  .groupBy("station_id").agg(F.max_by("event", "event_at").alias("_last_event"))
                  .select("station_id", (F.col("_last_event") == "became_empty").alias("_was_empty")))
    empty = F.col("num_bikes_available") == 0
    seq = with_previous(hist.withColumn("_empty", empty), ["station_id"], EXTRACTED_AT, ["_empty"], out="prev")
    if known:
        seq = seq.join(before, "station_id", "left")
        boundary = F.coalesce(F.col("_was_empty"), F.lit(False))
    else:
        boundary = F.lit(False)
    prev_empty = F.coalesce(F.col("prev._empty"), boundary)
    events = (seq.where(F.col("_empty") != prev_empty)
              .select("station_id", F.col(EXTRACTED_AT).alias("event_at"),
                      F.when(F.col("_empty"), F.lit("became_empty")).otherwise(F.lit("refilled")).alias("event"),
                      "num_bikes_available", DATE))
    tables.replace_dates(events, alerts_path, DATE, recomputed, fmt)


def read_alerts(spark: SparkSession, alerts_path: str, fmt: str = "parquet") -> DataFrame:
    """Alert events."""
    return read_dated(spark, alerts_path, ALERT_COLUMNS, fmt)


def _observation_combine(df: DataFrame) -> DataFrame:
    first = F.min(F.struct("first_fetched_at", *OBSERVATION_VALUES))
    return (df.groupBy("observed_at").agg(first.alias("_f"))
            .select("observed_at", *[F.col(f"_f.{c}").alias(c) for c in OBSERVATION_VALUES],
                    F.col("_f.first_fetched_at").alias("first_fetched_at"))
            .withColumn(DATE, local_date("observed_at")))


def merge_observations(weather_rows: DataFrame, obs_path: str, fmt: str = "parquet") -> list:
    """Merge bronze weather rows into distinct observations per ``dt``; returns touched dates."""
    obs = (weather_rows.where(F.col("dt").between(-LAST_SECOND, LAST_SECOND))
           .select(F.timestamp_seconds("dt").alias("observed_at"), *OBSERVATION_VALUES,
                   F.col(EXTRACTED_AT).alias("first_fetched_at")))
    updates = _observation_combine(obs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return tables.merge_dates(updates, obs_path, DATE, _observation_combine, fmt)
    finally:
        updates.unpersist()


def refresh_joined(spark: SparkSession, history_path: str, obs_path: str, joined_path: str,
                   dates, fmt: str = "parquet") -> None:
    """Recompute weather-joined readings of the given dates; without any weather yet, it is NULL."""
    hist = read_history(spark, history_path, dates, fmt)
    if hist is None:
        return
    cols = ["temp", "rain_1h", "wind_speed", "weather_main"]
    readings = hist.select("station_id", EXTRACTED_AT, "num_bikes_available", "num_docks_available")
    # an observation serves readings up to an hour later, so the day before is enough
    near = sorted({d - dt.timedelta(days=i) for d in dates for i in (0, 1)})
    obs = tables.read_dates(spark, obs_path, DATE, near, fmt)
    if obs is None:
        types = {"observed_at": "timestamp", "weather_main": "string"}
        joined = readings.select("*", *[F.lit(None).cast(types.get(c, "double")).alias(c)
                                        for c in ["observed_at", *cols]])
    else:
        joined = readings.join(snapshot_weather(hist, obs, cols), EXTRACTED_AT, "left")
    tables.replace_dates(_dated(joined.select(*JOINED_COLUMNS), EXTRACTED_AT), joined_path, DATE, dates, fmt)


def status_history_stream(spark: SparkSession, landing_path: str, history_path: str,
                          checkpoint_path: str, totals_path: str | None = None,
                          alerts_path: str | None = None, trigger: str | None = "availableNow",
                          max_files_per_trigger: int | None = None,
                          fmt: str = "parquet") -> StreamingQuery:
    """Start the stream that maintains the status history and the tables derived from it."""
    messages = stream_landing(spark, landing_path, max_files_per_trigger=max_files_per_trigger)
    messages = messages.where(F.col("feed") == "station_status")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = feed_rows(parse_feed(batch, "station_status"), "station_status")
        dates = merge_history(rows, history_path, fmt)
        if dates and totals_path:
            refresh_totals(spark, history_path, totals_path, dates, fmt)
        if dates and alerts_path:
            refresh_alerts(spark, history_path, alerts_path, dates, fmt)

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path).queryName("status_history"))
    return _trigger(writer, trigger).start()


def weather_join_stream(spark: SparkSession, status_path: str, weather_path: str, out_dir: str,
                        checkpoint_path: str, trigger: str | None = "availableNow",
                        max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Start the stream that gives each station reading the weather current at that moment.

    One query reads both landing folders and owns ``out_dir``, so no other
    job can undo its work. Each batch joins again the dates of its readings
    and those that its observations can affect (up to one hour later), so the
    result is the same whichever feed lands first.
    """
    sources = [stream_landing(spark, path, max_files_per_trigger=max_files_per_trigger)
               for path in (status_path, weather_path)]
    history, observations = f"{out_dir}/history", f"{out_dir}/observations"

    def write(batch: DataFrame, batch_id: int) -> None:
        def rows(feed):
            return feed_rows(parse_feed(batch.where(F.col("feed") == feed), feed), feed)
        dates = set(merge_history(rows("station_status"), history, fmt))
        for day in merge_observations(rows("weather").select(*WEATHER_COLUMNS), observations, fmt):
            dates |= {day, day + dt.timedelta(days=1)}
        refresh_joined(spark, history, observations, f"{out_dir}/joined", sorted(dates), fmt)

    writer = (sources[0].unionByName(sources[1]).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path).queryName("weather_join"))
    return _trigger(writer, trigger).start()


def read_dated(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Rows of a date-partitioned table maintained here, in the given columns."""
    return tables.read_dates(spark, path, DATE, fmt=fmt).select(*columns)


__all__ = ["status_history_stream", "weather_join_stream", "read_alerts", "read_dated",
           "STATUS_COLUMNS", "ALERT_COLUMNS", "JOINED_COLUMNS"]
