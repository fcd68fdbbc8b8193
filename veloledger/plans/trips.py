"""Trips: the bronze table, rides corrected by later files, and reports on rides.

A trip file of one day may be corrected by a later one, so a ride is the row of
its ``ride_id`` with the greatest ``_extracted_at``. The stored rides table
keeps what each day's files published, one row per ride and day; a day costs
as much as its own file, whatever the table's size, and readers take each
ride's latest row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date, local_hour, minutes_between
from veloledger.operators.trip_files import parse_trips, trip_rows
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import ny_hour as _ny_hour_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.plans.directory import current_station_directory
from veloledger.plans.history import daily_station_availability, station_status_history
from veloledger.plans.ingest import QUARANTINE_COLUMNS
from veloledger.plans.weather import weather_daily_summary
from veloledger.schemas import EXTRACTED_AT
from veloledger.session import work_folder
from veloledger.sinks import tables
from veloledger.sources.landing import read_landing

TRIP_TABLE = "trip_pages"
RIDE_VALUES = ["bike_id", "bike_type", "started_at", "ended_at", "start_station_id", "end_station_id", "rider_type"]
STATION_DAY_COLUMNS = ["station_id", "ny_date", "name", "region_id", "region_name", "readings", "avg_bikes",
                       "pct_empty", "pct_full", "departures", "arrivals", "avg_temp", "wet_observations"]


def trip_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed messages of the trips feed."""
    return read_landing(spark, landing_dir, TRIP_TABLE).where(F.col("feed") == "trips")


def ingest_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze trip rows: one per line of every valid landed message."""
    return trip_rows(parse_trips(trip_messages(spark, landing_dir)))


def load_trips(messages: DataFrame, table: str, quarantine_table: str, fmt: str = "parquet") -> dict[str, int]:
    """Append trips to a named bronze table and rejected messages to another; returns both counts."""
    parsed = parse_trips(messages).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = (parsed.where(F.col("reason").isNotNull()).withColumn("source", F.lit(TRIP_TABLE))
                .select(*QUARANTINE_COLUMNS))
    try:
        return {"rows_appended": tables.append(trip_rows(parsed), fmt=fmt, table=table),
                "quarantined": tables.append(rejected, fmt=fmt, table=quarantine_table)}
    finally:
        parsed.unpersist()


def latest_rides(trips: DataFrame, *also: str) -> DataFrame:
    """One row per ride_id (and the columns ``also``): its latest published values, NULLs included.

    Rows that differ although published at the same time are ordered by their values.
    """
    best = F.max(F.struct(EXTRACTED_AT, *RIDE_VALUES)).alias("_r")
    return (trips.groupBy("ride_id", *also).agg(best)
            .select("ride_id", *also, f"_r.{EXTRACTED_AT}", *[f"_r.{c}" for c in RIDE_VALUES]))


def _with_minutes(rides: DataFrame) -> DataFrame:
    minutes = F.when(F.col("ended_at") >= F.col("started_at"), minutes_between("started_at", "ended_at"))
    return rides.select("ride_id", *RIDE_VALUES, minutes.alias("minutes"), F.col(EXTRACTED_AT).alias("published_at"))


def current_rides(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rides of the whole landing table, each with its latest published values."""
    return _with_minutes(latest_rides(ingest_trips(spark, landing_dir)))


def merge_trip_dates(spark: SparkSession, path: str, trips: DataFrame, days: list[dt.date]) -> None:
    """Merge the trips published on New York dates ``days`` into the stored rides; again changes nothing."""
    published = trips.withColumn("published_on", local_date(EXTRACTED_AT)).where(F.col("published_on").isin(days))
    tables.replace_dates(latest_rides(published, "published_on"), path, "published_on", days)


def merge_trip_date(spark: SparkSession, path: str, trips: DataFrame, day: dt.date) -> None:
    """Merge the trips published on New York date ``day``; see :func:`merge_trip_dates`."""
    merge_trip_dates(spark, path, trips, [day])


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """The stored rides, one row per ride_id."""
    return _with_minutes(latest_rides(tables.read_dates(spark, path, "published_on")))


def merge_daily_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the rides table by merging each publishing date's files."""
    path = work_folder(spark, "rides")
    dates = trip_messages(spark, landing_dir).select(local_date("fetched_at").alias("d")).distinct().collect()
    trips = ingest_trips(spark, landing_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for day in sorted(r["d"] for r in dates):
            merge_trip_date(spark, path, trips, day)
    finally:
        trips.unpersist()
    stored = tables.read_dates(spark, path, "published_on")
    return _with_minutes(latest_rides(trips if stored is None else stored))


def station_pair_rides(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ride flows between stations: rides, rides of members, bikes and the median duration.

    Rides are counted per bike and per duration first, so a busy pair reaches
    its last task as counts, not as rides.
    """
    pair = ["start_station_id", "end_station_id"]
    rides = current_rides(spark, landing_dir).dropna(subset=pair)
    return rides.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("rider_type") == "member", F.lit(1))).alias("member_rides"),
        F.count_distinct("bike_id").alias("bikes"),
        F.percentile("minutes", 0.5).alias("median_minutes"))


def bike_relocations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each time a bike's next ride starts at another station than its last one ended."""
    rides = current_rides(spark, landing_dir).dropna(subset=["bike_id", "started_at"])
    # one bike makes a few rides a day, so its rides fit one task
    w = Window.partitionBy("bike_id").orderBy("started_at", F.col("ride_id").cast("binary"))
    return (rides.select("bike_id", F.col("ride_id").alias("next_ride_id"),
                         F.lag("end_station_id").over(w).alias("from_station_id"),
                         F.col("start_station_id").alias("to_station_id"),
                         F.lag("ended_at").over(w).alias("left_at"), F.col("started_at").alias("found_at"))
            .where(F.col("from_station_id") != F.col("to_station_id")))


def missed_rides_estimate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rides a station loses per hour of day because it has no bikes, at the rate it has with bikes."""
    bikes = F.col("num_bikes_available")
    readings = (station_status_history(spark, landing_dir).where(bikes.isNotNull())
                .groupBy("station_id", local_hour(EXTRACTED_AT).alias("hour_of_day"))
                .agg(F.count(F.when(bikes > 0, F.lit(1))).alias("stocked_readings"),
                     F.count(F.when(bikes <= 0, F.lit(1))).alias("empty_readings")))
    rides = (current_rides(spark, landing_dir).dropna(subset=["start_station_id", "started_at"])
             .groupBy(F.col("start_station_id").alias("station_id"), local_hour("started_at").alias("hour_of_day"))
             .agg(F.count(F.lit(1)).alias("rides")))
    missed = F.when(F.col("stocked_readings") > 0,
                    F.col("rides") * F.col("empty_readings") / F.col("stocked_readings"))
    return (readings.join(rides, ["station_id", "hour_of_day"], "left").fillna(0, ["rides"])
            .withColumn("missed_rides", missed))


def _station_events(rides: DataFrame) -> DataFrame:
    """One row per departure and arrival with a station and a time."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"),
                 F.lit(1).alias("departed"), F.lit(0).alias("arrived")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"),
                 F.lit(0).alias("departed"), F.lit(1).alias("arrived")))
    return rides.select(F.inline(ends)).dropna(subset=["station_id", "at"]).withColumn("ny_date", local_date("at"))


def station_bike_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bikes that staff brought to (or took from) each station per New York day.

    The change in stock between a day's first and last reading, less what rides explain.
    """
    key = ["station_id", "ny_date"]
    stock = F.col("num_bikes_available").cast("long") + F.col("num_bikes_disabled")
    days = (station_status_history(spark, landing_dir, ["num_bikes_available", "num_bikes_disabled"])
            .select("station_id", local_date(EXTRACTED_AT).alias("ny_date"),
                    F.struct(F.col(EXTRACTED_AT).alias("at"), stock.alias("stock")).alias("r"))
            .where(F.col("r.stock").isNotNull())
            .groupBy(*key).agg(F.min("r").alias("first"), F.max("r").alias("last"))
            .where(F.col("first.at") < F.col("last.at"))
            .select(*key, F.col("first.at").alias("opened_at"), F.col("last.at").alias("closed_at"),
                    F.col("first.stock").alias("opening_stock"), F.col("last.stock").alias("closing_stock")))
    moves = (_station_events(current_rides(spark, landing_dir)).join(days.select(*key, "opened_at", "closed_at"), key)
             .where((F.col("at") > F.col("opened_at")) & (F.col("at") <= F.col("closed_at")))
             .groupBy(*key).agg(F.sum("departed").alias("departures"), F.sum("arrived").alias("arrivals")))
    return (days.join(moves, key, "left").fillna(0, ["departures", "arrivals"])
            .withColumn("moved_bikes", F.col("closing_stock") - F.col("opening_stock")
                        - F.col("arrivals") + F.col("departures")))


def station_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Availability, rides and weather per station and New York day."""
    key = ["station_id", "ny_date"]
    rides = (_station_events(current_rides(spark, landing_dir)).groupBy(*key)
             .agg(F.sum("departed").alias("departures"), F.sum("arrived").alias("arrivals")))
    directory = current_station_directory(spark, landing_dir).select("station_id", "name", "region_id", "region_name")
    weather = weather_daily_summary(spark, landing_dir).select("ny_date", "avg_temp", "wet_observations")
    return (daily_station_availability(spark, landing_dir).join(rides, key, "full")
            .join(directory, "station_id", "left").join(weather, "ny_date", "left")
            .fillna(0, ["readings", "departures", "arrivals"]).select(*STATION_DAY_COLUMNS))


def write_station_days(rows: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Rebuild the chosen New York dates of the stored station-day table; others stay."""
    tables.replace_dates(rows, path, "ny_date", dates)


def build_station_day_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the station-day reporting table, partitioned by New York date, and read it back."""
    path = work_folder(spark, "station-days")
    rows = station_days(spark, landing_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_station_days(rows, path, [r["ny_date"] for r in rows.select("ny_date").distinct().collect()])
    finally:
        rows.unpersist()
    stored = tables.read_dates(spark, path, "ny_date")
    return (rows if stored is None else stored).select(*STATION_DAY_COLUMNS)


# --- reference SQL (DuckDB over the landing tables and a view ``rides``), used by the tests ---

STATION_PAIR_RIDES_SQL = """
SELECT start_station_id, end_station_id, count(*) AS rides, count(*) FILTER (rider_type = 'member') AS member_rides,
       count(DISTINCT bike_id) AS bikes, quantile_cont(minutes, 0.5) AS median_minutes
FROM rides WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL"""

BIKE_RELOCATIONS_SQL = """
SELECT a.bike_id, a.ride_id AS next_ride_id, b.end_station_id AS from_station_id, a.start_station_id AS to_station_id,
       b.ended_at AS left_at, a.started_at AS found_at
FROM (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY started_at, ride_id) AS n
      FROM rides WHERE bike_id IS NOT NULL AND started_at IS NOT NULL) a
JOIN (SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY started_at, ride_id) AS n
      FROM rides WHERE bike_id IS NOT NULL AND started_at IS NOT NULL) b ON a.bike_id = b.bike_id AND a.n = b.n + 1
WHERE b.end_station_id <> a.start_station_id"""

MISSED_RIDES_ESTIMATE_SQL = with_ctes("status_history") + f"""
, readings AS (SELECT station_id, {_ny_hour_sql("_extracted_at")} AS hour_of_day,
                      count(*) FILTER (num_bikes_available > 0) AS stocked_readings,
                      count(*) FILTER (num_bikes_available <= 0) AS empty_readings
               FROM status_history WHERE num_bikes_available IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN stocked_readings > 0 THEN rides * empty_readings / stocked_readings END AS missed_rides
FROM (SELECT r.*, (SELECT count(*) FROM rides WHERE start_station_id = r.station_id
                   AND {_ny_hour_sql("started_at")} = r.hour_of_day) AS rides FROM readings r)"""

STATION_BIKE_RECONCILIATION_SQL = with_ctes("status_history") + f"""
, days AS (SELECT station_id, {_ny_date_sql("_extracted_at")} AS ny_date, min(_extracted_at) AS opened_at,
                  max(_extracted_at) AS closed_at,
                  arg_min(num_bikes_available + num_bikes_disabled, _extracted_at) AS opening_stock,
                  arg_max(num_bikes_available + num_bikes_disabled, _extracted_at) AS closing_stock
           FROM status_history WHERE num_bikes_available IS NOT NULL AND num_bikes_disabled IS NOT NULL
           GROUP BY ALL HAVING count(*) > 1)
SELECT *, closing_stock - opening_stock - arrivals + departures AS moved_bikes
FROM (SELECT d.*, (SELECT count(*) FROM rides WHERE start_station_id = d.station_id
                   AND started_at > d.opened_at AND started_at <= d.closed_at) AS departures,
             (SELECT count(*) FROM rides WHERE end_station_id = d.station_id
              AND ended_at > d.opened_at AND ended_at <= d.closed_at) AS arrivals FROM days d)"""
