"""Small daily summaries of rides per station, from which any period is answered without the rides.

A summary holds the number of rides, a HyperLogLog sketch of their bikes and a
KLL sketch of their minutes. Both kinds of sketch can be merged, so a week or a
year is as precise as a day. When a file adds or corrects rides, only the dates
on which these rides start, or started before the correction, are made anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date, minutes_between
from veloledger.plans.trips import ingest_trips, latest_rides, merge_trip_dates, trip_messages
from veloledger.session import work_folder
from veloledger.sinks import tables

#: Sizes of the sketches: the bikes are off by 1.6 % (standard error), a quantile's rank by about 0.7 %.
BIKES_LOG_SIZE, MINUTES_SIZE = 12, 400
PERIODS = ("day", "week", "month")


def daily_summaries(rides: DataFrame) -> DataFrame:
    """One summary per start station and ride_date; ``rides`` has one row per ride."""
    minutes = F.when(F.col("ended_at") >= F.col("started_at"), minutes_between("started_at", "ended_at"))
    return (rides.where("start_station_id is not null and started_at is not null")
            .groupBy("start_station_id", local_date("started_at").alias("ride_date"))
            .agg(F.count(F.lit(1)).alias("rides"), F.hll_sketch_agg("bike_id", BIKES_LOG_SIZE).alias("bikes"),
                 F.count(minutes).alias("timed_rides"), F.kll_sketch_agg_double(minutes, MINUTES_SIZE).alias("minutes")))


def renew_summaries(spark: SparkSession, rides_path: str, summaries_path: str, trips: DataFrame,
                    published: list[dt.date]) -> list[dt.date]:
    """Merge the trip files of some publishing dates into the stored rides, and renew the summaries that they change.

    Returns the renewed ride dates. Files may come in any order and again.
    """
    merge_trip_dates(spark, rides_path, trips, published)
    stored = tables.read_dates(spark, rides_path, "published_on")
    if stored is None:
        return []
    stored = stored.withColumn("ride_date", local_date("started_at"))
    # A correction may have moved a ride from one date to another, so all its published starts count.
    changed = stored.where(F.col("published_on").isin(published)).select("ride_id").distinct()
    touched = [row["ride_date"] for row in stored.join(changed, "ride_id", "left_semi").where("ride_date is not null")
               .select("ride_date").distinct().collect()]
    if touched:
        then = stored.where(F.col("ride_date").isin(touched)).select("ride_id").distinct()
        rides = latest_rides(stored.join(then, "ride_id", "left_semi"))
        tables.replace_dates(daily_summaries(rides), summaries_path, "ride_date", touched)
    return sorted(touched)


def period_report(summaries: DataFrame) -> DataFrame:
    """Rides, distinct bikes and the median ride time per start station and day, week (from Monday) and month."""
    date = F.col("ride_date")
    starts = F.explode(F.array(*[F.struct(F.lit(period).alias("period"), (
        date if period == "day" else F.trunc(date, period)).alias("period_start")) for period in PERIODS])).alias("p")
    merged = (summaries.select("*", starts).groupBy("start_station_id", "p.period", "p.period_start").agg(
        F.sum("rides").alias("rides"), F.hll_union_agg("bikes").alias("bikes"), F.sum("timed_rides").alias("timed"),
        F.kll_merge_agg_double("minutes").alias("minutes")))
    return merged.select("start_station_id", "period", "period_start", "rides", F.hll_sketch_estimate("bikes").alias("bikes"),
                         F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(0.5)))
                         .alias("median_minutes"))


def maintain_ride_summaries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keep the summaries up to date with all landed trip files, and report days, weeks and months from them.

    The first run takes the files of all dates but the last, the next one those of the last date.
    """
    rides_path, summaries_path = work_folder(spark, "summary-rides"), work_folder(spark, "ride-summaries")
    trips = ingest_trips(spark, landing_dir).persist(StorageLevel.MEMORY_AND_DISK)
    days = sorted(row["d"] for row in trip_messages(spark, landing_dir).select(local_date("fetched_at").alias("d"))
                  .distinct().collect())
    try:
        for published in (days[:-1], days[-1:]):
            if published:
                renew_summaries(spark, rides_path, summaries_path, trips, published)
    finally:
        trips.unpersist()
    stored = tables.read_dates(spark, summaries_path, "ride_date")
    return period_report(daily_summaries(latest_rides(trips)) if stored is None else stored)
