"""Ride summaries per period against the rides themselves."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from test_trips import model_rides
from veloledger.functions.timefn import local_date
from veloledger.plans import ride_summaries
from veloledger.plans.trips import ingest_trips
from veloledger.sinks import tables


def check_periods(report: pd.DataFrame, rides: pd.DataFrame) -> None:
    """``report`` keeps to its limits for ``rides``, one row per ride."""
    rides = rides.dropna(subset=["start_station_id", "started_at"])
    date = rides["started_at"].dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.tz_localize(None).dt.normalize()
    starts = {"day": date, "week": date - pd.to_timedelta(date.dt.weekday, unit="D"), "month": date.dt.to_period("M").dt.start_time}
    found = {(r.start_station_id, r.period, pd.Timestamp(r.period_start)): r for r in report.itertuples()}
    assert len(found) == len(report)
    seen = 0
    for period, start in starts.items():
        for (station, begin), group in rides.groupby(["start_station_id", start]):
            row = found[station, period, begin]
            assert row.rides == len(group) and abs(row.bikes - group["bike_id"].nunique()) <= 0.1 * group["bike_id"].nunique()
            minutes = group["minutes"].dropna().astype(float).sort_values().reset_index(drop=True)
            if len(minutes):
                ranks = [i + 1 for i, m in enumerate(minutes) if abs(m - row.median_minutes) < 1e-9]
                assert ranks and min(abs(r - len(minutes) / 2) for r in ranks) <= 1 + 0.05 * len(minutes)
            else:
                assert pd.isna(row.median_minutes)
            seen += 1
    assert seen == len(report)


def test_periods_keep_to_their_limits(spark, small, odd):
    for folder in (small, odd):
        check_periods(ride_summaries.maintain_ride_summaries(spark, folder).toPandas(), model_rides(folder))


def test_files_in_reverse_order_and_again_renew_only_their_dates(spark, odd, tmp_path):
    trips = ingest_trips(spark, odd).cache()
    days = sorted(r["d"] for r in trips.select(local_date("_extracted_at").alias("d")).distinct().collect())
    rides, summaries = f"{tmp_path}/rides", f"{tmp_path}/summaries"
    for day in [*reversed(days), days[0]]:
        renewed = ride_summaries.renew_summaries(spark, rides, summaries, trips, [day])
    assert renewed and len(renewed) < len(days) and max(renewed) <= days[0] + dt.timedelta(1)
    check_periods(ride_summaries.period_report(tables.read_dates(spark, summaries, "ride_date")).toPandas(), model_rides(odd))
    trips.unpersist()


def test_summaries_of_a_busy_station_stay_small(spark):
    at = F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id") % 3600)
    rides = spark.range(500_000).select(F.lit("s").alias("start_station_id"), (F.col("id") % 70_000).alias("bike_id"), at.alias("started_at"),
                                        (at + F.expr("make_interval(0, 0, 0, 0, 0, 0, id % 9001)")).alias("ended_at"))
    row = ride_summaries.daily_summaries(rides).first()
    assert row["rides"] == 500_000 and len(row["bikes"]) + len(row["minutes"]) < 20_000
    day = ride_summaries.period_report(ride_summaries.daily_summaries(rides)).where("period = 'day'").first()
    assert abs(day["bikes"] - 70_000) < 7_000 and abs(day["median_minutes"] - 75) < 7.5
