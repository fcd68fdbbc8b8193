"""Trip files, rides and ride reports against a plain Python reading of the same messages."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from veloledger.operators.trip_files import TRIP_FIELDS, parse_trips
from veloledger.plans import history, trips
from veloledger.schemas import LANDING_SCHEMA
from veloledger.sinks import tables

NAMES = [name for name, _ in TRIP_FIELDS]
READ = {"string": str, "bigint": int,
        "timestamp": lambda v: dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")}


def model_trips(message) -> list[dict] | None:
    """Trips of one landed message; None if it is invalid."""
    if message["status_code"] is None or not 200 <= message["status_code"] < 300 or not message["body"]:
        return None
    lines = list(csv.reader(line for line in message["body"].split("\n") if line))
    if not lines or "ride_id" not in lines[0] or any(len(line) != len(lines[0]) for line in lines):
        return None
    out = []
    for line in lines[1:]:
        texts = dict(zip(lines[0], line))
        try:
            trip = {name: READ[kind](texts[name]) if texts.get(name) else None for name, kind in TRIP_FIELDS}
        except ValueError:
            return None
        if trip["ride_id"] is None:
            return None
        out.append({**trip, "_extracted_at": message["fetched_at"].replace(tzinfo=None)})
    return out


def landed_trips(folder) -> list[dict]:
    messages = pq.read_table(os.path.join(folder, "trip_pages.parquet")).to_pylist()
    return [trip for m in messages if m["feed"] == "trips" for trip in model_trips(m) or []]


def model_rides(folder) -> pd.DataFrame:
    rides = {}
    for trip in sorted(landed_trips(folder), key=lambda t: t["_extracted_at"]):
        rides[trip["ride_id"]] = trip
    df = pd.DataFrame(list(rides.values()))
    df["bike_id"] = df["bike_id"].astype("Int64")
    for c in ("started_at", "ended_at"):
        df[c] = pd.to_datetime(df[c])
    minutes = (df["ended_at"] - df["started_at"]).dt.total_seconds() / 60
    df["minutes"] = minutes.where(minutes >= 0).astype("Float64")
    return df


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_trips_and_rides_equal_the_model(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = trips.ingest_trips(spark, path)
    columns, rows = oracle.spark_rows(got)
    assert oracle.normalized(rows, columns) == oracle.normalized(landed_trips(path), columns)
    merged = trips.merge_daily_trips(spark, path)
    assert merged.exceptAll(trips.current_rides(spark, path)).count() == 0
    sql = f"SELECT ride_id, {', '.join(trips.RIDE_VALUES)}, minutes, _extracted_at AS published_at FROM rides"
    ok, message = oracle.compare(merged, path, sql, {"rides": model_rides(path)})
    assert ok, message


@pytest.mark.parametrize("name", ["station_pair_rides", "bike_relocations", "missed_rides_estimate",
                                  "station_bike_reconciliation"])
def test_reports_equal_reference_sql(spark, small, name):
    ok, message = oracle.compare(getattr(trips, name)(spark, small), small, getattr(trips, f"{name}_sql".upper()),
                                 {"rides": model_rides(small)})
    assert ok, message


def test_station_days_keep_every_reading_and_departure(spark, small):
    days = trips.build_station_day_table(spark, small)
    assert days.count() == days.select("station_id", "ny_date").distinct().count()
    total = days.agg(F.sum("readings"), F.sum("departures"), F.sum("arrivals")).first()
    rides = model_rides(small)
    assert tuple(total) == (history.station_status_history(spark, small).count(),
                            len(rides.dropna(subset=["start_station_id", "started_at"])),
                            len(rides.dropna(subset=["end_station_id", "ended_at"])))


def test_messages_are_judged_whole(spark):
    # bodies made up for the test
    bodies = {
        'ride_id,bike_id\nA,1\n\nB,': (None, [("A", 1), ("B", None)]),
        'x,ride_id,start_station_name\n1,A,"Elm, ""Old"" St"\n2,B,5" Rd': (None, [("A", None), ("B", None)]),
        "bike_id,ride_id": (None, []),
        "bike_id\n1": ("bad_csv", None), "": ("bad_csv", None), None: ("bad_csv", None),
        "ride_id,bike_id\nA,1\nB": ("bad_csv", None), 'ride_id,bike_id\nA,"1': ("bad_csv", None),
        "ride_id,bike_id\nA,1\n,2": ("null_id", None), "ride_id,bike_id\nA,1.5": ("bad_type", None),
        "ride_id,bike_id\nA,99999999999999999999": ("bad_type", None),
        "ride_id,started_at\nA,2026-02-30T00:00:00Z": ("bad_type", None),
    }
    at = dt.datetime(2026, 10, 31)
    messages = spark.createDataFrame([(i, "trips", 200, body, at, at, "b") for i, body in enumerate(bodies)],
                                     "response_id long, feed string, status_code int, body string, "
                                     "fetched_at timestamp, landed_at timestamp, landing_batch string")
    assert set(messages.columns) == set(LANDING_SCHEMA.fieldNames())
    got = {r.body: (r.reason, None if r.records is None else [(t.ride_id, t.bike_id) for t in r.records])
           for r in parse_trips(messages).collect()}
    assert got == bodies
    names = parse_trips(messages).where("response_id = 1").select(F.inline("records")).collect()
    assert [t.start_station_name for t in names] == ['Elm, "Old" St', '5" Rd']


def test_merging_dates_in_any_order_or_twice_gives_the_same_rides(spark, small, tmp_path):
    rows = trips.ingest_trips(spark, small)
    dates = sorted({r[0] for r in rows.select(F.to_date("_extracted_at")).distinct().collect()}, reverse=True)
    for day in dates + dates[:1]:
        trips.merge_trip_date(spark, str(tmp_path / "r"), rows, day)
    got, expected = trips.read_rides(spark, str(tmp_path / "r")), trips.current_rides(spark, small)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_named_table_holds_a_repeated_load_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "x int, y string")
    for load in ["one", "two", "one"]:
        tables.load_once(rows, "load_check.rows", load)
    assert spark.table("load_check.rows").count() == 4


def test_load_by_table_name_alone(spark, small):
    messages = trips.trip_messages(spark, small)
    counts = trips.load_trips(messages, "trip_check.trips", "trip_check.rejected")
    assert spark.table("trip_check.trips").count() == counts["rows_appended"] == len(landed_trips(small))
    assert spark.table("trip_check.rejected").count() == counts["quarantined"] > 0
