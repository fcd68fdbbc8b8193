"""Stream jobs end equal to their batch counterparts, across a stop and restart.

The test lays the small landing tables out as files in landing order, lands
half of them, runs a job to completion, lands the rest and runs it again from
the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from veloledger.plans import history, ingest, upserts
from veloledger.schemas import LANDING_SCHEMA, STATUS_COLUMNS, WEATHER_COLUMNS
from veloledger.sinks import tables
from veloledger.sources.landing import read_landing
from veloledger.streaming import bronze, hourly, status


def _files_in_landing_order(spark, folder, table, tmp, chunks=4):
    df = read_landing(spark, folder, table)
    b = df.agg(F.min(F.unix_micros("landed_at")).alias("lo"), F.max(F.unix_micros("landed_at")).alias("hi")).first()
    span = b["hi"] - b["lo"] + 1
    chunk = F.floor((F.unix_micros("landed_at") - F.lit(b["lo"])) * chunks / F.lit(span))
    files = []
    for i in range(chunks):
        out = os.path.join(tmp, f"{table}-{i}")
        df.where(chunk == i).coalesce(1).write.parquet(out)
        files += sorted(os.path.join(out, p) for p in os.listdir(out) if p.endswith(".parquet"))
    return files


class Landing:
    def __init__(self, path):
        self.path, self.clock = path, 1_700_000_000
        os.makedirs(path, exist_ok=True)

    def land(self, files):
        for src in files:
            self.clock += 10
            dst = os.path.join(self.path, f"f{self.clock}.parquet")
            shutil.copyfile(src, dst)
            os.utime(dst, (self.clock, self.clock))


def _equal(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _twice(spark, small, tmp, table, start):
    files = _files_in_landing_order(spark, small, table, str(tmp))
    landing = Landing(str(tmp / "landing"))
    landing.land(files[:2])
    start(landing.path).awaitTermination()
    landing.land(files[2:])
    start(landing.path).awaitTermination()


def test_bronze_stream_equals_batch_ingest(spark, small, tmp_path):
    out = tmp_path / "bronze"
    _twice(spark, small, tmp_path, "status_pages", lambda p: bronze.ingest_stream(
        spark, p, "station_status", str(out), str(tmp_path / "q"), str(tmp_path / "ckpt"), max_files_per_trigger=1))
    got = bronze.read_stream_output(spark, str(out), STATUS_COLUMNS)
    assert _equal(got, ingest.ingest_station_status(spark, small))


def test_weather_stream_equals_batch_ingest(spark, small, tmp_path):
    out = tmp_path / "bronze"
    _twice(spark, small, tmp_path, "weather_responses", lambda p: bronze.ingest_stream(
        spark, p, "weather", str(out), str(tmp_path / "q"), str(tmp_path / "ckpt"), max_files_per_trigger=1))
    assert _equal(bronze.read_stream_output(spark, str(out), WEATHER_COLUMNS),
                  ingest.ingest_weather_observations(spark, small))


def test_history_totals_and_alerts_streams(spark, small, tmp_path):
    _twice(spark, small, tmp_path, "status_pages", lambda p: status.status_history_stream(
        spark, p, str(tmp_path / "h"), str(tmp_path / "ckpt"), totals_path=str(tmp_path / "t"),
        alerts_path=str(tmp_path / "a"), max_files_per_trigger=1))
    hist = history.station_status_history(spark, small)
    assert _equal(status.read_dated(spark, str(tmp_path / "h"), STATUS_COLUMNS), hist)
    assert _equal(status.read_dated(spark, str(tmp_path / "t"), history.snapshot_totals(hist).columns),
                  history.snapshot_totals(hist))
    assert _equal(status.read_alerts(spark, str(tmp_path / "a")), history.emptiness_events(hist))


def test_hourly_stream_closes_hours_by_landing_time(spark, small, tmp_path):
    out = str(tmp_path / "out")
    _twice(spark, small, tmp_path, "status_pages", lambda p: hourly.hourly_availability_stream(
        spark, p, out, str(tmp_path / "ckpt"), max_files_per_trigger=1))
    hourly.close_remaining_hours(spark, out)
    assert _equal(hourly.read_hours(spark, out), history.hourly_availability_on_time(spark, small))
    late = hourly.read_late(spark, out)
    assert late.where(F.col("landed_at") < F.col("_extracted_at")).count() == 0


def test_a_late_copy_read_first_leaves_no_late_reading(spark, tmp_path):
    at = dt.datetime(2026, 10, 30, 12, 10, tzinfo=dt.timezone.utc)

    def message(number, station, landed_hours):  # made up for the test
        body = json.dumps({"data": {"stations": [{"station_id": station, "num_bikes_available": 3}]}})
        return number, "station_status", 200, body, at, at + dt.timedelta(hours=landed_hours), "made-up"
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    for rows in ([message(1, "both", 3.2), message(2, "late", 3.3)], [message(1, "both", 0.1)], [message(3, "last", 9)]):
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        hourly.hourly_availability_stream(spark, land, out, str(tmp_path / "ckpt")).awaitTermination()
    hourly.close_remaining_hours(spark, out)
    assert [r["station_id"] for r in hourly.read_hours(spark, out).collect()] == ["both"]
    assert sorted(r["station_id"] for r in hourly.read_late(spark, out).collect()) == ["last", "late"]


def test_readings_without_any_weather_are_joined_with_nulls(spark, small, tmp_path):
    s_land, w_land = Landing(str(tmp_path / "ls")), Landing(str(tmp_path / "lw"))
    s_land.land(_files_in_landing_order(spark, small, "status_pages", str(tmp_path)))
    out = str(tmp_path / "out")
    status.weather_join_stream(spark, s_land.path, w_land.path, out, str(tmp_path / "c")).awaitTermination()
    joined = status.read_dated(spark, f"{out}/joined", status.JOINED_COLUMNS)
    assert joined.count() == history.station_status_history(spark, small).count()
    assert joined.where("observed_at IS NOT NULL").count() == 0


def test_current_status_upsert_stream(spark, small, tmp_path):
    table = str(tmp_path / "current")
    _twice(spark, small, tmp_path, "status_pages", lambda p: upserts.current_status_stream(
        spark, p, table, str(tmp_path / "ckpt"), max_files_per_trigger=1))
    assert _equal(upserts.read_current(spark, table), history.latest_station_status(spark, small))


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_directory_upsert_any_date_order_and_rerun(spark, small, tmp_path, order):
    from veloledger.plans import directory
    dates = upserts._ny_dates(spark, small, ["station_information", "system_regions"])
    seq = dates if order == "forward" else list(reversed(dates))
    for day in seq + seq[:1]:
        upserts.apply_directory_load(spark, str(tmp_path / "dir"), small, day)
    assert _equal(upserts.read_directory(spark, str(tmp_path / "dir")),
                  directory.current_station_directory(spark, small))


def test_reprocess_replaces_only_chosen_dates(spark, small, tmp_path):
    bronze_path, quarantine = str(tmp_path / "b"), str(tmp_path / "q")
    dates = upserts._ny_dates(spark, small, ["station_status"])
    upserts.reprocess_status_dates(spark, small, bronze_path, quarantine, dates[0], dates[-1])
    before = tables.read_dates(spark, bronze_path, "ny_date").where(F.col("ny_date") != F.lit(dates[0])).count()
    upserts.reprocess_status_dates(spark, small, bronze_path, quarantine, dates[0], dates[0])
    upserts.reprocess_status_dates(spark, small, bronze_path, quarantine, dates[0], dates[0])
    table = tables.read_dates(spark, bronze_path, "ny_date")
    assert table.where(F.col("ny_date") != F.lit(dates[0])).count() == before
    assert _equal(table.select(*STATUS_COLUMNS), ingest.ingest_station_status(spark, small))


def test_reprocess_judges_messages_once_for_both_tables(spark, small, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(upserts.tables, "replace_dates",
                        lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    day = upserts._ny_dates(spark, small, ["station_status"])[0]
    upserts.reprocess_status_dates(spark, small, str(tmp_path / "b"), str(tmp_path / "q"), day, day)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_replaced_dates_take_effect_whole_or_not_at_all(spark, tmp_path):
    path, one, two = str(tmp_path / "t"), dt.date(2026, 1, 1), dt.date(2026, 1, 2)

    def rows(*values):
        return spark.createDataFrame(list(values), "v int, d date")

    def stored():
        return sorted((r.d, r.v) for r in tables.read_dates(spark, path, "d").collect())
    assert tables.read_dates(spark, path, "d") is None
    tables.replace_dates(rows((1, one), (2, two)), path, "d", [one, two])
    reader = tables.read_dates(spark, path, "d")
    failing = rows((3, one)).withColumn("v", F.expr("CAST(raise_error('lost') AS int)"))
    with pytest.raises(Exception, match="lost"):
        tables.replace_dates(failing, path, "d", [one])
    assert stored() == [(one, 1), (two, 2)]
    tables.replace_dates(rows(), path, "d", [one])
    assert stored() == [(two, 2)]
    assert reader.count() == 2
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda r: tables.replace_dates(rows(r), path, "d", [r[1]]), [(4, one), (5, two)]))
    assert stored() == [(one, 4), (two, 5)]
    assert tables.read_dates(spark, path, "d", [two]).collect() == [(5, two)]


def test_run_ingest_creates_schema_appends_and_counts(spark, small, tmp_path):
    from veloledger.sources.landing import read_feed
    msgs = read_feed(spark, small, "station_status")
    bronze_path, quarantine = str(tmp_path / "b"), str(tmp_path / "q")
    first = ingest.run_ingest(msgs, "station_status", bronze_path, quarantine, table="ingest_check.bronze_status")
    second = ingest.run_ingest(msgs, "station_status", bronze_path, quarantine, table="ingest_check.bronze_status")
    rows = ingest.ingest_station_status(spark, small).count()
    assert first["rows_appended"] == second["rows_appended"] == rows
    assert spark.table("ingest_check.bronze_status").count() == 2 * rows
    assert spark.table("ingest_check.bronze_status").columns == STATUS_COLUMNS
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == 2 * first["quarantined"]
    assert set(rejected.columns) >= {"source", "response_id", "reason", "body"}


def test_daily_load_reads_only_its_new_york_date(spark, small, tmp_path):
    from veloledger.functions.timefn import local_date
    dates = upserts._ny_dates(spark, small, ["station_information"])
    day = dates[-1]
    counts = ingest.daily_load(spark, small, "station_information", day, str(tmp_path / "b"), str(tmp_path / "q"))
    loaded = spark.read.parquet(str(tmp_path / "b"))
    expected = ingest.ingest_station_information(spark, small).where(local_date("_extracted_at") == F.lit(day))
    assert counts["rows_appended"] == loaded.count() == expected.count()
    assert loaded.where(local_date("_extracted_at") != F.lit(day)).count() == 0
