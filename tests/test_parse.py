"""Message rules: the documented payloads, edge cases, and the plain-Python model."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from veloledger.operators.parse import feed_rows, parse_feed
from veloledger.schemas import (INFORMATION_COLUMNS, LANDING_SCHEMA, REGION_COLUMNS, STATUS_COLUMNS,
                                WEATHER_COLUMNS)
from veloledger.sources.landing import read_feed

STAMP = dt.datetime(2024, 1, 1, 0, 0)

STATUS_ONE = {"data": {"stations": [{"station_id": "1", "num_bikes_available": 3}]}}
INFO_ONE = {"data": {"stations": [{
    "station_id": "abc123", "name": "36 St & 3 Ave", "short_name": "3460.02",
    "lat": 40.655716, "lon": -74.006664, "capacity": 30, "region_id": "71",
    "station_type": "classic", "has_kiosk": True, "electric_bike_surcharge_waiver": False,
    "eightd_has_key_dispenser": False, "external_id": "abc123",
    "rental_methods": ["KEY", "CREDITCARD"],
    "rental_uris": {"android": "https://bkn.lft.to/lastmile_qr_scan", "ios": "https://bkn.lft.to/lastmile_qr_scan"},
    "eightd_station_services": []}]}}
REGIONS_TWO = {"data": {"regions": [{"region_id": "70", "name": "JC District"},
                                    {"region_id": "71", "name": "NYC District"}]}}
WEATHER_ONE = {"main": {"temp": 15.2, "feels_like": 14.1, "humidity": 65, "pressure": 1013},
               "wind": {"speed": 3.5, "deg": 180}, "clouds": {"all": 20},
               "weather": [{"main": "Clouds", "description": "few clouds"}],
               "visibility": 10000, "dt": 1700000000}


def _messages(spark, feed, bodies, status=200):
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((i, feed, status, text, STAMP, STAMP, "hourly-20240101T00"))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _run(spark, feed, bodies, status=200):
    parsed = parse_feed(_messages(spark, feed, bodies, status), feed)
    reasons = [r["reason"] for r in parsed.orderBy("response_id").select("reason").collect()]
    rows = [r.asDict() for r in feed_rows(parsed, feed).collect()]
    return reasons, rows


def test_status_payload_absent_fields_are_null(spark):
    reasons, rows = _run(spark, "station_status", [STATUS_ONE])
    assert reasons == [None]
    assert len(rows) == 1 and rows[0]["station_id"] == "1" and rows[0]["num_bikes_available"] == 3
    assert all(rows[0][c] is None for c in STATUS_COLUMNS[2:-1])
    assert rows[0]["_extracted_at"] == STAMP


def test_information_payload_keeps_arrays_and_map(spark):
    reasons, rows = _run(spark, "station_information", [INFO_ONE])
    assert reasons == [None]
    row = rows[0]
    assert list(row) == INFORMATION_COLUMNS
    assert row["rental_methods"] == ["KEY", "CREDITCARD"]
    assert row["rental_uris"] == INFO_ONE["data"]["stations"][0]["rental_uris"]
    assert row["eightd_station_services"] == [] and row["lat"] == 40.655716


def test_service_objects_keep_written_key_order(spark):
    body = json.loads(json.dumps(INFO_ONE))
    body["data"]["stations"][0]["eightd_station_services"] = [
        {"id": "svc-1", "service_type": "ATTENDED_SERVICE", "bikes_availability": "UNLIMITED"}, "plain"]
    _, rows = _run(spark, "station_information", [body])
    assert rows[0]["eightd_station_services"] == [
        '{"id":"svc-1","service_type":"ATTENDED_SERVICE","bikes_availability":"UNLIMITED"}', "plain"]


def test_regions_payload(spark):
    reasons, rows = _run(spark, "system_regions", [REGIONS_TWO])
    assert reasons == [None]
    assert [(r["region_id"], r["name"]) for r in rows] == [("70", "JC District"), ("71", "NYC District")]
    assert list(rows[0]) == REGION_COLUMNS


def test_weather_payload_rain_absent_and_present(spark):
    with_rain = dict(WEATHER_ONE, rain={"1h": 2.5})
    reasons, rows = _run(spark, "weather", [WEATHER_ONE, with_rain])
    assert reasons == [None, None]
    by_rain = sorted(rows, key=lambda r: r["rain_1h"] is not None)
    assert by_rain[0]["rain_1h"] is None and by_rain[1]["rain_1h"] == 2.5
    assert list(rows[0]) == WEATHER_COLUMNS
    assert by_rain[0]["weather_main"] == "Clouds" and by_rain[0]["dt"] == 1700000000


@pytest.mark.parametrize("status,reason", [(500, "http_error"), (401, "http_error"), (None, "no_response")])
def test_transport_failures(spark, status, reason):
    reasons, rows = _run(spark, "station_status", [STATUS_ONE], status=status)
    assert reasons == [reason] and rows == []


def test_gbfs_edge_cases(spark):
    bodies = [
        {"data": {"stations": []}},                                   # empty: valid, no rows
        {"data": {}},                                                  # no stations
        {"other": 1},                                                  # no data
        '{"data": {"stations": [',                                     # truncated (made-up corrupt body)
        "[1, 2]",                                                      # not an object
        {"data": {"stations": [{"station_id": None}]}},                # null id
        {"data": {"stations": [{"num_bikes_available": 1}]}},          # missing id
        {"data": {"stations": [{"station_id": "a", "num_bikes_available": 1.5}]}},   # fraction in int
        {"data": {"stations": [{"station_id": "a", "is_installed": True}]}},         # boolean in int
        {"data": {"stations": [{"station_id": "a", "num_docks_available": 2 ** 31}]}},  # overflow
        {"data": {"stations": [{"station_id": "a", "unknown": [1]}, {"station_id": "a"}]}},  # unknown key, repeat
        {"data": {"stations": [{"station_id": "a", "num_bikes_available": 15.0}]}},  # 15.0 is not an int
        {"data": {"stations": [5]}},                                   # element not an object
    ]
    reasons, rows = _run(spark, "station_status", bodies)
    assert reasons == [None, "missing_envelope", "missing_envelope", "bad_json", "bad_json", "null_id", "null_id",
                       "bad_type", "bad_type", "bad_type", None, "bad_type", "null_id"]
    assert [r["station_id"] for r in rows] == ["a", "a"]


def test_weather_edge_cases(spark):
    no_temp = json.loads(json.dumps(WEATHER_ONE))
    del no_temp["main"]["temp"]
    null_temp = json.loads(json.dumps(WEATHER_ONE))
    null_temp["main"]["temp"] = None
    whole_temp = json.loads(json.dumps(WEATHER_ONE))
    whole_temp["main"]["temp"] = 15
    no_deg = json.loads(json.dumps(WEATHER_ONE))
    del no_deg["wind"]["deg"]
    del no_deg["visibility"]
    empty_weather = dict(WEATHER_ONE, weather=[])
    two_weather = dict(WEATHER_ONE, weather=[{"main": "Rain", "description": "light rain"},
                                              {"main": "Mist", "description": "mist"}])
    rain_null = dict(WEATHER_ONE, rain=None)
    frac_humidity = json.loads(json.dumps(WEATHER_ONE))
    frac_humidity["main"]["humidity"] = 65.5
    bodies = [no_temp, null_temp, whole_temp, no_deg, empty_weather, two_weather, rain_null, frac_humidity]
    reasons, rows = _run(spark, "weather", bodies)
    assert reasons == ["missing_field", None, None, None, "missing_field", None, None, "bad_type"]
    temps = sorted((r["temp"] is None, r["temp"]) for r in rows)
    assert (True, None) in temps and (False, 15.0) in temps
    assert any(r["wind_deg"] is None and r["visibility"] is None for r in rows)
    assert any(r["weather_main"] == "Rain" for r in rows)
    assert all(r["rain_1h"] is None for r in rows)


def test_copies_and_repeats_are_all_kept(spark):
    body = {"data": {"stations": [{"station_id": "a"}, {"station_id": "a"}]}}
    _, rows = _run(spark, "station_status", [body, body])
    assert len(rows) == 4


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("feed,table", [("station_status", "status_pages"),
                                        ("station_information", "information_pages"),
                                        ("system_regions", "region_responses"),
                                        ("weather", "weather_responses")])
def test_matches_python_model(spark, request, folder, feed, table):
    path = request.getfixturevalue(folder)
    parsed = parse_feed(read_feed(spark, path, feed), feed)
    got_reasons = collections.Counter(r["reason"] for r in parsed.select("reason").collect())
    got_rows = collections.Counter(tuple(_canon(x) for x in r) for r in feed_rows(parsed, feed).drop("_extracted_at").collect())
    landed = pd.read_parquet(f"{path}/{table}.parquet")
    exp_reasons, exp_rows = collections.Counter(), collections.Counter()
    for _, m in landed[landed.feed == feed].iterrows():
        code = None if pd.isna(m.status_code) else int(m.status_code)
        reason, rows = model.judge(feed, code, m.body)
        exp_reasons[reason] += 1
        for r in rows:
            exp_rows[tuple(_canon(x) for x in r)] += 1
    assert got_reasons == exp_reasons
    assert got_rows == exp_rows


def test_parse_is_one_narrow_stage(spark, small):
    plan = feed_rows(parse_feed(read_feed(spark, small, "station_status"), "station_status"),
                     "station_status")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert plan.count("parseJson") == 1
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,station_status)]" in plan
    assert "landing_batch" not in plan.split("ReadSchema:")[1]


def test_outcome_of_a_message_is_stored_once(spark, small):
    plan = feed_rows(parse_feed(read_feed(spark, small, "station_status"), "station_status"),
                     "station_status")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate inline") == 2  # the outcome, then its records


def test_string_fields_take_only_strings_however_written(spark):
    def body(record):
        return '{"data": {"stations": [{"station_id": "a"}, {%s}]}}' % record
    reasons, rows = _run(spark, "station_status", [
        body('"station_id" \n:\t 5'), body('"station\\u005fid": 5'), body('"station_id": "b", "legacy_id":{"x": "y"}'),
        body('"station_id": "b", "legacy_id": true'), body('"station_id": "b", "legacy_id": null'),
        body('"station_id": "\\"station_id\\": 5", "other": {"legacy_id": 7}')])
    assert reasons == ["bad_type"] * 4 + [None] * 2
    assert sorted(r["station_id"] for r in rows) == ['"station_id": 5', "a", "a", "b"]


def test_filter_reaches_scan(spark, small):
    df = read_feed(spark, small, "weather").where(F.col("fetched_at") > F.lit(STAMP))
    assert "GreaterThan(fetched_at" in df._jdf.queryExecution().executedPlan().toString()


def test_strict_load_names_feed_and_fetch_time(spark, tmp_path):
    from veloledger.plans.ingest import run_ingest
    msgs = _messages(spark, "weather", [WEATHER_ONE, {"main": {}}])
    with pytest.raises(Exception, match="rejected weather message fetched at 2024-01-01"):
        run_ingest(msgs, "weather", str(tmp_path / "b"), str(tmp_path / "q"), strict=True)
    # what a reader would see: data files outside hidden (_ or .) staging folders
    out = tmp_path / "b"
    written = [f for f in out.rglob("*.parquet")
               if not any(part.startswith(("_", ".")) for part in f.relative_to(out).parts)] if out.exists() else []
    assert written == []
    counts = run_ingest(msgs, "weather", str(tmp_path / "b2"), str(tmp_path / "q2"))
    assert counts == {"rows_appended": 1, "quarantined": 1}


def test_landing_tables_are_shuffled_only_where_asked(spark, small):
    from veloledger.sources.landing import PARSE_PARTITIONS, read_landing
    plan = lambda: read_landing(spark, small, "status_pages")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan()
    spark.conf.set(PARSE_PARTITIONS, "3")
    try:
        assert "Exchange" in plan()
    finally:
        spark.conf.unset(PARSE_PARTITIONS)
