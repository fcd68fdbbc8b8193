"""Steps that have to stay small or spread out as stations and readings grow."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from veloledger.operators.parse import GBFS_FEEDS, _plain_records
from veloledger.operators.sequence import state_intervals
from veloledger.plans import directory, history, quality
from veloledger.schemas import LANDING_SCHEMA

AT = dt.datetime(2024, 1, 1, 12)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _land(spark, folder, table, feed, stations):
    body = json.dumps({"data": {"stations": stations}})
    spark.createDataFrame([(1, feed, 200, body, AT, AT, "b")], LANDING_SCHEMA).write.parquet(f"{folder}/{table}.parquet")


def test_station_listings_are_not_broadcast(spark, tmp_path):
    counts = {"num_bikes_disabled": 0, "num_docks_available": 4, "num_docks_disabled": 0}
    _land(spark, tmp_path, "status_pages", "station_status",
          [{"station_id": s, "num_bikes_available": n, **counts} for s, n in (("a", 6), ("b", 7))])
    _land(spark, tmp_path, "information_pages", "station_information",
          [{"station_id": s, "capacity": 10} for s in "ab"])
    found = directory.capacity_mismatch(spark, str(tmp_path))
    assert re.search(r"SortMergeJoin \[station_id#\d+, listed_at#\d+\]", _plan(found))
    assert [(r["station_id"], r["difference"]) for r in found.collect()] == [("b", 1)]


def test_right_pages_are_settled_by_one_read(spark):
    key, fields = GBFS_FEEDS["station_status"]
    right = [{"station_id": "a", "num_bikes_available": 3, "legacy_id": None, "other": 1.5}, {"station_id": "b"}]
    wrong = [[{"station_id": "a", "num_bikes_available": v}] for v in (3.0, True, "3", 2 ** 31)]
    wrong += [[{"station_id": v}] for v in (1, None)] + [[{"station_id": "a", "legacy_id": 1}], [None], [{}]]
    rows = spark.createDataFrame([(i, json.dumps({"data": {key: r}})) for i, r in enumerate([right, *wrong])], "i int, body string")
    settled = rows.select("i", _plain_records(F.col("body"), key, fields).alias("r")).where("r is not null")
    [row] = settled.collect()
    assert row["i"] == 0 and [(r["station_id"], r["num_bikes_available"]) for r in row["r"]] == [("a", 3), ("b", None)]


def test_record_contents_are_compared_by_short_digests(spark):
    names = spark.createDataFrame([("a", "x" * 1000), ("a", "x" * 1000), ("a", None)], "region_id string, name string")
    keys = [r[0] for r in names.select(quality._content_key([("region_id", "string"), ("name", "string")])).collect()]
    assert keys[0] == keys[1] != keys[2] and all(len(k) == 16 for k in keys)


def test_intervals_read_and_shuffle_rows_once(spark):
    """Runs within an hour, over several hours, ended by an hour's first row, and open ones."""
    states = {0: 0, 10: 1, 20: 1, 30: 0, 50: 1, 70: 1, 200: 1, 250: 0, 310: 1, 370: 0, 400: 1}
    rows = spark.createDataFrame([("a", AT + dt.timedelta(minutes=m), v, m) for m, v in states.items()],
                                 "k string, t timestamp, v int, m int")
    found = state_intervals(rows, "k", "t", F.col("v") == 1, greatest={"last": F.col("m")}, bucket_seconds=3600)
    assert sorted((r["last"], r["minutes"], r["readings"]) for r in found.collect()) == [
        (20, 20.0, 2), (200, 200.0, 3), (310, 60.0, 1), (400, None, 1)]
    assert "Join" not in _plan(found) and _plan(found).split("Initial Plan")[0].count("Scan") == 1


def _readings(spark, rows):
    """Status rows of (station, minute, last_reported, bikes, ebikes); the other columns are NULL."""
    kinds = dict.fromkeys(history.STATUS_COLUMNS, "int") | {
        "station_id": "string", "last_reported": "bigint", "legacy_id": "string", "_extracted_at": "timestamp"}
    given = ["station_id", "_extracted_at", "last_reported", "num_bikes_available", "num_ebikes_available"]
    rows = [dict(zip(given, (k, AT + dt.timedelta(minutes=m), *v))) for k, m, *v in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in kinds) for r in rows],
                                 ", ".join(f"{c} {kind}" for c, kind in kinds.items()))


COPIES = [("a", 0, 5, 1, 1), ("a", 0, 5, 2, 0), ("a", 0, None, 9, 9), ("a", 10, 4, 3, 1), ("a", 10, 4, 3, 2), ("b", 0, None, None, 7)]


def test_history_sorts_and_shuffles_rows_once(spark):
    found = history.status_history(_readings(spark, COPIES))
    assert _plan(found).count(" Sort [") == 1 and _plan(found).count(" Exchange ") == 1
    assert {(r["station_id"], r["num_bikes_available"], r["num_ebikes_available"]) for r in found.collect()} == {
        ("a", 2, 0), ("a", 3, 2), ("b", None, 7)}


def test_history_of_some_values_leaves_the_others_out(spark):
    found = history.status_history(_readings(spark, COPIES), ["num_bikes_available"])
    assert found.columns == ["station_id", "num_bikes_available", "_extracted_at"]
    assert "num_ebikes_available" not in _plan(found).split("Exchange")[0]
    assert {(r["station_id"], r["num_bikes_available"]) for r in found.collect()} == {("a", 2), ("a", 3), ("b", None)}


def test_latest_readings_need_no_history(spark):
    found = history.latest_readings(_readings(spark, COPIES))
    assert _plan(found).count(" Exchange ") == 1
    assert {(r["station_id"], r["num_bikes_available"], r["num_ebikes_available"]) for r in found.collect()} == {
        ("a", 3, 2), ("b", None, 7)}
