"""Reports without reference SQL: approximations, name normalization, spatial and forecast."""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date
from veloledger.plans import directory, history, ingest


def test_approx_distinct_within_five_percent(spark, odd):
    approx = {r.ny_date: (r.approx_stations, r.readings)
              for r in history.approx_distinct_stations_per_day(spark, odd).collect()}
    rows = ingest.ingest_station_status(spark, odd).withColumn("d", local_date("_extracted_at"))
    exact = {r.d: (r.n, r.c) for r in rows.groupBy("d").agg(F.countDistinct("station_id").alias("n"),
                                                             F.count("*").alias("c")).collect()}
    assert set(approx) == set(exact)
    for d, (n, c) in exact.items():
        assert abs(approx[d][0] - n) <= 0.05 * n and approx[d][1] == c


def test_quantiles_are_within_rank_tolerance(spark, small):
    got = {r.station_id: r for r in history.approx_availability_quantiles(spark, small).collect()}
    values = {}
    for r in history.station_status_history(spark, small).where("num_bikes_available is not null").collect():
        values.setdefault(r.station_id, []).append(r.num_bikes_available)
    assert set(got) == set(values)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sid].readings == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[sid][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def _norm(s):
    s = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", s).casefold())
    return " ".join(s.split())


def test_name_conflicts_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r.normalized_name: (r.station_count, list(r.station_ids))
           for r in directory.station_name_conflicts(spark, folder).collect()}
    groups = {}
    for r in directory.current_station_directory(spark, folder).where("name is not null").collect():
        groups.setdefault(_norm(r.name), set()).add(r.station_id)
    exp = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) > 1}
    assert got == exp
