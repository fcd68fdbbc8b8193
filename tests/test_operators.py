"""Sequence, as-of and spatial operators against brute force on rows built here.

Buckets of one hour (instead of a day) make the rows cross many bucket
boundaries, including empty buckets, so the stitching between buckets is
exercised.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from veloledger.operators.sequence import running_count, state_intervals, with_previous

T0 = dt.datetime(2026, 11, 1, 0, 0)


def _readings(seed=7, stations=4, n=60):
    rnd = random.Random(seed)
    rows = []
    for s in range(stations):
        t = T0
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([10, 10, 10, 20, 190]))
            value = rnd.choice([0, 0, 1, 2, None])
            rows.append((f"s{s}", t, value))
    return rows


def test_with_previous_matches_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    got = {(r.k, r.t): (r.prev.t if r.prev else None, r.prev.v if r.prev else None)
           for r in with_previous(df, ["k"], "t", ["v"], out="prev", bucket_seconds=3600).collect()}
    exp = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        prev = None
        for r in seq:
            exp[(k, r[1])] = (prev[1], prev[2]) if prev else (None, None)
            prev = r
    assert got == exp


def test_running_count_matches_brute_force(spark):
    rows = [(k, t, v == 0) for k, t, v in _readings(seed=3)]
    df = spark.createDataFrame(rows, "k string, t timestamp, f boolean")
    got = {(r.k, r.t): r.c for r in running_count(df, ["k"], "t", "f", "c", bucket_seconds=3600).collect()}
    exp = {}
    for k in {r[0] for r in rows}:
        c = 0
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            c += 1 if r[2] else 0
            exp[(k, r[1])] = c
    assert got == exp


def test_state_intervals_match_brute_force(spark):
    rows = [r for r in _readings(seed=11) if r[2] is not None]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    got = sorted((r.k, r.started_at, r.ended_at, r.readings)
                 for r in state_intervals(df, "k", "t", F.col("v") == 0, bucket_seconds=3600).collect())
    exp = []
    for k in sorted({r[0] for r in rows}):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        start, count = None, 0
        for r in seq:
            if r[2] == 0:
                if start is None:
                    start, count = r[1], 0
                count += 1
            elif start is not None:
                exp.append((k, start, r[1], count))
                start = None
        if start is not None:
            exp.append((k, start, None, count))
    assert got == sorted(exp)


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def _points(seed=9):
    rnd = random.Random(seed)
    pts = [(f"p{i:03d}", 40.7 + rnd.gauss(0, 0.02), -74.0 + rnd.gauss(0, 0.02)) for i in range(120)]
    pts += [(f"q{i}", 40.9 + 0.002 * i, -73.5) for i in range(6)]       # a chain of close points
    pts += [("far", 41.5, -72.0), ("twin_a", 40.75, -73.95), ("twin_b", 40.75, -73.95)]  # isolated; same spot
    return pts
