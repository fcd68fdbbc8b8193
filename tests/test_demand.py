"""Breaks in demand against all ways to cut the dates."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from test_trips import model_rides
from veloledger.plans.demand import cheapest_spans, station_demand_breaks


def cost(own, everyone, spans):
    sums = [(own[a:b].sum(), everyone[a:b].sum()) for a, b in spans]
    return sum(-2 * s * math.log(s / t) if s else 0 for s, t in sums) + 10 * (len(spans) - 1)


def least_cost(own, everyone):
    n = len(own)
    return min(cost(own, everyone, list(zip((0, *cuts), (*cuts, n)))) for k in range(n)
               for cuts in itertools.combinations(range(1, n), k))


@pytest.mark.parametrize("seed", range(8))
def test_spans_cost_least(seed):
    pick = np.random.default_rng(seed)
    everyone = pick.integers(50, 900, 9)
    share = np.where(np.arange(9) < seed, 0.02, 0.2)
    own = pick.binomial(everyone, share)
    spans = cheapest_spans(own, everyone)
    assert [a for a, _ in spans] == [0, *[b for _, b in spans[:-1]]] and spans[-1][1] == 9
    assert cost(own, everyone, spans) == pytest.approx(least_cost(own, everyone), abs=1e-6)


def test_a_change_that_all_share_makes_no_break():
    everyone = np.array([1000] * 20 + [100] * 20)
    assert cheapest_spans(everyone // 50, everyone) == [(0, 40)]
    assert cheapest_spans(np.where(np.arange(40) < 20, 20, 8), everyone) == [(0, 20), (20, 40)]


def test_breaks_of_the_test_tables(spark, odd):
    rides = model_rides(odd).dropna(subset=["start_station_id", "started_at"])
    day = rides["started_at"].dt.tz_localize("UTC").dt.tz_convert("America/New_York").dt.date
    table = rides.groupby(["start_station_id", day]).size().unstack(fill_value=0)
    everyone, dates = table.sum().to_numpy(), list(table.columns)
    found = station_demand_breaks(spark, odd).toPandas().sort_values(["station_id", "from_date"])
    assert set(found["station_id"]) == set(table.index)
    for station, rows in found.groupby("station_id"):
        spans = [(dates.index(r.from_date), dates.index(r.to_date) + 1) for r in rows.itertuples()]
        own = table.loc[station].to_numpy()
        assert spans[0][0] == 0 and spans[-1][1] == len(dates)
        assert cost(own, everyone, spans) == pytest.approx(least_cost(own, everyone), abs=1e-6)
        assert [(r.rides, pytest.approx(r.share)) for r in rows.itertuples()] == [
            (own[a:b].sum(), own[a:b].sum() / everyone[a:b].sum()) for a, b in spans]
