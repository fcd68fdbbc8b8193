"""Ride areas against joining areas one by one, on invented graphs and on the test tables."""

from __future__ import annotations

import collections
import random

import pytest

from test_trips import model_rides
from veloledger.operators import areas
from veloledger.operators.areas import dense_areas
from veloledger.plans.ride_areas import station_ride_areas


def quality(links: dict, area: dict) -> float:
    total = sum(links.values())
    inside, ends = collections.Counter(), collections.Counter()
    for (a, b), n in links.items():
        inside[area[a]] += n * (area[a] == area[b])
        ends[area[a]] += n
        ends[area[b]] += n
    return sum(inside[x] / total - (ends[x] / 2 / total) ** 2 for x in ends)


def joined_one_by_one(links: dict) -> dict:
    """The best join first, until none raises the quality."""
    total, area = sum(links.values()), {x: x for pair in links for x in pair}
    between, ends = collections.Counter(), collections.Counter()
    for (a, b), n in links.items():
        between[frozenset((a, b))] += n
        ends[a] += n
        ends[b] += n
    while between:
        gain = {p: n / total - ends[min(p)] * ends[max(p)] / 2 / total**2 for p, n in between.items()}
        best = max(gain, key=gain.get)
        if gain[best] <= 0:
            break
        into, gone = sorted(best)
        ends[into] += ends.pop(gone)
        area = {x: into if y == gone else y for x, y in area.items()}
        merged = collections.Counter()
        for p, n in between.items():
            p = frozenset(into if x == gone else x for x in p)
            if len(p) == 2:
                merged[p] += n
        between = merged
    return area


def linked_parts(links: dict) -> dict:
    part = {x: x for pair in links for x in pair}
    for _ in part:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def check_areas(links: dict, area: dict) -> None:
    assert area.keys() == {x for pair in links for x in pair}
    members = collections.defaultdict(list)
    for x, name in area.items():
        members[name].append(x)
    part = linked_parts(links)
    assert all(name == min(own) and len({part[x] for x in own}) == 1 for name, own in members.items())
    assert quality(links, area) >= 0.95 * quality(links, joined_one_by_one(links)) - 1e-9


def test_areas_are_as_good_as_joining_one_by_one(spark):
    pick = random.Random(2)
    links = collections.Counter()
    for _ in range(3000):
        a, b = pick.sample(range(60), 2)
        if a % 5 == b % 5 or pick.random() < 0.1:
            links[f"s{min(a, b)}", f"s{max(a, b)}"] += 1
    # graphs of other shapes, none linked with another
    links.update({("hub", f"h{i}"): i + 1 for i in range(8)})
    links.update({(f"r{i}", f"r{(i + 1) % 30}"): 1 for i in range(30)})
    links.update({(f"e{i}", f"e{j}"): 2 for i in range(8) for j in range(i)})
    links["t1", "t2"] = 7
    rows = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "a string, b string, n long")
    check_areas(links, {r["id"]: r["area"] for r in dense_areas(rows).collect()})


def test_station_areas_count_their_rides(spark, odd):
    rides = model_rides(odd).dropna(subset=["start_station_id", "end_station_id"])
    links = collections.Counter(tuple(sorted(p)) for p in zip(rides["start_station_id"], rides["end_station_id"]) if p[0] != p[1])
    found = {r["station_id"]: r for r in station_ride_areas(spark, odd).collect()}
    area = {x: r["area_id"] for x, r in found.items()}
    check_areas(links, area)
    for station, row in found.items():
        own = {pair: n for pair, n in links.items() if station in pair}
        assert (row["rides"], row["inside_rides"]) == (sum(own.values()), sum(
            n for (a, b), n in own.items() if area[a] == area[b]))


def test_no_links_no_areas(spark):
    assert dense_areas(spark.createDataFrame([], "a string, b string, n long")).collect() == []


def test_busy_nodes_do_not_keep_others_from_joining(spark, monkeypatch):
    """All of 60 nodes gain most with one of three busy ones, yet many find a partner in the first round."""
    links = [(f"busy{b}", f"s{i}", 50) for b in range(3) for i in range(60)]
    links += [(f"s{i}", f"s{(i + 1) % 60}", 10) for i in range(60)]
    rounds = []

    class Enough(Exception):
        pass

    def saved(df, name):
        if name == "area-pairs":
            rounds.append(df.count())
            raise Enough
        return df

    monkeypatch.setattr(areas, "saved", saved)
    with pytest.raises(Enough):
        dense_areas(spark.createDataFrame(links, "a string, b string, n long"))
    assert rounds[0] >= 10
