"""Retrieval trips and groups of near positions against loops over all pairs."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest

import plain_records as plain
from helpers import scale_dir
from test_moorings import plain_cycles
from tidemark import jobs
from tidemark.operators.proximity import nearby_groups
from tidemark.plans.current import REPORT_AS_OF


def distance_km(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half)))


def plain_groups(places, reach_km):
    """Each distinct place with the set of all places that it reaches."""
    left, out = set(places), {}
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            place = edge.pop()
            group.add(place)
            near = {p for p in left if distance_km(place, p) <= reach_km}
            left -= near
            edge += near
        out |= dict.fromkeys(group, frozenset(group))
    return out


def found_groups(spark, places, reach_km):
    rows = nearby_groups(spark.createDataFrame(places, "latitude double, longitude double"), reach_km).collect()
    groups = plain.grouped(rows, lambda r: r.place_group)
    found = {(r.latitude, r.longitude): frozenset((m.latitude, m.longitude) for m in groups[r.place_group]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    spread = [(rng.uniform(-20, -16), rng.uniform(145, 149)) for _ in range(250)]
    date_line = [(0.0, 179.95), (0.0, -179.95), (0.0, 180.0), (0.0, -180.0), (0.3, 179.9)]
    poles = [(90.0, 0.0), (90.0, 120.0), (89.9, -60.0), (-90.0, 5.0)]
    places = [*spread, *date_line, *poles, *spread[:20]]
    for reach in (25.0, 12.0):
        assert found_groups(spark, places, reach) == plain_groups(places, reach)


@pytest.mark.parametrize("gap_km, groups", [(24.999, 1), (25.001, 2)])
def test_two_crowds_at_the_limit(spark, gap_km, groups):
    rng, degree = random.Random(5), math.radians(1) * 6371
    west = [(0.0, 0.0), *((rng.uniform(-0.05, 0.05), rng.uniform(-0.1, -0.01)) for _ in range(400))]
    east = [(0.0, gap_km / degree), *((rng.uniform(-0.05, 0.05), gap_km / degree + rng.uniform(0.01, 0.1)) for _ in range(400))]
    found = found_groups(spark, west + east, 25.0)
    assert len(set(found.values())) == groups


def test_no_places_and_no_reach(spark):
    none = spark.createDataFrame([], "latitude double, longitude double")
    assert nearby_groups(none, 25.0).isEmpty()
    with pytest.raises(ValueError):
        nearby_groups(none, 0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retrieval_trips(spark, scale):
    base, due = scale_dir(scale), {}
    records = {f: plain.grouped(plain.joined(base, f), lambda r: r["mooring"]) for f in plain.FAMILIES}
    for family, mooring, visit, _, ended_by, *_ in plain_cycles(base):
        of_visit = [r for r in records[family][mooring] if r["visit"]["objectid"] == visit]
        anchor = plain.newest(of_visit)["record"][plain.ANCHOR[family]]
        if ended_by is None and anchor is not None and anchor + timedelta(days=180) <= REPORT_AS_OF + timedelta(days=28):
            lat, lon = plain.POSITION[family]
            valid = lambda v, most: v is not None and -most <= v <= most
            placed = [r for r in records[family][mooring] if valid(r["record"][lat], 90) and valid(r["record"][lon], 180)]
            best = plain.newest(placed)["record"] if placed else None
            due[family, mooring] = (visit, anchor + timedelta(days=180), (best[lat], best[lon]) if best else None)
    groups = plain_groups([d[2] for d in due.values() if d[2]], 25.0)
    names = plain.grouped([k for k in due if due[k][2]], lambda k: groups[due[k][2]])
    expected = {
        (*k, visit, date, *(place or (None, None)), min(":".join(m) for m in names[groups[place]]) if place else None)
        for k, (visit, date, place) in due.items()
    }
    found = [tuple(r) for r in jobs.retrieval_trips(spark, base).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected
