"""Jobs over moorings, loggers and positions against loops over the same rows."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

import plain_records as plain
from helpers import scale_dir
from tidemark import jobs
from tidemark.plans import cycles

SCALES = ["sf0.001", "odd"]


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def visits_of_moorings(base):
    """(family, mooring) -> its distinct visits in time order."""
    out = {}
    for family in plain.FAMILIES:
        for row in plain.joined(base, family):
            if row["mooring"] is not None:
                visit = row["visit"]
                out.setdefault((family, row["mooring"]), set()).add(
                    (visit["CreationDate"], visit["objectid"], row["kind"], row["site"])
                )
    return {k: sorted(v, key=lambda x: x[:2]) for k, v in out.items()}


def plain_cycles(base):
    found = []
    for (family, mooring), visits in visits_of_moorings(base).items():
        for i, (at, visit, kind, site) in enumerate(visits):
            if kind != "deployment":
                continue
            servicings, end = 0, (None, None)
            for later_at, _, later_kind, _ in visits[i + 1 :]:
                if later_kind in ("retrieval", "deployment"):
                    end = (later_kind, later_at)
                    break
                servicings += later_kind == "servicing"
            found.append((family, mooring, visit, at, *end, servicings, site))
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_deployment_cycles(spark, scale):
    base = scale_dir(scale)
    assert rows(jobs.deployment_cycles(spark, base)) == Counter(c[:-1] for c in plain_cycles(base))


@pytest.mark.parametrize("scale", SCALES)
def test_site_coverage(spark, scale):
    base = scale_dir(scale)
    expected = Counter()
    for (family, site), cycled in plain.grouped(plain_cycles(base), lambda c: (c[0], c[7])).items():
        instants = sorted({c[3] for c in cycled} | {c[5] for c in cycled if c[5] is not None})
        counts = [(t, sum(c[3] <= t and (c[5] is None or t < c[5]) for c in cycled)) for t in instants]
        changes = [c for i, c in enumerate(counts) if c[1] != (counts[i - 1][1] if i else 0)]
        for i, (at, n) in enumerate(changes):
            expected[(family, site, at, changes[i + 1][0] if i + 1 < len(changes) else None, n)] += 1
    assert rows(jobs.site_coverage(spark, base)) == expected


def test_a_busy_mooring_is_matched_over_many_ranges(spark):
    """One mooring with most visits, made up so that its cycles cross every range of rows."""
    start = datetime(2020, 1, 1)
    kinds = ["deployment"] + ["servicing"] * 700 + ["inspection", "retrieval", None, "servicing", "deployment", "servicing"]
    made_up = [("utr", "busy", i, start + timedelta(hours=i), kind, "S") for i, kind in enumerate(kinds)]
    made_up += [("utr", f"quiet{i}", 5000 + i, start, "deployment", "S") for i in range(40)]
    visits = spark.createDataFrame(
        made_up,
        "family string, mooring_key string, visit_objectid long, visit_created timestamp_ntz, kind string, site string",
    )
    found = {r["visit_objectid"]: r for r in cycles.deployment_cycles(visits).collect()}
    assert len(found) == 42
    assert (found[0]["servicings"], found[0]["ended_by"], found[0]["ended_at"]) == (700, "retrieval", start + timedelta(hours=702))
    assert (found[705]["servicings"], found[705]["ended_by"]) == (1, None)
    covered = cycles.site_coverage(cycles.deployment_cycles(visits)).orderBy("from_at").collect()
    assert [r["in_water"] for r in covered] == [41, 40, 41] and covered[-1]["until_at"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_urgency_trend(spark, scale):
    base, first, last = scale_dir(scale), date(2020, 11, 1), date(2025, 3, 1)
    months = [datetime(y, m, 1) for y in range(2020, 2026) for m in range(1, 13)]
    months = [m for m in months if first <= m.date() <= last]
    expected = Counter()
    for family in plain.FAMILIES:
        for records in plain.grouped(plain.joined(base, family), lambda r: r["key"]).values():
            for month in months:
                known = [r for r in records if (r["record"]["EditDate"] or r["record"]["CreationDate"]) < month]
                if known:
                    anchor = plain.newest(known)["record"][plain.ANCHOR[family]]
                    urgency = None
                    if anchor is not None:
                        left = anchor + timedelta(days=180) - month
                        urgency = 6 - sum(left > timedelta(days=d) for d in (1, 7, 14, 21, 28))
                    expected[(month.date(), family, urgency)] += 1
    found = {tuple(r[:3]): r[3] for r in jobs.urgency_trend_by_month(spark, base, first, last).collect()}
    assert found == dict(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_last_known_positions(spark, scale):
    base, expected = scale_dir(scale), Counter()
    for family in plain.FAMILIES:
        everything = plain.joined(base, family)
        lat, lon = plain.POSITION[family]
        placed = plain.grouped(
            [r for r in everything if None not in (r["record"][lat], r["record"][lon])], lambda r: r["parts"]
        )
        for key, records in plain.grouped(everything, lambda r: r["key"]).items():
            if key is None:
                continue
            best = plain.newest(records)
            if None in (best["record"][lat], best["record"][lon]):
                best = plain.newest(placed[best["parts"]]) if best["parts"] in placed else None
            values = (None,) * 3 if best is None else tuple(best["record"][c] for c in (lat, lon, "objectid"))
            expected[(family, key, *values)] += 1
    assert rows(jobs.last_known_positions(spark, base)) == expected


def haversine(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half)))


@pytest.mark.parametrize("scale", SCALES)
def test_stray_positions(spark, scale):
    base, expected = scale_dir(scale), {}
    for family in plain.FAMILIES:
        lat, lon = plain.POSITION[family]
        placed = {
            (r["mooring"], r["record"]["objectid"]): (r["record"][lat], r["record"][lon])
            for r in plain.joined(base, family)
            if r["mooring"] is not None and None not in (r["record"][lat], r["record"][lon])
        }
        for mooring, members in plain.grouped(placed.items(), lambda x: x[0][0]).items():
            valid = [p for _, p in members if -90 <= p[0] <= 90 and -180 <= p[1] <= 180]
            for (_, objectid), position in members:
                if position not in valid:
                    expected[(family, mooring, objectid)] = None
                    continue
                centre = statistics.median(p[0] for p in valid), statistics.median(p[1] for p in valid)
                if haversine(*position, *centre) > 5:
                    expected[(family, mooring, objectid)] = haversine(*position, *centre)
    found = {tuple(r[:3]): r["distance_km"] for r in jobs.stray_positions(spark, base).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == (None if v is None else pytest.approx(v)) for k, v in expected.items())


def sightings(base):
    out = {}
    for rank, family in enumerate(("utr", "gtp", "ct")):
        slots = {"utr": [f"HOBO_Pos_{i}" for i in range(1, 8)], "gtp": ["HOBO_SN"], "ct": ["ct_serial"]}[family]
        for row in plain.joined(base, family):
            for i, slot in enumerate(slots, start=1):
                serial = (row["record"][slot] or "").removesuffix(".0")
                if serial:
                    out.setdefault(serial, []).append((row, rank, family, i if family == "utr" else None))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_logger_whereabouts(spark, scale):
    base, expected = scale_dir(scale), Counter()
    for serial, seen in sightings(base).items():
        row, _, family, _ = max(
            seen,
            key=lambda s: (s[0]["visit"]["CreationDate"], s[0]["visit"]["objectid"], -s[1], s[0]["record"]["objectid"]),
        )
        ashore = None if row["kind"] is None else row["kind"] == "retrieval"
        place = (family, row["deployment"], row["site"], row["visit"]["CreationDate"], row["kind"], ashore)
        expected[(serial, *place)] += 1
    assert rows(jobs.logger_whereabouts(spark, base)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_logger_stays(spark, scale):
    base, expected = scale_dir(scale), Counter()
    for serial, seen in sightings(base).items():
        distinct = {
            (r["visit"]["CreationDate"], r["visit"]["objectid"], rank, r["mooring"], position or 0, family, r["kind"])
            for r, rank, family, position in seen
            if r["mooring"] is not None
        }
        stays = []
        for s in sorted(distinct, key=lambda s: s[:5]):
            if not stays or stays[-1][-1][3:6] != s[3:6] or stays[-1][-1][6] == "retrieval":
                stays.append([])
            stays[-1].append(s)
        for i, stay in enumerate(stays, start=1):
            place = (stay[0][5], stay[0][3], stay[0][4] or None)
            expected[(serial, i, *place, stay[0][0], stay[-1][0], len(stay), stay[-1][6] == "retrieval")] += 1
    assert rows(jobs.logger_stays(spark, base)) == expected
