"""Queries without exact reference SQL, checked against brute force or bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from helpers import duck_for, scale_dir
from tidemark import jobs
from tidemark.plans.sql import reference_sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_sites_list_first_seen_order(spark, scale):
    base = scale_dir(scale)
    candidates = [(r["name"], r["label"]) for r in pq.read_table(os.path.join(base, "site_list.parquet")).to_pylist()]
    visits = sorted(pq.read_table(os.path.join(base, "mooring.parquet")).to_pylist(), key=lambda r: r["objectid"])
    candidates += [
        (v["satellite_short"], v["satellite_long"])
        for v in visits
        if v["satellite_short"] is not None and v["satellite_long"] is not None
    ]
    expected = {}
    for pair in candidates:
        expected.setdefault(pair, len(expected) + 1)
    got = {(r.name, r.label): r.position for r in jobs.sites_list_first_seen(spark, base).collect()}
    assert got == expected


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_serials_within_five_percent(spark, scale):
    base = scale_dir(scale)
    con = duck_for(base)
    sql = reference_sql("serial_history").rsplit("SELECT serial, count(*)", 1)[0]
    rows = con.sql(
        sql.replace(" AS ddate FROM utr_records", " AS ddate, site FROM utr_records")
        .replace(" AS ddate FROM gtp_records", " AS ddate, site FROM gtp_records")
        .replace(" AS ddate FROM ct_records", " AS ddate, site FROM ct_records")
        + "SELECT family, site, count(DISTINCT serial) FROM occ GROUP BY ALL"
    ).fetchall()
    exact = {(f, s): n for f, s, n in rows}
    got = {(r.family, r.site): r.serials_estimate for r in jobs.approx_distinct_serials_per_site(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("scale", SCALES)
def test_audit_sample_is_reproducible_and_sized(spark, scale):
    base = scale_dir(scale)
    first = jobs.audit_sample(spark, base, fraction=0.2, seed=3)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, jobs.audit_sample(spark, base, fraction=0.2, seed=3).collect()), key=str)
    current = {}
    for fam in ("utr", "gtp", "adcp", "ct"):
        current[fam] = {(r.unique_id, r.objectid) for r in getattr(jobs, f"{fam}_current")(spark, base).collect()}
    for fam, members in current.items():
        picked = [(u, o) for f, u, o in rows if f == fam]
        assert set(picked) <= members
        n, f = len(members), 0.2
        assert abs(len(picked) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
