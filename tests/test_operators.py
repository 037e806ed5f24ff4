"""Relational building blocks on hand-built rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators import relational as R
from tidemark.sources.readers import SchemaMismatch, check_schema, read_declared
from tidemark.sources.schemas import SITE_LIST


def test_latest_per_key_null_edit_wins_then_larger_id(spark):
    t = datetime(2024, 1, 1)
    rows = [
        ("k", 1, t, 1.0),
        ("k", 2, None, None),  # newer record with a NULL latitude: taken whole
        ("j", 3, t, 2.0),
        ("j", 4, t, 3.0),
        (None, 5, t, 4.0),
        (None, 6, datetime(2025, 1, 1), 5.0),
    ]
    df = spark.createDataFrame(rows, "k string, objectid long, EditDate timestamp_ntz, lat double")
    got = {r.k: (r.objectid, r.lat) for r in R.latest_per_key(df, ["k"]).collect()}
    assert got == {"k": (2, None), "j": (4, 3.0), None: (6, 5.0)}
    dropped = {r.k for r in R.latest_per_key(df, ["k"], null_keys="drop").collect()}
    assert dropped == {"k", "j"}


def test_latest_per_key_plans_partial_group_limit(spark):
    df = spark.range(1000).select(
        (F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("objectid"), F.lit(None).cast("timestamp_ntz").alias("EditDate")
    )
    plan = R.latest_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_attach_parent_drops_orphans_and_parent_audit(spark):
    child = spark.createDataFrame(
        [(1, "c1", "P1", "x"), (2, "c2", "P9", "y"), (3, "c3", None, "z")],
        "objectid long, globalid string, parentglobalid string, note string",
    )
    parent = spark.createDataFrame([(10, "P1", "S1", "n")], "objectid long, globalid string, site string, note string")
    out = R.attach_parent(child, parent, "parentglobalid", "globalid", ["objectid", "globalid"])
    assert out.columns == ["objectid", "globalid", "parentglobalid", "note_x", "site", "note_y"]
    assert [tuple(r) for r in out.collect()] == [(1, "c1", "P1", "x", "S1", "n")]


def test_drop_columns_rejects_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        R.drop_columns(df, ["b"])


def test_accumulate_list_is_idempotent(spark):
    prior = spark.createDataFrame([("S1", "Old"), ("S2", None), ("new", "New site")], SITE_LIST)
    new = spark.createDataFrame([("S1", "New"), ("S2", None)], SITE_LIST)
    once = R.accumulate_list(prior, new)
    twice = R.accumulate_list(once, new)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert once.count() == 4


@pytest.mark.parametrize("parts", ["1", "8"])
def test_positions_within_groups_match_brute_force(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        # A hot group holds most rows, one group is NULL.
        rows = [("hot" if i % 5 else ("cold" if i % 2 else None), (i * 37) % 101, i) for i in range(300)]
        df = spark.createDataFrame(rows, "g string, v long, id long")
        out = R.positions_within_groups(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "pos")
        got = {r.id: r.pos for r in out.collect()}
        expected = {}
        for g in {r[0] for r in rows}:
            members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
            expected.update({r[2]: i + 1 for i, r in enumerate(members)})
        assert got == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_distinct_first_seen(spark):
    rows = [("b", 3), ("a", 5), ("b", 1), ("c", 2), ("a", 4)]
    df = spark.createDataFrame(rows, "x string, o long")
    got = {r.x: r.position for r in R.distinct_first_seen(df, ["x"], ["o"]).collect()}
    assert got == {"b": 1, "c": 2, "a": 3}


def test_declared_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "sites.parquet")
    spark.createDataFrame([(1, "x")], "name int, label string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, SITE_LIST)
    with pytest.raises(SchemaMismatch):
        check_schema(spark.read.parquet(path).schema, SITE_LIST, "sites")


def test_id_sets_find_rows_at_every_border(spark):
    ids = [-32_769, -32_768, -1, 0, 1, 8, 32_767, 32_768, 32_769, 2**40, None]
    rows = spark.createDataFrame([(i,) for i in range(-40_000, 40_000)] + [(2**40,), (2**40 + 1,), (None,)], "objectid long")
    sets = R.id_sets(spark.createDataFrame([(i,) for i in ids], "objectid long"))
    found = [r[0] for r in R.in_id_sets(rows, sets).collect()]
    assert sorted(found, key=str) == sorted(ids, key=str)
    assert R.in_id_sets(rows, sets, how="left_anti").count() == rows.count() - len(ids)
