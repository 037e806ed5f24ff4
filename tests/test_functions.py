"""Column builders on small hand-built rows, including odd ones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions import columns as C


def _one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_urgency_bins_are_right_closed(spark):
    values = [-3.0, 1.0, 1.5, 7.0, 14.0, 21.0, 28.0, 28.5, None, float("nan")]
    got = [r[0] for r in _one_col(spark, values).select(C.urgency_class("x")).collect()]
    assert got == [6, 6, 5, 5, 4, 3, 2, 1, None, None]


def test_urgency_class_never_rises_with_days(spark):
    values = [x / 4 for x in range(-40, 160)]
    got = [r[0] for r in _one_col(spark, values).select(C.urgency_class("x")).collect()]
    assert all(a >= b for a, b in zip(got, got[1:]))


def test_rules_as_written_and_intended(spark):
    df = _one_col(spark, [0.5, 1.0, 30.0, None, 7.0, 14.0, 21.0, 28.0])
    d = F.col("x")
    written = [r[0] for r in df.select(C.classify_by_rules(C.rules_as_written(d))).collect()]
    intended = [r[0] for r in df.select(C.classify_by_rules(C.rules_intended(d))).collect()]
    assert written == [6, 5, 5, None, 5, 5, 5, 5]
    assert intended == [6, 5, 1, None, 4, 3, 2, 1]


def test_composite_key_nulls_and_collisions(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), ("a", None), ("", "x")], "p string, q string")
    got = [r[0] for r in df.select(C.composite_key("p", "q")).collect()]
    assert got == ["a_b_c", "a_b_c", None, "_x"]


def test_split_token_second_part(spark):
    df = spark.createDataFrame([("river_mid",), ("solo",), (None,), ("G_p1_x",)], "d string")
    got = [r[0] for r in df.select(C.split_token("d", 1)).collect()]
    assert got == ["mid", None, None, "p1"]


def test_sentinel_fallback_and_flag(spark):
    df = spark.createDataFrame(
        [("new", None, "yes", None, "G1"), ("New", "S1", "no", "N", "G1"), (None, "S2", None, "N", None), ("", "S3", "Yes", "N", "G")],
        "site string, sat string, flag string, newname string, grp string",
    )
    rows = df.select(
        C.replace_sentinel("site", "new", "sat").alias("s"),
        C.fill_from_fallback("site", "sat").alias("f"),
        C.override_on_flag("grp", "flag", "newname").alias("g"),
    ).collect()
    assert [tuple(r) for r in rows] == [(None, "new", None), ("New", "New", "G1"), (None, "S2", None), ("", "", "G")]


def test_schedule_keeps_time_of_day(spark):
    df = spark.createDataFrame([(datetime(2022, 4, 13, 10, 0, 0),), (None,)], "a timestamp_ntz")
    sched = C.schedule_columns("a", "2022-08-23 10:15:30.531126")
    rows = df.select(*[v.alias(k) for k, v in sched.items()]).collect()
    assert rows[0][0] == datetime(2022, 10, 10, 10, 0, 0)
    assert rows[0][1] == pytest.approx(47.98922996381945, abs=1e-12)
    assert rows[0][2] == 1
    assert tuple(rows[1]) == (None, None, None)


def test_clean_serial(spark):
    df = spark.createDataFrame([("12345678.0",), ("12345678",), ("",), (None,), (".0",), ("1.0.0",)], "s string")
    got = [r[0] for r in df.select(C.clean_serial("s")).collect()]
    assert got == ["12345678", "12345678", None, None, None, "1.0"]


def test_week_and_month_start(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 2, 23, 0),), (datetime(2025, 3, 3, 0, 0),)], "t timestamp_ntz")
    rows = df.select(C.week_start("t"), C.month_start("t")).collect()
    assert [str(r[0]) for r in rows] == ["2025-02-24", "2025-03-03"]
    assert [str(r[1]) for r in rows] == ["2025-03-01", "2025-03-01"]


def test_malformed_timestamp_text_fails(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = spark.createDataFrame([("2025-03-01 10:15:30.5",), (None,)], "t string")
    rows = good.select(F.to_timestamp_ntz("t")).collect()
    assert rows[0][0] == datetime(2025, 3, 1, 10, 15, 30, 500000) and rows[1][0] is None
    bad = spark.createDataFrame([("2025-13-45 99:00:00",)], "t string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        bad.select(F.to_timestamp_ntz("t")).collect()


def test_add_days_takes_fractions(spark):
    row = spark.sql("select timestamp_ntz'2024-02-28 06:00:00' as t").select(
        C.add_days("t", 2).alias("whole"), C.add_days("t", 0.5).alias("half")
    ).first()
    assert (str(row["whole"]), str(row["half"])) == ("2024-03-01 06:00:00", "2024-02-28 18:00:00")


def test_packed_ids_come_back_and_stay_apart(spark):
    """Made-up ids: short, long and empty ones, and texts that nearly are UUIDs."""
    uuid = "c9ed9924-11bb-b661-0b04-95b0b0b01cda"
    ids = [uuid, uuid.upper(), f"{{{uuid}}}", uuid.replace("-", ""), f"{uuid}\n", f" {uuid}", "", "a", "é" * 8, "x" * 16, "x\0", None]
    packed = spark.createDataFrame([(i,) for i in ids], "id string").select("id", C.packed_id("id").alias("short"))
    rows = packed.select("id", "short", C.unpacked_id("short").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({bytes(r.short) for r in rows if r.short is not None}) == len(ids) - 1
    assert len(rows[0].short) == 16 and rows[-1].short is None
