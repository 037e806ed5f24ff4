"""Versioned publishing, CSV round trips and refresh guarantees."""

from __future__ import annotations

import tempfile

import pytest

from helpers import scale_dir
from tidemark.plans import refresh
from tidemark.sources.schemas import SITE_LIST
from tidemark.sources.readers import read_csv
from tidemark.sources.sinks import VersionedStore, write_csv


class Boom(RuntimeError):
    pass


def _store(spark):
    return VersionedStore(spark, tempfile.mkdtemp(prefix="tidemark-store-"))


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up labels exercising spaces, separators, quotes, line breaks and non-ASCII text.
    rows = [("Reef 6 ", "a,b", "G1"), ("", 'say "hi"', None), (None, "Čelo\nCove", "NA"), ("x", "Ñandu", "")]
    df = spark.createDataFrame(rows, "name string, label string, parent string")
    path = str(tmp_path / "list.csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_failed_refresh_keeps_previous_version(spark):
    base = scale_dir("sf0.001")
    store = _store(spark)
    first = {r.table_name: r.rows for r in refresh.full_refresh(spark, base, store).collect()}
    assert len(first) == 16

    def stop(name, rows):
        if name == "gtp_details":
            raise Boom()

    with pytest.raises(Boom):
        refresh.full_refresh(spark, base, store, on_written=stop)
    assert store.last_seq() == 1
    assert {r.table_name: r.rows for r in store.manifest().collect()} == first


def test_refresh_twice_publishes_the_same_tables(spark):
    base = scale_dir("sf0.001")
    store = _store(spark)
    first = sorted(map(tuple, refresh.full_refresh(spark, base, store).collect()))
    second = sorted(map(tuple, refresh.full_refresh(spark, base, store).collect()))
    assert first == second
    assert store.last_seq() == 2


def test_refresh_family_leaves_other_tables(spark):
    base = scale_dir("sf0.001")
    store = _store(spark)
    refresh.full_refresh(spark, base, store)
    before = store.current_versions()
    refresh.refresh_family(spark, base, store, "gtp")
    after = store.current_versions()
    changed = {n for n in after if after[n][0] != before[n][0]}
    assert changed == {"gtp_service_groups", "gtp_deployments", "gtp_details", "gtp_layer"}


def test_sites_rerun_keeps_first_version(spark):
    base = scale_dir("odd")
    store = _store(spark)
    first = sorted(map(tuple, refresh.refresh_sites(spark, base, store).collect()), key=str)
    second = sorted(map(tuple, refresh.refresh_sites(spark, base, store).collect()), key=str)
    assert first == second
    versions = [c["version"] for c in store._commits()]
    assert len(versions) == 2
    assert sorted(map(tuple, store.read_version(versions[0], "sites").collect()), key=str) == first
    assert store.read("sites").columns == SITE_LIST.names


def test_append_only_reads_use_the_last_base(spark):
    store = _store(spark)
    schema = "k long"
    for seq, (rows, base) in enumerate([([1, 2], None), ([3], None), ([4], [1, 2, 3, 4]), ([5], None)], start=1):
        version = store.begin()
        version.write("t", spark.createDataFrame([(r,) for r in rows], schema), count=False)
        if base is not None:
            version.write("t@base", spark.createDataFrame([(r,) for r in base], schema), count=False)
        version.commit(seq=seq)
    snap = store.snapshot()
    assert sorted(r.k for r in snap.read_all("t", spark.createDataFrame([], schema).schema).collect()) == [1, 2, 3, 4, 5]
    assert snap.deltas_since_base("t") == 1
    before = store.snapshot(3)
    assert sorted(r.k for r in before.read_all("t", spark.createDataFrame([], schema).schema).collect()) == [1, 2, 3]


def test_a_recommitted_sequence_counts_once(spark):
    store = _store(spark)
    for rows in ([1], [1]):
        version = store.begin()
        version.write("t", spark.createDataFrame([(r,) for r in rows], "k long"), count=False)
        version.commit(seq=1)
    snap = store.snapshot()
    assert [r.k for r in snap.read_all("t", spark.createDataFrame([], "k long").schema).collect()] == [1]


def test_dashboard_layers_follow_the_latest_details(spark):
    base = scale_dir("sf0.001")
    store, serving = _store(spark), _store(spark)
    first = {r.layer: r.rows for r in refresh.refresh_dashboard_tables(spark, base, store, serving, "2025-01-01").collect()}
    second = {r.layer: r.rows for r in refresh.refresh_dashboard_tables(spark, base, store, serving).collect()}
    assert set(first) == set(second) == {"utr_layer", "gtp_layer", "adcp_layer", "ct_layer"}
    assert serving.last_seq() == 2
    for family in ("utr", "gtp", "adcp", "ct"):
        layer = sorted(map(tuple, serving.read(f"{family}_layer").collect()), key=str)
        details = sorted(map(tuple, store.read(f"{family}_details").collect()), key=str)
        assert layer == details
        assert serving.read(f"{family}_layer").schema["latitude"].dataType.simpleString() == "double"


def test_newest_csv_export_is_found_by_name(spark):
    base, store = scale_dir("odd"), _store(spark)
    paths = []
    for _ in range(2):
        exported = refresh.export_pick_lists_csv(spark, base, store.root).filter("list_name = 'sites'").count()
        paths.append(store.current_path("sites.csv"))
    assert paths[0] != paths[1]
    assert read_csv(spark, paths[1], SITE_LIST).count() == exported > 0


def test_profiler_list_and_quarantine_are_published(spark):
    base, store = scale_dir("odd"), _store(spark)
    for publish in (refresh.refresh_profiler_list, refresh.refresh_quarantine):
        first = publish(spark, base, store)
        again = publish(spark, base, store)
        assert first.count() > 0
        assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert {r["table_name"] for r in store.manifest().collect()} == {"adcp_deployments_merged", "quarantine_orphan_records"}
