"""State in buckets, corrections, the commit log, and what publications leave current."""

from __future__ import annotations

import os
import threading
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import plain_records as plain
from helpers import scale_dir
from tidemark import jobs
from tidemark.plans import changes, reachability, refresh, stored_state
from tidemark.plans import current as cur
from tidemark.plans.families import FAMILIES
from tidemark.plans.stored_state import Changes
from tidemark.sources.readers import read_input
from tidemark.sources.sinks import VersionedStore
from tidemark.streaming.incremental import IncrementalRefresh, run_to_quiet_point


def bytes_under(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


# ------------------------------------------------------------- commit log


def test_restoring_brings_back_every_table_or_none(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for n in (1, 2):
        version = store.begin(datetime(2025, 1, n))
        for name in ("a", "b"):
            version.write(name, spark.range(n))
        version.commit()
        good = good if n == 2 else version.version
    for _ in range(2):
        store.restore(good)
        assert sorted(map(tuple, store.catalogue().collect())) == [(n, 1, datetime(2025, 1, 1)) for n in ("a", "b")]
        assert store.read("a").count() == 1
    with pytest.raises(KeyError):
        store.restore("never-committed")


# ------------------------------------------------------------- buckets and corrections


def keys_of(spark, store):
    return Counter(map(tuple, stored_state.current_keys(FAMILIES.values(), store.snapshot()).collect()))


def test_a_small_merge_writes_little(spark, tmp_path):
    base, fam, store = scale_dir("sf0.01"), FAMILIES["utr"], VersionedStore(spark, str(tmp_path))
    records, visits = read_input(spark, base, "utr"), cur.resolved_visits(spark, base)
    first = store.begin()
    stored_state.rebuild(fam, first, records, visits)
    first.commit()
    one = cur.joined_records(fam, records, visits).filter("unique_id is not null").limit(1)
    second = store.begin()
    stored_state.merge(fam, second, store.snapshot(), one.withColumn("EditDate", F.lit(None).cast("timestamp_ntz")))
    second.commit()
    assert len(second.written) == 1
    assert bytes_under(second.table_path("utr_current")) < bytes_under(first.table_path("utr_current")) / 8
    assert stored_state.read_state(fam, store.snapshot()).count() == sum(first.written.values())


def records_joined_whole(spark, monkeypatch, run):
    """How many records the last join to visits within ``run`` takes in."""
    joined, calls = cur.joined_records, []
    monkeypatch.setattr(cur, "joined_records", lambda f, r, v, *a, **k: calls.append(r) or joined(f, r, v, *a, **k))
    run()
    return calls[-1].count()


def test_older_records_do_not_travel_whole(spark, tmp_path, monkeypatch):
    base, fam, store = scale_dir("sf0.01"), FAMILIES["utr"], VersionedStore(spark, str(tmp_path))
    records, visits = read_input(spark, base, "utr"), cur.resolved_visits(spark, base)
    expected = cur.current_state(fam, records, visits)
    version = store.begin()
    moved = records_joined_whole(spark, monkeypatch, lambda: stored_state.rebuild(fam, version, records, visits))
    version.commit()
    winners = expected.select("objectid").distinct()
    assert moved == records.join(winners, "objectid", "left_semi").count() < records.count()
    found = stored_state.read_state(fam, store.snapshot()).select(*expected.columns)
    assert Counter(found.collect()) == Counter(expected.collect())


def test_a_refresh_joins_only_the_newest_records_whole(spark, tmp_path, monkeypatch):
    base, store = scale_dir("sf0.001"), VersionedStore(spark, str(tmp_path))
    moved = records_joined_whole(spark, monkeypatch, lambda: refresh.refresh_family(spark, base, store, "utr"))
    assert 0 < moved < read_input(spark, base, "utr").count()


def test_ids_far_apart_give_the_same_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_state, "MAX_ID_SETS", 0)
    test_corrections_equal_a_rebuild(spark, tmp_path, "sf0.001")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_equal_a_rebuild(spark, tmp_path, scale):
    """Every third record goes, every third visit moves to another site, and some visits return."""
    base, store = scale_dir(scale), VersionedStore(spark, str(tmp_path))
    visits = read_input(spark, base, "mooring")
    hit = F.pmod(F.hash("globalid"), F.lit(3)) == 0
    moved = visits.filter(hit).withColumn("site", F.concat(F.coalesce("site", F.lit("?")), F.lit("-moved")))
    first, names = store.begin(), ("utr", "ct")
    for name in names:
        stored_state.rebuild(FAMILIES[name], first, read_input(spark, base, name), cur.resolve_sites(visits))
    first.commit()
    corrected_visits = visits.filter(~hit).unionByName(moved)
    for _ in range(2):
        before, version = store.snapshot(), store.begin()
        for name in names:
            records = read_input(spark, base, name)
            edited = records.filter(F.pmod("objectid", F.lit(7)) == 1)
            later = edited.withColumn("EditDate", F.col("EditDate") + F.lit(timedelta(days=900)))
            gone = records.filter(F.pmod("objectid", F.lit(3)) == 0).unionByName(edited).distinct()
            kept = records.filter((F.pmod("objectid", F.lit(3)) != 0) & (F.pmod("objectid", F.lit(7)) != 1))
            after = kept.unionByName(later)
            stored_state.correct(
                FAMILIES[name], version, before, after, corrected_visits, Changes(gone, later), Changes(visits.filter(hit), moved)
            )
        version.commit()
        found = keys_of_families(spark, store, names)
        expected = Counter()
        plain_visits = [r.asDict() for r in corrected_visits.collect()]
        for name in names:
            records = []
            for r in plain.load(base, name):
                if r["objectid"] % 7 == 1:
                    edit = r["EditDate"]
                    records.append({**r, "EditDate": edit and edit + timedelta(days=900)})
                elif r["objectid"] % 3:
                    records.append(r)
            for key, rivals in plain.grouped(plain.joined(base, name, plain_visits, records), lambda r: r["key"]).items():
                best = plain.newest(rivals)["record"]
                expected[(name, key, best["objectid"], best["EditDate"])] += 1
        assert found == expected


def keys_of_families(spark, store, names):
    found = stored_state.current_keys([FAMILIES[n] for n in names], store.snapshot())
    return Counter(map(tuple, found.collect()))


def test_streamed_state_equals_a_rebuild_and_rewrites_only_touched_buckets(spark, tmp_path):
    base, root = scale_dir("sf0.001"), str(tmp_path)
    late = F.col("objectid") == 5
    for table in ("mooring", *plain.FAMILIES):
        rows = read_input(spark, base, table)
        (rows if table == "mooring" else rows.filter(~late)).write.parquet(f"{root}/landing/{table}/a")
    state = IncrementalRefresh(spark, f"{root}/state", prior_sites=read_input(spark, base, "site_list"))
    run_to_quiet_point(state, f"{root}/landing", f"{root}/checkpoint")
    first = state.snapshot().entries
    for table in plain.FAMILIES:
        read_input(spark, base, table).filter(late).write.parquet(f"{root}/landing/{table}/b")
    run_to_quiet_point(state, f"{root}/landing", f"{root}/checkpoint")
    second = state.snapshot().entries
    rewritten = [n for n in second if "_current/" in n and (n not in first or first[n]["version"] != second[n]["version"])]
    assert 0 < len(rewritten) <= 4
    expected = Counter()
    for name in plain.FAMILIES:
        for key, rivals in plain.grouped(plain.joined(base, name), lambda r: r["key"]).items():
            best = plain.newest(rivals)["record"]
            expected[(name, key, best["objectid"], best["EditDate"])] += 1
    assert Counter(map(tuple, state.current_keys().collect())) == expected
    ids = {v["globalid"] for v in plain.load(base, "mooring")}
    orphans = {(n, r["objectid"]) for n in plain.FAMILIES for r in plain.load(base, n) if r["parentglobalid"] not in ids}
    assert {(r["family"], r["objectid"]) for r in state.quarantine().collect()} == orphans


# ------------------------------------------------------------- publications


@pytest.mark.parametrize("last", ["utr", "gtp"])
def test_overlapping_refreshes_keep_both(spark, tmp_path, last):
    base, store = scale_dir("odd"), VersionedStore(spark, str(tmp_path))
    early, late = datetime(2025, 2, 1), datetime(2025, 3, 1)
    full = {r["table_name"]: r["rows"] for r in refresh.full_refresh(spark, base, store, early).collect()}
    started, other_done = threading.Barrier(2), threading.Event()

    def run(name: str) -> None:
        written = []

        def pause(table: str, _: int) -> None:
            if not written:
                started.wait(120)
            written.append(table)
            if name == last and len(written) == 4:
                other_done.wait(120)

        refresh.refresh_family(spark, base, store, name, late, on_written=pause)
        if name != last:
            other_done.set()

    threads = [threading.Thread(target=run, args=(name,)) for name in ("utr", "gtp")]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    found = {r["table_name"]: r for r in store.catalogue().collect()}
    assert {n: r["rows"] for n, r in found.items()} == full and len(full) == 16
    assert {n for n, r in found.items() if r["as_of"] == late} == {n for n in full if n[:3] in ("utr", "gtp")}
    for name in plain.FAMILIES:
        for table in (f"{name}_details", f"{name}_layer"):
            for r in store.read(table).filter("retrieval_date is not null").select("retrieval_date", "days_retrieval").collect():
                left = (r["retrieval_date"] - found[table]["as_of"]) / timedelta(days=1)
                assert r["days_retrieval"] == pytest.approx(left, abs=1e-6)


def test_catalogue_names_everything_after_each_run(spark, tmp_path):
    base, store, seen = scale_dir("odd"), VersionedStore(spark, str(tmp_path)), []
    for _ in range(2):
        refresh.nightly_run(spark, base, store)
        seen.append(sorted(map(tuple, refresh.published_catalogue(store).collect())))
        for kind, name, rows in seen[-1]:
            if kind == "table":
                assert store.read(name).count() == rows
    assert seen[0] == seen[1] and len(seen[0]) == 26
    counts = {(kind, name): rows for kind, name, rows in seen[0]}
    assert counts["table", "quarantine_orphan_records"] == jobs.quarantine_orphan_records(spark, base).count()
    assert counts["table", "adcp_deployments_merged"] == jobs.adcp_deployments_merged(spark, base).count()
    assert all(counts["csv", n] == counts["table", n] for k, n in counts if k == "csv")


def test_details_changes_count_repeated_and_missing_rows(spark):
    """Made-up profiler details: one row repeated, one edited, one with a NULL name."""
    columns = [published for _, published in FAMILIES["gtp"].details]
    schema = "gtp_deployments string, latitude double, longitude double, HOBO_SN string, deployment_date timestamp_ntz"
    assert columns == [c.split()[0] for c in schema.split(", ")]

    def table(*rows):
        return {"gtp": spark.createDataFrame([(n, x, None, None, None) for n, x in rows], schema)}

    old = table(("A", 1.0), ("A", 1.0), ("B", 1.0), (None, None), ("C", 5.0))
    new = table(("A", 1.0), ("B", 2.0), (None, None), (None, None), ("C", 5.0))
    found = {r["deployment"]: tuple(r)[2:] for r in changes.details_changes(old, new).collect()}
    assert found == {"A": (0, 1, 1), "B": (1, 1, 0), None: (1, 0, 1)}
    assert changes.details_changes(new, new).isEmpty()


def test_entries_under_unreachable_parents(spark):
    """Made-up lists: group G2 hangs under a site that is gone, so D2 can never be picked."""

    def table(third, *rows):
        return spark.createDataFrame(list(rows), f"name string, label string, {third} string")

    lists = {name: table("sites") for name in reachability.PARENT_LISTS}
    lists["sites"] = spark.createDataFrame([("S", "x"), (None, "y"), ("", "blank")], "name string, label string")
    groups = [("G1", "G1", "S"), ("G2", "G2", "gone"), ("G3", "G3", ""), ("G4", "G4", "s"), ("G5", "G5", None)]
    lists["utr_service_groups"] = table("sites", *groups)
    entries = [("D1", "a", "G1"), ("D2", "b", "G2"), ("D2", "b", "G2"), ("D3", None, "G3"), (None, "d", None)]
    lists["utr_deployments"] = table("utr_service_group", *entries)
    # A group of another family does not make an entry reachable.
    lists["gtp_deployments"] = table("gtp_service_group", ("P1", "p", "G1"))
    found = Counter(map(tuple, reachability.unreachable_entries(lists).collect()))
    assert found == Counter(
        [
            ("utr_service_groups", "G2", "G2", "gone", "parent_not_offered"),
            ("utr_service_groups", "G4", "G4", "s", "parent_not_offered"),
            ("utr_service_groups", "G5", "G5", None, "no_parent"),
            ("utr_deployments", "D2", "b", "G2", "parent_not_offered"),
            ("utr_deployments", None, "d", None, "no_parent"),
            ("gtp_deployments", "P1", "p", "G1", "parent_not_offered"),
        ]
    )


def test_early_records_wait_for_their_visit_only(spark, tmp_path):
    """An id exported with two parents waits only under the parent without a visit."""
    base = scale_dir("sf0.001")
    visits, records = read_input(spark, base, "mooring"), read_input(spark, base, "utr").limit(60)
    lost = records.limit(3).withColumn("parentglobalid", F.lit("no such visit"))
    records = spark.createDataFrame(records.unionByName(lost).collect(), records.schema)
    half = F.pmod(F.hash("globalid"), F.lit(2))
    refresh = IncrementalRefresh(spark, str(tmp_path), families=("utr",))
    for i, part in enumerate([records.withColumn("__table", F.lit("utr")).unionByName(
        visits.filter(half == 0).withColumn("__table", F.lit("mooring")), allowMissingColumns=True
    ), visits.filter(half == 1).withColumn("__table", F.lit("mooring"))]):
        if i == 1:
            part = part.unionByName(records.limit(0), allowMissingColumns=True)
        refresh(part, i)
        known = [r[0] for r in (visits if i else visits.filter(half == 0)).select("globalid").collect()]
        expected = {(r.objectid, r.parentglobalid) for r in records.collect() if r.parentglobalid not in known}
        found = refresh.quarantine().select("objectid", "parentglobalid").collect()
        assert len(expected) >= 3 and sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_only_ids_of_early_records_are_held(spark, tmp_path):
    base = scale_dir("sf0.001")
    visits = read_input(spark, base, "mooring").withColumn("__table", F.lit("mooring"))
    records = read_input(spark, base, "utr").withColumn("__table", F.lit("utr"))
    refresh = IncrementalRefresh(spark, str(tmp_path), families=("utr",))
    refresh(records.unionByName(visits.limit(0), allowMissingColumns=True), 0)
    assert refresh.current("utr").count() == 0 < refresh.held("utr").count()
    assert refresh.held("utr").columns == ["objectid", "globalid", "parentglobalid", "content"]
    refresh(visits.unionByName(records.limit(0), allowMissingColumns=True), 1)
    expected = cur.current_state(FAMILIES["utr"], read_input(spark, base, "utr"), cur.resolved_visits(spark, base))
    assert Counter(refresh.current("utr").select(*expected.columns).collect()) == Counter(expected.collect())


def test_winners_are_read_whole_without_the_visits(spark, tmp_path):
    """Visits meet the records once, as ids; repeated exports of a winner still give one row per key."""
    base, fam = scale_dir("odd"), FAMILIES["utr"]
    records = read_input(spark, base, "utr")
    version = VersionedStore(spark, str(tmp_path)).begin()
    visits = cur.resolved_visits(spark, base)
    newest = stored_state.newest_joined(fam, version, [(records.unionByName(records), visits)])
    assert not any("mooring" in path for path in newest.inputFiles())
    keys = ("unique_id", "objectid", "EditDate")
    expected = cur.current_state(fam, records, visits)
    assert Counter(newest.select(*keys).collect()) == Counter(expected.select(*keys).collect())
