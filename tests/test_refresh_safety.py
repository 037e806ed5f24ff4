"""Long chains, overlapping runs, one clock per run, and shared folders."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tidemark.operators import components
from tidemark.plans.refresh import full_refresh
from tidemark.sources import workspace
from tidemark.sources.readers import read_declared
from tidemark.sources.sinks import VersionedStore, write_csv


def test_a_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    labels = random.Random(5).sample(range(1_000_000), 1000)
    edges = [*zip(labels, labels[1:]), (2_000_001, 2_000_000), (7_000_000, 7_000_000), (None, 5)]
    rounds, star = [], components._star
    monkeypatch.setattr(components, "_star", lambda e, larger: rounds.append(larger) or star(e, larger))
    found = components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    expected = {(n, min(labels)) for n in labels} | {(2_000_000, 2_000_000), (2_000_001, 2_000_000)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert sum(rounds) <= 20


def test_overlapping_commits_both_count(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path / "store"))
    first, second = store.begin(), store.begin()
    first.write("utr_details", spark.range(1))
    second.write("gtp_details", spark.range(2))
    with monkeypatch.context() as m:
        # Both runs have read the log before either has written to it.
        m.setattr(store, "_commits", lambda before=None: [])
        assert first.commit() == second.commit() == 1
    assert store.read("utr_details").count() == 1 and store.read("gtp_details").count() == 2


def test_a_live_refresh_reads_the_clock_once(spark, sf001, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    full_refresh(spark, sf001, store, as_of=None)
    instants = set()
    for family in ("utr", "gtp", "adcp", "ct"):
        details = store.read(f"{family}_details")
        due, left = [c for c in details.columns if c.lower().startswith(("retrieval_date", "days"))][:2]
        micros = F.unix_micros(F.col(due).cast("timestamp")) - F.round(F.col(left) * 86_400_000_000)
        # Days are doubles, so instants agree to a few microseconds.
        instants |= {r[0] for r in details.filter(F.col(left).isNotNull()).select(F.round(micros / 1000)).distinct().collect()}
    assert instants and max(instants) - min(instants) <= 1


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(
        master="spark://somewhere:7077", getCheckpointDir=lambda: None, getConf=lambda: SimpleNamespace(get=lambda k, d: d)
    )
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, d: d))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(session)


def test_csv_tells_empty_text_from_missing(spark, tmp_path):
    df = spark.createDataFrame([("a", ""), ("b", None), ("NA", " x ")], "name string, label string")
    write_csv(df, str(tmp_path / "list"))
    back = read_declared(spark, str(tmp_path / "list"), df.schema, fmt="csv")
    assert sorted(map(tuple, back.collect())) == [("NA", " x "), ("a", ""), ("b", None)]
