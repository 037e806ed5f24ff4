"""Current state kept in a versioned store, in buckets of deployment keys.

New records are merged into the buckets that hold their keys. Corrections go
further: when the record that a key shows is deleted, or its visit changes,
the next-best record of that key takes its place. Both leave all other
buckets as they are and give what a full rebuild would give.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import packed_id
from tidemark.operators.relational import id_sets, in_id_sets, latest_per_key, recency_order, union_by_name
from tidemark.plans import current as cur
from tidemark.plans.families import Family
from tidemark.sources.schemas import INPUT_SCHEMAS
from tidemark.sources.sinks import STATE_BUCKETS, Snapshot, Version, bucket_of

# Bitmaps of record ids sent to every executor, 4 KB each. More than these
# come only from ids that lie far apart.
MAX_ID_SETS = 16_384


# Records, each with the resolved visits that they are joined to.
Pairs = Sequence[tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Changes:
    """Rows of one export that are gone and rows that came; an edited row is in both."""

    removed: DataFrame
    added: DataFrame


def table_name(fam: Family) -> str:
    return f"{fam.name}_current"


def state_schema(fam: Family) -> StructType:
    """The columns of a family's current state, as stored."""
    types = {f.name: f.dataType for name in ("mooring", fam.table) for f in INPUT_SCHEMAS[name].fields}
    schema = StructType()
    for column in fam.current_columns:
        schema = schema.add(column, types.get(column, "string"))
    return schema


def read_state(fam: Family, snap: Snapshot, only: Iterable[int] | None = None) -> DataFrame:
    return snap.read_buckets(table_name(fam), state_schema(fam), only)


def touched_buckets(*keyed: DataFrame) -> list[int]:
    """The buckets of the deployment keys in ``keyed``: at most ``STATE_BUCKETS`` numbers."""
    keys = union_by_name(*[df.select("unique_id") for df in keyed])
    return sorted(r[0] for r in keys.select(bucket_of("unique_id")).distinct().collect())


def only_ids(version: Version, name: str, ids: DataFrame) -> Callable[..., DataFrame]:
    """A filter that keeps all records with these ``objectid`` values where they lie.

    It may keep others too, so an exact step has to follow. Called with
    ``left_anti`` it gives the records that it otherwise leaves out. The ids
    are kept in ``version`` as the working table ``name``.
    """
    if version.write(name, id_sets(ids), published=False) > MAX_ID_SETS:
        return lambda records, how="left_semi": records if how == "left_semi" else records.limit(0)
    return lambda records, how="left_semi": in_id_sets(records, version.read(name), how=how)


def _newest_in_bucket(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["__bucket", "unique_id"])


def newest_joined(
    fam: Family,
    version: Version,
    pairs: Pairs,
    label: str = "newest",
    keys: DataFrame | None = None,
) -> DataFrame:
    """The newest record per deployment key over ``pairs`` of records and their resolved visits.

    The winners are found by key, edit time and id alone. Only they are then
    read with all their fields, so the wide rows of older records never
    travel. ``keys`` restricts the result to the ``unique_id`` values it holds.
    """
    winners = latest_per_key(_ranked(fam, pairs), ["unique_id"])
    if keys is not None:
        asked = keys.select(F.col("unique_id").alias("__asked")).distinct()
        winners = winners.join(asked, F.col("unique_id").eqNullSafe(F.col("__asked")), "left_semi")
    working = f"_{label}_keys_{fam.name}"
    version.write(working, winners, published=False, count=False)
    return _read_whole(fam, version, pairs, version.read(working), label)


def rebuild(fam: Family, version: Version, records: DataFrame, visits: DataFrame) -> None:
    """Write a family's whole current state."""
    current = newest_joined(fam, version, [(records, visits)])
    version.write_buckets(table_name(fam), current, ["unique_id"], range(STATE_BUCKETS))


def merge(fam: Family, version: Version, snap: Snapshot, candidates: DataFrame) -> None:
    """Let joined ``candidates`` compete with the stored record of their key.

    Per key the best row wins by the current-state order. Merging is
    associative, so any split of the input gives the full-rebuild result.
    """
    working = f"_candidates_{fam.name}"
    version.write(working, candidates.select(*fam.current_columns), published=False, count=False)
    candidates = version.read(working)
    touched = touched_buckets(candidates)
    if touched:
        rivals = read_state(fam, snap, touched).unionByName(latest_per_key(candidates, ["unique_id"]))
        version.write_buckets(table_name(fam), rivals, ["unique_id"], touched, _newest_in_bucket)


def _record_number() -> Column:
    """A number by which the few records that are asked for are found again; different ones may rarely share it."""
    return F.xxhash64("objectid", packed_id("parentglobalid"), "EditDate")


def _ranked(fam: Family, pairs: Pairs) -> DataFrame:
    """What is needed to find the newest record of each key, and to read it again with its visit's fields.

    Every record meets its visit here, so both sides carry the visit's id in its short form.
    """
    number = F.xxhash64("objectid", "parentglobalid", "EditDate").alias("__record")
    narrow = ("unique_id", "objectid", "EditDate", "cmp_type", "site")
    ranked = []
    for records, visits in pairs:
        records = records.withColumn("parentglobalid", packed_id("parentglobalid"))
        visits = visits.withColumn("globalid", packed_id("globalid"))
        ranked.append(cur.joined_records(fam, records, visits).select(*narrow, number))
    return union_by_name(*ranked)


def _read_whole(fam: Family, version: Version, pairs: Pairs, winners: DataFrame, label: str = "newest") -> DataFrame:
    """The records of ``winners``, one per key, with all fields."""
    keep = only_ids(version, f"_{label}_ids_{fam.name}", winners)
    records = keep(union_by_name(*[r for r, _ in pairs])).withColumn("__record", _record_number())
    won = {"__won": F.col("__record"), "__key": F.col("unique_id")}
    joined = cur.joined_records(fam, records, winners.withColumns(won), visit_columns=("__key",), on=("__record", "__won"))
    same = joined.filter(F.col("unique_id").eqNullSafe(F.col("__key")))
    # Copies of a record lie together after the join by its number, so this needs no further shuffle. It also
    # leaves out an older record of the key that happens to share the winner's number.
    return latest_per_key(same, ["__record", "unique_id"]).select(*fam.current_columns)


def merge_joined(fam: Family, version: Version, snap: Snapshot, pairs: Pairs) -> None:
    """Let records compete with the stored record of their key, given in ``pairs`` with their resolved visits.

    Stored and new records are first compared by key, edit time and id alone.
    Only new records that win are then read with all their fields, and go
    straight to the buckets of their keys.
    """
    ranked = _ranked(fam, pairs).withColumn("is_new", F.lit(True))
    stored = read_state(fam, snap).select("unique_id", "objectid", "EditDate", F.lit(False).alias("is_new"))
    winners = latest_per_key(union_by_name(ranked, stored, allow_missing=True), ["unique_id"], [*recency_order(), F.col("is_new")]).filter("is_new")
    working = f"_winners_{fam.name}"
    version.write(working, winners, published=False, count=False)
    winners = version.read(working)
    touched = touched_buckets(winners)
    if touched:
        newer = _read_whole(fam, version, pairs, winners)
        rivals = read_state(fam, snap, touched).unionByName(newer)
        version.write_buckets(table_name(fam), rivals, ["unique_id"], touched, _newest_in_bucket)


def correct(
    fam: Family,
    version: Version,
    snap: Snapshot,
    records: DataFrame,
    visits: DataFrame,
    record_changes: Changes,
    visit_changes: Changes,
) -> None:
    """Bring a family's stored state up to date with corrected exports.

    ``records`` and ``visits`` are the exports after the corrections. A key is
    searched again only if the record it shows was taken back; everything else
    the corrections brought competes as new records do. Applying the same
    corrections again changes nothing.
    """
    removed_visits, added_visits = (cur.resolve_sites(v) for v in (visit_changes.removed, visit_changes.added))
    visits = cur.resolve_sites(visits)
    moved = removed_visits.select(F.col("globalid").alias("__visit"))
    of_removed_visits = records.select("objectid", "parentglobalid").join(
        moved, F.col("parentglobalid") == F.col("__visit"), "left_semi"
    )
    retracted = record_changes.removed.select("objectid").unionByName(of_removed_visits.select("objectid"))
    taken_back = only_ids(version, f"_retracted_ids_{fam.name}", retracted)

    shown = read_state(fam, snap).select("unique_id", "objectid")
    arrivals = newest_joined(fam, version, [(record_changes.added, visits), (records, added_visits)], "arrived")
    for name, df in {"_lost": taken_back(shown), "_arrived": arrivals}.items():
        version.write(f"{name}_{fam.name}", df, published=False, count=False)
    lost, arrived = (version.read(f"{name}_{fam.name}") for name in ("_lost", "_arrived"))

    touched = touched_buckets(lost, arrived)
    if touched:
        kept = taken_back(read_state(fam, snap, touched), "left_anti")
        next_best = newest_joined(fam, version, [(records, visits)], "next", keys=lost)
        rivals = kept.unionByName(arrived).unionByName(next_best)
        version.write_buckets(table_name(fam), rivals, ["unique_id"], touched, _newest_in_bucket)


def current_keys(families: Iterable[Family], snap: Snapshot) -> DataFrame:
    """``(family, unique_id, objectid, EditDate)`` of every stored current record."""
    return union_by_name(
        *[read_state(f, snap).select(F.lit(f.name).alias("family"), "unique_id", "objectid", "EditDate") for f in families]
    )
