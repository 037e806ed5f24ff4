"""Incremental refresh with Structured Streaming.

Survey exports land as new Parquet files under ``<landing>/<table>/``. One
streaming query reads all five tables, and each micro-batch is folded into
versioned state by ``foreachBatch``:

* visits and instrument records are append-only; a batch writes only the
  rows it brings (a repeated visit is recognised by its ``objectid``, and a
  repeated record is harmless because every later step is idempotent);
* of a record that arrives before its visit the ids are held, and it joins
  current state when the visit arrives;
* each family's current state (one row per deployment key) is merged with
  the batch's newly joined records by the same order as a full rebuild, so a
  late, older record never displaces a newer winner. State lies in buckets of
  keys, and a batch rewrites only those that its records fall into;
* the sites list folds in typed-in sites from new visits.

Every batch writes a fresh version folder and commits it under its batch id
only at the end. A batch retried after a failure starts again from the last
version committed before it, so it leaves the same state, and a half-written
attempt is never read. Schedules are computed when publishing, never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import packed_id, unpacked_id
from tidemark.operators.relational import latest_per_key, union_by_name
from tidemark.plans import current as cur
from tidemark.plans import stored_state
from tidemark.plans.families import FAMILIES
from tidemark.plans.sites import sites_list
from tidemark.sources.schemas import INPUT_SCHEMAS, SITE_LIST
from tidemark.sources.sinks import Snapshot, Version, VersionedStore, bucket_of

SURVEY_TABLES = ("mooring", "utr", "gtp", "adcp", "ct")
FAMILY_ORDER = ("utr", "gtp", "adcp", "ct")
TABLE_TAG = "__table"
# Ids of a record that waits for its visit.
HELD = "objectid long, globalid string, parentglobalid string, content long"


def survey_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of rows from every survey table's landing folder, tagged by table.

    Every table's folder must exist when the stream starts (an empty Parquet
    dataset will do); files landing in it later are picked up by later batches.
    """
    parts = []
    for table in SURVEY_TABLES:
        reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option("recursiveFileLookup", "true")
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(reader.parquet(f"{landing_dir.rstrip('/')}/{table}").withColumn(TABLE_TAG, F.lit(table)))
    return union_by_name(*parts, allow_missing=True)


def merge_current(fam_name: str, stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored current state merged with newly joined records of the same family.

    Per key the best row wins by the current-state order (a NULL edit time
    first, then the later edit, then the larger objectid). Merging is
    associative, so any split of the input gives the full-rebuild result.
    """
    fam = FAMILIES[fam_name]
    cols = fam.current_columns
    merged = stored.select(*cols).unionByName(candidates.select(*cols))
    return latest_per_key(merged, ["unique_id"]).select(*cols)


def run_concurrently(tasks: list[Callable[[], object]]) -> None:
    """Run independent Spark actions from a small thread pool; re-raise the first error."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        errors = [f.exception() for f in [pool.submit(t) for t in tasks]]
    for error in errors:
        if error is not None:
            raise error


def _by_visit(ids: DataFrame, visits: DataFrame, how: str) -> DataFrame:
    """Ids of records that ``visits`` carry (``left_semi``) or not (``left_anti``), as :func:`_unpacked` reads them."""
    packed = ids.withColumns({c: packed_id(c) for c in ("globalid", "parentglobalid")})
    visits = visits.select(packed_id("globalid").alias("__visit"))
    return packed.join(visits, F.col("parentglobalid") == F.col("__visit"), how)


def _unpacked(ids: DataFrame) -> DataFrame:
    return ids.withColumns({c: unpacked_id(c) for c in ("globalid", "parentglobalid")})


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


class IncrementalRefresh:
    """The ``foreachBatch`` step that folds survey submissions into state.

    ``state_root`` holds the versioned state; derived tables named in
    ``publish`` (any of ``sites``, ``<family>_details`` and the families'
    pick-lists) are republished after every batch under
    ``<state_root>/published`` with the schedule counted at ``as_of``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        prior_sites: DataFrame | None = None,
        families: Iterable[str] = FAMILY_ORDER,
        publish: Iterable[str] = (),
        as_of: datetime | str | None = cur.REPORT_AS_OF,
        on_step: Callable[[int, str], None] | None = None,
        compact_every: int = 16,
    ) -> None:
        self.spark = spark
        self.state = VersionedStore(spark, state_root)
        self.published = VersionedStore(spark, f"{state_root.rstrip('/')}/published")
        self.prior_sites = prior_sites
        self.families = tuple(families)
        self.publish = tuple(publish)
        self.as_of = as_of
        self.on_step = on_step
        self.compact_every = compact_every

    # -- state readers -----------------------------------------------------

    def snapshot(self, before: int | None = None) -> Snapshot:
        return self.state.snapshot(before)

    def visits(self, snap: Snapshot | None = None) -> DataFrame:
        snap = snap or self.snapshot()
        return snap.read_all("visits_added", INPUT_SCHEMAS["mooring"])

    def records(self, fam: str, snap: Snapshot | None = None) -> DataFrame:
        snap = snap or self.snapshot()
        return snap.read_all(f"{fam}_added", INPUT_SCHEMAS[fam])

    def current(self, fam: str, snap: Snapshot | None = None) -> DataFrame:
        return stored_state.read_state(FAMILIES[fam], snap or self.snapshot())

    def held(self, fam: str, snap: Snapshot | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The ids of records without a visit so far, kept in buckets of their visit's id.

        ``content`` tells apart different records that share their ids. The
        records themselves lie among those that were added.
        """
        return (snap or self.snapshot()).read_buckets(f"{fam}_held", HELD, only)

    def sites(self, snap: Snapshot | None = None) -> DataFrame:
        snap = snap or self.snapshot()
        if snap.has("sites"):
            return snap.read("sites")
        if self.prior_sites is not None:
            return self.prior_sites.select("name", "label")
        return _empty(self.spark, SITE_LIST)

    def quarantine(self) -> DataFrame:
        """Records still waiting for their visit, with the reason."""
        snap = self.snapshot()
        parts = [
            self.held(f, snap).select(
                F.lit(f).alias("family"),
                "objectid",
                "globalid",
                "parentglobalid",
                F.when(F.col("parentglobalid").isNull(), F.lit("null_parent"))
                .otherwise(F.lit("unknown_parent"))
                .alias("reason"),
            )
            for f in self.families
        ]
        return union_by_name(*parts)

    # -- the batch step ----------------------------------------------------

    def _step(self, batch_id: int, what: str) -> None:
        if self.on_step is not None:
            self.on_step(batch_id, what)

    def _compact(self, version: Version, before: Snapshot, name: str, whole) -> None:
        """Every ``compact_every`` deltas, write the whole table as a new base.

        Reads then union one base and fewer than ``compact_every`` deltas, so
        the cost of a batch does not grow with the number of batches.
        """
        if before.deltas_since_base(name) + 1 < self.compact_every:
            return
        table = whole() if callable(whole) else whole
        version.write(f"{name}@base", table.distinct(), count=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._fold(batch, int(batch_id))
        finally:
            batch.unpersist()

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        before = self.snapshot(batch_id)
        version = self.state.begin()
        mooring_cols = INPUT_SCHEMAS["mooring"].names

        old_visits = self.visits(before)
        arrived = batch.filter(F.col(TABLE_TAG) == "mooring").select(*mooring_cols)
        # Copies of a visit share its objectid, and so meet where the known ids are looked up.
        arrived = arrived.repartition("objectid").distinct()
        added = arrived.join(old_visits.select("objectid"), "objectid", "left_anti").select(*mooring_cols)
        new_visit_rows = version.write("visits_added", added, part=True)
        new_visits = version.read("visits_added")
        self._compact(version, before, "visits_added", old_visits.unionByName(new_visits))
        all_visits = old_visits.unionByName(new_visits)
        resolved_all = cur.resolve_sites(all_visits)
        resolved_new = cur.resolve_sites(new_visits)
        # A new visit reusing a known globalid must also meet records already joined.
        reused = (
            new_visits.select(packed_id("globalid").alias("globalid"))
            .join(old_visits.select(packed_id("globalid").alias("globalid")), "globalid", "left_semi")
            .limit(1)
            .count()
            > 0
        )
        self._step(batch_id, "visits")

        arrivals: dict[str, int] = {}

        def fold_family(fam_name: str) -> None:
            fam = FAMILIES[fam_name]
            cols = INPUT_SCHEMAS[fam_name].names
            # Repeated export rows are identical copies and every step below is
            # idempotent, so they are stored as they come: the record history
            # is read back only when a visit reuses a globalid.
            arrived = batch.filter(F.col(TABLE_TAG) == fam_name).select(*cols)
            arrivals[fam_name] = version.write(f"{fam_name}_added", arrived, part=True)
            if arrivals[fam_name] == 0 and new_visit_rows == 0:
                # Nothing reached this family: its current state and held
                # records stay at the versions committed before.
                self._step(batch_id, fam_name)
                return
            fresh = version.read(f"{fam_name}_added")
            self._compact(version, before, f"{fam_name}_added", lambda: self.records(fam_name, before).unionByName(fresh))
            earlier = self.records(fam_name, before)
            if not reused:
                released = self._released(before, fam_name, new_visits).select("objectid")
                earlier = stored_state.only_ids(version, f"_released_ids_{fam_name}", released)(earlier)
            stored_state.merge_joined(fam, version, before, [(fresh, resolved_all), (earlier, resolved_new)])
            self._hold(version, before, fam_name, fresh, all_visits, new_visits)
            self._step(batch_id, fam_name)

        # The families are independent: fold them as concurrent Spark jobs.
        run_concurrently([lambda n=n: fold_family(n) for n in self.families])

        version.write("sites", sites_list(self.sites(before), new_visits), count=False)
        self._step(batch_id, "sites")
        version.commit(seq=batch_id)
        self._step(batch_id, "committed")
        if self.publish:
            self._republish()

    def _hold(
        self, version: Version, before: Snapshot, fam: str, fresh: DataFrame, visits: DataFrame, new_visits: DataFrame
    ) -> None:
        """Keep the ids of new records without a visit, and let go those whose visit has come."""
        content = F.xxhash64(*fresh.columns).alias("content")
        ids = fresh.select("objectid", "globalid", "parentglobalid", content)
        version.write(f"_early_{fam}", _by_visit(ids, visits, "left_anti"), published=False, count=False)
        early = _unpacked(version.read(f"_early_{fam}"))
        moved = early.select("parentglobalid").unionByName(self._released(before, fam, new_visits).select("parentglobalid"))
        touched = sorted(r[0] for r in moved.select(bucket_of("parentglobalid")).distinct().collect())
        if touched:
            waiting = _unpacked(_by_visit(self.held(fam, before, touched), new_visits, "left_anti"))
            version.write_buckets(
                f"{fam}_held", waiting.unionByName(early), ["parentglobalid"], touched, DataFrame.distinct
            )

    def _released(self, before: Snapshot, fam: str, new_visits: DataFrame) -> DataFrame:
        """Held ids whose visit is among ``new_visits``."""
        return _unpacked(_by_visit(self.held(fam, before), new_visits, "left_semi"))

    # -- publishing --------------------------------------------------------

    def derived_tables(self, snap: Snapshot | None = None) -> dict[str, Callable[[Version], DataFrame]]:
        snap = snap or self.snapshot()
        as_of = cur.run_instant(self.spark, self.as_of)
        builders: dict[str, Callable[[Version], DataFrame]] = {"sites": lambda v: self.sites(snap)}
        for fam_name in self.families:
            fam = FAMILIES[fam_name]
            builders[f"{fam_name}_details"] = lambda v, fam=fam, n=fam_name: cur.details(
                fam, self.current(n, snap), as_of
            )
            builders[f"{fam_name}_deployments"] = lambda v, fam=fam, n=fam_name: cur.deployments(
                fam, self.current(n, snap)
            )
            if fam.service_group:
                builders[f"{fam_name}_service_groups"] = lambda v, fam=fam, n=fam_name: cur.service_groups(
                    fam, self.current(n, snap)
                )
        return builders

    def _republish(self) -> None:
        """Publish a new version of every named table; days left change even when no record does."""
        builders = self.derived_tables()
        version = self.published.begin()
        run_concurrently([lambda n=n: version.write(n, builders[n](version)) for n in self.publish])
        version.commit()

    # -- results -----------------------------------------------------------

    def current_keys(self) -> DataFrame:
        """``(family, unique_id, objectid, EditDate)`` of every current record."""
        snap = self.snapshot()
        return union_by_name(
            *[
                self.current(f, snap).select(F.lit(f).alias("family"), "unique_id", "objectid", "EditDate")
                for f in self.families
            ]
        )


def start_incremental_refresh(
    refresh: IncrementalRefresh,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming refresh over ``landing_dir``; progress is kept in ``checkpoint_dir``."""
    stream = survey_stream(refresh.spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_quiet_point(
    refresh: IncrementalRefresh,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything that has landed so far, then stop."""
    query = start_incremental_refresh(refresh, landing_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
