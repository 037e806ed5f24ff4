"""Scheduled refreshes: rebuild current state and publish every table together.

A refresh reads the inputs once, writes each family's current state into
the new version as working state (which also cuts the lineage the pick-lists
and details are derived from), and commits the published tables only after
all of them are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import current as cur
from tidemark.plans import stored_state
from tidemark.plans.families import FAMILIES
from tidemark.plans.quality import quarantine_orphan_records
from tidemark.plans.sites import sites_list
from tidemark.sources.readers import read_csv, read_input
from tidemark.sources.schemas import DETAILS_SCHEMAS
from tidemark.sources.sinks import Version, VersionedStore, publish, publish_groups, write_csv

FAMILY_ORDER = ("utr", "gtp", "adcp", "ct")

# Published pick-lists and their third column (None for the sites list).
PICK_LISTS = {
    "sites": None,
    "utr_service_groups": "sites",
    "utr_deployments": "utr_service_group",
    "gtp_service_groups": "sites",
    "gtp_deployments": "gtp_service_group",
    "adcp_deployments": "sites",
    "ct_service_groups": "sites",
    "ct_deployments": "ct_service_group",
}


MERGED_PROFILERS = "adcp_deployments_merged"
QUARANTINE = "quarantine_orphan_records"


def family_table_names(name: str) -> list[str]:
    fam = FAMILIES[name]
    names = [f"{name}_service_groups"] if fam.service_group else []
    return names + [f"{name}_deployments", f"{name}_details"]


def _family_builders(
    name: str, records: DataFrame, visits: DataFrame, as_of, layer: bool
) -> dict[str, Callable[[Version], DataFrame]]:
    fam = FAMILIES[name]
    state = f"_state_{name}"

    def write_state(v: Version) -> None:
        v.write(state, stored_state.newest_joined(fam, v, [(records, visits)]), published=False, count=False)

    builders: dict[str, Callable[[Version], DataFrame]] = {}
    first = True
    for table in family_table_names(name):
        kind = table[len(name) + 1 :]

        def build(v: Version, kind=kind, first=first) -> DataFrame:
            if first:
                write_state(v)
            current = v.read(state)
            if kind == "service_groups":
                return cur.service_groups(fam, current)
            if kind == "deployments":
                return cur.deployments(fam, current)
            return cur.details(fam, current, as_of)

        builders[table] = build
        first = False
    if layer:
        builders[f"{name}_layer"] = lambda v: v.read(f"{name}_details")
    return builders


def prior_sites(spark: SparkSession, base_dir: str, store: VersionedStore) -> DataFrame:
    """The last committed sites list, or the prior list shipped with the inputs."""
    if store.has("sites"):
        return store.read("sites")
    return read_input(spark, base_dir, "site_list")


def prior_profilers(spark: SparkSession, base_dir: str, store: VersionedStore) -> DataFrame:
    """The last committed merged profiler list, or the prior list shipped with the inputs."""
    if store.has(MERGED_PROFILERS):
        return store.read(MERGED_PROFILERS)
    return read_input(spark, base_dir, "adcp_deployment_list")


def _refresh_groups(
    spark: SparkSession, base_dir: str, store: VersionedStore, as_of
) -> list[dict[str, Callable[[Version], DataFrame]]]:
    """The sixteen tables of a full refresh: the sites list and one group per family."""
    visits_raw = read_input(spark, base_dir, "mooring")
    visits = cur.resolve_sites(visits_raw)
    prior = prior_sites(spark, base_dir, store)
    groups: list[dict[str, Callable[[Version], DataFrame]]] = [{"sites": lambda v: sites_list(prior, visits_raw)}]
    for name in FAMILY_ORDER:
        groups.append(_family_builders(name, read_input(spark, base_dir, name), visits, as_of, layer=True))
    return groups


def full_refresh(
    spark: SparkSession,
    base_dir: str,
    store: VersionedStore,
    as_of: datetime | str | None = cur.REPORT_AS_OF,
    on_written: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Publish the sites list, seven family pick-lists, four details tables and four layers.

    The sites list and each family are written as concurrent groups.

    Returns the manifest ``(table_name, rows)`` of the committed version.
    """
    as_of = cur.run_instant(spark, as_of)
    groups = _refresh_groups(spark, base_dir, store, as_of)
    version = publish_groups(store, groups, on_written, as_of)
    return manifest_of(spark, version)


def refresh_family(
    spark: SparkSession,
    base_dir: str,
    store: VersionedStore,
    name: str,
    as_of: datetime | str | None = cur.REPORT_AS_OF,
    on_written: Callable[[str, int], None] | None = None,
) -> DataFrame:
    """Publish one family's pick-lists, details and dashboard layer as one version."""
    cur.family(name)
    as_of = cur.run_instant(spark, as_of)
    visits = cur.resolve_sites(read_input(spark, base_dir, "mooring"))
    builders = _family_builders(name, read_input(spark, base_dir, name), visits, as_of, layer=True)
    return manifest_of(spark, publish(store, builders, on_written, as_of))


def refresh_families(
    spark: SparkSession,
    base_dir: str,
    store: VersionedStore,
    names: Sequence[str],
    as_of: datetime | str | None = cur.REPORT_AS_OF,
) -> None:
    """Refresh several families at the same time, each as a version of its own.

    A version names only its own family's tables, so whichever finishes last
    leaves the others' current.
    """
    as_of = cur.run_instant(spark, as_of)
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for future in [pool.submit(refresh_family, spark, base_dir, store, name, as_of) for name in names]:
            future.result()


def refresh_sites(spark: SparkSession, base_dir: str, store: VersionedStore) -> DataFrame:
    """Merge typed-in sites into the last published list and publish the result."""
    prior = prior_sites(spark, base_dir, store)
    visits = read_input(spark, base_dir, "mooring")
    publish(store, {"sites": lambda v: sites_list(prior, visits)})
    return store.read("sites")


def refresh_profiler_list(spark: SparkSession, base_dir: str, store: VersionedStore) -> DataFrame:
    """Merge current profiler deployments into the last published list and publish the result."""
    name = MERGED_PROFILERS
    prior = prior_profilers(spark, base_dir, store)
    current = cur.load_current(spark, base_dir, "adcp")
    publish(store, {name: lambda v: cur.deployments(FAMILIES["adcp"], current, prior=prior)})
    return store.read(name)


def refresh_quarantine(spark: SparkSession, base_dir: str, store: VersionedStore) -> DataFrame:
    """Publish the records that no visit carries, which every other table leaves out."""
    records = {name: read_input(spark, base_dir, name) for name in FAMILY_ORDER}
    visits = read_input(spark, base_dir, "mooring")
    publish(store, {QUARANTINE: lambda v: quarantine_orphan_records(records, visits)})
    return store.read(QUARANTINE)


def refresh_dashboard_tables(
    spark: SparkSession,
    base_dir: str,
    store: VersionedStore,
    serving: VersionedStore,
    as_of: datetime | str | None = cur.REPORT_AS_OF,
) -> DataFrame:
    """Publish the four details tables, then replace the four serving layers.

    The layers are committed as one new serving version, so a dashboard
    reading them sees either all old or all new contents.
    """
    as_of = cur.run_instant(spark, as_of)
    visits = cur.resolve_sites(read_input(spark, base_dir, "mooring"))
    groups: list[dict[str, Callable[[Version], DataFrame]]] = []
    for name in FAMILY_ORDER:
        fam = FAMILIES[name]
        records = read_input(spark, base_dir, name)
        groups.append(
            {
                f"{name}_details": lambda v, fam=fam, records=records: cur.details(
                    fam, cur.current_state(fam, records, visits), as_of
                )
            }
        )
    publish_groups(store, groups)
    layers = {f"{n}_layer": (lambda v, n=n: store.read(f"{n}_details")) for n in FAMILY_ORDER}
    version = publish(serving, layers)
    return manifest_of(spark, version).select(F.col("table_name").alias("layer"), "rows")


def nightly_run(
    spark: SparkSession,
    base_dir: str,
    store: VersionedStore,
    as_of: datetime | str | None = cur.REPORT_AS_OF,
) -> None:
    """Publish every table, validation result and CSV list as one version.

    Next to the tables of a full refresh these are the merged profiler list,
    the records without a visit, and the eight pick-lists as ``<name>.csv``.
    The next run over the same store takes this one's sites list and merged
    profiler list as its prior lists.
    """
    as_of = cur.run_instant(spark, as_of)
    groups = _refresh_groups(spark, base_dir, store, as_of)
    prior = prior_profilers(spark, base_dir, store)
    profilers = groups[1 + FAMILY_ORDER.index("adcp")]
    profilers[MERGED_PROFILERS] = lambda v: cur.deployments(FAMILIES["adcp"], v.read("_state_adcp"), prior=prior)
    records = {name: read_input(spark, base_dir, name) for name in FAMILY_ORDER}
    groups.append({QUARANTINE: lambda v: quarantine_orphan_records(records, read_input(spark, base_dir, "mooring"))})
    publish_groups(store, groups, as_of=as_of, csv=tuple(PICK_LISTS))


def published_catalogue(store: VersionedStore) -> DataFrame:
    """``kind`` (table or csv), ``name`` and ``rows`` of everything current in ``store``."""
    is_csv = F.col("table_name").endswith(".csv")
    return store.catalogue().select(
        F.when(is_csv, "csv").otherwise("table").alias("kind"),
        F.regexp_replace("table_name", r"\.csv$", "").alias("name"),
        "rows",
    )


def publish_pick_lists(spark: SparkSession, base_dir: str, store: VersionedStore) -> dict[str, DataFrame]:
    """Publish the eight pick-lists as one version and return them as published."""
    groups = []
    for group in _refresh_groups(spark, base_dir, store, cur.REPORT_AS_OF):
        groups.append({name: build for name, build in group.items() if name in PICK_LISTS})
    version = publish_groups(store, groups)
    return {name: version.read(name) for name in PICK_LISTS}


def manifest_of(spark: SparkSession, version: Version) -> DataFrame:
    rows = sorted(version.written.items())
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def pick_lists(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The eight published pick-lists, named as published."""
    visits_raw = read_input(spark, base_dir, "mooring")
    visits = cur.resolve_sites(visits_raw)
    out = {"sites": sites_list(read_input(spark, base_dir, "site_list"), visits_raw)}
    for name in FAMILY_ORDER:
        fam = FAMILIES[name]
        current = cur.current_state(fam, read_input(spark, base_dir, name), visits)
        if fam.service_group:
            out[f"{name}_service_groups"] = cur.service_groups(fam, current)
        out[f"{name}_deployments"] = cur.deployments(fam, current)
    return {k: out[k] for k in PICK_LISTS}


def export_pick_lists_csv(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Export each pick-list as a headered CSV and read all back.

    ``out_dir`` is a versioned store: the exports of one run become current
    together, and ``VersionedStore(spark, out_dir).current_path("sites.csv")``
    names the newest file of a list.

    Returns ``(list_name, name, label, parent)`` rows as read from the files.
    """
    lists = pick_lists(spark, base_dir)
    version = VersionedStore(spark, out_dir).begin()
    paths = {name: version.table_path(f"{name}.csv") for name in lists}
    # The lists are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(lists)) as pool:
        for future in [pool.submit(version.export_csv, f"{name}.csv", df) for name, df in lists.items()]:
            future.result()
    version.commit()
    back = []
    for list_name, df in lists.items():
        read = read_csv(spark, paths[list_name], df.schema)
        parent = F.col(PICK_LISTS[list_name]) if PICK_LISTS[list_name] else F.lit(None).cast("string")
        back.append(read.select(F.lit(list_name).alias("list_name"), "name", "label", parent.alias("parent")))
    out = back[0]
    for df in back[1:]:
        out = out.unionByName(df)
    return out


def csv_round_trip_details(
    spark: SparkSession, base_dir: str, out_dir: str, as_of: datetime | str | None = cur.REPORT_AS_OF
) -> DataFrame:
    """Publish the temperature-string details as CSV and read them back."""
    fam = FAMILIES["utr"]
    details = cur.details(fam, cur.load_current(spark, base_dir, "utr"), as_of)
    path = f"{out_dir.rstrip('/')}/utr_details.csv"
    write_csv(details, path)
    return read_csv(spark, path, DETAILS_SCHEMAS["utr"])
