"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the survey exports (and, where named, the previously
published pick-lists) from ``base_dir`` and returns a DataFrame. Jobs that
publish write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import columns
from tidemark.operators import relational
from tidemark.plans import board, cycles, loggers, positions, quality, reachability, refresh, sites, trend, trips
from tidemark.plans import current as cur
from tidemark.plans.current import REPORT_AS_OF
from tidemark.sources import readers, sinks
from tidemark.sources.readers import read_input
from tidemark.sources.sinks import VersionedStore
from tidemark.sources.workspace import new_run_dir

FAMILY_NAMES = ("utr", "gtp", "adcp", "ct")


# ---------------------------------------------------------------- current state


def utr_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest temperature-string record per deployment key."""
    return cur.load_current(spark, base_dir, "utr")


def utr_current_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-string current state without the NULL-key winner."""
    return cur.load_current(spark, base_dir, "utr", null_keys="drop")


def gtp_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest gully-probe record per deployment key."""
    return cur.load_current(spark, base_dir, "gtp")


def adcp_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest current-profiler record per deployment key."""
    return cur.load_current(spark, base_dir, "adcp")


def ct_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest conductivity-logger record per rebuilt deployment key."""
    return cur.load_current(spark, base_dir, "ct")


# ------------------------------------------------------------------ pick-lists


def _groups(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return cur.service_groups(cur.family(name), cur.load_current(spark, base_dir, name))


def _deployments(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return cur.deployments(cur.family(name), cur.load_current(spark, base_dir, name))


def utr_service_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _groups(spark, base_dir, "utr")


def utr_deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _deployments(spark, base_dir, "utr")


def gtp_service_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _groups(spark, base_dir, "gtp")


def gtp_deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _deployments(spark, base_dir, "gtp")


def ct_service_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return _groups(spark, base_dir, "ct")


def ct_deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _deployments(spark, base_dir, "ct")


def adcp_deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiler list as published: one row per current record."""
    return _deployments(spark, base_dir, "adcp")


def adcp_deployments_merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiler list merged with its prior version, distinct, published as a new version."""
    return refresh.refresh_profiler_list(spark, base_dir, _store(spark, "published"))


# --------------------------------------------------------------------- details


def _details(
    spark: SparkSession, base_dir: str, name: str, as_of: datetime | str | None, visits: DataFrame | None = None
) -> DataFrame:
    return cur.details(cur.family(name), cur.load_current(spark, base_dir, name, visits=visits), as_of)


def utr_details(spark: SparkSession, base_dir: str, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Temperature strings, scheduled from the acoustic activation date."""
    return _details(spark, base_dir, "utr", as_of)


def gtp_details(spark: SparkSession, base_dir: str, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    return _details(spark, base_dir, "gtp", as_of)


def adcp_details(spark: SparkSession, base_dir: str, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    """Profilers, scheduled from the deployment date."""
    return _details(spark, base_dir, "adcp", as_of)


def ct_details(spark: SparkSession, base_dir: str, as_of: datetime | str | None = REPORT_AS_OF) -> DataFrame:
    return _details(spark, base_dir, "ct", as_of)


# ------------------------------------------------------------ shared loaders

SURVEY_TABLES = ("mooring", "utr", "gtp", "adcp", "ct")


def _records(spark: SparkSession, base_dir: str, names=FAMILY_NAMES) -> dict[str, DataFrame]:
    return {n: read_input(spark, base_dir, n) for n in names}


def _currents(spark: SparkSession, base_dir: str, names=FAMILY_NAMES) -> dict[str, DataFrame]:
    visits = cur.resolved_visits(spark, base_dir)
    return {n: cur.load_current(spark, base_dir, n, visits=visits) for n in names}


def _joined(
    spark: SparkSession,
    base_dir: str,
    names=FAMILY_NAMES,
    with_audit: bool = False,
    columns=None,
) -> dict[str, DataFrame]:
    """Joined records per family, projected to ``columns(family)`` when given."""
    visits = cur.resolved_visits(spark, base_dir)
    return {
        n: cur.load_joined(
            spark, base_dir, n, with_audit, None if columns is None else columns(cur.family(n)), visits=visits
        )
        for n in names
    }


def _key_columns(fam) -> list[str]:
    return ["unique_id", "EditDate", *fam.key_parts]


def _audit_columns(fam) -> list[str]:
    return ["fired_site_resolved"] + [f"fired_{r.name}" for r in fam.repairs if r.counted]


def _moorings(spark: SparkSession, base_dir: str, names=FAMILY_NAMES) -> dict[str, DataFrame]:
    """Joined records that also carry their visit's id and time; repeated rows are kept."""
    visits = cur.visits_with_identity(cur.resolved_visits(spark, base_dir))
    return {
        n: cur.joined_records(cur.family(n), read_input(spark, base_dir, n), visits, visit_columns=cur.VISIT_IDENTITY)
        for n in names
    }


def _serial_columns(fam) -> list[str]:
    return ["site", fam.deployment, fam.deployment_date, *fam.serial_slots]


def _all_details(spark: SparkSession, base_dir: str, as_of) -> dict[str, DataFrame]:
    visits = cur.resolved_visits(spark, base_dir)
    return {n: _details(spark, base_dir, n, as_of, visits) for n in FAMILY_NAMES}


# ------------------------------------------------------------- sources


def scan_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visits export with its declared schema, every row and column."""
    return readers.scan_visits(spark, base_dir)


def scan_instrument_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit columns of all four instrument exports, tagged by family."""
    return readers.scan_instrument_records(spark, base_dir)


# ------------------------------------------------------------- sites and visits


def resolve_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.resolved_site_report(read_input(spark, base_dir, "mooring"))


def sites_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior sites pick-list merged with the typed-in sites of all visits, published as a new version."""
    return refresh.refresh_sites(spark, base_dir, _store(spark, "published"))


def sites_list_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    prior = readers.read_input_in_order(spark, base_dir, "site_list")
    return sites.sites_list_first_seen(prior, read_input(spark, base_dir, "mooring"))


def relabelled_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.relabelled_sites(sites_list(spark, base_dir))


def latest_visit_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.latest_visit_per_site(read_input(spark, base_dir, "mooring"))


def site_activity_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.site_activity_by_month(read_input(spark, base_dir, "mooring"))


def childless_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.childless_visits(read_input(spark, base_dir, "mooring"), _records(spark, base_dir))


def unresolved_new_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.unresolved_new_sites(read_input(spark, base_dir, "mooring"), _records(spark, base_dir))


def visit_instrument_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sites.visit_instrument_counts(read_input(spark, base_dir, "mooring"), _records(spark, base_dir))


# ------------------------------------------------------------- retrieval board


def retrieval_board(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every family's details rows on one board."""
    return board.retrieval_board(_all_details(spark, base_dir, as_of))


def urgency_counts(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.urgency_counts(retrieval_board(spark, base_dir, as_of))


def due_within_days(
    spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, horizon_days: float = 28.0
) -> DataFrame:
    return board.due_within_days(retrieval_board(spark, base_dir, as_of), horizon_days)


def retrieval_map_points(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.retrieval_map_points(_all_details(spark, base_dir, as_of))


def urgency_escalations(
    spark: SparkSession,
    base_dir: str,
    as_of_1=datetime(2025, 2, 1),
    as_of_2=REPORT_AS_OF,
) -> DataFrame:
    return board.urgency_escalations(_currents(spark, base_dir), as_of_1, as_of_2)


def retrieval_workload_by_week(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.retrieval_workload_by_week(_currents(spark, base_dir), as_of)


def deployment_overdue_by_site(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Overdue current deployments per family and site, with the oldest retrieval date."""
    return board.deployment_overdue_by_site(_currents(spark, base_dir), as_of)


def visit_kind_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit kinds that differ from the form's kinds only by case or spaces."""
    return sites.visit_kind_variants(read_input(spark, base_dir, "mooring"), _currents(spark, base_dir))


def deployments_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return board.deployments_per_site(_currents(spark, base_dir))


def coordinate_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return board.coordinate_gaps(_currents(spark, base_dir))


def approx_days_quantiles(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.approx_days_quantiles(retrieval_board(spark, base_dir, as_of))


def _stored_utr_details(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """The temperature-string details table as the refresh publishes it."""
    return utr_details(spark, base_dir, as_of)


def reclassify_details(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Reclassify the published temperature-string details from their stored days."""
    stored = _stored_utr_details(spark, base_dir, as_of).drop("Retrieval_Clas")
    return board.reclassify_details(stored)


def classify_by_rules_as_written(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.classify_stored_days(_stored_utr_details(spark, base_dir, as_of), intended=False)


def classify_by_rules_intended(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return board.classify_stored_days(_stored_utr_details(spark, base_dir, as_of), intended=True)


def urgency_trend_by_month(
    spark: SparkSession, base_dir: str, first: date = date(2019, 2, 1), last: date = date(2025, 8, 1)
) -> DataFrame:
    """Current deployments per family and urgency class as known at the start of each month."""
    return trend.urgency_trend_by_month(_moorings(spark, base_dir), first, last)


# ------------------------------------------------------------- moorings in the water


def deployment_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deployment visit with the retrieval or redeployment that ended it."""
    return cycles.deployment_cycles(cycles.mooring_visits(_moorings(spark, base_dir))).drop("site")


def site_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many moorings of each family were in the water at every site, through time."""
    return cycles.site_coverage(cycles.deployment_cycles(cycles.mooring_visits(_moorings(spark, base_dir))))


def last_known_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current deployment with its own or its mooring's last submitted position."""
    return positions.last_known_positions(_currents(spark, base_dir), _moorings(spark, base_dir))


def stray_positions(spark: SparkSession, base_dir: str, limit_km: float = 5.0) -> DataFrame:
    """Submitted positions that are impossible or far from where their mooring lies."""
    return positions.stray_positions(_moorings(spark, base_dir), limit_km)


def retrieval_trips(
    spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, horizon_days: float = 28.0, reach_km: float = 25.0
) -> DataFrame:
    """Moorings due for retrieval, with neighbours on one trip."""
    joined = _moorings(spark, base_dir)
    opened = cycles.deployment_cycles(cycles.mooring_visits(joined))
    return trips.retrieval_trips(trips.due_moorings(opened, joined, as_of, horizon_days), reach_km)


# ------------------------------------------------------------- quality and audit


def unreachable_pick_list_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published pick-list entries under a parent that the form never offers."""
    return reachability.unreachable_entries(refresh.publish_pick_lists(spark, base_dir, _store(spark, "published")))


def quarantine_orphan_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that no visit carries, published as a table of their own."""
    return refresh.refresh_quarantine(spark, base_dir, _store(spark, "published"))


def null_key_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_key_records(_joined(spark, base_dir, columns=_key_columns))


def repeated_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_export_rows(_records(spark, base_dir, SURVEY_TABLES))


def key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_collisions(_joined(spark, base_dir, columns=_key_columns))


def record_versions_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.record_versions_per_key(_joined(spark, base_dir, columns=_key_columns))


def superseded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.superseded_records(_joined(spark, base_dir, columns=_key_columns))


def repair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repair_counts(_joined(spark, base_dir, with_audit=True, columns=_audit_columns))


def ct_place_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["submitted_ct_place", "ct_place", "submitted_ct_deployment", "ct_deployment"]
    return quality.ct_place_repairs(cur.load_joined(spark, base_dir, "ct", with_audit=True, columns=columns))


def sort_by_edit_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sort_by_edit_time(_currents(spark, base_dir))


def deployment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["unique_id", "EditDate", "deployment_date"]
    return quality.deployment_history(cur.load_joined(spark, base_dir, "utr", columns=columns))


def top_edited_deployments(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.top_edited_deployments(_joined(spark, base_dir, columns=_key_columns))


def heavy_deployment_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.heavy_deployment_keys(_joined(spark, base_dir, columns=_key_columns))


def audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return quality.audit_sample(_currents(spark, base_dir), fraction, seed)


def editor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.editor_activity(_records(spark, base_dir, SURVEY_TABLES))


def edit_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.edit_latency(_records(spark, base_dir, SURVEY_TABLES))


# ------------------------------------------------------------- logger serials


def current_logger_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return loggers.current_logger_positions(cur.load_current(spark, base_dir, "utr"))


def serial_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return loggers.serial_conflicts(_currents(spark, base_dir, loggers.SERIAL_FAMILIES))


def serial_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return loggers.serial_history(_joined(spark, base_dir, loggers.SERIAL_FAMILIES, columns=_serial_columns))


def logger_swap_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return loggers.logger_swap_groups(_joined(spark, base_dir, loggers.SERIAL_FAMILIES, columns=_serial_columns))


def approx_distinct_serials_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return loggers.approx_distinct_serials_per_site(
        _joined(spark, base_dir, loggers.SERIAL_FAMILIES, columns=_serial_columns)
    )


def logger_whereabouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last visit that reported each logger, and whether it was brought ashore."""
    return loggers.logger_whereabouts(_moorings(spark, base_dir, loggers.SERIAL_FAMILIES))


def logger_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stay of each logger at a mooring and depth position."""
    return loggers.logger_stays(_moorings(spark, base_dir, loggers.SERIAL_FAMILIES))


def stale_adcp_list_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior profiler pick-list entries no current profiler deployment carries."""
    fam = cur.family("adcp")
    prior = read_input(spark, base_dir, "adcp_deployment_list")
    return cur.stale_list_entries(fam, prior, cur.load_current(spark, base_dir, "adcp"))


# ------------------------------------------------------------- publishing


def _store(spark: SparkSession, label: str) -> VersionedStore:
    return VersionedStore(spark, new_run_dir(spark, label))


def full_refresh(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Publish all sixteen tables as one version; returns its manifest."""
    return refresh.full_refresh(spark, base_dir, _store(spark, "published"), as_of)


def refresh_family(spark: SparkSession, base_dir: str, family: str = "utr", as_of=REPORT_AS_OF) -> DataFrame:
    """Publish one family's tables and layer as one version; returns its manifest."""
    return refresh.refresh_family(spark, base_dir, _store(spark, "published"), family, as_of)


def overlapping_refreshes(
    spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF, earlier=datetime(2025, 2, 1)
) -> DataFrame:
    """Refresh two families at once on top of a full refresh; lists what is current and as of when."""
    store = _store(spark, "published")
    refresh.full_refresh(spark, base_dir, store, earlier)
    refresh.refresh_families(spark, base_dir, store, ("utr", "gtp"), as_of)
    return store.catalogue()


def published_catalogue(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Two nightly runs, the second on the first's lists; every table and CSV file that is current."""
    store = _store(spark, "published")
    for _ in range(2):
        refresh.nightly_run(spark, base_dir, store, as_of)
    return refresh.published_catalogue(store)


def refresh_dashboard_tables(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Publish the details tables, then replace the four serving layers."""
    root = new_run_dir(spark, "dashboards")
    store = VersionedStore(spark, f"{root}/published")
    serving = VersionedStore(spark, f"{root}/serving")
    return refresh.refresh_dashboard_tables(spark, base_dir, store, serving, as_of)


def sites_list_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the sites refresh twice; the second run reads the first's version."""
    store = _store(spark, "published")
    refresh.refresh_sites(spark, base_dir, store)
    return refresh.refresh_sites(spark, base_dir, store)


def export_pick_lists_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the pick-lists as CSV and return what reads back."""
    return refresh.export_pick_lists_csv(spark, base_dir, new_run_dir(spark, "exports"))


def csv_round_trip_details(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Export the temperature-string details as CSV and return what reads back."""
    return refresh.csv_round_trip_details(spark, base_dir, new_run_dir(spark, "exports"), as_of)


# ------------------------------------------------------------- building blocks
#
# Each block of the pipeline as a job of its own over the exports, so that it
# can be run, inspected and tested alone.


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select and order the temperature-string fields a details table starts from."""
    return read_input(spark, base_dir, "utr").select(
        "objectid", "utr_deployment", "station", "UTR_array_type", "Acoustic_activation_date"
    )


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename fields to their published pick-list names."""
    records = read_input(spark, base_dir, "utr").select("objectid", "utr_deployment", "station")
    return relational.rename_columns(records, {"utr_deployment": "name", "station": "label"})


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop the visit's editing audit columns; naming a missing column fails."""
    return relational.drop_columns(read_input(spark, base_dir, "mooring"), ["Creator", "Editor", "comments"])


def copy_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """A service group as both name and label, with its visit site."""
    current = cur.load_current(spark, base_dir, "utr")
    return current.select(
        F.col("utr_service_group").alias("label"), F.col("site").alias("sites")
    ).withColumn("name", F.col("label")).select("name", "label", "sites")


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed-in site pairs with both code and label present."""
    return sites.typed_in_sites(read_input(spark, base_dir, "mooring"))


def replace_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit's site with the placeholder 'new' replaced by the typed-in code."""
    visits = read_input(spark, base_dir, "mooring")
    return visits.select("objectid", columns.replace_sentinel("site", "new", "satellite_short").alias("site"))


def fill_from_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature-string deployment names with the GPS name as fallback."""
    records = read_input(spark, base_dir, "utr")
    return records.select(
        "objectid",
        "utr_deployment",
        "gps_name",
        columns.fill_from_fallback("utr_deployment", "gps_name").alias("deployment"),
    )


def override_on_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conductivity-logger service groups overridden where the new-group flag is 'yes'."""
    records = read_input(spark, base_dir, "ct")
    return records.select(
        "objectid",
        "new_ct_service_group",
        columns.override_on_flag("ct_service_group", "new_ct_service_group", "new_ct_service_group_name").alias(
            "ct_service_group"
        ),
    )


def row_predicates(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The masks the schedule uses, evaluated on every details row of the board."""
    d = F.col("days_retrieval")
    return retrieval_board(spark, base_dir, as_of).select(
        "family",
        "deployment",
        "days_retrieval",
        (F.col("family") == F.lit("utr")).alias("is_utr"),
        d.isNull().alias("no_date"),
        (d < F.lit(7)).alias("within_week"),
        (d >= F.lit(28)).alias("distant"),
        ((d < F.lit(1)) | (d >= F.lit(28))).alias("overdue_or_distant"),
    )


def inner_equi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gully-probe records joined to their visits; orphans and childless visits drop out."""
    records = read_input(spark, base_dir, "gtp").select("objectid", "parentglobalid", "gtp_deployment")
    visits = read_input(spark, base_dir, "mooring").select(
        F.col("globalid").alias("visit_globalid"), "cmp_type", "site"
    )
    return records.join(visits, records["parentglobalid"] == visits["visit_globalid"], "inner")


def attach_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiler records with their visit's fields; the record's audit columns win."""
    return relational.attach_parent(
        read_input(spark, base_dir, "adcp"), read_input(spark, base_dir, "mooring"), "parentglobalid", "globalid"
    )


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row distinct (NULL equals NULL) of the submitted gully-probe names."""
    records = read_input(spark, base_dir, "gtp")
    return records.select("gtp_deployment", "gtp_station", "gtp_service_group").distinct()


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest temperature-string record per submitted deployment name, NULL one group."""
    records = read_input(spark, base_dir, "utr")
    newest = relational.latest_per_key(records, ["utr_deployment"])
    return newest.select("utr_deployment", "objectid", "EditDate")


def distinct_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct submitted profiler names numbered by their first objectid."""
    records = read_input(spark, base_dir, "adcp")
    return relational.distinct_first_seen(records, ["adcp_deployment"], ["objectid"])


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four families' edit times in one table, repeated rows kept."""
    parts = [
        read_input(spark, base_dir, n).select("objectid", "EditDate").withColumn("family", F.lit(n))
        for n in FAMILY_NAMES
    ]
    return relational.union_by_name(*parts).select("family", "objectid", "EditDate")


def accumulate_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prior profiler list merged with the submitted profiler names, as a set."""
    prior = read_input(spark, base_dir, "adcp_deployment_list")
    visits = cur.resolved_visits(spark, base_dir).select("globalid", "site")
    records = read_input(spark, base_dir, "adcp")
    new = records.join(visits, records["parentglobalid"] == visits["globalid"]).select(
        F.col("adcp_deployment").alias("name"), F.col("adcp_station").alias("label"), F.col("site").alias("sites")
    )
    return relational.accumulate_list(prior, new)


def composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deployment key of every joined temperature-string record."""
    joined = cur.load_joined(spark, base_dir, "utr", columns=["cmp_type", "site", "utr_deployment", "UTR_array_type"])
    return joined.select(
        "objectid", columns.composite_key("cmp_type", "site", "utr_deployment", "UTR_array_type").alias("unique_id")
    )


def split_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """The second '_'-separated token of each submitted conductivity deployment name."""
    records = read_input(spark, base_dir, "ct")
    return records.select("objectid", "ct_deployment", columns.split_token("ct_deployment", 1).alias("token"))


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edit times printed as text and parsed back to zone-less timestamps."""
    visits = read_input(spark, base_dir, "mooring")
    text = F.col("EditDate").cast("string")
    return visits.select("objectid", text.alias("text"), F.to_timestamp_ntz(text).alias("parsed"))


def add_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profiler's deployment date plus the retrieval interval, time of day kept."""
    records = read_input(spark, base_dir, "adcp")
    return records.select(
        "objectid",
        "adcp_deployment_date",
        columns.add_days("adcp_deployment_date", columns.RETRIEVAL_INTERVAL_DAYS).alias("retrieval_date"),
    )


def days_until(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Signed fractional days from the run instant to each planned retrieval."""
    records = read_input(spark, base_dir, "ct")
    retrieval = columns.add_days("ct_deployment_date", columns.RETRIEVAL_INTERVAL_DAYS)
    return records.select(
        "objectid", columns.days_between(columns.as_of_column(as_of), retrieval).alias("days_retrieval")
    )


def bin_right_closed(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Urgency class of every board row from its days left, by right-closed bins."""
    board_rows = retrieval_board(spark, base_dir, as_of)
    return board_rows.select(
        "family",
        "deployment",
        "days_retrieval",
        columns.bin_right_closed("days_retrieval", columns.URGENCY_EDGES, columns.URGENCY_LABELS).alias("class"),
    )


def classify_by_rules(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The ordered rule list (later matches win) as written, over the published days."""
    return classify_by_rules_as_written(spark, base_dir, as_of)


def retrieval_schedule(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The three schedule columns added to the distinct gully-probe details."""
    return gtp_details(spark, base_dir, as_of)


def sink_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the temperature-string deployments list as CSV and read it back."""
    path = new_run_dir(spark, "exports") + "/utr_deployments.csv"
    listed = utr_deployments(spark, base_dir)
    sinks.write_csv(listed, path)
    return readers.read_csv(spark, path, listed.schema)


def publish_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the conductivity deployments list as a new version and read the current one."""
    store = _store(spark, "published")
    sinks.publish(store, {"ct_deployments": lambda v: ct_deployments(spark, base_dir)})
    return store.read("ct_deployments")
