"""Current state per instrument family and the tables derived from it.

The flow for every family is the same: resolve the visit's site, attach each
instrument record to its visit, repair the form fields, build the deployment
key, keep the newest record per key, then project the pick-lists and the
details table with its retrieval schedule.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import replace_sentinel, schedule_columns
from tidemark.operators.relational import accumulate_list, attach_parent, latest_per_key, project
from tidemark.plans.families import FAMILIES, Family
from tidemark.sources.readers import read_input

# Fixed reporting instant of the registered jobs, so that repeated runs over
# the same tables publish the same schedule. Pass ``as_of=None`` to count
# from the session's clock instead.
REPORT_AS_OF = datetime(2025, 3, 1, 0, 0, 0)

# Placeholder a surveyor picks when the site is not in the list yet.
NEW_SITE = "new"


def family(name: str) -> Family:
    try:
        return FAMILIES[name]
    except KeyError:
        raise ValueError(f"unknown family {name!r}; expected one of {sorted(FAMILIES)}") from None


def resolve_sites(visits: DataFrame) -> DataFrame:
    """Visits with ``site = 'new'`` taking the typed-in ``satellite_short``.

    The match is exact (``'New'`` is not the placeholder); a placeholder with
    no code becomes NULL. ``site_submitted`` keeps the value as entered.
    """
    return visits.withColumn("site_submitted", F.col("site")).withColumn(
        "site", replace_sentinel("site", NEW_SITE, "satellite_short")
    )


def resolved_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_sites(read_input(spark, base_dir, "mooring"))


def visits_with_identity(visits: DataFrame) -> DataFrame:
    """Visits that also carry their own id and time under names no record uses."""
    return visits.withColumns({"visit_objectid": F.col("objectid"), "visit_created": F.col("CreationDate")})


VISIT_IDENTITY = ("visit_objectid", "visit_created")


def joined_records(
    fam: Family,
    records: DataFrame,
    visits: DataFrame,
    with_audit: bool = False,
    visit_columns: Sequence[str] = (),
    on: tuple[str, str] = ("parentglobalid", "globalid"),
) -> DataFrame:
    """Instrument records attached to their (site-resolved) visits and repaired.

    Adds ``unique_id``. With ``with_audit`` the result also carries, for each
    counted repair, a ``fired_<repair>`` flag (its condition held at its turn),
    ``fired_site_resolved``, and the submitted values of repaired fields as
    ``submitted_<field>``. ``visit_columns`` are further visit columns to carry,
    and ``on`` names the columns of records and visits that belong together.
    """
    parent_cols = [on[1], "cmp_type", "site", *visit_columns]
    if with_audit:
        parent_cols.append("site_submitted")
    joined = attach_parent(records, visits.select(*parent_cols), *on)
    if with_audit:
        joined = joined.withColumn(
            "fired_site_resolved", F.coalesce(F.col("site_submitted") == F.lit(NEW_SITE), F.lit(False))
        )
        for target in dict.fromkeys(r.target for r in fam.repairs):
            joined = joined.withColumn(f"submitted_{target}", F.col(target))
    for repair in fam.repairs:
        condition = repair.condition()
        if with_audit and repair.counted:
            joined = joined.withColumn(f"fired_{repair.name}", F.coalesce(condition, F.lit(False)))
        joined = joined.withColumn(
            repair.target, F.when(condition, repair.value()).otherwise(F.col(repair.target))
        )
    return joined.withColumn("unique_id", fam.unique_id())


def current_state(
    fam: Family,
    records: DataFrame,
    visits: DataFrame,
    null_keys: str = "keep",
) -> DataFrame:
    """Newest repaired record per deployment key, taken whole.

    A NULL ``EditDate`` beats every value and ties go to the larger
    ``objectid``. NULL keys form one group unless ``null_keys='drop'``.
    """
    joined = joined_records(fam, records, visits)
    return latest_per_key(joined, ["unique_id"], null_keys=null_keys).select(*fam.current_columns)


def service_groups(fam: Family, current: DataFrame) -> DataFrame:
    """Pick-list of service groups per site: ``name``, ``label``, ``sites``."""
    if fam.service_group is None:
        raise ValueError(f"{fam.name} has no service groups")
    g = F.col(fam.service_group)
    return current.select(g.alias("name"), g.alias("label"), F.col("site").alias("sites")).distinct()


def deployments(fam: Family, current: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Pick-list of deployments.

    Whole-row distinct for families that deduplicate. The profiler list is
    published one row per current record; passing its prior published list
    gives the merged, distinct list instead.
    """
    listed = project(current, fam.deployments_list)
    if prior is not None:
        return accumulate_list(prior, listed)
    return listed.distinct() if fam.deployments_distinct else listed


def details(
    fam: Family,
    current: DataFrame,
    as_of: datetime | str | None = REPORT_AS_OF,
) -> DataFrame:
    """Distinct published details plus the retrieval schedule at ``as_of``.

    The schedule is computed after deduplication and never stored: urgency
    changes as time passes even when no record does.
    """
    base = project(current, fam.details).distinct()
    return base.withColumns(schedule_columns(fam.anchor_published, as_of))


def run_instant(spark: SparkSession, as_of: datetime | str | None) -> datetime | str:
    """The instant that all tables of one run share: ``as_of``, or the clock read once."""
    return as_of if as_of is not None else spark.range(1).select(F.localtimestamp()).first()[0]


def load_current(
    spark: SparkSession,
    base_dir: str,
    name: str,
    null_keys: str = "keep",
    visits: DataFrame | None = None,
) -> DataFrame:
    """Current state of one family; pass ``visits`` (site-resolved) to share one read."""
    fam = family(name)
    visits = visits if visits is not None else resolved_visits(spark, base_dir)
    return current_state(fam, read_input(spark, base_dir, fam.table), visits, null_keys)


def load_joined(
    spark: SparkSession,
    base_dir: str,
    name: str,
    with_audit: bool = False,
    columns: list[str] | None = None,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Joined records, one per distinct record and visit.

    Repeated export rows are identical copies, which a ``distinct`` over the
    needed ``columns`` removes. It works on rows spread by ``objectid``, not on
    the join's own partitions, so Spark may split a visit that holds a large
    share of the records.
    """
    fam = family(name)
    visits = visits if visits is not None else resolved_visits(spark, base_dir)
    joined = joined_records(fam, read_input(spark, base_dir, fam.table), visits, with_audit)
    if columns is not None:
        keep = ["parentglobalid", "objectid"] + [c for c in columns if c not in ("parentglobalid", "objectid")]
        joined = joined.select(*keep)
    return joined.repartition("objectid").distinct()


def stale_list_entries(fam: Family, prior: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct prior pick-list rows whose name no current deployment carries.

    Names compare exactly; a NULL name never matches, so it is always listed.
    """
    carried = current.select(F.col(fam.deployment).alias("__name")).filter(F.col("__name").isNotNull()).distinct()
    return prior.distinct().join(carried, F.col("name") == F.col("__name"), "left_anti")
