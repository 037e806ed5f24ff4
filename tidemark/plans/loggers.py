"""Logger serials: where each one sits, conflicts, history and swap groups.

Temperature strings carry up to seven loggers (``HOBO_Pos_1`` .. ``_7``),
gully probes one (``HOBO_SN``) and conductivity loggers one (``ct_serial``).
Serials exported from a numeric column carry a trailing ``.0``, which is
removed before comparing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import clean_serial, visit_kind
from tidemark.operators.components import connected_components
from tidemark.operators.relational import running_in_groups, union_by_name
from tidemark.plans.families import FAMILIES

SERIAL_FAMILIES = ("utr", "gtp", "ct")


def serial_slots(df: DataFrame, family: str, keep: list[str]) -> DataFrame:
    """One row per (record, slot) holding a serial: ``keep`` + slot, position, serial."""
    fam = FAMILIES[family]
    slots = F.array(
        *[
            F.struct(F.lit(slot).alias("slot"), F.lit(i + 1).alias("position"), clean_serial(slot).alias("serial"))
            for i, slot in enumerate(fam.serial_slots)
        ]
    )
    return (
        df.select(*keep, F.inline(slots))
        .filter(F.col("serial").isNotNull())
    )


def current_logger_positions(utr_current: DataFrame) -> DataFrame:
    """Serial at each depth position of every keyed temperature-string deployment."""
    keyed = utr_current.filter(F.col("unique_id").isNotNull())
    return serial_slots(keyed, "utr", ["unique_id", "utr_deployment"]).select(
        "unique_id", F.col("position").cast("int"), "utr_deployment", "serial"
    )


def serial_conflicts(current: Mapping[str, DataFrame]) -> DataFrame:
    """Serials that current state places on two or more deployments at once."""
    parts = []
    for name in SERIAL_FAMILIES:
        df = current[name].filter(F.col("unique_id").isNotNull())
        parts.append(
            serial_slots(df, name, ["unique_id"]).select(
                "serial", F.concat(F.lit(f"{name}:"), F.col("unique_id")).alias("holder")
            )
        )
    holders = union_by_name(*parts).distinct()
    return (
        holders.groupBy("serial")
        .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("holder")).alias("held_by"))
        .filter(F.col("holders") >= 2)
    )


def _serial_records(joined: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name in SERIAL_FAMILIES:
        fam = FAMILIES[name]
        df = joined[name].select(
            "objectid",
            "site",
            F.col(fam.deployment).alias("deployment"),
            F.col(fam.deployment_date).alias("deployment_date"),
            *fam.serial_slots,
        )
        parts.append(
            serial_slots(df, name, ["objectid", "site", "deployment", "deployment_date"]).select(
                F.lit(name).alias("family"), "objectid", "site", "deployment", "deployment_date", "slot", "serial"
            )
        )
    return union_by_name(*parts)


def serial_history(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Per serial: records, distinct deployments, first and last deployment date.

    A record counts once per slot, even if its visit is exported twice.
    """
    occurrences = _serial_records(joined).drop("site").distinct()
    node = F.when(F.col("deployment").isNotNull(), F.concat(F.col("family"), F.lit(":"), F.col("deployment")))
    return occurrences.groupBy("serial").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(node).alias("deployments"),
        F.min("deployment_date").alias("first_deployed"),
        F.max("deployment_date").alias("last_deployed"),
    )


def approx_distinct_serials_per_site(joined: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct serials per family and site (HyperLogLog++ sketches)."""
    occurrences = _serial_records(joined)
    return occurrences.groupBy("family", "site").agg(
        F.approx_count_distinct("serial", rsd).cast("double").alias("serials_estimate")
    )


def logger_swap_groups(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Deployments linked, directly or through others, by shared loggers.

    Nodes are ``family:deployment``; a serial seen on records of two nodes
    links them. Each node's component is the smallest node text reachable,
    through any chain of links.
    """
    records = _serial_records(joined).filter(F.col("deployment").isNotNull())
    # Serials are nodes too; their marker sorts behind every family name.
    edges = records.select(
        F.concat("family", F.lit(":"), "deployment").alias("node"), F.concat(F.lit("~"), "serial").alias("serial")
    )
    found = connected_components(edges).withColumnRenamed("node", "__linked")
    nodes = union_by_name(
        *[
            joined[name]
            .filter(F.col(FAMILIES[name].deployment).isNotNull())
            .select(F.concat(F.lit(f"{name}:"), F.col(FAMILIES[name].deployment)).alias("node"))
            for name in SERIAL_FAMILIES
        ]
    ).distinct()
    return nodes.join(found, F.col("node") == F.col("__linked"), "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _sightings(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Every serial on every joined record, with its visit; families are ranked in their usual order."""
    parts = []
    for rank, name in enumerate(SERIAL_FAMILIES):
        fam = FAMILIES[name]
        df = joined[name].withColumns(
            {
                "family": F.lit(name),
                "family_rank": F.lit(rank),
                "deployment": F.col(fam.deployment),
                "mooring_key": fam.mooring_key(),
                "kind": visit_kind("cmp_type"),
            }
        )
        keep = ["family", "family_rank", "deployment", "mooring_key", "kind"]
        keep += ["site", "objectid", "visit_objectid", "visit_created"]
        slots = serial_slots(df, name, keep).drop("slot")
        if len(fam.serial_slots) == 1:
            slots = slots.withColumn("position", F.lit(None).cast("int"))
        parts.append(slots)
    return union_by_name(*parts)


def logger_whereabouts(joined: Mapping[str, DataFrame]) -> DataFrame:
    """The last visit that reported each serial, and whether it brought the logger ashore.

    One grouped maximum by visit time. Ties go to the larger visit, the
    first family, then the larger record.
    """
    last = F.max(
        F.struct(
            "visit_created",
            "visit_objectid",
            (-F.col("family_rank")).alias("preference"),
            "objectid",
            "family",
            "deployment",
            "site",
            "kind",
        )
    )
    return (
        _sightings(joined)
        .groupBy("serial")
        .agg(last.alias("last"))
        .select(
            "serial",
            "last.family",
            "last.deployment",
            "last.site",
            F.col("last.visit_created").alias("last_seen"),
            "last.kind",
            (F.col("last.kind") == "retrieval").alias("ashore"),
        )
    )


def logger_stays(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Every unbroken stay of each logger at one mooring and depth position.

    A sighting opens a new stay if the one before was elsewhere or a retrieval.
    """
    place = ["family", "mooring_key", "position"]
    seen = _sightings(joined).filter(F.col("mooring_key").isNotNull())
    seen = seen.select("serial", *place, "family_rank", "kind", "visit_objectid", "visit_created").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("visit_created", "visit_objectid", "family_rank", "mooring_key", "position")]
    here = F.struct(*place, "kind")
    followed = running_in_groups(seen, ["serial"], order, latest={"previous": here})
    stays_on = F.col("previous.kind").eqNullSafe("retrieval") == F.lit(False)
    for column in place:
        stays_on = stays_on & F.col(column).eqNullSafe(F.col(f"previous.{column}"))
    opens = F.when(F.col("previous").isNotNull() & stays_on, 0).otherwise(1)
    numbered = running_in_groups(followed.withColumn("opens", opens), ["serial"], order, totals={"stay": F.col("opens")})
    last = F.max(F.struct("visit_created", "visit_objectid", "kind"))
    return (
        numbered.groupBy("serial", "stay", *place)
        .agg(F.min("visit_created").alias("first_seen"), last.alias("last"), F.count(F.lit(1)).alias("sightings"))
        .select(
            "serial",
            "stay",
            *place,
            "first_seen",
            F.col("last.visit_created").alias("last_seen"),
            "sightings",
            F.col("last.kind").eqNullSafe("retrieval").alias("retrieved"),
        )
    )
