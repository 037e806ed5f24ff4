"""The sites pick-list and visit-level reports.

The sites list is the one published table that depends on its own previous
version: typed-in site codes found on visits are folded into it, and nothing
is ever updated or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import month_start
from tidemark.operators.relational import accumulate_list, distinct_first_seen, union_by_name
from tidemark.plans.current import NEW_SITE, resolve_sites


def typed_in_sites(visits: DataFrame) -> DataFrame:
    """Complete ``(satellite_short, satellite_long)`` pairs from any visit."""
    return visits.select(
        F.col("satellite_short").alias("name"), F.col("satellite_long").alias("label")
    ).na.drop(how="any")


def sites_list(prior: DataFrame, visits: DataFrame) -> DataFrame:
    """Prior sites list plus every typed-in pair: a whole-row set union.

    A code with two labels gives two rows, and the placeholder entry stays.
    Running again on its own output with the same visits changes nothing.
    """
    return accumulate_list(prior.select("name", "label"), typed_in_sites(visits))


def sites_list_first_seen(prior_in_order: DataFrame, visits: DataFrame) -> DataFrame:
    """The sites list numbered in published order.

    ``prior_in_order`` carries ``name``, ``label`` and its stored row order in
    ``__file`` and ``__row``. Prior rows come first in that order, then the
    typed-in pairs by visit ``objectid``; each distinct row takes the position
    of its first occurrence.
    """
    prior = prior_in_order.select(
        "name",
        "label",
        F.lit(0).alias("__source"),
        F.col("__file").cast("string").alias("__file"),
        F.col("__row").cast("long").alias("__row"),
    )
    typed = visits.filter(
        F.col("satellite_short").isNotNull() & F.col("satellite_long").isNotNull()
    ).select(
        F.col("satellite_short").alias("name"),
        F.col("satellite_long").alias("label"),
        F.lit(1).alias("__source"),
        F.lit("").alias("__file"),
        F.col("objectid").cast("long").alias("__row"),
    )
    return distinct_first_seen(
        union_by_name(prior, typed), ["name", "label"], ["__source", "__file", "__row"]
    )


def relabelled_sites(sites: DataFrame) -> DataFrame:
    """Codes listed under two or more distinct non-NULL labels."""
    labelled = sites.filter(F.col("label").isNotNull())
    return (
        labelled.groupBy("name")
        .agg(
            F.count_distinct("label").alias("label_count"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .filter(F.col("label_count") >= 2)
    )


def resolved_site_report(visits: DataFrame) -> DataFrame:
    """Each visit's site as entered and as resolved."""
    return resolve_sites(visits).select("objectid", "globalid", "site_submitted", "satellite_short", "site")


def latest_visit_per_site(visits: DataFrame) -> DataFrame:
    """Latest visit per resolved site (ties to the larger objectid) and visit count.

    A grouped ``max_by`` combines on the map side, so a site with most of
    the visits still sends one partial row per map task.
    """
    resolved = resolve_sites(visits).filter(F.col("site").isNotNull())
    latest = F.max_by(
        F.struct("objectid", "globalid", "cmp_type", "CreationDate"),
        F.struct("CreationDate", "objectid"),
    )
    return (
        resolved.groupBy("site")
        .agg(latest.alias("__v"), F.count(F.lit(1)).alias("visits"))
        .select(
            "site",
            F.col("__v.objectid").alias("objectid"),
            F.col("__v.globalid").alias("globalid"),
            F.col("__v.cmp_type").alias("cmp_type"),
            F.col("__v.CreationDate").alias("CreationDate"),
            "visits",
        )
    )


def site_activity_by_month(visits: DataFrame) -> DataFrame:
    """Visits per resolved site, visit kind and month of creation."""
    return (
        resolve_sites(visits)
        .groupBy("site", "cmp_type", month_start("CreationDate").alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def child_links(records: dict[str, DataFrame]) -> DataFrame:
    """``(family, objectid, parentglobalid)`` of every instrument record, distinct."""
    parts = [
        df.select(F.lit(name).alias("family"), "objectid", "parentglobalid") for name, df in records.items()
    ]
    return union_by_name(*parts).distinct()


def childless_visits(visits: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Visits no instrument record of any family points to."""
    parents = union_by_name(
        *[df.select("parentglobalid") for df in records.values()]
    ).filter(F.col("parentglobalid").isNotNull()).distinct()
    resolved = resolve_sites(visits)
    return resolved.join(
        parents, resolved["globalid"] == parents["parentglobalid"], "left_anti"
    ).select("objectid", "globalid", "cmp_type", "site", "CreationDate")


def unresolved_new_sites(visits: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Placeholder visits without a site code and how many records hang under them."""
    unresolved = visits.filter((F.col("site") == F.lit(NEW_SITE)) & F.col("satellite_short").isNull())
    links = child_links(records)
    counts = (
        links.join(unresolved.select(F.col("globalid").alias("__g")), links["parentglobalid"] == F.col("__g"))
        .groupBy("__g")
        .agg(F.count(F.lit(1)).alias("child_records"))
    )
    return unresolved.join(counts, unresolved["globalid"] == counts["__g"], "left").select(
        "objectid",
        "globalid",
        "satellite_long",
        "CreationDate",
        F.coalesce(F.col("child_records"), F.lit(0)).cast("long").alias("child_records"),
    )


def visit_instrument_counts(visits: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Per visit, the number of distinct records of each family under it."""
    links = child_links(records)
    per_parent = links.groupBy("parentglobalid").agg(
        *[
            F.count(F.when(F.col("family") == F.lit(name), F.lit(1))).alias(f"{name}_records")
            for name in records
        ]
    )
    resolved = resolve_sites(visits)
    joined = resolved.join(per_parent, resolved["globalid"] == per_parent["parentglobalid"], "left")
    return joined.select(
        "objectid",
        "globalid",
        "cmp_type",
        "site",
        *[F.coalesce(F.col(f"{name}_records"), F.lit(0)).cast("long").alias(f"{name}_records") for name in records],
    )


# The visit kinds the survey form offers.
VISIT_KINDS = ("deployment", "servicing", "retrieval")


def visit_kind_variants(visits: DataFrame, current: dict[str, DataFrame]) -> DataFrame:
    """Visit kinds differing from a form kind only by case or surrounding spaces.

    Each variant splits deployment keys away from the canonical kind: the
    count of current records built with it shows how many keys are affected.
    """
    canonical = F.lower(F.trim(F.col("cmp_type")))
    variants = visits.filter(canonical.isin(*VISIT_KINDS) & ~F.col("cmp_type").isin(*VISIT_KINDS))
    per_kind = variants.groupBy("cmp_type").agg(F.count(F.lit(1)).alias("visits"))
    keys = union_by_name(*[df.select("cmp_type") for df in current.values()]).groupBy(
        F.col("cmp_type").alias("__kind")
    ).agg(F.count(F.lit(1)).alias("current_keys"))
    joined = per_kind.join(keys, F.col("cmp_type") == F.col("__kind"), "left")
    return joined.select(
        "cmp_type",
        F.lower(F.trim(F.col("cmp_type"))).alias("canonical"),
        "visits",
        F.coalesce(F.col("current_keys"), F.lit(0)).cast("long").alias("current_keys"),
    )
