"""Moorings through time: which visit put each in the water, and which took it out.

A mooring is named by its site and deployment (and array type), whatever the
kind of the visit. A cycle starts with a deployment visit and ends with the
next retrieval or deployment of the same mooring.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import visit_kind
from tidemark.operators.relational import running_in_groups, union_by_name
from tidemark.plans.families import FAMILIES

ENDING_KINDS = ("retrieval", "deployment")


def mooring_visits(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Each visit of each mooring once, however many records it brought.

    ``joined`` must carry the visits' identity columns. Records with a NULL
    site, deployment or array type belong to no mooring.
    """
    parts = [
        df.select(
            F.lit(name).alias("family"),
            FAMILIES[name].mooring_key().alias("mooring_key"),
            "visit_objectid",
            "visit_created",
            visit_kind("cmp_type").alias("kind"),
            "site",
        )
        for name, df in joined.items()
    ]
    return union_by_name(*parts).filter(F.col("mooring_key").isNotNull()).distinct()


def deployment_cycles(visits: DataFrame) -> DataFrame:
    """One row per deployment visit, with the visit that ended it and the servicings in between.

    Every visit is handed the last retrieval or deployment before it. A
    servicing then counts for that visit, and a retrieval or deployment ends
    it. Visits of other kinds are ignored. ``site`` is the deployment visit's.
    """
    ends = F.col("kind").isin(*ENDING_KINDS)
    known = visits.filter(ends | (F.col("kind") == "servicing"))
    opener = F.struct("visit_objectid", "visit_created", "kind", "site")
    followed = running_in_groups(
        known,
        ["family", "mooring_key"],
        [F.col("visit_created"), F.col("visit_objectid")],
        latest={"opened": F.when(ends, opener)},
    )
    none = F.lit(None).cast("struct<at:timestamp_ntz,by:string>")
    itself = F.struct(opener.alias("opened"), none.alias("ended"), F.lit(0).alias("servicing"))
    follows = F.struct(
        F.col("opened"),
        F.when(ends, F.struct(F.col("visit_created").alias("at"), F.col("kind").alias("by"))).alias("ended"),
        F.when(ends, 0).otherwise(1).alias("servicing"),
    )
    shares = followed.select("family", "mooring_key", F.inline(F.array(itself, follows)))
    return (
        shares.filter(F.col("opened.kind") == "deployment")
        .groupBy("family", "mooring_key", "opened")
        .agg(F.max("ended").alias("ended"), F.sum("servicing").alias("servicings"))
        .select(
            "family",
            "mooring_key",
            F.col("opened.visit_objectid").alias("visit_objectid"),
            F.col("opened.visit_created").alias("deployed_at"),
            F.col("ended.by").alias("ended_by"),
            F.col("ended.at").alias("ended_at"),
            "servicings",
            F.col("opened.site").alias("site"),
        )
    )


def site_coverage(cycles: DataFrame) -> DataFrame:
    """Longest periods with a constant number of moorings in the water, per family and site.

    Each cycle is two events; events at one instant are summed first, so a
    mooring replaced at once starts no period. The sweep runs backwards from
    the cycles that are still open, which are events without an instant.
    """
    events = cycles.select(
        "family",
        "site",
        F.inline(
            F.array(
                F.struct(F.col("deployed_at").alias("at"), F.lit(-1).alias("change")),
                F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("change")),
            )
        ),
    )
    changes = events.groupBy("family", "site", "at").agg(F.sum("change").alias("change")).filter("change != 0")
    swept = running_in_groups(
        changes,
        ["family", "site"],
        [F.col("at").desc_nulls_first()],
        totals={"before": F.col("change")},
        latest={"until_at": F.col("at")},
    )
    return swept.filter(F.col("at").isNotNull()).select(
        "family",
        "site",
        F.col("at").alias("from_at"),
        "until_at",
        (F.col("before") - F.col("change")).alias("in_water"),
    )
