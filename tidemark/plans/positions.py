"""Positions of moorings: the last one known, and those that cannot be right."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import great_circle_km, valid_position
from tidemark.operators.relational import positions_within_groups, union_by_name
from tidemark.plans.families import FAMILIES


def last_known_positions(current: Mapping[str, DataFrame], joined: Mapping[str, DataFrame]) -> DataFrame:
    """Each keyed current deployment with a position: its own, or the newest one of its mooring.

    Both coordinates come from one record, ``position_objectid``. The mooring
    is matched on its single key parts, so names that contain ``_`` never mix.
    """
    out = []
    for name, df in current.items():
        fam = FAMILIES[name]
        parts = list(fam.mooring_parts)
        located = F.col(fam.latitude).isNotNull() & F.col(fam.longitude).isNotNull()
        position = F.struct(
            F.col(fam.latitude).alias("latitude"), F.col(fam.longitude).alias("longitude"), F.col("objectid")
        )
        newest = F.struct(F.col("EditDate").isNull(), "EditDate", "objectid", position.alias("position"))
        fallback = joined[name].filter(located).groupBy(*parts).agg(F.max(newest)["position"].alias("fallback"))
        keyed = df.filter(F.col("unique_id").isNotNull()).select(
            "unique_id", *parts, F.when(located, position).alias("own")
        )
        place = F.coalesce("own", "fallback")
        out.append(
            keyed.join(fallback, parts, "left").select(
                F.lit(name).alias("family"),
                "unique_id",
                place["latitude"].alias("latitude"),
                place["longitude"].alias("longitude"),
                place["objectid"].alias("position_objectid"),
            )
        )
    return union_by_name(*out)


def exact_medians(df: DataFrame, groups: list[str], value: str, tie: str) -> DataFrame:
    """The middle ``value`` of each group, or the mean of the middle two.

    Rows are numbered over ranges instead of being gathered per group, so a
    group of any size is handled by many tasks.
    """
    numbered = positions_within_groups(df.select(*groups, value, tie), groups, [F.col(value), F.col(tie)], "__place")
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__size"))
    middle = F.col("__place").isin(F.floor((F.col("__size") + 1) / 2), F.floor(F.col("__size") / 2) + 1)
    return numbered.join(sizes, groups).filter(middle).groupBy(*groups).agg(F.avg(value).alias(value))


def stray_positions(joined: Mapping[str, DataFrame], limit_km: float = 5.0) -> DataFrame:
    """Submitted positions that are impossible or far from their mooring's median position.

    ``distance_km`` is NULL for a position outside the valid ranges. Records
    without both coordinates or without a mooring are left out.
    """
    parts = [
        df.select(
            F.lit(name).alias("family"),
            FAMILIES[name].mooring_key().alias("mooring_key"),
            "objectid",
            F.col(FAMILIES[name].latitude).alias("latitude"),
            F.col(FAMILIES[name].longitude).alias("longitude"),
        )
        for name, df in joined.items()
    ]
    mooring = ["family", "mooring_key"]
    placed = union_by_name(*parts).dropna(subset=["mooring_key"]).distinct()
    placed = placed.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    placed = placed.withColumn("valid", valid_position("latitude", "longitude"))
    valid = placed.filter("valid")
    centre = exact_medians(valid, mooring, "latitude", "objectid").withColumnRenamed("latitude", "__lat").join(
        exact_medians(valid, mooring, "longitude", "objectid").withColumnRenamed("longitude", "__lon"), mooring
    )
    distance = F.when(F.col("valid"), great_circle_km("latitude", "longitude", "__lat", "__lon"))
    return (
        placed.join(centre, mooring, "left")
        .withColumn("distance_km", distance)
        .filter(~F.col("valid") | (F.col("distance_km") > limit_km))
        .select(*mooring, "objectid", "latitude", "longitude", "distance_km")
    )
