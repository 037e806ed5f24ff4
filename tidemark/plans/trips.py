"""Retrieval trips: moorings to fetch soon, grouped so that neighbours are fetched together."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import RETRIEVAL_INTERVAL_DAYS, add_days, as_of_column, valid_position
from tidemark.operators.proximity import nearby_groups
from tidemark.operators.relational import union_by_name
from tidemark.plans.families import FAMILIES
from tidemark.sources.workspace import ensure_checkpoint_dir

MOORING = ["family", "mooring_key"]


def _newest(value: Column) -> Column:
    """``value`` of the record that current state would keep: no edit time first, then the latest."""
    return F.max(F.struct(F.col("EditDate").isNull(), "EditDate", "objectid", value.alias("value")))["value"]


def due_moorings(cycles: DataFrame, joined: Mapping[str, DataFrame], as_of: datetime | str | None, horizon_days: float) -> DataFrame:
    """Moorings still in the water whose retrieval is due within the horizon or overdue.

    The retrieval date counts from the newest record of the visit that put the
    mooring in the water; moorings without that date are left out. The position
    is the newest valid one of the mooring, from any visit, or NULL.
    """
    records = union_by_name(
        *[
            df.select(
                F.lit(name).alias("family"),
                FAMILIES[name].mooring_key().alias("mooring_key"),
                "visit_objectid",
                "EditDate",
                "objectid",
                F.col(FAMILIES[name].anchor).alias("anchor"),
                F.col(FAMILIES[name].latitude).cast("double").alias("latitude"),
                F.col(FAMILIES[name].longitude).cast("double").alias("longitude"),
            )
            for name, df in joined.items()
        ]
    )
    anchors = records.groupBy(*MOORING, "visit_objectid").agg(_newest(F.col("anchor")).alias("anchor"))
    places = records.filter(valid_position("latitude", "longitude")).groupBy(*MOORING)
    places = places.agg(_newest(F.struct("latitude", "longitude")).alias("place"))
    last_day = add_days(as_of_column(as_of), horizon_days)
    return (
        cycles.filter(F.col("ended_by").isNull())
        .join(anchors, [*MOORING, "visit_objectid"])
        .withColumn("retrieval_date", add_days("anchor", RETRIEVAL_INTERVAL_DAYS))
        .filter(F.col("retrieval_date") <= last_day)
        .join(places, MOORING, "left")
        .select(*MOORING, "visit_objectid", "retrieval_date", "place.latitude", "place.longitude")
    )


def retrieval_trips(due: DataFrame, reach_km: float) -> DataFrame:
    """``due`` moorings with the ``trip`` that fetches each: the least mooring of its group of neighbours.

    A mooring without a position is on no trip.
    """
    ensure_checkpoint_dir(due.sparkSession)
    due = due.checkpoint()
    position = ["latitude", "longitude"]
    groups = nearby_groups(due.dropna(subset=position), reach_km)
    placed = due.join(groups, position, "left")
    names = placed.dropna(subset=["place_group"]).groupBy("place_group").agg(F.min(F.concat_ws(":", *MOORING)).alias("trip"))
    return placed.join(names, "place_group", "left").select(*due.columns, "trip")
