"""Retrieval planning across the four families.

Everything here starts from the families' details tables or current state
and adds the urgency view operations staff use: one board, counts per class,
what falls due soon, weekly workload, map points and class changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    add_days,
    as_of_column,
    classify_by_rules,
    days_between,
    rules_as_written,
    rules_intended,
    urgency_class,
    week_start,
    RETRIEVAL_INTERVAL_DAYS,
)
from tidemark.operators.relational import project, union_by_name
from tidemark.plans.families import FAMILIES

BOARD_COLUMNS = ["family", "deployment", "anchor_date", "retrieval_date", "days_retrieval", "Retrieval_Clas"]


def retrieval_board(details: Mapping[str, DataFrame]) -> DataFrame:
    """One row per details row of every family, keeping coinciding rows."""
    parts = []
    for name, df in details.items():
        fam = FAMILIES[name]
        parts.append(
            df.select(
                F.lit(name).alias("family"),
                F.col(fam.details_first_column).alias("deployment"),
                F.col(fam.anchor_published).alias("anchor_date"),
                "retrieval_date",
                "days_retrieval",
                "Retrieval_Clas",
            )
        )
    return union_by_name(*parts)


def urgency_counts(board: DataFrame) -> DataFrame:
    """Board rows per family and urgency class; a NULL class is its own row."""
    return board.groupBy("family", "Retrieval_Clas").agg(F.count(F.lit(1)).alias("deployments"))


def due_within_days(board: DataFrame, horizon_days: float = 28.0) -> DataFrame:
    """Board rows due within ``horizon_days`` of the run, overdue included."""
    return board.filter(F.col("days_retrieval") <= F.lit(float(horizon_days)))


def retrieval_map_points(details: Mapping[str, DataFrame]) -> DataFrame:
    """Details rows with a position, for the map layer."""
    parts = []
    for name, df in details.items():
        fam = FAMILIES[name]
        parts.append(
            df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
                F.lit(name).alias("family"),
                F.col(fam.details_first_column).alias("deployment"),
                "latitude",
                "longitude",
                "retrieval_date",
                "days_retrieval",
                "Retrieval_Clas",
            )
        )
    return union_by_name(*parts)


def urgency_escalations(
    current: Mapping[str, DataFrame],
    as_of_1: datetime | str,
    as_of_2: datetime | str,
) -> DataFrame:
    """Details rows whose class is higher at ``as_of_2`` than at ``as_of_1``."""
    parts = []
    for name, df in current.items():
        fam = FAMILIES[name]
        base = project(df, fam.details).distinct()
        retrieval = add_days(fam.anchor_published, RETRIEVAL_INTERVAL_DAYS)
        before = urgency_class(days_between(as_of_column(as_of_1), retrieval))
        after = urgency_class(days_between(as_of_column(as_of_2), retrieval))
        parts.append(
            base.select(
                F.lit(name).alias("family"),
                F.col(fam.details_first_column).alias("deployment"),
                before.alias("class_before"),
                after.alias("class_after"),
            ).filter(F.col("class_after") > F.col("class_before"))
        )
    return union_by_name(*parts)


def _anchored(current: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("family"), "site", F.col(FAMILIES[name].anchor).alias("anchor"))
        for name, df in current.items()
    ]
    return union_by_name(*parts)


def retrieval_workload_by_week(
    current: Mapping[str, DataFrame], as_of: datetime | str | None, weeks: int = 26
) -> DataFrame:
    """Current deployments falling due per family, site and week.

    Weeks start on Monday; the first is the week holding ``as_of`` and the
    last starts ``weeks - 1`` weeks later.
    """
    first = week_start(as_of_column(as_of))
    last = F.date_add(first, 7 * (weeks - 1))
    due = _anchored(current).select(
        "family", "site", week_start(add_days("anchor", RETRIEVAL_INTERVAL_DAYS)).alias("week_start")
    )
    return (
        due.filter((F.col("week_start") >= first) & (F.col("week_start") <= last))
        .groupBy("family", "site", "week_start")
        .agg(F.count(F.lit(1)).alias("due"))
    )


def deployments_per_site(current: Mapping[str, DataFrame]) -> DataFrame:
    """Current deployments per family and site, and how many have an anchor date."""
    return _anchored(current).groupBy("family", "site").agg(
        F.count(F.lit(1)).alias("current"), F.count("anchor").alias("scheduled")
    )


def coordinate_gaps(current: Mapping[str, DataFrame]) -> DataFrame:
    """Current deployments per family and site, and how many lack a position."""
    parts = []
    for name, df in current.items():
        fam = FAMILIES[name]
        missing = F.col(fam.latitude).isNull() | F.col(fam.longitude).isNull()
        parts.append(df.select(F.lit(name).alias("family"), "site", missing.alias("__missing")))
    return union_by_name(*parts).groupBy("family", "site").agg(
        F.count(F.lit(1)).alias("current"),
        F.count(F.when(F.col("__missing"), F.lit(1))).alias("missing_position"),
    )


def approx_days_quantiles(board: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles of days until retrieval per family.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / ``accuracy``), merged across map tasks.
    """
    days = board.filter(F.col("days_retrieval").isNotNull())
    q = F.percentile_approx("days_retrieval", [0.25, 0.5, 0.75], accuracy)
    return days.groupBy("family").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "family",
        "n",
        F.col("__q")[0].alias("p25"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p75"),
    )


def reclassify_details(stored: DataFrame) -> DataFrame:
    """A stored details table with its class recomputed from stored days alone.

    The clock is not read, so the result does not depend on when it runs.
    """
    cols = [c for c in stored.columns if c != "Retrieval_Clas"]
    return stored.select(*cols, urgency_class("days_retrieval").alias("Retrieval_Clas"))


def classify_stored_days(stored: DataFrame, intended: bool) -> DataFrame:
    """The experimental rule list over stored days, as written or as intended."""
    d = F.col("days_retrieval")
    rules = rules_intended(d) if intended else rules_as_written(d)
    first = stored.columns[0]
    return stored.select(first, "days_retrieval", classify_by_rules(rules).alias("rule_class"))


def deployment_overdue_by_site(current: Mapping[str, DataFrame], as_of: datetime | str | None) -> DataFrame:
    """Current deployments past their planned retrieval per family and site.

    A deployment is overdue when anchor + interval lies before ``as_of``;
    ``oldest_retrieval`` is the earliest such date, for planning field trips.
    """
    due = _anchored(current).select(
        "family", "site", add_days("anchor", RETRIEVAL_INTERVAL_DAYS).alias("__retrieval")
    )
    return (
        due.filter(F.col("__retrieval") < as_of_column(as_of))
        .groupBy("family", "site")
        .agg(F.count(F.lit(1)).alias("overdue"), F.min("__retrieval").alias("oldest_retrieval"))
    )
