"""How urgent the retrieval backlog was at the start of every month.

Each record is current for one unbroken span of months: from the first month
that knew it until a better record of its key became known. Within a span the
urgency class only rises, so a span adds at most one start and one end per
class, and running sums over the months give the counts. No record is copied
per month.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import RETRIEVAL_INTERVAL_DAYS, URGENCY_EDGES, URGENCY_LABELS, add_days
from tidemark.operators.relational import union_by_name
from tidemark.plans.families import FAMILIES


def _month(ts: Column) -> Column:
    """Months as consecutive numbers."""
    return F.year(ts) * 12 + F.month(ts)


def _first_month_from(ts: Column) -> Column:
    """The first month whose first midnight is not before ``ts``."""
    starts = F.trunc(ts.cast("date"), "month").cast("timestamp_ntz") == ts
    return _month(ts) + F.when(starts, 0).otherwise(1)


def current_spans(joined: Mapping[str, DataFrame], first: int, last: int) -> DataFrame:
    """``family``, ``anchor`` and the months ``[start, until)`` in which a record was its key's newest.

    A record is known from its last edit, or from its creation when it has no
    edit time. Only the best record that each month added to a key is kept
    before the shuffle, so a busy key sends one row per month.
    """
    parts = []
    for name, df in joined.items():
        known = _month(F.coalesce("EditDate", "CreationDate")) + 1
        parts.append(
            df.select(
                F.lit(name).alias("family"),
                "unique_id",
                F.greatest(known, F.lit(first)).alias("start"),
                F.struct(
                    F.col("EditDate").isNull().alias("open"),
                    "EditDate",
                    "objectid",
                    F.col(FAMILIES[name].anchor).alias("anchor"),
                ).alias("record"),
            )
        )
    best = (
        union_by_name(*parts)
        .filter(F.col("start") <= last)
        .groupBy("family", "unique_id", "start")
        .agg(F.max("record").alias("record"))
    )
    months = Window.partitionBy("family", "unique_id").orderBy("start")
    winners = best.withColumn("winner", F.max("record").over(months)).filter(F.col("record").eqNullSafe(F.col("winner")))
    until = F.coalesce(F.lead("start").over(months), F.lit(last + 1))
    return winners.select("family", F.col("record.anchor").alias("anchor"), "start", until.alias("until"))


def urgency_trend_by_month(joined: Mapping[str, DataFrame], first: date, last: date) -> DataFrame:
    """Current deployments per family and urgency class as known at the start of each month."""
    first_month, last_month = first.year * 12 + first.month, last.year * 12 + last.month
    spans = current_spans(joined, first_month, last_month)
    retrieval = add_days("anchor", RETRIEVAL_INTERVAL_DAYS)
    # The class with days in (low, high] holds from retrieval - high to retrieval - low.
    turns = [_first_month_from(add_days(retrieval, -edge)) for edge in URGENCY_EDGES]
    changes = []
    for i, label in enumerate(URGENCY_LABELS):
        start = F.greatest("start", turns[i]) if i < len(turns) else F.col("start")
        until = F.least("until", turns[i - 1]) if i > 0 else F.col("until")
        changes.append((F.lit(label), F.col("anchor").isNotNull() & (start < until), start, until))
    changes.append((F.lit(None).cast("int"), F.col("anchor").isNull(), F.col("start"), F.col("until")))
    events = [
        F.when(holds, F.struct(label.alias("class"), at.alias("month"), F.lit(change).alias("change")))
        for label, holds, start, until in changes
        for at, change in ((start, 1), (until, -1))
    ]
    summed = (
        spans.select("family", F.inline(F.array_compact(F.array(*events))))
        .groupBy("family", "class", "month")
        .agg(F.sum("change").alias("change"))
    )
    every_month = summed.select("family", "class").distinct().select(
        "family", "class", F.explode(F.sequence(F.lit(first_month), F.lit(last_month))).alias("month"), F.lit(0).alias("change")
    )
    counted = summed.unionByName(every_month).groupBy("family", "class", "month").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("family", "class").orderBy("month")
    return (
        counted.withColumn("deployments", F.sum("change").over(running))
        .filter((F.col("deployments") > 0) & (F.col("month") <= last_month))
        .select(
            F.add_months(F.lit(first.replace(day=1)), F.col("month") - first_month).alias("month"),
            "family",
            F.col("class").alias("Retrieval_Clas"),
            "deployments",
        )
    )
