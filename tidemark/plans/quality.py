"""Data-quality and audit reports over survey records.

These explain what the refresh does silently: records it drops, keys it
cannot build or merges by accident, records that lose to newer ones, and how
often each form-field repair fires.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import days_between, hours_between, month_start, packed_id, unpacked_id
from tidemark.operators.relational import positions_within_groups, union_by_name
from tidemark.plans.families import FAMILIES


def winner_order_key() -> Column:
    """A sortable value whose maximum is the current-state winner.

    Same order as the current-state window: a NULL edit time first, then the
    latest edit time, then the larger ``objectid``.
    """
    return F.struct(F.col("EditDate").isNull().alias("n"), F.col("EditDate").alias("e"), F.col("objectid").alias("o"))


def quarantine_orphan_records(records: Mapping[str, DataFrame], visits: DataFrame) -> DataFrame:
    """Records whose parent is NULL or names no visit, one row per record.

    Records without a parent never enter the join, where they would all meet
    in one task.
    """
    known = visits.select(packed_id("globalid").alias("__visit")).filter(F.col("__visit").isNotNull()).distinct()
    parts = []
    for name, df in records.items():
        rec = df.select("objectid", *[packed_id(c).alias(c) for c in ("globalid", "parentglobalid")])
        named = rec.filter(F.col("parentglobalid").isNotNull())
        unknown = named.join(known, named["parentglobalid"] == known["__visit"], "left_anti")
        for orphans, reason in ((rec.filter(F.col("parentglobalid").isNull()), "null_parent"), (unknown, "unknown_parent")):
            parts.append(
                orphans.select(
                    F.lit(name).alias("family"), "objectid", "globalid", "parentglobalid", F.lit(reason).alias("reason")
                )
            )
    orphans = union_by_name(*parts).repartition("objectid").distinct()
    return orphans.withColumns({c: unpacked_id(c) for c in ("globalid", "parentglobalid")})


def null_key_records(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Joined records with a NULL key, naming the missing key parts in key order."""
    parts = []
    for name, df in joined.items():
        fam = FAMILIES[name]
        missing = F.concat_ws(",", *[F.when(F.col(p).isNull(), F.lit(p)) for p in fam.key_parts])
        parts.append(
            df.filter(F.col("unique_id").isNull()).select(
                F.lit(name).alias("family"), "objectid", missing.alias("missing")
            )
        )
    return union_by_name(*parts).distinct()


def repeated_export_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Objectids exported more than once, and whether all copies are identical.

    Whole rows are grouped first (a map-side combine of the copies), then the
    variants are counted per objectid.
    """
    parts = []
    for name, df in tables.items():
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_id = variants.groupBy("objectid").agg(
            F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("__variants")
        )
        parts.append(
            per_id.filter(F.col("copies") > 1).select(
                F.lit(name).alias("table_name"),
                "objectid",
                F.col("copies").cast("long").alias("copies"),
                (F.col("__variants") == 1).alias("identical"),
            )
        )
    return union_by_name(*parts)


def key_collisions(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Keys produced by more than one distinct tuple of key parts."""
    parts = []
    for name, df in joined.items():
        fam = FAMILIES[name]
        parts.append(
            df.filter(F.col("unique_id").isNotNull())
            .groupBy("unique_id")
            .agg(
                F.count_distinct(F.struct(*fam.key_parts)).alias("variants"),
                F.count(F.lit(1)).alias("records"),
            )
            .filter(F.col("variants") >= 2)
            .select(F.lit(name).alias("family"), "unique_id", "variants", "records")
        )
    return union_by_name(*parts)


def key_winners(df: DataFrame) -> DataFrame:
    """Per key (NULL one key): record count, edit range and the winner's objectid.

    Everything is a grouped aggregate with a map-side partial step, so a key
    holding most of the records costs one partial row per map task.
    """
    return df.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("EditDate").alias("first_edit"),
        F.max("EditDate").alias("last_edit"),
        F.count(F.when(F.col("EditDate").isNull(), F.lit(1))).alias("null_edits"),
        F.max(winner_order_key()).alias("__win"),
    ).withColumn("winner_objectid", F.col("__win.o")).drop("__win")


def record_versions_per_key(joined: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        key_winners(df).select(
            F.lit(name).alias("family"),
            "unique_id",
            "records",
            "first_edit",
            "last_edit",
            "null_edits",
            "winner_objectid",
        )
        for name, df in joined.items()
    ]
    return union_by_name(*parts)


def superseded_records(joined: Mapping[str, DataFrame]) -> DataFrame:
    """Joined records that are not their key's winner.

    The winners (one row per key) are joined back on the key with NULL-safe
    equality; adaptive execution splits a skewed key's partition.
    """
    parts = []
    for name, df in joined.items():
        winners = key_winners(df).select(F.col("unique_id").alias("__key"), "winner_objectid")
        rec = df.select("objectid", "unique_id", "EditDate")
        lost = rec.join(winners, F.col("unique_id").eqNullSafe(F.col("__key"))).filter(
            F.col("objectid") != F.col("winner_objectid")
        )
        parts.append(
            lost.select(F.lit(name).alias("family"), "objectid", "unique_id", "EditDate", "winner_objectid")
        )
    return union_by_name(*parts).distinct()


def repair_counts(joined_audit: Mapping[str, DataFrame]) -> DataFrame:
    """How often each counted repair's condition held, per family, zeros included."""
    parts = []
    for name, df in joined_audit.items():
        fam = FAMILIES[name]
        repairs = ["site_resolved"] + [r.name for r in fam.repairs if r.counted]
        sums = df.agg(
            *[F.count(F.when(F.col(f"fired_{r}"), F.lit(1))).alias(r) for r in repairs]
        )
        stacked = sums.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("repair"), F.col(r).alias("records")) for r in repairs])
            ).alias("__r")
        )
        parts.append(
            stacked.select(F.lit(name).alias("family"), "__r.repair", F.col("__r.records").cast("long").alias("records"))
        )
    return union_by_name(*parts)


def ct_place_repairs(joined_audit: DataFrame) -> DataFrame:
    """Conductivity records whose place or deployment name the repairs changed."""
    changed = ~F.col("submitted_ct_place").eqNullSafe(F.col("ct_place")) | ~F.col(
        "submitted_ct_deployment"
    ).eqNullSafe(F.col("ct_deployment"))
    return joined_audit.filter(changed).select(
        "objectid",
        F.col("submitted_ct_place").alias("place_submitted"),
        "ct_place",
        F.col("submitted_ct_deployment").alias("deployment_submitted"),
        "ct_deployment",
    ).distinct()


def sort_by_edit_time(current: Mapping[str, DataFrame]) -> DataFrame:
    """Each family's export order: edit time ascending, missing last, then objectid."""
    parts = [
        df.select(F.lit(name).alias("family"), "unique_id", "objectid", "EditDate")
        for name, df in current.items()
    ]
    order = [F.col("EditDate").asc_nulls_last(), F.col("objectid").asc()]
    return positions_within_groups(union_by_name(*parts), ["family"], order, "export_position")


def deployment_history(joined_utr: DataFrame) -> DataFrame:
    """Versions of each keyed temperature-string deployment with deployment gaps.

    Versions run from 1 in edit order (missing edit times last, ties by
    objectid), so the last version is the current winner.
    """
    keyed = joined_utr.filter(F.col("unique_id").isNotNull()).select(
        "objectid", "unique_id", "EditDate", "deployment_date"
    ).distinct()
    order = [F.col("EditDate").asc_nulls_last(), F.col("objectid").asc()]
    numbered = positions_within_groups(keyed, ["unique_id"], order, "version")
    prev = numbered.select(
        F.col("unique_id").alias("__k"),
        (F.col("version") + F.lit(1)).alias("__next"),
        F.col("deployment_date").alias("prev_deployment_date"),
    )
    joined = numbered.join(
        prev, (F.col("unique_id") == F.col("__k")) & (F.col("version") == F.col("__next")), "left"
    )
    return joined.select(
        "objectid",
        "unique_id",
        "EditDate",
        "version",
        "deployment_date",
        "prev_deployment_date",
        days_between("prev_deployment_date", "deployment_date").alias("gap_days"),
    )


def top_edited_deployments(joined: Mapping[str, DataFrame], top: int = 10) -> DataFrame:
    """The ``top`` keys with the most joined records per family (ties by key).

    Counting is a grouped aggregate; the ranking window then sees one row
    per key and the per-family limit runs partially before its shuffle.
    """
    parts = []
    for name, df in joined.items():
        counts = df.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(
            F.count(F.lit(1)).alias("records")
        )
        parts.append(counts.select(F.lit(name).alias("family"), "unique_id", "records"))
    w = Window.partitionBy("family").orderBy(F.col("records").desc(), F.col("unique_id").asc())
    ranked = union_by_name(*parts).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("family", F.col("rank").cast("int"), "unique_id", "records")


def heavy_deployment_keys(joined: Mapping[str, DataFrame], threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of a family's joined records.

    Shares are exact: per-key counts are a combining aggregate, and each
    family's total (one row per family) is joined back on the family.
    """
    parts = [
        df.groupBy("unique_id").agg(F.count(F.lit(1)).alias("__n")).select(
            F.lit(name).alias("family"), "unique_id", "__n"
        )
        for name, df in joined.items()
    ]
    counts = union_by_name(*parts)
    totals = counts.groupBy(F.col("family").alias("__f")).agg(F.sum("__n").alias("__total"))
    # One row per family: a bounded broadcast.
    with_total = counts.join(F.broadcast(totals), F.col("family") == F.col("__f"))
    return with_total.select(
        "family", "unique_id", (F.col("__n") / F.col("__total")).alias("share")
    ).filter(F.col("share") >= F.lit(threshold))


def audit_sample(current: Mapping[str, DataFrame], fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each current row enters independently with probability ``fraction``.

    The draw is a hash of the seed, family and key, so the same inputs and
    seed give the same sample whatever the partitioning.
    """
    parts = []
    for name, df in current.items():
        h = F.xxhash64(F.lit(seed), F.lit(name), F.col("unique_id"), F.col("objectid"))
        u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
        parts.append(
            df.filter(u < F.lit(float(fraction))).select(F.lit(name).alias("family"), "unique_id", "objectid")
        )
    return union_by_name(*parts)


def editor_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct records per table, editor and month of last edit."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select("objectid", "Editor", "EditDate").distinct().select(
                F.lit(name).alias("table_name"), "Editor", month_start("EditDate").alias("month"), "objectid"
            )
        )
    return union_by_name(*parts).groupBy("table_name", "Editor", "month").agg(
        F.count(F.lit(1)).alias("records")
    )


def edit_latency(tables: Mapping[str, DataFrame], late_hours: float = 24.0) -> DataFrame:
    """Hours from creation to last edit per table: mean, maximum and late edits."""
    parts = []
    for name, df in tables.items():
        rec = df.filter(F.col("EditDate").isNotNull()).select("objectid", "CreationDate", "EditDate").distinct()
        parts.append(
            rec.select(F.lit(name).alias("table_name"), hours_between("CreationDate", "EditDate").alias("__h"))
        )
    return union_by_name(*parts).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("__h").alias("mean_hours"),
        F.max("__h").alias("max_hours"),
        F.count(F.when(F.col("__h") > F.lit(late_hours), F.lit(1))).alias("late_edits"),
    )
