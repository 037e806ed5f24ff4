"""Table-generic relational building blocks.

These take and return DataFrames and know nothing about moorings. They are
expressed with DataFrame operators so Catalyst can prune columns, push
filters into the scans and choose join strategies from runtime statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.schemas import AUDIT_COLUMNS
from tidemark.sources.workspace import ensure_checkpoint_dir


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns``; unlike ``DataFrame.drop``, a missing name is an error."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def project(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``(source, output)`` pairs in order; a source may repeat."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def attach_parent(
    child: DataFrame,
    parent: DataFrame,
    child_key: str,
    parent_key: str,
    keep_from_child: Sequence[str] = AUDIT_COLUMNS,
) -> DataFrame:
    """Inner-join each child row to every parent row whose key equals its own.

    The child's ``keep_from_child`` columns (the audit columns by default)
    keep their plain names and the parent's copies are dropped. Any other
    name on both sides becomes ``<name>_x`` (child) and ``<name>_y``
    (parent). NULL keys never match. Orphans and childless parents vanish.

    No broadcast is forced: parents grow with the data, so the planner picks
    a broadcast only when runtime statistics put the parent under the
    threshold, and a sort-merge join otherwise.
    """
    c, p = child.alias("_child"), parent.alias("_parent")
    shared = set(child.columns) & set(parent.columns)
    keep = set(keep_from_child)
    cols: list[Column] = []
    for name in child.columns:
        if name in shared and name not in keep:
            cols.append(F.col(f"_child.{name}").alias(f"{name}_x"))
        else:
            cols.append(F.col(f"_child.{name}"))
    for name in parent.columns:
        if name in keep and name in shared:
            continue
        if name in shared:
            cols.append(F.col(f"_parent.{name}").alias(f"{name}_y"))
        else:
            cols.append(F.col(f"_parent.{name}"))
    joined = c.join(p, F.col(f"_child.{child_key}") == F.col(f"_parent.{parent_key}"), "inner")
    return joined.select(*cols)


def recency_order(edit_col: str = "EditDate", tie_col: str = "objectid") -> list[Column]:
    """Newest first: a missing edit time beats every value, ties to the larger id."""
    return [F.col(edit_col).desc_nulls_first(), F.col(tie_col).desc()]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
    null_keys: str = "keep",
) -> DataFrame:
    """Keep the whole first row per key in ``order`` (a grouped top-1).

    NULL keys form one group (``null_keys='keep'``) or are removed first
    (``'drop'``). The winning row is taken whole; nothing is filled in from
    older rows. The ``row_number() == 1`` filter lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    one row per key: a key holding a third of all rows costs no more shuffle
    than any other.
    """
    if null_keys not in ("keep", "drop"):
        raise ValueError("null_keys must be 'keep' or 'drop'")
    if null_keys == "drop":
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.filter(cond)
    order = list(order) if order is not None else recency_order()
    w = Window.partitionBy(*keys).orderBy(*order)
    rank_col = "__rank"
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def id_sets(ids: DataFrame, column: str = "objectid") -> DataFrame:
    """The whole numbers of ``column`` as bitmaps: ``__set`` and its 4 KB of ``__bits``.

    A set covers 32,768 neighbouring ids, so the ids of a table that are
    numbered in turn take one bit each. A NULL id counts as 0.
    """
    numbered = ids.select(F.coalesce(column, F.lit(0)).cast("long").alias("__id"))
    placed = numbered.select(F.bitmap_bucket_number("__id").alias("__set"), F.bitmap_bit_position("__id").alias("__at"))
    # Ids travel one by one, not as a mostly empty bitmap from every task.
    return placed.repartition("__set").groupBy("__set").agg(F.bitmap_construct_agg("__at").alias("__bits"))


def in_id_sets(df: DataFrame, sets: DataFrame, column: str = "objectid", how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is in ``sets`` (see :func:`id_sets`), or with ``left_anti`` all others.

    The sets are sent to every executor, so ``df`` is not shuffled.
    """
    number = F.coalesce(column, F.lit(0)).cast("long")
    at = F.bitmap_bit_position(number).cast("int")
    octet = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", octet, at % 8).bitwiseAND(F.lit(1)) == 1
    return df.join(F.broadcast(sets), (F.bitmap_bucket_number(number) == F.col("__set")) & is_set, how)


def union_by_name(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Append rows, aligning columns by name and keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def accumulate_list(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` rows into a published list: a whole-row set union.

    Nothing is updated or deleted; NULL equals NULL. Applying it again with
    the same ``new`` rows changes nothing.
    """
    return prior.unionByName(new.select(*prior.columns)).distinct()


def distinct_first_seen(
    df: DataFrame, columns: Sequence[str], order: Sequence[str], position: str = "position"
) -> DataFrame:
    """Distinct rows of ``columns`` numbered 1..n by their first occurrence.

    ``order`` must give every input row a distinct sort value. The minimum is
    a partial-then-final aggregate, so repeated rows are combined on the map
    side; numbering the distinct rows uses :func:`positions_within_groups`.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    firsts = df.groupBy(*columns).agg(first)
    hidden = [f"__o{i}" for i in range(len(order))]
    ordered = firsts.select(*columns, *[F.col(f"__first.{c}").alias(h) for c, h in zip(order, hidden)])
    return positions_within_groups(ordered, [], [F.col(h) for h in hidden], position).drop(*hidden)


def null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def positions_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number rows 1..n within each group in ``order``, without a per-group task.

    Rows are range-partitioned on ``(groups, order)`` and sorted inside each
    range, so a group holding most of the rows is spread over many tasks. A
    row's position is its index inside its range plus the rows of its group
    in earlier ranges; only one count per (range, group) passes through the
    small offset window. The ranged rows are checkpointed first so that the
    counted rows and the numbered rows are the same rows. ``order`` must be a
    total order within each group; NULL groups are one group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    stats = ranged.groupBy("__pid", *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    earlier = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    if groups:
        s = stats.select(
            F.col("__pid").alias("__pid_r"),
            "__first",
            "__offset",
            *[F.col(g).alias(f"__s_{g}") for g in groups],
        )
        cond = F.col("__pid") == F.col("__pid_r")
        for g in groups:
            cond = cond & F.col(g).eqNullSafe(F.col(f"__s_{g}"))
        joined = ranged.join(s, cond).drop("__pid_r", *[f"__s_{g}" for g in groups])
    else:
        # At most one row per range partition: a bounded broadcast.
        joined = ranged.join(F.broadcast(stats.select("__pid", "__first", "__offset")), "__pid")
    position = F.col("__offset") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop("__pid", "__mid", "__first", "__offset", "__n")


def running_in_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Running totals and last seen values within each group, without a per-group task.

    Adds to every row the sum of each ``totals`` column over the rows of its
    group up to and including it, and the last non-NULL value of each
    ``latest`` column over the rows before it. Rows are range-partitioned on
    ``(groups, order)``, so a group holding most of the rows is spread over
    many tasks; only one summary per (range, group) is carried from range to
    range. ``order`` must be a total order within each group. Rows with a NULL
    group are left out.
    """
    totals, latest = dict(totals or {}), dict(latest or {})
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(g) for g in groups] + list(order)
    hidden = {f"__t_{n}": c for n, c in totals.items()}
    hidden |= {f"__l_{n}": F.when(c.isNotNull(), F.struct(c.alias("v"))) for n, c in latest.items()}
    ranged = (
        df.dropna(subset=list(groups))
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id(), **hidden})
    ).checkpoint(eager=True)
    local = Window.partitionBy("__pid", *groups).orderBy("__mid")
    upto, before = local.rowsBetween(Window.unboundedPreceding, 0), local.rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumns(
        {f"__t_{n}": F.sum(f"__t_{n}").over(upto) for n in totals}
        | {f"__l_{n}": F.last(f"__l_{n}", ignorenulls=True).over(before) for n in latest}
    )
    summaries = ranged.groupBy("__pid", *groups).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(f"__t_{n}").alias(f"__s_{n}") for n in totals],
        *[F.max_by(f"__l_{n}", F.when(F.col(f"__l_{n}").isNotNull(), F.col("__mid"))).alias(f"__s_{n}") for n in latest],
    )
    earlier = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        "__pid",
        *groups,
        *[F.coalesce(F.sum(f"__s_{n}").over(earlier), F.lit(0)).alias(f"__c_{n}") for n in totals],
        *[F.last(f"__s_{n}", ignorenulls=True).over(earlier).alias(f"__c_{n}") for n in latest],
    )
    return rows.join(carried, ["__pid", *groups]).select(
        *df.columns,
        *[(F.col(f"__t_{n}") + F.col(f"__c_{n}")).alias(n) for n in totals],
        *[F.coalesce(f"__l_{n}", f"__c_{n}")["v"].alias(n) for n in latest],
    )


def multiset_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of two tables with how often it occurs in ``before`` and in ``after``.

    Whole rows are compared, NULL equal to NULL. The counts combine before the
    shuffle, so a row repeated many times costs no more than any other.
    """
    sides = before.withColumns({"__b": F.lit(1), "__a": F.lit(0)}).unionByName(
        after.select(*before.columns).withColumns({"__b": F.lit(0), "__a": F.lit(1)})
    )
    return sides.groupBy(*before.columns).agg(F.sum("__b").alias("n_before"), F.sum("__a").alias("n_after"))
