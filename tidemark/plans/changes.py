"""What differs between two publications of the details tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import multiset_counts, union_by_name
from tidemark.plans.families import FAMILIES


def details_changes(earlier: Mapping[str, DataFrame], newest: Mapping[str, DataFrame]) -> DataFrame:
    """Rows added, removed and unchanged per deployment whose details differ.

    Both take one details table per family. The schedule columns are left out
    of the comparison, as they move with the clock. Repeated rows count as
    often as they occur, and NULL equals NULL; a NULL deployment is one group.
    """
    parts = []
    for name in newest:
        columns = [published for _, published in FAMILIES[name].details]
        rows = multiset_counts(earlier[name].select(*columns), newest[name].select(*columns))
        same = F.least("n_before", "n_after")
        parts.append(
            rows.groupBy(F.lit(name).alias("family"), F.col(columns[0]).alias("deployment")).agg(
                F.sum(F.col("n_after") - same).alias("added"),
                F.sum(F.col("n_before") - same).alias("removed"),
                F.sum(same).alias("unchanged"),
            )
        )
    return union_by_name(*parts).filter("added + removed > 0")
