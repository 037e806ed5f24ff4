"""Pick-list entries that the survey form can never offer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import union_by_name

# Each list hangs under another one; the sites list is the top.
PARENT_LISTS = {
    "utr_service_groups": "sites",
    "gtp_service_groups": "sites",
    "ct_service_groups": "sites",
    "adcp_deployments": "sites",
    "utr_deployments": "utr_service_groups",
    "gtp_deployments": "gtp_service_groups",
    "ct_deployments": "ct_service_groups",
}


def unreachable_entries(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Entries whose parent is missing, or is itself never offered.

    The form offers an entry only below its parent, so an entry under an
    unreachable group is unreachable too. ``reason`` tells a NULL parent
    (``no_parent``) from one that no reachable entry is named like
    (``parent_not_offered``). Each distinct entry is listed once.
    """
    offered = {"sites": lists["sites"].select("name").distinct()}
    out = []
    for name, above in PARENT_LISTS.items():
        third = lists[name].columns[2]
        entries = lists[name].select("name", "label", F.col(third).alias("parent")).distinct()
        parents = offered[above].select(F.col("name").alias("__offered"))
        matches = F.col("parent") == F.col("__offered")
        offered[name] = entries.join(parents, matches, "left_semi").select("name").distinct()
        reason = F.when(F.col("parent").isNull(), "no_parent").otherwise("parent_not_offered")
        out.append(
            entries.join(parents, matches, "left_anti").select(
                F.lit(name).alias("list_name"), "name", "label", "parent", reason.alias("reason")
            )
        )
    return union_by_name(*out)
