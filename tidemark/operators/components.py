"""Connected components of large graphs.

Each round lets every node link its larger neighbours to its smallest one
(large star), then its smaller neighbours too (small star). Both keep the
components as they are and shorten all paths at once, so the number of rounds
grows with the logarithm of the longest path, whatever the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``(a, b)`` edges with ``a > b``."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        linked = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        linked = edges.join(least, "a").select("b", "m").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        linked = linked.union(least.select("a", F.col("m").alias("b")))
    return linked.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of each linked node.

    ``edges`` has two columns of one ordered type, in either direction. Edges
    with a NULL end and loops are ignored; nodes without an edge to another
    are not returned. Every round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    x, y = edges.columns
    current = (
        edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"), (F.col(x) != F.col(y)).alias("real"))
        .filter("real").select("a", "b").distinct().checkpoint()
    )
    seen = None
    while True:
        current = _star(_star(current, larger=True), larger=False).checkpoint()
        # Finished stars are left unchanged, so equal sums mean that all are finished.
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
