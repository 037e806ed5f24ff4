"""Exact nearest vectors by inner product over a pivot-distance index.

Vectors are kept in blocks of one pivot's neighbourhood, sorted by distance to
the pivot. The triangle inequality bounds the distance, and with the norms
the inner product, between a query and anything in such an annulus; blocks
that cannot reach a query's results so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, the vectors with the smallest hashes. They also give each query its first results.
PIVOTS = 64
#: Vectors in a block of the index at most.
BLOCK_ROWS = 2048
#: Queries searched in one pass over the index, which bounds what is broadcast.
QUERIES_AT_ONCE = 20_000
INDEX_FIELDS = "pivot int, nearest double, farthest double, norm double, ids binary, vectors binary"


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are
    left out, and so are rows without an id.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    infinite = F.exists("v", lambda a: a.isNull() | F.isnan(a) | (F.abs(a) == float("inf")))
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("v"))
        .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0))
        .filter(~infinite)
        .select("vec_id", F.transform("v", lambda a: F.floor(a * scale).cast("double")).alias("vector"))
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squared, 0))


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``count`` distinct vectors, the same ones each time."""
    rows = (
        vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
    )
    return np.array([r["vec_id"] for r in rows], np.int64), np.array([r["vector"] for r in rows], np.float64)


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of vectors, each an annulus around its nearest pivot."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = _distances(_matrix(batch["vector"]), pivots)
                yield batch.assign(pivot=apart.argmin(axis=1).astype(np.int32), distance=apart.min(axis=1))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pivot, near in batch.groupby("pivot", sort=True):
                for at in range(0, len(near), BLOCK_ROWS):
                    part = near.iloc[at : at + BLOCK_ROWS]
                    rows = _matrix(part["vector"])
                    yield pd.DataFrame([(
                        pivot,
                        part["distance"].min(),
                        part["distance"].max(),
                        np.sqrt((rows * rows).sum(axis=1).max()),
                        part["vec_id"].to_numpy(np.int64).tobytes(),
                        rows.tobytes(),
                    )], columns=[f.split()[0] for f in INDEX_FIELDS.split(", ")])

    # The id is part of the range key, so that many equal vectors can be dealt to several tasks.
    order = ["pivot", "distance", "vec_id"]
    return (
        vectors.mapInPandas(keyed, "vec_id long, vector array<double>, pivot int, distance double")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(blocks, INDEX_FIELDS)
    )


def _merge(scores: np.ndarray, ids: np.ndarray, more: np.ndarray, more_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of two sets of results per row, ties to the smaller id."""
    scores, ids = np.concatenate([scores, more], axis=1), np.concatenate([ids, more_ids], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(index: DataFrame, pivot_ids: np.ndarray, pivots: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best of each task's blocks for each query: ``query_id``, ``vec_id``, ``score``."""
    context = index.sparkSession.sparkContext
    first = np.where(query_ids[:, None] == pivot_ids[None, :], -np.inf, queries @ pivots.T)
    floor = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), -np.inf)
    sent = context.broadcast((query_ids, queries, _distances(queries, pivots), np.sqrt((queries * queries).sum(axis=1)), floor))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, q, apart, norms, floor = sent.value
        scores, ids = np.full((len(q), k), -np.inf), np.full((len(q), k), np.iinfo(np.int64).max)
        for batch in batches:
            for block in batch.itertuples(index=False):
                r = apart[:, block.pivot]
                gap = np.maximum(0, np.maximum(r - block.farthest, block.nearest - r) - 1e-6)
                # q.x = (|q|^2 + |x|^2 - |q-x|^2) / 2, and never above |q||x|.
                most = np.minimum((norms**2 + block.norm**2 - gap**2) / 2, norms * block.norm) + 1e-3
                near = np.flatnonzero(most >= np.maximum(floor, scores[:, -1]))
                if not len(near):
                    continue
                at = np.frombuffer(block.ids, np.int64)
                rows = np.frombuffer(block.vectors, np.float64).reshape(len(at), -1)
                for part in np.array_split(near, -(-len(near) // 2048)):
                    found = np.where(ids_of[part, None] == at[None, :], -np.inf, q[part] @ rows.T)
                    width = min(k, len(at))
                    # The k-th best score decides; of its ties the smallest ids are wanted.
                    least = np.partition(found, -width, axis=1)[:, -width]
                    row, col = np.nonzero(found >= np.maximum(least, np.maximum(floor[part], scores[part, -1]))[:, None])
                    order = np.lexsort((at[col], -found[row, col], row))
                    row, col = row[order], col[order]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    row, col, place = row[place < k], col[place < k], place[place < k]
                    more, more_ids = np.full((len(part), k), -np.inf), np.full((len(part), k), np.iinfo(np.int64).max)
                    more[row, place], more_ids[row, place] = found[row, col], at[col]
                    scores[part], ids[part] = _merge(scores[part], ids[part], more, more_ids, k)
        row, col = np.nonzero(np.isfinite(scores))
        yield pd.DataFrame({"query_id": ids_of[row], "vec_id": ids[row, col], "score": scores[row, col].astype(np.int64)})

    return index.mapInPandas(scan, "query_id long, vec_id long, score long")


def nearest(embeddings: DataFrame, every: int = 50, k: int = 5, folder: str | None = None) -> DataFrame:
    """The ``k`` largest inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the vectors whose id is divisible by ``every``, candidates all
    vectors but those with the query's own id; ties go to the smaller id. A
    row that repeats another is a candidate of its own. A query id in several
    rows is answered for the smallest vector. ``folder`` takes the index,
    which is otherwise rebuilt for each block of queries.
    """
    vectors = integer_vectors(embeddings)
    pivot_ids, pivots = choose_pivots(vectors)
    empty = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not len(pivots):
        return empty
    index = build_index(vectors, pivots)
    if folder:
        index.write.parquet(folder)
        index = embeddings.sparkSession.read.parquet(folder)
    queries = vectors.filter(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    if folder:
        queries.write.parquet(f"{folder}-queries")
        queries = embeddings.sparkSession.read.parquet(f"{folder}-queries")
    found = None
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    for i in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toPandas()
        if len(part):
            one = search(index, pivot_ids, pivots, part["vec_id"].to_numpy(np.int64), _matrix(part["vector"]), k)
            found = one if found is None else found.union(one)
    if found is None:
        return empty
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
