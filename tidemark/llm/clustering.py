"""Exact centroid clustering that skips most distances by geometric bounds.

Every vector keeps a lower bound on its distance to all centroids but its own.
When centroids move, the bound is loosened by less than the whole drift: seen
from the middle of a centroid's move, all vectors of a cluster lie in a cone
around their own centroid, and only the part of the move that points into the
cone can bring the moved centroid closer to them. A vector nearer to its own
centroid than its bound keeps its cluster; the others are compared with every
centroid. Distances are whole numbers, so the result does not depend on the
bounds or on how the data is split.

Vectors lie in blocks. A round reads them where they are and exchanges only a
few bytes of state per vector, and one sum per centroid and task.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, and bytes of vectors in a partition.
BLOCK, PARTITION_BYTES = 2048, 64_000_000
#: Larger components would overflow the whole-number distances.
LARGEST = 2**27
STATE_FIELDS = "block long, cluster binary, lower binary, sums binary, radius binary"


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Rows whose ``embedding`` has exactly ``dims`` finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.size("embedding") == dims) & F.forall("embedding", finite)
    return vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def _whole(rows: list) -> np.ndarray:
    x = np.floor(256 * np.stack(rows))
    if np.abs(x).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // 256} of zero")
    return x.astype(np.int64)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Whole-number squared distances of each row of ``x`` to each centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    # Products of doubles are exact and faster as long as their sums stay below 2**53.
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)).astype(np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    ``radius`` is the largest distance of a cluster's vectors to its old
    centroid. For a vector ``x`` and a centroid that moved by ``d``, its
    distance shrinks by at most ``d`` times the cosine of the angle, at the
    middle of the move, between the move and ``x``.
    """
    moves, middles = (new - old).astype(float), (new + old) / 2
    length = np.linalg.norm(moves, axis=1)
    away = old[:, None, :] - middles[None, :, :]
    distance = np.linalg.norm(away, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijd,jd->ij", away, moves) / (distance * length), -1, 1))
        widest = np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
    inside = radius[:, None] >= distance
    share = np.where(inside | ~np.isfinite(angle), 1.0, np.cos(np.clip(angle - widest, 0, np.pi / 2)))
    nearer = np.where(length > 0, length * share, 0.0)
    np.fill_diagonal(nearer, 0.0)
    return nearer.max(axis=1) * (1 + 1e-9) + 1e-6


def _write_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                ids = part["vec_id"]
                row = (next(number), len(part), ids.fillna("0").astype(np.int64).to_numpy().tobytes(), ids.isna().to_numpy().tobytes(), _whole(part["embedding"].tolist()).astype(np.int32).tobytes())
                yield pd.DataFrame([row], columns=["block", "n", "ids", "missing", "data"])

    rows = vectors.withColumn("vec_id", F.col("vec_id").cast("string"))
    rows.mapInPandas(pack, "block long, n long, ids binary, missing binary, data binary").write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _nearest(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray | None, lower: np.ndarray | None):
    """Cluster, squared distance and lower bound of each row, scanning only where the bound leaves a doubt."""
    if cluster is None:
        cluster, lower = np.zeros(len(x), np.int32), np.full(len(x), -np.inf)
    cluster, lower = cluster.copy(), lower.copy()
    step = x - centroids[cluster]
    own = (step * step).sum(axis=1)
    doubt = np.flatnonzero(~(np.sqrt(own) * (1 + 1e-9) + 1e-6 < lower))
    if len(doubt):
        all_of_them = squared_distances(x[doubt], centroids)
        cluster[doubt] = all_of_them.argmin(axis=1)
        own[doubt] = all_of_them.min(axis=1)
        others = np.sort(all_of_them, axis=1)[:, 1] if len(centroids) > 1 else np.inf
        lower[doubt] = np.sqrt(others)
    return cluster, own, lower


def _assign(centroids: np.ndarray, loosened: np.ndarray, final: bool):
    k, dims = centroids.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, radius = np.zeros((k, dims + 1), np.int64), np.zeros(k)
        for batch in batches:
            for row in batch.itertuples(index=False):
                x = np.frombuffer(row.data, np.int32).reshape(row.n, dims).astype(np.int64)
                before = None if row.cluster is None else np.frombuffer(row.cluster, np.int32)
                lower = None if before is None else np.frombuffer(row.lower, np.float64) - loosened[before]
                cluster, own, lower = _nearest(x, centroids, before, lower)
                if final:
                    ids = pd.arrays.IntegerArray(np.frombuffer(row.ids, np.int64).copy(), np.frombuffer(row.missing, bool).copy())
                    yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": own})
                    continue
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                sums[present, :dims] += np.add.reduceat(x[order], first)
                sums[:, dims] += np.bincount(cluster, minlength=k)
                radius[present] = np.maximum(radius[present], np.sqrt(np.maximum.reduceat(own[order], first)))
                yield pd.DataFrame({"block": [row.block], "cluster": [cluster.tobytes()], "lower": [lower.tobytes()], "sums": [None], "radius": [None]})
        if not final:
            yield pd.DataFrame({"block": [None], "cluster": [None], "lower": [None], "sums": [sums.tobytes()], "radius": [radius.tobytes()]})

    return run


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the sums of several tasks and keeps the largest radii."""
    sums = radius = None
    for batch in batches:
        for row in batch.itertuples(index=False):
            more, wide = np.frombuffer(row.sums, np.int64), np.frombuffer(row.radius, np.float64)
            sums, radius = (more, wide) if sums is None else (sums + more, np.maximum(radius, wide))
    if sums is not None:
        yield pd.DataFrame({"sums": [sums.tobytes()], "radius": [radius.tobytes()]})


def cluster_vectors(vectors: DataFrame, folder: str, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    Components become whole numbers, ``floor(256 * x)``. The first centroids
    are the ``k`` vectors whose ids have the smallest SHA-256 under ``seed``.
    Each round assigns every vector to the nearest centroid (the smaller
    number on ties) and moves each centroid to the floor of its vectors' mean;
    one without vectors stays. Vectors that are NULL, of another length or not
    finite take no part, nor does an empty table. A vector without an id is
    clustered but starts no centroid; repeated rows count as often as they
    occur. Other columns are ignored. Working tables go to the new ``folder``.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, dims)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.filter(F.col("vec_id").isNotNull()).orderBy(order, "embedding").limit(k).collect()
    if not starts:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _whole([r["embedding"] for r in starts])
    blocks = _write_blocks(usable, f"{folder}/blocks")
    size = (blocks.agg(F.sum("n")).first()[0] or 0) * dims * 4
    parts = max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    # Kept on the executors' disks in the partitions that the state is joined in; lost ones are read again.
    blocks = blocks.repartition(parts, "block").persist(StorageLevel.DISK_ONLY)
    nothing = F.lit(None).cast("binary")
    state, loosened = blocks.withColumns({"cluster": nothing, "lower": nothing}), np.zeros(len(centroids))
    for number in range(rounds):
        state.mapInPandas(_assign(centroids, loosened, False), STATE_FIELDS).write.parquet(f"{folder}/round-{number}")
        written = spark.read.parquet(f"{folder}/round-{number}")
        # One row per task, added up in two steps.
        totals = written.filter("block is null").select("sums", "radius")
        for at_once in (int(parts**0.5), 1):
            totals = totals.repartition(at_once).mapInPandas(_added, "sums binary, radius binary")
        total = totals.first()
        sums = np.frombuffer(total["sums"], np.int64).reshape(len(centroids), -1)
        radius = np.frombuffer(total["radius"], np.float64)
        moved = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
        loosened, centroids = loosening(centroids, moved, radius), moved
        state = blocks.join(written.filter("block is not null").select("block", "cluster", "lower"), "block")
    state.mapInPandas(_assign(centroids, loosened, True), "vec_id long, cluster int, distance long").write.parquet(f"{folder}/clustered")
    blocks.unpersist()
    clustered = spark.read.parquet(f"{folder}/clustered")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row per centroid.
    described = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    described = described.crossJoin(F.broadcast(clustered.agg(F.sum("distance").alias("inertia"))))
    return clustered.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
