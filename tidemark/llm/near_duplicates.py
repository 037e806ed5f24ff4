"""Near-duplicate documents by a chosen-path similarity join.

Each document's word shingles give minwise tokens. A tree branches documents
by a few chosen tokens at each level, so that similar documents stay together
on some path while others part. Documents in a small node are compared
exhaustively by their tokens, and independent trees make up for what one tree
misses. Documents that look alike anywhere form clusters, and within these
links are confirmed on the full shingle sets.

Equal sets are one class from the start. A larger node is first read as a
stream in blocks, each with representatives of the blocks before, which finds
most copies cheaply. What that leaves apart is compared in full: very large
nodes branch further while that saves work, and then every pair of a node's
blocks is a piece of work of its own, so no node has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bounds import broadcast_if_small
from tidemark.llm.incidence import links_within, spanning_links
from tidemark.llm.shingles import full_sets, in_parts, set_hashes, shingle_sets
from tidemark.operators.components import connected_components

#: Two branches at each of two levels keep a pair of similarity 0.8 together in one tree
#: with probability 0.946, in one of four trees with 0.99999.
TREES, BRANCHES = 4, 2
PATHS = TREES * BRANCHES**2
TOKENS = 128
#: Documents of a node compared at a time, and representatives kept from earlier blocks.
LEAF, LEADERS = 256, 32
#: Documents in each of two blocks whose pairs are compared in full, and in a node that need not branch further.
BLOCK, WHOLE = 1024, 8192
#: Documents of one block that are compared with another at a time.
STRETCH = 128
#: Estimates from ``TOKENS`` tokens are within this of the similarity in all but a few of a million pairs.
MARGIN = 0.16
MAX_BROADCAST_NODES = 1_000_000
MULTIPLIERS = np.random.default_rng(20_250_102).integers(0, 2**63, TOKENS + PATHS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SET_FIELDS = "doc_id long, n long, set_hash long, nodes array<long>, next array<int>, sketch binary"


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per row its set's size and hash, its tree nodes, and a sketch of its minwise tokens."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_parts(texts):
                hashes, ends = shingle_sets(texts[part], size)
                n = np.diff(ends, prepend=0)
                full = np.flatnonzero(n)
                tokens = np.zeros((len(n), TOKENS + PATHS), np.uint64)
                if len(full):
                    for i, m in enumerate(MULTIPLIERS):
                        tokens[full, i] = np.minimum.reduceat(hashes * m >> np.uint64(32), (ends - n)[full])
                nodes = np.empty((len(n), PATHS), np.uint64)
                for path in range(PATHS):
                    # The first token is shared by the two paths of a branch.
                    top, below = TREES * BRANCHES + path // BRANCHES, TOKENS + path
                    nodes[:, path] = ((tokens[:, top] << np.uint64(32) | tokens[:, below]) + np.uint64(path)) * MULTIPLIERS[1]
                # Each path orders a large node by a token of its own, so that what one order parts another keeps together.
                following = tokens[:, 2 * PATHS : 3 * PATHS].astype(np.uint32).view(np.int32)
                nibbles = (tokens[:, :TOKENS] & np.uint64(15)).astype(np.uint8)
                sketches = nibbles[:, 0::2] << 4 | nibbles[:, 1::2]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].astype("Int64").array,
                    "n": n,
                    "set_hash": set_hashes(hashes, ends),
                    "nodes": list(nodes.view(np.int64)),
                    "next": list(following),
                    "sketch": [s.tobytes() for s in sketches],
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(describe, SET_FIELDS)


def _labels(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix of links reaches."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(label)).min(axis=1)
        least = np.minimum(least, label)[np.minimum(least, label)]
        if (least == label).all():
            return label
        label = least


def _unpacked(sketches: list[bytes]) -> np.ndarray:
    """One row for each token, one column for each sketch."""
    packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1).T
    return np.concatenate([packed >> 4, packed & 15])


def _alike(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    same = np.zeros((left.shape[1], right.shape[1]), np.uint8)
    for a, b in zip(left, right, strict=True):
        same += a[:, None] == b[None, :]
    # Unequal tokens share their last four bits in one case of sixteen.
    return (same / TOKENS - 1 / 16) * 16 / 15 >= least


def _candidates(least: float):
    """Streams nodes in order and ties documents that look alike to one of them, with how many each resembles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        leaders: list[tuple] = []
        out: list[tuple[int, int, int]] = []
        node = token = None

        def compare() -> None:
            rows = leaders + held
            if len(rows) > 1:
                sketches = _unpacked([r[1] for r in rows])
                alike = _alike(sketches, sketches, least)
                label, resembled = _labels(alike), alike.sum(axis=1)
                out.extend((rows[i][0], rows[label[i]][0], int(resembled[i])) for i in np.flatnonzero(resembled > 1).tolist())
                firsts = [rows[i] for i in np.unique(label)]
            else:
                firsts = rows
            leaders[:] = firsts[:LEADERS]
            held.clear()

        for batch in batches:
            columns = [batch[c].tolist() for c in ("node", "next", "doc_id", "sketch")]
            for at, following, doc_id, sketch in zip(*columns, strict=True):
                # Documents with the same next token stay in one block unless they alone fill half of it.
                if at != node or len(held) >= LEAF or (following != token and len(held) >= LEAF // 2):
                    compare()
                    if at != node:
                        leaders.clear()
                        node = at
                token = following
                held.append((doc_id, sketch))
            if out:
                yield pd.DataFrame(out, columns=["a", "b", "weight"])
                out.clear()
        compare()
        yield pd.DataFrame(out, columns=["a", "b", "weight"])

    return run


def _members_apart(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their sizes ``n``, without those whose documents are all linked already."""
    sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    return nodes.join(broadcast_if_small(sizes.filter("least < most").select("node", "n"), MAX_BROADCAST_NODES), "node")


def _branched(nodes: DataFrame, folder: str, whole: int) -> DataFrame:
    """``nodes`` with those above ``whole`` documents replaced by their branches, as long as that saves comparisons."""
    spark, done, level = nodes.sparkSession, [], 0
    columns = ["node", "n", "doc_id", "sketch", "component"]
    _members_apart(nodes).select(*columns).write.parquet(f"{folder}/0")
    while True:
        current = spark.read.parquet(f"{folder}/{level}")
        large = current.filter(F.col("n") > whole)
        if large.isEmpty():
            break
        level += 1
        branches = large.withColumnsRenamed({"node": "above", "n": "of"}).withColumn("branch", F.explode(F.array(*map(F.lit, range(BRANCHES)))))
        # Each hexadecimal digit of a sketch is one token's.
        token = F.substring(F.hex("sketch"), F.pmod(F.xxhash64("above", "branch"), F.lit(TOKENS)).cast("int") + 1, F.lit(1))
        branches = _members_apart(branches.withColumn("node", F.xxhash64("above", "branch", token)))
        branches.write.parquet(f"{folder}/{level}-tried")
        branches = spark.read.parquet(f"{folder}/{level}-tried")
        # Summed over its documents, a node's size is the number of its comparisons.
        stay = branches.groupBy("above", "of").agg(F.sum("n").alias("work")).filter("work > 0.9 * of * of").select("above")
        stay = broadcast_if_small(stay, MAX_BROADCAST_NODES)
        done += [current.filter(F.col("n") <= whole), large.join(stay, large["node"] == stay["above"], "left_semi")]
        branches.join(stay, "above", "left_anti").select(*columns).write.parquet(f"{folder}/{level}")
    for part in done:
        current = current.unionByName(part)
    return current


def _pairs_of_blocks(nodes: DataFrame, block: int) -> DataFrame:
    """Every document once for each block of its node, so that each two blocks meet as ``first`` and ``second``."""
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = nodes.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return own.select("node", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "doc_id", "sketch", "component")


def _candidates_apart(least: float):
    """Compares two blocks in full and ties documents that look alike but are in different components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: tuple[list, list] = ([], [])
        pair = None

        def compare() -> Iterator[pd.DataFrame]:
            left, right = blocks if pair and pair[1] != pair[2] else (blocks[0], blocks[0])
            if not left or not right:
                return
            sketches = [_unpacked([r[1] for r in rows]) for rows in (left, right)]
            components = [np.array([r[2] for r in rows]) for rows in (left, right)]
            for a in range(0, len(left), STRETCH):
                alike = _alike(sketches[0][:, a : a + STRETCH], sketches[1], least)
                alike &= components[0][a : a + STRETCH, None] != components[1][None, :]
                rows, columns = np.flatnonzero(alike.any(axis=1)), np.flatnonzero(alike.any(axis=0))
                linked = np.zeros((len(rows) + len(columns),) * 2, bool)
                linked[: len(rows), len(rows) :] = alike[np.ix_(rows, columns)]
                linked |= linked.T
                ids = [left[a + i][0] for i in rows] + [right[i][0] for i in columns]
                yield pd.DataFrame([(ids[i], ids[j], 1) for i, j in spanning_links(linked)], columns=["a", "b", "weight"], dtype="int64")

        for batch in batches:
            columns = [batch[c].tolist() for c in ("node", "first", "second", "own", "doc_id", "sketch", "component")]
            for node, first, second, own, *row in zip(*columns, strict=True):
                if (node, first, second) != pair:
                    yield from compare()
                    pair, blocks = (node, first, second), ([], [])
                blocks[own != first].append(tuple(row))
        yield from compare()

    return run


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 80, block: int = BLOCK, whole: int = WHOLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest ``doc_id`` reachable through links, and the row with that id is
    ``kept``. A NULL or wordless text is linked with nothing, nor is a row
    without an id; both are kept. Rows that share an id are one document.
    Nodes above ``whole`` documents branch further, and are compared in blocks
    of about ``block``. Intermediate tables are written to the new ``folder``.
    """
    spark = docs.sparkSession
    document_sets(docs, size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    linkable = sets.filter("n > 0 and doc_id is not null")
    # Equal sets are one class, known by its smallest id.
    (
        linkable.groupBy("set_hash", "n").agg(F.min("doc_id").alias("doc_id"), F.any_value("nodes").alias("nodes"), F.any_value("next").alias("next"), F.any_value("sketch").alias("sketch"))
        .write.parquet(f"{folder}/classes")
    )
    classes = spark.read.parquet(f"{folder}/classes")
    nodes = classes.select("doc_id", "sketch", F.inline(F.arrays_zip("nodes", "next")).alias("node", "next"))
    nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LEAF).select("node").write.parquet(f"{folder}/large")
    large = broadcast_if_small(spark.read.parquet(f"{folder}/large").withColumn("large", F.lit(True)), MAX_BROADCAST_NODES)
    order = ["node", "next", "place"]
    (
        # Ranges can cut a large node, which a hash cannot; the documents of a small one have equal keys and stay together.
        nodes.join(large, "node", "left")
        .withColumn("next", F.when(F.col("large"), F.col("next")).otherwise(0))
        .withColumn("place", F.when(F.col("large"), F.col("doc_id")).otherwise(0))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("node", "next", "doc_id", "sketch")
        .mapInPandas(_candidates(percent / 100 - MARGIN), "a long, b long, weight long")
        .groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        .write.parquet(f"{folder}/candidates")
    )

    candidates = spark.read.parquet(f"{folder}/candidates")
    clusters = connected_components(candidates.select("a", "b"))
    if not large.isEmpty():
        rest = nodes.join(large, "node", "left_semi").join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        rest = rest.select("node", "doc_id", "sketch", F.coalesce("component", "doc_id").alias("component"))
        pair = ["node", "first", "second"]
        (
            _pairs_of_blocks(_branched(rest, f"{folder}/branches", whole), block)
            .repartition(*pair).sortWithinPartitions(*pair)
            .mapInPandas(_candidates_apart(percent / 100 - MARGIN), "a long, b long, weight long")
            .distinct()
            .write.parquet(f"{folder}/apart")
        )
        apart = spark.read.parquet(f"{folder}/apart").select("a", "b")
        if not apart.isEmpty():
            clusters = connected_components(clusters.select(F.col("node").alias("a"), F.col("component").alias("b")).union(apart))

    # Each candidate is confirmed once, within its cluster, however many nodes it was found in.
    weights = candidates.groupBy(F.col("a").alias("doc_id")).agg(F.sum("weight").alias("weight"))
    placed = classes.select("doc_id", "set_hash", "n").join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    placed = placed.join(weights, "doc_id", "left").fillna({"weight": 0})
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    full = full_sets(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), size).dropDuplicates(["doc_id", "set_hash"])
    placed.join(full, ["doc_id", "set_hash"]).select("cluster", "set_hash", "n", "weight", "grams").write.parquet(f"{folder}/product")
    links = links_within(spark.read.parquet(f"{folder}/product"), percent, f"{folder}/near")
    for end in ("a", "b"):
        named = classes.select(F.col("set_hash").alias(end), F.col("doc_id").alias(f"doc_{end}"))
        links = links.join(named, end)
    found = connected_components(links.select("doc_a", "doc_b"))
    of_class = classes.select("set_hash", "n", F.col("doc_id").alias("__first"))
    of_class = of_class.join(found, of_class["__first"] == found["node"], "left").select(
        "set_hash", "n", F.coalesce("component", "__first").alias("__component")
    )
    # A row that shares its id with a linked one follows it.
    joined = sets.select("doc_id", "n", "set_hash").join(of_class, ["set_hash", "n"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("__component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
