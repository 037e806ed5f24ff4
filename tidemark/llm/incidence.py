"""Set similarity join as a blocked product of documents by n-grams.

Two sets that are similar enough differ in a bounded number of n-grams, which
follows from their sizes. The n-grams are therefore dealt over one column
block more than that: any two such sets are equal in at least one column
block. Documents that share a column block's content form clusters, and only
within a cluster are rows multiplied, tile by tile, to count what each two of
them have in common.

In a large cluster every document is first compared with the most central one.
Those that are linked to it need no comparison with each other, as they are in
one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import full_sets, in_parts, set_hashes, shingle_sets
from tidemark.operators.components import connected_components

#: N-grams and rows in a row block, and columns multiplied at a time.
BLOCK_GRAMS, BLOCK_ROWS, COLUMNS = 250_000, 1024, 4096
MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Where the size classes begin: similar sets lie in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array([*starts, starts[-1] * 100 // percent + 1, 2**62])


def column_blocks(hashes: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The contents of each set's column blocks as hashes, and the set that each belongs to.

    Every set is cut for its own size class and for the one below, so that
    neighbours meet. Empty blocks would bring all documents together. They are
    left out where enough others remain for the bound to hold.
    """
    n = np.diff(ends, prepend=0)
    starts = size_classes(percent, int(n.max(initial=1)))
    own = np.searchsorted(starts, n, side="right") - 1
    found, owners = [], []
    for below in (0, 1):
        chosen = np.flatnonzero((n > 0) & (own >= below))
        scheme = own[chosen] - below
        # The most that two sets of this class and the next can differ in.
        differ = (starts[scheme + 1] + starts[scheme + 2] - 2) * (100 - percent) // (100 + percent)
        blocks = np.where(differ > 0, differ + 3, 1)
        first = np.cumsum(blocks) - blocks
        wanted = np.zeros(len(n), bool)
        wanted[chosen] = True
        grams = hashes[np.repeat(wanted, n)]
        place = np.repeat(first, n[chosen]) + (_mixed(grams) % np.repeat(blocks, n[chosen]).astype(np.uint64)).astype(np.int64)
        content, filled = np.zeros(int(blocks.sum()), np.uint64), np.zeros(int(blocks.sum()), bool)
        np.add.at(content, place, _mixed(grams + np.uint64(1)))
        filled[place] = True
        owner = np.repeat(np.arange(len(chosen)), blocks)
        few = np.bincount(owner[filled], minlength=len(chosen)) <= differ
        kept = filled | few[owner]
        number = np.arange(len(owner)) - first[owner]
        named = _mixed(content ^ _mixed((scheme[owner] << 32 | number).astype(np.uint64)))
        found.append(named[kept])
        owners.append(chosen[owner[kept]])
    return np.concatenate(found), np.concatenate(owners)


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Which rows are similar, as a square matrix over ``left`` and then ``right``.

    Only pairs across the two are counted if ``right`` is given. A row whose
    n-grams elsewhere in the tile are too few for any link is left out of the
    product, and so is every n-gram that only one row has.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    able = 100 * np.bincount(row[shared], minlength=len(sets)) >= percent * sizes
    use = shared & able[row]
    row, column = row[use], column[use]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    a = len(left)
    overlap = np.zeros((a, len(sets) - a if right is not None else a), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[here], column[here] - low] = 1
        overlap += has[:a] @ (has[a:] if right is not None else has).T
    others = sizes[a:] if right is not None else sizes
    similar = 100 * overlap.astype(np.int64) >= percent * (sizes[:a, None] + others[None, :] - overlap.astype(np.int64))
    if right is None:
        return similar
    whole = np.zeros((len(sets), len(sets)), bool)
    whole[:a, a:], whole[a:, :a] = similar, similar.T
    return whole


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what ``linked`` connects, at most one per row."""
    seen = np.zeros(len(linked), bool)
    for root in range(len(linked)):
        waiting = [] if seen[root] else [root]
        seen[root] = True
        while waiting:
            i = waiting.pop()
            new = np.flatnonzero(linked[i] & ~seen)
            seen[new] = True
            yield from ((i, j) for j in new.tolist())
            waiting.extend(new.tolist())


def _multiply(percent: int):
    """Reads tiles in order and gives their links."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, names, sides = None, ([], []), ([], [])

        def links() -> pd.DataFrame:
            found = []
            if tile and (tile[1] == tile[2] and len(names[0]) > 1 or names[0] and names[1]):
                name = names[0] + names[1]
                linked = linked_pairs(sides[0], None if tile[1] == tile[2] else sides[1], percent)
                found = [(name[i], name[j]) for i, j in spanning_links(linked)]
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        out: list[pd.DataFrame] = []
        for batch in batches:
            columns = [batch[c].tolist() for c in ("cluster", "first", "second", "own", "set_hash", "grams")]
            for cluster, first, second, own, name, grams in zip(*columns, strict=True):
                if (cluster, first, second) != tile:
                    out.append(links())
                    tile, names, sides = (cluster, first, second), ([], []), ([], [])
                names[own != first].append(name)
                sides[own != first].append(np.frombuffer(grams, np.uint64))
            if out:
                yield pd.concat(out)
                out.clear()
        yield links()

    return run


def _near_centre(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for grams, centre in zip(batch["grams"], batch["centre"], strict=True):
                a, b = np.frombuffer(grams, np.uint64), np.frombuffer(centre, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch[["cluster", "set_hash"]].assign(near=near)

    return run


def _tiles(rows: DataFrame) -> DataFrame:
    """Each row once per tile of its cluster: all tiles but those between rows near the centre."""
    share = F.greatest(F.col("n") / BLOCK_GRAMS, F.lit(1 / BLOCK_ROWS))
    blocks_of = lambda chosen: F.coalesce(F.ceil(F.sum(F.when(chosen, share))), F.lit(0)).cast("int")
    sizes = rows.groupBy("cluster").agg(blocks_of(~F.col("near")).alias("apart"), blocks_of(F.col("near")).alias("joined"))
    row = F.xxhash64("set_hash")
    placed = rows.join(sizes.filter("apart > 0"), "cluster").withColumn(
        "own", F.when(F.col("near"), F.col("apart") + F.pmod(row, F.col("joined"))).otherwise(F.pmod(row, F.col("apart"))).cast("int")
    )
    blocks = F.when(F.col("near"), F.col("apart")).otherwise(F.col("apart") + F.col("joined"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.select("cluster", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "set_hash", "grams")


def links_within(product: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of each cluster.

    ``product`` has one row per set: ``cluster``, ``set_hash``, its size ``n``,
    its sorted n-grams ``grams``, and a ``weight`` that is large for central
    sets. A written table, as it is read several times.
    """
    large = product.groupBy("cluster").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("rows"), F.max(F.struct("weight", "set_hash"))["set_hash"].alias("centre_hash"))
    large = large.filter((F.col("size") > BLOCK_GRAMS) | (F.col("rows") > BLOCK_ROWS)).drop("size", "rows")
    centres = product.withColumnsRenamed({"set_hash": "centre_hash", "grams": "centre"}).join(large, ["cluster", "centre_hash"]).select("cluster", "centre_hash", "centre")
    compared = product.join(centres, "cluster").select("cluster", "set_hash", "grams", "centre")
    compared.mapInPandas(_near_centre(percent), "cluster long, set_hash long, near boolean").write.parquet(folder)
    near = product.sparkSession.read.parquet(folder).filter("near")
    known = near.join(centres.select("cluster", "centre_hash"), "cluster").select(F.col("set_hash").alias("a"), F.col("centre_hash").alias("b"))
    tile = ["cluster", "first", "second"]
    tiles = _tiles(product.join(near, ["cluster", "set_hash"], "left").withColumn("near", F.coalesce("near", F.lit(False))))
    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInPandas(_multiply(percent), "a long, b long").union(known)


def similar_sets(docs: DataFrame, folder: str, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; no link is missed.
    ``component_id`` is the smallest ``doc_id`` reachable through links. Words
    are cut at ASCII white space with A-Z in lower case; a text of fewer words
    is one shingle. A NULL, empty or wordless text is linked with nothing, nor
    is a row without an id. Equal texts are one row of the product. Other
    columns are ignored. Working tables go to the new ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for part in in_parts(rows):
                hashes, ends = shingle_sets(rows[part], size)
                names = set_hashes(hashes, ends)
                contents, owner = column_blocks(hashes, ends, percent)
                contents = contents[np.argsort(owner, kind="stable")].view(np.int64)
                cuts = np.cumsum(np.bincount(owner, minlength=len(names)))[:-1]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].array, "n": np.diff(ends, prepend=0), "set_hash": names, "blocks": np.split(contents, cuts)})

    numbered = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    described = numbered.mapInPandas(describe, "doc_id string, n long, set_hash long, blocks array<long>")
    described.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    linkable = sets.filter("n > 0 and doc_id is not null")
    # Equal sets are one row, known by its smallest document.
    linkable.groupBy("set_hash", "n").agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    contents = linkable.select("set_hash", F.explode("blocks").alias("content"))
    met = contents.groupBy("content").agg(F.min("set_hash").alias("least"), F.max("set_hash").alias("most"), F.count(F.lit(1)).alias("times"))
    meetings = contents.join(met.filter("least < most").select("content", "least", "times"), "content")
    meetings.groupBy("set_hash", "least").agg(F.sum("times").alias("weight")).write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")
    clusters = connected_components(meetings.select("set_hash", "least")).select(F.col("node").alias("set_hash"), F.col("component").alias("cluster"))
    weights = meetings.groupBy("set_hash").agg(F.sum("weight").alias("weight"))

    placed = rows.join(clusters, "set_hash").join(weights, "set_hash")
    wanted = placed.select("doc_id").distinct()
    full = full_sets(texts.join(wanted, "doc_id", "left_semi"), size).dropDuplicates(["doc_id", "set_hash"])
    placed.join(full, ["doc_id", "set_hash"]).select("cluster", "set_hash", "n", "weight", "grams").write.parquet(f"{folder}/product")
    product = spark.read.parquet(f"{folder}/product")

    found = connected_components(links_within(product, percent, f"{folder}/near")).withColumnRenamed("node", "set_hash")

    joined = rows.join(found, "set_hash", "left").withColumn("component", F.coalesce("component", "set_hash"))
    least = joined.groupBy("component").agg(F.min("doc_id").alias("__least"))
    of_set = joined.join(least, "component").select("set_hash", "n", "__least")
    result = sets.select("doc_id", "n", "set_hash").join(of_set, ["set_hash", "n"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("__least")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
