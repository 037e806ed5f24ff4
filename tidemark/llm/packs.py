"""Texts in packs, and the exchange that finds what they have in common.

Documents are first written in packs of some megabytes, so that every later
step is vector arithmetic over a pack and Spark shuffles few, large rows. A
pack is cut into pieces that go to buckets by content; each bucket finds
repeated content among its pieces and answers every pack with the ranges to
remove. A pack sends equal pieces once, so no bucket gets more of a common
passage than there are packs. Packs first tell the buckets only the keys of
their pieces. The buckets answer which keys other pieces have too, as no other
piece needs to be sent, and which keys are crowded, as their pieces have to be
keyed more finely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a pack; a longer document has a pack of its own.
PACK_BYTES = 3_000_000
#: Text whose pieces share a bucket, on average.
BUCKET_BYTES = 12_000_000
#: Different pieces that may share a key; the windows of more are keyed by all their content.
CROWD = 50_000
PACK_FIELDS = "pack long, n_bytes long, doc_ids array<bigint>, lengths array<bigint>, data binary, others array<string>"
RUN_FIELDS = "bucket int, pack long, data binary"
ANSWER_FIELDS = "pack long, ranges binary"

_rng = np.random.default_rng(20_250_101)
#: Random odd values for bytes, and the base of the rolling hash with its inverse.
BYTE_VALUES = _rng.integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int, inverse: bool = False) -> np.ndarray:
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, PACK_BYTES + 100_000), pow(BASE, -1, 2**64) if inverse else BASE, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps)
    return _powers[inverse][:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values)), out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans from ``start`` to ``end``; equal content has equal hashes."""
    x = (running[end] - running[start]) * _power(len(running), inverse=True)[start]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    if len(x) < width:
        return x[:0]
    reach, step = x, 1
    while 2 * step <= width:
        reach, step = np.minimum(reach[:-step], reach[step:]), 2 * step
    return np.minimum(reach[: len(x) - width + 1], reach[width - step : len(x) - step + 1])


def stretches(at: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of each run of consecutive positions with one key, and the runs' lengths."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1])]))
    return first, np.diff(np.append(first, len(at)))


def squeeze(*parts: np.ndarray | bytes) -> bytes:
    """Arrays and bytes in one compressed value."""
    raw = [p if isinstance(p, bytes) else p.tobytes() for p in parts]
    return zstandard.ZstdCompressor(level=5).compress(np.array([len(r) for r in raw], np.int64).tobytes() + b"".join(raw))


def unsqueeze(data: bytes, parts: int) -> list[memoryview]:
    raw = memoryview(zstandard.ZstdDecompressor().decompress(data))
    ends = 8 * parts + np.cumsum(np.frombuffer(raw, np.int64, parts))
    return [raw[a:b] for a, b in zip([8 * parts, *ends[:-1]], ends, strict=True)]


class Pack(NamedTuple):
    pack: int
    doc_ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    others: list[str | None]

    @classmethod
    def of(cls, row: object) -> Pack:
        """``data`` has the documents' bytes, each followed by a line feed that ``ends`` counts."""
        # Ids come as floats if one is missing; a missing id counts as larger than all.
        ids = np.array([np.iinfo(np.int64).max if i is None or i != i else int(i) for i in row.doc_ids], np.int64)
        return cls(row.pack, ids, np.cumsum(row.lengths, dtype=np.int64), np.frombuffer(unsqueeze(row.data, 1)[0], np.uint8), getattr(row, "others", None))


def write_packs(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as packs, written to a new ``folder`` and read back.

    A string column ``others`` travels with each document, if there is one.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, ids, others, size = TaskContext.get().partitionId() << 32, [], [], [], 0

        def close() -> pd.DataFrame:
            row = (number, size, list(ids), [len(h) for h in held], squeeze(b"".join(held)), list(others))
            return pd.DataFrame([row], columns=["pack", "n_bytes", "doc_ids", "lengths", "data", "others"])

        for batch in batches:
            for doc_id, text, other in zip(batch["doc_id"], batch["text"], batch["others"], strict=True):
                held.append((text or "").encode("utf-8", "surrogatepass") + b"\n")
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                others.append(other)
                size += len(held[-1])
                if size >= PACK_BYTES:
                    yield close()
                    number, size = number + 1, 0
                    for x in (held, ids, others):
                        x.clear()
        if held:
            yield close()

    others = F.col("others") if "others" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text", others.alias("others"))
    rows.mapInPandas(pack, PACK_FIELDS).write.option("compression", "none").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def bucket_count(packs: DataFrame) -> int:
    return max(1, -(-(packs.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES))


Runs = Iterator[tuple[int, bytes]]
Answers = Iterator[tuple[int, np.ndarray]]
PACK_COLUMNS = ("pack", "doc_ids", "lengths", "data")


def _with_ranges(packs: DataFrame, answers: DataFrame | None, *more: str) -> DataFrame:
    packs = packs.select(*PACK_COLUMNS, *more)
    return packs.withColumn("ranges", F.lit(None).cast("array<binary>")) if answers is None else packs.join(answers, "pack", "left")


def _ranges(row: object) -> np.ndarray:
    parts = [] if row.ranges is None else [np.frombuffer(unsqueeze(r, 1)[0], np.int32).reshape(-1, 2) for r in row.ranges]
    return np.concatenate([np.empty((0, 2), np.int32), *parts])


def ask(
    packs: DataFrame,
    cut: Callable[[Pack, int, np.ndarray], tuple[Runs, np.ndarray]],
    merge: Callable[[list[tuple[int, bytes]]], Answers],
    before: DataFrame | None = None,
) -> DataFrame:
    """Cut packs into runs for buckets, and answer each pack with what its buckets find.

    ``cut`` gives a pack's runs and the ranges it can tell by itself, ``merge``
    the ranges found among a bucket's runs; a range is a start and a count.
    ``before`` has the answers to an earlier question, which ``cut`` gets too.
    """
    buckets = bucket_count(packs)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                pack = Pack.of(row)
                runs, known = cut(pack, buckets, _ranges(row))
                rows = [(b, pack.pack, data) for b, data in runs]
                # What is already known travels to a negative bucket, which hands it back.
                rows.append((-1 - pack.pack % buckets, pack.pack, squeeze(known.astype(np.int32))))
                yield pd.DataFrame(rows, columns=["bucket", "pack", "data"])

    def answer(runs: pd.DataFrame) -> pd.DataFrame:
        if runs["bucket"].iat[0] < 0:
            return runs[["pack", "data"]].rename(columns={"data": "ranges"})
        found = [(p, squeeze(r.astype(np.int32))) for p, r in merge(list(zip(runs["pack"], runs["data"], strict=True)))]
        return pd.DataFrame(found, columns=["pack", "ranges"])

    answers = _with_ranges(packs, before).mapInPandas(send, RUN_FIELDS).groupBy("bucket").applyInPandas(answer, ANSWER_FIELDS)
    return answers.groupBy("pack").agg(F.collect_list("ranges").alias("ranges"))


def finish(packs: DataFrame, answers: DataFrame, result: Callable[[Pack, np.ndarray], pd.DataFrame], fields: str) -> DataFrame:
    """The rows that ``result`` makes of each pack and its answers."""

    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield result(Pack.of(row), _ranges(row))

    return _with_ranges(packs, answers, "others").mapInPandas(last, fields)


def covered(ranges: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window that starts in one of the ranges."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 0] + ranges[:, 1] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def by_bucket(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order of bucket and key, where each bucket starts, and the place of each ``key`` in that order."""
    distinct, which = np.unique(key, return_inverse=True)
    bucket = distinct % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64)), place[which]


def key_runs(key: np.ndarray, content: np.ndarray, buckets: int) -> Runs:
    """A pack's distinct keys by bucket, as differences, and how many different pieces have each.

    ``key`` and ``content`` have the key and the hash of each piece.
    """
    keys, cuts, place = by_bucket(key, buckets)
    _, one = np.unique(content, return_index=True)
    pieces = np.bincount(place[one], minlength=len(keys)).astype(np.uint32)
    for b in np.flatnonzero(np.diff(cuts)):
        mine = slice(cuts[b], cuts[b + 1])
        steps = np.diff(keys[mine], prepend=np.uint64(0))
        yield int(b), squeeze(np.array([cuts[b]], np.int64), np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), pieces[mine])


def shared_keys(runs: list[tuple[int, bytes]], crowd: int) -> Answers:
    """Places, among each pack's keys, of those that several pieces have.

    A range of keys with more than ``crowd`` pieces has its start as ``-1 - start``.
    """
    firsts, keys, pieces = [], [], []
    for _, data in runs:
        first, steps, counts = unsqueeze(data, 3)
        firsts.append(int(np.frombuffer(first, np.int64)[0]))
        keys.append(np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]))
        pieces.append(np.frombuffer(counts, np.uint32))
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    total, done = np.bincount(which, weights=np.concatenate(pieces))[which], 0
    for (pack, _), place, key in zip(runs, firsts, keys, strict=True):
        mine = total[done : done + len(key)]
        done += len(key)
        at = np.flatnonzero(mine > 1)
        if len(at):
            crowded = mine[at] > crowd
            first, n = stretches(at, crowded)
            start = at[first] + place
            yield pack, np.stack([np.where(crowded[first], -1 - start, start), n], axis=1)


def read_places(ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a pack's ``size`` keys are shared, and which are crowded, by the answers of ``shared_keys``."""
    crowded = ranges[:, 0] < 0
    ranges = np.stack([np.where(crowded, -1 - ranges[:, 0], ranges[:, 0]), ranges[:, 1]], axis=1)
    return covered(ranges, 1, size), covered(ranges[crowded], 1, size)


def ids_column(pack: Pack) -> pd.arrays.IntegerArray:
    """A pack's document ids for output, missing ones as NULL."""
    return pd.arrays.IntegerArray(pack.doc_ids, pack.doc_ids == np.iinfo(np.int64).max)
