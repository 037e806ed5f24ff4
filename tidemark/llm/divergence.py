"""How the vocabulary of each source differs from the others of its language.

A first pass finds the terms that enough documents of a language use. They get
minimal perfect hashes, built shard by shard, whose slots also keep the terms
themselves. A second pass reads the texts again and raises dense counters, one
per slot, for each source; a word that merely falls into a slot is told apart
by the stored term. All values are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bounds import broadcast_if_small
from tidemark.llm.packs import BYTE_VALUES, running_hash, span_hash, squeeze, unsqueeze

#: Bytes of text that one step cuts into words.
TEXT_AT_ONCE = 2_000_000
#: Terms in a shard on average, bits per term and level, and bytes of hashes that are sent to the executors.
SHARD_TERMS, SPARE, MAX_BROADCAST = 50_000, 1.5, 64_000_000
#: Bytes of counters that a task holds before it passes them on.
COUNTER_BYTES = 96_000_000
#: Counted terms of all sources that are compared at a time.
COMPARED = 100_000
MAX_LANGUAGES = 100_000
UNIT = 1_000_000_000
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of several texts by their place in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray

    def strings(self, which: np.ndarray) -> pa.Array:
        """The chosen words as text."""
        return pa.LargeStringArray.from_buffers(len(which), *_gathered(self.data, self.start[which], self.end[which]))


def _gathered(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[pa.Buffer, pa.Buffer]:
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow text column, and where each value begins (and the last one ends)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), ends


def keys_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hash(running_hash(BYTE_VALUES[0][data]), start, end)


def words_of(column: pa.Array) -> Iterator[Words]:
    """Words of a text column in steps: runs of letters and non-ASCII characters, A-Z in lower case."""
    data, ends = _bytes_of(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + TEXT_AT_ONCE, side="right")) - 1)
        here = data[ends[first] : ends[last]]
        letter = np.zeros(len(here) + 2, bool)
        letter[1:-1] = LETTER[here]
        # A word never runs on into the next text.
        cuts = ends[first + 1 : last] - ends[first]
        begins, stops = letter[1:] & ~letter[:-1], letter[:-1] & ~letter[1:]
        inner = cuts[(cuts > 0) & (cuts < len(here))]
        inner = np.unique(inner[letter[inner] & letter[inner + 1]])
        begins[inner] = stops[inner] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(stops)
        small = LOWER[here]
        text = first + np.searchsorted(ends[first + 1 : last + 1] - ends[first], start, side="right")
        yield Words(small, start, end, text, keys_of(small, start, end))
        first = last


def _groups(batch: pa.RecordBatch, columns: list[str]) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """The distinct values of ``columns``, and which of them each row has."""
    rows = list(zip(*[batch[c].to_pylist() for c in columns], strict=True))
    number = {name: i for i, name in enumerate(sorted(set(rows)))}
    # Short integers are sorted by counting.
    return list(number), np.array([number[r] for r in rows], np.uint16 if len(number) <= 2**16 else np.int64)


def _counted(of_documents: bool):
    """Distinct terms per step: the documents of each language, or the words of each source, that have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, group = _groups(batch, ["lang"] if of_documents else ["lang", "source"])
            for words in words_of(batch["text"]):
                of = group[words.text]
                # Both sorts are stable, so equal words stay in the order of their texts.
                order = np.argsort(words.key, kind="stable")
                order = order[np.argsort(of[order], kind="stable")]
                key, of, text = words.key[order], of[order], words.text[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (of[1:] != of[:-1])
                counts = new | np.append(True, text[1:] != text[:-1])[: len(key)] if of_documents else np.ones(len(key), bool)
                at = np.flatnonzero(new)
                n = np.add.reduceat(counts.astype(np.int64), at) if len(at) else at
                row = pa.array(text[at])
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(row), batch["source"].take(row), words.strings(order[at]).cast(pa.string()), pa.array(key[at].view(np.int64)), pa.array(n)],
                    ["lang", "source", "term", "key", "n"],
                )

    return run


COUNTED = "lang string, source string, term string, key long, n long"


class PerfectHash:
    """Numbers a fixed set of 64-bit keys from 0 without gaps; other keys get any number or -1.

    Each level gives every key left a random bit. Keys alone on their bit are
    placed there; the rest goes on to the next level. A key's number is the
    count of placed bits before its own.
    """

    def __init__(self, levels: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, placed = [], 0
        while len(keys):
            if len(levels) == 64:
                raise ValueError("two terms share one key")
            size = max(64, -(-int(SPARE * len(keys)) // 64) * 64)
            at = cls._place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
            levels.append((size, bits, before))
            placed += int(alone.sum())
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._place(keys[left], level, size)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = before[at[hit] >> 6] + np.bitwise_count(lower[hit])
            left = left[~hit]
        return out


class Shard(NamedTuple):
    """A perfect hash and the terms in the order of its numbers."""

    hash: PerfectHash
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, terms: list[str]) -> Shard:
        data, ends = _bytes_of(pa.array(terms, pa.large_string()))
        keys = keys_of(data, ends[:-1], ends[1:])
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.numbers(keys))
        return cls(hashed, data, ends[:-1][order], ends[1:][order])

    def to_bytes(self) -> bytes:
        sizes = np.array([size for size, _, _ in self.hash.levels], np.int64)
        bits, before = (b"".join(level[i].tobytes() for level in self.hash.levels) for i in (1, 2))
        return squeeze(sizes, bits, before, self.data, self.start, self.end)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        parts = unsqueeze(data, 6)
        sizes, before, start, end = (np.frombuffer(parts[i], np.int64) for i in (0, 2, 4, 5))
        cuts = np.cumsum(sizes // 64)[:-1]
        levels = zip(sizes.tolist(), np.split(np.frombuffer(parts[1], np.uint64), cuts), np.split(before, cuts), strict=True)
        return cls(PerfectHash(list(levels)), np.frombuffer(parts[3], np.uint8), start, end)

    def slots(self, words: Words, which: np.ndarray) -> np.ndarray:
        """The slot of each chosen word, -1 if its slot keeps another term."""
        slot = self.hash.numbers(words.key[which])
        known = np.flatnonzero(slot >= 0)
        length = words.end[which[known]] - words.start[which[known]]
        known = known[length == self.end[slot[known]] - self.start[slot[known]]]
        _, here = _gathered(words.data, words.start[which[known]], words.end[which[known]])
        offsets, there = _gathered(self.data, self.start[slot[known]], self.end[slot[known]])
        different = np.frombuffer(here, np.uint8) != np.frombuffer(there, np.uint8)
        wrong = np.add.reduceat(different, np.frombuffer(offsets, np.int64)[:-1]) > 0 if len(known) else np.empty(0, bool)
        out = np.full(len(which), -1)
        out[known[~wrong]] = slot[known[~wrong]]
        return out


def _dense_counts(shards: object):
    """Raises one counter per slot and source for every word that has a slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, list[Shard | None]] = {}
        for lang, number, of, data in shards.value:
            by_lang.setdefault(lang, [None] * of)[number] = Shard.from_bytes(data)
        counters: dict[tuple[str, str, int], np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source, number), counter in counters.items():
                shard, used = by_lang[lang][number], np.flatnonzero(counter)
                terms = pa.LargeStringArray.from_buffers(len(used), *_gathered(shard.data, shard.start[used], shard.end[used]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), terms.cast(pa.string()), pa.array(counter[used].astype(np.int64))],
                    ["lang", "source", "term", "n"],
                )
            counters.clear()

        held = 0
        for batch in batches:
            names, group = _groups(batch, ["lang", "source"])
            for words in words_of(batch["text"]):
                # Each distinct word of the step is looked up once.
                _, example, same = np.unique(words.key, return_index=True, return_inverse=True)
                of = group[words.text]
                order = np.argsort(of, kind="stable")
                cuts = np.searchsorted(of[order], np.arange(len(names) + 1))
                slots: dict[str, tuple[np.ndarray, np.ndarray]] = {}
                for i, (lang, source) in enumerate(names):
                    mine = same[order[cuts[i] : cuts[i + 1]]]
                    if lang not in by_lang or not len(mine):
                        continue
                    if lang not in slots:
                        shard_of = np.mod(words.key[example].view(np.int64), len(by_lang[lang]))
                        slot, used = np.full(len(example), -1), np.zeros(len(example), bool)
                        used[same[np.isin(of, [j for j, name in enumerate(names) if name[0] == lang])]] = True
                        for number, shard in enumerate(by_lang[lang]):
                            if shard is not None:
                                inside = np.flatnonzero(used & (shard_of == number))
                                slot[inside] = shard.slots(words, example[inside])
                        slots[lang] = shard_of, slot
                    shard_of, slot = (x[mine] for x in slots[lang])
                    for number in np.unique(shard_of[slot >= 0]).tolist():
                        at = (lang, source, number)
                        if at not in counters:
                            counters[at] = np.zeros(len(by_lang[lang][number].start), np.uint32)
                            held += counters[at].nbytes
                        np.add.at(counters[at], slot[(slot >= 0) & (shard_of == number)], np.uint32(1))
                if held > COUNTER_BYTES:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    return run


def recount(texts: DataFrame, kept: DataFrame, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n`` (at least 1): how often each source uses each ``kept`` term.

    The hashes go to every executor if their terms take at most
    ``max_broadcast`` bytes. A larger vocabulary is joined by a shuffle instead.
    """
    spark = texts.sparkSession
    size = kept.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
    if size > max_broadcast:
        counted = texts.mapInArrow(_counted(of_documents=False), COUNTED)
        sums = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
        return sums.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", "term", "n")
    counts = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).cast("int").alias("shards"))
    sharded = kept.join(broadcast_if_small(counts, MAX_LANGUAGES), "lang").withColumn("shard", F.pmod("key", "shards").cast("int"))

    def build(terms: pd.DataFrame) -> pd.DataFrame:
        return terms[["lang", "shard", "shards"]].iloc[:1].assign(data=Shard.of(terms["term"].tolist()).to_bytes())

    hashes = sharded.groupBy("lang", "shard").applyInPandas(build, "lang string, shard int, shards int, data binary")
    shards = [tuple(r) for r in hashes.collect()]
    counted = texts.mapInArrow(_dense_counts(spark.sparkContext.broadcast(shards)), "lang string, source string, term string, n long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 1) / total)`` without overflow."""
    above, step = (counts + 1) * 31_250, UNIT // 31_250
    return 1 + step * (above // total) + step * (above % total) // total


def _compare(best: int):
    """Compares all sources of a language over some of its terms."""

    def run(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source")
        sources, total = groups["source"].to_numpy(), (groups["words"] + groups["terms"]).to_numpy(np.int64)
        lang = groups["lang"].iloc[0]
        # In the order of their UTF-8 bytes, which is that of their code points.
        terms = sorted(set(counts["term"]))
        place = {t: i for i, t in enumerate(terms)}
        n = np.zeros((len(sources), len(terms)), np.int64)
        n[np.searchsorted(sources, counts["source"].to_numpy()), [place[t] for t in counts["term"]]] = counts["n"]
        out = []
        if terms:
            p = shares(n, total[:, None])
            overall = shares(n.sum(axis=0), np.int64(groups["all_words"].iloc[0] + groups["terms"].iloc[0]))
        for i, source in enumerate(sources):
            value = ((p[i] - p) ** 2 // p).sum(axis=1) if terms else np.zeros(len(sources), np.int64)
            others = np.arange(len(sources)) != i
            out.append(pd.DataFrame({"source": source, "part": "pair", "item": sources[others], "value": value[others]}))
            if terms:
                more = np.flatnonzero((n[i] > 0) & (p[i] > overall))
                value = (p[i, more] - overall[more]) ** 2 // overall[more]
                first = np.lexsort((more, -value))[:best]
                out.append(pd.DataFrame({"source": source, "part": "term", "item": [terms[k] for k in more[first]], "value": value[first]}))
        return pd.concat(out).assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    return run


def source_divergence(docs: DataFrame, folder: str, min_documents: int = 3, best: int = 200) -> DataFrame:
    """How far each source lies from the others of its language, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the item is another source of the language and the value
    their distance over all terms; in part ``term`` it is a term that the
    source uses more than its language does, for the ``best`` first ranks.
    Terms count if ``min_documents`` documents of the language have them. NULL
    text, language and source are read as empty; repeated rows count as often
    as they occur. Other columns are ignored, and an empty table gives no
    rows. Working tables go to the new ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    first = texts.mapInArrow(_counted(of_documents=True), COUNTED)
    found = first.groupBy("lang", "term").agg(F.sum("n").alias("documents"), F.first("key").alias("key"))
    found.filter(F.col("documents") >= min_documents).select("lang", "term", "key").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    recount(texts, kept).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("filled"))
    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    whole = of_source.groupBy("lang").agg(F.sum("words").alias("all_words"), F.ceil(F.sum("filled") / COMPARED).cast("int").alias("parts"))
    groups = texts.select("lang", "source").distinct().join(of_source.drop("filled"), ["lang", "source"], "left").join(of_lang.join(whole, "lang"), "lang", "left")
    groups = groups.fillna({"words": 0, "terms": 0, "all_words": 0, "parts": 1})
    spread = groups.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = counts.join(broadcast_if_small(whole.select("lang", "parts"), MAX_LANGUAGES), "lang").withColumn("at", F.pmod(F.xxhash64("term"), F.col("parts")).cast("int"))
    compared = placed.groupBy("lang", "at").cogroup(spread.groupBy("lang", "at")).applyInPandas(
        _compare(best), "lang string, source string, part string, item string, value long"
    )
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item"))
    return summed.withColumn("rank", F.row_number().over(place)).filter((F.col("part") == "pair") | (F.col("rank") <= best))
