"""Removal of text that an earlier document already has, by merging sorted suffixes.

Each pack sorts the suffixes that start at its anchors and sends them as
front-coded runs: a suffix without the bytes it shares with the one before. A
bucket merges its runs with a loser tree that remembers how far competitors
agree, so that known common prefixes are never compared again. The common
prefixes of neighbours in the merged order then say which byte windows are
equal.

Packs first compare the hashes of their anchors, and send only suffixes whose
beginning stands elsewhere too. An anchor is the place of the smallest n-gram
hash in a window. Equal windows have it at the same place, so suffixes at
anchors, with the few bytes before them, stand for the suffixes at all
positions. Where very many different suffixes begin alike, their windows go to
buckets one by one, by all their bytes.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import packs
from tidemark.llm.packs import BYTE_VALUES, Answers, Pack, Runs, running_hash, span_hash, squeeze, unsqueeze

#: Bytes in the n-grams of which anchors are chosen.
GRAM = 24
#: Positions of a pack whose anchors are looked for at once, in some 50 bytes each.
STEP = 250_000
RESULT_FIELDS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept string, others string"


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the row before; 0 for the first."""
    out = np.zeros(len(rows), np.uint8)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        out[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def front_decode(shared: np.ndarray, rest: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes from common prefixes and what follows them."""
    rows = np.zeros((len(shared), width), np.uint8)
    own = np.arange(width)[None, :] >= shared[:, None]
    rows[own] = rest
    number = np.arange(len(shared), dtype=np.int32)
    for column in range(width):
        # A shared byte stands in the nearest row above that spells it out.
        rows[:, column] = rows[np.maximum.accumulate(np.where(own[:, column], number, 0)), column]
    return rows


def merge_runs(runs: list[list[int]], shared: list[list[int]], width: int) -> tuple[list[int], list[int]]:
    """Merge sorted runs of ``width``-byte numbers with a loser tree.

    ``shared`` has each number's common prefix with the one before in its
    run. Returns, in merged order, the run each number came from and its
    common prefix with the number before. Equal numbers keep no set order
    between runs.
    """
    leaves, bits = 1 << max(0, len(runs) - 1).bit_length(), 8 * width
    sources = [iter(zip(r, s, strict=True)) for r, s in zip(runs, shared, strict=True)]
    value, agree, losers = [0] * leaves, [-1] * leaves, [0] * leaves
    for i, source in enumerate(sources):
        first = next(source, None)
        if first:
            value[i], agree[i] = first[0], 0
    level = list(range(leaves))
    node = leaves
    while node > 1:
        node //= 2
        winners = []
        for k in range(node):
            a, b = level[2 * k], level[2 * k + 1]
            if agree[b] > agree[a] or (agree[a] == agree[b] >= 0 and value[b] < value[a]):
                a, b = b, a
            if agree[b] >= 0:
                agree[b] = (bits - (value[a] ^ value[b]).bit_length()) >> 3
            losers[node + k] = b
            winners.append(a)
        level = winners
    best, order, prefixes = level[0], [], []
    while agree[best] >= 0:
        order.append(best)
        prefixes.append(agree[best])
        following = next(sources[best], None)
        if following:
            value[best], agree[best] = following
        else:
            agree[best] = -1
        node = (best + leaves) >> 1
        while node:
            other = losers[node]
            mine, theirs = agree[best], agree[other]
            if mine < theirs:
                losers[node], best = best, other
            elif mine == theirs and mine >= 0:
                a, b = value[best], value[other]
                if b < a:
                    losers[node], best, other = best, other, best
                agree[other] = (bits - (a ^ b).bit_length()) >> 3
            node >>= 1
    return order, prefixes


class Anchors(NamedTuple):
    """Stretches of windows with one anchor: first window, number of windows, anchor, its n-gram's hash."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    running: np.ndarray


def find_anchors(pack: Pack, length: int) -> Anchors:
    """The anchors of all windows, found for ``STEP`` positions at a time."""
    data, gram = pack.data, min(GRAM, length)
    running = running_hash(BYTE_VALUES[0][data])
    none = np.empty(0, np.int64)
    found = [(none, none, none, none.astype(np.uint64))]
    windows = len(data) - length + 1
    for begin in range(0, windows, STEP):
        end = min(begin + STEP, windows)
        place = np.arange(begin, end + length - gram)
        at = place[: end - begin]
        at = at[at + length < pack.ends[np.searchsorted(pack.ends, at, side="right")]]
        grams = span_hash(running, slice(begin, end + length - gram), slice(begin + gram, end + length))
        least = packs.window_minima((grams >> np.uint64(32) << np.uint64(32)) | place.astype(np.uint64), length - gram + 1)[at - begin]
        first, n = packs.stretches(at, least)
        anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found.append((at[first], n, anchor, grams[anchor - begin] >> np.uint64(16)))
    start, n, anchor, key = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(start):
        # A stretch that was cut between two steps is one again.
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + n[:-1])]))
        start, n, anchor, key = start[new], np.add.reduceat(n, new), anchor[new], key[new]
    return Anchors(start, n, anchor, key, running)


def single_windows(found: Anchors, chosen: np.ndarray, length: int) -> Anchors:
    """The same windows, the ``chosen`` stretches cut into single windows that are keyed by all their bytes."""
    times = np.where(chosen, found.n, 1)
    row = np.repeat(np.arange(len(times)), times)
    start = found.start[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    whole = span_hash(found.running, start, np.where(chosen[row], start + length, start)) >> np.uint64(16)
    return Anchors(start, np.where(chosen, 1, found.n)[row], found.anchor[row], np.where(chosen[row], whole, found.key[row]), found.running)


def anchor_keys(pack: Pack, buckets: int, length: int) -> tuple[Runs, np.ndarray]:
    """A pack's anchor hashes by bucket."""
    found = find_anchors(pack, length)
    content = span_hash(found.running, found.start, found.start + found.n + length - 1) if len(found.start) else found.key
    return packs.key_runs(found.key, content, buckets), np.empty((0, 2), np.int64)


def sorted_runs(pack: Pack, buckets: int, length: int, places: np.ndarray) -> tuple[Runs, np.ndarray]:
    """A pack's anchored suffixes by bucket, and the windows its own earlier documents have.

    Only anchors that another pack or place has too are sent; ``places`` tells
    which keys are shared and which are crowded.
    """
    data, gram = pack.data, min(GRAM, length)
    found = find_anchors(pack, length)
    if not len(found.start):
        return iter(()), np.empty((0, 2), np.int64)
    keys, _, place = packs.by_bucket(found.key, buckets)
    shared, crowded = packs.read_places(places, len(keys))
    pick = np.flatnonzero((np.bincount(place)[place] > 1) | shared[place])
    if not len(pick):
        return iter(()), np.empty((0, 2), np.int64)
    picked = Anchors(*(x[pick] for x in found[:4]), found.running)
    start, n, anchor, key, running = single_windows(picked, crowded[place[pick]], length) if crowded.any() else picked
    doc = pack.doc_ids[np.searchsorted(pack.ends, start, side="right")]
    whole = span_hash(running, start, start + n + length - 1)
    order = np.lexsort((doc, whole))
    new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
    earliest = np.empty(len(doc), np.int64)
    earliest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = doc > earliest
    known = np.stack([start[later], n[later]], axis=1)

    def runs() -> Runs:
        sent = np.flatnonzero(~later)
        bucket = key[sent] % np.uint64(buckets)
        sent, bucket = sent[np.argsort(bucket, kind="stable")], np.sort(bucket)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        padded = np.concatenate([np.zeros(length, np.uint8), data, np.zeros(length, np.uint8)])
        column = np.arange(length)
        for b in np.flatnonzero(np.diff(cuts)):
            part = sent[cuts[b] : cuts[b + 1]]
            after = (start[part] + n[part] + length - 1 - anchor[part])[:, None]
            suffix = padded[anchor[part][:, None] + column + length]
            suffix[column >= after] = 0
            order = np.argsort(np.ascontiguousarray(suffix).view(f"S{length}")[:, 0], kind="stable")
            part, suffix = part[order], suffix[order]
            shared = common_prefixes(suffix)
            before = anchor[part] - start[part]
            left = padded[anchor[part][:, None] - 1 - column[: length - gram] + length]
            yield int(b), squeeze(
                start[part].astype(np.int32),
                n[part].astype(np.uint8),
                before.astype(np.uint8),
                doc[part],
                shared,
                suffix[column >= shared[:, None]],
                left[column[: length - gram] < before[:, None]],
            )

    return runs(), known


def windows_of_earlier(runs: list[tuple[int, bytes]], length: int) -> Answers:
    """Ranges of the windows that a document with a smaller id has, among a bucket's runs."""
    gram = min(GRAM, length)
    wide = length - gram
    starts, ns, befores, docs, suffixes, lefts, sizes = [], [], [], [], [], [], []
    for _, data in runs:
        start, n, before, doc, shared, rest, left = unsqueeze(data, 7)
        before = np.frombuffer(before, np.uint8)
        rows = np.zeros((len(before), wide), np.uint8)
        rows[np.arange(wide) < before[:, None]] = np.frombuffer(left, np.uint8)
        starts.append(np.frombuffer(start, np.int32))
        ns.append(np.frombuffer(n, np.uint8))
        befores.append(before)
        docs.append(np.frombuffer(doc, np.int64))
        suffixes.append(front_decode(np.frombuffer(shared, np.uint8), np.frombuffer(rest, np.uint8), length))
        lefts.append(rows)
        sizes.append(len(before))
    start, n, before, doc = (np.concatenate(x) for x in (starts, ns, befores, docs))
    suffix, left = np.concatenate(suffixes), np.concatenate(lefts)
    of_run = np.repeat(np.arange(len(runs)), sizes)
    # Anchors whose n-gram is nowhere else have nothing to be compared with.
    _, which, times = np.unique(np.ascontiguousarray(suffix[:, :gram]).view(f"S{gram}")[:, 0], return_inverse=True, return_counts=True)
    pick = np.flatnonzero(times[which] > 1)
    if not len(pick):
        return
    of_run, suffix = of_run[pick], suffix[pick]
    cuts = np.searchsorted(of_run, np.arange(len(runs) + 1))
    text = suffix.tobytes()
    numbers = [int.from_bytes(text[i : i + length], "big") for i in range(0, len(text), length)]
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
    order, prefixes = merge_runs([numbers[p] for p in parts], [common_prefixes(suffix[p]).tolist() for p in parts], length)
    merged = np.empty(len(pick), np.int64)
    merged[np.argsort(order, kind="stable")] = np.arange(len(pick))
    prefix = np.array(prefixes, np.uint8)
    pick, of_run = pick[merged], of_run[merged]
    start, n, before, doc, left = start[pick], n[pick].astype(np.int16), before[pick].astype(np.int16), doc[pick], left[pick]

    earlier = np.zeros((len(pick), wide + 1), bool)
    hashed = np.zeros(len(pick), np.uint64)
    for back in range(wide + 1):
        if back:
            hashed = (hashed + left[:, back - 1] + np.uint64(1)) * np.uint64(packs.BASE)
            hashed ^= hashed >> np.uint64(29)
        # Windows that start `back` bytes before their anchor.
        have = np.flatnonzero((back <= before) & (back > before - n))
        if not len(have):
            continue
        group = np.cumsum(prefix < length - back)[have]
        key = (hashed[have] + group.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
        by_key = np.argsort(key)
        new = np.concatenate([[True], key[by_key][1:] != key[by_key][:-1]])
        first = np.minimum.reduceat(doc[have][by_key], np.flatnonzero(new))[np.cumsum(new) - 1]
        found = have[by_key[doc[have][by_key] > first]]
        earlier[found, before[found] - back] = True
    row, offset = np.nonzero(earlier)
    if not len(row):
        return
    first, count = packs.stretches(offset, row)
    row, offset = row[first], offset[first]
    ranges, owner = np.stack([start[row] + offset, count], axis=1), of_run[row]
    by_run = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by_run], np.arange(len(runs) + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        yield runs[i][0], ranges[by_run[cuts[i] : cuts[i + 1]]]


def remove_earlier_text(docs: DataFrame, folder: str, length: int = 50, digest: bool = False, crowd: int = packs.CROWD) -> DataFrame:
    """Documents without any byte that a window known from an earlier document covers.

    A window is ``length`` bytes of UTF-8 within one document; it goes if the
    same bytes also start in a document with a smaller ``doc_id``. Windows are
    judged on the texts as they are given. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    the ``kept`` text (with ``digest``, the SHA-256 of its bytes; else a
    character cut in two is dropped whole) and ``others``, a string column
    passed on as it is. A NULL text is empty. Rows with
    one ``doc_id`` leave each other alone; a missing id counts as the largest.
    Where more than ``crowd`` different suffixes begin alike, their windows are
    spread by all their bytes. Packs are written to the new ``folder``.
    """
    if not GRAM < length < 256:
        raise ValueError(f"length must lie between {GRAM + 1} and 255")

    def result(pack: Pack, ranges: np.ndarray) -> pd.DataFrame:
        gone = packs.covered(ranges, length, len(pack.data))
        first = np.concatenate([[0], pack.ends])
        totals = np.concatenate([[0], np.cumsum(gone)])[first]
        spans = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])[first]
        text, cuts = pack.data[~gone].tobytes(), (first - totals).tolist()
        # The line feed that ends a document is never in a window.
        kept = [text[a : b - 1] for a, b in zip(cuts, cuts[1:], strict=False)]
        return pd.DataFrame({
            "doc_id": packs.ids_column(pack),
            "n_bytes": np.diff(first) - 1,
            "n_removed": np.diff(totals),
            "n_spans": np.diff(spans),
            "kept": [hashlib.sha256(k).hexdigest() if digest else k.decode("utf-8", "ignore") for k in kept],
            "others": pack.others,
        })

    packed = packs.write_packs(docs, folder)
    shared = packs.ask(packed, lambda pack, buckets, _: anchor_keys(pack, buckets, length), lambda runs: packs.shared_keys(runs, crowd))
    answers = packs.ask(
        packed,
        lambda pack, buckets, places: sorted_runs(pack, buckets, length, places),
        lambda runs: windows_of_earlier(runs, length),
        before=shared,
    )
    return packs.finish(packed, answers, result, RESULT_FIELDS)


def without_earlier_text(docs: DataFrame, folder: str, length: int = 50) -> DataFrame:
    """``docs`` with what ``remove_earlier_text`` leaves of each text, other columns unchanged.

    A document that is left without text stays, with an empty one; a NULL
    text becomes empty too.
    """
    rest = docs.drop("doc_id", "text")
    others = F.to_json(F.struct(*[F.col(c) for c in rest.columns])) if rest.columns else F.lit(None).cast("string")
    found = remove_earlier_text(docs.select("doc_id", "text", others.alias("others")), folder, length)
    found = found.withColumn("others", F.from_json("others", rest.schema)) if rest.columns else found
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept").alias("text")}
    return found.select(*[own.get(c, F.col("others")[c].alias(c)) for c in docs.columns])
