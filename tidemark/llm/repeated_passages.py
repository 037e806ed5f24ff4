"""Exact removal of passages that stand in the corpus more than once.

Consecutive word windows mostly share their minimiser, the smallest hash among
their short word n-grams. Such windows form a super-k-mer and travel to the
minimiser's bucket as one string, instead of one string each. All copies of a
window meet there, where sorting counts them. A string whose minimiser no other
string has stays at home. Windows around a minimiser that very many strings
have go to buckets by all their words instead.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm import packs
from tidemark.llm.packs import BYTE_VALUES, Answers, Pack, Runs, running_hash, span_hash, squeeze, unsqueeze

#: Words in the n-grams of which a window's minimiser is chosen.
GRAM = 6
RESULT_FIELDS = "doc_id long, n_words long, n_removed long, kept string"


class Words(NamedTuple):
    """Words of several texts, each followed by one space."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of_text: np.ndarray  # number of words up to the end of each text


def split_words(data: np.ndarray, ends: np.ndarray) -> Words:
    """Cut texts at white space (space, tab to carriage return). Each text ends in white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    closes = space.copy()
    closes[0:1] = False
    closes[1:] &= ~space[:-1]
    keep = closes | ~space
    text = np.where(space, np.uint8(32), data)[keep]
    end = np.flatnonzero(text == 32)
    start = np.concatenate([[0], end[:-1] + 1])[: len(end)]
    return Words(text, start, end, np.cumsum(closes)[ends - 1] if len(ends) else ends)


def _windows(words: Words, length: int) -> np.ndarray:
    """First words of the windows that do not cross the end of a text."""
    last = np.repeat(words.of_text, np.diff(words.of_text, prepend=0))
    first = np.arange(len(words.start))
    return first[first + length <= last]


def _word_hashes(words: Words, table: int) -> np.ndarray:
    return span_hash(running_hash(BYTE_VALUES[table][words.text]), words.start, words.end)


class Minimisers(NamedTuple):
    """Windows of a pack by first word, the smallest n-gram hash in each, and all n-gram hashes."""

    at: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    running: np.ndarray

    def content(self, first: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of ``n`` windows from the windows ``first`` on."""
        return span_hash(self.running, self.at[first], self.at[first] + n + length - 1)


def find_minimisers(words: Words, length: int) -> Minimisers:
    at, gram = _windows(words, length), min(GRAM, length)
    running = running_hash(_word_hashes(words, 0))
    grams = span_hash(running, slice(0, max(0, len(words.start) - gram + 1)), slice(gram, None))
    return Minimisers(at, packs.window_minima(grams, length - gram + 1)[at], grams, running)


def _key(least: np.ndarray) -> np.ndarray:
    return least >> np.uint64(16)


def minimiser_keys(pack: Pack, buckets: int, length: int) -> tuple[Runs, np.ndarray]:
    """The keys of a pack's super-k-mers by bucket."""
    found = find_minimisers(split_words(pack.data, pack.ends), length)
    first, n = packs.stretches(found.at, found.least)
    return packs.key_runs(_key(found.least[first]), found.content(first, n, length), buckets), np.empty((0, 2), np.int64)


def super_kmers(pack: Pack, buckets: int, length: int, places: np.ndarray) -> tuple[Runs, np.ndarray]:
    """A pack's distinct super-k-mers by bucket, and the ranges of those it holds twice.

    ``places`` tells which keys are shared and which are crowded.
    """
    words = split_words(pack.data, pack.ends)
    found = find_minimisers(words, length)
    at, least, grams, gram = found.at, found.least, found.grams, min(GRAM, length)
    if not len(at):
        return iter(()), np.empty((0, 2), np.int64)
    first, n = packs.stretches(at, least)
    keys, _, place = packs.by_bucket(_key(least[first]), buckets)
    shared, crowded = (np.repeat(x[place], n) for x in packs.read_places(places, len(keys)))
    if crowded.any():
        alone = np.flatnonzero(crowded)
        least[alone] = found.content(alone, np.ones(len(alone), np.int64), length)
        first, n = packs.stretches(at, least)
    start, least, shared = at[first], least[first], shared[first]
    whole = found.content(first, n, length)
    _, one, which, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    again = times[which] > 1
    known = np.stack([start[again], n[again]], axis=1)
    # Only a string with its minimiser in two places can hold a window twice by itself.
    spans = n + length - gram
    offsets = np.cumsum(spans) - spans
    inside = np.arange(int(spans.sum())) + np.repeat(start - offsets, spans)
    alone = (np.add.reduceat(grams[inside] == np.repeat(least, spans), offsets, dtype=np.int64) == 1) | (n == 1)
    one = one[shared[one] | ~alone[one]]

    def runs() -> Runs:
        bucket = _key(least[one]) % np.uint64(buckets)
        order = one[np.argsort(bucket, kind="stable")]
        cuts = np.searchsorted(np.sort(bucket), np.arange(buckets + 1, dtype=np.uint64))
        text = words.text.tobytes()
        for b in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[b] : cuts[b + 1]]
            begin, end = words.start[start[part]], words.end[start[part] + n[part] + length - 2]
            strings = b"\n".join([text[x:y] for x, y in zip(begin.tolist(), end.tolist(), strict=True)])
            # Where a pack knows the answer itself, the string only serves as evidence.
            yield int(b), squeeze(np.where(again[part], -1, start[part]).astype(np.int32), (least[part] >> np.uint64(32)).astype(np.uint32), alone[part], strings)

    return runs(), known


def count_windows(runs: list[tuple[int, bytes]], length: int) -> Answers:
    """Ranges of the windows that occur more than once among a bucket's super-k-mers."""
    parts = [(pack, *unsqueeze(data, 4)) for pack, data in runs]
    starts = [np.frombuffer(p[1], np.int32) for p in parts]
    keys = np.concatenate([np.frombuffer(p[2], np.uint32) for p in parts])
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    alone = np.concatenate([np.frombuffer(p[3], bool) for p in parts])
    shared, done, strings, chosen = (times[which] > 1) | ~alone, 0, [], []
    for part, start in zip(parts, starts, strict=True):
        mine = np.flatnonzero(shared[done : done + len(start)])
        if len(mine):
            own = bytes(part[4]).split(b"\n")
            strings += [own[i] for i in mine.tolist()]
        chosen.append(mine)
        done += len(start)
    if not strings:
        return
    data = np.frombuffer(b"\n".join(strings) + b"\n", np.uint8)
    words = split_words(data, np.cumsum([len(s) + 1 for s in strings]))
    at = _windows(words, length)
    a, b = (span_hash(running_hash(_word_hashes(words, t)), at, at + length) for t in (0, 1))
    order = np.argsort(a)
    same = (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at = at[repeated]
    string = np.searchsorted(words.of_text, at, side="right")
    first, n = packs.stretches(at, string)
    string, offset = string[first], at[first] - np.concatenate([[0], words.of_text])[string[first]]
    start = np.concatenate([s[c] for s, c in zip(starts, chosen, strict=True)])[string]
    of_pack = np.repeat(np.arange(len(parts)), [len(c) for c in chosen])[string]
    ranges = np.stack([start + offset, n], axis=1)[start >= 0]
    of_pack = of_pack[start >= 0]
    cuts = np.searchsorted(of_pack, np.arange(len(parts) + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        yield parts[i][0], ranges[cuts[i] : cuts[i + 1]]


def _keep_rest(pack: Pack, ranges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    words = split_words(pack.data, pack.ends)
    gone = packs.covered(ranges, length, len(words.start))
    keep = np.repeat(~gone, words.end + 1 - words.start)
    text = words.text[keep].tobytes()
    first = np.concatenate([[0], words.of_text])
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    bytes_kept = np.concatenate([[0], np.cumsum((words.end + 1 - words.start) * ~gone)])[first]
    return np.diff(first), removed, [text[a : max(a, b - 1)] for a, b in zip(bytes_kept.tolist(), bytes_kept[1:].tolist(), strict=False)]


def remove_repeated_passages(docs: DataFrame, folder: str, length: int = 35, digest: bool = False, crowd: int = packs.CROWD) -> DataFrame:
    """Documents without any word that a repeated window of ``length`` words covers.

    A window is repeated if its words also start anywhere else, in the same
    document or another; all its copies go. Windows are judged on the texts
    as they are given. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and the ``kept`` words joined by spaces (with ``digest``,
    their SHA-256). A NULL text has no words, and a row that repeats another
    repeats its windows. Where more than ``crowd`` different strings share a
    minimiser, their windows are spread by all their words. Packs are written
    to the new ``folder``.
    """

    def result(pack: Pack, ranges: np.ndarray) -> pd.DataFrame:
        n, removed, kept = _keep_rest(pack, ranges, length)
        return pd.DataFrame({
            "doc_id": packs.ids_column(pack),
            "n_words": n,
            "n_removed": removed,
            "kept": [hashlib.sha256(k).hexdigest() if digest else k.decode("utf-8", "replace") for k in kept],
        })

    packed = packs.write_packs(docs, folder)
    shared = packs.ask(packed, lambda pack, buckets, _: minimiser_keys(pack, buckets, length), lambda runs: packs.shared_keys(runs, crowd))
    answers = packs.ask(
        packed,
        lambda pack, buckets, places: super_kmers(pack, buckets, length, places),
        lambda runs: count_windows(runs, length),
        before=shared,
    )
    return packs.finish(packed, answers, result, RESULT_FIELDS)
