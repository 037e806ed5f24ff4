"""Sets of word shingles as sorted hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.packs import BYTE_VALUES, running_hash, span_hash
from tidemark.llm.repeated_passages import split_words

#: Characters of text that one step turns into shingles.
TEXT_AT_ONCE = 1_000_000
SET_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts one after another, sorted within each, and where each text's end.

    Words are cut at ASCII white space, A-Z lower-cased. A text of fewer than
    ``size`` words has them all as one shingle, a wordless one has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    words = split_words(np.where((data >= 65) & (data <= 90), data + np.uint8(32), data), np.cumsum([len(r) for r in raw]))
    count = np.diff(words.of_text, prepend=0)
    running = running_hash(span_hash(running_hash(BYTE_VALUES[0][words.text]), words.start, words.end))
    text, last = np.repeat(np.arange(len(raw)), count), np.repeat(words.of_text, count)
    first = np.arange(len(text))
    starts = np.flatnonzero((first + size <= last) | ((np.repeat(count, count) < size) & (first == last - np.repeat(count, count))))
    hashes, text = span_hash(running, starts, np.minimum(starts + size, last[starts])), text[starts]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(raw)), side="right")


def set_hashes(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set; sums do not depend on order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((hashes ^ (hashes >> np.uint64(29))) * SET_MULTIPLIER)])
    return np.diff(total[np.concatenate([[0], ends])]).view(np.int64)


def in_parts(texts: Sequence[str | None]) -> Iterator[slice]:
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= TEXT_AT_ONCE or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def full_sets(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``set_hash`` and ``grams`` (the sorted hashes) of every row of ``texts``; ids are not NULL."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["text"].tolist()
            for part in in_parts(rows):
                hashes, ends = shingle_sets(rows[part], size)
                cut = np.split(hashes, ends[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(np.int64), "set_hash": set_hashes(hashes, ends), "grams": [g.tobytes() for g in cut]})

    return texts.mapInPandas(run, "doc_id long, set_hash long, grams binary")
