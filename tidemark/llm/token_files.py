"""Token ids in compressed, searchable files: one wavelet matrix per shard.

A wavelet matrix keeps one bit-plane per bit of the ids. With counts of the
set bits it answers which id stands at a position, how often an id occurs
before it, and where an id occurs, without unpacking the shard.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids gathered before a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 4_000_000
#: Positions between two stored counts of set bits.
BLOCK = 512
#: Distinct chunks of text whose ids a worker remembers.
CACHED_CHUNKS = 800_000
#: Characters whose chunks are looked up together.
TEXT_AT_ONCE = 8_000_000
SHARD_FIELDS = "part int, seq int, n_tokens long, doc_ids array<bigint>, lengths array<int>, matrix binary"


class WaveletMatrix:
    """Ids as bit-planes, highest bit first, each ordering the next by its bits."""

    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray):
        self.n, self.zeros, self.planes = n, zeros, planes
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes = np.zeros(width, np.int64), np.zeros((width, -(-len(ids) // 8)), np.uint8)
        for level in range(width):
            bits = (rest & rest.dtype.type(1 << (width - 1 - level))) != 0
            planes[level] = np.packbits(bits)
            low = rest[~bits]
            zeros[level] = len(low)
            rest = np.concatenate([low, rest[bits]])
        return cls(len(ids), zeros, planes)

    def to_bytes(self) -> bytes:
        return np.array([self.n, len(self.zeros), *self.zeros], "<i8").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, width = (int(x) for x in np.frombuffer(data, "<i8", 2))
        zeros = np.frombuffer(data, "<i8", width, 16)
        return cls(n, zeros, np.frombuffer(data, np.uint8, offset=16 + 8 * width).reshape(width, -1))

    def ids(self) -> np.ndarray:
        """All ids in order."""
        width = len(self.zeros)
        kind = np.uint16 if width <= 16 else np.uint32
        below = np.zeros(self.n, kind)
        for level in reversed(range(width)):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            here = np.empty(self.n, kind)
            here[~bits] = below[: self.zeros[level]]
            here[bits] = below[self.zeros[level] :] | kind(1 << (width - 1 - level))
            below = here
        return below

    def _rank1(self, level: int, i: int) -> int:
        """Set bits of a plane before position ``i``."""
        if self._ones is None:
            per_byte = np.bitwise_count(self.planes)
            padded = np.pad(per_byte, ((0, 0), (0, -per_byte.shape[1] % (BLOCK // 8))))
            sums = padded.reshape(len(self.zeros), -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
            self._ones = np.concatenate([np.zeros((len(self.zeros), 1), np.int64), sums.cumsum(axis=1)], axis=1)
        block = i // BLOCK
        tail = np.unpackbits(self.planes[level, block * BLOCK // 8 : -(-i // 8)])[: i - block * BLOCK]
        return int(self._ones[level, block] + tail.sum())

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i // 8]) >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._rank1(level, i)
            value, i = value * 2 + bit, int(zeros) + ones if bit else i - ones
        return value

    def rank(self, value: int, i: int) -> int:
        """How often ``value`` stands before position ``i``."""
        if value < 0 or value >> len(self.zeros):
            return 0
        start, end = 0, min(max(i, 0), self.n)
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank1(level, start), self._rank1(level, end)
            bit = value >> (len(self.zeros) - 1 - level) & 1
            start, end = (int(zeros) + a, int(zeros) + b) if bit else (start - a, end - b)
        return end - start

    def count(self, value: int) -> int:
        return self.rank(value, self.n)

    def select(self, value: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``value``, counted from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle + 1) > k else (middle + 1, high)
        return low


def _border_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A class for each byte, and by two neighbours' classes: a border between them, and one before both."""
    other, space, feed, letter, sign, apostrophe, high = range(7)
    kind = np.full(256, other, np.uint8)
    kind[0x21:0x7F] = sign
    kind[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = letter
    kind[0x20], kind[0x0A], kind[0x27] = space, feed, apostrophe
    # First bytes of characters none of which is white space.
    kind[0xC3:0xE0] = kind[0xE4:0xF5] = high
    between, before = np.zeros((8, 8), bool), np.zeros((8, 8), bool)
    between[feed, letter:] = between[letter : high, space:letter] = True
    between[letter, sign] = between[letter, apostrophe] = between[sign, letter] = True
    before[space:letter, letter:] = True
    between[:, 7] = before[:, 7] = False
    return kind, between.ravel(), before.ravel()


KIND, BETWEEN, BEFORE = _border_tables()


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of recurring chunks.

    A byte-level tokenizer without normaliser never joins text across the
    start of white space, the last white space before a word, or the border of
    ASCII letters and signs, save for an apostrophe before letters. So a text's
    ids are those of its chunks between such places, one after another. Other
    tokenizers, and texts with added tokens, are encoded whole.
    """

    #: Chunks that stay what they are on a line of their own, without characters that may be white space.
    WORD = re.compile(rb" ?(?:[!-~]|[\xc3-\xdf\xe4-\xf4][\x80-\xbf]+)+")

    def __init__(self, definition: str):
        # Spark runs one task per core; threads of the library's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        said = json.loads(definition)
        # Tokens that stand for themselves in a text may cross the chunks' borders.
        added = [t["content"] for t in said.get("added_tokens") or [] if t["content"]]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        before = said.get("pre_tokenizer") or {}
        self.by_chunk = (
            said.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
            and not said.get("truncation")
            and not said.get("padding")
            and not (said.get("model") or {}).get("dropout")
        )
        # The id that ends a line, if a line feed is always one id.
        ends = self.tokenizer.encode("a\nb", add_special_tokens=False).ids if self.by_chunk else []
        self.line_feed = ends[1] if len(ends) == 3 else None
        # Chunks met since the last change of generation, and those of the one before.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """The ids of single chunks. Words go to the library as lines of one text, which costs half as much."""
        words = list(filter(self.WORD.fullmatch, chunks))
        ids = np.frombuffer(self._whole([b"\n".join([*words, b""]).decode()])[0], "<u4")
        ends = np.flatnonzero(ids == self.line_feed)
        if self.line_feed is None or len(ends) != len(words):
            return dict(zip(chunks, self._whole([c.decode() for c in chunks]), strict=True))
        data, cuts = ids.tobytes(), (4 * ends).tolist()
        found = dict(zip(words, (data[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], cuts, strict=False)), strict=True))
        others = [c for c in chunks if c not in found] if len(found) < len(chunks) else []
        found.update(zip(others, self._whole([c.decode() for c in others]), strict=True))
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield from self._encoded(held)
                held, size = [], 0
        yield from self._encoded(held)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        whole = [not self.by_chunk or bool(self.added and self.added.search(t)) for t in texts]
        pieces = [b"" if w else t.encode() for t, w in zip(texts, whole, strict=True)]
        borders = np.cumsum([0, *map(len, pieces)])
        ids, ends = self._joined(b"".join(pieces), borders)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        for text, w, a, b in zip(texts, whole, ends, ends[1:], strict=False):
            yield self._whole([text])[0] if w else data[a:b]

    def _joined(self, data: bytes, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie between ``borders``, and where each text's begin and end."""
        if not data:
            return np.empty(0, "<u4"), np.zeros(len(borders), np.int64)
        kind = KIND[np.frombuffer(data, np.uint8)]
        pair = kind[:-1] * np.uint8(8) + kind[1:]
        inner = borders[(borders > 0) & (borders < len(data))]
        pair[inner - 1] = 0
        starts = np.zeros(len(data), bool)
        starts[1:] = BETWEEN[pair]
        starts[:-1] |= BEFORE[pair]
        starts[0] = starts[inner] = True
        first = np.flatnonzero(starts)
        offsets = np.append(first, len(data)).astype(np.int32)
        chunks = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        distinct = self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())

        flat, size = np.frombuffer(b"".join(distinct), "<u4"), np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
        which = chunks.indices.to_numpy()
        begin, sizes = (np.cumsum(size) - size)[which], size[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(begin - ends[:-1], sizes)
        place += np.arange(len(place))
        return flat[place], ends[np.searchsorted(first, borders)]

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of distinct chunks, after encoding all new ones together."""
        ids = list(map(self.known.get, chunks))
        missing = [c for c, i in zip(chunks, ids, strict=True) if i is None]
        if not missing:
            return ids
        found = {c: self.older[c] for c in missing if c in self.older}
        found |= self._chunks([c for c in missing if c not in found] if found else missing)
        if len(self.known) > CACHED_CHUNKS // 2:
            self.older, self.known = self.known, {}
        self.known |= found
        return [found[c] if i is None else i for c, i in zip(chunks, ids, strict=True)]


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, whatever the number of its tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into shards in ascending ``doc_id`` order.

    ``definition`` is the content of a tokenizers JSON file. Every document
    ends with ``end_id``; a NULL text is empty. NULL ids come first, and rows
    that repeat an id stand next to each other.
    """
    send = docs.sparkSession.sparkContext.broadcast(definition)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(send.value), np.array([end_id], "<u4").tobytes()
        part, seq, held, ids, lengths = TaskContext.get().partitionId(), 0, [], [], []

        def close() -> pd.DataFrame:
            tokens = np.frombuffer(b"".join(held), "<u4")
            row = (part, seq, len(tokens), list(ids), list(lengths), WaveletMatrix.build(tokens).to_bytes())
            return pd.DataFrame([row], columns=["part", "seq", "n_tokens", "doc_ids", "lengths", "matrix"])

        n = 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                data = tokens + end
                held.append(data)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(data) // 4)
                n += len(data) // 4
                if n >= SHARD_TOKENS:
                    yield close()
                    seq, n = seq + 1, 0
                    for x in (held, ids, lengths):
                        x.clear()
        if ids:
            yield close()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(shards, SHARD_FIELDS)
        .write.option("compression", "zstd")
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``start`` among all ids, ``n_tokens``, and the CRC-32 of its ids."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, seq, doc_ids, lengths, matrix in batch.itertuples(index=False):
                data = WaveletMatrix.from_bytes(matrix).ids().astype("<u4")
                ends = np.cumsum(lengths, dtype=np.int64)
                yield pd.DataFrame({
                    "part": np.int32(part),
                    "seq": np.int32(seq),
                    "doc_id": pd.array(doc_ids, "Int64") if None not in doc_ids else pd.array([None if pd.isna(x) else int(x) for x in doc_ids], "Int64"),
                    "local": ends - lengths,
                    "n_tokens": np.asarray(lengths, np.int64),
                    "ids_crc32": [zlib.crc32(data[e - n : e]) for e, n in zip(ends, lengths, strict=True)],
                })

    shards = spark.read.parquet(folder)
    sizes = shards.select("part", "seq", "n_tokens")
    # Starts of shards from counts alone: first of parts, then within each.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")
    )
    within = Window.partitionBy("part").orderBy("seq")
    starts = sizes.select("part", "seq", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("shard_start")).join(parts, "part")
    found = shards.select("part", "seq", "doc_ids", "lengths", "matrix").mapInPandas(
        documents, "part int, seq int, doc_id long, local long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, ["part", "seq"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"
    )
