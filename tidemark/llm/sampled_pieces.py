"""Sampled SentencePiece segmentations that can be drawn again and decoded exactly.

Every way to spell a text with the model's pieces is a path through a lattice.
Forward filtering sums the weights of all paths to each position; sampling
backwards from the end then draws a path with the right probability. Texts are
cut wherever no piece can reach across, which changes no probability and lets
equal words share a lattice. The random numbers depend only on the row's key
and the place in its text, so the same row gives the same ids wherever and
however often it is encoded.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Lattice edges a worker remembers.
CACHED_EDGES = 2_000_000
#: Characters of documents encoded at a time.
TEXT_AT_ONCE = 400_000
#: Words encoded at a time.
WORDS_AT_ONCE = 200_000
#: New words whose lattices are built at a time.
NEW_AT_ONCE = 20_000
START = -1


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceLattices:
    """The lattices of all words seen so far, in flat arrays.

    An edge ends at a node; edges of a node lie together. ``reach`` holds the
    node's number plus the summed probability of its edges so far, so that one
    binary search finds the edge for a node and a random number.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        pieces, self.text_of, self.byte_ids = {}, [], {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.text_of.append(bytes([int(piece[3:-1], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.text_of.append(b"")
            else:
                pieces[piece.replace(SPACE, " ")] = i
                self.text_of.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs byte pieces to spell any text")
        chars = sorted({c for piece in pieces for c in piece})
        if not pieces.keys() >= set(chars):
            raise ValueError("every character of a piece must be a piece too")
        # Merge ranks stand in for frequencies, which fall about as one over the rank.
        self.weight = np.array([(2.0 - min(sp.get_score(i), 0.0)) ** -sharpness for i in range(sp.get_piece_size())])

        #: Characters numbered from 1; 0 has no piece.
        self.char = np.zeros(0x110000, np.int64)
        self.char[code_points("".join(chars))] = np.arange(1, len(chars) + 1)
        #: Characters that stand side by side in a piece, and so may not be cut apart.
        self.joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        for piece in pieces:
            inside = self.char[code_points(piece)]
            self.joined[inside[:-1], inside[1:]] = True
        # Beginnings of pieces are numbered; a step leads from one, by a character, to a longer one.
        begun = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                begun.setdefault(piece[:end], len(begun))
        self.width = len(chars) + 1
        longer = list(begun)[1:]
        steps = np.array([begun[x[:-1]] for x in longer]) * self.width + self.char[code_points("".join(x[-1] for x in longer))]
        order = np.argsort(steps)
        self.steps, self.leads_to = steps[order], order + 1
        self.whole = np.array([pieces.get(x, -1) for x in begun], np.int32)
        self.forget()

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.nodes = 0
        self.reach, self.piece, self.before = array("d"), array("i"), array("i")

    def cut(self, text: str) -> list[str]:
        """The text's words: its shortest parts that no piece reaches across."""
        chars = self.char[code_points(text)]
        cuts = (np.flatnonzero(~self.joined[chars[:-1], chars[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)] if text else []

    def _append(self, reach: np.ndarray, piece: np.ndarray, before: np.ndarray) -> None:
        self.reach.frombytes(reach.astype(np.float64).tobytes())
        self.piece.frombytes(piece.astype(np.int32).tobytes())
        self.before.frombytes(before.astype(np.int32).tobytes())

    def _add_bytes(self, char: str) -> None:
        """A character without a piece is spelt by its bytes, one after another."""
        ids = np.array([self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass")])
        nodes = self.nodes + np.arange(len(ids))
        self._append(nodes + 1.0, ids, np.append(START, nodes[:-1]))
        self.nodes += len(ids)
        self.ends[char] = self.nodes - 1

    def _edges(self, chars: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each possible piece starts, its length and its id. ``last`` is the end of a character's word."""
        at, begun, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        found = []
        while len(at):
            step = begun * self.width + chars[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, begun, length = at[known], self.leads_to[place[known]], length + 1
            piece = self.whole[begun]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), length), piece[whole]))
            more = at + length < last[at]
            at, begun = at[more], begun[more]
        start, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        return start, size, piece

    def add(self, words: list[str]) -> None:
        """Filter forwards through words that ``cut`` has made, all at once."""
        chars = self.char[code_points("".join(words))]
        size = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(size)
        # Nodes stand behind characters and are numbered by their place in the word first.
        place = np.arange(len(chars)) - np.repeat(last - size, size)
        order = np.argsort(place, kind="stable")
        node = np.empty(len(chars), np.int64)
        node[order] = np.arange(len(chars))
        start, length, piece = self._edges(chars, np.repeat(last, size))
        to = node[start + length - 1]
        by_node = np.argsort(to, kind="stable")
        start, piece, to = start[by_node], piece[by_node], to[by_node]
        before = np.where(place[start] == 0, START, node[start - 1])

        # Sums are kept as fractions and powers of two, as those of long words are tiny.
        first = np.searchsorted(to, np.arange(len(chars) + 1))
        fraction, power = np.ones(len(chars) + 1), np.zeros(len(chars) + 1, np.int64)  # START is the last one
        previous = np.where(place[order] == 0, START, node[order - 1])
        share = self.weight[piece]
        levels = np.searchsorted(place[order], np.arange(int(size.max()) + 1)).tolist()
        for a, b in zip(levels, levels[1:], strict=False):
            edges = slice(first[a], first[b])
            source, scale = before[edges], power[previous[a:b]]
            share[edges] = np.ldexp(share[edges] * fraction[source], power[source] - scale[to[edges] - a])
            fraction[a:b], grown = np.frexp(np.add.reduceat(share[edges], first[a:b] - first[a]))
            power[a:b] = scale + grown
        total = np.add.reduceat(share, first[:-1])
        rank = np.arange(len(to)) - first[to]
        for r in range(1, int(rank.max()) + 1):
            later = np.flatnonzero(rank == r)
            share[later] += share[later - 1]
        reach = np.minimum(share / total[to], 1.0)
        reach[first[1:] - 1] = 1.0
        self._append(self.nodes + to + reach, piece, np.where(before == START, START, before + self.nodes))
        self.ends.update(zip(words, (self.nodes + node[last - 1]).tolist(), strict=True))
        self.nodes += len(chars)

    def sample(self, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words one after another, and the number of each word's."""
        if len(self.piece) > CACHED_EDGES:
            self.forget()
        new = []
        for word in set(words).difference(self.ends):
            if len(word) == 1 and not self.char[ord(word)]:
                self._add_bytes(word)
            else:
                new.append(word)
        for i in range(0, len(new), NEW_AT_ONCE):
            self.add(new[i : i + NEW_AT_ONCE])
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int32)
        node = np.fromiter(map(self.ends.__getitem__, words), np.int32, len(words))
        reach, piece, before = np.frombuffer(self.reach), np.frombuffer(self.piece, np.int32), np.frombuffer(self.before, np.int32)
        # In order of their nodes, equal words read the same stretch of the arrays.
        alive, steps, counts = np.argsort(node), [], np.zeros(len(words), np.int32)
        node = node[alive]
        while len(alive):
            chance = uniform(seeds[alive] + np.uint64(len(steps)))
            edge = np.minimum(np.searchsorted(reach, node + chance, side="right"), len(reach) - 1)
            steps.append((alive, piece[edge]))
            counts[alive] += 1
            node = before[edge]
            alive, node = alive[node != START], node[node != START]
        ends = np.cumsum(counts, dtype=np.int64)
        ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        for back, (at, drawn) in enumerate(steps, 1):
            ids[ends[at] - back] = drawn
        return ids, counts

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that every text is given in front."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def uniform(x: np.ndarray) -> np.ndarray:
    """Random numbers in [0, 1) that depend on ``x`` alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    # One bit less than a double holds, as node numbers are added.
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(40)).astype(np.float64) / 2.0**24


def row_seed(key: str, seed: int) -> int:
    data = key.encode()
    return zlib.crc32(data, seed) << 32 | zlib.crc32(data[::-1], seed + 1)


_lattices: dict[tuple[int, float], PieceLattices] = {}


def lattices(model: bytes, sharpness: float) -> PieceLattices:
    """One set of lattices per worker process, whatever the number of its tasks."""
    key = (zlib.crc32(model), sharpness)
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = PieceLattices(model, sharpness)
    return _lattices[key]


def encode_texts(known: PieceLattices, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
    """Sampled piece ids of each text, with a space before it as the model's own encoder puts one."""
    out: list[np.ndarray] = []
    words: list[str] = []
    sizes: list[int] = []

    def flush() -> None:
        first = np.repeat(np.array(seeds[len(out) : len(out) + len(sizes)], np.uint64), sizes)
        place = np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum([0, *sizes[:-1]]).astype(np.uint64), sizes)
        ids, counts = known.sample(words, first + place * np.uint64(0x9E3779B97F4A7C15))
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[np.cumsum([0, *sizes])]
        out.extend(ids[a:b] for a, b in zip(ends, ends[1:], strict=False))
        words.clear()
        sizes.clear()

    for text in texts:
        found = known.cut(" " + text if text else "")
        words += found
        sizes.append(len(found))
        if len(words) >= WORDS_AT_ONCE:
            flush()
    if sizes:
        flush()
    return out


def encode_documents(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``doc_id``, sampled ``ids``, ``n_pieces``, and ``lossless``: decoding gives the text back.

    One row per input row. A NULL text has NULL ids, an empty one none. Rows
    with the same ``doc_id`` draw the same random numbers; NULL is a key too.
    Other columns are ignored. ``sharpness`` above 1 prefers frequent pieces
    more strongly.
    """
    send = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lattices(send.value, sharpness)
        for batch in batches:
            texts, start, size = batch["text"].tolist(), 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size < TEXT_AT_ONCE and end < len(texts):
                    continue
                part = [t or "" for t in texts[start:end]]
                ids = encode_texts(known, part, [row_seed(str(k), seed) for k in batch["key"][start:end]])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"][start:end].astype("Int64").array,
                    "ids": [None if t is None else i for t, i in zip(texts[start:end], ids, strict=True)],
                    "n_pieces": [len(i) for i in ids],
                    "lossless": [known.decode(i) == t for t, i in zip(part, ids, strict=True)],
                })
                start, size = end, 0

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("key"), "text"
    )
    return rows.mapInPandas(encode, "doc_id long, ids array<int>, n_pieces int, lossless boolean")
