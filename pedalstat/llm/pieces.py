"""Encoding to and decoding from the pieces of a merge-type SentencePiece vocabulary.

A text is encoded by an agenda: all adjacent symbol pairs that form a piece wait
in a heap, best score first and leftmost among equals, and each merge puts the
pairs with its new neighbours on the agenda. No piece of such a vocabulary runs
over from a word into the next white space, so a text falls into segments (white
space and the word after it) that merge independently. Segments recur, so each
task keeps the ids of those it has met, up to a fixed number. Short segments new in
an Arrow batch go through their agendas side by side, one merge of each at a time,
and all new ones are checked against the sentencepiece library together.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")
KNOWN_SEGMENTS = 150_000
SHORT = 32
SIDE_BY_SIDE = 20_000
TEXTS = 200
TABLE = 1 << 20
SPREAD = 0x9E3779B97F4A7C15
_loaded: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes and decodes whole texts with one model, given as its serialised bytes."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(self.library.vocab_size())
        normal = [i for i in size if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in normal}
        self.cost = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece of this vocabulary runs from a word into the next white space")
        self.known: dict[str, bytes] = {}
        self._tabulate()

    def _tabulate(self) -> None:
        """Lays out symbols and merges as arrays, for agendas that run side by side.

        Symbols are the pieces and, behind them, the characters that occur in pieces
        only. A merge's rank is its place in the order of scores, and ``pairs`` is a hash
        table from two symbols to the rank of their merge.
        """
        symbols = dict(self.ids)
        for char in sorted(set("".join(self.ids)) - set(symbols)):
            symbols[char] = self.library.vocab_size() + len(symbols)
        self.of_char = np.full(0x110000, self.library.vocab_size() + len(symbols), np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        order = sorted((p for p in self.ids if len(p) > 1 and p.strip(SPACE)), key=self.cost.__getitem__)
        if len({self.cost[p] for p in order}) < len(order):
            raise ValueError("two pieces of this vocabulary have one score")
        self.of_rank = np.array([self.ids[p] for p in order])
        self.last = len(order)
        self.pairs, self.ranks = np.full(TABLE, -1), np.full(TABLE, self.last)
        for rank, p in enumerate(order):
            for k in range(1, len(p)):
                if p[:k] in symbols and p[k:] in symbols:
                    key = symbols[p[:k]] << 32 | symbols[p[k:]]
                    slot = key * SPREAD % (1 << 64) >> 44
                    while self.pairs[slot] >= 0:
                        slot = (slot + 1) % TABLE
                    self.pairs[slot], self.ranks[slot] = key, rank

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment, by the agenda."""
        cost, symbols, n = self.cost, list(segment), len(segment)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(cost[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != piece:
                continue
            symbols[i], symbols[j] = piece, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (p := piece + symbols[k]) in cost:
                    heapq.heappush(agenda, (cost[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in cost:
                heapq.heappush(agenda, (cost[p], h, p))
        ids = self.ids
        return [i for s in symbols if s for i in ([ids[s]] if s in ids else [self.bytes[b] for b in s.encode()])]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each symbol pair; ``last`` where it forms no piece."""
        key = left << 32 | right
        slot = (key.view(np.uint64) * np.uint64(SPREAD) >> np.uint64(44)).view(np.int64)
        there = self.pairs[slot]
        rank = np.where(there == key, self.ranks[slot], self.last)
        open_ = np.flatnonzero((there != key) & (there >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % TABLE
            there = self.pairs[slot[open_]]
            hit = there == key[open_]
            rank[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return rank

    def merge_short(self, segments: list[str]) -> list[bytes]:
        """Ids of short segments that start with their only space, as packed 32-bit integers."""
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        place = np.arange(int(sizes.max()) + 1)
        symbols = np.full((len(segments), len(place)), -1)
        symbols[place < sizes[:, None]] = self.of_char[np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)]
        after, before = (np.tile((place + d).astype(np.int8), (len(segments), 1)) for d in (1, -1))
        agenda = np.full(symbols.shape, self.last, np.int32)
        pairs = place < sizes[:, None] - 1
        agenda[pairs] = self._rank(symbols[pairs], symbols[:, 1:][pairs[:, :-1]])
        row = np.arange(len(segments))
        while len(row):
            i = agenda[row].argmin(1)
            rank = agenda[row, i]
            row, i, rank = (x[rank < self.last] for x in (row, i, rank))
            j = after[row, i].astype(np.int64)
            symbols[row, i] = self.of_rank[rank]
            symbols[row, j], agenda[row, j], agenda[row, i] = -1, self.last, self.last
            k = after[row, i] = after[row, j].astype(np.int64)
            before[row, np.minimum(k, len(place) - 1)] = i
            h = before[row, i].astype(np.int64)
            for ends, left, right in ((k < sizes[row], i, k), (h >= 0, h, i)):
                r, x = row[ends], left[ends]
                agenda[r, x] = self._rank(symbols[r, x], symbols[r, right[ends]])
        left = symbols >= 0
        packed, ends = symbols[left].astype(np.int32).tobytes(), (np.cumsum(left.sum(1)) * 4).tolist()
        ids = [packed[a:b] for a, b in zip([0, *ends], ends)]
        for r in np.flatnonzero((symbols >= self.library.vocab_size()).any(1)):
            ids[r] = np.array(self.merge(segments[r]), np.int32).tobytes()  # some characters fall back to bytes
        return ids

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, equal to the library's."""
        if len(self.known) > KNOWN_SEGMENTS:
            self.known.clear()
        cut = [segments_of(text) for text in texts]
        found = [list(map(self.known.get, segments)) for segments in cut]
        new = {s for segments, ids in zip(cut, found) if None in ids for s, i in zip(segments, ids) if i is None}
        for short, some in groupby(sorted(new, key=len), lambda s: len(s) < SHORT and SPACE not in s):
            for part in batched(some, SIDE_BY_SIDE if short else 1):
                whole = [SPACE + s for s in part]
                self._keep(part, self.merge_short(whole) if short else [np.array(self.merge(s), np.int32).tobytes() for s in whole])
        for k, ids in enumerate(found):
            if None in ids:
                found[k] = map(self.known.__getitem__, cut[k])
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def _keep(self, segments: Sequence[str], ids: list[bytes]) -> None:
        """Remembers the ids of new segments after holding them against the library's."""
        right = self.library.encode([s.replace(SPACE, " ") for s in segments], num_threads=1)
        for segment, own, library in zip(segments, ids, right, strict=True):
            if segment and own != array("i", library).tobytes():  # the library takes a lone space for an empty text
                raise RuntimeError(f"{segment[:80]!r} gives {np.frombuffer(own, np.int32)[:20]}, but {library[:20]} in the library")
            self.known[segment] = own


def segments_of(text: str) -> list[str]:
    """Each word with the white space before it, less the space that starts every segment."""
    if not text:
        return []
    if "  " in text or text[0] == " " or SPACE in text:
        return [s[1:] for s in SEGMENT.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, built once in each Python process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _loaded:
        _loaded[key] = PieceEncoder(model)
    return _loaded[key]


def coded_column(text: str | Column, model: bytes) -> Column:
    """``(ids, decoded)`` of a string column: a text's ids, and the text that they decode to.

    Ids are those of the library without begin or end ids; a null text counts as
    empty and has none. ``model`` is the serialised vocabulary, well under a
    megabyte, and travels with the function.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _encoder(model)
        for batch in texts:
            for at in range(0, len(batch), TEXTS):  # few texts at a time: their segments take many times the room
                ids = pieces.encode_batch([t.as_py() or "" for t in batch[at : at + TEXTS]])
                decoded = pa.array([pieces.library.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, np.concatenate(ids)), decoded], ["ids", "decoded"])
            if not len(batch):
                yield pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
        pieces.known.clear()  # the process may serve other tasks next

    return coded(text)


def decoded_column(ids: str | Column, model: bytes) -> Column:
    """Text of a column of id arrays; null where the array is."""

    @F.arrow_udf("string")
    def decoded(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _encoder(model)
        for batch in ids:
            yield pa.array([None if i is None else pieces.library.decode(i) for i in batch.to_pylist()], pa.string())

    return decoded(ids)
