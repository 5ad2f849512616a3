"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` words holds a whole block of half that length that starts
at a multiple of it. So each text is cut into such blocks as anchors, and all rolling
runs of a block's length in the corpus probe them. Around the anchors that another run
has hit, the windows themselves are compared, and adjoining windows that recur make up
the longest exact repeats.

Texts meet in buckets of run hashes. What a task can settle among its own texts it
settles first, so a passage costs one row for each task at most, however many texts
share it, and texts equal in full count as one with copies. Runs are equal if their
64-bit hashes are; for ten trillion words less than one false repeat is expected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 35
#: Words that a task settles at once, and bytes of text for each bucket.
TASK_WORDS = 1 << 20
BUCKET_BYTES = 1 << 24
_FACTOR = 0x9E3779B97F4A7C15
_ASKED = "bucket int, runs binary, texts binary, places binary"
_FOUND = "text_id long, place int"


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of a UTF-8 text; words are runs without ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, put together from runs of doubling length."""
    if len(words) < length:
        return words[:0]
    part, size, total, done = words, 1, None, 0
    while True:
        factor = np.uint64(pow(_FACTOR, size, 1 << 64))
        if length & size:
            total = part if total is None else total[: len(part) - done] * factor + part[done:]
            done += size
        if done == length:
            break
        part, size = part[:-size] * factor + part[size:], size * 2
    mixed = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Run(NamedTuple):
    """Runs of a task's texts: hash, text and first word of each, and whether to ask about it."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    asked: np.ndarray
    copied: np.ndarray


def _grouped(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The rows of each bucket, packed."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        yield int(bucket[a]), *(c[a:b].tobytes() for c in columns)


def _settle(runs: list[Run], buckets: int, kind: type) -> Iterator[pa.RecordBatch]:
    """Rows for the buckets: runs asked about, runs only told of, and places known to recur.

    A run's bucket comes from the upper half of its hash, and ``kind`` says how many of
    its lower bits the bucket compares.
    """
    run = Run(*map(np.concatenate, zip(*runs)))
    _, where, counts = np.unique(run.hashes, return_inverse=True, return_counts=True)
    again = (counts[where] > 1) | run.copied
    asked = run.asked & ~again
    first = np.zeros(len(counts), np.int64)
    first[where] = np.arange(len(where))
    told = np.ones(len(counts), bool)
    told[where[asked]] = False
    told = run.hashes[first[told]]
    settled = run.asked & again
    bucket = lambda h: (h >> np.uint64(32)) % np.uint64(buckets)
    none = b""
    rows = [(b, runs, none, none) for b, runs in _grouped(bucket(told).astype(np.int64), told.astype(kind))]
    rows += _grouped(bucket(run.hashes[asked]).astype(np.int64), run.hashes[asked].astype(kind), run.texts[asked], run.places[asked])
    # By text, so that copies of a text in several tasks meet.
    of_text = (run.texts[settled].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    rows += [(b, none, *known) for b, *known in _grouped(of_text, run.texts[settled], run.places[settled])]
    for at in range(0, len(rows), 256):
        columns = zip(*rows[at : at + 256])
        types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "runs", "texts", "places"])


_NO_RUN = (np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int32))


def _compare(kind: type) -> Callable[[pa.Table], pa.Table]:
    """Function that finds, among the rows of a bucket, the asked runs that occur twice and passes on known places."""

    def compare(table: pa.Table) -> pa.Table:
        told, asked, known = [np.zeros(0, kind)], [_NO_RUN], [_NO_RUN]
        for packed in zip(*(table[c].to_pylist() for c in ("runs", "texts", "places"))):
            run, text, place = (np.frombuffer(p, k) if p else np.zeros(0, k) for p, k in zip(packed, (kind, np.int64, np.int32)))
            told.append(run)
            if len(text):
                (asked if len(run) else known).append((run, text, place))
        every = np.sort(np.concatenate(told))
        twice = np.append(np.unique(every[1:][every[1:] == every[:-1]]), every[-1:])
        own, text, place = (np.concatenate(c) for c in zip(*asked))
        own = own.astype(kind)
        at = np.searchsorted(twice[:-1], own)
        hit = (at < len(twice) - 1) & (twice[at] == own) if len(own) else np.zeros(0, bool)
        text, place = (np.concatenate([x[hit], *y]) for x, y in zip((text, place), list(zip(*known))[1:]))
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
        return pa.table({"text_id": pa.array(text[new]), "place": pa.array(place[new])})

    return compare


def _recurring(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """``(text_id, places)`` of what occurs elsewhere too.

    Without a column ``near``, all runs of half a window take part, and those at the
    anchors are asked about. With it, whole windows take part, and are asked about, that
    hold one of the anchors that it lists as the first one.
    """
    block = (window + 1) // 2
    narrow = "near" in texts.columns
    length, kind = (window, np.uint64) if narrow else (block, np.uint32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, seen, size = [], {}, 0
        for batch in batches:
            near = batch["near"] if narrow else None
            for k, (text_id, text) in enumerate(zip(batch["text_id"].to_pylist(), batch["text"])):
                if text_id in seen:
                    runs[seen[text_id]].copied[:] = True
                    continue
                words = word_hashes(text.as_py() or b"")
                hashes = run_hashes(words, length)
                if narrow:
                    places = np.asarray(near[k].values, np.int32)[:, None] - np.arange(block, dtype=np.int32)
                    places = np.unique(places[(places >= 0) & (places < len(hashes))])
                    asked = np.ones(len(places), bool)
                else:
                    places = np.arange(len(hashes) if len(words) >= window else 0, dtype=np.int32)
                    asked = places % block == 0
                if len(places):
                    seen[text_id] = len(runs)
                    runs.append(Run(hashes[places], np.full(len(places), text_id), places, asked, np.zeros(len(places), bool)))
                    size += len(places)
                if size >= TASK_WORDS:
                    yield from _settle(runs, buckets, kind)
                    runs, seen, size = [], {}, 0
        if runs:
            yield from _settle(runs, buckets, kind)

    found = texts.mapInArrow(ask, _ASKED).groupBy("bucket").applyInArrow(_compare(kind), _FOUND)
    return found.groupBy("text_id").agg(F.collect_list("place").alias("places"))


def _without(window: int) -> Callable[..., Column]:
    """Function of a text and places: the text without the words of the windows that start there."""

    @F.arrow_udf("n_words long, n_removed long, text string")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        totals, removed, left = [], [], []
        for text, starts in zip(texts, places):
            words = kept = (text.as_py() or b"").split()
            if starts.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                at = np.unique(np.asarray(starts.values))
                change[at] += 1
                change[at + window] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            totals.append(len(words))
            removed.append(len(words) - len(kept))
            left.append(b" ".join(kept).decode(errors="replace"))
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    return without


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for each row of ``docs``.

    A word goes if a window of ``window`` words that covers it occurs at another place
    too, in the same text or another; so repeated rows lose all words, unless they have
    fewer than a window. ``text`` holds the words left, joined by one space. A null text
    has no words. Ids play no part, and other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    # The two joins below read one shuffle of this table: their left sides are the same plan.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    anchors = _recurring(texts, window, buckets).withColumnRenamed("places", "near")
    windows = _recurring(texts.join(anchors, "text_id", "left").where("near IS NOT NULL"), window, buckets)
    left = texts.join(windows, "text_id", "left").select("doc_id", _without(window)("text", "places").alias("left"))
    return left.select("doc_id", "left.n_words", "left.n_removed", "left.text")
