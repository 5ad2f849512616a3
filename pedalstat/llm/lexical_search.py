"""Ranked word search by inner products of sparse vectors, exact through ball trees.

A document's vector holds for each of its terms how much the term counts in a text of its
length, and a question's vector how rare its terms are, so a score is an inner product.
Each shard's documents stand in a tree of balls. No document of a ball can score more than
its centroid does plus the radius times the question's length, so a search that opens the
most promising ball first ends once the best one left can't reach the worst kept score.

Bounds are computed in doubles and widened by more than their rounding error. Scores are
sums of 64-bit integers.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.shard_search import Best, best_rows, search_shards
from pedalstat.workspace import saved

SHARD_ROWS = 4096
LEAF = 64
TEXTS = 200
#: Questions that share a tree, which only knows the terms that they ask for.
TOGETHER = 256
#: By how much bounds are widened, relative to the sums they come from.
MARGIN = 1e-9

#: A-Z turn into a-z; ASCII characters that are no letters or digits turn into spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        for at in range(0, len(batch) or 1, TEXTS):  # few texts at a time: their words take many times the room
            found = [Counter((text.as_py() or b"").translate(_TERMS).split()) for text in batch[at : at + TEXTS].cast(pa.binary())]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            counts = np.fromiter((n for words in found for n in words.values()), np.int64, offsets[-1])
            totals = pa.array([words.total() for words in found], pa.int64())
            joined = pa.array([b" ".join(words) for words in found], pa.binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([totals, joined, pa.ListArray.from_arrays(offsets, counts)], ["n", "terms", "counts"])


def term_counts(text: str) -> Column:
    """``(n, terms, counts)``: a text's number of terms, its different terms joined by spaces, and how often each occurs."""
    return F.arrow_udf(_count, "n long, terms string, counts array<long>")(text)


def places_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of several runs, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class BallTree:
    """Balls over the sparse vectors of some documents, each split in halves until few are left.

    Row ``r`` has the values ``values[starts[r] : starts[r + 1]]`` of the terms ``terms[...]``.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int) -> None:
        lengths = np.diff(starts)
        squares = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        order = np.arange(len(lengths))
        self.runs, self.children, centroids, radii = [(0, len(order))], [], [], []
        for node, (a, b) in enumerate(self.runs):  # grows as balls are split
            rows = order[a:b]
            at = places_of(starts[rows], lengths[rows])
            owner, term, value = np.repeat(np.arange(b - a), lengths[rows]), terms[at], values[at].astype(float)
            centroid = np.bincount(term, value, size) / (b - a)

            def away(point: np.ndarray) -> tuple[np.ndarray, float]:
                """Squared distances of the rows from a point, and what their rounding may come to."""
                inner, own = np.bincount(owner, value * point[term], b - a), point @ point
                return squares[rows] - 2 * inner + own, MARGIN * (squares[rows].max() + own)

            distances, error = away(centroid)
            centroids.append(centroid)
            radii.append(np.sqrt(max(distances.max(), 0) + error))
            self.children.append(())
            if b - a > LEAF:
                first = self._row(starts, terms, values, rows[distances.argmax()], size)
                from_first, _ = away(first)
                second = self._row(starts, terms, values, rows[from_first.argmax()], size)
                nearer, middle = from_first - away(second)[0], (b - a) // 2
                order[a:b] = rows[np.argpartition(nearer, middle)]
                self.children[node] = (len(self.runs), len(self.runs) + 1)
                self.runs += [(a, a + middle), (a + middle, b)]
        self.centroids, self.radii, self.order = np.array(centroids), np.array(radii), order
        at = places_of(starts[order], lengths[order])
        self.terms, self.values = terms[at], values[at]
        self.starts = np.concatenate([[0], np.cumsum(lengths[order])])

    @staticmethod
    def _row(starts: np.ndarray, terms: np.ndarray, values: np.ndarray, row: int, size: int) -> np.ndarray:
        own = slice(starts[row], starts[row + 1])
        return np.bincount(terms[own], values[own].astype(float), size)

    def bounds(self, questions: np.ndarray) -> np.ndarray:
        """The highest score that each ball may hold for each question."""
        doubles = questions.astype(float)
        lengths = np.sqrt((doubles**2).sum(1))
        return (doubles @ self.centroids.T + lengths[:, None] * self.radii) * (1 + MARGIN) + 1

    def best(self, question: np.ndarray, bounds: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scoring rows above 0, equal scores by id."""
        near, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[1]
            for child in self.children[node]:
                heapq.heappush(waiting, (-bounds[child], child))
            if self.children[node]:
                continue
            a, b = self.runs[node]
            at = slice(self.starts[a], self.starts[b])
            found = np.add.reduceat(question[self.terms[at]] * self.values[at], self.starts[a:b] - self.starts[a])
            enough = np.flatnonzero(found >= least)
            if len(enough):
                near, scores = np.concatenate([near, ids[self.order[a + enough]]]), np.concatenate([scores, found[enough]])
                kept = best_rows(scores, near, k)
                near, scores = near[kept], scores[kept]
                least = max(least, scores[-1]) if len(kept) == k else least
        return near, scores


class _Documents:
    """A shard's documents, from which a tree is built for each group of questions."""

    def __init__(self, rows: pa.Table, k: int) -> None:
        rows = rows.combine_chunks()
        terms = pc.split_pattern(rows["terms"], " ").combine_chunks()
        self.ids, self.k = np.asarray(rows["id"]), k
        self.terms, self.lengths = terms.flatten(), np.diff(np.asarray(terms.offsets))
        self.values = np.asarray(pc.list_flatten(rows["values"]))

    def best(self, questions: pa.RecordBatch) -> Best:
        for at in range(0, len(questions), TOGETHER):
            some = questions.slice(at, TOGETHER)
            asked = pc.split_pattern(some["terms"], " ")
            lengths, flat, weights = np.asarray(pc.list_value_length(asked)), asked.flatten(), np.asarray(some["values"].flatten())
            known = pc.unique(flat)
            place = np.asarray(pc.fill_null(pc.index_in(self.terms, known), -1))
            there = place >= 0
            counts = np.bincount(np.repeat(np.arange(len(self.ids)), self.lengths)[there], minlength=len(self.ids))
            rows = np.flatnonzero(counts)  # others hold no term that is asked for
            if not len(rows):
                continue
            tree = BallTree(np.concatenate([[0], np.cumsum(counts[rows])]), place[there], self.values[there], len(known))
            vectors = np.zeros((len(some), len(known)), np.int64)
            vectors[np.repeat(np.arange(len(some)), lengths), np.asarray(pc.index_in(flat, known))] = weights
            ids = self.ids[rows]
            for question, vector, bounds in zip(some["id"].to_pylist(), vectors, tree.bounds(vectors)):
                yield question, *tree.best(vector, bounds, ids, self.k)


def _whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def search_words(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each of ``items`` the ``k`` documents that fit its words best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are
    runs of letters and digits, and of all characters beyond ASCII; A-Z count as a-z. A
    term weighs more the fewer documents hold it, and counts less with each repeat and in
    longer documents. Scores are whole numbers above 0; equal ones rank by ``doc_id``, and
    ranks count from 1. Null and empty texts have no terms. Repeated documents count each time,
    and each may come out; those without an id count but don't come out. An item id on
    several rows asks with the smallest of its texts; items without an id ask nothing.
    """
    terms = saved(docs.select(F.col("doc_id").alias("id"), term_counts("text").alias("found")).select("id", "found.*").where("n > 0"), "terms")
    n_docs, n_terms = terms.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    every, total = F.lit(n_docs).cast("long"), F.lit(n_terms).cast("long")

    texts = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").alias("id")).agg(F.min("text").alias("text"))
    asked = texts.select("id", term_counts("text").alias("found"))
    asked = asked.select("id", F.inline(F.arrays_zip(F.split("found.terms", " ").alias("term"), F.col("found.counts").alias("n"))))
    holding = terms.select(F.explode(F.split("terms", " ")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    rare = F.floor(1000 * F.log((2 * every + 2).cast("double") / (2 * F.col("holding") + 1))).cast("long")
    weighed = asked.join(holding, "term").groupBy("id").agg(F.collect_list(F.struct("term", (F.col("n") * rare).alias("value"))).alias("terms"))
    questions = weighed.select("id", F.array_join("terms.term", " ").alias("terms"), F.col("terms.value").alias("values"))

    length = 25 + _whole(75 * F.col("n") * every, total)
    counted = F.transform("counts", lambda c: _whole(1_000_000_000 * c, 1000 * c + 8 * length))
    rows = terms.where("id IS NOT NULL").select("id", "terms", counted.alias("values"))
    found = search_shards(rows, questions, lambda shard: _Documents(shard, k), k, SHARD_ROWS)
    return found.select(F.col("question").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
