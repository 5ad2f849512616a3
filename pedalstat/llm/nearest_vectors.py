"""Nearest vectors by inner product, from a robust-pruned graph for each shard.

A vector enters its shard's graph by a greedy search for its neighbours. Of those found
it keeps diverse ones: a candidate goes if one kept already lies nearer to it than the
new vector does, first strictly, then relaxed by a factor. Queries walk every shard's
graph with a beam, and the nearest of all shards are kept.

Inner products turn into distances by one more component, which brings all vectors of a
graph to the length of its longest. Beside a far longer vector the others would all seem
equally near, so a shard has a graph for each range of lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.llm.vector_graphs import beam_search, diverse_neighbours, insert, nearest_of
from pedalstat.llm.vector_shards import ask_shards, usable

DEGREE = 32
BEAM = 160
RELAXATIONS = (1.0, 1.2)
PIVOTS = 256
LARGEST_STEP = 2048
#: How many times as long as its shortest vector the longest of a graph may be.
LENGTHS = 16.0


class PrunedGraph:
    """Graph over the vectors of one shard, entered at the nearest of a few pivots."""

    def __init__(self, vectors: np.ndarray, beam: int = BEAM) -> None:
        self.original, self.beam = vectors.astype(np.float64), beam
        longest = np.sqrt((self.original**2).sum(1).max())
        lifted = np.sqrt(np.maximum(1 - ((self.original / longest) ** 2).sum(1), 0))
        self.vectors = np.concatenate([self.original / longest, lifted[:, None]], axis=1).astype(np.float32)
        n = len(vectors)
        self.links = np.full((n, DEGREE), -1, np.int64)
        order = np.random.default_rng(0).permutation(n)
        self.pivots = first = order[:PIVOTS]
        self.links[first] = diverse_neighbours(self.vectors, first, np.tile(first, (len(first), 1)), DEGREE, RELAXATIONS)
        done = len(first)
        while done < n:
            rows = order[done : done + min(done, LARGEST_STEP)]
            starts = nearest_of(self.vectors, self.pivots, self.vectors[rows], 4)
            insert(self.vectors, self.links, rows, starts, BEAM // 2, RELAXATIONS)
            done += len(rows)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` nearest found for each query (-1: none), and their inner products in double precision.

        Equally near ones come in the order of their rows.
        """
        queries = queries.astype(np.float64)
        unit = queries / np.sqrt((queries**2).sum(1, keepdims=True))
        lifted = np.concatenate([unit, np.zeros((len(unit), 1))], axis=1).astype(np.float32)
        starts = nearest_of(self.vectors, self.pivots, lifted, 4)
        found, _ = beam_search(self.vectors, self.links, lifted, starts, max(self.beam, 2 * k))
        found = np.sort(found, axis=1)
        scores = np.stack([np.einsum("kd,d->k", self.original[f], q) for f, q in zip(found, queries)])
        scores[found < 0] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)


def length_ranges(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows by length: each range starts at the longest vector left and ends at a ``LENGTHS``-th of it."""
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(1)
    lengths = largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(1))
    order, ranges = np.argsort(-lengths, kind="stable"), []
    while len(order):
        inside = lengths[order] * LENGTHS >= lengths[order[0]]
        ranges.append(np.sort(order[inside]))
        order = order[~inside]
    return ranges


class _Neighbours:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        order = np.argsort(ids, kind="stable")  # so that equal scores come by id
        self.ids, self.k, vectors = ids[order], k, vectors[order]
        self.graphs = [(rows, PrunedGraph(vectors[rows])) for rows in length_ranges(vectors)]

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        found, scores = np.full((len(ids), 0), -1), np.zeros((len(ids), 0))
        for rows, graph in self.graphs:
            near, products = graph.nearest(vectors, self.k)
            found = np.concatenate([found, np.where(near >= 0, rows[near], -1)], axis=1)
            scores = np.concatenate([scores, products], axis=1)
            best = np.lexsort((found, -scores), axis=1)[:, : self.k]
            found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
        there = found >= 0
        query = np.repeat(ids, there.sum(1))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.ids[found[there]]), pa.array(scores[there])], ["query", "near", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest rows of ``vectors``, itself left out.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the inner product in double
    precision; equal scores rank by ``vec_id``, ranks count from 1. Rows without an id, and
    vectors that are null, empty or zero or hold null or non-finite components, take no
    part. Equal vectors enter the index as one and come out with all their rows. An id on
    several rows ranks by its best one.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    # Of equal vectors, no query can return more than the first k beside itself.
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = rows.distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1)
    members = first.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    questions = asked.groupBy("embedding").agg(F.min("vec_id").alias("id"))

    def build(ids: np.ndarray, _: np.ndarray, vectors: np.ndarray) -> _Neighbours:
        return _Neighbours(ids, vectors, k + 1)

    found = ask_shards(members.select("id", F.lit(0).cast("long").alias("extra"), "embedding"), questions, build, "query long, near long, score double")
    copies = members.select(F.col("id").alias("near"), F.explode("ids").alias("vec_id"))
    spread = found.join(copies, "near").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    spread = spread.withColumn("nth", best).where(F.col("nth") <= k + 1)
    answers = spread.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    askers = asked.distinct().join(questions, "embedding").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).distinct()
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    ranked = askers.join(answers, "query").select("query_id", F.posexplode(others).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
