"""Exact nearest vectors by inner product of whole-number components.

Vectors are turned into whole numbers first, so scores are exact and don't depend on the
order of summing. Each task multiplies its shard with the questions in tiles, picks each
question's best of a tile, and hands on only those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.shard_search import Best, best_rows, search_shards

#: Components count in whole parts of one, so many to one.
PARTS = 256
SHARD_ROWS = 16_384
TILE = 256
#: Doubles hold whole numbers up to this exactly, and longs up to the other.
EXACT, LONGEST = 2.0**53, 2.0**63


def whole(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors of one dimension as a matrix of whole numbers, still as doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * parts), -(2.0**62), 2.0**62).reshape(len(vectors), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers; beyond a long's range its nearest end."""
    near = a @ b.T
    if not a.size or np.abs(a).sum(1).max() * np.abs(b).max() < EXACT:
        return near.astype(np.int64)
    ends = np.iinfo(np.int64)
    exact = a.astype(np.int64) @ b.astype(np.int64).T
    return np.where(np.abs(near) < LONGEST, exact, np.where(near > 0, ends.max, -ends.max))


class Tiles:
    """One shard's vectors, to be multiplied with questions."""

    def __init__(self, rows: pa.Table, k: int, parts: int) -> None:
        rows = rows.combine_chunks()
        self.ids, self.k, self.parts = np.asarray(rows["id"]), k, parts
        self.vectors = whole(pa.concat_arrays(rows["embedding"].chunks), parts)

    def best(self, questions: pa.RecordBatch) -> Best:
        for at in range(0, len(questions), TILE):
            tile = questions.slice(at, TILE)
            for question, scores in zip(tile["id"].to_pylist(), products(whole(tile["embedding"], self.parts), self.vectors)):
                own = np.count_nonzero(self.ids == question)
                places = best_rows(scores, self.ids, self.k + own)
                places = places[self.ids[places] != question][: self.k]
                yield question, self.ids[places], scores[places]


def finite(vector: str) -> Column:
    """Whether a vector isn't null and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def exact_nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int = PARTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of ``vectors`` with the highest scores.

    Both tables have ``vec_id`` and ``embedding`` and are read from files. ``score`` is the inner product of the
    vectors with each component rounded down to a whole number of ``parts``-ths; equal
    scores rank by ``vec_id``, ranks count from 1, and a query's own id is left out.
    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without an id; vectors of different dimensions don't meet. Each row is a candidate, so
    an id on several rows may come out more than once; as a query it asks with the
    smallest of its vectors.
    """
    taking = finite("embedding") & F.col("vec_id").isNotNull()
    columns = F.col("vec_id").alias("id"), "embedding", F.size("embedding").alias("size")
    rows = vectors.where(taking).select(*columns)
    asked = queries.where(taking).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(*columns)
    found = search_shards(rows, asked, lambda shard: Tiles(shard, k, parts), k, SHARD_ROWS, apart="size")
    return found.select(F.col("question").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
