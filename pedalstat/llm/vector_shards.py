"""Questions put to all vectors of a table, one shard at a time.

Distinct vectors are dealt to shards of a bounded size, and each question goes to every
shard. A task reads a shard's vectors first, builds its index, and answers the questions
as they stream in, so it never holds more than one shard and one batch. Where there are very many questions, several
tasks share them, each with an index of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of a shard. Each question is asked once for each shard, so larger ones save work; with 1,000
#: components, a shard of this size and its index take about half a gigabyte of a task.
SHARD_ROWS = 32_768
#: Questions of a task, so many that building its index is a small part of its work.
QUESTIONS = 262_144


class ShardIndex(Protocol):
    """What a shard's vectors are turned into; ``ids`` and ``extra`` belong to the rows of ``vectors``."""

    def answer(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch: ...


Build = Callable[[np.ndarray, np.ndarray, np.ndarray], ShardIndex]


def usable(vector: str) -> Column:
    """Whether a vector has a length: it isn't null, empty or zero, and all its components are finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def ask_shards(members: DataFrame, questions: DataFrame, build: Build, schema: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Answers of every shard of ``members`` to every row of ``questions``.

    ``members`` has ``id long, extra long, embedding`` with distinct embeddings, and
    ``questions`` has ``id, embedding``. Vectors meet only those of their own dimension.
    """
    shards, parts = 1 + members.count() // shard_rows, 1 + questions.count() // QUESTIONS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size, none = F.size("embedding").alias("size"), F.lit(0).cast("long").alias("extra")
    own = lambda n: F.pmod(F.xxhash64("embedding"), F.lit(n)).cast("int")
    dealt = members.select(size, own(shards).alias("shard"), every(parts).alias("part"), F.lit(False).alias("asks"), "id", "extra", "embedding")
    asked = questions.select(size, every(shards).alias("shard"), own(parts).alias("part"), F.lit(True).alias("asks"), "id", none, "embedding")
    met = dealt.union(asked).repartitionById(shards * parts, F.col("shard") * parts + F.col("part"))
    met = met.sortWithinPartitions("size", "shard", "asks")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, index = None, [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("size", "shard", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                key, part = tuple(keys[a, :2]), batch.slice(a, b - a)
                vectors = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                if key != now:
                    now, parts, index = key, [], None
                if not keys[a, 2]:
                    parts.append((np.asarray(part["id"]), np.asarray(part["extra"]), vectors))
                elif parts:
                    index = index or build(*(np.concatenate(c) for c in zip(*parts)))
                    yield index.answer(np.asarray(part["id"]), vectors)

    return met.mapInArrow(answers, schema)
