"""Exact search of a whole table, one shard at a time.

The rows of a table are dealt to shards of a bounded size, and questions to parts of a
bounded size. Each pair of a shard and a part is one task, which reads the shard first,
builds an index and answers the questions as they stream in. Each question's best rows of
all shards are then merged like a tree, a few lists at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTIONS = 16_384
#: Lists that are merged at a time.
MERGED = 16

Best = Iterator[tuple[int | None, np.ndarray, np.ndarray]]


class ShardIndex(Protocol):
    """What a shard's rows are turned into. Answers each question with its id and its best rows' ids and scores."""

    def best(self, questions: pa.RecordBatch) -> Best: ...


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest of some scores, highest first and equal ones by id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _lists(best: Best) -> pa.RecordBatch:
    """Answers as rows; scores change their sign, so that lists sort by them and then by id."""
    asked, counts, ids, scores = [], [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for question, near, score in best:
        if len(near):
            asked.append(question)
            counts.append(len(near))
            ids.append(near)
            scores.append(-score)
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in (scores, ids)], ["below", "id"])
    return pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), rows)], ["question", "best"])


def search_shards(
    rows: DataFrame, questions: DataFrame, build: Callable[[pa.Table], ShardIndex], k: int, shard_rows: int, apart: str | None = None
) -> DataFrame:
    """``(question, rank, id, score)``: the ``k`` highest scoring of ``rows`` for each question, equal scores by id.

    Both tables have the same columns, among them ``id``, which no two questions share.
    Rows that differ in ``apart``, a whole number, don't meet. ``rows`` must come from files in a fixed
    order, so that a repeated task deals them alike.
    """
    shards, parts = 1 + rows.count() // shard_rows, 1 + questions.count() // QUESTIONS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    names = rows.columns
    # Dealt in turn, so that copies of one row don't crowd a shard.
    dealt = rows.withColumn("_shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards))).withColumn("_part", every(parts))
    asked = questions.select(*names).withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("_shard", every(shards))
    task = (F.col("_shard") * parts + F.col("_part")).cast("int").alias("_task")
    group = (F.col(apart) if apart else F.lit(0)).cast("bigint").alias("_apart")
    met = dealt.select(task, group, F.lit(0).alias("_asks"), *names).union(asked.select(task, group, F.lit(1).alias("_asks"), *names))
    met = met.repartitionById(shards * parts, F.col("_task")).drop("_task").sortWithinPartitions("_apart", "_asks")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, index = None, [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("_apart", "_asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a).select(names)
                if keys[a, 0] != now:
                    now, held, index = keys[a, 0], [], None
                if not keys[a, 1]:
                    held.append(part)
                elif held:
                    index = index or build(pa.Table.from_batches(held))
                    yield _lists(index.best(part))

    lists = met.mapInArrow(answers, "question long, best array<struct<below:long,id:long>>")
    lists = lists.withColumn("node", F.floor(F.spark_partition_id() / parts))
    while True:
        joined = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("question", F.floor(F.col("node") / MERGED).alias("node")).agg(joined.alias("best"))
        shards = -(-shards // MERGED)
        if shards == 1:
            break
    ranked = lists.select("question", F.posexplode("best").alias("place", "near"))
    return ranked.select("question", (F.col("place") + 1).alias("rank"), "near.id", (-F.col("near.below")).alias("score"))
