"""Joins that split hot keys across tasks.

A single key may hold a large share of the rows (one user code holds about
a tenth of the trip history). A hash join shuffles all rows of a key to one
task, so such a key would make one task do that share of the work. Here the
hot keys are found first with a frequent-items sketch over the probe side
(keys holding at least ``share`` of the rows; at most ``1 / share`` of them,
so the list is small by construction). Rows of hot keys are spread by a hash
of the whole row over ``splits`` salt values, so a task that runs again
salts its rows alike in whatever order they come, and the matching build rows are
replicated once per salt; all other keys keep a single salt, so the build
side grows only by the hot keys.

The salt only decides which task a row goes to: every probe row still meets
every build row of its key, so results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with at least this share of the rows are split. It is small enough for a
# key that holds a tenth of one month in a history of several years; a key below
# it weighs less than one task of a thousand. A frequent-items sketch tracking
# SKETCH_ITEMS items tells such keys apart (a misjudged key only costs speed,
# never correctness).
HOT_SHARE = 0.001
SPLITS = 64
SKETCH_ITEMS = 10_000


def key_hash(columns: Sequence[str | Column]) -> Column:
    """64-bit hash of a key (null-safe: equal keys, nulls included, hash equally)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in columns])


def hot_key_hashes(df: DataFrame, key_sets: Sequence[Sequence[str]], share: float = HOT_SHARE) -> DataFrame:
    """Hashes of keys holding at least ``share`` of the rows, for each key set.

    One aggregation over ``df`` with one sketch per key set; the result has
    at most ``len(key_sets) * (1 / share + 1)`` rows (``_set``, ``_hash``).
    """
    k = int(1 / share) + 1
    sketches = [
        F.call_function("approx_top_k", key_hash(keys), F.lit(k), F.lit(SKETCH_ITEMS)).alias(f"_top{i}")
        for i, keys in enumerate(key_sets)
    ]
    summary = df.agg(F.count(F.lit(1)).alias("_rows"), *sketches)
    per_set = F.array(
        *[F.struct(F.lit(i).alias("_set"), F.col(f"_top{i}").alias("_items")) for i in range(len(key_sets))]
    )
    sets = summary.select("_rows", F.inline(per_set))
    items = sets.select("_set", "_rows", F.explode("_items").alias("_it"))
    return items.where(F.col("_it.count") >= F.lit(share) * F.col("_rows")).select(
        "_set", F.col("_it.item").alias("_hash")
    )


def split_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str,
    hot: DataFrame,
    key_set: int,
    splits: int = SPLITS,
) -> DataFrame:
    """Join on null-safe ``pairs`` (left column, right column), splitting hot left keys.

    ``hot`` comes from ``hot_key_hashes`` over ``left``; ``key_set`` selects
    the entry for these keys. The hot list is broadcast: its size is bounded
    by the sketch threshold, not by the data.
    """
    hashes = F.broadcast(hot.where(F.col("_set") == key_set).select(F.col("_hash").alias("_hot"), F.lit(True).alias("_is_hot")))
    left_keys = [lc for lc, _ in pairs]
    right_keys = [rc for _, rc in pairs]
    marked_left = left.join(hashes, key_hash(left_keys) == F.col("_hot"), "left")
    salted_left = marked_left.withColumn(
        "_salt",
        F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(splits)).cast("int")).otherwise(F.lit(0)),
    ).drop("_hot", "_is_hot")
    marked_right = right.join(hashes, key_hash(right_keys) == F.col("_hot"), "left")
    salts = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0)))
    salted_right = marked_right.select(*right.columns, F.explode(salts).alias("_rsalt"))
    cond = F.col("_salt") == F.col("_rsalt")
    for lc, rc in pairs:
        cond = cond & F.col(lc).eqNullSafe(F.col(rc))
    return salted_left.join(salted_right, cond, how).drop("_salt", "_rsalt")
