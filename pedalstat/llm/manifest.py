"""Merkle manifest of a table: one root digest, and for each row a proof that leads to it.

Rows are the leaves of one tree for each group, and the roots of the groups are the
leaves of a last tree. Every node of a tree is labelled with the interval of leaf ranks
that it covers, so one node lies below another if its interval lies within the other's.

Levels are dealt to buckets of five. The nodes of a bucket that stand below one common
ancestor make a block, so a block has few nodes however large its group is. Blocks are
built upwards. Then proofs grow downwards: a containment join gives each block what
leads from its ancestor to the root, and within the block a node's siblings are the nodes
of its parent's interval less its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.workspace import saved

#: Children of a node, and levels of a bucket.
CHILDREN = 3
LEVELS = 5
WIDTH = CHILDREN**LEVELS


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lowercase hex."""
    return F.sha2(text, 256)


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _whole(a: Column, b: int | Column) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b).cast("bigint"))


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, each row's place within its ``tree`` from 0, and ``size``, the rows of that tree.

    Rows are sorted over all tasks and numbered within each, so a tree that holds most of
    the rows is spread like any other.
    """
    # Written first, as the ranges are sampled from the rows: else the digests were taken twice.
    written = saved(rows, "leaves")
    placed = written.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = saved(placed.withColumn("at", F.monotonically_increasing_id()), "sorted_leaves").withColumn("slice", F.shiftright("at", 33))
    slices = placed.groupBy(tree, "slice").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(tree)
    earlier = F.sum("n").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(tree, "slice", (F.col("start") - F.coalesce(earlier, F.lit(0))).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(slices, [tree, "slice"]).select(*rows.columns, (F.col("at") - F.col("shift")).alias("rank"), "size")


def _parents(nodes: Column) -> Column:
    """The next level: every three successive nodes become one that covers their intervals."""

    def parent(n: Column) -> Column:
        run = F.slice(nodes, n * CHILDREN + 1, CHILDREN)
        first, last = F.get(run, F.lit(0))["first"], F.element_at(run, -1)["last"]
        return F.struct(first.alias("first"), last.alias("last"), digest(F.array_join(F.transform(run, lambda c: c["digest"]), "")).alias("digest"))

    return F.transform(F.sequence(F.lit(0), _whole(F.size(nodes) - 1, CHILDREN).cast("int")), parent)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes (tree, place, size, node, row)`` with all levels up to their common ancestor.

    A tree of one block ends at its root, which may take fewer levels than others need.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "node", "row")))
    blocks = nodes.groupBy("tree", _whole(F.col("place"), WIDTH).alias("block")).agg(F.max("size").alias("size"), members.alias("members"))
    above = sum((F.col("size") > CHILDREN**i).cast("int") for i in range(LEVELS))
    lowest = F.array(F.transform("members", lambda m: m["node"]))
    levels = F.aggregate(F.array_repeat(F.lit(0), above), lowest, lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return blocks.withColumn("levels", levels).withColumn("top", F.get(F.element_at("levels", -1), F.lit(0)))


def _grown(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of each bucket of levels, lowest first, and ``(tree, node)`` with the root of each tree."""
    node = F.struct(F.col("rank").alias("first"), F.col("rank").alias("last"), F.col("leaf").alias("digest"))
    nodes, buckets = leaves.select("tree", F.col("rank").alias("place"), "size", node.alias("node"), "row"), []
    while True:
        blocks = saved(_blocks(nodes), "manifest_blocks")
        buckets.append(blocks)
        size = _whole(F.col("size") + (WIDTH - 1), WIDTH).alias("size")
        nodes = blocks.select("tree", F.col("block").alias("place"), size, F.col("top").alias("node"), F.lit(0).alias("row"))
        if (blocks.agg(F.max("size")).first()[0] or 0) <= WIDTH:
            return buckets, nodes.select("tree", "node")


def _steps(member: Column, place: Column) -> Column:
    """What stands before and after a node's ancestors within their parents, for each level of its block."""
    rank = member["node"]["first"]

    def step(nodes: Column, level: Column) -> Column:
        parent = _whole(place, F.get(F.array(*(F.lit(CHILDREN ** (i + 1)) for i in range(LEVELS))), level))
        children = F.slice(nodes, parent.cast("int") * CHILDREN + 1, CHILDREN)
        joined = lambda some: F.array_join(F.transform(some, lambda c: c["digest"]), "")
        before, after = F.filter(children, lambda c: c["last"] < rank), F.filter(children, lambda c: c["first"] > rank)
        return F.struct(joined(before).alias("before"), joined(after).alias("after"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), step)


def _proven(buckets: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``(row, path, known)`` of all leaves; ``roots`` has ``tree``, ``known`` and the ``path`` from each tree's root."""
    above = roots.select("tree", F.lit(0).cast("bigint").alias("start"), "path", "known")
    for blocks in reversed(buckets):
        # Intervals nest, so a block lies within the one node of the bucket above that starts where it does.
        within = blocks.withColumn("start", F.col("top.first")).join(above, ["tree", "start"])
        below = F.transform("members", lambda m, n: F.struct(m["node"]["first"].alias("start"), F.concat(_steps(m, n), "path").alias("path"), m["row"].alias("row")))
        above = within.select("tree", "known", F.inline(below))
    return above


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``(row, subroot, root, path)`` for each of ``rows``, which ``row`` holds with all its columns.

    ``leaf`` names the column with a row's digest. The rows of a ``group`` ascend by
    ``order``, then by digest; groups ascend in the order of their values, null first.
    While more than one node remains, every three successive ones become the digest of
    their digests, the last ones being fewer where they don't come out even. What remains
    of a group is its ``subroot``, and the subroots lead to the ``root`` likewise.
    ``path`` has, for each level from the leaf up, the digests before and after the node
    within its parent. Repeated rows are leaves of their own; no rows give no result.
    """
    leaves = rows.select(F.struct(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("leaf"), F.struct(*rows.columns).alias("row"))
    buckets, subroots = _grown(ranked(leaves, "tree", ["order", "leaf"]))
    groups = subroots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("row"), F.col("node.digest").alias("leaf"))
    top, root = _grown(ranked(groups, "tree", ["row"]))
    start = root.select("tree", F.col("node.digest").alias("known"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    proven = _proven(top, start).select(F.col("row").alias("tree"), "path", F.col("known").alias("root"))
    known = proven.join(subroots, "tree").select("tree", "path", F.struct(F.col("node.digest").alias("subroot"), "root").alias("known"))
    return _proven(buckets, known).select("row", "known.subroot", "known.root", "path")


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf digest and the siblings on its way lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, step: digest(F.concat(step["before"], below, step["after"])))


def path_digest(path: str | Column) -> Column:
    """Digest of all siblings on a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
