"""The manifest against one built row by row in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from pedalstat.llm import jobs
from pedalstat.llm.manifest import folded, prove_rows
from tests.llm.odd_rows import documents, odd_texts


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_hash(values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root of some leaves, and each leaf's runs on its way up with itself marked by None."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
            run[place % 3] = None
            paths[leaf].append(run)
        nodes, at = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    """By doc_id: the manifest of ``(doc_id, source, lang, n_chars, text)`` rows and of their copy without line breaks."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([row_hash(r) for r in groups[s]]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    out = {}
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            copy = row
            if row[4] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                copy = (*row[:4], row[4].replace("\n", ""))
            below = row_hash(copy)
            for run in path + top:
                below = h(*(below if n is None else n for n in run))
            proof = h(*(n for run in path + top for n in run if n is not None))
            out[row[0]] = (row_hash(row), trees[name][0], root, proof, below, below == root)
    return out


@pytest.mark.parametrize("count", [1, 2, 800])
def test_manifest_equals_one_built_row_by_row(spark, tmp_path, count):
    sources = ["a", "é", "Z", None, "a", "a", "z1", "z2", "z3", "z4", "z5", "z6"]
    rows = [(i * 7 % count, sources[i % 12], "en", i, None if i % 11 == 3 else "line\n" * (i % 3) + f"té{i}") for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in jobs.document_manifest(spark, str(tmp_path)).collect()}
    assert found == expected(rows)


def test_a_large_group_takes_several_buckets_of_levels(spark):
    leaves = spark.range(60_000, numPartitions=7).selectExpr("'x' AS source", "id", "sha2(string(id), 256) AS leaf", "'y' AS path", "1 AS tree")
    proven = prove_rows(leaves, "source", "id", "leaf")
    root, _ = climb([h(str(i)) for i in range(60_000)])
    ends = proven.select("root", folded("row.leaf", "path").alias("end"), "row.path", "row.tree").distinct().collect()
    assert [tuple(r) for r in ends] == [(root, root, "y", 1)]


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    leaves = docs.selectExpr("doc_id", "source", "sha2(coalesce(text, ''), 256) AS leaf", "row")
    proven = prove_rows(leaves, "source", "doc_id", "leaf")
    assert proven.where(folded("row.leaf", "path") == proven.root).count() == len(odd_texts())
    assert prove_rows(leaves.where("false"), "source", "doc_id", "leaf").count() == 0
