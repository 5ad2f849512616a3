"""Exact searches against scoring every pair in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from pedalstat.llm import exact_vectors, jobs, lexical_search, shard_search
from pedalstat.llm.exact_vectors import exact_nearest, products
from pedalstat.llm.lexical_search import search_words
from tests.llm.odd_rows import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(low)


def ranked(docs: list[tuple], items: dict, k: int = 10) -> set:
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * own.total() * n_docs // total
            score = 0
            for t in terms_of(text):
                if own[t]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(exact_vectors, "SHARD_ROWS", 60)
    monkeypatch.setattr(shard_search, "QUESTIONS", 10)
    monkeypatch.setattr(shard_search, "MERGED", 3)


def test_word_search_equals_scoring_every_document(spark, small_shards):
    pick = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)] + ["Ñandú", "ñandú", "É", "a\x85b", "x_y", "it's", "İ"]
    shares = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(pick.choice(words, n, p=shares / shares.sum()))
    docs = [(i, text(pick.integers(1, 80))) for i in range(700)] + [(i, "w1 w2 w250") for i in range(700, 900)]
    docs += [(901, None), (902, ""), (903, "?!"), (None, "w3 w4"), (904, "w250 " * 5000)]
    items = {i: text(12) for i in range(40)} | {50: None, 51: "nothing known here", 52: "W250 w250 w1", 53: ""}
    found = search_words(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == ranked(docs, items)


def test_word_search_of_odd_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    items = spark.createDataFrame([(1, "ONE two", "x"), (1, "one two", "x"), (None, "one", "x")], "item_id long, text string, terms string")
    found = [tuple(r)[:3] for r in search_words(docs, items).orderBy("rank").collect()]
    assert found == [(1, 1, 5), (1, 2, 5)]
    assert search_words(docs.where("false"), items).count() == 0
    assert search_words(docs, items.where("false")).count() == 0


def test_word_search_job(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = {r.item_id: r.text for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()}
    assert {tuple(r) for r in jobs.ranked_documents(spark, data_dir).collect()} == ranked(docs, items)


def nearest(vectors: dict, every: int, k: int = 5) -> set:
    out = set()
    for query, own in vectors.items():
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors.items() if i != query and len(v) == len(own))
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def test_vector_search_equals_scoring_every_pair(spark, small_shards):
    pick = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(pick.integers(-2, 3, (500, 4)).astype(float) / 3)}
    vectors |= {600: [0.0] * 4, 650: [1e-5] * 4, 700: [3.0, 4.0], 701: [1.0, -1.0], 750: []}
    odd = [(800, None), (850, [float("nan")] * 4), (900, [None, 1.0, 1.0, 1.0]), (950, [float("inf")] * 4), (None, [1.0] * 4)]
    rows = [(i, v, 1) for i, v in [*vectors.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int").repartition(3)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    found = exact_nearest(df, df.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == nearest(whole, 50)
    assert exact_nearest(df.where("false"), df).count() == 0 and exact_nearest(df, df.where("false")).count() == 0


def test_vector_search_job(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    assert {tuple(r) for r in jobs.exact_vectors(spark, data_dir).collect()} == nearest(whole, 50)


def test_products_are_exact_beyond_doubles():
    a, b = np.array([[2.0**40 + 1, 1.0]]), np.array([[2.0**20 + 1, 1.0], [2.0**60, 0.0], [-(2.0**60), 0.0]])
    assert products(a, b).tolist() == [[(2**40 + 1) * (2**20 + 1) + 1, 2**63 - 1, 1 - 2**63]]
