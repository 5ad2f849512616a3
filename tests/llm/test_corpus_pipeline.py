"""The whole preparation of a small corpus that the test makes up, odd rows included."""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from pedalstat.llm import jobs
from pedalstat.workspace import saved
from tests.llm.odd_rows import documents, odd_texts

STEM = "The committee met on Monday and agreed that the new bridge over the river will open to the public next year"


def corpus(spark, folder):
    """Good documents are sentences and bad ones runs of signs; two of the good ones are copies, one holds an address."""
    pick = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ma", "ri", "to", "len", "sor", "vi") for b in ("da", "ne", "ster", "ling", "po", "ra")]
    prose = lambda: " ".join([STEM, *(" ".join(pick.choice(words, 9)).capitalize() + "." for _ in range(8))])
    noise = lambda: " ".join("".join(pick.choice(list("#$|>=<~*0189"), 6)) for _ in range(60))
    good = [(100 + i, prose(), "web" if i % 5 else "books") for i in range(300)]
    bad = [(1000 + i, noise(), "web") for i in range(150)]
    planted = [(500, good[3][1], "web"), (501, prose() + " Write to jo@example.org today.", "web")]
    docs = documents(spark, good + bad + planted + [(*odd, "web") for odd in odd_texts()]).withColumn("draw", F.lit("kept"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000)) for i, *_ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_every_stage_takes_effect(spark, work_dir):
    docs, seen = corpus(spark, work_dir), {}
    now = docs
    for name, stage in corpus_pipeline.STAGES:
        now = saved(stage(spark, now, work_dir), name)
        seen[name] = now
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == docs.columns and now.where("draw <> 'kept'").isEmpty()
    ids = {name: {r.doc_id for r in rows.select("doc_id").distinct().collect()} for name, rows in seen.items()}
    clean = set(range(100, 400))
    assert len(ids["quality"] & clean) > 290 and len(ids["quality"] & set(range(1000, 1150))) < 8
    assert 500 in ids["quality"] and 500 not in ids["near_duplicates"] and 103 in ids["near_duplicates"]
    assert ids["near_duplicates"] == ids["personal_data"] == ids["mix"] == ids["pieces"]
    assert "Write to <EMAIL> today." in seen["personal_data"].where("doc_id = 501").first().text
    draws = {r.source: r["count"] / r.n for r in seen["mix"].groupBy("source").agg(F.count("*").alias("count"), F.count_distinct("doc_id").alias("n")).collect()}
    assert draws["books"] > 1.5 and draws["web"] < 1.1

    pieces = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    texts = {r.doc_id: r.text for r in seen["mix"].where("doc_id >= 100").collect()}
    coded = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, work_dir).where("doc_id >= 100").collect()}
    assert coded == {i: pieces.encode(text) for i, text in texts.items()}
