"""Rows that real tables hold now and then, invented for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, label string, component string, ids string, row string"


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """``(doc_id, text[, source])`` rows as a document table with columns whose names the operators use inside."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1]), "x", None, "y", "z") for r in rows]
    return spark.createDataFrame(full, DOCUMENT).repartition(partitions)


def odd_texts() -> list[tuple]:
    """Null, empty, blank, very long and repeated texts, a null id, and an id on two texts."""
    long = " ".join(f"w{i * i % 7919}" for i in range(30_000))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, long),
        (5, "one two three"),
        (5, "one two three"),
        (6, "other words here"),
        (6, "and an id again"),
        (None, "one two three"),
        (None, None),
        (7, "é ü ▁ \U0001f600\x00"),
    ]
