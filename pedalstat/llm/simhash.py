"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority over the hashes of all
word shingles. Two fingerprints within ``2 * r`` bits of each other always
share a value that lies within ``r`` bits of both. So every distinct
fingerprint is emitted with all values in that smaller ball, rows meet on equal
values, and links are verified by their bit distance. A value collects at most
as many fingerprints as its ball has members, whatever the size of the corpus;
chaining neighbours within it links them all without forming pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components
from pedalstat.llm.texts import split_by_key, text_id
from pedalstat.workspace import saved

SEED = 42
SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        bits = np.unpackbits(hashes[at : at + SLICE].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """Fingerprint of a string column, computed for one Arrow batch at a time."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def ball(value: Column, radius: int) -> Column:
    """Every 64-bit value within ``radius`` bits of ``value``."""
    masks = [0]
    for r in range(1, radius + 1):
        masks += [sum(1 << b for b in bits) for bits in combinations(range(64), r)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda m: value.bitwiseXOR(m))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` of each other."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the ball around each fingerprint")
    # Fingerprints are few bytes, but each becomes dozens of rows: deal them to as many tasks as a shuffle has.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = prints.repartition(tasks).select("fingerprint", F.explode(ball(F.col("fingerprint"), max_bits // 2)).alias("value"))
    before = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    return (
        met.select(before.alias("a"), F.col("fingerprint").alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case; a text of fewer
    words than a shingle is one shingle, and an empty or null text has fingerprint
    0, which links like any other. ``component_id`` is the smallest ``doc_id``
    reachable over links; it is null only where no member of the group has an id.
    Rows with one id or one text are members of one group like other equal texts.
    Other columns of ``docs`` are not read.
    """
    prints = saved(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint").distinct(), max_bits))
    member = F.coalesce("component", "fingerprint").alias("component")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", member)
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: one of each group, the one with the smallest ``doc_id``.

    Rows without an id come last. An id on several texts stands for several documents.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_id("text").alias("text_id")).alias("first")
    prints = saved(docs.select(key, fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint").distinct(), max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("first").alias("first"))
    firsts = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    firsts = saved(firsts.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first"), "firsts")
    # Most documents stay, so only those that may go or that have copies are shuffled with their texts.
    times = prints.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    unsure = times.join(firsts, "first", "left_anti").union(times.where("n > 1")).select("first")
    compared, kept = split_by_key(docs.select(key, F.struct(*docs.columns).alias("row")), unsure)
    # Rows equal in id and text are copies of one document.
    one = F.row_number().over(Window.partitionBy("first").orderBy(F.xxhash64("row")))
    chosen = compared.join(firsts, "first", "left_semi").withColumn("nth", one).where("nth = 1")
    return kept.select("row.*").union(chosen.select("row.*"))
