"""Mixing sources to target weights by temperature.

Each source's share of all words is raised to an exponent between 0 (all sources
alike) and 1 (shares as they are) and normalised to a weight. The exponent is found
by bisection: the largest that reaches a target entropy, or the smallest that repeats
no source more often than allowed. A source's weight of the word budget then says how
often its documents are drawn: whole rounds take all of them, and a last round takes
blocks of documents in a random order until the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.llm.texts import text_id
from pedalstat.workspace import saved

#: Exponents tried in one pass over the sources, and passes: the exponent is exact to STEPS ** -PASSES.
STEPS, PASSES = 32, 4
BLOCK_BITS = 12
WORD = r"[^\x09-\x0D\x20]+"


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """Random place of a document in the order of its source, from 0 up to 2 ** 62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_id"), 2)


def exponent(sources: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> tuple[float, float]:
    """The exponent for ``(source, words)`` rows, and the word budget of one undivided round.

    With ``entropy`` (in nats): the largest exponent whose weights reach it, 0 if none
    does. With ``most_repeats``: the smallest that draws no source more often than that,
    when the source of the lowest rate is drawn once. With both, the larger of the two.
    The budget is the smallest that draws each source at least once.
    """
    positive = sources.where("words > 0")
    total, largest, smallest = positive.agg(F.sum("words"), F.max("words"), F.min("words")).first()
    if not total:
        return 1.0, 0.0

    def sums(tried: list[float]) -> list[tuple[float, float]]:
        """For each exponent: the sum of powers of the shares, and the entropy of the weights."""
        share = F.col("words") / F.lit(total)
        powers = [F.sum(F.pow(share, F.lit(a))) for a in tried]
        logs = [F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in tried]
        row = positive.agg(*powers, *logs).first()
        return [(z, math.log(z) - a * s / z) for a, z, s in zip(tried, row, row[len(tried) :])]

    found = 0.0 if entropy is not None or most_repeats is not None else 1.0
    if entropy is not None:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
            reached = [a for a, (_, h) in zip(tried, sums(tried)) if h >= entropy] or [low]
            low, high = reached[-1], min(high, reached[-1] + (high - low) / STEPS)
        found = low
    if most_repeats is not None:
        low, high = 0.0, 1.0
        for _ in range(STEPS):  # plain arithmetic: only the extreme shares matter
            middle = (low + high) / 2
            low, high = (low, middle) if (largest / smallest) ** (1 - middle) <= most_repeats else (middle, high)
        found = max(found, high if (largest / smallest) > most_repeats else 0.0)
    powers = sums([found])[0][0]
    return found, total * (largest / total) ** (1 - found) * powers


def draw_plan(counted: DataFrame, entropy: float | None, most_repeats: float | None, budget: float | None, seed: int) -> DataFrame:
    """``(source, rounds, last)``: whole rounds of each source, and up to which place the last one goes.

    ``counted`` holds ``source, words, place`` for each document. All but one row for
    each source and block stays in the tasks; only the block in which a source's budget
    ends is looked at document by document.
    """
    blocks = counted.groupBy("source", F.shiftrightunsigned("place", 62 - BLOCK_BITS).alias("block")).agg(F.sum("words").alias("words"))
    blocks = saved(blocks, "blocks")
    sources = blocks.groupBy("source").agg(F.sum("words").alias("words"))
    power, whole = exponent(sources, entropy, most_repeats)
    total = sources.agg(F.sum("words")).first()[0] or 0
    norm = sources.where("words > 0").agg(F.sum(F.pow(F.col("words") / F.lit(float(total or 1)), F.lit(power)))).first()[0] or 1.0
    weight = F.pow(F.col("words") / F.lit(float(total or 1)), F.lit(power)) / F.lit(norm)
    # A millionth makes up for rounding where a source is drawn a whole number of times.
    rate = F.when(F.col("words") > 0, weight * F.lit(float(budget or whole)) / F.col("words") + 1e-6).otherwise(1.0)
    rates = sources.select("source", F.floor(rate).alias("rounds"), ((rate - F.floor(rate)) * F.col("words")).alias("rest"))

    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    named = rates.withColumnRenamed("source", "_source")
    upto = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = blocks.withColumn("before", upto).join(named, same("_source"))
    ends = ends.where("before <= rest AND rest < before + words").select("_source", "block", (F.col("rest") - F.col("before")).alias("left"))
    inside = counted.withColumn("block", F.shiftrightunsigned("place", 62 - BLOCK_BITS)).withColumnRenamed("block", "_block")
    inside = inside.join(ends, same("_source") & (F.col("_block") == F.col("block")))
    drawn = F.sum("words").over(Window.partitionBy("source").orderBy("place"))
    inside = inside.select("source", "block", "place", "left", drawn.alias("drawn")).groupBy("source", "block")
    block_start = F.shiftleft(F.col("block").cast("long"), 62 - BLOCK_BITS)
    last = inside.agg(F.max(F.when(F.col("drawn") <= F.col("left"), F.col("place"))).alias("place"))
    last = last.select(F.col("source").alias("_source"), F.coalesce("place", block_start - 1).alias("last"))
    return rates.join(last, same("_source"), "left").select("source", "rounds", F.coalesce("last", F.lit(-1)).alias("last"))


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    most_repeats: float | None = None,
    budget: float | None = None,
    seed: int = 0,
    number: str | None = None,
) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for.

    ``number`` names a further column that counts the draws of a row from 1.

    ``budget`` is the number of words to draw; without it every document is drawn at
    least once. Within a source, whole documents are drawn until the next one in the
    random order would exceed the budget. A null source is a source of its own; a source
    without words is drawn once. Repeated rows share one place, so the last round takes
    all of them or none. Other columns pass through, whatever their names.
    """
    if number in docs.columns:
        raise ValueError(f"the documents have a column {number} already")
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", text_id("text").alias("text_id"))
    placed = row.select("row", "source", _place(seed).alias("place"))
    counted = saved(
        docs.select("doc_id", "source", text_id("text").alias("text_id"), word_count("text").alias("words")).select(
            "source", "words", _place(seed).alias("place")
        ),
        "counted",
    )
    plan = saved(draw_plan(counted, entropy, most_repeats, budget, seed), "draws").withColumnRenamed("source", "_source")
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    times = (F.col("rounds") + F.when(F.col("place") <= F.col("last"), 1).otherwise(0)).cast("int")
    draws = joined.where(times > 0).select("row", F.explode(F.sequence(F.lit(1), times)).alias("draw"))
    numbered = [F.col("draw").alias(number)] if number else []
    return draws.select(*(F.col("row")[c].alias(c) for c in docs.columns), *numbered)
