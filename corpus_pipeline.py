"""Prepares a document table for training: filter, remove near-duplicates, mask personal data, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written before
the next stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm import jobs
from pedalstat.llm.mixing import mix_sources
from pedalstat.llm.personal_data import mask_personal_data
from pedalstat.llm.pieces import coded_column
from pedalstat.llm.quality import good_documents
from pedalstat.llm.simhash import first_of_each_group
from pedalstat.workspace import saved


def good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of poor quality."""
    return good_documents(docs, jobs.taught_labels(spark, data_dir))


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return mask_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that no source outweighs the others as much as before."""
    return mix_sources(docs, most_repeats=jobs.MOST_REPEATS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes each text to piece ids."""
    coded = docs.select("doc_id", "lang", "source", coded_column("text", jobs.piece_model()).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), F.col("coded.ids").alias("ids"))


STAGES = [("quality", good), ("near_duplicates", distinct), ("personal_data", masked), ("mix", mixed), ("pieces", encoded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
