"""Ready-to-run jobs over the tables of a data folder.

Each takes the session and the folder that holds ``documents``, ``labels``, ``pages``
and ``embeddings``, reads its table in full and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.exact_vectors import exact_nearest
from pedalstat.llm.lexical_search import search_words
from pedalstat.llm.licenses import scan_licenses
from pedalstat.llm.manifest import folded, path_digest, prove_rows, row_digest
from pedalstat.llm.mixing import mix_sources
from pedalstat.llm.nearest_vectors import nearest_vectors as search_vectors
from pedalstat.llm.personal_data import KINDS, find_personal_data
from pedalstat.llm.pieces import coded_column
from pedalstat.llm.quality import GOOD, score_quality
from pedalstat.llm.repeats import remove_repeats
from pedalstat.llm.simhash import near_duplicates
from pedalstat.llm.url_filter import UrlRule, judge_pages
from pedalstat.llm.vector_duplicates import link_vectors

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
)
#: No source is drawn more than this many times as often as the largest.
MOST_REPEATS = 2.0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from fitting, so that a model can be judged by it: one in four, by a hash of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def taught_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels of the documents that aren't held out."""
    return table(spark, data_dir, "labels").where(~held_out("doc_id"))


def piece_model(path: str | None = None) -> bytes:
    """The serialised SentencePiece vocabulary at ``path``, by default in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain finds, and all spans as text."""
    found = find_personal_data(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"])
    every = F.transform(F.concat("plain", "learned"), lambda s: F.struct(order(s).alias("order"), s.alias("span")))
    every = F.transform(F.array_sort(every), lambda s: s["span"])
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(every).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` by inner product for every row whose id 20 divides."""
    vectors = table(spark, data_dir, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    scores = score_quality(table(spark, data_dir, "documents"), taught_labels(spark, data_dir))
    held = F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out")
    return scores.select("doc_id", held, "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text that they decode to."""
    coded = table(spark, data_dir, "documents").select("doc_id", coded_column("text", piece_model()).alias("coded"))
    ids = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_pages(table(spark, data_dir, "pages"), URL_RULES)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor of near-duplicate ``embeddings``."""
    return link_vectors(table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of the text left."""
    left = remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every draw of a document when sources are mixed more evenly than they come."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents, most_repeats=MOST_REPEATS, number="draw").select("doc_id", "source", "draw")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and passages of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest, proof and root of every document, and whether the root still follows from a copy of the table.

    In the copy, every other document has lost its line breaks, as a careless export would do.
    """
    documents = table(spark, data_dir, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, text).alias("copied"))
    proven = prove_rows(leaves, "source", "doc_id", "leaf").withColumn("folded_root", folded("row.copied", "path"))
    return proven.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        path_digest("path").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that fit the words of each ``benchmark`` item best."""
    return search_words(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def exact_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 rows of ``embeddings`` with the highest whole-number inner product for every row whose id 50 divides."""
    vectors = table(spark, data_dir, "embeddings")
    return exact_nearest(vectors, vectors.where("vec_id % 50 = 0"))
