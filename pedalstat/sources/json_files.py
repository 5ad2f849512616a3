"""Reading usage records straight from JSON-lines files.

Monthly usage files are text with one JSON object per line, named with
their ``yyyymm`` period first. Spark's text source reads them split across
tasks; casting each line back to bytes recovers the file's own encoding, so
Latin-1 files decode intact. Lines are validated and typed by the same
parser as delivered lines. Spark's splittable text reader has no line
numbers, so ``line_no`` is null for lines read this way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.workspace import fresh_dir
from pedalstat.sources.deliveries import LATIN1, UTF8, checked_trips, parse_decoded


def read_usage_text(spark: SparkSession, paths: str | Sequence[str], encoding: str = UTF8) -> DataFrame:
    """Lines of JSON-lines files as ``file_name, line_no, encoding, text, value``."""
    name = encoding.strip().upper()
    if name not in (UTF8, LATIN1):
        raise ValueError(f"unsupported encoding {encoding!r}; expected UTF-8 or ISO-8859-1")
    sources = [paths] if isinstance(paths, str) else list(paths)
    # A month written as a folder of parts is named by the folder.
    named = F.regexp_extract("_metadata.file_path", r"/([0-9]{6}[^/]*)(?:/[^/]*)?$", 1)
    raw = spark.read.text(sources).select(
        F.coalesce(F.nullif(named, F.lit("")), F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").cast("binary").alias("value"),
    )
    text = F.decode("value", LATIN1) if name == LATIN1 else F.make_valid_utf8(F.col("value").cast("string"))
    return raw.select(
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(name).alias("encoding"),
        text.alias("text"),
        "value",
    )


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Validate and type a frame of ``file_name, line_no, encoding, text, value`` lines."""
    return parse_decoded(lines)


def read_trips(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = UTF8,
    staging_dir: str | None = None,
) -> DataFrame:
    """Typed trips of one or many monthly JSON-lines files; any invalid line fails the job.

    ``period`` comes from the first six digits of each file's name, or of its
    folder's, so many months read at once stay apart. A blank line, a line that is not one JSON
    object, a missing required key or a wrongly typed value raises
    ``InvalidDeliveryError`` before anything is returned.
    """
    parsed = parse_decoded(read_usage_text(spark, paths, encoding))
    return checked_trips(spark, parsed, staging_dir or fresh_dir(spark, "read-trips"))


def read_trips_latin1(spark: SparkSession, paths: str | Sequence[str], staging_dir: str | None = None) -> DataFrame:
    """``read_trips`` for files written in ISO-8859-1."""
    return read_trips(spark, paths, LATIN1, staging_dir)
