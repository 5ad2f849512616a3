"""Delivered usage files: decoding, validation, revisions and ingest.

The operator delivers monthly usage files in chunks, one JSON object per line,
listed in a manifest (``usage_files``). Files can be re-sent (identical lines
stored twice), revised (``.rK`` replaces a chunk), cut short, or carry invalid
lines. This module turns the raw lines into typed trip records with the
checks the studies rely on, entirely with built-in Spark SQL functions: lines
are parsed by Spark's JSON-to-variant parser, never by Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.operators.skew import hot_key_hashes, split_join

# Keys every usage record must carry (values may be null), and those of them
# whose values must be JSON integers.
REQUIRED_KEYS = ["_id", "user_day_code", "idunplug_station", "idplug_station", "travel_time", "ageRange", "user_type"]
INTEGER_KEYS = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "user_type"]

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"

# Reasons an invalid line is quarantined, in the order they are tested.
REASONS = ["blank", "not_json", "missing_key", "bad_type"]

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "period",
    "valid",
    "user_day_code",
    "bike_id",
    "origin_station",
    "dest_station",
    "travel_time",
    "age_range",
    "user_type",
    "unplug_hour",
    "origin_dock",
    "dest_dock",
    "zip_code",
]
INGESTED_COLUMNS = [c for c in PARSED_COLUMNS if c != "valid"]
TRIP_FIELDS = INGESTED_COLUMNS[2:]
# Rows as ingests write them; named when reading, since an ingest may have no rows to infer them from.
INGEST_SCHEMA = (
    "file_name string, line_no bigint, period int, user_day_code string, bike_id string, origin_station bigint, "
    "dest_station bigint, travel_time bigint, age_range bigint, user_type bigint, unplug_hour timestamp, "
    "origin_dock bigint, dest_dock bigint, zip_code string, value binary, reason string, outcome string"
)

# ISO-8601 instants as delivered: offset written as +0000, +00:00 or Z,
# seconds and their fraction optional.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX][XX][X]"


_INVALID = "invalid usage data: "


class InvalidDeliveryError(ValueError):
    """Raised by strict ingest when a chosen file holds an invalid line."""


def normalized_encoding(col: Column) -> Column:
    """Manifest encoding name trimmed and upper-cased."""
    return F.upper(F.trim(col))


def period_of_file(file_name: Column) -> Column:
    """``yyyymm`` period from the first six characters of a delivered file name."""
    return F.regexp_extract(file_name, r"^(\d{6})", 1).cast("int")


def file_encodings(files: DataFrame) -> DataFrame:
    """One row per listed file: ``_latin1`` true when any listing names ISO-8859-1."""
    return files.groupBy(F.col("file_name").alias("_enc_file")).agg(
        F.max(normalized_encoding(F.col("encoding")) == LATIN1).alias("_latin1")
    )


def _file_table(files: DataFrame, only: DataFrame | None) -> tuple[DataFrame, str]:
    """Per-file lookup of the encoding, restricted to ``only`` (a frame of file names) when given."""
    encodings = file_encodings(files)
    if only is None:
        return encodings, "left"
    keep = only.select(F.col("file_name").alias("_keep")).distinct()
    table = keep.join(encodings, F.col("_keep") == F.col("_enc_file"), "left").select(
        F.col("_keep").alias("_enc_file"), "_latin1"
    )
    return table, "inner"


def decode_usage_lines(lines: DataFrame, files: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One row per distinct (file_name, line_no) with its text and the encoding applied.

    A join against a per-file table (one row per file) comes first: it attaches
    the encoding and, when ``only`` names a set of files, keeps just those, so
    that lines of other files are never shuffled. Adaptive execution broadcasts
    that table when it is small; a file holding a large share of the lines
    is split across tasks by salting (``pedalstat.operators.skew``). Copies are
    then removed by (file_name, line_no) after map-side combining, so neither a
    block of copies nor one large file lands in a single task.
    Latin-1 never fails; invalid UTF-8 sequences become U+FFFD.
    """
    table, how = _file_table(files, only)
    hot = hot_key_hashes(lines, [["file_name"]])
    joined = split_join(lines, table, [("file_name", "_enc_file")], how, hot, key_set=0).dropDuplicates(["file_name", "line_no"])
    latin1 = F.coalesce(F.col("_latin1"), F.lit(False))
    text = F.when(latin1, F.decode(F.col("value"), LATIN1)).otherwise(
        F.make_valid_utf8(F.col("value").cast("string"))
    )
    return joined.select(
        "file_name",
        "line_no",
        F.when(latin1, F.lit(LATIN1)).otherwise(F.lit(UTF8)).alias("encoding"),
        text.alias("text"),
        "value",
    )


def _value(key: str) -> Column:
    return F.variant_get(F.col("_doc"), f"$[0].{key}", "variant")


def _typed(key: str, sql_type: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$[0].{key}", sql_type)


@contextmanager
def _repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let the JSON parser built in this block accept a repeated key (the last value wins).

    Spark fixes the setting into the parse expression when the plan is
    built, so it is switched on only while the parse step is defined and
    restored right after.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


# Keys whose JSON type decides validity or extraction.
_TYPED_KEYS = REQUIRED_KEYS[1:] + ["idunplug_base", "idplug_base", "zip_code", "unplug_hourTime"]


def parse_decoded(decoded: DataFrame) -> DataFrame:
    """Validate decoded lines and extract the typed trip fields.

    A line is valid when it is exactly one JSON object holding the seven
    required keys, ``user_day_code`` a string or null and the five integer
    fields JSON integers or null; a repeated key takes its last value, as in
    standard JSON readers. The text is parsed once into a variant,
    followed by its own hash in ``[ ]``: the hash comes second only if the text
    is one whole value, without a second object, garbage or a closing bracket; the JSON type of each key is then read
    once, and validity and fields are derived from those columns. Adds
    ``reason`` (null for valid lines) and ``valid``.
    """
    text = F.col("text")
    with _repeated_keys_allowed(decoded.sparkSession):
        parsed = decoded.select(
            *decoded.columns,
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))).alias("_doc"),
        )
    typed = parsed.select(
        *decoded.columns,
        "_doc",
        (F.coalesce(F.try_variant_get(F.col("_doc"), "$[1]", "bigint") == F.xxhash64(text), F.lit(False))
         & F.variant_get(F.col("_doc"), "$[2]", "variant").isNull()
         & text.rlike(r"^[ \t\r\n]*\{")).alias("_single"),
        F.variant_get(F.col("_doc"), "$[0]._id", "variant").isNotNull().alias("_has__id"),
        *[F.schema_of_variant(_value(k)).alias(f"_t_{k}") for k in _TYPED_KEYS],
    )
    present = F.col("_has__id")
    for k in REQUIRED_KEYS[1:]:
        present = present & F.col(f"_t_{k}").isNotNull()
    good_types = F.col("_t_user_day_code").isin("STRING", "VOID")
    for k in INTEGER_KEYS:
        good_types = good_types & F.col(f"_t_{k}").isin("BIGINT", "VOID")
    reason = (
        F.when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(~F.col("_single"), F.lit("not_json"))
        .when(~present, F.lit("missing_key"))
        .when(~good_types, F.lit("bad_type"))
    )
    hour_text = F.when(F.col("_t_unplug_hourTime") == "STRING", _typed("unplug_hourTime", "string"))
    # Without an offset the text names no instant.
    hour_text = F.when(hour_text.rlike(r"T.*(Z|[+-]\d\d(:?\d\d)?)$"), hour_text)
    fields = {
        "user_day_code": _typed("user_day_code", "string"),
        "bike_id": _typed("_id", "string"),
        "origin_station": _typed("idunplug_station", "bigint"),
        "dest_station": _typed("idplug_station", "bigint"),
        "travel_time": _typed("travel_time", "bigint"),
        "age_range": _typed("ageRange", "bigint"),
        "user_type": _typed("user_type", "bigint"),
        "unplug_hour": F.try_to_timestamp(hour_text, F.lit(ISO_INSTANT)),
        "origin_dock": F.when(F.col("_t_idunplug_base") == "BIGINT", _typed("idunplug_base", "bigint")),
        "dest_dock": F.when(F.col("_t_idplug_base") == "BIGINT", _typed("idplug_base", "bigint")),
        "zip_code": F.when(F.col("_t_zip_code") == "STRING", _typed("zip_code", "string")),
    }
    with_reason = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return with_reason.select(
        *decoded.columns,
        period_of_file(F.col("file_name")).alias("period"),
        valid.alias("valid"),
        "reason",
        *[F.when(valid, expr).alias(name) for name, expr in fields.items()],
    )


def parse_usage_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct delivered line as a typed trip record with a ``valid`` flag."""
    return parse_decoded(decode_usage_lines(lines, files)).select(*PARSED_COLUMNS)


def manifest_files(files: DataFrame) -> DataFrame:
    """One row per listed file: chunk, revision, normalised encoding, declared lines,
    first delivery time and number of distinct deliveries."""
    return files.groupBy("period", "chunk", "file_name", "revision").agg(
        F.max(normalized_encoding(F.col("encoding"))).alias("encoding"),
        F.max("declared_lines").alias("declared_lines"),
        F.min("delivered_at").alias("delivered_at"),
        F.count_distinct("delivered_at").alias("n_deliveries"),
    )


def effective_delivery_files(files: DataFrame) -> DataFrame:
    """The highest revision of every (period, chunk), with delivery counts.

    Two aggregations: per file, then per chunk with ``max_by`` on the
    revision; repeated manifest rows and re-sent files collapse on the way.
    """
    per_file = manifest_files(files)
    latest = F.max_by(
        F.struct("file_name", "revision", "encoding", "declared_lines", "delivered_at", "n_deliveries"),
        F.col("revision"),
    )
    chunks = per_file.groupBy("period", "chunk").agg(
        latest.alias("_f"), (F.count(F.lit(1)) - 1).alias("superseded_files")
    )
    return chunks.select(
        "period",
        "chunk",
        *[F.col("_f")[c].alias(c) for c in ["file_name", "revision", "encoding", "declared_lines", "delivered_at", "n_deliveries"]],
        F.col("superseded_files").cast("bigint"),
    )


def file_completeness_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against received line counts for every file named anywhere.

    Lines are reduced to one count per file (distinct line numbers, so a
    re-sent copy adds nothing) before the full outer join with the manifest.
    """
    received = lines.groupBy(F.col("file_name").alias("_rf")).agg(F.count_distinct("line_no").alias("_actual"))
    listed = manifest_files(files).groupBy(F.col("file_name").alias("_lf")).agg(
        F.max("declared_lines").alias("declared_lines")
    )
    effective = effective_delivery_files(files).select(F.col("file_name").alias("_ef"), F.lit(True).alias("_eff"))
    both = listed.join(received, F.col("_lf") == F.col("_rf"), "full_outer")
    both = both.join(effective, F.col("_ef") == F.col("_lf"), "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines")
    status = (
        F.when(F.col("_lf").isNull(), F.lit("unlisted"))
        .when(actual == 0, F.lit("missing"))
        .when(declared.isNull(), F.lit("unknown"))
        .when(actual == declared, F.lit("complete"))
        .when(actual < declared, F.lit("short"))
        .otherwise(F.lit("long"))
    )
    in_effect = F.when(F.col("_lf").isNotNull(), F.coalesce(F.col("_eff"), F.lit(False)))
    return both.select(
        F.coalesce(F.col("_lf"), F.col("_rf")).alias("file_name"),
        declared.alias("declared_lines"),
        actual.alias("actual_lines"),
        status.alias("status"),
        in_effect.alias("in_effect"),
    )


def parse_effective_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Decoded and validated lines of the effective files (superseded and unlisted
    files left out), with ``reason`` and raw ``value``."""
    return parse_decoded(decode_usage_lines(lines, files, only=effective_delivery_files(files)))


def ingest_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """Rows of both outcomes of an ingest: valid ones as typed trips, others with their raw bytes and reason."""
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    return parsed.select(
        *INGESTED_COLUMNS,
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        "reason",
        *extra,
        outcome.alias("outcome"),
    )


def write_ingest(parsed: DataFrame, out_dir: str) -> None:
    """Write valid trips and quarantined lines of one parse in a single job.

    The output is partitioned by ``outcome`` ('valid' or 'quarantine'), so the
    lines are parsed once for both.
    """
    ingest_rows(parsed).write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)


def read_ingested_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid trips written by ``write_ingest``."""
    return spark.read.schema(INGEST_SCHEMA).parquet(out_dir).where(F.col("outcome") == "valid").select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines written by ``write_ingest``: file_name, line_no, value, reason."""
    return (
        spark.read.schema(INGEST_SCHEMA)
        .parquet(out_dir)
        .where(F.col("outcome") == "quarantine")
        .select("file_name", "line_no", "value", "reason")
    )


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Invalid line counts per file and reason, with the first offending line."""
    return quarantine.groupBy("file_name", "reason").agg(
        F.count_distinct("line_no").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def checked_trips(spark: SparkSession, parsed: DataFrame, staging_dir: str) -> DataFrame:
    """Typed trips of parsed lines, or ``InvalidDeliveryError`` if any line is invalid.

    The trips are written once to a staging table, and an invalid line raises an
    error inside that write. Spark then drops what its tasks had written, so a
    failed job leaves no row behind, and no later filter can skip the check.
    """
    line = F.coalesce(F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(" of ")), F.lit(""))
    found = F.concat(F.lit(_INVALID), line, F.coalesce("file_name", F.lit("an unnamed file")), F.lit(" ("), F.col("reason"), F.lit(")"))
    name = F.when(F.col("valid"), F.col("file_name")).otherwise(F.raise_error(found)).alias("file_name")
    trips = parsed.select(name, *INGESTED_COLUMNS[1:])
    try:
        trips.write.mode("errorifexists").parquet(staging_dir)
    except (PySparkException, Py4JJavaError) as error:
        invalid = re.search(rf"{_INVALID}.*?\((?:{'|'.join(REASONS)})\)", str(error))
        if invalid is None:
            raise
        raise InvalidDeliveryError(f"{invalid[0]}; nothing was ingested") from error
    return spark.read.schema(trips.schema).parquet(staging_dir)


def ingest_strict(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    file_names: Iterable[str] | DataFrame,
    staging_dir: str,
) -> DataFrame:
    """Typed trips of the chosen files; any invalid line fails the whole job.

    ``file_names`` is a list, or for very many files a table with a column
    ``file_name``. Names without lines add nothing.
    """
    if not isinstance(file_names, DataFrame):
        file_names = spark.createDataFrame([(name,) for name in file_names], "file_name string")
    return checked_trips(spark, parse_decoded(decode_usage_lines(lines, files, only=file_names)), staging_dir)


def unexpected_keys(valid_lines: DataFrame) -> DataFrame:
    """Top-level keys beyond the seven required ones, counted per period over valid lines."""
    keys = F.array_distinct(F.json_object_keys(F.col("text")))
    extra = F.filter(keys, lambda k: ~k.isin(*REQUIRED_KEYS))
    exploded = valid_lines.select("period", "file_name", "line_no", F.explode(extra).alias("key_name"))
    return exploded.groupBy("period", "key_name").agg(F.count(F.lit(1)).alias("n_lines"))


def revision_diff(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines kept, added and removed by each chunk's newest revision against the one before.

    Only revisions whose files have lines take part. Lines are compared as
    multisets of decoded text: per (chunk, text) the counts on both sides are
    aggregated in one pass and matched with ``least``.
    """
    with_lines = lines.select(F.col("file_name").alias("_lf")).distinct()
    revisions = (
        manifest_files(files)
        .select("period", "chunk", "file_name", "revision")
        .join(with_lines, F.col("file_name") == F.col("_lf"), "left_semi")
    )
    order = Window.partitionBy("period", "chunk").orderBy(F.desc("revision"))
    ranked = revisions.withColumn("_r", F.dense_rank().over(order)).where(F.col("_r") <= 2)
    pairs = ranked.groupBy("period", "chunk").agg(
        F.max(F.when(F.col("_r") == 1, F.col("file_name"))).alias("newer_file"),
        F.max(F.when(F.col("_r") == 2, F.col("file_name"))).alias("older_file"),
    ).where(F.col("older_file").isNotNull())
    sides = pairs.select(
        "period",
        "chunk",
        F.inline(
            F.array(
                F.struct(F.col("newer_file").alias("_file"), F.lit(1).alias("_new"), F.lit(0).alias("_old")),
                F.struct(F.col("older_file").alias("_file"), F.lit(0).alias("_new"), F.lit(1).alias("_old")),
            )
        ),
    )
    compared = sides.select(F.col("_file").alias("file_name"))
    decoded = decode_usage_lines(lines, files, only=compared)
    tagged = decoded.join(sides, F.col("file_name") == F.col("_file"))
    per_text = tagged.groupBy("period", "chunk", "text").agg(
        F.sum("_new").alias("_n_new"), F.sum("_old").alias("_n_old")
    )
    kept = F.least("_n_new", "_n_old")
    totals = per_text.groupBy("period", "chunk").agg(
        F.sum(kept).cast("bigint").alias("n_kept"),
        F.sum(F.col("_n_new") - kept).cast("bigint").alias("n_added"),
        F.sum(F.col("_n_old") - kept).cast("bigint").alias("n_removed"),
    )
    return pairs.join(totals, ["period", "chunk"]).select(
        "period", "chunk", "older_file", "newer_file", "n_kept", "n_added", "n_removed"
    )
