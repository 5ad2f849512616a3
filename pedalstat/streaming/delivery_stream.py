"""Incremental ingest of delivered files as their manifest rows arrive.

The manifest (one row per delivery) is read as a stream. After each
micro-batch the newly arrived files are ingested: a file name already seen is
a re-send and is skipped; a chunk's rows are replaced whenever a higher
revision arrives, and a lower revision arriving after a higher one is
ignored. Progress is a table of processed file names, saved with each
micro-batch; with the stream's own checkpoint it lets a stopped job resume
without losing or repeating lines. Readers take each chunk's rows only from its
highest processed revision, so a revision without lines empties its chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.workspace import path_exists
from pedalstat.sources import deliveries as dv
from pedalstat.streaming.sources import parquet_stream
from pedalstat.streaming.trip_streams import run_stream

PROGRESS_SCHEMA = "file_name string, period int, chunk bigint, revision int, batch_id bigint"


def _all_progress(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every file processed so far, with the batch it came in."""
    path = f"{state_dir}/progress"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path)


def _previous_progress(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Files processed by earlier batches (a replayed batch ignores its own record)."""
    return _all_progress(spark, state_dir).where(F.col("batch_id") < batch_id).drop("batch_id")


def delivery_batch_writer(spark: SparkSession, lines: DataFrame, state_dir: str):
    """``foreachBatch`` function ingesting the files of newly arrived manifest rows.

    The work per batch is bounded by the files that arrived: their lines are
    selected with a semi join on the file names, parsed, and written into the
    chunk partitions they replace (dynamic partition overwrite on ``chunk``,
    a number unique over all periods, so valid and quarantined rows of a
    replaced revision go together). Progress rows are written under the batch id, so a
    replayed batch rewrites, rather than repeats, its record.
    """
    rows_dir = f"{state_dir}/rows"

    def write(arrived: DataFrame, batch_id: int) -> None:
        listed = arrived.select("file_name", "period", "chunk", "revision").distinct()
        done = _previous_progress(spark, state_dir, batch_id)
        fresh = listed.join(done.select("file_name"), "file_name", "left_anti")
        current = done.groupBy("period", "chunk").agg(F.max("revision").alias("_cur"))
        best = fresh.groupBy("period", "chunk").agg(F.max("revision").alias("_best"))
        winners = (
            fresh.join(best, ["period", "chunk"])
            .where(F.col("revision") == F.col("_best"))
            .join(current, ["period", "chunk"], "left")
            .where(F.col("_cur").isNull() | (F.col("_best") > F.col("_cur")))
            .select("file_name", "period", "chunk")
        )
        parsed = dv.parse_decoded(dv.decode_usage_lines(lines, arrived, only=winners))
        tagged = parsed.join(
            winners.select(F.col("file_name").alias("_wf"), F.col("chunk").alias("chunk")),
            F.col("file_name") == F.col("_wf"),
        )
        staged = dv.ingest_rows(tagged, "chunk")
        if winners.limit(1).count() > 0:
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("chunk")
                .parquet(rows_dir)
            )
        fresh.write.mode("overwrite").parquet(f"{state_dir}/progress/batch_id={batch_id}")

    return write


def resumable_delivery_ingest(
    spark: SparkSession,
    lines: DataFrame,
    manifest_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the incremental ingest over the manifest rows available now.

    Returns the valid trips ingested so far, one row per (file_name, line_no).
    """
    arrivals = parquet_stream(spark, manifest_path, max_files_per_trigger)
    run_stream(arrivals, delivery_batch_writer(spark, lines, state_dir), f"{state_dir}/checkpoint", output_mode="append")
    return read_ingested(spark, state_dir)


def _current_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows of both outcomes that come from the highest processed revision of their chunk."""
    progress = _all_progress(spark, state_dir)
    current = progress.groupBy("period", "chunk").agg(F.max_by("file_name", "revision").alias("file_name"))
    rows_dir = f"{state_dir}/rows"
    if not path_exists(spark, rows_dir):
        return spark.createDataFrame([], f"{dv.INGEST_SCHEMA}, chunk bigint")
    rows = spark.read.schema(f"{dv.INGEST_SCHEMA}, chunk bigint").parquet(rows_dir)
    return rows.join(current.select("file_name"), "file_name", "left_semi")


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """Valid trips held by the incremental ingest state."""
    return _current_rows(spark, state_dir).where(F.col("outcome") == "valid").select(*dv.INGESTED_COLUMNS)


def read_quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quarantined lines held by the incremental ingest state."""
    return _current_rows(spark, state_dir).where(F.col("outcome") == "quarantine").select("file_name", "line_no", "value", "reason")
