"""Streaming sources over Parquet tables of trip records or manifest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalstat.workspace import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder as they appear.

    The schema is taken from the files already present (a footer read), never
    inferred per batch. A table stored as a single file is streamed from its
    folder with a file-name filter.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")
