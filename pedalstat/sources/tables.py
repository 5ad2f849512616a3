"""Parquet readers for the tables of a data folder.

A data folder holds ``trip_usage``, ``usage_lines``, ``usage_files``,
``stations`` and ``unplug_events``, one Parquet dataset each. Readers return lazy DataFrames; column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip history: one row per trip record, twelve columns, ``period`` never null."""
    return read_table(spark, data_dir, "trip_usage")


def read_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered usage files: ``file_name``, ``line_no``, ``value`` (bytes)."""
    return read_table(spark, data_dir, "usage_lines")


def read_usage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivery of a file."""
    return read_table(spark, data_dir, "usage_files")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned station list."""
    return read_table(spark, data_dir, "stations")


def read_unplug_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the docks' live feed: one row per message, in order of arrival."""
    return read_table(spark, data_dir, "unplug_events")


def latest_period(trips: DataFrame) -> Column:
    """Scalar subquery giving the latest period of a trip table."""
    return trips.agg(F.max("period")).scalar()


def trips_of_period(trips: DataFrame, period: int | None) -> DataFrame:
    """Rows of one month. ``None`` selects the latest period present.

    A literal period is pushed to the Parquet scan (and prunes partitions of a
    table partitioned by period); the latest period is resolved in the same
    plan as a scalar subquery, which Spark also pushes to the scan.
    """
    target = F.lit(int(period)) if period is not None else latest_period(trips)
    return trips.where(F.col("period") == target)
