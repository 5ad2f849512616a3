"""Maintaining the trip history table and resumable report runs.

The history is stored as Parquet partitioned by ``period``. Delivered months
replace their period partitions wholesale through dynamic partition
overwrite, so other months are never rewritten and a rerun leaves the table
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import TRIP_COLUMNS
from pedalstat.operators.quality import distinct_trips, repaired_trips
from pedalstat.plans.reports import changed_figures, write_report, year_report
from pedalstat.workspace import path_exists, saved

REPORT_SCHEMA = (
    "period int, month_label string, section string, metric string, age_range bigint, rank int, station bigint, value double"
)


def write_history(trips: DataFrame, path: str) -> None:
    """Write a new trip history, partitioned by period (the folder must not exist)."""
    trips.select(*TRIP_COLUMNS).write.mode("errorifexists").partitionBy("period").parquet(path)


def upsert_periods(delivered: DataFrame, path: str) -> None:
    """Replace the delivered months of a period-partitioned history in place.

    Only the partitions of periods present in ``delivered`` are rewritten
    (dynamic partition overwrite); every other month stays as it is.
    """
    (
        delivered.select(*TRIP_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a period-partitioned history back in table column order."""
    return spark.read.parquet(path).select(*TRIP_COLUMNS)


def refresh_report(spark: SparkSession, delivered: DataFrame, history_dir: str, report_dir: str, k: int = 5) -> DataFrame:
    """Merge delivered months into the history and its report; returns their figures before and after.

    ``report_dir`` holds the year report of the history; it is written first
    where there is none. Only the delivered months are reported again and
    rewritten, so a second run with the same rows changes nothing. The list of
    delivered months is one small value per month.
    """
    if not path_exists(spark, report_dir):
        write_report(year_report(read_history(spark, history_dir), k), report_dir, by_period=True)
    months = [r[0] for r in delivered.select("period").distinct().collect()]
    report = spark.read.schema(REPORT_SCHEMA).parquet(report_dir)
    before = saved(report.where(F.col("period").isin(months)), "figures_before")
    upsert_periods(delivered, history_dir)
    after = saved(year_report(read_history(spark, history_dir).where(F.col("period").isin(months)), k), "figures_after")
    after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(report_dir)
    return changed_figures(before, after)


def clean_history(trips: DataFrame, history_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the usable trips, repaired and without repeats, as a new history; returns it.

    Rejected rows go to ``quarantine_dir`` with their ``reason``, as often as they occur.
    Both folders must be new; ``trips`` stays as it is.
    """
    repaired = repaired_trips(trips)
    repaired.where("reason IS NOT NULL").write.mode("errorifexists").parquet(quarantine_dir)
    usable = repaired.where("reason IS NULL").select(*TRIP_COLUMNS)
    write_history(distinct_trips(dealt_by_month(usable)), history_dir)
    return trips.sparkSession.read.schema(usable.schema).parquet(history_dir).select(*TRIP_COLUMNS)


def dealt_by_month(trips: DataFrame) -> DataFrame:
    """``trips`` with a ``row_hash``, dealt by month and hash: large months to several tasks.

    Equal rows meet in one task and a task has few months, so repeats can be dropped
    and a month written to few files without another shuffle.
    """
    return trips.withColumn("row_hash", F.xxhash64(*TRIP_COLUMNS)).repartitionByRange("period", "row_hash")


def clean_history_report(trips: DataFrame, history_dir: str, quarantine_dir: str, k: int = 5) -> DataFrame:
    """Every figure of the year report over ``trips`` as they are and over their cleaned history.

    A figure that only one report has is null for the other, such as one of a month that
    holds late rows only.
    """
    clean = clean_history(trips, history_dir, quarantine_dir)
    names = {"old_station": "raw_station", "old_value": "raw_value", "new_station": "clean_station", "new_value": "clean_value"}
    return changed_figures(year_report(trips, k), year_report(clean, k)).withColumnsRenamed(names)


def resumable_year_report(
    spark: SparkSession,
    trips: DataFrame,
    state_dir: str,
    k: int = 5,
    months_per_job: int = 1,
    stop_after: int | None = None,
    on_written: Callable[[list[int]], None] | None = None,
) -> DataFrame:
    """Year report written month by month so a stopped run resumes where it left off.

    Each job computes a group of months with dynamic partition overwrite into
    ``state_dir/report`` (a partly written month is replaced whole on the
    next attempt), then records those months as done by writing a marker
    table. A restart lists the markers and computes only the months not yet
    done. ``stop_after`` ends the run after that many jobs (for drills).
    The list of periods is one small value per month.
    """
    report_dir = f"{state_dir}/report"
    periods = [r[0] for r in trips.select("period").distinct().orderBy("period").collect()]
    done = set()
    done_root = f"{state_dir}/done"
    if path_exists(spark, done_root):
        done = {r[0] for r in spark.read.parquet(done_root).select("period").distinct().collect()}
    todo = [p for p in periods if p not in done]
    jobs = 0
    for start in range(0, len(todo), months_per_job):
        if stop_after is not None and jobs >= stop_after:
            break
        group = todo[start : start + months_per_job]
        block = year_report(trips.where(F.col("period").isin(group)), k)
        (
            block.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period")
            .parquet(report_dir)
        )
        marker = spark.createDataFrame([(int(p),) for p in group], "period int")
        marker.write.mode("append").parquet(done_root)
        jobs += 1
        if on_written is not None:
            on_written(group)
    return read_report(spark, state_dir)


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report rows written so far by ``resumable_year_report``."""
    cols = ["period", "month_label", "section", "metric", "age_range", "rank", "station", "value"]
    return spark.read.parquet(f"{state_dir}/report").select(*cols)


__all__ = [
    "clean_history",
    "clean_history_report",
    "read_history",
    "read_report",
    "refresh_report",
    "resumable_year_report",
    "upsert_periods",
    "write_history",
]

