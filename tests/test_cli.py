"""The command line runs the batch jobs and writes their tables."""

from __future__ import annotations

import duckdb
import pytest

from pedalstat.cli import main
from pedalstat.sources.deliveries import InvalidDeliveryError


def _files(data_dir):
    return [r[0] for r in duckdb.connect().execute(
        f"SELECT DISTINCT file_name FROM '{data_dir}/usage_lines.parquet' ORDER BY 1"
    ).fetchall()]


def test_year_report_command_writes_partitioned_table(spark, data_root, work_dir):
    assert main(["year-report", f"{data_root}/sf0.001", f"{work_dir}/report"], spark=spark) == 0
    written = spark.read.parquet(f"{work_dir}/report")
    periods = duckdb.connect().execute(
        f"SELECT count(DISTINCT period) FROM '{data_root}/sf0.001/trip_usage.parquet'"
    ).fetchone()[0]
    assert written.select("period").distinct().count() == periods


def test_file_report_command_refuses_dirty_files(spark, data_root, work_dir):
    files = _files(f"{data_root}/sf0.001")
    with pytest.raises(InvalidDeliveryError):
        main(["month-file-report", f"{data_root}/sf0.001", f"{work_dir}/month", *files], spark=spark)


def test_ingest_command_writes_trips_and_quarantine(spark, data_root, work_dir):
    assert main(["ingest", f"{data_root}/sf0.001", f"{work_dir}/ingest"], spark=spark) == 0
    outcomes = {r.outcome for r in spark.read.parquet(f"{work_dir}/ingest").select("outcome").distinct().collect()}
    assert outcomes == {"valid", "quarantine"}


def test_year_files_command_reports_months_of_clean_files(spark, data_root, work_dir):
    from pedalstat.sources import deliveries as dv
    from pedalstat.sources.tables import read_usage_files, read_usage_lines

    data_dir = f"{data_root}/sf0.001"
    parsed = dv.parse_usage_lines(read_usage_lines(spark, data_dir), read_usage_files(spark, data_dir))
    clean = sorted(
        r.file_name for r in parsed.groupBy("file_name").agg({"valid": "min"}).collect() if r["min(valid)"]
    )
    assert main(["year-files-report", data_dir, f"{work_dir}/year", *clean], spark=spark) == 0
    periods = {r.period for r in spark.read.parquet(f"{work_dir}/year").select("period").distinct().collect()}
    assert periods == {int(name[:6]) for name in clean}
