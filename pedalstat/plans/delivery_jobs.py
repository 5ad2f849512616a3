"""Ready-to-run jobs over the delivery feed of a data folder.

Jobs that write (ingest, upsert, file reports) take an output folder; left
as ``None`` they use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.plans import history, reports
from pedalstat.workspace import fresh_dir
from pedalstat.sources import deliveries as dv
from pedalstat.sources.deliveries import UTF8
from pedalstat.sources.json_files import read_trips
from pedalstat.sources.tables import read_trip_usage, read_usage_files, read_usage_lines


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_usage_lines(spark, data_dir), read_usage_files(spark, data_dir)


def decode_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered line decoded with its file's listed encoding."""
    lines, files = _feed(spark, data_dir)
    return dv.decode_usage_lines(lines, files).drop("value")


def parse_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered line parsed into a typed trip record with a validity flag."""
    lines, files = _feed(spark, data_dir)
    return dv.parse_usage_lines(lines, files)


_MANIFEST_FILES_CTE = """
mf AS (
  SELECT period, chunk, file_name, revision, max(upper(trim(encoding))) AS encoding,
         max(declared_lines) AS declared_lines, min(delivered_at) AS delivered_at,
         count(DISTINCT delivered_at)::BIGINT AS n_deliveries
  FROM usage_files GROUP BY period, chunk, file_name, revision
),
eff AS (
  SELECT period, chunk, arg_max(file_name, revision) AS file_name, max(revision) AS revision,
         arg_max(encoding, revision) AS encoding, arg_max(declared_lines, revision) AS declared_lines,
         arg_max(delivered_at, revision) AS delivered_at, arg_max(n_deliveries, revision) AS n_deliveries,
         (count(*) - 1)::BIGINT AS superseded_files
  FROM mf GROUP BY period, chunk
)"""

EFFECTIVE_DELIVERY_FILES_SQL = f"WITH {_MANIFEST_FILES_CTE} SELECT * FROM eff"


def effective_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision file of every delivered chunk."""
    return dv.effective_delivery_files(read_usage_files(spark, data_dir))


FILE_COMPLETENESS_CHECK_SQL = f"""
WITH {_MANIFEST_FILES_CTE},
listed AS (SELECT file_name, max(declared_lines) AS declared_lines FROM mf GROUP BY file_name),
received AS (SELECT file_name, count(DISTINCT line_no)::BIGINT AS actual FROM usage_lines GROUP BY file_name),
names AS (SELECT file_name FROM listed UNION SELECT file_name FROM received)
SELECT n.file_name, l.declared_lines, coalesce(r.actual, 0)::BIGINT AS actual_lines,
       CASE WHEN l.file_name IS NULL THEN 'unlisted'
            WHEN coalesce(r.actual, 0) = 0 THEN 'missing'
            WHEN l.declared_lines IS NULL THEN 'unknown'
            WHEN r.actual = l.declared_lines THEN 'complete'
            WHEN r.actual < l.declared_lines THEN 'short' ELSE 'long' END AS status,
       CASE WHEN l.file_name IS NULL THEN NULL ELSE n.file_name IN (SELECT file_name FROM eff) END AS in_effect
FROM names n LEFT JOIN listed l USING (file_name) LEFT JOIN received r USING (file_name)
"""


def file_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received line counts of every delivered or listed file."""
    lines, files = _feed(spark, data_dir)
    return dv.file_completeness_check(files, lines)


def run_quarantine_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse every effective file once, writing valid trips and the quarantine; returns the folder."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    lines, files = _feed(spark, data_dir)
    dv.write_ingest(dv.parse_effective_lines(lines, files), out_dir)
    return out_dir


def ingest_usage_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid trips of every effective delivered file; invalid lines go to the quarantine."""
    return dv.read_ingested_trips(spark, run_quarantine_ingest(spark, data_dir, out_dir))


def quarantine_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid line counts per effective file and reason."""
    return dv.quarantine_report(dv.read_quarantine(spark, run_quarantine_ingest(spark, data_dir, out_dir)))


def unexpected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys beyond the required seven in valid lines of effective files, per month."""
    lines, files = _feed(spark, data_dir)
    parsed = dv.parse_effective_lines(lines, files).where(F.col("valid"))
    return dv.unexpected_keys(parsed)


REVISION_DIFF_SQL = """
WITH mf AS (SELECT DISTINCT period, chunk, file_name, revision FROM usage_files
            WHERE file_name IN (SELECT file_name FROM usage_lines)),
rk AS (SELECT *, dense_rank() OVER (PARTITION BY period, chunk ORDER BY revision DESC) AS r FROM mf),
pairs AS (SELECT period, chunk, max(file_name) FILTER (WHERE r = 2) AS older_file,
                 max(file_name) FILTER (WHERE r = 1) AS newer_file
          FROM rk WHERE r <= 2 GROUP BY period, chunk HAVING count(*) FILTER (WHERE r = 2) > 0),
dl AS (SELECT DISTINCT file_name, line_no, value FROM usage_lines),
t AS (SELECT p.period, p.chunk, dl.value,
             count(*) FILTER (WHERE dl.file_name = p.newer_file) AS n_new,
             count(*) FILTER (WHERE dl.file_name = p.older_file) AS n_old
      FROM pairs p JOIN dl ON dl.file_name IN (p.newer_file, p.older_file)
      GROUP BY p.period, p.chunk, dl.value)
SELECT p.period, p.chunk, p.older_file, p.newer_file,
       sum(least(n_new, n_old))::BIGINT AS n_kept, sum(n_new - least(n_new, n_old))::BIGINT AS n_added,
       sum(n_old - least(n_new, n_old))::BIGINT AS n_removed
FROM pairs p JOIN t USING (period, chunk) GROUP BY ALL
"""


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines kept, added and removed by each chunk's newest revision."""
    lines, files = _feed(spark, data_dir)
    return dv.revision_diff(lines, files)


def upsert_deliveries_into_trips(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the valid delivered months into the trip history, replacing whole months.

    With ``history_dir`` the period-partitioned history there is updated in
    place; without it the trip history of the data folder is first written to
    a fresh work folder and updated there.
    """
    if history_dir is None:
        history_dir = fresh_dir(spark, "history")
        history.write_history(read_trip_usage(spark, data_dir), history_dir)
    delivered = ingest_usage_quarantine(spark, data_dir)
    history.upsert_periods(delivered, history_dir)
    return history.read_history(spark, history_dir)


def refresh_reports_after_delivery(
    spark: SparkSession, data_dir: str, k: int = 5, history_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Take deliveries through to republished figures, shown before and after for each delivered month.

    Invalid lines go to the quarantine of the ingest. With ``history_dir`` and
    ``report_dir`` the history and the report table there are updated in
    place; without them both are first written to fresh work folders.
    """
    if history_dir is None:
        history_dir = fresh_dir(spark, "history")
        history.write_history(read_trip_usage(spark, data_dir), history_dir)
    delivered = ingest_usage_quarantine(spark, data_dir)
    return history.refresh_report(spark, delivered, history_dir, report_dir or fresh_dir(spark, "report"), k)


def ingest_usage_strict(spark: SparkSession, data_dir: str, files: Sequence[str] | DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Typed trips of the chosen files; fails with no output on any invalid line."""
    lines, manifest = _feed(spark, data_dir)
    staging_dir = staging_dir or fresh_dir(spark, "strict")
    return dv.ingest_strict(spark, lines, manifest, files, staging_dir)


def monthly_file_report(
    spark: SparkSession, data_dir: str, files: Sequence[str] | DataFrame, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """The month job: strictly parse the given files and report their rows as one month.

    The report table is written to ``out_dir`` (a fresh work folder by
    default) only after every line has passed, and read back.
    """
    trips = ingest_usage_strict(spark, data_dir, files)
    out_dir = out_dir or fresh_dir(spark, "month-file-report")
    return reports.written_report(reports.month_report(trips, k), out_dir)


def yearly_files_report(
    spark: SparkSession, data_dir: str, files: Sequence[str] | DataFrame, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """The year job: strictly parse the files, report each month of their names on its own.

    The report is written partitioned by period and read back.
    """
    trips = ingest_usage_strict(spark, data_dir, files)
    out_dir = out_dir or fresh_dir(spark, "year-report")
    return reports.written_report(reports.year_report(trips, k), out_dir, by_period=True)


def raw_files_report(
    spark: SparkSession, paths: str | Sequence[str], k: int = 5, encoding: str = UTF8, out_dir: str | None = None
) -> DataFrame:
    """The report of each month held by JSON-lines files, straight from their paths.

    A file's month is the first six digits of its name. Any invalid line fails
    the job before a report is written.
    """
    out_dir = out_dir or fresh_dir(spark, "raw-files-report")
    return reports.written_report(reports.year_report(read_trips(spark, paths, encoding), k), out_dir, by_period=True)
