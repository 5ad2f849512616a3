"""Command line for the batch jobs.

    python -m pedalstat month-file-report DATA_DIR OUT_DIR FILE [FILE ...]
    python -m pedalstat year-files-report DATA_DIR OUT_DIR FILE [FILE ...]
    python -m pedalstat raw-files-report OUT_DIR PATH [PATH ...]
    python -m pedalstat year-report DATA_DIR OUT_DIR
    python -m pedalstat ingest DATA_DIR OUT_DIR

On a cluster, submit ``pedalstat/__main__.py`` with ``spark-submit`` and
the same arguments (the package on the Python path, e.g. ``--py-files``).

The file jobs parse the named delivered files strictly: one invalid line
fails the job before anything is written.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pedalstat.plans import delivery_jobs, study_jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pedalstat", description="Bike-share trip studies on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in [
        ("month-file-report", "report the named delivered files as one month"),
        ("year-files-report", "report each month of the named delivered files"),
    ]:
        job = jobs.add_parser(name, help=text)
        job.add_argument("data_dir")
        job.add_argument("out_dir")
        job.add_argument("files", nargs="+")
        job.add_argument("--k", type=int, default=5)
    raw = jobs.add_parser("raw-files-report", help="report each month of JSON-lines files given by path")
    raw.add_argument("out_dir")
    raw.add_argument("paths", nargs="+")
    raw.add_argument("--k", type=int, default=5)
    raw.add_argument("--encoding", default="UTF-8")
    year = jobs.add_parser("year-report", help="report every month of the trip history")
    year.add_argument("data_dir")
    year.add_argument("out_dir")
    year.add_argument("--k", type=int, default=5)
    ingest = jobs.add_parser("ingest", help="ingest every effective delivered file, quarantining invalid lines")
    ingest.add_argument("data_dir")
    ingest.add_argument("out_dir")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pedalstat {args.job}").getOrCreate()
    if args.job == "month-file-report":
        delivery_jobs.monthly_file_report(spark, args.data_dir, args.files, args.k, out_dir=args.out_dir)
    elif args.job == "year-files-report":
        delivery_jobs.yearly_files_report(spark, args.data_dir, args.files, args.k, out_dir=args.out_dir)
    elif args.job == "raw-files-report":
        delivery_jobs.raw_files_report(spark, args.paths, args.k, args.encoding, args.out_dir)
    elif args.job == "year-report":
        study_jobs.year_report(spark, args.data_dir, args.k, out_dir=args.out_dir)
    else:
        delivery_jobs.run_quarantine_ingest(spark, args.data_dir, args.out_dir)
    return 0
