"""Physical plans: filters and column pruning reach the scan, no Python
evaluation runs in the studies, and no join degenerates into a cross product."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from pedalstat.plans import analysis_jobs as aj
from pedalstat.plans import delivery_jobs as dj
from pedalstat.plans import reports
from pedalstat.plans import study_jobs as sj
from pedalstat.operators.stations import cohort_station_counts
from tests.fixtures import golden, trips

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
CROSS_NODES = ["BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_filter_and_columns_reach_the_parquet_scan(spark, data_root):
    plan = plan_text(sj.round_trip_summary(spark, f"{data_root}/sf0.001", period=202406))
    assert "EqualTo(period,202406)" in plan
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for unused in ["zip_code", "bike_id", "unplug_hour", "origin_dock", "dest_dock", "user_type", "age_range"]:
        assert unused not in read_schema


def test_latest_period_is_pushed_as_a_scalar_subquery(spark, data_root):
    plan = plan_text(sj.path_summary(spark, f"{data_root}/sf0.001"))
    assert "ScalarSubquery" in plan and "PushedFilters" in plan


STUDIES = [
    sj.path_summary_by_period,
    sj.station_rankings_by_period,
    sj.year_report,
    sj.cohort_age_profile,
    sj.month_over_month_summary,
    sj.trip_quality_by_period,
    sj.named_station_rankings,
    sj.orphan_station_trips,
    dj.parse_usage_lines,
    dj.file_completeness_check,
    dj.revision_diff,
    aj.approx_heavy_origins,
    aj.multi_leg_loops,
    aj.travel_time_model,
]


@pytest.mark.parametrize("job", STUDIES, ids=[j.__name__ for j in STUDIES])
def test_studies_stay_in_the_jvm_without_cross_products(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in plan, node


def test_aggregations_combine_map_side(spark, data_root):
    plan = plan_text(sj.station_rankings_by_period(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan


def test_trips_of_other_users_leave_at_the_first_path_join(spark):
    counts = cohort_station_counts(golden(spark), ["period"], ["path"])
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 2


def test_station_counts_read_only_the_columns_they_use(spark, work_dir):
    golden(spark).write.parquet(f"{work_dir}/trips")
    plan = plan_text(cohort_station_counts(spark.read.parquet(f"{work_dir}/trips"), ["period"]))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any(c in line for line in schemas for c in ("zip_code", "unplug_hour", "origin_dock", "user_type"))


def test_a_report_reads_its_trips_three_times(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(period):
        read.add(1)
        return True

    given = golden(spark)
    reports.year_report(given.where(counted.asNondeterministic()("period"))).collect()
    assert read.value == 3 * given.count()


def test_months_without_round_trips_have_no_users(spark):
    # Made-up trips: a month of round trips without a user code or bike, and a month without round trips.
    rides = [(None, None, 1, 1, 60, 0, 1), (None, "b1", None, None, 60, 0, 1), ("u1", None, 2, 2, None, 0, 1), ("u1", None, 2, 3, 60, 9, 1)]
    given = trips(spark, rides).union(trips(spark, rides[3:], 201902))
    figures = {(r.period, r.section, r.metric): r.value for r in reports.year_report(given).where("rank IS NULL AND age_range IS NULL").collect()}
    assert (figures[201901, "round_trip", "n_users"], figures[201902, "round_trip", "n_users"]) == (2, 0)
    assert (figures[201901, "round_trip", "n_trips"], figures[201902, "round_trip", "n_trips"]) == (3, 0)
    assert (figures[201901, "path", "n_trips"], figures[201902, "path", "n_trips"]) == (2, 0)
