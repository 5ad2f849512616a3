"""Every job with a reference SQL statement equals it, on the small and odd tables.

The odd tables carry nulls in every column, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pedalstat.plans import analysis_jobs as aj
from pedalstat.plans import delivery_jobs as dj
from pedalstat.plans import planning_jobs as pj
from pedalstat.plans import study_jobs as sj
from pedalstat.streaming import jobs as stj
from tests.conftest import assert_same_rows, duck

CASES = [
    (sj.round_trips, sj.ROUND_TRIPS_SQL),
    (sj.round_trip_summary, sj.ROUND_TRIP_SUMMARY_SQL),
    (sj.round_trip_summary_by_period, sj.ROUND_TRIP_SUMMARY_BY_PERIOD_SQL),
    (sj.round_trip_bikes_by_user, sj.ROUND_TRIP_BIKES_BY_USER_SQL),
    (sj.path_users, sj.PATH_USERS_SQL),
    (sj.path_users_by_period, sj.PATH_USERS_BY_PERIOD_SQL),
    (sj.path_trips, sj.PATH_TRIPS_SQL),
    (sj.path_summary, sj.PATH_SUMMARY_SQL),
    (sj.path_summary_by_period, sj.PATH_SUMMARY_BY_PERIOD_SQL),
    (sj.age_band_trips, sj.AGE_BAND_TRIPS_SQL),
    (sj.age_profile, sj.AGE_PROFILE_SQL),
    (sj.age_profile_by_period, sj.AGE_PROFILE_BY_PERIOD_SQL),
    (sj.age_station_counts, sj.AGE_STATION_COUNTS_SQL),
    (sj.age_station_rankings, sj.AGE_STATION_RANKINGS_SQL),
    (sj.departures, sj.DEPARTURES_SQL),
    (sj.arrivals, sj.ARRIVALS_SQL),
    (sj.station_trip_counts, sj.STATION_TRIP_COUNTS_SQL),
    (sj.cohort_station_counts, sj.COHORT_STATION_COUNTS_SQL),
    (sj.station_rankings, sj.STATION_RANKINGS_SQL),
    (sj.station_rankings_by_period, sj.STATION_RANKINGS_BY_PERIOD_SQL),
    (sj.station_full_ranking, sj.STATION_FULL_RANKING_SQL),
    (sj.origin_destination_counts, sj.ORIGIN_DESTINATION_COUNTS_SQL),
    (sj.round_trip_share_by_station, sj.ROUND_TRIP_SHARE_BY_STATION_SQL),
    (sj.bike_utilization, sj.BIKE_UTILIZATION_SQL),
    (sj.hourly_station_departures, sj.HOURLY_STATION_DEPARTURES_SQL),
    (sj.current_stations, sj.CURRENT_STATIONS_SQL),
    (sj.station_imbalance_by_hour, sj.STATION_IMBALANCE_BY_HOUR_SQL),
    (sj.user_type_profile_by_period, sj.USER_TYPE_PROFILE_BY_PERIOD_SQL),
    (sj.dock_usage_by_station, sj.DOCK_USAGE_BY_STATION_SQL),
    (sj.named_station_rankings, sj.NAMED_STATION_RANKINGS_SQL),
    (sj.orphan_station_trips, sj.ORPHAN_STATION_TRIPS_SQL),
    (sj.month_over_month_summary, sj.MONTH_OVER_MONTH_SUMMARY_SQL),
    (sj.month_report, sj.MONTH_REPORT_SQL),
    (sj.year_report, sj.YEAR_REPORT_SQL),
    (sj.clean_history_report, sj.CLEAN_HISTORY_REPORT_SQL),
    (sj.printed_month_report, sj.PRINTED_MONTH_REPORT_SQL),
    (sj.cohort_age_profile, sj.COHORT_AGE_PROFILE_SQL),
    (sj.ordered_preview, sj.ORDERED_PREVIEW_SQL),
    (sj.distinct_trips, sj.DISTINCT_TRIPS_SQL),
    (sj.late_rows, sj.LATE_ROWS_SQL),
    (sj.trip_quality_by_period, sj.TRIP_QUALITY_BY_PERIOD_SQL),
    (aj.frequent_station_sequences, aj.FREQUENT_STATION_SEQUENCES_SQL),
    (pj.station_restocking_plan, pj.STATION_RESTOCKING_PLAN_SQL),
    (pj.bike_service_history, pj.BIKE_SERVICE_HISTORY_SQL),
    (pj.trips_with_station_details, pj.TRIPS_WITH_STATION_DETAILS_SQL),
    (pj.station_outages, pj.STATION_OUTAGES_SQL),
    (dj.effective_delivery_files, dj.EFFECTIVE_DELIVERY_FILES_SQL),
    (dj.file_completeness_check, dj.FILE_COMPLETENESS_CHECK_SQL),
    (dj.revision_diff, dj.REVISION_DIFF_SQL),
    (stj.stream_station_counts, stj.STREAM_STATION_COUNTS_SQL),
    (stj.stream_top_origins, stj.STREAM_TOP_ORIGINS_SQL),
    (stj.stream_idle_bikes, stj.STREAM_IDLE_BIKES_SQL),
    (stj.stream_station_restocking, stj.STREAM_STATION_RESTOCKING_SQL),
    (stj.stream_trips_with_station_versions, pj.TRIPS_WITH_STATION_DETAILS_SQL),
    (stj.stream_dock_departures, stj.STREAM_DOCK_DEPARTURES_SQL),
    (stj.stream_round_trip_summary, sj.ROUND_TRIP_SUMMARY_BY_PERIOD_SQL),
    (stj.stream_path_summary, sj.PATH_SUMMARY_BY_PERIOD_SQL),
    (stj.stream_age_profile, sj.AGE_PROFILE_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(job(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_round_trip_users_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r[0]: r for r in duck(data_dir).execute(aj.APPROX_ROUND_TRIP_USERS_EXACT_SQL).fetchall()}
    got = aj.approx_round_trip_users_by_period(spark, data_dir).collect()
    assert {r.period for r in got} == set(exact)
    for r in got:
        _, n_trips, n_users = exact[r.period]
        assert r.n_trips == n_trips
        allowed = 2 if n_users <= 40 else 0.05 * n_users
        assert abs(r.n_users_approx - n_users) <= allowed
