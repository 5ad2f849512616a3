"""Output columns and types of the jobs, as tables downstream of them expect."""

from __future__ import annotations

import pytest

from pedalstat.plans import analysis_jobs as aj
from pedalstat.plans import delivery_jobs as dj
from pedalstat.plans import study_jobs as sj

EXPECTED = {
    sj.round_trip_summary: "n_trips bigint, n_users bigint, mean_minutes double",
    sj.round_trip_summary_by_period: "period int, n_trips bigint, n_users bigint, mean_minutes double",
    sj.round_trip_bikes_by_user: "user_day_code string, bike_ids array<string>",
    sj.path_users: "user_day_code string, bike_id string, n_round_trips bigint",
    sj.path_summary_by_period: "period int, n_trips bigint, mean_minutes double",
    sj.age_profile_by_period: "period int, age_range bigint, age_label string, age_name string, n_trips bigint, mean_minutes double",
    sj.age_station_rankings: "age_range bigint, direction string, rank int, station bigint, n_trips bigint",
    sj.station_trip_counts: "station bigint, n_departures bigint, n_arrivals bigint, net_flow bigint",
    sj.cohort_station_counts: "cohort string, age_range bigint, station bigint, n_trips bigint",
    sj.station_rankings_by_period: "period int, cohort string, age_range bigint, direction string, rank int, station bigint, n_trips bigint",
    sj.station_full_ranking: "rank bigint, station bigint, n_trips bigint",
    sj.origin_destination_counts: "origin_station bigint, dest_station bigint, n_trips bigint, mean_minutes double",
    sj.round_trip_share_by_station: "station bigint, n_departures bigint, n_round_trips bigint, round_trip_share double",
    sj.bike_utilization: "bike_id string, n_trips bigint, n_round_trips bigint, total_minutes double",
    sj.current_stations: "station_id bigint, number string, name string, address string, district string, latitude double, longitude double, total_docks bigint, active boolean, valid_from timestamp, n_versions bigint",
    sj.named_station_rankings: "cohort string, age_range bigint, direction string, rank int, station bigint, n_trips bigint, name string, district string",
    sj.orphan_station_trips: "period int, station bigint, n_as_origin bigint, n_as_destination bigint",
    sj.year_report: "period int, month_label string, section string, metric string, age_range bigint, rank int, station bigint, value double",
    sj.printed_month_report: "section string, metric string, age_range bigint, rank int, station bigint, age_name string, value_text string",
    sj.month_over_month_summary: "period int, n_trips bigint, n_round_trips bigint, round_trip_mean_minutes double, n_path_trips bigint, path_mean_minutes double, trips_change_pct double",
    sj.cohort_age_profile: "period int, cohort string, age_range bigint, n_trips bigint, mean_minutes double",
    sj.late_rows: "period int, event_period int, n_rows bigint",
    sj.trip_quality_by_period: "period int, n_rows bigint, n_repeats bigint, n_null_user bigint, n_null_bike bigint, n_null_duration bigint, n_null_station bigint, n_bad_duration bigint, n_age_outside bigint, n_padded_bike bigint, n_late bigint",
    dj.parse_usage_lines: "file_name string, line_no bigint, period int, valid boolean, user_day_code string, bike_id string, origin_station bigint, dest_station bigint, travel_time bigint, age_range bigint, user_type bigint, unplug_hour timestamp, origin_dock bigint, dest_dock bigint, zip_code string",
    dj.decode_usage_lines: "file_name string, line_no bigint, encoding string, text string",
    dj.effective_delivery_files: "period int, chunk bigint, file_name string, revision int, encoding string, declared_lines bigint, delivered_at timestamp, n_deliveries bigint, superseded_files bigint",
    dj.file_completeness_check: "file_name string, declared_lines bigint, actual_lines bigint, status string, in_effect boolean",
    dj.revision_diff: "period int, chunk bigint, older_file string, newer_file string, n_kept bigint, n_added bigint, n_removed bigint",
    aj.approx_round_trip_users_by_period: "period int, n_trips bigint, n_users_approx bigint",
    aj.approx_duration_quantiles_by_age: "period int, age_range bigint, n_values bigint, p50_minutes double, p90_minutes double",
    aj.approx_heavy_origins: "period int, station bigint, n_trips_approx bigint",
    aj.approx_distinct_bikes_by_station: "period int, station bigint, n_bikes_approx bigint",
    aj.station_flow_components: "station bigint, component bigint",
    aj.travel_time_model: "origin_station bigint, dest_station bigint, age_range bigint, user_type bigint, hour int, predicted_minutes double",
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=[j.__name__ for j in EXPECTED])
def test_job_output_schema(spark, data_root, job):
    schema = job(spark, f"{data_root}/sf0.001").schema
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    assert got == EXPECTED[job]
