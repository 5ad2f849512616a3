"""Streaming jobs fed in several batches, with stops and restarts.

The trip table is split into files that arrive one per micro-batch in a
shuffled order; a run is stopped halfway (only part of the files present)
and resumed from its saved state. Final results must equal the batch jobs.
"""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pedalstat.plans import delivery_jobs as dj
from pedalstat.plans import study_jobs as sj
from pedalstat.sources import deliveries as dv
from pedalstat.streaming import jobs as stj
from tests.conftest import assert_same_rows


def _split(table: pa.Table, parts: int, seed: int = 3) -> list[pa.Table]:
    import random

    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = -(-len(order) // parts)
    return [table.take(order[i : i + size]) for i in range(0, len(order), size)]


def _stage_trip_files(data_dir: str, folder: str, parts: int) -> list[str]:
    """Write shuffled pieces of the trip table as separate files, not yet visible to a stream."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{data_dir}/trip_usage.parquet")
    names = []
    for i, piece in enumerate(_split(table, parts)):
        name = f"{folder}/piece-{i:03d}.parquet"
        pq.write_table(piece, name)
        names.append(name)
    return names


def _release(staged: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for name in staged:
        shutil.copy(name, f"{source}/{os.path.basename(name)}")


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/odd"


def _stream_in_two_runs(spark, job, small, work_dir, **kwargs):
    staged = _stage_trip_files(small, f"{work_dir}/staged", 6)
    data_dir = f"{work_dir}/data"
    source = f"{data_dir}/trip_usage.parquet"
    state = f"{work_dir}/state"
    _release(staged[:3], source)
    job(spark, data_dir, state_dir=state, max_files_per_trigger=1, **kwargs).collect()
    _release(staged[3:], source)
    return job(spark, data_dir, state_dir=state, max_files_per_trigger=1, **kwargs)


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (stj.stream_round_trip_summary, sj.round_trip_summary_by_period),
        (stj.stream_path_summary, sj.path_summary_by_period),
        (stj.stream_age_profile, sj.age_profile_by_period),
    ],
    ids=["round_trips", "paths", "ages"],
)
def test_stream_resumes_to_batch_result(spark, small, work_dir, stream_job, batch_job):
    got = _stream_in_two_runs(spark, stream_job, small, work_dir)
    assert_same_rows(got.collect(), batch_job(spark, small).collect())


def test_stream_station_counts_match_per_period_counts(spark, small, work_dir):
    from pedalstat.operators.stations import station_trip_counts
    from pedalstat.sources.tables import read_trip_usage

    got = _stream_in_two_runs(spark, stj.stream_station_counts, small, work_dir)
    expected = station_trip_counts(read_trip_usage(spark, small), by=["period"])
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_stream_top_origins_match_rankings(spark, small, work_dir):
    got = _stream_in_two_runs(spark, stj.stream_top_origins, small, work_dir, k=5)
    ranks = sj.station_rankings_by_period(spark, small, 5).where("cohort = 'origin' AND direction = 'top'")
    assert_same_rows(got.collect(), ranks.select("period", "rank", "station", "n_trips").collect())


def test_stream_month_report_equals_year_report(spark, small, work_dir):
    got = _stream_in_two_runs(spark, stj.stream_month_report, small, work_dir, k=5)
    assert_same_rows(got.collect(), sj.year_report(spark, small, 5).collect())


def test_watermark_drops_rows_of_closed_hours(spark, work_dir):
    from tests.fixtures import TRIP_SCHEMA

    base = datetime(2024, 3, 1, tzinfo=timezone.utc)

    def rows(hours):
        return [(202403, "u", "b", 7, 8, 60, 1, 1, base + timedelta(hours=h), 1, 1, None) for h in hours]

    source = f"{work_dir}/data/trip_usage.parquet"
    # Batch 1 sees hours 0, 1 and 5 (watermark 3 from then on); batch 2 brings
    # hour 4, still open; batch 3 brings hour 0 again, now too late; batch 4
    # moves the watermark to 8, closing hours 4 and 5 but not 10.
    for i, hours in enumerate([[0, 1, 5], [4], [0], [10]]):
        spark.createDataFrame(rows(hours), TRIP_SCHEMA).coalesce(1).write.parquet(f"{work_dir}/b{i}")
        staged = [f for f in os.listdir(f"{work_dir}/b{i}") if f.endswith(".parquet")]
        os.makedirs(source, exist_ok=True)
        shutil.copy(f"{work_dir}/b{i}/{staged[0]}", f"{source}/batch-{i}.parquet")
        os.utime(f"{source}/batch-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    got = stj.stream_hourly_departures_watermark(
        spark, f"{work_dir}/data", lateness="2 hours", state_dir=f"{work_dir}/state", max_files_per_trigger=1
    ).collect()
    counts = {(r.unplug_hour.replace(tzinfo=timezone.utc) - base) // timedelta(hours=1): r.n_departures for r in got}
    assert counts.get(0) == 1
    assert counts.get(1) == 1 and counts.get(4) == 1
    assert 10 not in counts


def test_resumable_delivery_ingest_equals_quarantine_ingest(spark, data_root, work_dir):
    data_dir = f"{data_root}/odd"
    manifest = pq.read_table(f"{data_dir}/usage_files.parquet").to_pylist()
    manifest.sort(key=lambda r: (r["delivered_at"], r["file_name"]))
    schema = pq.read_schema(f"{data_dir}/usage_files.parquet")
    arrivals = f"{work_dir}/arrivals"
    os.makedirs(arrivals)
    state = f"{work_dir}/state"
    half = len(manifest) // 2
    for i, row in enumerate(manifest):
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{arrivals}/arrival-{i:04d}.parquet")
        if i == half:
            stj.resumable_delivery_ingest(spark, data_dir, state, arrivals, max_files_per_trigger=2).collect()
    got = stj.resumable_delivery_ingest(spark, data_dir, state, arrivals, max_files_per_trigger=2)
    expected_dir = dj.run_quarantine_ingest(spark, data_dir, f"{work_dir}/batch")
    assert_same_rows(got.collect(), dv.read_ingested_trips(spark, expected_dir).collect())
    from pedalstat.streaming.delivery_stream import read_quarantined

    assert_same_rows(
        [(r.file_name, r.line_no, r.reason) for r in read_quarantined(spark, state).collect()],
        [(r.file_name, r.line_no, r.reason) for r in dv.read_quarantine(spark, expected_dir).collect()],
    )


def test_revision_without_lines_empties_its_chunk(spark, work_dir):
    from pedalstat.streaming.delivery_stream import resumable_delivery_ingest

    # Made-up deliveries: a file of one line, then a revision of it that holds none.
    line = (b'{"_id":"1","user_day_code":"u","idunplug_station":1,"idplug_station":1,"travel_time":1,"ageRange":1,"user_type":1}')
    lines = spark.createDataFrame([("202501_usage-000001.jsonl", 1, line)], "file_name string, line_no bigint, value binary")
    counts = []
    for revision, name in enumerate(["202501_usage-000001.jsonl", "202501_usage-000001.r1.jsonl"]):
        row = (name, 202501, 1, revision, "UTF-8", 1, datetime(2025, 2, 1 + revision))
        schema = "file_name string, period int, chunk bigint, revision int, encoding string, declared_lines bigint, delivered_at timestamp"
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{work_dir}/arrivals")
        counts.append(resumable_delivery_ingest(spark, lines, f"{work_dir}/arrivals", f"{work_dir}/state").count())
    assert counts == [1, 0]
