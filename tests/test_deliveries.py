"""Delivered-file jobs checked against line-by-line Python parsing."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pedalstat.plans import delivery_jobs as dj
from pedalstat.sources import deliveries as dv
from tests.brute_force import parse_line
from tests.conftest import assert_same_rows

FOLDERS = ["sf0.001", "odd"]


def _expected_lines(data_dir: str, only_effective: bool = False) -> dict:
    con = duckdb.connect()
    latin = dict(
        con.execute(
            f"SELECT file_name, bool_or(upper(trim(encoding)) = 'ISO-8859-1') FROM '{data_dir}/usage_files.parquet' GROUP BY 1"
        ).fetchall()
    )
    names = None
    if only_effective:
        names = {
            r[0]
            for r in con.execute(
                f"SELECT arg_max(file_name, revision) FROM '{data_dir}/usage_files.parquet' GROUP BY period, chunk"
            ).fetchall()
        }
    rows = con.execute(f"SELECT DISTINCT file_name, line_no, value FROM '{data_dir}/usage_lines.parquet'").fetchall()
    return {
        (f, n): parse_line(f, v, latin.get(f, False)) | {"value": v}
        for f, n, v in rows
        if names is None or f in names
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_matches_line_by_line_parsing(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = _expected_lines(data_dir)
    got = {(r.file_name, r.line_no): r for r in dj.parse_usage_lines(spark, data_dir).collect()}
    assert set(got) == set(expected)
    fields = ["user_day_code", "bike_id", "origin_station", "dest_station", "travel_time", "age_range",
              "user_type", "origin_dock", "dest_dock", "zip_code"]
    for key, e in expected.items():
        g = got[key]
        assert g.valid == e["valid"] and g.period == e["period"], key
        if e["valid"]:
            assert [g[f] for f in fields] == [e[f] for f in fields], key
            epoch = g.unplug_hour.timestamp() if g.unplug_hour else None
            assert epoch == e["unplug_epoch"], key
        else:
            assert all(g[f] is None for f in fields + ["unplug_hour"]), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_uses_listed_encoding(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = _expected_lines(data_dir)
    got = {(r.file_name, r.line_no): (r.encoding, r.text) for r in dj.decode_usage_lines(spark, data_dir).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: e["text"] for k, e in expected.items()}
    assert {v[0] for v in got.values()} <= {"UTF-8", "ISO-8859-1"}


def test_latin1_text_is_decoded_intact(spark):
    # A made-up Latin-1 line holding "niño" in its user code.
    raw = '{"user_day_code":"niño"}'.encode("latin-1")
    lines = spark.createDataFrame([("202502_usage-000001.jsonl", 1, raw)], "file_name string, line_no bigint, value binary")
    files = spark.createDataFrame(
        [("202502_usage-000001.jsonl", " iso-8859-1 ")], "file_name string, encoding string"
    )
    row = dv.decode_usage_lines(lines, files).first()
    assert (row.encoding, row.text) == ("ISO-8859-1", '{"user_day_code":"niño"}')


def test_invalid_utf8_becomes_replacement_character(spark):
    lines = spark.createDataFrame([("f.jsonl", 1, b"a\xffb")], "file_name string, line_no bigint, value binary")
    files = spark.createDataFrame([], "file_name string, encoding string")
    assert dv.decode_usage_lines(lines, files).first().text == "a�b"


def test_object_ids_are_compact_json_with_sorted_keys(spark):
    # Made-up records whose _id is an object written with different spacing and key order.
    text = '{"_id":%s,"user_day_code":"u","idunplug_station":1,"idplug_station":1,"travel_time":1,"ageRange":1,"user_type":1}'
    raws = [(text % '{"k":"a","j":1}').encode(), (text % '{ "j": 1, "k": "a" }').encode(), (text % "1234").encode()]
    lines = spark.createDataFrame([("202501_x.jsonl", i, v) for i, v in enumerate(raws)], "file_name string, line_no bigint, value binary")
    files = spark.createDataFrame([], "file_name string, encoding string")
    got = [r.bike_id for r in dv.parse_usage_lines(lines, files).orderBy("line_no").collect()]
    assert got == ['{"j":1,"k":"a"}', '{"j":1,"k":"a"}', "1234"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_ingest_splits_every_effective_line_once(spark, data_root, folder, work_dir):
    data_dir = f"{data_root}/{folder}"
    expected = _expected_lines(data_dir, only_effective=True)
    out = dj.run_quarantine_ingest(spark, data_dir, f"{work_dir}/ingest")
    trips = {(r.file_name, r.line_no) for r in dv.read_ingested_trips(spark, out).collect()}
    quarantine = {(r.file_name, r.line_no): r.reason for r in dv.read_quarantine(spark, out).collect()}
    assert trips == {k for k, e in expected.items() if e["valid"]}
    assert quarantine == {k: e["reason"] for k, e in expected.items() if not e["valid"]}
    report = dv.quarantine_report(dv.read_quarantine(spark, out)).collect()
    assert sum(r.n_lines for r in report) == len(quarantine)
    for r in report:
        lines = [k[1] for k, reason in quarantine.items() if k[0] == r.file_name and reason == r.reason]
        assert (r.n_lines, r.first_line_no) == (len(lines), min(lines))


def test_strict_ingest_fails_on_any_invalid_line(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.001"
    expected = _expected_lines(data_dir)
    bad_file = next(k[0] for k, e in expected.items() if not e["valid"])
    staging = f"{work_dir}/strict"
    with pytest.raises(dv.InvalidDeliveryError, match=bad_file):
        dj.ingest_usage_strict(spark, data_dir, [bad_file], staging_dir=staging)
    assert not [f for _, _, files in os.walk(staging) for f in files if not f.startswith((".", "_"))]


def test_strict_ingest_returns_typed_rows_of_clean_files(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.001"
    expected = _expected_lines(data_dir)
    files = {k[0] for k in expected}
    clean = sorted(f for f in files if all(e["valid"] for k, e in expected.items() if k[0] == f))
    assert clean, "the small tables hold at least one clean file"
    got = dj.ingest_usage_strict(spark, data_dir, clean + ["no_such_file.jsonl"], staging_dir=f"{work_dir}/s")
    keys = {(r.file_name, r.line_no) for r in got.collect()}
    assert keys == {k for k in expected if k[0] in clean}


@pytest.mark.parametrize("folder", FOLDERS)
def test_unexpected_keys_counts_lines_per_key(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts: dict = {}
    for e in _expected_lines(data_dir, only_effective=True).values():
        if e["valid"]:
            for key in set(e["keys"]) - {"_id", "user_day_code", "idunplug_station", "idplug_station",
                                         "travel_time", "ageRange", "user_type"}:
                counts[(e["period"], key)] = counts.get((e["period"], key), 0) + 1
    got = dj.unexpected_keys(spark, data_dir).collect()
    assert_same_rows(got, [(p, k, n) for (p, k), n in counts.items()])


def test_upsert_replaces_delivered_months_only_and_is_idempotent(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.001"
    history_dir = f"{work_dir}/history"
    from pedalstat.plans import history
    from pedalstat.sources.tables import read_trip_usage

    old = read_trip_usage(spark, data_dir)
    history.write_history(old, history_dir)
    merged = dj.upsert_deliveries_into_trips(spark, data_dir, history_dir)
    delivered = dj.ingest_usage_quarantine(spark, data_dir, f"{work_dir}/ingest")
    periods = {r.period for r in delivered.select("period").distinct().collect()}
    untouched = old.where(~F.col("period").isin(list(periods)))
    expected = untouched.unionByName(delivered.select(*old.columns))
    assert_same_rows(merged.collect(), expected.collect())
    again = dj.upsert_deliveries_into_trips(spark, data_dir, history_dir)
    assert_same_rows(again.collect(), expected.collect())


def test_repeated_key_takes_its_last_value(spark):
    # A made-up record that repeats _id and carries an extra note twice.
    text = ('{"_id":"1","_id":"2","user_day_code":"u","idunplug_station":1,"idplug_station":1,'
            '"travel_time":1,"ageRange":1,"user_type":1,"note":"a","note":"b"}')
    lines = spark.createDataFrame([("202501_x.jsonl", 1, text.encode())], "file_name string, line_no bigint, value binary")
    files = spark.createDataFrame([], "file_name string, encoding string")
    row = dv.parse_usage_lines(lines, files).first()
    expected = parse_line("202501_x.jsonl", text.encode(), False)
    assert (row.valid, row.bike_id) == (expected["valid"], expected["bike_id"]) == (True, "2")
    decoded = dv.parse_decoded(dv.decode_usage_lines(lines, files)).where("valid")
    keys = dv.unexpected_keys(decoded.withColumn("period", F.lit(202501))).collect()
    assert [(r.key_name, r.n_lines) for r in keys] == [("note", 1)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") == "false"


def test_file_jobs_return_no_rows_for_absent_files(spark, data_root, work_dir):
    data_dir = f"{data_root}/sf0.001"
    absent = spark.createDataFrame([("202501_usage-999999.jsonl",)], "file_name string")
    assert dj.ingest_usage_strict(spark, data_dir, absent, f"{work_dir}/strict").count() == 0
    assert dj.yearly_files_report(spark, data_dir, absent, out_dir=f"{work_dir}/year").count() == 0


def test_time_without_seconds_is_an_instant_and_without_offset_is_none(spark):
    text = ('{"_id":"1","user_day_code":"u","idunplug_station":1,"idplug_station":1,"travel_time":1,"ageRange":1,'
            '"user_type":1,"unplug_hourTime":"%s"}')  # made up for the test
    times = ["2025-01-03T08:00Z", "2025-01-03T08:00:00+0000", "2025-01-03T08:00:00", "2025-01-03"]
    lines = spark.createDataFrame(
        [("202501_x.jsonl", i, (text % t).encode()) for i, t in enumerate(times)], "file_name string, line_no bigint, value binary"
    )
    files = spark.createDataFrame([], "file_name string, encoding string")
    got = [r.s for r in dv.parse_usage_lines(lines, files).orderBy("line_no").select(F.unix_seconds("unplug_hour").alias("s")).collect()]
    assert got == [1735891200, 1735891200, None, None]


def test_raw_files_are_reported_month_by_month(spark, work_dir):
    from pedalstat.plans.reports import year_report
    from tests.fixtures import GOLDEN, trips

    keys = ["user_day_code", "_id", "idunplug_station", "idplug_station", "travel_time", "ageRange", "user_type"]
    months = {201901: GOLDEN, 201902: GOLDEN[:5]}
    for month, rows in months.items():
        with open(f"{work_dir}/{month}_Usage.json", "w") as file:
            file.writelines(json.dumps(dict(zip(keys, row))) + "\n" for row in rows)
    got = dj.raw_files_report(spark, [f"{work_dir}/{m}_Usage.json" for m in months], out_dir=f"{work_dir}/report")
    expected = year_report(trips(spark, months[201901], 201901).union(trips(spark, months[201902], 201902)))
    assert_same_rows(got.collect(), expected.collect())
