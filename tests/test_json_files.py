"""Reading trips straight from JSON-lines files: round trips through JSON, Latin-1, strictness."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pedalstat.functions.columns import TRIP_COLUMNS
from pedalstat.sources import json_files
from pedalstat.sources.deliveries import InvalidDeliveryError
from pedalstat.sources.tables import read_trip_usage
from tests.conftest import assert_same_rows

KEYS = {
    "_id": "bike_id",
    "user_day_code": "user_day_code",
    "idunplug_station": "origin_station",
    "idplug_station": "dest_station",
    "travel_time": "travel_time",
    "ageRange": "age_range",
    "user_type": "user_type",
    "idunplug_base": "origin_dock",
    "idplug_base": "dest_dock",
    "zip_code": "zip_code",
}


def _as_json(trips):
    hour = F.date_format(F.col("unplug_hour"), "yyyy-MM-dd'T'HH:mm:ssZ")
    fields = [F.col(col).alias(key) for key, col in KEYS.items()] + [hour.alias("unplug_hourTime")]
    return trips.select("period", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("line"))


def _write_monthly_files(lines, work_dir) -> list[str]:
    """One JSON-lines file per month, named with the period first."""
    paths = []
    os.makedirs(f"{work_dir}/files")
    for period in sorted(r.period for r in lines.select("period").distinct().collect()):
        folder = f"{work_dir}/out-{period}"
        lines.where(F.col("period") == period).select(F.col("line").alias("value")).coalesce(1).write.text(folder)
        target = f"{work_dir}/files/{period}_usage.jsonl"
        shutil.copy(glob.glob(f"{folder}/part-*.txt")[0], target)
        paths.append(target)
    return paths


def test_trips_survive_a_json_round_trip(spark, data_root, work_dir):
    trips = read_trip_usage(spark, f"{data_root}/sf0.001")
    paths = _write_monthly_files(_as_json(trips), work_dir)
    got = json_files.read_trips(spark, paths, staging_dir=f"{work_dir}/stage").select(*TRIP_COLUMNS)
    expected = trips.withColumn("unplug_hour", F.date_trunc("second", "unplug_hour"))
    assert_same_rows(got.collect(), expected.collect())


def test_latin1_files_decode_intact(spark, work_dir):
    # A made-up record in a Latin-1 file with an accented postcode text.
    line = '{"_id":"7","user_day_code":"u","idunplug_station":1,"idplug_station":1,"travel_time":60,"ageRange":1,"user_type":1,"zip_code":"Alcalá"}'
    path = f"{work_dir}/202502_usage.jsonl"
    with open(path, "wb") as fh:
        fh.write(line.encode("latin-1") + b"\n")
    row = json_files.read_trips_latin1(spark, path, staging_dir=f"{work_dir}/stage").first()
    assert (row.period, row.zip_code, row.bike_id) == (202502, "Alcalá", "7")


@pytest.mark.parametrize(
    "bad",
    ["", '{"_id":"1","user_day_code":"u"}', '{"_id":"1","user_day_code":"u","idunplug_station":1,"idplug_station":1,'
     '"travel_time":"5","ageRange":1,"user_type":1}', '{"_id":"1"'],
    ids=["blank", "missing_key", "bad_type", "truncated"],
)
def test_any_invalid_line_fails_the_read(spark, work_dir, bad):
    good = '{"_id":"1","user_day_code":"u","idunplug_station":1,"idplug_station":1,"travel_time":5,"ageRange":1,"user_type":1}'
    path = f"{work_dir}/202401_usage.jsonl"
    with open(path, "w") as fh:
        fh.write(good + "\n" + bad + "\n" + good + "\n")
    with pytest.raises(InvalidDeliveryError):
        json_files.read_trips(spark, path, staging_dir=f"{work_dir}/stage")
