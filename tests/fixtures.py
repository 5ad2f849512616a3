"""Hand-made trip rows for golden tests.

Thirteen invented trips chosen so that misreading the study rules changes
the answers: trips versus users, the independent user and bike tests of
paths, one-way path trips, age code 6, and out-and-back legs that are not
round trips.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

TRIP_SCHEMA = (
    "period int, user_day_code string, bike_id string, origin_station bigint, dest_station bigint, "
    "travel_time bigint, age_range bigint, user_type bigint, unplug_hour timestamp, origin_dock bigint, "
    "dest_dock bigint, zip_code string"
)

# (user, bike, origin, destination, seconds, age code, user type)
GOLDEN = [
    ("u1", "b1", 1, 1, 600, 0, 1),
    ("u1", "b1", 1, 2, 300, 0, 1),
    ("u1", "b2", 2, 3, 900, 0, 1),
    ("u1", "b9", 3, 1, 120, 0, 1),
    ("u2", "b2", 2, 2, 1200, 1, 1),
    ("u2", "b2", 2, 2, 1800, 1, 1),
    ("u3", "b3", 3, 3, 240, 2, 2),
    ("u3", "b4", 1, 1, 360, 2, 2),
    ("u4", "b1", 4, 2, 480, 3, 1),
    ("u5", "b5", 5, 6, 720, 4, 1),
    ("u5", "b5", 6, 5, 780, 4, 1),
    ("u6", "b6", 7, 2, 1000, 5, 3),
    ("u7", "b7", 4, 4, 60, 6, 1),
]


def trip_rows(rows, period: int = 201901, hour: datetime | None = None):
    """Full twelve-column rows from (user, bike, origin, dest, seconds, age, type) tuples."""
    start = hour or datetime(2019, 1, 15, 8, tzinfo=timezone.utc)
    return [(period, u, b, o, d, t, a, ut, start, 1, 2, None) for (u, b, o, d, t, a, ut) in rows]


def trips(spark: SparkSession, rows, period: int = 201901) -> DataFrame:
    return spark.createDataFrame(trip_rows(rows, period), TRIP_SCHEMA)


def golden(spark: SparkSession) -> DataFrame:
    return trips(spark, GOLDEN)
