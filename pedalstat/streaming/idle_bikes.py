"""Idle bikes, reported from the trip stream.

Each bike keeps the hours in which it was used, and where it was left in each. A new trip
changes at most the pause that it falls into and the one that it starts, so only those are
written, as a log from which readers take the latest word. A pause without an end lasts until the latest
trip of any bike, so a bike is reported as time passes, without waiting for a trip of its own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pedalstat.streaming.trip_streams import run_stream
from pedalstat.workspace import path_exists

PAUSES = "bike_id string, since long, again long, stations array<long>"
#: Hours of use in order, and for each known place where the bike was left its hour and station.
STATE = "hours array<long>, left_at array<long>, stations array<long>"


def changed_pauses(key: tuple, trips: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The pauses of one bike that new trips begin, cut short or give another place."""
    hours, left_at, stations = (list(map(int, values)) for values in state.get) if state.exists else ([], [], [])
    known, places, new = set(hours), set(zip(left_at, stations)), set()
    for batch in trips:
        new |= set(batch["hour"].tolist()) - known
        placed = batch[batch["placed"]]
        found = set(zip(placed["hour"].tolist(), placed["station"].astype("int64").tolist())) - places
        places |= found
        new |= {hour for hour, _ in found}
    if not new:
        return
    hours = sorted(known | new)
    changed = sorted({hours[i] for hour in new for i in (bisect_left(hours, hour) - 1, bisect_left(hours, hour)) if i >= 0})
    state.update((hours, [hour for hour, _ in sorted(places)], [station for _, station in sorted(places)]))
    at: dict[int, list[int]] = {}
    for hour, station in sorted(places):
        at.setdefault(hour, []).append(station)
    following = dict(zip(hours, [*hours[1:], None]))
    rows = [(key[0], hour, following[hour], at.get(hour, [])) for hour in changed]
    frame = pd.DataFrame(rows, columns=["bike_id", "since", "again", "stations"])
    yield frame.astype({"again": "Int64"})


def follow_pauses(spark: SparkSession, trips: DataFrame, state_dir: str) -> None:
    """Takes in the trips that have arrived; what is saved in ``state_dir`` lets a later call go on from there."""
    used = trips.where("bike_id IS NOT NULL AND unplug_hour IS NOT NULL").select(
        "bike_id",
        F.unix_micros("unplug_hour").alias("hour"),
        F.coalesce("dest_station", F.lit(0)).alias("station"),
        F.col("dest_station").isNotNull().alias("placed"),
    )
    pauses = used.groupBy("bike_id").applyInPandasWithState(changed_pauses, PAUSES, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{state_dir}/pauses/batch_id={batch_id}")  # a replayed batch replaces its own

    run_stream(pauses, write, f"{state_dir}/checkpoint", output_mode="update")


def idle_bikes(spark: SparkSession, state_dir: str, hours: int = 48) -> DataFrame:
    """``(bike_id, idle_since, used_again, last_stations)`` for each pause of at least ``hours``, as known by now.

    ``used_again`` is null while the bike stands, and ``last_stations`` lists where trips of
    its last hour ended, since their order is unknown.
    """
    path = f"{state_dir}/pauses"
    schema = f"{PAUSES}, batch_id long"
    log = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    latest = log.agg(F.max("since")).scalar()
    pauses = log.groupBy("bike_id", "since").agg(F.max_by(F.struct("again", "stations"), "batch_id").alias("now"))
    long = F.coalesce("now.again", latest) - F.col("since") >= hours * 3_600_000_000
    return pauses.where(long).select(
        "bike_id",
        F.timestamp_micros("since").alias("idle_since"),
        F.timestamp_micros("now.again").alias("used_again"),
        F.col("now.stations").alias("last_stations"),
    )
