"""The docks' live feed, with made-up messages that are repeated, held back or late."""

from __future__ import annotations

from datetime import datetime, timedelta

from pedalstat.operators.outages import station_outages
from pedalstat.streaming import jobs

MESSAGE = "received_at timestamp, unplugged_at timestamp, station long, dock long, bike_id string"


def at(minutes: int | None) -> datetime | None:
    return None if minutes is None else datetime(2025, 4, 1) + timedelta(minutes=minutes)


def messages(spark, rows):
    """Messages of (received, taken, station, bike), times in minutes."""
    return spark.createDataFrame([(at(r), at(t), station, 1, bike) for r, t, station, bike in rows], MESSAGE)


def test_late_messages_correct_hours_long_past(spark, work_dir):
    def hours(*rows):
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{work_dir}/unplug_events.parquet")
        counts = jobs.stream_dock_departures(spark, work_dir, state_dir=f"{work_dir}/state")
        return {(r.station, (r.hour - at(0)) // timedelta(hours=1)): (r.n_departures, r.n_late, r.confirmed) for r in counts.collect()}

    assert hours((6, 5, 1, "a"), (6, 5, 1, "a"), (9, 8, 2, None), (9, None, 2, "a"), (9, 8, None, "a")) == {
        (1, 0): (1, 0, False),
        (2, 0): (1, 0, False),
    }
    # The same message again in a later batch counts once; station 2 has been heard from since, station 1 has not.
    assert hours((6, 5, 1, "a"), (61, 60, 2, "b")) == {(1, 0): (1, 0, False), (2, 0): (1, 0, True), (2, 1): (1, 0, False)}
    # Three days later station 1 sends what it kept; what arrived within ten minutes of the hour's end is not late.
    late = hours((4320, 7, 1, "c"), (4320, 70, 1, "c"), (69, 59, 2, "d"))
    assert late == {(1, 0): (2, 1, True), (1, 1): (1, 1, True), (2, 0): (2, 0, True), (2, 1): (1, 0, False)}


def test_an_outage_is_a_silence_whose_messages_come_afterwards(spark):
    def outages(*rows):
        minute = lambda t: t and (t - at(0)) // timedelta(minutes=1)
        found = station_outages(messages(spark, rows)).collect()
        return sorted((r.station, minute(r.silent_from), minute(r.silent_to), r.n_held) for r in found)

    held = [(500, 100, 1, "b"), (501, 300, 1, "c"), (501, 300, 1, "c"), (500, 200, 1, None)]
    assert outages((10, 10, 1, "a"), *held) == [(1, 10, 500, 3)]
    # Without any message before it, an outage has no known start.
    assert outages(*held) == [(1, None, 500, 3)]
    # Heard from meanwhile, the station was connected when two of the bikes were taken.
    assert outages((250, 250, 1, "x"), *held) == []
    # A quiet station that is in time, and rows without station or time, show nothing.
    assert outages((10, 10, 1, "a"), (900, 900, 1, "b"), (901, None, 1, "c"), (902, 20, None, "d")) == []
