"""Readers for the trip history, the delivery feed and the station list."""

from pedalstat.sources.json_files import read_trips, read_trips_latin1, read_usage_text
from pedalstat.sources.tables import (
    read_stations,
    read_table,
    read_trip_usage,
    read_usage_files,
    read_usage_lines,
    trips_of_period,
)

__all__ = [
    "read_stations",
    "read_trips",
    "read_trips_latin1",
    "read_usage_text",
    "read_table",
    "read_trip_usage",
    "read_usage_files",
    "read_usage_lines",
    "trips_of_period",
]
