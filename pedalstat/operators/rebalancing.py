"""Which bikes to carry where overnight, so that stations start each day alike.

Stations that gained bikes over a day give, stations that lost some take, and each day's
moves are the cheapest by distance. Days don't depend on each other, and a day has one row
for each station however many trips it saw, so each day is one small task of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.operators.planning import EARTH_KM, hourly_changes
from pedalstat.operators.stations import current_stations

MOVES = "array<struct<from_station:bigint,to_station:bigint,n_bikes:bigint,distance_km:double>>"


def cheapest_flow(cost: np.ndarray, give: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many units to send from each row to each column, at the least total cost.

    Rows send all that they ``give``, and columns take up to their ``room``, which is at
    least as much in all. Rows are served one after another. Each time the cheapest path
    to free room is taken, which may redirect what earlier rows have sent.
    """
    flow = np.zeros(cost.shape, np.int64)
    row_price, column_price, room = np.zeros(len(cost)), np.zeros(cost.shape[1]), room.copy()
    for start in range(len(cost)):
        left = give[start]
        while left:
            away, via = cost[start] - row_price[start] - column_price, np.full(cost.shape[1], start)
            reached, entered, done = {start: 0.0}, {}, np.zeros(cost.shape[1], bool)
            while True:
                column = int(np.where(done, np.inf, away).argmin())
                done[column] = True
                if room[column]:
                    break
                for row in np.flatnonzero(flow[:, column]).tolist():
                    if row not in reached:
                        reached[row], entered[row] = away[column], column
                        further = away[column] + cost[row] - row_price[row] - column_price
                        shorter = ~done & (further < away)
                        away[shorter], via[shorter] = further[shorter], row
            for row, distance in reached.items():
                row_price[row] += away[column] - distance
            column_price[done] -= away[column] - away[done]
            path, at = [], column
            while (row := int(via[at])) != start:
                path.append((row, at, entered[row]))
                at = entered[row]
            sent = min([left, room[column], *(flow[row, old] for row, _, old in path)])
            flow[start, at] += sent
            for row, new, old in path:
                flow[row, new] += sent
                flow[row, old] -= sent
            room[column] -= sent
            left -= sent
    return flow


def distances_km(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Great-circle distances between all of some places, given in degrees."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    chord = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(chord, 1)))


def _moves(stations: list) -> list[tuple]:
    """The moves of one day between its ``(station, latitude, longitude, change)`` rows."""
    station, latitude, longitude, change = map(np.array, zip(*stations))
    gained, lost = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    if not len(gained) or not len(lost):
        return []
    km = distances_km(latitude, longitude)[np.ix_(gained, lost)]
    give, take = change[gained], -change[lost]
    # The side with fewer bikes is served in full.
    flow = cheapest_flow(km, give, take) if give.sum() <= take.sum() else cheapest_flow(km.T, take, give).T
    return [(int(station[gained[a]]), int(station[lost[b]]), int(flow[a, b]), float(km[a, b])) for a, b in zip(*np.nonzero(flow))]


def rebalancing_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to carry between stations after each UTC day, with the least total distance.

    A station's change is its returns less its departures of that date. No station gives
    more than it gained or takes more than it lost; within that, as many bikes move as
    possible. Stations without a known position take no part, and days without moves have
    no row.
    """
    changes = hourly_changes(trips).groupBy("day", "station").agg(F.sum("bikes").alias("change")).where("change != 0")
    places = current_stations(stations).select(F.col("station_id").alias("station"), "latitude", "longitude").dropna()
    days = changes.join(places, "station").groupBy("day").agg(F.sort_array(F.collect_list(F.struct("station", "latitude", "longitude", "change"))).alias("stations"))
    # Few rows, but each takes a while, so they are dealt to all tasks instead of packed into one.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = days.repartitionById(tasks, F.pmod(F.unix_date("day"), F.lit(tasks)))
    moves = F.udf(_moves, MOVES, useArrow=True)
    return days.select("day", F.inline(moves("stations")))
