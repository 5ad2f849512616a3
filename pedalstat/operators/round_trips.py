"""Round trips: trips that end at the station where they started.

Every aggregate takes ``by``, extra grouping keys such as ``("period",)``, so
one plan serves one month or every month of the history at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import mean_minutes, same_station


def round_trips(trips: DataFrame) -> DataFrame:
    """Rows whose origin equals their destination, two null stations included."""
    return trips.where(same_station())


def round_trip_summary(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Round-trip count, distinct round-trip users and their mean minutes.

    One aggregation over all rows with conditional aggregates, so every group
    of ``by`` appears even without round trips, and the whole input gives one
    row of zeros when it has none. The distinct users are counted on
    ``struct(user_day_code)`` so that a null code counts as one user; Spark
    first groups by (keys, user) with map-side combining, which absorbs a user
    code that holds a large share of the rows.
    """
    rt = same_station()
    return trips.groupBy(*by).agg(
        F.count_if(rt).alias("n_trips"),
        F.count_distinct(F.when(rt, F.struct("user_day_code"))).alias("n_users"),
        mean_minutes(F.when(rt, F.col("travel_time"))).alias("mean_minutes"),
    )


def round_trip_bikes_by_user(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each round-trip user, the bikes of their round trips, repeats kept.

    Bikes are counted per (user, bike) first, so a user's group carries one
    entry per distinct bike rather than one per trip; the list is expanded
    back to one element per trip only in the output row, sorted by exact
    code-point order with nulls last.
    """
    per_bike = (
        round_trips(trips)
        .groupBy(*by, "user_day_code", "bike_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("bike_id").isNull().alias("last"), F.col("bike_id").alias("bike"), F.col("n")))
    )
    grouped = per_bike.groupBy(*by, "user_day_code").agg(entries.alias("entries"))
    bikes = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["bike"], e["n"].cast("int"))))
    return grouped.select(*by, "user_day_code", bikes.alias("bike_ids"))
