"""Leisure paths: users whose round trips all used one bike, and their trips.

A path user has at least one round trip and all of them carry the same bike
(null equal only to null). Path trips are drawn from *all* trips: a row is
kept when its user is a path user and its bike is the bike of some path user,
not necessarily the same one; the two tests are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import all_same, mean_minutes, same_station
from pedalstat.operators.round_trips import round_trip_bikes_by_user, round_trips
from pedalstat.operators.skew import hot_key_hashes, split_join


def path_users(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per path user: ``user_day_code``, its single ``bike_id``, ``n_round_trips``.

    No per-user list is built: counting rows and non-null bikes and comparing
    the smallest and largest bike decides the test, with partial aggregation.
    """
    stats = (
        round_trips(trips)
        .groupBy(*by, "user_day_code")
        .agg(
            F.count(F.lit(1)).alias("n_round_trips"),
            F.count("bike_id").alias("_n_bikes"),
            F.min("bike_id").alias("_lo"),
            F.max("bike_id").alias("_hi"),
        )
    )
    one_bike = (F.col("_n_bikes") == 0) | (
        (F.col("_n_bikes") == F.col("n_round_trips")) & (F.col("_lo") == F.col("_hi"))
    )
    return stats.where(one_bike).select(*by, "user_day_code", F.col("_lo").alias("bike_id"), "n_round_trips")


def path_user_bike_lists(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Round-trip bike lists of the users whose listed bikes are all equal.

    The list form of ``path_users``; the lists carry one entry per round
    trip, so prefer ``path_users`` where only the user and bike are needed.
    """
    lists = round_trip_bikes_by_user(trips, by)
    return lists.where(all_same("bike_ids"))


def flag_cohorts(trips: DataFrame, by: Sequence[str] = (), rides: DataFrame | None = None) -> DataFrame:
    """Add ``is_round_trip`` and ``is_path`` to every trip row.

    The user and bike tests are two left joins against the path users of the
    same ``by`` group, each with null-safe keys and a build side unique per
    key, so no row is duplicated. A user code or bike holding a large share
    of the trips (a staff code, or the null bike) is split across tasks by
    salting (``pedalstat.operators.skew``); the hot keys of both joins are
    found in one sketch pass over the trips. Spark still decides at run time
    whether a build side is small enough to broadcast.
    ``rides`` is a smaller table with the round trips of ``trips``, each user
    and bike at least once; where given, path users are found there.
    """
    users = path_users(trips if rides is None else rides, by)
    user_keys = users.select(
        *[F.col(b).alias(f"_pu_{b}") for b in by],
        F.col("user_day_code").alias("_pu_user"),
        F.lit(True).alias("_user_ok"),
    )
    bike_keys = (
        users.select(*[F.col(b).alias(f"_pb_{b}") for b in by], F.col("bike_id").alias("_pb_bike"))
        .distinct()
        .withColumn("_bike_ok", F.lit(True))
    )
    user_pairs = [("user_day_code", "_pu_user")] + [(b, f"_pu_{b}") for b in by]
    bike_pairs = [("bike_id", "_pb_bike")] + [(b, f"_pb_{b}") for b in by]
    hot = hot_key_hashes(trips, [[lc for lc, _ in user_pairs], [lc for lc, _ in bike_pairs]])
    joined = split_join(trips, user_keys, user_pairs, "left", hot, key_set=0)
    joined = split_join(joined, bike_keys, bike_pairs, "left", hot, key_set=1)
    # Neither test is ever null, so where only path trips are kept, both joins drop the others.
    is_path = F.col("_user_ok").isNotNull() & F.col("_bike_ok").isNotNull()
    return joined.select(
        *trips.columns,
        same_station().alias("is_round_trip"),
        is_path.alias("is_path"),
    )


def path_trips(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All trips of path users on path users' bikes, columns unchanged, repeats kept."""
    return flag_cohorts(trips, by).where("is_path").select(*trips.columns)


def path_summary(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Path-trip count and mean minutes; every ``by`` group appears, zeros when empty."""
    flagged = flag_cohorts(trips, by)
    path = F.col("is_path")
    return flagged.groupBy(*by).agg(
        F.count_if(path).alias("n_trips"),
        mean_minutes(F.when(path, F.col("travel_time"))).alias("mean_minutes"),
    )
