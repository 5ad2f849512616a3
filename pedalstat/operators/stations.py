"""Station usage: counts per cohort, rankings, flows and the station list.

A null station is a station wherever trips are counted. Rankings order by
trip count (descending for ``top``, ascending for ``bottom``) and break ties
on the lower station number with a null station last; only stations seen in
a cohort are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.columns import in_age_bands, mean_minutes, same_station
from pedalstat.operators.paths import flag_cohorts

COHORTS = ["origin", "destination", "round_trip", "path", "age"]
RIDER = ["user_day_code", "bike_id"]


def departures(trips: DataFrame) -> DataFrame:
    """User and origin station of every trip, repeats and nulls kept."""
    return trips.select("user_day_code", "origin_station")


def arrivals(trips: DataFrame) -> DataFrame:
    """User and destination station of every trip, repeats and nulls kept."""
    return trips.select("user_day_code", "dest_station")


def station_sides() -> Column:
    """Array of the two station visits of a trip: a departure at its origin and
    an arrival at its destination, as (station, dep, arr)."""
    return F.array(
        F.struct(F.col("origin_station").alias("station"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_station").alias("station"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )


def station_trip_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures, arrivals and net inflow per station, in one aggregation."""
    sides = trips.select(*by, F.inline(station_sides()))
    counts = sides.groupBy(*by, "station").agg(
        F.sum("dep").cast("bigint").alias("n_departures"),
        F.sum("arr").cast("bigint").alias("n_arrivals"),
    )
    return counts.withColumn("net_flow", F.col("n_arrivals") - F.col("n_departures"))


def _cohort_entries(cohorts: Sequence[str], riders: bool = False) -> Column:
    """Array of (keep, cohort, age_range, station, travel_time) entries, one for each cohort a trip may belong to.

    ``keep`` tells whether it does. ``riders`` adds the user and bike of round trips.
    """
    null_age = F.lit(None).cast("bigint")
    entries = {
        "origin": (F.lit(True), null_age, F.col("origin_station")),
        "destination": (F.lit(True), null_age, F.col("dest_station")),
        "round_trip": (same_station(), null_age, F.col("dest_station")),
        "path": (F.col("is_path"), null_age, F.col("dest_station")),
        "age": (F.coalesce(in_age_bands(), F.lit(False)), F.col("age_range"), F.col("dest_station")),
    }
    structs = [
        F.struct(
            entries[c][0].alias("keep"),
            F.lit(c).alias("cohort"),
            entries[c][1].alias("age_range"),
            entries[c][2].alias("station"),
            F.col("travel_time").alias("travel_time"),
            *[F.when(F.lit(c == "round_trip"), F.col(r)).alias(r) for r in RIDER if riders],
        )
        for c in cohorts
    ]
    return F.array(*structs)


def cohort_station_counts(
    trips: DataFrame,
    by: Sequence[str] = (),
    cohorts: Sequence[str] = tuple(COHORTS),
    durations: bool = False,
    riders: bool = False,
    rides: DataFrame | None = None,
) -> DataFrame:
    """Trips per station for each study cohort in one pass and one shuffle.

    Each trip is unfolded into the cohorts it belongs to: 'origin' by origin,
    'destination', 'round_trip', 'path' and 'age' (per band) by destination.
    Map-side partial aggregation collapses the unfolded rows before the
    shuffle, so the shuffle carries at most one row per task and key.
    ``durations`` adds ``n_timed``, the trips with a known duration, and
    ``seconds``, their sum, from which the mean of any set of stations follows.
    ``riders`` counts round trips for each user and bike as well; both are null in
    the other cohorts. Only paths depend on other trips and need joins; ``rides``
    is passed on to ``flag_cohorts``.
    User codes are only compared, so their 128-bit digests are shuffled in their place.
    """
    # The path joins salt rows by all their columns, which would keep unused ones in the shuffle.
    used = dict.fromkeys([*by, *RIDER, "origin_station", "dest_station", "travel_time", "age_range"])
    trips = trips.select(*used).withColumn("user_day_code", F.unhex(F.md5("user_day_code")))
    if "path" in cohorts:
        trips = flag_cohorts(trips, by, rides)
    if list(cohorts) == ["path"]:
        trips = trips.where("is_path")  # Spark moves this below the joins, but not if it follows the unfolding
    entries = trips.select(*by, F.inline(_cohort_entries(cohorts, riders))).where("keep")
    timed = [F.count("travel_time").alias("n_timed"), F.sum("travel_time").alias("seconds")] if durations else []
    keys = ["cohort", "age_range", "station", *(RIDER if riders else [])]
    return entries.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n_trips"), *timed)


def rank_stations(counts: DataFrame, keys: Sequence[str], k: int | None = 5) -> DataFrame:
    """Top and bottom rankings of station counts within each ``keys`` group.

    Adds ``direction`` and ``rank`` (1 to k, no gaps); ``k=None`` keeps the
    whole ordering. Windows run on the count table, one row per station.
    """
    top = Window.partitionBy(*keys).orderBy(F.desc("n_trips"), F.asc_nulls_last("station"))
    bottom = Window.partitionBy(*keys).orderBy(F.asc("n_trips"), F.asc_nulls_last("station"))
    ranked = counts.select(
        *keys,
        "station",
        "n_trips",
        F.row_number().over(top).alias("_top"),
        F.row_number().over(bottom).alias("_bottom"),
    )
    directions = F.array(
        F.struct(F.lit("top").alias("direction"), F.col("_top").alias("rank")),
        F.struct(F.lit("bottom").alias("direction"), F.col("_bottom").alias("rank")),
    )
    if k is not None:
        ranked = ranked.where((F.col("_top") <= k) | (F.col("_bottom") <= k))
        directions = F.filter(directions, lambda d: d["rank"] <= k)
    return ranked.select(*keys, "station", "n_trips", F.inline(directions))


def station_rankings(trips: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The twenty rankings (five cohorts, six bands, two directions) of k stations."""
    return rank_cohorts(cohort_station_counts(trips, by), k, by)


def rank_cohorts(counts: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """``station_rankings`` from the table of ``cohort_station_counts``."""
    ranked = rank_stations(counts, [*by, "cohort", "age_range"], k)
    return ranked.select(*by, "cohort", "age_range", "direction", "rank", "station", "n_trips")


def age_station_rankings(trips: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The k most and least used destinations of each band 0 to 5."""
    counts = cohort_station_counts(trips, by, cohorts=["age"])
    ranked = rank_stations(counts, [*by, "age_range"], k)
    return ranked.select(*by, "age_range", "direction", "rank", "station", "n_trips")


def station_full_ranking(
    trips: DataFrame,
    cohort: str,
    direction: str = "top",
    age_range: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The complete ordered station table of one cohort (and band), no cut-off."""
    if cohort not in COHORTS:
        raise ValueError(f"unknown cohort {cohort!r}; expected one of {COHORTS}")
    if direction not in ("top", "bottom"):
        raise ValueError("direction must be 'top' or 'bottom'")
    if cohort == "age" and age_range is None:
        raise ValueError("the 'age' cohort needs an age_range from 0 to 5")
    source = trips
    if cohort == "age":
        source = trips.where(F.col("age_range") == F.lit(int(age_range)))
    counts = cohort_station_counts(source, by, cohorts=[cohort])
    order = F.desc("n_trips") if direction == "top" else F.asc("n_trips")
    w = Window.partitionBy(*by).orderBy(order, F.asc_nulls_last("station"))
    ranked = counts.select(*by, F.row_number().over(w).cast("bigint").alias("rank"), "station", "n_trips")
    return ranked.orderBy(*by, "rank")


def origin_destination_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trip count and mean minutes per (origin, destination) pair."""
    return trips.groupBy(*by, "origin_station", "dest_station").agg(
        F.count(F.lit(1)).alias("n_trips"), mean_minutes().alias("mean_minutes")
    )


def round_trip_share_by_station(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of each origin's departures that return to the same station."""
    counts = trips.groupBy(*by, F.col("origin_station").alias("station")).agg(
        F.count(F.lit(1)).alias("n_departures"), F.count_if(same_station()).alias("n_round_trips")
    )
    return counts.withColumn("round_trip_share", F.col("n_round_trips") / F.col("n_departures"))


def bike_utilization(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips, round trips and ridden minutes per bike id (compared exactly)."""
    return trips.groupBy(*by, "bike_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(same_station()).alias("n_round_trips"),
        F.coalesce(F.sum("travel_time") / F.lit(60), F.lit(0.0)).alias("total_minutes"),
    )


def hourly_station_departures(trips: DataFrame) -> DataFrame:
    """Departures per origin station and hour over the whole history."""
    return (
        trips.where(F.col("unplug_hour").isNotNull())
        .groupBy(F.col("origin_station").alias("station"), "unplug_hour")
        .agg(F.count(F.lit(1)).alias("n_departures"))
    )


def station_imbalance_by_hour(trips: DataFrame) -> DataFrame:
    """Hourly departures, arrivals and net inflow per station over the whole history.

    A trip departs in its start hour and arrives in the hour its start plus
    its duration falls in (trips without a start hour or, for arrivals, a
    duration are left out). Each trip is unfolded into its two visits and
    counted in one aggregation.
    """
    start = F.col("unplug_hour")
    # Hour boundaries in UTC, whatever the session time zone.
    arrival = F.timestamp_seconds(
        F.floor((F.unix_seconds(start) + F.col("travel_time")) / 3600) * 3600
    )
    visits = F.array(
        F.struct(F.col("origin_station").alias("station"), start.alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_station").alias("station"), arrival.alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    counted = (
        trips.where(start.isNotNull())
        .select(F.inline(visits))
        .where(F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(F.sum("dep").cast("bigint").alias("n_departures"), F.sum("arr").cast("bigint").alias("n_arrivals"))
    )
    return counted.withColumn("net_inflow", F.col("n_arrivals") - F.col("n_departures"))


def user_type_profile(trips: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Trips, round trips, distinct user codes and mean minutes per user type."""
    return trips.groupBy(*by, "user_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(same_station()).alias("n_round_trips"),
        F.count_distinct(F.struct("user_day_code")).alias("n_users"),
        mean_minutes().alias("mean_minutes"),
    )


def current_stations(stations: DataFrame) -> DataFrame:
    """The latest version of each station plus its number of versions.

    One aggregation per station id; ``max_by`` picks the row with the latest
    ``valid_from`` (rows sharing it are identical copies).
    """
    cols = [c for c in stations.columns if c != "station_id"]
    latest = F.max_by(F.struct(*cols), F.col("valid_from"))
    grouped = stations.groupBy("station_id").agg(
        latest.alias("_row"), F.count_distinct("valid_from").alias("n_versions")
    )
    return grouped.select("station_id", *[F.col("_row")[c].alias(c) for c in cols], "n_versions")


def named_station_rankings(rankings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station rankings with each station's current name and district.

    The station list is a fixed-size dimension (a few hundred rows that do not
    grow with the trip history), reduced to one row per station before the
    join.
    """
    names = current_stations(stations).select(
        F.col("station_id").alias("_sid"), "name", "district"
    )
    joined = rankings.join(names, F.col("station") == F.col("_sid"), "left")
    return joined.drop("_sid")


def dock_usage_by_station(trips: DataFrame, stations: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Departures and distinct docks used per origin station, against its current dock count.

    Only known (non-null) stations and docks count as used; ``dock_share`` is
    null where the station list has no dock count. The station list is a
    fixed-size dimension, reduced to one row per station.
    """
    used = (
        trips.where(F.col("origin_station").isNotNull())
        .groupBy(*by, F.col("origin_station").alias("station"))
        .agg(
            F.count(F.lit(1)).alias("n_departures"),
            F.count_distinct("origin_dock").alias("n_docks_used"),
        )
    )
    docks = current_stations(stations).select(F.col("station_id").alias("_sid"), "total_docks")
    joined = used.join(docks, F.col("station") == F.col("_sid"), "left")
    share = F.when(F.col("total_docks") > 0, F.col("n_docks_used") / F.col("total_docks"))
    return joined.select(*by, "station", "n_departures", "n_docks_used", "total_docks", share.alias("dock_share"))


def orphan_station_trips(trips: DataFrame, stations: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Station numbers used by trips but unknown to the station list, per group.

    Counts are aggregated first; the anti join then runs on one row per
    (group, station) against the fixed-size set of known ids.
    """
    counts = station_trip_counts(trips, by).where(F.col("station").isNotNull())
    known = stations.select(F.col("station_id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    orphans = counts.join(known, F.col("station") == F.col("_sid"), "left_anti")
    return orphans.select(
        *by, "station", F.col("n_departures").alias("n_as_origin"), F.col("n_arrivals").alias("n_as_destination")
    )
