"""Trip duration model and station demand clustering.

The duration model predicts minutes from the trip's features with the
median of training labels in the finest cell that has enough support:
(round trip, user type, age band), then (round trip, user type), then
(round trip), then everything. The median is the optimal constant under
absolute error, so each cell is a least-absolute-deviation fit. Training is
a handful of grouped ``percentile_approx`` aggregations; scoring is a join
against a table with one row per cell.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import same_station, utc_hour, utc_weekday

FEATURES = ["origin_station", "dest_station", "age_range", "user_type", "hour"]
# Cells from finest to coarsest; each is a list of derived feature columns.
CELL_LEVELS: list[list[str]] = [["round_trip", "user_type", "age_range"], ["round_trip", "user_type"], ["round_trip"], []]


def duration_rows(trips: DataFrame, max_seconds: int = 86400) -> DataFrame:
    """Trips with a plausible duration (1 s to ``max_seconds``), features and label in minutes."""
    return trips.where(F.col("travel_time").between(1, max_seconds)).select(
        "period",
        "origin_station",
        "dest_station",
        "age_range",
        "user_type",
        utc_hour("unplug_hour").alias("hour"),
        (F.col("travel_time") / 60).alias("minutes"),
    )


def _with_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("round_trip", same_station())


def fit_duration_model(train: DataFrame, min_support: int = 30, accuracy: int = 10000) -> DataFrame:
    """One row per (level, cell): the median training minutes of cells with enough rows."""
    cells = _with_cells(train)
    fitted = None
    for level, keys in enumerate(CELL_LEVELS):
        stats = cells.groupBy(*keys).agg(
            F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
            F.count(F.lit(1)).alias("n"),
        )
        if keys:
            stats = stats.where(F.col("n") >= min_support)
        row = stats.select(
            F.lit(level).alias("level"),
            *[F.col(c) for c in keys],
            "median_minutes",
        )
        fitted = row if fitted is None else fitted.unionByName(row, allowMissingColumns=True)
    return fitted


def predict_duration(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` from the finest matching cell of a fitted model."""
    out = _with_cells(features)
    keyed = [(level, keys) for level, keys in enumerate(CELL_LEVELS) if keys]
    for level, keys in keyed:
        table = model.where(F.col("level") == level).select(
            *[F.col(c).alias(f"_k{level}_{c}") for c in keys], F.col("median_minutes").alias(f"_m{level}")
        )
        cond = None
        for c in keys:
            eq = F.col(c).eqNullSafe(F.col(f"_k{level}_{c}"))
            cond = eq if cond is None else cond & eq
        out = out.join(table, cond, "left")
    # The coarsest level is a single value: a scalar subquery, not a join.
    overall = model.where(F.col("level") == len(CELL_LEVELS) - 1).select("median_minutes").scalar()
    prediction = F.coalesce(*[F.col(f"_m{level}") for level, _ in keyed], overall)
    return out.select(*features.columns, prediction.alias("predicted_minutes"))


def travel_time_model(trips: DataFrame, last_training_period: int = 202406) -> DataFrame:
    """Fit on months up to ``last_training_period``; predict each distinct test feature combination."""
    rows = duration_rows(trips)
    train = rows.where(F.col("period") <= last_training_period)
    test = rows.where(F.col("period") > last_training_period).select(*FEATURES).distinct()
    return predict_duration(test, fit_duration_model(train))


def weekly_profiles(trips: DataFrame) -> DataFrame:
    """Each origin station's share of departures in each of the 168 hours of the week (UTC, Monday first)."""
    slot = (utc_weekday("unplug_hour") * 24 + utc_hour("unplug_hour")).alias("slot")
    counts = (
        trips.where(F.col("unplug_hour").isNotNull() & F.col("origin_station").isNotNull())
        .groupBy(F.col("origin_station").alias("station"), slot)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_station = counts.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_slots"),
        F.sum("n").alias("n_departures"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda i: F.coalesce(F.element_at("_slots", i), F.lit(0)).cast("double") / F.col("n_departures"),
    )
    return per_station.select("station", "n_departures", array_to_vector(shares).alias("profile"))


def station_demand_clusters(trips: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster stations by the shape of their weekly departure profile (k-means on shares).

    A station's profile has at most 168 entries, so its group is bounded;
    k-means runs distributed in Spark ML over one row per station.
    """
    profiles = weekly_profiles(trips)
    model = KMeans(k=k, seed=seed, featuresCol="profile", predictionCol="cluster").fit(profiles)
    return model.transform(profiles).select("station", F.col("cluster").cast("int").alias("cluster"), "n_departures")
