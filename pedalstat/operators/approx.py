"""Approximate statistics for dashboards over the full history.

These trade a small, bounded error for a fixed-size aggregation buffer per
group: HyperLogLog++ for distinct counts, a quantile summary for
percentiles and a frequent-items sketch for heavy hitters. All are built-in
Spark aggregates with map-side partial aggregation and mergeable buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import in_age_bands, same_station

# Relative standard deviation of the distinct-count sketches: 16 KB per
# group, about 1% error, and exact in practice for small counts.
DISTINCT_RSD = 0.01
# Binary logarithm of a bike sketch's largest number of slots: about 1% error.
BIKE_SKETCH_SIZE = 13


def approx_round_trip_users_by_period(trips: DataFrame) -> DataFrame:
    """Exact round-trip count and approximate distinct round-trip users per period.

    The user is hashed as ``struct(user_day_code)`` so that a null code is
    one user; rows that are not round trips contribute nothing.
    """
    rt = same_station()
    return trips.groupBy("period").agg(
        F.count_if(rt).alias("n_trips"),
        F.approx_count_distinct(F.when(rt, F.struct("user_day_code")), DISTINCT_RSD).alias("n_users_approx"),
    )


def approx_duration_quantiles_by_age(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per period and band.

    ``percentile_approx`` returns values from the input whose rank is within
    ``n / accuracy`` of the target rank.
    """
    rows = trips.where(in_age_bands() & F.col("travel_time").isNotNull())
    q = F.percentile_approx("travel_time", [0.5, 0.9], accuracy)
    stats = rows.groupBy("period", "age_range").agg(F.count("travel_time").alias("n_values"), q.alias("_q"))
    return stats.select(
        "period",
        "age_range",
        "n_values",
        (F.col("_q")[0] / 60).alias("p50_minutes"),
        (F.col("_q")[1] / 60).alias("p90_minutes"),
    )


def approx_heavy_origins(
    trips: DataFrame,
    share: float = 0.0175,
    max_items: int = 10000,
) -> DataFrame:
    """Origins holding about ``share`` or more of a period's rows, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks up to ``max_items``
    stations per period; its count error is a small fraction of the period's
    rows (about 3.5 / max_items). Stations whose estimate reaches ``share``
    of the rows are reported; at most ``1 / share`` can qualify, which bounds
    the list the sketch must return.
    """
    k = int(1 / share) + 1
    top = F.call_function("approx_top_k", F.col("origin_station"), F.lit(k), F.lit(int(max_items)))
    sketches = trips.groupBy("period").agg(F.count(F.lit(1)).alias("_rows"), top.alias("_top"))
    items = sketches.select("period", "_rows", F.explode("_top").alias("_it"))
    return items.where(
        F.col("_it.item").isNotNull() & (F.col("_it.count") >= F.lit(share) * F.col("_rows"))
    ).select("period", F.col("_it.item").alias("station"), F.col("_it.count").cast("bigint").alias("n_trips_approx"))


def approx_distinct_bikes_by_station(trips: DataFrame) -> DataFrame:
    """Approximate distinct bikes leaving each station per period.

    A sketch that starts small suits the many groups with few bikes. It skips
    empty strings, so it takes the hash of a bike instead.
    """
    bike = F.when(F.col("bike_id").isNotNull(), F.xxhash64("bike_id"))
    return trips.groupBy("period", F.col("origin_station").alias("station")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(bike, F.lit(BIKE_SKETCH_SIZE))).alias("n_bikes_approx")
    )
