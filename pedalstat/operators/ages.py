"""Age bands: trip counts and mean durations for the six age codes 0 to 5."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import AGE_CODES, age_label, age_name, in_age_bands, mean_minutes


def age_band_trips(trips: DataFrame, code: int) -> DataFrame:
    """Rows of one age code; a null code never matches."""
    return trips.where(F.col("age_range") == F.lit(int(code)))


def band_aggregates(condition: Column | None = None, prefix: str = "a") -> list[Column]:
    """Count and mean minutes of each band as conditional aggregates."""
    aggs = []
    for code in AGE_CODES:
        hit = F.col("age_range") == code
        if condition is not None:
            hit = hit & condition
        aggs.append(F.count_if(hit).alias(f"{prefix}{code}_n"))
        aggs.append(mean_minutes(F.when(hit, F.col("travel_time"))).alias(f"{prefix}{code}_m"))
    return aggs


def band_rows(prefix: str = "a") -> Column:
    """Array of six (age_range, n_trips, mean_minutes) structs from ``band_aggregates`` columns."""
    return F.array(
        *[
            F.struct(
                F.lit(code).cast("bigint").alias("age_range"),
                F.col(f"{prefix}{code}_n").cast("bigint").alias("n_trips"),
                F.col(f"{prefix}{code}_m").alias("mean_minutes"),
            )
            for code in AGE_CODES
        ]
    )


def age_profile(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Six rows per ``by`` group: count and mean minutes of each band, with labels.

    One aggregation with twelve conditional aggregates, then each group's row
    is unfolded into its six bands, so empty bands appear as (0, 0.0) without
    a join against a band list.
    """
    stats = trips.groupBy(*by).agg(*band_aggregates())
    rows = stats.select(*by, F.inline(band_rows()))
    return rows.select(
        *by,
        "age_range",
        age_label("age_range").alias("age_label"),
        age_name("age_range").alias("age_name"),
        "n_trips",
        "mean_minutes",
    )


def age_station_counts(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per destination station within each band 0 to 5; a null station is a station."""
    return (
        trips.where(in_age_bands())
        .groupBy(*by, "age_range", F.col("dest_station").alias("station"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def age_usage_series(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Data of the usage-by-band bar chart: band, label and trip count, in band order."""
    profile = age_profile(trips, by)
    return profile.select(*by, "age_range", "age_label", "n_trips").orderBy(*by, "age_range")


def age_duration_series(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Data of the duration-by-band bar chart: band, label and mean minutes, in band order."""
    profile = age_profile(trips, by)
    return profile.select(*by, "age_range", "age_label", "mean_minutes").orderBy(*by, "age_range")
