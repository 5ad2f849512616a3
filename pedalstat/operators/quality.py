"""Data-quality profiling and cleaning of the trip history.

The history is kept as delivered: repeats, nulls, impossible durations and
late rows are counted here, never silently removed by the studies. Cleaning
makes a second history beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import TRIP_COLUMNS, in_age_bands, utc_period


#: White space around a bike id.
PADDING = r"^\s+|\s+$"


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per group of identical rows (all columns equal, null equal to null)."""
    return trips.distinct()


def repaired_trips(trips: DataFrame) -> DataFrame:
    """Trips with trimmed bike ids, filed under the UTC month of their start, and a ``reason`` to reject them.

    ``reason`` is null for usable trips. Trips without a start hour keep their period.
    """
    seconds = F.col("travel_time")
    reason = (
        F.when(F.col("origin_station").isNull() | F.col("dest_station").isNull(), "no station")
        .when(seconds.isNull(), "no duration")
        .when(seconds < 1, "duration below a second")
        .when(seconds > 86400, "duration above a day")
    )
    return trips.withColumns(
        {
            "bike_id": F.regexp_replace("bike_id", PADDING, ""),
            "period": F.coalesce(utc_period("unplug_hour"), F.col("period")).cast("int"),
            "reason": reason,
        }
    )


def late_rows(trips: DataFrame) -> DataFrame:
    """Rows filed under another month than the UTC month their trip started in."""
    event = utc_period("unplug_hour")
    return (
        trips.where(F.col("unplug_hour").isNotNull())
        .select("period", event.alias("event_period"))
        .where(F.col("event_period") != F.col("period"))
        .groupBy("period", "event_period")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def trip_quality_by_period(trips: DataFrame) -> DataFrame:
    """Per-period defect counts.

    Identical rows are grouped first (map-side combined, so a block of copies
    costs one row per task); every other defect is a property of the row, so
    it is weighted by the group's copy count in the second, per-period
    aggregation. Two aggregations, no join.
    """
    copies = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    bike = F.col("bike_id")
    tt = F.col("travel_time")
    late = F.col("unplug_hour").isNotNull() & (utc_period("unplug_hour") != F.col("period"))
    return copies.groupBy("period").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        F.sum(n - 1).cast("bigint").alias("n_repeats"),
        weighted(F.col("user_day_code").isNull()).alias("n_null_user"),
        weighted(bike.isNull()).alias("n_null_bike"),
        weighted(tt.isNull()).alias("n_null_duration"),
        weighted(F.col("origin_station").isNull() | F.col("dest_station").isNull()).alias("n_null_station"),
        weighted(tt.isNotNull() & ((tt <= 0) | (tt > 86400))).alias("n_bad_duration"),
        weighted(~F.coalesce(in_age_bands(), F.lit(False))).alias("n_age_outside"),
        weighted(bike.isNotNull() & (bike != F.regexp_replace(bike, PADDING, ""))).alias("n_padded_bike"),
        weighted(late).alias("n_late"),
    )
