"""Multi-leg loops: chains of consecutive trips that return to where they began.

A round trip returns in one leg. A loop returns over two or more legs: the
user's consecutive trips form a chain when each starts at the station where
the previous one ended, and a chain is a loop when its last trip ends at the
first trip's origin. Trips are ordered by start hour within a user code and
UTC day (a user code stands for one user on one day); trips starting in the
same hour are ordered by station, duration and bike, as the records carry no
finer time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date
from pedalstat.operators.skew import hot_key_hashes, key_hash
from pedalstat.workspace import saved

GROUP = ["period", "user_day_code", "day"]
ORDER = ["unplug_hour", "origin_station", "dest_station", "travel_time", "bike_id"]


def multi_leg_loops(trips: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per loop: period, user, day, start hour, start station, legs, minutes.

    The trips are shuffled once, by user and day. Only users' days with a large
    share of all trips (``pedalstat.operators.skew``) are cut into ``slices``
    instead, the session's shuffle partitions by default, so that they span
    several tasks.
    """
    rows = trips.where(
        F.col("unplug_hour").isNotNull()
        & F.col("origin_station").isNotNull()
        & F.col("dest_station").isNotNull()
    ).select("period", "user_day_code", utc_date("unplug_hour").alias("day"), *ORDER)
    # Written once: a second sketch may judge days near the threshold differently.
    large = saved(hot_key_hashes(rows, [GROUP]).select("_hash"), "large_user_days")
    if large.isEmpty():
        return loops_of_whole_days(rows)
    is_large = key_hash(GROUP) == F.col("_hash")
    others = rows.join(F.broadcast(large), is_large, "left_anti")
    n = int(slices or trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return loops_of_whole_days(others).unionByName(loops_of_sliced_days(rows.join(F.broadcast(large), is_large, "left_semi"), n))


def loops_of_whole_days(rows: DataFrame) -> DataFrame:
    """Loops of users' days that each fit one task: windows and sums share one shuffle."""
    in_day = Window.partitionBy(*GROUP).orderBy(*ORDER)
    starts = F.coalesce(F.lag("dest_station").over(in_day) != F.col("origin_station"), F.lit(True))
    ends = F.coalesce(F.lead("origin_station").over(in_day) != F.col("dest_station"), F.lit(True))
    marked = rows.withColumns({"_starts": starts, "_ends": ends})
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chains = (
        marked.withColumn("chain", F.sum(F.col("_starts").cast("int")).over(so_far))
        .groupBy(*GROUP, "chain")
        .agg(
            F.max(F.when(F.col("_starts"), F.col("unplug_hour"))).alias("start_hour"),
            F.max(F.when(F.col("_starts"), F.col("origin_station"))).alias("start_station"),
            F.max(F.when(F.col("_ends"), F.col("dest_station"))).alias("_last_dest"),
            F.count(F.lit(1)).alias("n_legs"),
            F.coalesce(F.sum("travel_time") / 60, F.lit(0.0)).alias("total_minutes"),
        )
    )
    loops = chains.where((F.col("n_legs") >= 2) & (F.col("_last_dest") == F.col("start_station")))
    return loops.select(*GROUP, "start_hour", "start_station", "n_legs", "total_minutes")


def loops_of_sliced_days(rows: DataFrame, slices: int) -> DataFrame:
    """Loops of users' days that are too large for one task.

    Rows are range-partitioned on (group, start order) into ``slices``
    partitions. Each slice of a group computes its chain breaks with a window;
    a summary with one row per slice (its first origin, last destination and
    break count) links each slice to the one before it, giving each row its
    chain number across slices. Chains are then aggregated with map-side
    combining.
    """
    # Written once: sampled range bounds may differ if the slices are computed a second time.
    ranged = saved(rows.repartitionByRange(slices, *GROUP, *ORDER).withColumn("_slice", F.spark_partition_id()), "loop_slices")
    in_slice = Window.partitionBy(*GROUP, "_slice").orderBy(*ORDER)
    prev_dest = F.lag("dest_station").over(in_slice)
    marked = ranged.select(
        *rows.columns,
        "_slice",
        F.row_number().over(in_slice).alias("_pos"),
        F.when(prev_dest.isNotNull() & (prev_dest != F.col("origin_station")), 1).otherwise(0).alias("_brk"),
    )
    order_key = F.struct(*ORDER)
    slices_summary = marked.groupBy(*GROUP, "_slice").agg(
        F.min_by("origin_station", order_key).alias("_first_origin"),
        F.max_by("dest_station", order_key).alias("_last_dest"),
        F.sum("_brk").alias("_inner_breaks"),
    )
    across = Window.partitionBy(*GROUP).orderBy("_slice")
    prev_last = F.lag("_last_dest").over(across)
    first_breaks = F.when(prev_last.isNull() | (prev_last != F.col("_first_origin")), 1).otherwise(0)
    linked = slices_summary.withColumn("_first_brk", first_breaks).withColumn(
        "_breaks", F.col("_inner_breaks") + F.col("_first_brk")
    )
    linked = linked.withColumn(
        "_offset",
        F.coalesce(F.sum("_breaks").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*[F.col(c).alias(f"_l_{c}") for c in [*GROUP, "_slice"]], "_first_brk", "_offset")
    # Null-safe keys: a null user code is a user too.
    same_slice = None
    for c in [*GROUP, "_slice"]:
        eq = F.col(c).eqNullSafe(F.col(f"_l_{c}"))
        same_slice = eq if same_slice is None else same_slice & eq
    keyed = marked.join(linked, same_slice)
    brk = F.when(F.col("_pos") == 1, F.col("_first_brk")).otherwise(F.col("_brk"))
    chained = keyed.withColumn(
        "chain",
        F.col("_offset") + F.sum(brk).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    chains = chained.groupBy(*GROUP, "chain").agg(
        F.min_by(F.struct("unplug_hour", "origin_station"), order_key).alias("_first"),
        F.max_by("dest_station", order_key).alias("_last_dest"),
        F.count(F.lit(1)).alias("n_legs"),
        F.coalesce(F.sum("travel_time") / 60, F.lit(0.0)).alias("total_minutes"),
    )
    loops = chains.where((F.col("n_legs") >= 2) & (F.col("_last_dest") == F.col("_first.origin_station")))
    return loops.select(
        "period",
        "user_day_code",
        "day",
        F.col("_first.unplug_hour").alias("start_hour"),
        F.col("_first.origin_station").alias("start_station"),
        "n_legs",
        "total_minutes",
    )
