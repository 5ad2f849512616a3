"""Study results kept current while trip records stream in.

Studies with a few rows of state for each month and station keep it in Spark's
checkpointed state store (a streaming aggregation) and rewrite the whole result
after every micro-batch. Studies whose state grows with the users land each
batch's partial sums by month instead, and derive anew only the months that a
batch touched. Replaying a batch after a restart rewrites the same files, so
nothing is counted twice. Rows may arrive in any order and batching; late rows
of an earlier month update that month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.functions.columns import age_label, age_name, same_station
from pedalstat.operators.ages import band_rows
from pedalstat.operators.skew import hot_key_hashes, split_join
from pedalstat.operators.stations import station_sides

BatchWriter = Callable[[DataFrame, int], None]


def run_stream(
    aggregated: DataFrame,
    on_batch: BatchWriter,
    checkpoint_dir: str,
    output_mode: str = "complete",
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a ``foreachBatch`` query; with ``available_now`` wait until all input is processed."""
    writer = aggregated.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def overwrite_table(path: str, transform: Callable[[DataFrame], DataFrame]) -> BatchWriter:
    """Batch writer that derives the result from the complete state and overwrites ``path``."""

    def write(state: DataFrame, batch_id: int) -> None:
        transform(state).write.mode("overwrite").parquet(path)

    return write


# Station counts --------------------------------------------------------------


def station_counts_state(trips: DataFrame) -> DataFrame:
    """Running departures and arrivals per (period, station)."""
    return (
        trips.select("period", F.inline(station_sides()))
        .groupBy("period", "station")
        .agg(F.sum("dep").cast("bigint").alias("n_departures"), F.sum("arr").cast("bigint").alias("n_arrivals"))
    )


def station_counts_result(state: DataFrame) -> DataFrame:
    return state.withColumn("net_flow", F.col("n_arrivals") - F.col("n_departures"))


# Round-trip summary ----------------------------------------------------------


ROUND_TRIP_SUMS = ["_n", "_sum", "_cnt"]


def round_trip_sums(trips: DataFrame) -> DataFrame:
    """Sums per (period, round-trip user); one key per period holds the other rows.

    Exact distinct counting needs one key per distinct round-trip user and
    month.
    """
    rt = same_station()
    return trips.groupBy(
        "period", rt.alias("_rt"), F.when(rt, F.struct("user_day_code")).alias("_user")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("travel_time").alias("_sum"),
        F.count("travel_time").alias("_cnt"),
    )


def round_trip_result(parts: DataFrame) -> DataFrame:
    """The summary of each month from the sums of its batches."""
    rt = F.col("_rt")
    return added_up(parts, ROUND_TRIP_SUMS).groupBy("period").agg(
        F.coalesce(F.sum(F.when(rt, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_trips"),
        F.count_if(rt).cast("bigint").alias("n_users"),
        F.coalesce(
            F.sum(F.when(rt, F.col("_sum"))).cast("double") / F.sum(F.when(rt, F.col("_cnt"))) / 60, F.lit(0.0)
        ).alias("mean_minutes"),
    )


# Age profile -----------------------------------------------------------------


def age_state(trips: DataFrame) -> DataFrame:
    """Running count and duration sums per (period, age code), every code kept."""
    return trips.groupBy("period", "age_range").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("travel_time").alias("_sum"), F.count("travel_time").alias("_cnt")
    )


def age_result(state: DataFrame) -> DataFrame:
    aggs = []
    for code in range(6):
        hit = F.col("age_range") == code
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).alias(f"a{code}_n"))
        mean = F.sum(F.when(hit, F.col("_sum"))).cast("double") / F.sum(F.when(hit, F.col("_cnt"))) / 60
        aggs.append(F.coalesce(mean, F.lit(0.0)).alias(f"a{code}_m"))
    rows = state.groupBy("period").agg(*aggs).select("period", F.inline(band_rows()))
    return rows.select(
        "period",
        "age_range",
        age_label("age_range").alias("age_label"),
        age_name("age_range").alias("age_name"),
        "n_trips",
        "mean_minutes",
    )


# Top origins -----------------------------------------------------------------


def origin_state(trips: DataFrame) -> DataFrame:
    """Running departures per (period, origin station)."""
    return trips.groupBy("period", F.col("origin_station").alias("station")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def top_origins_result(k: int) -> Callable[[DataFrame], DataFrame]:
    def result(state: DataFrame) -> DataFrame:
        w = Window.partitionBy("period").orderBy(F.desc("n_trips"), F.asc_nulls_last("station"))
        ranked = state.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.select("period", "rank", "station", "n_trips")

    return result


# Path summary ----------------------------------------------------------------


PATH_SUMS = ["_n", "_rt", "_sum", "_cnt"]


def path_sums(trips: DataFrame) -> DataFrame:
    """Sums per (period, user, bike): all trips, round trips and durations.

    A later round trip on another bike can disqualify a user, so every (user,
    bike) pair of a month is kept, and its path users and path trips are
    derived anew when a batch touches the month.
    """
    return trips.groupBy("period", "user_day_code", "bike_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(same_station()).alias("_rt"),
        F.sum("travel_time").alias("_sum"),
        F.count("travel_time").alias("_cnt"),
    )


def path_result(parts: DataFrame) -> DataFrame:
    """The summary of each month from the sums of its batches; pairs of a hot user or bike are split over tasks."""
    pairs = added_up(parts, PATH_SUMS)
    users = (
        pairs.groupBy("period", "user_day_code")
        .agg(
            F.count_if(F.col("_rt") > 0).alias("_rt_bikes"),
            F.max_by("bike_id", F.col("_rt") > 0).alias("_bike"),
        )
        .where(F.col("_rt_bikes") == 1)
    )
    user_keys = users.select(F.col("period").alias("_up"), F.col("user_day_code").alias("_uu"), F.lit(True).alias("_u_ok"))
    bike_keys = users.select(F.col("period").alias("_bp"), F.col("_bike").alias("_bb")).distinct().withColumn(
        "_b_ok", F.lit(True)
    )
    hot = hot_key_hashes(pairs, [["user_day_code", "period"], ["bike_id", "period"]])
    joined = split_join(pairs, user_keys, [("user_day_code", "_uu"), ("period", "_up")], "left", hot, key_set=0)
    joined = split_join(joined, bike_keys, [("bike_id", "_bb"), ("period", "_bp")], "left", hot, key_set=1)
    hit = F.coalesce(F.col("_u_ok") & F.col("_b_ok"), F.lit(False))
    return joined.groupBy("period").agg(
        F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_trips"),
        F.coalesce(
            F.sum(F.when(hit, F.col("_sum"))).cast("double") / F.sum(F.when(hit, F.col("_cnt"))) / 60, F.lit(0.0)
        ).alias("mean_minutes"),
    )


# Months derived anew ---------------------------------------------------------


def added_up(parts: DataFrame, sums: list[str]) -> DataFrame:
    """Rows of partial ``sums`` with those of equal keys added up."""
    keys = [c for c in parts.columns if c not in sums]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def monthly_writer(
    spark: SparkSession,
    state_dir: str,
    part_of: Callable[[DataFrame], DataFrame],
    result_of: Callable[[DataFrame], DataFrame],
) -> BatchWriter:
    """Land ``part_of`` each batch, then derive and replace the result of the months it touched.

    Parts are written under their batch id (a replayed batch overwrites its
    own folder) and partitioned by period, so deriving a month reads only that
    month's partitions. The result is replaced per month with dynamic
    partition overwrite.
    """
    landed = f"{state_dir}/landed"
    result = f"{state_dir}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{landed}/batch_id={batch_id}"
        part = part_of(batch)
        part.write.mode("overwrite").partitionBy("period").parquet(path)
        written = spark.read.schema(part.schema).parquet(path)
        touched = [r[0] for r in written.select("period").distinct().collect()]
        if not touched:
            return
        parts = spark.read.parquet(landed).where(F.col("period").isin(touched)).drop("batch_id")
        (
            result_of(parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period")
            .parquet(result)
        )

    return write
