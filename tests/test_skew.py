"""Hot keys are found and split across tasks without changing join results."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from pedalstat.operators import paths
from pedalstat.operators.skew import hot_key_hashes, key_hash, split_join
from tests.conftest import assert_same_rows
from tests.fixtures import trips


def _skewed(spark):
    # A made-up month where user "hot" holds a third of the rows, all round
    # trips on one bike (a path user), next to 2,000 ordinary users.
    # The rows differ in duration: equal rows share a salt by design.
    hot = [("hot", "b0", 1, 1, 60 + i, 3, 3) for i in range(1000)]
    rest = [(f"u{i}", f"b{i % 50}", i % 7, (i * 3) % 7, 120 + i % 9, i % 6, 1) for i in range(2000)]
    return trips(spark, hot + rest)


@contextlib.contextmanager
def _shuffled_joins(spark):
    keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    before = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sketch_finds_the_hot_user(spark):
    df = _skewed(spark)
    hot = hot_key_hashes(df, [["user_day_code"]]).collect()
    expected = df.where("user_day_code = 'hot'").select(key_hash(["user_day_code"])).first()[0]
    assert [r._hash for r in hot] == [expected]


def test_split_join_spreads_a_hot_key_and_keeps_results(spark):
    df = _skewed(spark)
    users = df.select(F.col("user_day_code").alias("_u")).distinct().withColumn("_ok", F.lit(True))
    hot = hot_key_hashes(df, [["user_day_code"]])
    with _shuffled_joins(spark):
        joined = split_join(df, users, [("user_day_code", "_u")], "left", hot, key_set=0)
        placed = joined.select("user_day_code", F.spark_partition_id().alias("task")).cache()
        tasks = placed.where("user_day_code = 'hot'").select("task").distinct().count()
        rows = placed.count()
        placed.unpersist()
    assert rows == df.count()
    assert tasks >= 4, f"hot rows landed in {tasks} task(s)"


def test_path_flags_unchanged_by_splitting(spark):
    df = _skewed(spark)
    flagged = paths.flag_cohorts(df).select("user_day_code", "bike_id", "travel_time", "is_path")
    users = {(r.user_day_code, r.bike_id) for r in paths.path_users(df).collect()}
    names = {u for u, _ in users}
    bikes = {b for _, b in users}
    expected = [(r.user_day_code, r.bike_id, r.travel_time, r.user_day_code in names and r.bike_id in bikes) for r in df.collect()]
    assert_same_rows(flagged.collect(), expected)


def test_a_user_hot_in_each_of_many_months_is_found_and_salted_alike_in_any_order(spark):
    # A made-up history: in each of 24 months user "hot" holds a tenth of the rows.
    rows = spark.range(48_000).selectExpr(
        "cast(202301 + id % 24 as int) AS period", "if((id div 24) % 10 = 0, 'hot', concat('u', id)) AS user", "id AS n"
    )
    hot = hot_key_hashes(rows, [["user", "period"]])
    assert hot.count() == 24
    keys = rows.select(F.col("user").alias("_u"), F.col("period").alias("_p")).distinct()
    with _shuffled_joins(spark):
        placed = [
            split_join(df, keys, [("user", "_u"), ("period", "_p")], "left", hot, key_set=0)
            .where("user = 'hot'")
            .select("n", F.spark_partition_id().alias("task"))
            .collect()
            for df in (rows, rows.orderBy(F.desc("n")))
        ]
    assert len({r.task for r in placed[0]}) >= 4
    assert {tuple(r) for r in placed[0]} == {tuple(r) for r in placed[1]}
