"""Stations that riders use one after the other within a day."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import utc_date, utc_hour
from pedalstat.workspace import saved


def hires_by_user_day(trips: DataFrame) -> DataFrame:
    """``(user_day_code, day, hires)``: for each hour in which a user took bikes, in order, the stations they came from.

    The order of hires within an hour is unknown. Repeats count once, so a row holds at most
    24 times the number of stations. Trips without user, start hour or origin are left out.
    """
    known = trips.where("user_day_code IS NOT NULL AND unplug_hour IS NOT NULL AND origin_station IS NOT NULL")
    hire = F.struct(utc_hour("unplug_hour").alias("hour"), F.col("origin_station").alias("station"))
    days = known.groupBy("user_day_code", utc_date("unplug_hour").alias("day")).agg(F.collect_set(hire).alias("found"))
    hours = F.array_sort(F.array_distinct("found.hour"))
    stations = lambda hour: F.transform(F.filter("found", lambda f: f["hour"] == hour), lambda f: f["station"])
    return days.select("user_day_code", "day", F.transform(hours, stations).alias("hires"))


def frequent_station_sequences(trips: DataFrame, least_share: float = 0.001, longest: int = 3) -> DataFrame:
    """``(stations, n_user_days, share)``: stations at which many users took bikes in this order, each in a later hour.

    Sequences of two up to ``longest`` hires that occur on at least ``least_share`` of all
    users' days with a hire; other hires may lie between. A day counts once for a sequence.
    """
    days = saved(hires_by_user_day(trips).select("hires"), "user_days")
    search = PrefixSpan(minSupport=least_share, maxPatternLength=longest, sequenceCol="hires")
    found = search.findFrequentSequentialPatterns(days)
    # Patterns may also hold several stations of one hour, which have no order.
    ordered = (F.size("sequence") > 1) & F.forall("sequence", lambda hour: F.size(hour) == 1)
    share = F.col("freq") / days.agg(F.count(F.lit(1))).scalar()
    return found.where(ordered).select(F.flatten("sequence").alias("stations"), F.col("freq").alias("n_user_days"), share.alias("share"))
