"""Times in which a station was cut off, from the messages that its docks sent once it was back.

A station without connection keeps its messages and sends them all when it can. So it was
cut off where it stayed silent although bikes were taken, and their messages came right
after the silence. One message that comes late while others get through is no sign of that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes without a message that end a run of messages, and from which a message counts as held back.
PAUSE = 10
#: Held messages that tell an outage from a single delay at a quiet station.
LEAST_HELD = 3


def station_outages(events: DataFrame, pause: int = PAUSE, least_held: int = LEAST_HELD) -> DataFrame:
    """``(station, silent_from, silent_to, n_held)`` for each outage of each station.

    ``silent_from`` is the minute of the last message before the outage, null if there was
    none, and ``silent_to`` that of the first one after it. ``n_held`` counts the distinct
    departures in between. A station that isn't back yet shows nothing. Messages without
    station or time of receipt are left out.

    Messages are first reduced to the minutes in which a station was heard, so that the
    busiest station orders at most 1,440 rows a day.
    """
    minute = F.date_trunc("minute", "received_at")
    told = events.where("station IS NOT NULL AND received_at IS NOT NULL").withColumn("minute", minute)
    heard = told.select("station", "minute").distinct()
    order = Window.partitionBy("station").orderBy("minute")
    before = F.lag("minute").over(order)
    since = F.unix_seconds("minute") - F.unix_seconds(before)
    starts = heard.select("station", "minute", before.alias("before"), F.coalesce(since > pause * 60, F.lit(True)).alias("starts"))
    first = F.last(F.when(F.col("starts"), F.struct(F.col("before").alias("silent_from"), F.col("minute").alias("silent_to"))), ignorenulls=True)
    runs = starts.select("station", "minute", first.over(order).alias("run"))
    late = F.unix_seconds("received_at") - F.unix_seconds("unplugged_at") > pause * 60
    held = told.where(late).select("station", "minute", "unplugged_at", "dock", "bike_id")
    kept = held.join(runs, ["station", "minute"]).where(
        (F.col("unplugged_at") < F.col("run.silent_to")) & F.coalesce(F.col("unplugged_at") > F.col("run.silent_from"), F.lit(True))
    )
    found = kept.select("station", "run.*", "unplugged_at", "dock", "bike_id").distinct()
    outages = found.groupBy("station", "silent_from", "silent_to").agg(F.count(F.lit(1)).alias("n_held"))
    return outages.where(F.col("n_held") >= least_held)
