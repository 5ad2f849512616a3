"""The study reports: every figure of the monthly report as one long table.

A report row has ``section``, ``metric``, ``age_range``, ``rank``,
``station`` and ``value``; keys that do not apply are null. The statistics
(round trips, paths, six age bands) and the twenty station rankings come from
one table of station counts, so a whole history is reported by one pass
grouped by ``period`` instead of a loop over months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.functions.columns import (
    AGE_CODES,
    age_name,
    format_minutes,
    mean_minutes,
    month_label,
    previous_period,
)
from pedalstat.operators.ages import age_band_trips, band_aggregates, band_rows
from pedalstat.operators.paths import flag_cohorts, path_trips, path_user_bike_lists
from pedalstat.operators.round_trips import round_trip_bikes_by_user, round_trip_summary, round_trips
from pedalstat.operators.stations import COHORTS, arrivals, cohort_station_counts, departures, rank_cohorts
from pedalstat.workspace import saved

#: Rows that a preview of one month's studies shows of each result.
PREVIEW_ROWS = {
    "trips": 1,
    "departures": 10,
    "arrivals": 10,
    "round_trips": 2,
    "round_trip_bikes_by_user": 10,
    "path_trips": 1,
    "path_users": 1,
    **{f"age_{code}": 1 for code in AGE_CODES},
}
REPORT_COLUMNS = ["section", "metric", "age_range", "rank", "station", "value"]


def _stat(section: str, metric: str, value: Column, age_range: int | None = None) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        F.lit(age_range).cast("bigint").alias("age_range"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("station"),
        value.cast("double").alias("value"),
    )


def study_statistics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report rows of the trip counts and mean durations, from station counts with durations.

    The cohort 'round_trip_users' has the number of users as its count.
    """

    def figures(section: str, cohort: str, code: int | None = None) -> list[Column]:
        hit = (F.col("cohort") == cohort) & F.col("age_range").eqNullSafe(F.lit(code))
        total = lambda c: F.sum(F.when(hit, F.col(c)))
        minutes = F.try_divide(total("seconds"), total("n_timed")) / F.lit(60)
        return [
            _stat(section, "n_trips", F.coalesce(total("n_trips"), F.lit(0)), code),
            _stat(section, "mean_minutes", F.coalesce(minutes, F.lit(0.0)), code),
        ]

    users = F.sum(F.when(F.col("cohort") == "round_trip_users", F.col("n_trips")))
    rows = [_stat("round_trip", "n_users", F.coalesce(users, F.lit(0)))]
    rows += figures("round_trip", "round_trip") + figures("path", "path")
    for code in AGE_CODES:
        rows += figures("age", "age", code)
    return counts.groupBy(*by).agg(F.array(*rows).alias("rows")).select(*by, F.inline("rows"))


def month_report(trips: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Statistics and the twenty rankings of each group as one long table.

    With ``by=()`` the whole input is one month: the statistics always appear
    (zeros for empty cohorts); with ``by=("period",)`` every month is reported
    on its own rows only.

    One pass counts every cohort but the paths, round trips for each user and
    bike. Round-trip and path users are then found in these counts, and another
    pass counts the path trips. All figures are sums over the station counts,
    which are written once, a few rows for each station and month.
    """
    known = saved(cohort_station_counts(trips, by, [c for c in COHORTS if c != "path"], durations=True, riders=True), "known_cohorts")
    station = F.col("station")
    rides = known.where("cohort = 'round_trip'").withColumns(
        {"origin_station": station, "dest_station": station, "travel_time": F.col("seconds")}
    )
    paths = cohort_station_counts(trips, by, ["path"], durations=True, rides=rides)
    sums = [F.sum(c).alias(c) for c in ("n_trips", "n_timed", "seconds")]
    stations = known.groupBy(*by, "cohort", "age_range", "station").agg(*sums)
    counts = saved(stations.unionByName(paths), "station_counts")
    users = round_trip_summary(rides, by).select(
        *by, F.lit("round_trip_users").alias("cohort"), F.col("n_users").alias("n_trips")
    )
    rankings = rank_cohorts(counts, k, by).select(
        *by,
        F.col("cohort").alias("section"),
        F.col("direction").alias("metric"),
        "age_range",
        "rank",
        "station",
        F.col("n_trips").cast("double").alias("value"),
    )
    return study_statistics(counts.unionByName(users, allowMissingColumns=True), by).unionByName(rankings)


def year_report(trips: DataFrame, k: int = 5) -> DataFrame:
    """The month report of every period, months kept independent, with a month label."""
    report = month_report(trips, k, by=["period"])
    return report.select("period", month_label("period").alias("month_label"), *REPORT_COLUMNS)


def write_report(report: DataFrame, path: str, by_period: bool = False) -> None:
    """Write a report table (partitioned by period when it spans months); the folder must be new."""
    writer = report.write.mode("errorifexists")
    if by_period:
        writer = writer.partitionBy("period")
    writer.parquet(path)


def written_report(report: DataFrame, path: str, by_period: bool = False) -> DataFrame:
    """``report`` written with ``write_report`` and read back in its column order; it may be empty."""
    write_report(report, path, by_period)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)


def preview(table: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of any study's table, ordered by ``order_by`` (all columns by default), nulls first."""
    return table.orderBy(*[F.asc_nulls_first(c) for c in order_by or table.columns]).limit(n)


def study_previews(trips: DataFrame, n: Mapping[str, int] = PREVIEW_ROWS) -> DataFrame:
    """The first rows of each intermediate result of one month's studies, as one table.

    ``n`` says how many rows of each result to show; those left out show none.
    Rows are ordered by the shown columns, nulls first. Columns that a result
    does not show are null. Each result is cut to its first rows before their
    positions are numbered.
    """
    shown = ["user_day_code", "bike_id", "origin_station", "dest_station", "travel_time", "age_range", "user_type"]
    results = {
        "trips": trips.select(*shown),
        "departures": departures(trips),
        "arrivals": arrivals(trips),
        "round_trips": round_trips(trips).select(*shown),
        "round_trip_bikes_by_user": round_trip_bikes_by_user(trips),
        "path_trips": path_trips(trips).select(*shown),
        "path_users": path_user_bike_lists(trips),
        **{f"age_{code}": age_band_trips(trips, code).select(*shown) for code in AGE_CODES},
    }
    types = {**{c: trips.schema[c].dataType for c in shown}, "bike_ids": "array<string>"}
    first = None
    for name, rows in results.items():
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()]
        part = preview(rows, n.get(name, 0), [c for c in shown if c in rows.columns]).select(F.lit(name).alias("result"), *columns)
        first = part if first is None else first.unionByName(part)
    position = F.row_number().over(Window.partitionBy("result").orderBy(*[F.asc_nulls_first(c) for c in shown]))
    return first.select("result", position.alias("position"), *types)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure of two report tables side by side; null where one of them lacks it."""
    keys = ["period", "section", "metric", "age_range", "rank"]
    both = before.select(*keys, "station", "value", F.lit("old").alias("side")).union(
        after.select(*keys, "station", "value", F.lit("new").alias("side"))
    )
    picked = [F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in ("old", "new") for c in ("station", "value")]
    return both.groupBy(*keys).agg(*picked)


def printed_month_report(report: DataFrame) -> DataFrame:
    """Report rows as display text: two-decimal means, integer counts, band names."""
    value_text = F.when(F.col("metric") == "mean_minutes", format_minutes("value")).otherwise(
        F.col("value").cast("bigint").cast("string")
    )
    band = F.when(F.col("section") == "age", age_name("age_range"))
    keys = [c for c in report.columns if c not in REPORT_COLUMNS and c != "month_label"]
    return report.select(
        *keys,
        "section",
        "metric",
        "age_range",
        "rank",
        "station",
        band.alias("age_name"),
        value_text.alias("value_text"),
    )


def month_over_month_summary(trips: DataFrame) -> DataFrame:
    """One line per period: trips, round-trip and path studies, change from the previous month.

    The previous month's count comes from a window over the finished summary,
    one row per month; a month whose calendar predecessor is missing has none.
    """
    flagged = flag_cohorts(trips, ["period"])
    rt = F.col("is_round_trip")
    path = F.col("is_path")
    tt = F.col("travel_time")
    summary = flagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(rt).alias("n_round_trips"),
        mean_minutes(F.when(rt, tt)).alias("round_trip_mean_minutes"),
        F.count_if(path).alias("n_path_trips"),
        mean_minutes(F.when(path, tt)).alias("path_mean_minutes"),
    )
    months = Window.orderBy("period")
    follows = F.lag("period").over(months) == previous_period("period")
    before = F.when(follows, F.lag("n_trips").over(months))
    change = 100.0 * (F.col("n_trips") - before) / before
    return summary.select(
        "period",
        "n_trips",
        "n_round_trips",
        "round_trip_mean_minutes",
        "n_path_trips",
        "path_mean_minutes",
        change.cast("double").alias("trips_change_pct"),
    )


def _tag_cohort(name: str):
    return lambda row: row.withField("cohort", F.lit(name))


def cohort_age_profile(trips: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Count and mean minutes per group, cohort (all, round_trip, path) and band.

    Eighteen cells per group from one aggregation with conditional aggregates.
    """
    flagged = flag_cohorts(trips, by)
    cohorts = {"all": None, "round_trip": F.col("is_round_trip"), "path": F.col("is_path")}
    aggs = []
    for i, cond in enumerate(cohorts.values()):
        aggs.extend(band_aggregates(cond, prefix=f"c{i}_"))
    stats = flagged.groupBy(*by).agg(*aggs)
    cells = F.concat(
        *[
            F.transform(band_rows(prefix=f"c{i}_"), _tag_cohort(name))
            for i, name in enumerate(cohorts)
        ]
    )
    rows = stats.select(*by, F.inline(cells))
    return rows.select(*by, "cohort", "age_range", "n_trips", "mean_minutes")
