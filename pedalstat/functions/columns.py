"""Column expressions used across the studies.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve columns of a trip record, in table order.
TRIP_COLUMNS = [
    "period",
    "user_day_code",
    "bike_id",
    "origin_station",
    "dest_station",
    "travel_time",
    "age_range",
    "user_type",
    "unplug_hour",
    "origin_dock",
    "dest_dock",
    "zip_code",
]

# Age codes of the six bands the studies report, and their published labels
# and names (code 0 to 5, in order).
AGE_CODES = [0, 1, 2, 3, 4, 5]
AGE_LABELS = ["0 a 11", "12 a 17", "18 a 24", "25 a 44", "45 a 64", "+65"]
AGE_NAMES = ["niños", "adolescentes", "jovenes", "jovenes_adultos", "adultos", "mayores"]

# Spanish month names, January to December, used in report headings.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_minutes(seconds: str | Column) -> Column:
    """Seconds to minutes by true division."""
    return _col(seconds) / F.lit(60)


def mean_minutes(seconds: str | Column = "travel_time") -> Column:
    """Aggregate: mean of the non-null durations in minutes, 0.0 when there is none."""
    return F.coalesce(F.avg(_col(seconds)) / F.lit(60), F.lit(0.0))


def same_station(origin: str | Column = "origin_station", dest: str | Column = "dest_station") -> Column:
    """A round trip ends where it started; two null stations count as equal."""
    return _col(origin).eqNullSafe(_col(dest))


def in_age_bands(code: str | Column = "age_range") -> Column:
    """True for the six age codes the studies report (0 to 5)."""
    return _col(code).between(0, 5)


def _lookup(values: Sequence[str], code: str | Column) -> Column:
    # get() returns null outside the array, unlike element_at under ANSI mode.
    return F.get(F.array(*[F.lit(v) for v in values]), _col(code).cast("int"))


def age_label(code: str | Column = "age_range") -> Column:
    """Published age interval of a band code, null outside 0 to 5."""
    return _lookup(AGE_LABELS, code)


def age_name(code: str | Column = "age_range") -> Column:
    """Band name of a band code, null outside 0 to 5."""
    return _lookup(AGE_NAMES, code)


def month_label(period: str | Column = "period") -> Column:
    """Spanish month name and four-digit year of a ``yyyymm`` period, e.g. ``Mayo 2024``."""
    p = _col(period).cast("int")
    name = _lookup(MONTH_NAMES, p % 100 - 1)
    return F.concat_ws(" ", name, F.floor(p / 100).cast("string"))


def previous_period(period: str | Column = "period") -> Column:
    """The calendar month before a ``yyyymm`` period (202401 gives 202312)."""
    p = _col(period).cast("int")
    return F.when(p % 100 == 1, p - 89).otherwise(p - 1).cast("int")


def format_minutes(minutes: str | Column) -> Column:
    """Two-decimal display text of a mean, rounded half to even from its binary value."""
    # The SQL form with a pattern: DecimalFormat, half-even, no grouping.
    return F.call_function("format_number", _col(minutes).cast("double"), F.lit("0.00"))


def all_same(values: str | Column) -> Column:
    """True when every element of an array equals the first (nulls equal); true when empty."""
    return F.forall(_col(values), lambda x: x.eqNullSafe(F.get(_col(values), 0)))


def utc_period(ts: str | Column) -> Column:
    """``yyyymm`` of an instant in UTC, independent of the session time zone."""
    day = utc_date(ts)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_weekday(ts: str | Column) -> Column:
    """Day of week of an instant in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 86400) + 3, F.lit(7)).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0 to 23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")
