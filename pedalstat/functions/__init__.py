"""Column expressions shared by the studies."""

from pedalstat.functions.columns import (
    AGE_CODES,
    AGE_LABELS,
    AGE_NAMES,
    MONTH_NAMES,
    TRIP_COLUMNS,
    age_label,
    age_name,
    all_same,
    format_minutes,
    in_age_bands,
    mean_minutes,
    month_label,
    previous_period,
    same_station,
    to_minutes,
    utc_date,
    utc_hour,
    utc_period,
    utc_weekday,
)

__all__ = [
    "AGE_CODES",
    "AGE_LABELS",
    "AGE_NAMES",
    "MONTH_NAMES",
    "TRIP_COLUMNS",
    "age_label",
    "age_name",
    "all_same",
    "format_minutes",
    "in_age_bands",
    "mean_minutes",
    "month_label",
    "previous_period",
    "same_station",
    "to_minutes",
    "utc_date",
    "utc_hour",
    "utc_period",
    "utc_weekday",
]
