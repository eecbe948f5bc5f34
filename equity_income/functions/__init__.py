"""Scalar column expressions: rounding, safe ratios, growth and UTC days."""

from equity_income.functions.expressions import (
    calendar_year,
    compound_growth,
    day_of,
    is_usable_positive,
    midnight_of,
    nan_to_null,
    pct,
    round_half_away,
    safe_ratio,
    utc_date,
    utc_day_start,
    utc_midnight,
    utc_wall_time,
)

__all__ = [
    "calendar_year",
    "compound_growth",
    "day_of",
    "is_usable_positive",
    "midnight_of",
    "nan_to_null",
    "pct",
    "round_half_away",
    "safe_ratio",
    "utc_date",
    "utc_day_start",
    "utc_midnight",
    "utc_wall_time",
]
