"""Column expressions shared by every operator.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never leave the JVM.  None of them depends
on the session time zone: calendar days are derived from the instant's
microseconds since the epoch, which makes the results identical on a
cluster whose default zone is not UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value is scaled to an integer grid first and rounded there, so the
    result is the one a C ``round`` gives on ``x * 10**places``.  Rounding
    the double directly at ``places`` decimals rounds its shortest decimal
    form instead, which turns 1.005 into 1.01 although the stored double lies
    below the midpoint.
    """
    scale = float(10**places)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator), col(denominator))


def compound_growth(current: Column | str, base: Column | str, years: int, places: int = 6) -> Column:
    """Compound annual growth rate from ``base`` to ``current`` over ``years``.

    NULL unless both ends are positive.
    """
    cur, old = col(current), col(base)
    rate = F.pow(cur / old, F.lit(1.0 / years)) - F.lit(1.0)
    return F.when((cur > 0) & (old > 0), round_half_away(rate, places))


def pct(c: Column | str, places: int) -> Column:
    """A ratio shown as a percentage: ``r(x * 100, places)``."""
    return round_half_away(col(c) * F.lit(100.0), places)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into NULL; other values pass through."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def is_usable_positive(c: Column | str) -> Column:
    """True for a value that is positive and not NaN.

    NaN compares greater than every number in Spark, so ``x > 0`` alone
    keeps it.  The plain comparison is kept first so it reaches the Parquet
    scan as a pushed filter.
    """
    x = col(c)
    return (x > 0) & ~F.isnan(x)


def utc_day_start(day: dt.date) -> Column:
    """The instant of midnight UTC that starts ``day``, as a timestamp constant.

    A comparison of a timestamp column with it is pushed to the Parquet scan.
    """
    micros = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def _epoch_day(instant: Column) -> Column:
    micros = F.unix_micros(instant)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast(T.IntegerType())


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(_epoch_day(col(instant)))


def utc_midnight(instant: Column | str) -> Column:
    """Midnight that starts the instant's UTC day, as ``timestamp_ntz``."""
    return utc_date(instant).cast(T.TimestampNTZType())


def utc_wall_time(instant: Column | str) -> Column:
    """The instant written as a UTC wall-clock ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(instant)), epoch)


def day_of(c: Column | str, dtype: T.DataType) -> Column:
    """Calendar day of a date or time column of the given type.

    An instant (``timestamp``) is placed on its UTC day, so local midnight
    east of Greenwich falls on the previous day.  A wall-clock time
    (``timestamp_ntz``) is only floored, and a date is returned as it is.
    """
    x = col(c)
    if isinstance(dtype, T.TimestampType):
        return utc_date(x)
    if isinstance(dtype, T.TimestampNTZType):
        return x.cast(T.DateType())
    if isinstance(dtype, T.DateType):
        return x
    raise TypeError(f"not a date or time type: {dtype.simpleString()}")


def midnight_of(c: Column | str, dtype: T.DataType) -> Column:
    """UTC midnight of a date or time column, as ``timestamp_ntz``."""
    return day_of(c, dtype).cast(T.TimestampNTZType())


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a date as a bigint."""
    return F.year(col(c)).cast(T.LongType())
