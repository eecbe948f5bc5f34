"""Intermediate models: annual dividends, compound growth and yield history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import calendar_year, compound_growth, round_half_away
from equity_income.operators.series import rolling_mean

DEFAULT_AS_OF = dt.date(2026, 9, 15)


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Accept a date, a datetime or an ISO date string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def with_growth(annual_totals: DataFrame) -> DataFrame:
    """Add the prior observed year's total and the growth over it.

    ``prior_year_dividend`` is the total of the nearest earlier year with a
    row (gap years are skipped), and ``yoy_growth_pct`` the percentage
    change at two places when the prior total is positive.  The window holds
    one row per year of a ticker, so no partition grows with the data.
    """
    w = Window.partitionBy("ticker").orderBy("dividend_year")
    prior = F.lag("annual_dividend").over(w)
    with_prior = annual_totals.withColumn("prior_year_dividend", prior)
    growth = (F.col("annual_dividend") / F.col("prior_year_dividend") - F.lit(1.0)) * F.lit(100.0)
    return with_prior.select(
        "ticker",
        "dividend_year",
        "annual_dividend",
        "payment_count",
        "prior_year_dividend",
        F.when(F.col("prior_year_dividend") > 0, round_half_away(growth, 2)).alias("yoy_growth_pct"),
    )


def annual_totals(dividends: DataFrame) -> DataFrame:
    """Sum and count of payments per ticker and calendar year (map-side combined)."""
    return dividends.groupBy("ticker", calendar_year("dividend_date").alias("dividend_year")).agg(
        F.sum("dividend_amount").alias("annual_dividend"),
        F.count(F.lit(1)).alias("payment_count"),
    )


def annual_dividends(dividends: DataFrame) -> DataFrame:
    """Yearly dividend total, payment count and year-over-year growth per ticker.

    Takes clean dividends.  Repeated payments are summed and counted, and
    the unfinished current year is included.
    """
    return with_growth(annual_totals(dividends))


def complete_year_dividends(annual: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Annual dividends of the calendar years that ended before ``as_of``.

    Growth values are those of the full table: they only look back, so
    removing later years changes none of them.
    """
    return annual.filter(F.col("dividend_year") < F.lit(as_date(as_of).year))


def dividend_cagr(annual: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, horizons: Sequence[int] = (5, 10)) -> DataFrame:
    """Compound annual dividend growth ending at the last complete year.

    With ``Y = year(as_of) - 1``, the totals of exactly ``Y`` and ``Y - n``
    give ``dividend_cagr_{n}y``.  Every ticker with any annual row gets a
    row, even when all of its values are NULL.
    """
    ref = as_date(as_of).year - 1

    def total_in(year: int) -> F.Column:
        return F.max(F.when(F.col("dividend_year") == F.lit(year), F.col("annual_dividend")))

    aggs = [total_in(ref).alias("annual_dividend_current")]
    aggs += [total_in(ref - n).alias(f"annual_dividend_{n}y_ago") for n in horizons]
    pivoted = annual.groupBy("ticker").agg(*aggs)
    rates = [
        compound_growth("annual_dividend_current", f"annual_dividend_{n}y_ago", n).alias(f"dividend_cagr_{n}y")
        for n in horizons
    ]
    return pivoted.select(
        "ticker",
        "annual_dividend_current",
        *[f"annual_dividend_{n}y_ago" for n in horizons],
        *rates,
    )


def yield_history(annual: DataFrame, year_end: DataFrame, lookback: int = 5) -> DataFrame:
    """Yearly dividend yield on the year's last close, and its trailing mean.

    Both sides are reduced to one row per ticker and year before the join.
    Years lacking a dividend total or a year-end price have no row.  The
    mean covers this row and up to ``lookback - 1`` earlier rows.
    """
    prices = year_end.select("ticker", F.col("price_year").alias("dividend_year"), "year_end_price")
    joined = annual.select("ticker", "dividend_year", "annual_dividend").join(prices, ["ticker", "dividend_year"], "inner")
    yields = joined.withColumn(
        "dividend_yield",
        F.when(F.col("year_end_price") > 0, round_half_away(F.col("annual_dividend") / F.col("year_end_price"), 6)),
    ).filter(F.col("dividend_yield").isNotNull())
    mean = rolling_mean("dividend_yield", ["ticker"], "dividend_year", lookback)
    return yields.select(
        "ticker",
        "dividend_year",
        "annual_dividend",
        "year_end_price",
        "dividend_yield",
        round_half_away(mean, 6).alias("yield_5y_rolling_avg"),
    )


def observed_growth_streak(annual: DataFrame, universe: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Consecutive complete years of dividend growth seen in the data, beside the curated streak.

    A year counts when its total exceeds the total of the calendar year just
    before it; a year without payments, or a flat or lower total, ends the
    streak.  The streak ends at the last complete year before ``as_of`` and
    is 0 when that year has no payments or did not grow.  Every ticker of the
    universe gets a row; without dividends in complete years its streak is 0
    and ``first_year`` is NULL.  The curated
    streak can exceed the observed one simply because the data starts later;
    ``first_year`` says where the data starts.
    """
    last = as_date(as_of).year - 1
    complete = annual.filter(F.col("dividend_year") <= F.lit(last))
    w = Window.partitionBy("ticker").orderBy("dividend_year")
    prev_year = F.lag("dividend_year").over(w)
    prev_total = F.lag("annual_dividend").over(w)
    grew = (prev_year == F.col("dividend_year") - 1) & (F.col("annual_dividend") > prev_total)
    flagged = complete.select("ticker", "dividend_year", F.coalesce(grew, F.lit(False)).alias("grew"))
    per_ticker = flagged.groupBy("ticker").agg(
        F.min("dividend_year").alias("first_year"),
        F.max(F.when(~F.col("grew"), F.col("dividend_year"))).alias("_last_break"),
        F.max(F.when(F.col("dividend_year") == F.lit(last), F.col("grew"))).alias("_grew_last"),
    )
    streak = F.when(F.col("_grew_last"), F.lit(last) - F.col("_last_break")).otherwise(F.lit(0)).cast(T.LongType())
    curated = universe.select("ticker", "consecutive_years")
    return curated.join(per_ticker, "ticker", "left").select(
        "ticker",
        "consecutive_years",
        streak.alias("observed_growth_years"),
        "first_year",
        F.lit(last).cast(T.LongType()).alias("through_year"),
    )


def dividend_cuts(annual: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Complete years whose total fell below the prior observed year's, with the size of the cut."""
    complete = complete_year_dividends(annual, as_of)
    # Totals are sums of doubles; a difference in their last digits is no cut.
    kept = F.col("annual_dividend") / F.col("prior_year_dividend")
    return complete.filter(kept < 1 - 1e-9).select(
        "ticker",
        "dividend_year",
        "prior_year_dividend",
        "annual_dividend",
        round_half_away((F.lit(1.0) - kept) * F.lit(100.0), 4).alias("cut_pct"),
    )
