"""Judge the buy signal by what followed it, and the vendor's figures by the landed prices and dividends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_income.functions import safe_ratio
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date


def signal_backtest(yields: DataFrame, year_end: DataFrame, universe: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean next-year return of companies that yielded above their own mean at year end, against the rest.

    A year counts for a company when it also has a year-end price for the
    calendar year that follows, and that year has ended before ``as_of``.
    """
    following = year_end.select("ticker", (F.col("price_year") - 1).alias("dividend_year"), F.col("year_end_price").alias("next_price"))
    mine = yields.join(universe.select("ticker"), "ticker", "left_semi").where(F.col("dividend_year") + 1 < as_date(as_of).year)
    change = (F.col("next_price") / F.col("year_end_price") - 1) * 100
    judged = mine.join(following, ["ticker", "dividend_year"]).withColumn("change", change).withColumn("signalled", F.col("dividend_yield") > F.col("yield_5y_rolling_avg"))
    per_year = judged.groupBy("dividend_year").agg(
        F.count_if("signalled").alias("signal_count"),
        F.count_if(~F.col("signalled")).alias("other_count"),
        F.avg(F.when(F.col("signalled"), F.col("change"))).alias("signal_return_pct"),
        F.avg(F.when(~F.col("signalled"), F.col("change"))).alias("other_return_pct"),
    )
    return per_year.withColumn("excess_return_pct", F.col("signal_return_pct") - F.col("other_return_pct"))


MEASURES = ("current_dividend_yield", "fifty_two_week_high", "fifty_two_week_low")
WINDOW_DAYS = 364


def reconcile_vendor_figures(fundamentals: DataFrame, prices: DataFrame, dividends: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """The vendor's current yield and 52-week range beside the same figures from the landed rows.

    Takes clean prices and dividends; those of the ``days`` days up to and
    including ``as_of`` count.  Each snapshot row gives one row per measure,
    also for companies without prices.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    traded = prices.where(F.col("price_date").between(start, end)).groupBy("ticker").agg(
        F.max("high_price").alias("fifty_two_week_high"),
        F.min("low_price").alias("fifty_two_week_low"),
        F.max(F.struct("price_date", "close_price")).alias("last"),
    )
    paid = dividends.where(F.col("dividend_date").between(start, end)).groupBy("ticker").agg(F.sum("dividend_amount").alias("paid"))
    current_yield = F.coalesce("paid", F.lit(0.0)) / F.col("last.close_price")
    found = traded.join(paid, "ticker", "left").select("ticker", F.struct(current_yield.alias("current_dividend_yield"), "fifty_two_week_high", "fifty_two_week_low").alias("found"))
    vendor = fundamentals.select("ticker", *MEASURES).join(found, "ticker", "left")
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("vendor_value"), F.col(f"found.{m}").alias("feed_value")) for m in MEASURES]
    long = vendor.select("ticker", F.inline(F.array(*pairs)))
    return long.withColumn("difference_pct", (safe_ratio("vendor_value", "feed_value") - 1) * 100)
