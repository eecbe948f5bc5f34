"""Staging models: typed prices, typed dividends and the conformed snapshot.

Each takes either the landed vendor feed (``bar_time``/``Date`` instants
with vendor column names) or the raw table the landing run writes
(``date`` as a UTC wall-clock midnight), and places every row on its UTC
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import day_of, is_usable_positive, nan_to_null


def _first_present(df: DataFrame, *names: str) -> str:
    lowered = {c.lower(): c for c in df.columns}
    for name in names:
        if name.lower() in lowered:
            return lowered[name.lower()]
    raise ValueError(f"none of {names} in {df.columns}")


def clean_prices(prices: DataFrame) -> DataFrame:
    """Typed daily price rows with a usable positive close.

    One row per input row whose close is positive (NULL, NaN, zero and
    negative closes are dropped).  Nothing is deduplicated and no date bound
    applies; open, high and low keep their NULLs, with NaN turned into NULL.
    """
    time_col = _first_present(prices, "bar_time", "date")
    dtype = prices.schema[time_col].dataType
    return prices.filter(is_usable_positive("close")).select(
        "ticker",
        day_of(time_col, dtype).alias("price_date"),
        nan_to_null("open").alias("open_price"),
        nan_to_null("high").alias("high_price"),
        nan_to_null("low").alias("low_price"),
        F.col("close").cast(T.DoubleType()).alias("close_price"),
        F.col("volume").cast(T.LongType()).alias("volume"),
    )


def clean_dividends(dividends: DataFrame) -> DataFrame:
    """Typed dividend payments with a positive amount, repeats kept."""
    time_col = _first_present(dividends, "Date")
    amount_col = _first_present(dividends, "Dividends", "amount")
    dtype = dividends.schema[time_col].dataType
    return dividends.filter(is_usable_positive(amount_col)).select(
        "ticker",
        day_of(time_col, dtype).alias("dividend_date"),
        F.col(amount_col).cast(T.DoubleType()).alias("dividend_amount"),
    )


def conform_fundamentals(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """The vendor snapshot limited to the curated universe.

    Tickers must match exactly.  Sector and streak always come from the
    universe; the name falls back to the universe's.  The vendor's yield, a
    percentage, becomes a ratio.  A repeated snapshot ticker stays repeated.
    """
    seed = universe.select(
        "ticker",
        F.col("company_name").alias("_seed_name"),
        F.col("sector").alias("_seed_sector"),
        F.col("consecutive_years").cast(T.IntegerType()).alias("_seed_years"),
    )
    joined = raw.join(seed, "ticker", "inner")

    def dbl(c: str) -> F.Column:
        return F.col(c).cast(T.DoubleType())

    return joined.select(
        "ticker",
        F.coalesce(F.col("long_name"), F.col("_seed_name")).alias("company_name"),
        F.col("_seed_sector").alias("sector"),
        "industry",
        F.col("_seed_years").alias("consecutive_years"),
        dbl("market_cap").alias("market_cap"),
        dbl("enterprise_value").alias("enterprise_value"),
        dbl("trailing_pe").alias("trailing_pe"),
        dbl("forward_pe").alias("forward_pe"),
        dbl("price_to_book").alias("price_to_book"),
        dbl("ebitda").alias("ebitda"),
        dbl("enterprise_to_ebitda").alias("ev_to_ebitda"),
        (dbl("dividend_yield") / F.lit(100.0)).alias("current_dividend_yield"),
        dbl("dividend_rate").alias("annual_dividend_rate"),
        dbl("payout_ratio").alias("payout_ratio"),
        dbl("trailing_eps").alias("trailing_eps"),
        dbl("book_value").alias("book_value"),
        dbl("fifty_two_week_high").alias("fifty_two_week_high"),
        dbl("fifty_two_week_low").alias("fifty_two_week_low"),
        "currency",
        F.col("extracted_at").cast(T.TimestampNTZType()).alias("extracted_at"),
    )
