"""Landing-run bookkeeping: failed fetches, quarantine and per-ticker audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import utc_day_start
from equity_income.operators.metrics import as_date


def landed_by(df: DataFrame, column: str, run_date: dt.date | str) -> DataFrame:
    """Rows whose ``column`` instant falls on or before the end of ``run_date`` (UTC).

    Replaying a past run this way sees exactly what had landed by then.
    The bound is a plain comparison with a constant, so it reaches the scan.
    """
    day = as_date(run_date)
    return df.filter(F.col(column) < utc_day_start(day + dt.timedelta(days=1)))


def failed_tickers(failures: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Distinct tickers with a fetch failure on ``run_date`` (UTC day of ``failed_at``)."""
    day = as_date(run_date)
    on_day = (F.col("failed_at") >= utc_day_start(day)) & (F.col("failed_at") < utc_day_start(day + dt.timedelta(days=1)))
    return failures.filter(on_day).select("ticker").distinct()


def failure_side(failed: DataFrame) -> DataFrame:
    """The failed tickers as a join side."""
    return failed.select("ticker")


def quarantine(feed: DataFrame, failed_side: DataFrame) -> DataFrame:
    """``feed`` without the rows of failed tickers (exact match); ``failed_side`` comes from ``failure_side``."""
    return feed.join(failed_side, "ticker", "left_anti")


def rows_per_ticker(df: DataFrame, name: str) -> DataFrame:
    """Row count per ticker, combined on the map side before the shuffle."""
    return df.groupBy("ticker").agg(F.count(F.lit(1)).alias(name))


def count_for(keys: DataFrame, counts: Mapping[str, DataFrame]) -> DataFrame:
    """``keys`` with one count column per entry of ``counts`` (0 where a ticker has none)."""
    out = keys
    side = keys.select("ticker")
    for name, feed in counts.items():
        mine = feed.join(side, "ticker", "left_semi")
        out = out.join(rows_per_ticker(mine, name), "ticker", "left")
    return out.select(
        *[c for c in keys.columns],
        *[F.coalesce(F.col(n), F.lit(0)).cast(T.LongType()).alias(n) for n in counts],
    )


def quarantine_report(failed: DataFrame, price_feed: DataFrame, dividend_feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per failed ticker with the landed rows removed from each feed."""
    counts = {"price_rows": price_feed, "dividend_rows": dividend_feed, "payload_rows": payloads}
    return count_for(failed.select("ticker"), counts)


def landing_audit(universe: DataFrame, prices: DataFrame, dividends: DataFrame, fundamentals: DataFrame, failed: DataFrame) -> DataFrame:
    """Rows written per universe ticker and feed, and whether its fetch failed."""
    tickers = universe.select("ticker").distinct()
    counts = {"price_rows": prices, "dividend_rows": dividends, "fundamentals_rows": fundamentals}
    counted = count_for(tickers, counts)
    flags = failed.select("ticker", F.lit(True).alias("_failed"))
    return counted.join(flags, "ticker", "left").select(
        "ticker",
        "price_rows",
        "dividend_rows",
        "fundamentals_rows",
        F.coalesce(F.col("_failed"), F.lit(False)).alias("failed"),
    )

