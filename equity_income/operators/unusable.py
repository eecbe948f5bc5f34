"""Landed rows that can't reach the reports, with the reason and the company they were meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_income.functions import is_usable_positive, utc_date


def plain_ticker(ticker: str) -> Column:
    """A ticker in lower case without white space around it."""
    return F.lower(F.regexp_replace(ticker, r"^\s+|\s+$", ""))


def unusable_rows(feed: DataFrame, universe: DataFrame, value: str) -> DataFrame:
    """Whole rows of ``feed`` that are lost to the reports, with ``reason`` and ``universe_ticker``.

    The first reason that fits holds: ``unknown_ticker``, ``misspelt_ticker``
    (known but for case or outer white space) or ``bad_value``.  An exact
    match is preferred as the ticker meant, then the first alike in code-point order.
    """
    alike = universe.groupBy(plain_ticker("ticker").alias("_plain")).agg(F.array_sort(F.collect_set("ticker")).alias("_alike"))
    f = feed.withColumn("_plain", plain_ticker("ticker")).join(alike, "_plain", "left")
    exact = F.coalesce(F.array_contains("_alike", F.col("ticker")), F.lit(False))
    reason = (
        F.when(F.col("_alike").isNull(), "unknown_ticker")
        .when(~exact, "misspelt_ticker")
        .when(~F.coalesce(is_usable_positive(value), F.lit(False)), "bad_value")
    )
    meant = F.when(exact, F.col("ticker")).otherwise(F.get("_alike", F.lit(0)))
    return f.select(*feed.columns, reason.alias("reason"), meant.alias("universe_ticker")).where("reason is not null")


def unusable_report(rows: DataFrame, feed: str, time: str) -> DataFrame:
    """Row counts and first and last UTC day per delivered ticker and reason."""
    day = utc_date(time)
    counted = rows.groupBy("ticker", "reason", "universe_ticker").agg(F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    return counted.select(F.lit(feed).alias("feed"), "*")
