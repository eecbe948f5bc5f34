"""Top-k views of the report tables.

``orderBy(...).limit(k)`` is planned as a distributed top-k: each task
keeps its own best k rows and only those reach the final merge, so the
ranking never moves a whole table into one task.  The rank column is
numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leaderboard(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *columns)


def top_dividend_growers(growth: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companies with the fastest five-year compound dividend growth."""
    rows = growth.filter(F.col("cagr_5y_pct").isNotNull())
    order = [F.col("cagr_5y_pct").desc(), F.col("ticker").asc()]
    return leaderboard(rows, order, k, ["ticker", "company_name", "cagr_5y_pct", "cagr_10y_pct"])


def top_yield_premiums(signals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` buy signals with the largest yield premium (NULL premiums last)."""
    order = [F.col("yield_premium_pct").desc_nulls_last(), F.col("ticker").asc()]
    columns = ["ticker", "sector", "current_yield_pct", "yield_5y_avg_pct", "yield_premium_pct"]
    return leaderboard(signals, order, k, columns)


def largest_sectors(sectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` named sectors with the most companies."""
    rows = sectors.filter(F.col("sector").isNotNull())
    order = [F.col("company_count").desc(), F.col("sector").asc()]
    columns = ["sector", "company_count", "median_trailing_pe", "avg_yield_pct", "avg_cagr_5y_pct"]
    return leaderboard(rows, order, k, columns)
