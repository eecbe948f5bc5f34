"""Per-key time-series helpers: latest row, last n rows, trailing means.

"Latest" lookups are written as aggregations over a struct that sorts by
the ordering columns first.  An aggregate is combined on the map side
before the shuffle, so a key holding a large share of all rows (an
intraday fund) costs one partial row per task instead of a full sort of
its rows in one task, which a ``row_number`` window would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_income.functions import calendar_year


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as the session sets for shuffles.

    Adaptive execution merges tasks by their compressed size, which says little
    where rows compress well; it leaves these tasks as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row that sorts last by ``order``.

    Ties on ``order`` are broken by the largest ``values`` in the order
    given, which makes the result deterministic.
    """
    top = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_top")
    picked = df.groupBy(*keys).agg(top)
    return picked.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in order], *[F.col(f"_top.{c}").alias(c) for c in values])


def at_latest(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: ``order`` and ``values`` of the row with the largest ``order``.

    For tables where ``order`` is unique within a key (one row per ticker
    and year).  ``max_by`` keeps fixed-width buffers, so Spark runs it as a
    hash aggregation.
    """
    aggs = [F.max(order).alias(order)] + [F.max_by(v, order).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)


def last_n_per_key(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """The ``n`` rows that sort last by ``order`` within each key.

    Used on per-year tables, whose groups hold one row per year; Spark
    plans a group limit before the shuffle for the ``<= n`` filter.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def rolling_mean(value: str, keys: Sequence[str], order: str, n: int):
    """Mean of this row and up to ``n - 1`` preceding rows of the same key.

    Rows, not calendar periods, are counted, so gaps are spanned.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, Window.currentRow)
    return F.avg(value).over(w)


def year_end_prices(prices: DataFrame) -> DataFrame:
    """Last available close of each ticker in each calendar year.

    ``year_end_date`` is the latest ``price_date`` of the year and
    ``year_end_price`` the highest close among the rows on that date.
    """
    yearly = prices.select("ticker", calendar_year("price_date").alias("price_year"), "price_date", "close_price")
    last = yearly.groupBy("ticker", "price_year").agg(F.max(F.struct("price_date", "close_price")).alias("_last"))
    return last.select(
        "ticker",
        "price_year",
        F.col("_last.price_date").alias("year_end_date"),
        F.col("_last.close_price").alias("year_end_price"),
    )


def latest_prices(year_end: DataFrame) -> DataFrame:
    """Latest close and its date per ticker, from the year-end prices.

    The latest date of a ticker lies in its latest year, and that year's
    year-end row already holds the highest close on that date, so this reads
    one row per ticker and year instead of the whole price history.
    """
    latest = at_latest(year_end, ["ticker"], "year_end_date", ["year_end_price"])
    return latest.select(
        "ticker",
        F.col("year_end_date").alias("price_as_of"),
        F.col("year_end_price").alias("current_price"),
    )
