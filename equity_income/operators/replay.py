"""What was known on each past run day, worked out in one pass over all deliveries.

A row that lands is the latest known version of its key from that day until
the next version lands.  Instead of filtering the history once per day, every
delivery gets this span of days, the spans are reduced to one short list per
ticker and year, and only these reduced spans are dealt to the days they
cover.  The price history is read and shuffled once, however many days are
replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import calendar_year, compound_growth, is_usable_positive, pct, round_half_away, safe_ratio, utc_date
from equity_income.operators.series import spread
from equity_income.sources.feeds import VENDOR_KEYS

PRICE_YEARS = 10


def delivery_spans(feed: DataFrame, keys: Sequence[str], landed: str, values: Sequence[Column]) -> DataFrame:
    """For each key and delivery, the days on which it was the latest known, with ``values`` over its rows.

    A version holds at the end of a day if nothing newer has landed by then,
    so it covers ``known_from`` up to the day before ``known_until`` (NULL:
    still current).  Versions replaced on the day they landed cover no day
    and have no row.  Rows of one delivery are aggregated before the
    shuffle, so copies of a key can't fill a task.
    """
    deliveries = feed.groupBy(*keys, landed).agg(*values)
    following = F.lead(landed).over(Window.partitionBy(*keys).orderBy(landed))
    spans = deliveries.withColumn("known_until", utc_date(following)).withColumn("known_from", utc_date(landed))
    return spans.where("known_until is null or known_from < known_until").drop(landed)


def year_end_spans(price_feed: DataFrame) -> DataFrame:
    """Per ticker and year, the last close known over each span of days.

    Spans of one ticker and year may overlap; on every day the one with the
    lowest ``place`` holds, that is the latest ``date`` and its highest
    ``close``.  A span ends where a later bar that was never withdrawn
    becomes known, so few of them overlap.
    """
    close = F.max(F.when(is_usable_positive("close"), F.col("close"))).alias("close")
    spans = delivery_spans(price_feed, ["ticker", "bar_time"], "landed_at", [close]).where("close is not null")
    day = utc_date("bar_time")
    yearly = spans.groupBy("ticker", calendar_year(day).alias("year"), "known_from", "known_until").agg(F.max(F.struct(day.alias("date"), "close")).alias("last"))
    latest_first = Window.partitionBy("ticker", "year").orderBy(F.col("last").desc())
    hidden_from = F.min(F.when(F.col("known_until").isNull(), F.col("known_from"))).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    clipped = yearly.select("ticker", "year", "last.*", "known_from", F.least("known_until", hidden_from).alias("known_until"), F.row_number().over(latest_first).alias("place"))
    return clipped.where("known_until is null or known_from < known_until")


def dividend_spans(dividend_feed: DataFrame) -> DataFrame:
    """Per ticker and year, the sum of the payments that were known over each span of days; sums of one day add up."""
    amount = F.sum(F.when(is_usable_positive("Dividends"), F.col("Dividends"))).alias("total")
    spans = delivery_spans(dividend_feed, ["ticker", "Date"], "landed_at", [amount]).where("total is not null")
    return spans.groupBy("ticker", calendar_year(utc_date("Date")).alias("year"), "known_from", "known_until").agg(F.sum("total").alias("total"))


def snapshot_spans(payloads: DataFrame) -> DataFrame:
    """Each ticker's vendor yield (a ratio) and payout ratio over the days on which its payload was the latest."""
    keys = {"dividend_yield": VENDOR_KEYS["dividend_yield"], "payout_ratio": VENDOR_KEYS["payout_ratio"]}
    schema = T.StructType([T.StructField(key, T.DoubleType()) for key in keys.values()])
    parsed = payloads.withColumn("_p", F.from_json("payload", schema, {"mode": "PERMISSIVE"}))
    figures = [F.col(f"_p.{key}").alias(name) for name, key in keys.items()]
    newest = F.max(F.struct("fetched_at", "run_id", *figures)).alias("newest")
    daily = parsed.groupBy("ticker", utc_date("fetched_at").alias("known_from")).agg(newest)
    following = F.lead("known_from").over(Window.partitionBy("ticker").orderBy("known_from"))
    return daily.select(
        "ticker",
        "known_from",
        following.alias("known_until"),
        (F.col("newest.dividend_yield") / F.lit(100.0)).alias("current_dividend_yield"),
        F.col("newest.payout_ratio").alias("payout_ratio"),
    )


def on_days(spans: DataFrame, days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per span and day of ``days`` (column ``run_date``, all from ``first`` to ``last``) that it covers."""
    begin = F.greatest(F.col("known_from"), F.lit(first))
    end = F.least(F.date_sub("known_until", 1), F.lit(last))
    numbers = F.explode(F.sequence(F.unix_date(begin), F.unix_date(end)))
    covered = spans.where(begin <= end).withColumn("run_date", numbers).withColumn("run_date", F.date_from_unix_date("run_date"))
    return covered.drop("known_from", "known_until").join(days, "run_date")


def figures_on_days(price_feed: DataFrame, dividend_feed: DataFrame, days: DataFrame, first: dt.date, last: dt.date, lookback: int = 5, price_years: int = PRICE_YEARS) -> DataFrame:
    """Per ticker and run day: price, mean yearly yield and dividend growth as known at the end of that day.

    Bars older than ``price_years`` on that day don't count.  Each ticker and
    day has one row per observed year, which bounds every group below.
    """
    spans = year_end_spans(price_feed).unionByName(dividend_spans(dividend_feed), allowMissingColumns=True)
    dealt = on_days(spans, days, first, last)
    # Short spans become very many rows, so they are spread before any are grouped, over tasks that stay apart.
    known = spread(dealt, "ticker", "run_date").groupBy("ticker", "run_date", "year").agg(
        F.min_by("date", "place").alias("date"), F.min_by("close", "place").alias("close"), F.sum("total").alias("total")
    )
    recent = F.col("date") >= F.add_months("run_date", -12 * price_years)
    yearly = known.withColumn("close", F.when(recent, F.col("close")))
    yearly = yearly.withColumn("dividend_yield", round_half_away(F.col("total") / F.col("close"), 6))
    newest_first = Window.partitionBy("ticker", "run_date").orderBy(F.col("year").desc())
    yearly = yearly.withColumn("yields_so_far", F.count("dividend_yield").over(newest_first))

    def total_of(years_ago: int) -> Column:
        return F.max(F.when(F.col("year") == F.year("run_date") - years_ago, F.col("total")))

    per_day = yearly.groupBy("ticker", "run_date").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("year"))).alias("current_price"),
        F.avg(F.when(F.col("yields_so_far") <= lookback, F.col("dividend_yield"))).alias("mean_yield"),
        total_of(1).alias("annual_dividend"),
        total_of(6).alias("earlier_dividend"),
    )
    return per_day.select(
        "ticker",
        "run_date",
        "current_price",
        round_half_away("mean_yield", 6).alias("mean_yield"),
        "annual_dividend",
        compound_growth("annual_dividend", "earlier_dividend", 5).alias("dividend_cagr_5y"),
    )


def signal_states(
    tickers: DataFrame,
    price_feed: DataFrame,
    dividend_feed: DataFrame,
    payloads: DataFrame,
    failures: DataFrame,
    days: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """For each ticker with a payload and each run day, its figures of that day and whether it signalled.

    ``signalled`` is NULL where the day tells nothing: the fetch failed, or
    the current yield or the mean of past yields was missing.
    """
    def mine(feed: DataFrame) -> DataFrame:
        return feed.join(tickers, "ticker", "left_semi")

    snapshots = on_days(snapshot_spans(mine(payloads)), days, first, last)
    figures = figures_on_days(mine(price_feed), mine(dividend_feed), days, first, last)
    failed = failures.select("ticker", utc_date("failed_at").alias("run_date"), F.lit(True).alias("failed")).distinct()
    f = snapshots.join(figures, ["ticker", "run_date"], "left").join(failed, ["ticker", "run_date"], "left")
    premium = (safe_ratio("current_dividend_yield", "mean_yield") - F.lit(1.0)) * F.lit(100.0)
    return f.select(
        "run_date",
        "ticker",
        "current_price",
        pct("current_dividend_yield", 3).alias("current_yield_pct"),
        pct("mean_yield", 3).alias("yield_5y_avg_pct"),
        round_half_away(premium, 2).alias("yield_premium_pct"),
        pct("payout_ratio", 2).alias("payout_ratio_pct"),
        pct("dividend_cagr_5y", 2).alias("cagr_5y_pct"),
        round_half_away("annual_dividend", 4).alias("annual_dividend"),
        F.when(F.col("failed").isNull(), F.col("current_dividend_yield") > F.col("mean_yield")).alias("signalled"),
    )


def signal_changes(states: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The run days on which a ticker's signal came on ('new') or went off ('ended').

    Days that tell nothing (``signalled`` NULL) leave the last known state in
    place, and a ticker starts off.  ``earlier`` holds the changes of all
    days before those of ``states``; each ticker then goes on from its last one.
    """
    known = states.where("signalled is not null").select("ticker", "run_date", "signalled", "yield_premium_pct", F.lit(True).alias("fresh"))
    if earlier is not None:
        last = earlier.groupBy("ticker").agg(F.max("run_date").alias("run_date"), F.max_by("change", "run_date").alias("change"), F.max_by("started_on", "run_date").alias("since"))
        carried = last.select("ticker", F.when(F.col("change") == "new", F.col("since")).otherwise(F.col("run_date")).alias("run_date"), (F.col("change") == "new").alias("signalled"), F.lit(False).alias("fresh"))
        known = known.unionByName(carried, allowMissingColumns=True)
    known = spread(known, "ticker")
    in_order = Window.partitionBy("ticker").orderBy("run_date")
    turned = F.col("signalled") != F.coalesce(F.lag("signalled").over(in_order), F.lit(False))
    turns = known.withColumn("turned", turned).where("turned and (fresh or signalled)")
    change = F.when(F.col("signalled"), F.lit("new")).otherwise(F.lit("ended"))
    started = F.when(F.col("signalled"), F.col("run_date")).otherwise(F.lag("run_date").over(in_order))
    changes = turns.select("run_date", "ticker", change.alias("change"), started.alias("started_on"), F.when(F.col("signalled"), F.col("yield_premium_pct")).alias("yield_premium_pct"), "fresh")
    return changes.where("fresh").drop("fresh")
