"""What to watch for each company: the next payment, falls from earlier highs, and days without a price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_income.functions import is_usable_positive, utc_date
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.operators.series import spread


def dividend_calendar(dividends: DataFrame, universe: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, recent: int = 5) -> DataFrame:
    """When each company should next go ex-dividend, with how much, and how long it is overdue.

    Takes clean dividends up to ``as_of``.  The expected day and amount come
    from the medians of the ``recent`` latest distances and amounts; repeated
    payments of one day count once, with the highest amount.
    """
    day = F.lit(as_date(as_of))
    mine = dividends.where(F.col("dividend_date") <= day).join(universe.select("ticker"), "ticker", "left_semi")
    ex_dates = mine.groupBy("ticker", "dividend_date").agg(F.max("dividend_amount").alias("amount"))
    latest_first = Window.partitionBy("ticker").orderBy(F.col("dividend_date").desc())
    distance = F.date_diff("dividend_date", F.lead("dividend_date").over(latest_first))
    latest = ex_dates.select("*", distance.alias("distance"), F.row_number().over(latest_first).alias("n")).where(F.col("n") <= recent)
    per_ticker = latest.groupBy("ticker").agg(F.max("dividend_date").alias("last_ex_date"), F.median("distance").alias("interval_days"), F.median("amount").alias("expected_amount"))
    expected = F.date_add("last_ex_date", F.floor("interval_days").cast("int"))
    return per_ticker.withColumn("expected_ex_date", expected).select(
        "ticker",
        "last_ex_date",
        "interval_days",
        "expected_ex_date",
        "expected_amount",
        F.when(F.col("expected_ex_date").isNotNull(), F.greatest(F.date_diff(day, "expected_ex_date"), F.lit(0))).alias("overdue_days"),
    )


def price_drawdowns(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """The deepest fall of each company's price below its earlier high, its recovery, and where it stands now.

    Takes clean prices; a day's close is its highest.  Each day at the high
    starts an episode that lasts until the next such day, which is also the
    day of recovery, so the days of a ticker are gone through once.
    """
    mine = prices.join(universe.select("ticker"), "ticker", "left_semi")
    daily = mine.groupBy("ticker", "price_date").agg(F.max("close_price").alias("close"))
    so_far = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    highs = daily.withColumn("high", F.max("close").over(so_far))
    peak = F.last(F.when(F.col("close") == F.col("high"), F.col("price_date")), ignorenulls=True).over(so_far)
    falls = highs.select("ticker", "price_date", peak.alias("peak_date"), (F.col("close") / F.col("high") - 1).alias("drawdown"))
    episodes = falls.groupBy("ticker", "peak_date").agg(F.min(F.struct("drawdown", "price_date")).alias("trough"), F.max(F.struct("price_date", "drawdown")).alias("now"))
    episodes = episodes.withColumn("recovery_date", F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("peak_date")))
    deepest = F.min(F.struct(F.col("trough.drawdown"), F.col("trough.price_date"), "peak_date", "recovery_date")).alias("deepest")
    per_ticker = episodes.groupBy("ticker").agg(deepest, F.max("now").alias("now"))
    fell = F.col("deepest.drawdown") < 0
    return per_ticker.select(
        "ticker",
        (F.col("deepest.drawdown") * 100).alias("max_drawdown_pct"),
        F.when(fell, F.col("deepest.peak_date")).alias("peak_date"),
        F.when(fell, F.col("deepest.price_date")).alias("trough_date"),
        F.when(fell, F.col("deepest.recovery_date")).alias("recovery_date"),
        (F.col("now.drawdown") * 100).alias("current_drawdown_pct"),
    )


def missing_price_days(price_feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Every unbroken series of trading days on which a company has no usable price.

    Tickers with the same text from the last '.' on share an exchange.  A
    date is a trading day of it when at least half of its tickers that have
    started by then have a price.  Trading days are numbered per exchange, so
    a gap shows as a jump between the numbers of two priced days, and no day
    has to be listed for every ticker.  Days compress very well, so they are
    spread over tasks that stay apart.  A company without any price has one
    row with NULLs.
    """
    exchange = F.regexp_extract("ticker", r"(\.[^.]*)$", 1).alias("exchange")
    tickers = universe.select("ticker").distinct()
    mine = price_feed.join(tickers, "ticker", "left_semi")
    usable = F.coalesce(is_usable_positive("close"), F.lit(False))
    seen = mine.groupBy("ticker", utc_date("bar_time").alias("date")).agg(F.bool_or(usable).alias("priced"))
    seen = spread(seen, "ticker")
    in_order = Window.partitionBy("ticker").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = seen.select("ticker", exchange, "date", "priced", (F.min(F.when(F.col("priced"), F.col("date"))).over(so_far)).alias("first_date")).where("first_date is not null")
    days = days.withColumn("starts", F.col("priced") & (F.col("date") == F.col("first_date")))

    calendar = days.groupBy("exchange", "date").agg(F.count_if("priced").alias("priced_tickers"), F.count_if("starts").alias("new_tickers"))
    of_exchange = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = calendar.withColumn("trading", F.col("priced_tickers") * 2 >= F.sum("new_tickers").over(of_exchange))
    calendar = calendar.withColumn("number", F.count_if("trading").over(of_exchange))
    trading_days = calendar.where("trading").select("exchange", "number", "date")
    last = trading_days.groupBy("exchange").agg(F.max("number").alias("last_number"))

    placed = days.join(calendar.select("exchange", "date", "trading", "number"), ["exchange", "date"]).where("trading or starts")
    placed = spread(placed, "ticker").withColumn("after", F.last(F.when(F.col("priced"), F.col("number")), ignorenulls=True).over(so_far))
    gaps = placed.groupBy("ticker", "exchange", "after").agg(F.count_if(~F.col("priced")).alias("rejected_days"))
    following = F.lead("after").over(Window.partitionBy("ticker").orderBy("after"))
    gaps = gaps.join(last, "exchange").withColumn("before", F.coalesce(following, F.col("last_number") + 1)).where("before - after > 1")
    first_day = trading_days.select("exchange", (F.col("number") - 1).alias("after"), F.col("date").alias("first_day"))
    last_day = trading_days.select("exchange", (F.col("number") + 1).alias("before"), F.col("date").alias("last_day"))
    found = gaps.join(first_day, ["exchange", "after"]).join(last_day, ["exchange", "before"])
    series = found.select("ticker", "first_day", "last_day", (F.col("before") - F.col("after") - 1).alias("missing_days"), "rejected_days")
    never = tickers.join(days.select("ticker"), "ticker", "left_anti")
    return series.unionByName(never, allowMissingColumns=True)
