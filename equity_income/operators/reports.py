"""Report tables built on the conformed snapshot.

Every per-ticker input (latest price, latest yield, growth) is reduced to
one row per ticker by an aggregation on ``ticker`` before it is joined, so
the joins are equi-joins on the same key and the snapshot's rows are never
multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import pct, round_half_away, safe_ratio
from equity_income.operators.series import at_latest, last_n_per_key


def latest_yield(yields: DataFrame) -> DataFrame:
    """Each ticker's yield-history row of its latest year."""
    return at_latest(yields, ["ticker"], "dividend_year", ["yield_5y_rolling_avg"])


def _distance_from_high(price: F.Column, high: F.Column) -> F.Column:
    return round_half_away(safe_ratio(price, high) - F.lit(1.0), 4)


def company_overview(fundamentals: DataFrame, cagr: DataFrame, latest: DataFrame, yields: DataFrame) -> DataFrame:
    """Per company: latest price, distance from the 52-week high, multiples, yield and growth.

    One row per conformed snapshot row; missing inputs give NULLs.
    """
    growth = cagr.select("ticker", "dividend_cagr_5y", "dividend_cagr_10y")
    price = latest.select("ticker", "current_price", "price_as_of")
    avg_yield = latest_yield(yields).select("ticker", "yield_5y_rolling_avg")
    f = fundamentals.join(growth, "ticker", "left").join(price, "ticker", "left").join(avg_yield, "ticker", "left")
    return f.select(
        "ticker",
        "company_name",
        "sector",
        "industry",
        "consecutive_years",
        "current_price",
        "price_as_of",
        "fifty_two_week_low",
        "fifty_two_week_high",
        _distance_from_high(F.col("current_price"), F.col("fifty_two_week_high")).alias("pct_off_52w_high"),
        "market_cap",
        round_half_away("trailing_pe", 2).alias("trailing_pe"),
        round_half_away("forward_pe", 2).alias("forward_pe"),
        round_half_away("ev_to_ebitda", 2).alias("ev_to_ebitda"),
        round_half_away("price_to_book", 2).alias("price_to_book"),
        pct("current_dividend_yield", 3).alias("current_yield_pct"),
        pct("yield_5y_rolling_avg", 3).alias("yield_5y_avg_pct"),
        "annual_dividend_rate",
        pct("payout_ratio", 2).alias("payout_ratio_pct"),
        pct("dividend_cagr_5y", 2).alias("cagr_5y_pct"),
        pct("dividend_cagr_10y", 2).alias("cagr_10y_pct"),
        "extracted_at",
    )


def buy_signals(fundamentals: DataFrame, yields: DataFrame, cagr: DataFrame, latest: DataFrame) -> DataFrame:
    """Companies whose current vendor yield is strictly above their own trailing mean.

    The baseline is the trailing mean of the ticker's latest yield-history
    year; rows with either side NULL are excluded.  A missing price or
    growth rate leaves NULLs but keeps the signal.
    """
    baseline = latest_yield(yields).select("ticker", "yield_5y_rolling_avg")
    growth = cagr.select("ticker", "dividend_cagr_5y", "annual_dividend_current")
    price = latest.select("ticker", "current_price")
    signals = fundamentals.join(baseline, "ticker", "inner").filter(
        F.col("current_dividend_yield") > F.col("yield_5y_rolling_avg")
    )
    f = signals.join(growth, "ticker", "left").join(price, "ticker", "left")
    premium = (safe_ratio("current_dividend_yield", "yield_5y_rolling_avg") - F.lit(1.0)) * F.lit(100.0)
    return f.select(
        "ticker",
        "company_name",
        "sector",
        "consecutive_years",
        "current_price",
        "fifty_two_week_low",
        "fifty_two_week_high",
        _distance_from_high(F.col("current_price"), F.col("fifty_two_week_high")).alias("pct_off_52w_high"),
        pct("current_dividend_yield", 3).alias("current_yield_pct"),
        pct("yield_5y_rolling_avg", 3).alias("yield_5y_avg_pct"),
        round_half_away(premium, 2).alias("yield_premium_pct"),
        pct("payout_ratio", 2).alias("payout_ratio_pct"),
        pct("dividend_cagr_5y", 2).alias("cagr_5y_pct"),
        round_half_away("annual_dividend_current", 4).alias("annual_dividend"),
    )


def recent_growth_stats(annual: DataFrame, recent: int = 5) -> DataFrame:
    """Mean, min, max and positive count of the ``recent`` latest growth values per ticker."""
    observed = annual.filter(F.col("yoy_growth_pct").isNotNull()).select("ticker", "dividend_year", "yoy_growth_pct")
    last = last_n_per_key(observed, ["ticker"], "dividend_year", recent)
    return last.groupBy("ticker").agg(
        round_half_away(F.avg("yoy_growth_pct"), 2).alias("avg_yoy_5y_pct"),
        round_half_away(F.min("yoy_growth_pct"), 2).alias("min_yoy_5y_pct"),
        round_half_away(F.max("yoy_growth_pct"), 2).alias("max_yoy_5y_pct"),
        F.count(F.when(F.col("yoy_growth_pct") > 0, F.lit(1))).alias("years_positive_growth"),
    )


def dividend_growth(fundamentals: DataFrame, cagr: DataFrame, annual: DataFrame, recent: int = 5) -> DataFrame:
    """Per company: latest annual dividend, anchor totals, CAGR and recent growth statistics.

    The latest annual row counts the unfinished year, so ``ref_year`` can
    differ from the year the CAGR ends in.  With no growth history the four
    statistics are NULL, not 0.
    """
    base = fundamentals.select("ticker", "company_name", "sector", "consecutive_years")
    latest = at_latest(annual, ["ticker"], "dividend_year", ["annual_dividend"])
    stats = recent_growth_stats(annual, recent)
    f = base.join(cagr, "ticker", "left").join(latest, "ticker", "left").join(stats, "ticker", "left")
    return f.select(
        "ticker",
        "company_name",
        "sector",
        "consecutive_years",
        round_half_away("annual_dividend", 4).alias("annual_dividend_current"),
        F.col("dividend_year").alias("ref_year"),
        round_half_away("annual_dividend_5y_ago", 4).alias("annual_dividend_5y_ago"),
        round_half_away("annual_dividend_10y_ago", 4).alias("annual_dividend_10y_ago"),
        pct("dividend_cagr_5y", 2).alias("cagr_5y_pct"),
        pct("dividend_cagr_10y", 2).alias("cagr_10y_pct"),
        "avg_yoy_5y_pct",
        "min_yoy_5y_pct",
        "max_yoy_5y_pct",
        "years_positive_growth",
    )


def sector_medians(fundamentals: DataFrame) -> DataFrame:
    """Exact interpolated medians of PE and EV/EBITDA per non-NULL sector, at 2 places.

    An exact median needs all of a group's values; a sector holds one value
    per company, so the group is bounded by the size of the universe.  Use
    ``approx_sector_medians`` for universes too large for that.
    """
    return (
        fundamentals.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            round_half_away(F.percentile("trailing_pe", 0.5), 2).alias("sector_median_pe"),
            round_half_away(F.percentile("ev_to_ebitda", 0.5), 2).alias("sector_median_ev_ebitda"),
        )
    )


def relative_valuation(fundamentals: DataFrame, ordered: bool = False) -> DataFrame:
    """Valuation multiples of each company against the median of its curated sector.

    The comparison uses the unrounded PE and the rounded median, and is NULL
    when either is NULL or the median is 0.  With ``ordered``, rows come by
    sector and unrounded PE, as the report is presented; NULLs sort last.
    """
    medians = sector_medians(fundamentals)
    f = fundamentals.join(medians, "sector", "left")
    if ordered:
        f = f.orderBy(*[F.col(c).asc_nulls_last() for c in ("sector", "trailing_pe", "ticker")])
    usable = F.col("sector_median_pe") != F.lit(0.0)
    return f.select(
        "ticker",
        "company_name",
        "sector",
        "market_cap",
        round_half_away("trailing_pe", 2).alias("trailing_pe"),
        round_half_away("forward_pe", 2).alias("forward_pe"),
        round_half_away("ev_to_ebitda", 2).alias("ev_to_ebitda"),
        round_half_away("price_to_book", 2).alias("price_to_book"),
        "sector_median_pe",
        "sector_median_ev_ebitda",
        round_half_away(safe_ratio("trailing_pe", "sector_median_pe") - F.lit(1.0), 4).alias("pe_vs_sector_pct"),
        F.when(usable, F.col("trailing_pe") < F.col("sector_median_pe")).alias("below_sector_median_pe"),
        pct("current_dividend_yield", 3).alias("current_yield_pct"),
        pct("payout_ratio", 2).alias("payout_ratio_pct"),
        round_half_away("trailing_eps", 4).alias("trailing_eps"),
        round_half_away("book_value", 4).alias("book_value"),
        "fifty_two_week_low",
        "fifty_two_week_high",
    )


def sector_summary(fundamentals: DataFrame, cagr: DataFrame) -> DataFrame:
    """Per curated sector: size, streaks, median valuation, yield range, growth and members.

    A NULL sector forms its own row.  Means and medians skip NULLs; the
    member list joins the rows' tickers in code-point order, repeats kept.
    """
    growth = cagr.select("ticker", "dividend_cagr_5y", "dividend_cagr_10y")
    f = fundamentals.join(growth, "ticker", "left")
    return f.groupBy("sector").agg(
        F.countDistinct("ticker").alias("company_count"),
        round_half_away(F.avg("consecutive_years"), 1).alias("avg_consecutive_years"),
        F.min("consecutive_years").cast(T.IntegerType()).alias("min_consecutive_years"),
        F.max("consecutive_years").cast(T.IntegerType()).alias("max_consecutive_years"),
        round_half_away(F.percentile("trailing_pe", 0.5), 2).alias("median_trailing_pe"),
        round_half_away(F.percentile("ev_to_ebitda", 0.5), 2).alias("median_ev_ebitda"),
        pct(F.percentile("payout_ratio", 0.5), 2).alias("median_payout_ratio_pct"),
        pct(F.avg("current_dividend_yield"), 3).alias("avg_yield_pct"),
        pct(F.min("current_dividend_yield"), 3).alias("min_yield_pct"),
        pct(F.max("current_dividend_yield"), 3).alias("max_yield_pct"),
        pct(F.avg("dividend_cagr_5y"), 2).alias("avg_cagr_5y_pct"),
        pct(F.avg("dividend_cagr_10y"), 2).alias("avg_cagr_10y_pct"),
        F.array_join(F.array_sort(F.collect_list("ticker")), ", ").alias("tickers"),
    )


# Accuracy of the quantile summaries: a rank error of at most 1/10,000 of a
# sector's values, well inside the 1% the report allows around the middle.
APPROX_MEDIAN_ACCURACY = 10_000


def approx_sector_medians(fundamentals: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Approximate sector medians of PE, EV/EBITDA and payout percentage.

    ``percentile_approx`` keeps a fixed-size quantile summary per group that
    is merged across tasks, so memory does not grow with the sector and the
    aggregate is combined on the map side.  Each result is one of the
    group's values, within a rank error of ``1 / accuracy`` of the middle.
    """
    return (
        fundamentals.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.countDistinct("ticker").alias("company_count"),
            F.percentile_approx("trailing_pe", 0.5, accuracy).alias("approx_median_pe"),
            F.percentile_approx("ev_to_ebitda", 0.5, accuracy).alias("approx_median_ev_ebitda"),
            F.percentile_approx(F.col("payout_ratio") * F.lit(100.0), 0.5, accuracy).alias("approx_median_payout_pct"),
        )
    )


def exact_sector_medians(fundamentals: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """The sector medians of ``sector_summary``, for sectors too large for one task.

    Quantile summaries give two bounds that must enclose the middle.  Values
    below them are only counted, and those between them, about
    ``4 / accuracy`` of a sector, are counted by value, so the middle is found
    exactly while no task holds a whole sector.  Sectors without any value of
    a measure have a NULL median.
    """
    measures = ("trailing_pe", "ev_to_ebitda", "payout_ratio")
    mine = fundamentals.filter(F.col("sector").isNotNull())
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
    values = mine.select("sector", F.inline(entries)).filter(F.col("value").isNotNull())
    margin = 2.0 / accuracy
    bounds = values.groupBy("sector", "measure").agg(F.count("value").alias("n"), F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias("bounds"))
    near = values.join(bounds, ["sector", "measure"]).filter(F.col("value") <= F.col("bounds")[1])
    kept = F.when(F.col("value") >= F.col("bounds")[0], F.col("value")).alias("value")
    counted = near.groupBy("sector", "measure", "n", kept).agg(F.count(F.lit(1)).alias("rows"))
    up_to = F.sum("rows").over(Window.partitionBy("sector", "measure").orderBy(F.col("value").asc_nulls_first()))
    ranked = counted.withColumn("up_to", up_to)

    def value_at(rank: F.Column) -> F.Column:
        return F.min(F.when(F.col("up_to") >= rank, F.col("value")))

    middle = value_at(F.floor((F.col("n") + 1) / 2)) * 0.5 + value_at(F.floor(F.col("n") / 2) + 1) * 0.5
    medians = ranked.groupBy("sector", "measure").agg(middle.alias("median")).groupBy("sector").agg(*[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(m) for m in measures])
    return mine.select("sector").distinct().join(medians, "sector", "left").select(
        "sector",
        round_half_away("trailing_pe", 2).alias("median_trailing_pe"),
        round_half_away("ev_to_ebitda", 2).alias("median_ev_ebitda"),
        pct("payout_ratio", 2).alias("median_payout_ratio_pct"),
    )


# The order each model is presented in, as (column, descending); NULLs sort
# last in both directions.  Sorting is a global shuffle, so it is applied
# only when a table is shown or exported, never between steps.
PRESENTATION_ORDER = {
    "annual_dividends": (("ticker", False), ("dividend_year", False)),
    "yield_history": (("ticker", False), ("dividend_year", False)),
    "company_overview": (("sector", False), ("ticker", False)),
    "buy_signals": (("yield_premium_pct", True),),
    "dividend_growth": (("cagr_5y_pct", True),),
    "sector_summary": (("company_count", True),),
}


def presentation_order(df: DataFrame, model: str) -> DataFrame:
    """``df`` sorted as ``model`` is presented; other tables are returned as they are.

    Ties go by ticker, then sector, where the table has them.
    """
    keys = PRESENTATION_ORDER.get(model)
    if not keys:
        return df
    keys += tuple((c, False) for c in ("ticker", "sector") if c in df.columns and c not in dict(keys))
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys])


def signal_history(yields: DataFrame, lookback: int = 5) -> DataFrame:
    """For every ticker and year, whether its yield beat the mean of the years before it.

    The baseline is the mean of up to ``lookback`` preceding yield-history
    rows of the ticker (rows, not calendar years), rounded to 6 places; the
    first year has no baseline and no verdict.  This replays the buy signal
    on history, to judge how often and how long signals last.
    """
    w = Window.partitionBy("ticker").orderBy("dividend_year").rowsBetween(-lookback, -1)
    baseline = round_half_away(F.avg("dividend_yield").over(w), 6)
    with_base = yields.select("ticker", "dividend_year", "dividend_yield", baseline.alias("prior_mean_yield"))
    return with_base.withColumn("above_prior_mean", F.col("dividend_yield") > F.col("prior_mean_yield"))


def yield_percentile(fundamentals: DataFrame, yields: DataFrame) -> DataFrame:
    """Where each company's current yield stands within its own yearly yield history.

    ``years_below`` counts yield-history years whose yield lies strictly
    below the current vendor yield, and ``percentile_pct`` is that share of
    all observed years, at 1 place.  Companies without a current yield or
    without any yield history have no row; repeated snapshot rows count once.  History is aggregated per
    ticker first (one row per year), then joined to the snapshot.
    """
    current = fundamentals.filter(F.col("current_dividend_yield").isNotNull()).select("ticker", "current_dividend_yield").distinct()
    history = yields.select("ticker", "dividend_yield")
    paired = current.join(history, "ticker", "inner")
    counted = paired.groupBy("ticker", "current_dividend_yield").agg(
        F.count(F.lit(1)).alias("years_observed"),
        F.count(F.when(F.col("dividend_yield") < F.col("current_dividend_yield"), F.lit(1))).alias("years_below"),
    )
    share = F.col("years_below") / F.col("years_observed") * F.lit(100.0)
    return counted.select(
        "ticker",
        pct("current_dividend_yield", 3).alias("current_yield_pct"),
        "years_observed",
        "years_below",
        round_half_away(share, 1).alias("percentile_pct"),
    )
