"""Runnable analytics jobs over a folder of landed tables.

Each ``*_job(spark, data_dir)`` reads the landed tables it needs from
``data_dir`` and returns the model or report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equity_income.operators import cut_risk, evaluation, leaderboards, reports, watch
from equity_income.operators.metrics import DEFAULT_AS_OF
from equity_income.plans.landing import default_out_dir
from equity_income.plans.models import landed_models
from equity_income.sources.tables import write_table


def clean_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily prices with a usable positive close."""
    return landed_models(spark, data_dir).clean_prices


def clean_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dividend payments with a positive amount."""
    return landed_models(spark, data_dir).clean_dividends


def conform_fundamentals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor snapshot conformed to the curated universe."""
    return landed_models(spark, data_dir).conform_fundamentals


def annual_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly dividend totals, payment counts and growth."""
    return landed_models(spark, data_dir).annual_dividends


def complete_year_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual dividends of the years that ended before the reference date."""
    return landed_models(spark, data_dir).complete_year_dividends


def observed_growth_streak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed consecutive years of dividend growth beside the curated streak."""
    return landed_models(spark, data_dir).observed_growth_streak


def dividend_cuts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete years in which a ticker's annual dividend fell."""
    return landed_models(spark, data_dir).dividend_cuts


def dividend_cagr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and ten-year compound dividend growth."""
    return landed_models(spark, data_dir).dividend_cagr


def yield_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly yields on year-end closes and their trailing mean."""
    return landed_models(spark, data_dir).yield_history


def year_end_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last close of each ticker in each calendar year."""
    return landed_models(spark, data_dir).year_end_prices


def latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close and its date per ticker."""
    return landed_models(spark, data_dir).latest_prices


def company_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company overview of price, valuation, yield and growth."""
    return landed_models(spark, data_dir).company_overview


def buy_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies yielding more than their own trailing mean."""
    return landed_models(spark, data_dir).buy_signals


def dividend_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-company dividend growth statistics."""
    return landed_models(spark, data_dir).dividend_growth


def relative_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiples against the sector median."""
    return landed_models(spark, data_dir).relative_valuation


def ordered_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuation report by sector and, within it, from the lowest unrounded PE up."""
    return reports.relative_valuation(landed_models(spark, data_dir).conform_fundamentals, ordered=True)


def sector_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sector summary with the member list."""
    return landed_models(spark, data_dir).sector_summary


def signal_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buy signal replayed on every year of yield history."""
    return landed_models(spark, data_dir).signal_history


def yield_percentile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's current yield ranked within its own yield history."""
    return landed_models(spark, data_dir).yield_percentile


def approx_sector_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sector medians for very large universes."""
    return landed_models(spark, data_dir).approx_sector_medians


def exact_sector_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sector medians that no single task has to work out."""
    return reports.exact_sector_medians(landed_models(spark, data_dir).conform_fundamentals)


def top_dividend_growers_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k fastest five-year dividend growers."""
    return leaderboards.top_dividend_growers(landed_models(spark, data_dir).dividend_growth, k)


def top_yield_premiums_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k buy signals with the largest yield premium."""
    return leaderboards.top_yield_premiums(landed_models(spark, data_dir).buy_signals, k)


def largest_sectors_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sectors with the most companies."""
    return leaderboards.largest_sectors(landed_models(spark, data_dir).sector_summary, k)


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year returns after a year-end signal, against the companies without one."""
    m = landed_models(spark, data_dir)
    return evaluation.signal_backtest(m.yield_history, m.year_end_prices, m.universe, m.as_of)


def reconcile_vendor_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's yield and 52-week range against the landed prices and dividends."""
    m = landed_models(spark, data_dir)
    return evaluation.reconcile_vendor_figures(m.conform_fundamentals, m.clean_prices, m.clean_dividends, m.as_of)


def dividend_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected next ex-dates and amounts, and overdue payments."""
    m = landed_models(spark, data_dir)
    return watch.dividend_calendar(m.clean_dividends, m.universe, m.as_of)


def price_drawdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest and the current fall of each company's price below its high."""
    m = landed_models(spark, data_dir)
    return watch.price_drawdowns(m.clean_prices, m.universe)


def dividend_cut_risk_job(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How likely each company's dividend total falls, this year and in the five before.

    Also stores the ``signs`` it learns from, the ``estimates`` and, as ``quality``, how well those of each past
    year did against a constant guess, in the work folder under ``cut_risk``.
    """
    m = landed_models(spark, data_dir, as_of)
    target = default_out_dir(spark, data_dir, "cut_risk")
    signs = write_table(cut_risk.payment_signs(m.clean_dividends, m.universe), f"{target}/signs")
    estimates = write_table(cut_risk.dividend_cut_risk(signs, as_of), f"{target}/estimates")
    write_table(cut_risk.judge_cut_risk(estimates, signs, as_of), f"{target}/quality")
    return estimates
