"""Physical-plan checks and properties that must hold for any input."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equity_income import schemas
from equity_income.operators import replay, watch
from equity_income.operators.metrics import dividend_cagr
from equity_income.operators.reports import relative_valuation
from equity_income.plans import analytics, checks, landing
from equity_income.plans.models import Models
from equity_income.sources import history
from equity_income.sources.tables import read_landed


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    analytics.clean_prices_job,
    analytics.year_end_prices_job,
    analytics.yield_history_job,
    analytics.company_overview_job,
    analytics.buy_signals_job,
    analytics.dividend_growth_job,
    analytics.relative_valuation_job,
    analytics.sector_summary_job,
    analytics.top_yield_premiums_job,
    checks.run_data_tests_job,
    checks.null_violations_job,
    landing.normalize_price_feed_job,
    landing.flatten_fundamentals_job,
    landing.refresh_raw_prices_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_price_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(analytics.clean_prices_job(spark, sf001))
    assert "GreaterThan(close,0.0)" in plan
    assert "ReadSchema: struct<ticker:string,bar_time:timestamp,open:double,high:double,low:double,close:double,volume:bigint>" in plan


def test_history_bound_reaches_the_scan(spark, sf001):
    plan = plan_text(landing.normalize_price_feed_job(spark, sf001))
    assert "GreaterThanOrEqual(bar_time,2016-09-15" in plan


def test_year_end_prices_read_only_needed_columns(spark, sf001):
    plan = plan_text(analytics.year_end_prices_job(spark, sf001))
    assert "ReadSchema: struct<ticker:string,bar_time:timestamp,close:double>" in plan
    # Combined on the map side: a hot ticker sends one partial row per task.
    assert "partial_max" in plan


@pytest.mark.parametrize("job", [analytics.buy_signals_job, analytics.company_overview_job], ids=lambda j: j.__name__)
def test_reports_scan_the_price_history_once(spark, sf001, job):
    report = job(spark, sf001)
    report.collect()
    executed = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in executed.splitlines() if "FileScan" in line and "price_feed" in line]
    assert len(scans) == 1


def test_valuation_is_ordered_by_the_unrounded_multiple(spark):
    # Multiples that round alike; the companies are made up for the test.
    rows = [("A", "Energy", 10.004), ("B", "Energy", 10.001), ("C", "Energy", None), ("D", None, 1.0), ("E", "Energy", 10.003), ("F", "Basic", 50.0)]
    given_columns = {"ticker", "sector", "trailing_pe"}
    other = [f.name for f in schemas.CONFORMED_FUNDAMENTALS if f.name not in given_columns]
    companies = spark.createDataFrame(rows, "ticker string, sector string, trailing_pe double").select(
        "*", *[F.lit(None).cast(schemas.CONFORMED_FUNDAMENTALS[c].dataType).alias(c) for c in other]
    )
    assert [r.ticker for r in relative_valuation(companies, ordered=True).collect()] == ["F", "B", "E", "A", "C", "D"]


def test_rule_report_leaves_nothing_cached(spark, sf001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert checks.run_data_tests_job(spark, sf001).count() == 46
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def _bag(df):
    """Rows in a fixed order, doubles at 9 significant digits: sums of doubles may
    differ in the last bit when the rows arrive in another order."""

    def norm(v):
        return float(f"{v:.9g}") if isinstance(v, float) else v

    return sorted(tuple(norm(v) for v in r) for r in df.fillna(-1.0).fillna("").collect())


def test_partitioning_and_order_change_nothing(spark, odd):
    def models(shuffled: bool) -> Models:
        def read(name):
            df = read_landed(spark, odd, name)
            return df.repartition(7, F.rand(5)) if shuffled else df

        return Models(read("securities"), read("price_feed"), read("dividend_feed"), read("fundamentals"))

    plain, mixed = models(False), models(True)
    for name in ("buy_signals", "company_overview", "dividend_growth", "sector_summary", "yield_history"):
        assert _bag(plain.model(name)) == _bag(mixed.model(name)), name


def test_signals_are_companies_and_sectors_add_up(spark, sf001):
    overview = analytics.company_overview_job(spark, sf001)
    signals = analytics.buy_signals_job(spark, sf001)
    tickers = {r.ticker for r in overview.select("ticker").collect()}
    assert {r.ticker for r in signals.select("ticker").collect()} <= tickers
    total = analytics.sector_summary_job(spark, sf001).agg(F.sum("company_count")).first()[0]
    assert total == len(tickers)


@settings(max_examples=15, deadline=None)
@given(rate=st.floats(min_value=-0.5, max_value=1.0), base=st.floats(min_value=0.01, max_value=50.0))
def test_geometric_growth_returns_its_rate(spark, rate, base):
    rows = [("T", y, base * (1 + rate) ** (y - 2015), 4, None, None) for y in range(2015, 2026)]
    annual = spark.createDataFrame(rows, schemas.ANNUAL_DIVIDENDS)
    r = dividend_cagr(annual, dt.date(2026, 9, 15)).first()
    assert r.dividend_cagr_5y == pytest.approx(rate, abs=1e-6)
    assert r.dividend_cagr_10y == pytest.approx(rate, abs=1e-6)


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def test_a_hot_group_of_copies_is_split_across_tasks(spark):
    # Made-up feed for the test: a third of all rows are copies of one bar.
    n = 120_000
    hot = F.col("id") % 3 == 0
    feed = spark.range(n).select(
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 500).cast("string"))).alias("ticker"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.when(hot, F.lit(0)).otherwise(F.col("id")) * 60).alias("bar_time"),
        *[(F.col("id") % 7).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1).cast("long").alias("volume"),
        F.lit(0.0).alias("dividends"),
        F.lit(0.0).alias("stock_splits"),
        F.lit(1).cast("long").alias("run_id"),
        F.timestamp_seconds(F.lit(1_700_000_000)).alias("landed_at"),
    )
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        merged = history.refresh_raw_prices(feed)
        assert merged.count() == n
        merged.collect()
        plan = plan_text(merged)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_replayed_days_are_spread_before_they_are_grouped(spark, sf0001):
    """Spans become many rows that compress well; dealt by number, adaptive execution can't merge them into a few large tasks."""
    prices, dividends = (read_landed(spark, sf0001, n) for n in ("price_feed", "dividend_feed"))
    first, last = dt.date(2026, 9, 1), dt.date(2026, 9, 15)
    days = spark.range(15).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))
    plan = plan_text(replay.figures_on_days(prices, dividends, days, first, last))
    assert re.search(r"hashpartitioning\(ticker#\d+, run_date#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"hashpartitioning\(ticker#\d+, run_date#\d+, year#\d+", plan)


def test_states_of_a_ticker_are_spread_before_they_are_ordered(spark):
    states = spark.createDataFrame([("A", dt.date(2026, 9, 1), True, 1.0)], "ticker string, run_date date, signalled boolean, yield_premium_pct double")
    assert re.search(r"hashpartitioning\(ticker#\d+, \d+\), REPARTITION_BY_NUM", plan_text(replay.signal_changes(states)))


def test_price_days_of_a_ticker_are_spread_before_they_are_ordered(spark, sf0001):
    plan = plan_text(watch.missing_price_days(read_landed(spark, sf0001, "price_feed"), read_landed(spark, sf0001, "securities")))
    assert re.search(r"hashpartitioning\(ticker#\d+, \d+\), REPARTITION_BY_NUM", plan)
