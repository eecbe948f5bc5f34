"""A small hand-computed example through every model, and the edge cases of the definitions.

All tickers, names and values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equity_income import schemas
from equity_income.functions import round_half_away, utc_date
from equity_income.operators import metrics, quality
from equity_income.operators.reports import recent_growth_stats, yield_percentile
from equity_income.plans.models import Models
from equity_income.sources import feeds

UTC = dt.timezone.utc
AS_OF = dt.date(2026, 5, 9)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def universe(spark):
    rows = [
        ("AAA", "Alpha Co", "Industrials", 30),
        ("BBB", "Beta Co", "Industrials", 41),
        ("CCC", "Gamma Co", "Energy", 25),
        ("DDD", "Delta Co", "Energy", 50),
    ]
    return spark.createDataFrame(rows, schemas.SECURITIES)


def snapshot(spark):
    def row(ticker, name, dividend_yield, pe, payout, high):
        values = dict.fromkeys(schemas.RAW_FUNDAMENTALS.fieldNames())
        values.update(
            ticker=ticker,
            long_name=name,
            dividend_yield=dividend_yield,
            trailing_pe=pe,
            payout_ratio=payout,
            fifty_two_week_high=high,
            currency="USD",
            extracted_at=dt.datetime(2026, 5, 9),
        )
        return tuple(values[f] for f in schemas.RAW_FUNDAMENTALS.fieldNames())

    rows = [
        row("AAA", "Alpha Corp", 4.0, 10.0, 0.5, 125.0),
        row("BBB", None, 2.0, 30.0, 2.5, 0.0),
        row("CCC", "Gamma Corp", None, None, None, None),
        row("ZZZ", "Zeta Corp", 1.0, 5.0, 0.1, 10.0),
    ]
    return spark.createDataFrame(rows, schemas.RAW_FUNDAMENTALS)


def dividend_feed(spark):
    rows = [
        ("AAA", "2015-06-01", 0.25),
        ("AAA", "2020-06-01", 1.0),
        ("AAA", "2024-06-01", 1.6),
        ("AAA", "2025-03-01", 1.0),
        ("AAA", "2025-09-01", 1.0),
        ("AAA", "2026-03-01", 0.5),
        ("AAA", "2026-04-01", 0.0),
        ("BBB", "2025-06-01", 1.0),
        ("BBB", "2025-07-01", None),
    ]
    data = [(t, day(d), a, 1, day("2026-05-09")) for t, d, a in rows]
    return spark.createDataFrame(data, schemas.DIVIDEND_FEED)


def price_feed(spark):
    rows = [
        ("AAA", "2020-12-31", 50.0),
        ("AAA", "2024-12-31", 64.0),
        ("AAA", "2025-12-30", 70.0),
        ("AAA", "2025-12-31", 80.0),
        ("AAA", "2026-05-07", 100.0),
        ("AAA", "2026-05-08", 0.0),
        ("BBB", "2025-12-31", 50.0),
    ]
    data = [(t, day(d), c, c, c, c, 1000, 0.0, 0.0, 1, day("2026-05-09")) for t, d, c in rows]
    return spark.createDataFrame(data, schemas.PRICE_FEED)


@pytest.fixture(scope="module")
def models(spark):
    return Models(universe(spark), price_feed(spark), dividend_feed(spark), snapshot(spark), as_of=AS_OF)


def by_ticker(df):
    return {r.ticker: r for r in df.collect()}


def test_conformed_snapshot(models):
    rows = by_ticker(models.conform_fundamentals)
    assert set(rows) == {"AAA", "BBB", "CCC"}
    assert rows["BBB"].company_name == "Beta Co"
    assert rows["AAA"].current_dividend_yield == pytest.approx(0.04)
    assert rows["AAA"].sector == "Industrials" and rows["CCC"].consecutive_years == 25


def test_annual_dividends_and_yields(models):
    annual = {(r.ticker, r.dividend_year): r for r in models.annual_dividends.collect()}
    assert [(annual[("AAA", y)].annual_dividend, annual[("AAA", y)].payment_count, annual[("AAA", y)].yoy_growth_pct) for y in (2015, 2020, 2024, 2025, 2026)] == [
        (0.25, 1, None),
        (1.0, 1, 300.0),
        (1.6, 1, 60.0),
        (2.0, 2, 25.0),
        (0.5, 1, -75.0),
    ]
    assert annual[("BBB", 2025)].payment_count == 1 and annual[("BBB", 2025)].yoy_growth_pct is None
    yields = {(r.ticker, r.dividend_year): (r.year_end_price, r.dividend_yield, r.yield_5y_rolling_avg) for r in models.yield_history.collect()}
    assert yields == {
        ("AAA", 2020): (50.0, 0.02, 0.02),
        ("AAA", 2024): (64.0, 0.025, 0.0225),
        ("AAA", 2025): (80.0, 0.025, 0.023333),
        ("AAA", 2026): (100.0, 0.005, 0.01875),
        ("BBB", 2025): (50.0, 0.02, 0.02),
    }


def test_cagr(models):
    rows = by_ticker(models.dividend_cagr)
    assert (rows["AAA"].dividend_cagr_5y, rows["AAA"].dividend_cagr_10y) == (0.148698, 0.231144)
    assert rows["BBB"].annual_dividend_current == 1.0
    assert rows["BBB"].dividend_cagr_5y is None and rows["BBB"].dividend_cagr_10y is None
    assert "CCC" not in rows


def test_overview(models):
    rows = by_ticker(models.company_overview)
    assert (rows["AAA"].current_price, rows["AAA"].price_as_of, rows["AAA"].pct_off_52w_high) == (100.0, dt.date(2026, 5, 7), -0.2)
    assert rows["BBB"].pct_off_52w_high is None
    assert rows["CCC"].current_price is None


def test_signals(models):
    rows = by_ticker(models.buy_signals)
    assert set(rows) == {"AAA"}
    a = rows["AAA"]
    assert (a.current_yield_pct, a.yield_5y_avg_pct, a.yield_premium_pct, a.cagr_5y_pct, a.annual_dividend) == (4.0, 1.875, 113.33, 14.87, 2.0)


def test_growth(models):
    rows = by_ticker(models.dividend_growth)
    a = rows["AAA"]
    assert (a.annual_dividend_current, a.ref_year, a.avg_yoy_5y_pct, a.min_yoy_5y_pct, a.max_yoy_5y_pct, a.years_positive_growth) == (0.5, 2026, 77.5, -75.0, 300.0, 3)
    b = rows["BBB"]
    assert (b.avg_yoy_5y_pct, b.min_yoy_5y_pct, b.max_yoy_5y_pct, b.years_positive_growth) == (None, None, None, None)


def test_valuation(models):
    rows = by_ticker(models.relative_valuation)
    assert rows["AAA"].sector_median_pe == 20.0
    assert (rows["AAA"].pe_vs_sector_pct, rows["AAA"].below_sector_median_pe) == (-0.5, True)
    assert (rows["BBB"].pe_vs_sector_pct, rows["BBB"].below_sector_median_pe) == (0.5, False)
    assert (rows["CCC"].pe_vs_sector_pct, rows["CCC"].below_sector_median_pe) == (None, None)


def test_sectors(models):
    rows = {r.sector: r for r in models.sector_summary.collect()}
    i = rows["Industrials"]
    assert (i.company_count, i.avg_consecutive_years, i.median_payout_ratio_pct, i.avg_yield_pct, i.avg_cagr_5y_pct, i.tickers) == (2, 35.5, 150.0, 3.0, 14.87, "AAA, BBB")
    assert rows["Energy"].company_count == 1


def test_payout_rule(models):
    out = quality.payout_out_of_range(models.conform_fundamentals).collect()
    assert [r.ticker for r in out] == ["BBB"]
    report = quality.run_rules(models.all_models())
    payout = report.filter(F.col("column_name") == "payout_ratio").first()
    assert (payout.failures, payout.status) == (1, "warn")


def test_only_five_latest_rows_count(spark):
    years = list(range(2015, 2022))
    annual_rows = [("T", y, float(2 ** (i + 1)), 1) for i, y in enumerate(years)]
    prices = [("T", day(f"{y}-12-31"), 100.0, 100.0, 100.0, 100.0, 1, 0.0, 0.0, 1, day("2022-01-01")) for y in years]
    divs = [("T", day(f"{y}-06-01"), a, 1, day("2022-01-01")) for _, y, a, _ in annual_rows]
    m = Models(
        spark.createDataFrame([("T", "T Co", "Energy", 30)], schemas.SECURITIES),
        spark.createDataFrame(prices, schemas.PRICE_FEED),
        spark.createDataFrame(divs, schemas.DIVIDEND_FEED),
        spark.createDataFrame([], schemas.RAW_FUNDAMENTALS),
        as_of=dt.date(2022, 3, 1),
    )
    last = {r.dividend_year: r.yield_5y_rolling_avg for r in m.yield_history.collect()}
    assert last[2021] == round((0.08 + 0.16 + 0.32 + 0.64 + 1.28) / 5, 6)
    s = recent_growth_stats(m.annual_dividends).first()
    assert (s.avg_yoy_5y_pct, s.years_positive_growth) == (100.0, 5)


def test_repeated_payment_and_tied_closes(spark):
    divs = [("T", day("2024-03-01"), 0.5, 1, day("2024-04-01"))] * 2
    prices = [
        ("T", day("2024-12-31"), 10.0, 10.0, 10.0, 10.0, 1, 0.0, 0.0, 1, day("2025-01-02")),
        ("T", day("2024-12-31"), 12.0, 12.0, 12.0, 12.0, 1, 0.0, 0.0, 2, day("2025-01-03")),
    ]
    m = Models(
        spark.createDataFrame([("T", "T Co", "Energy", 30)], schemas.SECURITIES),
        spark.createDataFrame(prices, schemas.PRICE_FEED),
        spark.createDataFrame(divs, schemas.DIVIDEND_FEED),
        spark.createDataFrame([], schemas.RAW_FUNDAMENTALS),
        as_of=dt.date(2025, 3, 1),
    )
    a = m.annual_dividends.first()
    assert (a.annual_dividend, a.payment_count) == (1.0, 2)
    assert m.latest_prices.first().current_price == 12.0
    assert m.year_end_prices.first().year_end_price == 12.0


def test_baseline_rounding_to_zero_gives_signal_without_premium(spark):
    divs = [("T", day("2024-03-01"), 1e-7, 1, day("2024-04-01"))]
    prices = [("T", day("2024-12-31"), 100.0, 100.0, 100.0, 100.0, 1, 0.0, 0.0, 1, day("2025-01-02"))]
    fund = dict.fromkeys(schemas.RAW_FUNDAMENTALS.fieldNames())
    fund.update(ticker="T", dividend_yield=1.0, currency="USD", extracted_at=dt.datetime(2025, 3, 1))
    m = Models(
        spark.createDataFrame([("T", "T Co", "Energy", 30)], schemas.SECURITIES),
        spark.createDataFrame(prices, schemas.PRICE_FEED),
        spark.createDataFrame(divs, schemas.DIVIDEND_FEED),
        spark.createDataFrame([tuple(fund[f] for f in schemas.RAW_FUNDAMENTALS.fieldNames())], schemas.RAW_FUNDAMENTALS),
        as_of=dt.date(2025, 3, 1),
    )
    s = m.buy_signals.collect()
    assert len(s) == 1 and s[0].yield_5y_avg_pct == 0.0 and s[0].yield_premium_pct is None


def test_zero_sector_median_gives_null_comparison(spark):
    rows = []
    for t, pe in (("A", 0.0), ("B", 0.0), ("C", 3.0)):
        fund = dict.fromkeys(schemas.RAW_FUNDAMENTALS.fieldNames())
        fund.update(ticker=t, trailing_pe=pe, extracted_at=dt.datetime(2025, 3, 1))
        rows.append(tuple(fund[f] for f in schemas.RAW_FUNDAMENTALS.fieldNames()))
    u = spark.createDataFrame([(t, t, "Energy", 30) for t in "ABC"], schemas.SECURITIES)
    m = Models(u, spark.createDataFrame([], schemas.PRICE_FEED), spark.createDataFrame([], schemas.DIVIDEND_FEED), spark.createDataFrame(rows, schemas.RAW_FUNDAMENTALS))
    out = by_ticker(m.relative_valuation)
    assert out["C"].sector_median_pe == 0.0
    assert out["C"].pe_vs_sector_pct is None and out["C"].below_sector_median_pe is None


def test_rounding_follows_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (-0.004,), (2.5,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got[:3] == [1.0, 0.28, 0.0]
    assert [r[0] for r in df.select(round_half_away("x", 0)).collect()][3:] == [3.0, -3.0]


def test_local_midnight_lands_on_the_utc_day(spark):
    tokyo = dt.datetime(2024, 1, 1, tzinfo=dt.timezone(dt.timedelta(hours=9)))
    new_york = dt.datetime(2024, 1, 1, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    df = spark.createDataFrame([(tokyo,), (new_york,)], "t timestamp")
    assert [r[0] for r in df.select(utc_date("t")).collect()] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [r[0] for r in df.select(utc_date("t")).collect()] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_currency_defaults_only_when_absent(spark):
    payloads = spark.createDataFrame(
        [
            ("A", "{}", 1, day("2026-01-01")),
            ("B", '{"currency": null}', 1, day("2026-01-01")),
            ("C", '{"currency": "EUR", "marketCap": 12, "longName": "Caf\\u00e9"}', 1, day("2026-01-01")),
            ("D", '{"Currency": "EUR", "longname": "x"}', 1, day("2026-01-01")),
        ],
        schemas.VENDOR_PAYLOADS,
    )
    u = spark.createDataFrame([(t, t, "Energy", 30) for t in "ABCD"], schemas.SECURITIES)
    rows = by_ticker(feeds.flatten_fundamentals(payloads, u))
    assert (rows["A"].currency, rows["B"].currency, rows["C"].currency) == ("USD", None, "EUR")
    assert rows["C"].market_cap == 12.0 and rows["C"].long_name == "Café"
    assert rows["D"].currency == "USD" and rows["D"].long_name is None


def test_payout_range_bounds(spark):
    rows = []
    for t, p in (("A", -0.1), ("B", 0.0), ("C", 2.0), ("D", 2.01), ("E", None)):
        fund = dict.fromkeys(schemas.CONFORMED_FUNDAMENTALS.fieldNames())
        fund.update(ticker=t, payout_ratio=p)
        rows.append(tuple(fund[f] for f in schemas.CONFORMED_FUNDAMENTALS.fieldNames()))
    df = spark.createDataFrame(rows, schemas.CONFORMED_FUNDAMENTALS)
    assert sorted(r.ticker for r in quality.payout_out_of_range(df).collect()) == ["A", "D"]


def test_observed_growth_streak_and_cuts(models):
    rows = by_ticker(models.observed_growth_streak)
    assert (rows["AAA"].observed_growth_years, rows["AAA"].first_year, rows["AAA"].through_year, rows["AAA"].consecutive_years) == (1, 2015, 2025, 30)
    assert rows["BBB"].observed_growth_years == 0
    assert rows["DDD"].observed_growth_years == 0  # in the universe, without dividends
    assert models.dividend_cuts.count() == 0


def test_a_small_cut_is_a_cut(spark):
    paid = spark.createDataFrame([("A", 2020, 100.0, 4), ("A", 2021, 99.996, 4), ("B", 2020, 0.3, 3), ("B", 2021, 0.1 + 0.2, 3)], schemas.ddl("ticker string, dividend_year bigint, annual_dividend double, payment_count bigint"))
    cuts = metrics.dividend_cuts(metrics.with_growth(paid), AS_OF).collect()
    assert [(r.ticker, r.dividend_year, r.cut_pct) for r in cuts] == [("A", 2021, 0.004)]


def test_a_repeated_snapshot_row_counts_its_years_once(spark):
    companies = spark.createDataFrame([("A", 0.05), ("A", 0.05)], "ticker string, current_dividend_yield double")
    years = spark.createDataFrame([("A", 0.01 * k) for k in (3, 4, 6)], "ticker string, dividend_yield double")
    (row,) = yield_percentile(companies, years).collect()
    assert (row.years_observed, row.years_below) == (3, 2)


def test_a_source_without_rows_is_an_error(spark):
    empty = spark.createDataFrame([], "bar_time timestamp")
    assert quality.source_freshness(empty, "bar_time", "prices", day("2026-05-09")).first().status == "error"


def test_signal_history(models):
    rows = {(r.ticker, r.dividend_year): (r.prior_mean_yield, r.above_prior_mean) for r in models.signal_history.collect()}
    assert rows[("AAA", 2020)] == (None, None)
    assert rows[("AAA", 2024)] == (0.02, True)
    assert rows[("AAA", 2025)] == (0.0225, True)
    assert rows[("AAA", 2026)] == (0.023333, False)


def test_yield_percentile(models):
    rows = by_ticker(models.yield_percentile)
    a = rows["AAA"]
    assert (a.current_yield_pct, a.years_observed, a.years_below, a.percentile_pct) == (4.0, 4, 4, 100.0)
    b = rows["BBB"]
    assert (b.years_observed, b.years_below, b.percentile_pct) == (1, 0, 0.0)
    assert "CCC" not in rows
