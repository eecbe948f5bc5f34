"""Models, rule reports and evaluations against plain Python, on regular and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from equity_income.operators.quality import ACCEPTED_SECTORS
from equity_income.plans import analytics, checks, landing
from tests.plain import AS_OF, Plain, alike, half_away, usable

UTC = dt.timezone.utc


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    return folder, Plain(folder)


def test_clean_rows(spark, tables):
    folder, plain = tables
    alike(analytics.clean_prices_job(spark, folder).collect(), plain.prices())
    alike(analytics.clean_dividends_job(spark, folder).collect(), plain.dividends())


def test_conformed_snapshot(spark, tables):
    folder, plain = tables
    got = analytics.conform_fundamentals_job(spark, folder)
    shown = ["ticker", "company_name", "sector", "industry", "consecutive_years", "trailing_pe", "ev_to_ebitda", "current_dividend_yield", "payout_ratio", "annual_dividend_rate"]
    want = [
        (
            f["ticker"], s["company_name"] if f["long_name"] is None else f["long_name"], s["sector"], f["industry"], s["consecutive_years"], f["trailing_pe"],
            f["enterprise_to_ebitda"], None if f["dividend_yield"] is None else f["dividend_yield"] / 100, f["payout_ratio"], f["dividend_rate"],
        )
        for f, s in plain.fundamentals()
    ]
    alike(got.select(*shown).collect(), want, 0)
    assert Counter(r.sector for r in got.collect() if r.sector is not None and r.sector not in ACCEPTED_SECTORS) == {r.sector: r.rows for r in checks.unknown_sectors_job(spark, folder).collect()}
    outside = [f["ticker"] for f, _ in plain.fundamentals() if f["payout_ratio"] is not None and not 0 <= f["payout_ratio"] <= 2]
    assert sorted(r.ticker for r in checks.payout_out_of_range_job(spark, folder).collect()) == sorted(outside)
    negative = [f["ticker"] for f, _ in plain.fundamentals() if f["dividend_yield"] is not None and f["dividend_yield"] < 0]
    assert sorted(r.ticker for r in checks.negative_values_job(spark, folder).collect()) == sorted(negative)


def test_yearly_models(spark, tables):
    folder, plain = tables
    alike(analytics.annual_dividends_job(spark, folder).collect(), plain.annual(), 0.01)
    alike(analytics.complete_year_dividends_job(spark, folder).collect(), [r for r in plain.annual() if r[1] < AS_OF.year], 0.01)
    alike(analytics.dividend_cagr_job(spark, folder).collect(), plain.cagr())
    ends = plain.year_ends()
    alike(analytics.year_end_prices_job(spark, folder).collect(), [(*k, *v) for k, v in ends.items()], 0)
    latest = {ticker: ends[ticker, year] for ticker, year in sorted(ends)}
    alike(analytics.latest_prices_job(spark, folder).collect(), [(t, *v) for t, v in latest.items()], 0)
    alike(analytics.yield_history_job(spark, folder).collect(), plain.yields())


def test_signal_history(spark, tables):
    folder, plain = tables
    want, seen = [], defaultdict(list)
    for ticker, year, _, _, value, _ in plain.yields():
        past = half_away(mean(seen[ticker][-5:]), 6) if seen[ticker] else None
        want.append((ticker, year, value, past, None if past is None else value > past))
        seen[ticker].append(value)
    alike(analytics.signal_history_job(spark, folder).collect(), want)


def test_signal_backtest(spark, tables):
    folder, plain = tables
    ends, groups, mine = plain.year_ends(), defaultdict(lambda: ([], [])), plain.tickers()
    for ticker, year, _, price, value, average in plain.yields():
        if ticker in mine and (ticker, year + 1) in ends and year + 1 < AS_OF.year:
            groups[year][0 if value > average else 1].append((ends[ticker, year + 1][1] / price - 1) * 100)
    want = []
    for year, (with_signal, without) in groups.items():
        a, b = (mean(g) if g else None for g in (with_signal, without))
        want.append((year, len(with_signal), len(without), a, b, None if a is None or b is None else a - b))
    alike(analytics.signal_backtest_job(spark, folder).collect(), want, 1e-9)


def test_vendor_figures(spark, tables):
    folder, plain = tables
    start = AS_OF - dt.timedelta(days=363)
    prices, paid = defaultdict(list), defaultdict(float)
    for row in plain.prices():
        if start <= row[1] <= AS_OF:
            prices[row[0]].append(row)
    for ticker, day, amount in plain.dividends():
        if start <= day <= AS_OF:
            paid[ticker] += amount
    want = []
    for f, _ in plain.fundamentals():
        rows = prices[f["ticker"]]
        close = max((r[1], r[5]) for r in rows)[1] if rows else None
        found = {
            "current_dividend_yield": (None if f["dividend_yield"] is None else f["dividend_yield"] / 100, paid[f["ticker"]] / close if rows else None),
            "fifty_two_week_high": (f["fifty_two_week_high"], max((r[3] for r in rows if r[3] is not None), default=None)),
            "fifty_two_week_low": (f["fifty_two_week_low"], min((r[4] for r in rows if r[4] is not None), default=None)),
        }
        for measure, (vendor, feed) in found.items():
            want.append((f["ticker"], measure, vendor, feed, None if vendor is None or not feed else (vendor / feed - 1) * 100))
    alike(analytics.reconcile_vendor_figures_job(spark, folder).collect(), want, 1e-9)


def test_dividend_calendar(spark, tables):
    folder, plain = tables
    paid, mine = defaultdict(dict), plain.tickers()
    for ticker, day, amount in plain.dividends():
        if ticker in mine and day <= AS_OF:
            paid[ticker][day] = max(amount, paid[ticker].get(day, 0))
    want = []
    for ticker, amounts in paid.items():
        days = sorted(amounts)
        distances = [(b - a).days for a, b in zip(days, days[1:])][-5:]
        interval = float(median(distances)) if distances else None
        expected = days[-1] + dt.timedelta(days=int(interval)) if distances else None
        want.append((ticker, days[-1], interval, expected, median([amounts[d] for d in days[-5:]]), None if expected is None else max(0, (AS_OF - expected).days)))
    alike(analytics.dividend_calendar_job(spark, folder).collect(), want, 1e-9)


def test_price_drawdowns(spark, tables):
    folder, plain = tables
    closes, mine = defaultdict(dict), plain.tickers()
    for ticker, day, _, _, _, close, _ in plain.prices():
        if ticker in mine:
            closes[ticker][day] = max(close, closes[ticker].get(day, 0))
    want = []
    for ticker, by_day in closes.items():
        days, high, falls = sorted(by_day), 0, []
        for day in days:
            high = max(high, by_day[day])
            falls.append((by_day[day] / high - 1, day))
        worst, trough = min(falls)
        peak = recovery = None
        if worst < 0:
            top = max(by_day[d] for d in days if d <= trough)
            peak = max(d for d in days if d < trough and by_day[d] == top)
            recovery = min((d for d in days if d > trough and by_day[d] >= top), default=None)
        want.append((ticker, worst * 100, peak, trough if worst < 0 else None, recovery, falls[-1][0] * 100))
    alike(analytics.price_drawdowns_job(spark, folder).collect(), want, 1e-9)


def test_missing_price_days(spark, tables):
    folder, plain = tables
    def exchange(ticker):
        return ticker[ticker.rindex("."):] if "." in ticker else ""

    priced, landed = defaultdict(set), defaultdict(set)
    for ticker, day, *_ in plain.prices():
        priced[ticker].add(day)
    for r in plain.table("price_feed"):
        landed[r["ticker"]].add(r["bar_time"].astimezone(UTC).date())
    mine = plain.tickers()
    traded = [t for t in mine if priced[t]]
    calendars = defaultdict(list)
    for name in {exchange(t) for t in traded}:
        members = [(min(priced[t]), priced[t]) for t in traded if exchange(t) == name]
        for day in sorted(set().union(*(days for _, days in members))):
            if 2 * sum(day in days for _, days in members) >= sum(first <= day for first, _ in members):
                calendars[name].append(day)
    want = [(t, None, None, None, None) for t in mine if not priced[t]]
    for ticker in traded:
        series = []
        for day in [d for d in calendars[exchange(ticker)] if d > min(priced[ticker])] + [None]:
            if day is not None and day not in priced[ticker]:
                series.append(day)
            elif series:
                want.append((ticker, series[0], series[-1], len(series), sum(d in landed[ticker] for d in series)))
                series = []
    alike(landing.plan_refetch_job(spark, folder).collect(), want, 0)


def test_unusable_rows(spark, tables):
    folder, plain = tables
    mine, found, usable_rows = plain.tickers(), defaultdict(list), Counter()
    for feed, table, time, value in (("prices", "price_feed", "bar_time", "close"), ("dividends", "dividend_feed", "Date", "Dividends")):
        for r in plain.table(table):
            ticker = r["ticker"]
            near = sorted(t for t in mine if t.strip().lower() == ticker.strip().lower())
            if ticker in mine and usable(r[value]):
                usable_rows[feed] += 1
                continue
            reason = "unknown_ticker" if not near else "misspelt_ticker" if ticker not in mine else "bad_value"
            found[feed, ticker, reason, ticker if ticker in mine else near[0] if near else None].append(r[time].astimezone(UTC).date())
    got = landing.quarantine_unusable_rows_job(spark, folder).select("feed", "ticker", "reason", "universe_ticker", "row_count", "first_date", "last_date").collect()
    alike(got, [(*k, len(days), min(days), max(days)) for k, days in found.items()], 0)
    assert sum(r.row_count for r in got if r.feed == "prices") + usable_rows["prices"] == len(plain.table("price_feed"))


def test_company_versions(spark, tables):
    folder, plain = tables
    mine, by_ticker, want = plain.tickers(), defaultdict(list), []
    for r in plain.table("payload_archive"):
        if r["ticker"] in mine:
            by_ticker[r["ticker"]].append((r["fetched_at"], r["run_id"], r["payload"]))
    for ticker, payloads in by_ticker.items():
        known, versions = [None, None, None], []
        for fetched, run, text in sorted(payloads):
            told = plain.payload(text)
            now = [old if told.get(k) is None else told[k] for k, old in zip(("longName", "industry", "dividendRate"), known)]
            if not versions or now != known:
                versions.append((run, fetched.replace(tzinfo=None), now))
            known = now
        for i, (run, start, values) in enumerate(versions):
            want.append((ticker, run, start, versions[i + 1][1] if i + 1 < len(versions) else None, values[0], values[1], None if values[2] is None else float(values[2])))
    alike(landing.fundamentals_history_job(spark, folder).collect(), want, 0)
