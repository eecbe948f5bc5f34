"""Replayed run days against single daily runs, tables that grow run by run, and published tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from equity_income.functions import utc_day_start
from equity_income.operators import versions
from equity_income.plans import backfill, landing, publish
from equity_income.plans.models import Models, landed_models
from equity_income.sources.tables import read_landed
from tests.plain import alike


def known_by(landed, day):
    """Only what had landed before the end of ``day``."""
    end = utc_day_start(day + dt.timedelta(days=1))
    cut = {"price_feed": "landed_at", "dividend_feed": "landed_at", "vendor_payloads": "fetched_at", "fetch_failures": "failed_at"}
    return dataclasses.replace(landed, **{name: getattr(landed, name).where(F.col(column) < end) for name, column in cut.items()})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replayed_days_equal_single_runs(spark, request, folder):
    landed = backfill.read_archive(spark, request.getfixturevalue(folder))
    got = backfill.replay_signals(landed).cache()
    for day in (dt.date(2024, 2, 29), dt.date(2025, 1, 3), dt.date(2026, 9, 15)):
        raw = landing.raw_tables(landed, day)
        want = Models(landed.securities, raw.prices, raw.dividends, raw.fundamentals, as_of=day).buy_signals.select(*got.columns[1:]).distinct()
        assert alike(got.where(F.col("run_date") == day).drop("run_date").collect(), want.collect(), 0.01) > 0
    got.unpersist()


def test_signals_and_alerts_grow_day_by_day(spark, sf0001, scratch):
    landed = backfill.read_archive(spark, sf0001)
    signals, alerts = os.path.join(scratch, "signals"), os.path.join(scratch, "alerts")
    for day in (dt.date(2024, 3, 1), dt.date(2025, 6, 30), dt.date(2025, 6, 30), dt.date(2026, 9, 15)):
        known = known_by(landed, day)
        grown = backfill.extend_signals(known, signals), backfill.extend_alerts(known, alerts)
    alike(grown[0].collect(), backfill.replay_signals(landed).collect(), 0)
    assert alike(grown[1].collect(), backfill.signal_alerts(landed).collect(), 0) > 0


def test_alerts_follow_the_known_states(spark, sf001):
    landed, want, on = backfill.read_archive(spark, sf001), [], {}
    for r in sorted(backfill.replayed_states(landed).collect(), key=lambda r: r.run_date):
        if r.signalled is True and r.ticker not in on:
            on[r.ticker] = r.run_date
            want.append((r.run_date, r.ticker, "new", r.run_date, r.yield_premium_pct))
        elif r.signalled is False and r.ticker in on:
            want.append((r.run_date, r.ticker, "ended", on.pop(r.ticker), None))
    assert alike(backfill.signal_alerts(landed).collect(), want, 0) > 0


def test_no_run_day_gives_no_signal(spark, sf0001):
    landed = backfill.read_archive(spark, sf0001)
    empty = dataclasses.replace(landed, vendor_payloads=landed.vendor_payloads.limit(0))
    assert backfill.replay_signals(empty).count() == backfill.signal_alerts(empty).count() == 0


def test_company_history_grows_run_by_run(spark, sf0001):
    values = versions.tracked_values(read_landed(spark, sf0001, "payload_archive")).cache()
    cuts = [utc_day_start(dt.date(*d)) for d in ((2024, 1, 1), (2024, 9, 1), (2025, 12, 24), (2026, 12, 31))]
    history = versions.company_versions(values.where(F.col("valid_from") < cuts[0]))
    for start, end in zip(cuts, cuts[1:]):
        history = versions.add_runs(history, values.where((F.col("valid_from") >= start) & (F.col("valid_from") < end)))
    assert alike(history.collect(), versions.company_versions(values).collect(), 0) > 0
    values.unpersist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_tables_are_found_by_name_and_numbered_in_order(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    models = landed_models(spark, data_dir)
    listed = publish.publish_reports(spark, models, scratch).collect()
    later = spark.newSession()
    publish.open_reports(later, scratch)

    def last(value):
        return (value is None, value)

    fundamentals = [(r.ticker, r.sector, r.trailing_pe) for r in models.conform_fundamentals.collect()]
    for name in publish.PUBLISHED:
        stored = later.sql(f"select * from {name}").collect()
        rows = sorted((r for r in listed if r.report == name), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(stored) + 1))
        if name in ("annual_dividends", "yield_history"):
            want = sorted((r.ticker, None, r.dividend_year) for r in stored)
        elif name == "company_overview":
            want = [(r.ticker, r.sector, None) for r in sorted(stored, key=lambda r: (last(r.sector), r.ticker))]
        elif name == "relative_valuation":
            want = [(t, s, None) for t, s, _ in sorted(fundamentals, key=lambda r: (last(r[1]), last(r[2]), r[0]))]
        elif name == "sector_summary":
            want = [(None, r.sector, None) for r in sorted(stored, key=lambda r: (-r.company_count, last(r.sector)))]
        else:
            value = "yield_premium_pct" if name == "buy_signals" else "cagr_5y_pct"
            want = [(r.ticker, r.sector, None) for r in sorted(stored, key=lambda r: (last(None if r[value] is None else -r[value]), r.ticker, last(r.sector)))]
        assert [(r.ticker, r.sector, r.dividend_year) for r in rows] == want, name
