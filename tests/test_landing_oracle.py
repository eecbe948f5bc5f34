"""Landing jobs against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from equity_income.plans import landing as l
from tests.oracle import assert_same_rows

CASES = {
    "normalize_price_feed": (l.normalize_price_feed_job, l.NORMALIZE_PRICE_FEED_SQL),
    "normalize_dividend_feed": (l.normalize_dividend_feed_job, l.NORMALIZE_DIVIDEND_FEED_SQL),
    "flatten_fundamentals": (l.flatten_fundamentals_job, l.FLATTEN_FUNDAMENTALS_SQL),
    "latest_fundamentals_snapshot": (l.latest_fundamentals_snapshot_job, l.LATEST_FUNDAMENTALS_SNAPSHOT_SQL),
    "quarantine_failed_tickers": (l.quarantine_failed_tickers_job, l.QUARANTINE_FAILED_TICKERS_SQL),
    "refresh_raw_prices": (l.refresh_raw_prices_job, l.REFRESH_RAW_PRICES_SQL),
    "refresh_raw_dividends": (l.refresh_raw_dividends_job, l.REFRESH_RAW_DIVIDENDS_SQL),
    "land_vendor_feeds": (l.land_vendor_feeds_job, l.LAND_VENDOR_FEEDS_SQL),
    "dry_run_first_three": (l.dry_run_first_three_job, l.DRY_RUN_FIRST_THREE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_incremental_landing_equals_full_rebuild(spark, odd, scratch):
    landed = l.Landed.read(spark, odd)
    day = dt.date(2026, 9, 15)
    history_dir = os.path.join(scratch, "history")
    l.seed_histories(spark, landed, history_dir, day)
    full = l.land(spark, landed, os.path.join(scratch, "full"), day)
    incremental = l.land(spark, landed, os.path.join(scratch, "incremental"), day, l.raw_tables_from_history(spark, landed, history_dir, day))
    assert bag(full) == bag(incremental)
    for name in ("prices", "dividends", "fundamentals"):
        a = l.read_raw_tables(spark, os.path.join(scratch, "full"))[name]
        b = l.read_raw_tables(spark, os.path.join(scratch, "incremental"))[name]
        assert bag(a) == bag(b), name
    again = l.land(spark, landed, os.path.join(scratch, "again"), day, l.raw_tables_from_history(spark, landed, history_dir, day))
    assert bag(again) == bag(full)


def bag(df) -> Counter:
    """Rows as a multiset."""
    return Counter(tuple(r) for r in df.collect())


def test_a_run_without_prices_writes_nothing(spark, sf0001, scratch):
    landed = l.Landed.read(spark, sf0001)
    landed.price_feed = landed.price_feed.filter("false")
    out = os.path.join(scratch, "raw")
    with pytest.raises(l.NoPricesLanded):
        l.land(spark, landed, out, dt.date(2026, 9, 15))
    assert not os.path.exists(out)


def test_an_empty_dividend_feed_is_not_a_failure(spark, sf0001, scratch):
    landed = l.Landed.read(spark, sf0001)
    landed.dividend_feed = landed.dividend_feed.filter("false")
    audit = l.land(spark, landed, os.path.join(scratch, "raw"), dt.date(2026, 9, 15))
    rows = audit.collect()
    assert rows and all(r.dividend_rows == 0 for r in rows)
    failed = {r.ticker for r in l.ingest.failed_tickers(landed.fetch_failures, dt.date(2026, 9, 15)).collect()}
    assert {r.ticker for r in rows if r.failed} == failed & {r.ticker for r in rows}
