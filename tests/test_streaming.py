"""Streaming jobs: any arrival order and restarts give the batch result."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equity_income.operators import cleaning, metrics, series
from equity_income.plans.models import Models
from equity_income.sources import history
from equity_income.sources.tables import read_landed
from equity_income.streaming import jobs
from equity_income.streaming.upsert import compact, read_latest, write_batch
from equity_income import schemas
from tests.plain import Plain, alike


def _rows(df):
    """The rows of ``df`` as a multiset, so repeats count and NULLs compare."""
    return Counter(tuple(r) for r in df.collect())


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files of randomly mixed rows, so arrival order is arbitrary."""
    df.repartition(parts, F.rand(7)).write.parquet(folder)


def test_price_landing_in_batches_equals_full_refresh(spark, sf001, scratch):
    feed = read_landed(spark, sf001, "price_feed")
    src = os.path.join(scratch, "prices")
    _split(feed, src, 5)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    stream = jobs.read_feed_stream(spark, src, schemas.PRICE_FEED, max_files_per_trigger=1)
    jobs.land_prices(spark, stream, table, ckpt).awaitTermination()
    got = jobs.landed_prices(spark, table)
    assert _rows(got) == _rows(history.refresh_raw_prices(feed))


def test_dividend_landing_survives_a_restart(spark, odd, scratch):
    feed = read_landed(spark, odd, "dividend_feed")
    first, second = feed.randomSplit([0.5, 0.5], seed=3)
    src = os.path.join(scratch, "divs")
    first.write.parquet(src)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    jobs.land_dividends(spark, jobs.read_feed_stream(spark, src, schemas.DIVIDEND_FEED), table, ckpt).awaitTermination()
    second.write.mode("append").parquet(src)
    jobs.land_dividends(spark, jobs.read_feed_stream(spark, src, schemas.DIVIDEND_FEED), table, ckpt).awaitTermination()
    got = jobs.landed_dividends(spark, table)
    assert _rows(got) == _rows(history.refresh_raw_dividends(feed))


def test_replayed_batch_changes_nothing(spark, odd, scratch):
    feed = read_landed(spark, odd, "dividend_feed")
    table = os.path.join(scratch, "t")
    h = history.dividend_history(spark, table)
    a, b = feed.randomSplit([0.5, 0.5], seed=11)
    h.apply(a, 0)
    h.apply(b, 1)
    once = _rows(h.current())
    h.apply(b, 1)
    assert _rows(h.current()) == once == _rows(history.refresh_raw_dividends(feed))


def test_runs_applied_one_at_a_time_equal_a_full_rebuild(spark, sf0001, scratch):
    feed = read_landed(spark, sf0001, "price_feed")
    table = os.path.join(scratch, "t")
    h = history.price_history(spark, table)
    run_ids = [r.run_id for r in feed.select("run_id").distinct().orderBy("run_id").collect()]
    step = max(1, len(run_ids) // 4)
    for i in range(0, len(run_ids), step):
        chunk = run_ids[i : i + step]
        h.apply(feed.filter(F.col("run_id").isin(chunk)), chunk[-1])
    assert _rows(h.current()) == _rows(history.refresh_raw_prices(feed))


def test_latest_prices_stream_equals_batch(spark, odd, scratch):
    feed = read_landed(spark, odd, "price_feed")
    src = os.path.join(scratch, "prices")
    _split(feed, src, 4)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    stream = jobs.read_feed_stream(spark, src, schemas.PRICE_FEED, max_files_per_trigger=1)
    jobs.latest_prices(spark, stream, table, ckpt).awaitTermination()
    got = read_latest(spark, table, schemas.LATEST_PRICES, ["ticker"])
    want = series.latest_prices(series.year_end_prices(cleaning.clean_prices(feed)))
    assert _rows(got) == _rows(want)


def test_annual_dividends_stream_equals_batch(spark, odd, scratch):
    feed = read_landed(spark, odd, "dividend_feed")
    src = os.path.join(scratch, "divs")
    _split(feed, src, 4)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    stream = jobs.read_feed_stream(spark, src, schemas.DIVIDEND_FEED, max_files_per_trigger=1)
    jobs.annual_totals(spark, stream, table, ckpt).awaitTermination()
    got = jobs.annual_dividends_from_totals(spark, table)
    want = metrics.annual_dividends(cleaning.clean_dividends(feed))
    g = {(r.ticker, r.dividend_year): r for r in got.collect()}
    w = {(r.ticker, r.dividend_year): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k].payment_count == w[k].payment_count
        assert abs(g[k].annual_dividend - w[k].annual_dividend) < 1e-9
        assert (g[k].yoy_growth_pct is None) == (w[k].yoy_growth_pct is None)


def test_stream_jobs_on_the_landed_folder(spark, sf0001):
    prices = jobs.stream_price_landing_job(spark, sf0001)
    assert _rows(prices) == _rows(history.refresh_raw_prices(read_landed(spark, sf0001, "price_feed")))
    again = jobs.stream_price_landing_job(spark, sf0001)
    assert prices.count() == again.count()


def test_buy_signals_from_streamed_tables_equal_batch(spark, odd, scratch):
    prices = read_landed(spark, odd, "price_feed")
    dividends = read_landed(spark, odd, "dividend_feed")
    _split(prices, os.path.join(scratch, "p"), 4)
    _split(dividends, os.path.join(scratch, "d"), 3)
    ye, yc = os.path.join(scratch, "ye"), os.path.join(scratch, "yc")
    tt, tc = os.path.join(scratch, "tt"), os.path.join(scratch, "tc")
    jobs.year_end_prices(spark, jobs.read_feed_stream(spark, os.path.join(scratch, "p"), schemas.PRICE_FEED, max_files_per_trigger=1), ye, yc).awaitTermination()
    jobs.annual_totals(spark, jobs.read_feed_stream(spark, os.path.join(scratch, "d"), schemas.DIVIDEND_FEED, max_files_per_trigger=1), tt, tc).awaitTermination()
    fundamentals, universe = read_landed(spark, odd, "fundamentals"), read_landed(spark, odd, "securities")
    got = jobs.buy_signals_from_tables(spark, ye, tt, fundamentals, universe)
    want = Models(universe, prices, dividends, fundamentals).buy_signals
    assert _rounded(got) == _rounded(want)
    streamed_year_end = read_latest(spark, ye, schemas.YEAR_END_PRICES, ["ticker", "price_year"])
    assert _rows(streamed_year_end) == _rows(series.year_end_prices(cleaning.clean_prices(prices)))


def _rounded(df):
    """Rows as a multiset with doubles at 9 significant digits (sums follow arrival order)."""
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect())


def test_every_layout_of_the_feed_gives_the_batch_result(spark, sf0001, scratch):
    feed = read_landed(spark, sf0001, "dividend_feed")
    folder = os.path.join(scratch, "landed")
    whole = feed.withColumn("Dividends", F.ceil("Dividends"))  # stored as whole numbers
    whole.repartition(2).write.parquet(os.path.join(folder, "dividend_feed.parquet"))
    for place in (sf0001, f"file://{sf0001}", folder, f"file://{folder}"):
        want = history.refresh_raw_dividends(read_landed(spark, place, "dividend_feed"))
        got = jobs.stream_dividend_landing_job(spark, place)
        assert _rows(got) == _rows(want) and got.count() > 0


def test_a_write_that_stops_half_way_loses_nothing(spark, scratch):
    table, schema = os.path.join(scratch, "t"), schemas.ddl("ticker string, price double")
    write_batch(table, spark.createDataFrame([("A", 1.0), ("B", 2.0)], schema), 0)
    stops = spark.createDataFrame([("A", 3.0)], schema).withColumn("price", F.raise_error(F.lit("stopped")).cast("double"))
    try:
        write_batch(table, stops, 1)
    except Exception:
        pass
    assert _rows(read_latest(spark, table, schema, ["ticker"])) == Counter([("A", 1.0), ("B", 2.0)])
    write_batch(table, spark.createDataFrame([("A", 3.0)], schema), 1)
    assert _rows(read_latest(spark, table, schema, ["ticker"])) == Counter([("A", 3.0), ("B", 2.0)])
    compact(spark, table, schema, ["ticker"], table + "-new")
    assert _rows(read_latest(spark, table + "-new", schema, ["ticker"])) == Counter([("A", 3.0), ("B", 2.0)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrected_dividends_in_any_order_equal_a_plain_count(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    plain = Plain(data_dir)
    latest = {}
    for r in plain.table("dividend_feed") + plain.table("dividend_corrections"):
        landed, amounts = latest.get((r["ticker"], r["Date"]), (r["landed_at"], []))
        if r["landed_at"] >= landed:
            latest[r["ticker"], r["Date"]] = (r["landed_at"], [*(amounts if r["landed_at"] == landed else []), r["Dividends"]])
    plain._tables["dividend_feed"] = [{"ticker": t, "Date": d, "Dividends": a} for (t, d), (_, amounts) in latest.items() for a in amounts]

    both = read_landed(spark, data_dir, "dividend_feed").union(read_landed(spark, data_dir, "dividend_corrections"))
    src, places = os.path.join(scratch, "payments"), [os.path.join(scratch, n) for n in ("deliveries", "totals", "checkpoint")]
    first, second = both.randomSplit([0.6, 0.4], seed=5)
    _split(first, src, 2)
    for more in (None, second):  # the second run goes on where the first one stopped
        if more is not None:
            more.write.mode("append").parquet(src)
        stream = jobs.read_feed_stream(spark, src, schemas.DIVIDEND_FEED, max_files_per_trigger=1)
        jobs.corrected_totals(spark, stream, *places).awaitTermination()
    assert alike(jobs.corrected_annual_dividends(spark, places[1]).collect(), plain.annual(), 0.01) > 0
    assert alike(jobs.stream_corrected_dividends_job(spark, data_dir).collect(), plain.annual(), 0.01) > 0
