"""Readers and writers: declared schemas, drifting files and round trips."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from equity_income import schemas
from equity_income.plans import analytics
from equity_income.sources import feeds
from equity_income.sources.tables import publish_tables, read_landed, read_stored, read_table, read_universe, stored_version, write_table


def bag(df) -> Counter:
    """Rows as a multiset, with NaN made comparable."""
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_universe_from_csv(spark, scratch):
    # Made-up universe rows for the test, one with an accented name.
    path = os.path.join(scratch, "universe.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ticker,company_name,sector,consecutive_years\nA,Alpha Co,Energy,25\nBB-B,Bêta Inc,Utilities,68\n")
    df = read_universe(spark, path)
    assert df.schema == schemas.SECURITIES
    assert [tuple(r) for r in df.orderBy("ticker").collect()] == [("A", "Alpha Co", "Energy", 25), ("BB-B", "Bêta Inc", "Utilities", 68)]


def test_nanosecond_times_and_an_all_null_column_load(spark, scratch):
    path = os.path.join(scratch, "divs")
    os.makedirs(path)
    table = pa.table(
        {
            "ticker": ["A", "B"],
            "Date": pa.array([1704067200123456789, 1704153600000000000], type=pa.timestamp("ns", tz="UTC")),
            "Dividends": pa.array([None, None], type=pa.int64()),
            "run_id": pa.array([1, 1], type=pa.int64()),
            "landed_at": pa.array([1704153600000000000, 1704153600000000000], type=pa.timestamp("ns", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(path, "part.parquet"))
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        df = read_table(spark, path, schemas.DIVIDEND_FEED)
        assert df.schema == schemas.DIVIDEND_FEED
        rows = df.orderBy("ticker").select("ticker", F.unix_micros("Date").alias("micros"), "Dividends").collect()
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
    assert rows[0].micros == 1704067200123456
    assert rows[0].Dividends is None


def test_raw_table_round_trip(spark, sf0001, scratch):
    raw = feeds.normalize_price_feed(read_landed(spark, sf0001, "price_feed"))
    path = os.path.join(scratch, "raw_prices")
    write_table(raw, path)
    back = read_stored(spark, path, schemas.RAW_PRICES)
    assert back.schema == schemas.RAW_PRICES
    assert bag(back) == bag(raw)
    write_table(raw.limit(3), path)
    assert read_stored(spark, path, schemas.RAW_PRICES).count() == 3
    assert bag(back) == bag(raw)  # the earlier version stays readable


def test_a_write_that_stops_leaves_the_earlier_table(spark, scratch):
    path = os.path.join(scratch, "table")
    assert stored_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    write_table(spark.range(5), path)
    with pytest.raises(Exception, match="ARITHMETIC|DIVIDE_BY_ZERO"):
        write_table(spark.range(9).select(F.expr("id div (id - 8)").alias("id")), path)
    assert read_stored(spark, path).count() == 5
    write_table(spark.range(2), path)
    assert read_stored(spark, path).count() == 2


def test_published_tables_read_back_equal(spark, sf0001, scratch):
    overview = analytics.company_overview_job(spark, sf0001)
    sectors = analytics.sector_summary_job(spark, sf0001)
    stored = publish_tables({"company_overview": overview, "sector_summary": sectors}, scratch)
    assert Counter(tuple(r) for r in spark.table("company_overview").collect()) == Counter(tuple(r) for r in overview.collect())
    assert stored["sector_summary"].count() == sectors.count()
    assert spark.sql("select count(*) from sector_summary where company_count > 0").first()[0] == sectors.filter(F.col("company_count") > 0).count()


def test_combined_batches_skip_empty_ones_and_keep_repeats(spark):
    # Made-up batches for the test: a repeated row, a drifted column set and an empty batch.
    a = spark.createDataFrame([("X", 1.0), ("X", 1.0)], "ticker string, close double")
    empty = spark.createDataFrame([], "ticker string, extra double")
    b = spark.createDataFrame([("Y", 2.0, 5)], "ticker string, close double, volume bigint")
    out = feeds.combine_feed_batches([a, empty, b, empty])
    assert out.columns == ["ticker", "close", "volume"]
    assert sorted(tuple(r) for r in out.collect()) == [("X", 1.0, None), ("X", 1.0, None), ("Y", 2.0, 5)]
