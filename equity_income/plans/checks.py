"""Data-quality and freshness jobs over a folder of landed tables.

``CHECK_SOURCE_FRESHNESS_SQL`` states the freshness report in DuckDB SQL over
the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equity_income.operators import quality
from equity_income.plans.models import landed_models
from equity_income.sources.tables import read_landed

DEFAULT_NOW = dt.datetime(2026, 9, 15, 12, 0, 0)


def run_data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 46 rules over the models, graded pass, warn or error.

    The rules run at once, on shared intermediates that are cached meanwhile;
    the report has one row per rule.
    """
    models = landed_models(spark, data_dir, persist=True)
    try:
        report = quality.run_rules(models.all_models())
        return spark.createDataFrame(report.collect(), report.schema)
    finally:
        models.release()


def null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in not-NULL columns per model, column and ticker."""
    return quality.null_violations(landed_models(spark, data_dir).all_models())


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values of the one-row-per-key models."""
    return quality.duplicate_keys(landed_models(spark, data_dir).all_models())


def unknown_sectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed sector labels outside the accepted list."""
    return quality.unknown_sectors(landed_models(spark, data_dir).conform_fundamentals)


def negative_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative dividend amounts, current yields and historical yields."""
    return quality.negative_values(landed_models(spark, data_dir).all_models())


def payout_out_of_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose payout ratio lies outside 0 to 2."""
    return quality.payout_out_of_range(landed_models(spark, data_dir).conform_fundamentals)


def freshness_report(prices: DataFrame, price_column: str, fundamentals: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Freshness of the newest price day and the newest fundamentals extraction."""
    p = quality.source_freshness(prices, price_column, "prices", now, floor_to_day=True)
    f = quality.source_freshness(fundamentals, "extracted_at", "fundamentals", now)
    return p.unionByName(f)


def check_source_freshness_job(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Freshness of the landed price feed and fundamentals snapshot."""
    prices = read_landed(spark, data_dir, "price_feed").select("bar_time")
    fundamentals = read_landed(spark, data_dir, "fundamentals").select("extracted_at")
    return freshness_report(prices, "bar_time", fundamentals, now)


CHECK_SOURCE_FRESHNESS_SQL = """
with newest as (
    select 'prices' as source,
           cast(cast(timezone('UTC', max(bar_time)) as date) as timestamp) as max_loaded_at
    from price_feed
    union all
    select 'fundamentals', max(extracted_at) from fundamentals
), aged as (
    select source, max_loaded_at,
           epoch_us(timestamp '2026-09-15 12:00:00' - max_loaded_at) / 1e6 as age_seconds
    from newest
)
select source, max_loaded_at, age_seconds,
       case when age_seconds > 30 * 86400 then 'error'
            when age_seconds > 7 * 86400 then 'warn' else 'pass' end as status
from aged
"""
