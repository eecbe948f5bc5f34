"""Model build and the daily run against the models they are made of."""

from __future__ import annotations

import os

import pytest

from equity_income.plans import daily, landing
from equity_income.plans.models import TABLE_MODELS, VIEW_MODELS, Models, landed_models
from equity_income.sources.tables import read_stored


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_build_models_sizes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = landed_models(spark, data_dir)
    want = {name: (kind, getattr(models, name).count()) for kind, names in (("view", VIEW_MODELS), ("table", TABLE_MODELS)) for name in names}
    assert {r.model: (r.kind, r.row_count) for r in daily.build_models_job(spark, data_dir).collect()} == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_refresh_signals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = daily.daily_refresh_job(spark, data_dir)
    landed = landing.Landed.read(spark, data_dir)
    raw = landing.raw_tables(landed)
    prices = raw.prices.withColumnRenamed("date", "bar_time")
    dividends = raw.dividends.withColumnsRenamed({"date": "Date", "amount": "Dividends"})
    want = Models(landed.securities, prices, dividends, raw.fundamentals).buy_signals
    assert sorted(r.ticker for r in got.collect()) == sorted(r.ticker for r in want.collect())


def test_published_views_are_queryable(spark, sf001):
    daily.build_models_job(spark, sf001)
    n = spark.sql("select count(*) as n from annual_dividends").first().n
    assert n > 0
    assert spark.sql("select count(*) as n from buy_signals").first().n >= 0


def test_a_rerun_of_the_day_gives_the_same_tables(spark, sf0001, scratch):
    landed = landing.Landed.read(spark, sf0001)
    first = sorted(tuple(r) for r in daily.daily_refresh(spark, landed, scratch).collect())
    reports = {n: read_stored(spark, os.path.join(scratch, "reports", n)).count() for n in ("data_tests", "freshness", "model_sizes", "landing_audit")}
    again = sorted(tuple(r) for r in daily.daily_refresh(spark, landed, scratch).collect())
    assert first == again
    assert reports == {n: read_stored(spark, os.path.join(scratch, "reports", n)).count() for n in reports}
    assert reports["data_tests"] == 46 and reports["model_sizes"] == 11 and reports["freshness"] == 2
