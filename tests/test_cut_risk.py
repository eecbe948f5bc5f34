"""Estimates of dividend cuts: their signs, what they learn from, and how they do against a constant guess."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from equity_income.operators import cut_risk
from equity_income.plans import analytics, landing
from equity_income.plans.models import landed_models
from equity_income.sources.tables import read_stored

PAID = "ticker string, dividend_date date, dividend_amount double"


def payments(year, *amounts, ticker="AAA"):
    return [(ticker, dt.date(year, 3 * i + 1, 5), a) for i, a in enumerate(amounts)]


def test_signs_of_hand_worked_years(spark):
    rows = payments(2018, 1.0, 1.0) + payments(2019, 1.0, 1.0, 1.0, 5.0) + payments(2020, 2.0, 2.0) + payments(2022, 9.0) + payments(2019, 1.0, ticker="outside")
    signs = cut_risk.payment_signs(spark.createDataFrame(rows, PAID), spark.createDataFrame([("AAA",), ("unpaid",)], "ticker string"))
    got = {r.dividend_year: r for r in signs.collect()}
    assert {y: r.fell for y, r in got.items()} == {2018: False, 2019: True, 2020: None, 2022: None}
    assert got[2018][2:5] == (0.0, 0.0, 0.0)
    assert got[2019].regular_part == pytest.approx(math.log(4 / 8))
    assert got[2019].last_part == pytest.approx(math.log(20 / 8))
    assert got[2019].extra_payments == pytest.approx(math.log(4 / 3))


def test_later_payments_change_no_earlier_estimate(spark, tables_large):
    m = landed_models(spark, tables_large)
    paid = m.clean_dividends.cache()

    def estimates(rows):
        return {(r.ticker, r.target_year): r.cut_probability for r in cut_risk.dividend_cut_risk(cut_risk.payment_signs(rows, m.universe)).collect()}

    whole, early = estimates(paid), estimates(paid.where("dividend_date < '2023-01-01'"))
    paid.unpersist()
    known = {k: p for k, p in whole.items() if k[1] <= 2023}
    assert len(known) > 100 and {k for k in early if k[1] <= 2023} == set(known)
    assert all(abs(early[k] - p) < 0.001 for k, p in known.items())


def test_estimates_beat_a_constant_guess(spark, tables_large):
    got = analytics.dividend_cut_risk_job(spark, tables_large)
    assert got.where("cut_probability is null or not cut_probability between 0 and 1").isEmpty()
    annual = analytics.annual_dividends_job(spark, tables_large).join(landed_models(spark, tables_large).universe, "ticker", "left_semi")
    totals = {(r.ticker, r.dividend_year): r.annual_dividend for r in annual.collect()}
    rows = {(r.ticker, r.target_year): r.cut_probability for r in got.collect()}
    assert set(rows) == {(t, y + 1) for t, y in totals if 2021 <= y + 1 <= 2026}
    falls = {(t, y): totals[t, y] < totals[t, y - 1] * (1 - 1e-9) for t, y in totals if (t, y - 1) in totals}
    losses, constant = [], []
    for (t, y), p in rows.items():
        if y < 2026 and (t, y) in falls:
            past = [fell for (_, before), fell in falls.items() if before < y]
            losses.append(-math.log(p if falls[t, y] else 1 - p))
            constant.append(-math.log(sum(past) / len(past) if falls[t, y] else 1 - sum(past) / len(past)))
    assert len(losses) >= 200 and sum(losses) <= 0.95 * sum(constant)
    quality = read_stored(spark, os.path.join(landing.default_out_dir(spark, tables_large, "cut_risk"), "quality"))
    stored = quality.agg(F.sum(F.col("log_loss") * F.col("companies")), F.sum(F.col("constant_log_loss") * F.col("companies"))).first()
    assert stored[0] == pytest.approx(sum(losses)) and stored[1] == pytest.approx(sum(constant))


def test_odd_and_empty_tables(spark, odd):
    assert analytics.dividend_cut_risk_job(spark, odd).where("cut_probability is null or ticker is null").isEmpty()
    signs = cut_risk.payment_signs(spark.createDataFrame([], PAID), spark.createDataFrame([], "ticker string"))
    none = cut_risk.dividend_cut_risk(signs)
    assert none.isEmpty() and cut_risk.judge_cut_risk(none, signs).isEmpty()
