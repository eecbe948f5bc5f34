"""Approximate sector medians against the rank bound, and exact ones against all values, checked by brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from equity_income import schemas
from equity_income.functions import pct, round_half_away
from equity_income.operators.reports import approx_sector_medians, exact_sector_medians
from equity_income.plans import analytics
from equity_income.plans.models import landed_models


def within_bound(value, values) -> bool:
    n = len(values)
    if n == 0:
        return value is None
    below = sum(v < value for v in values)
    above = sum(v > value for v in values)
    limit = math.ceil(0.51 * n)
    return value in values and below <= limit and above <= limit


def check(result, conformed):
    rows = conformed.collect()
    for r in result.collect():
        mine = [x for x in rows if x.sector == r.sector]
        assert r.company_count == len({x.ticker for x in mine})
        pes = [x.trailing_pe for x in mine if x.trailing_pe is not None]
        evs = [x.ev_to_ebitda for x in mine if x.ev_to_ebitda is not None]
        pays = [x.payout_ratio * 100.0 for x in mine if x.payout_ratio is not None]
        assert within_bound(r.approx_median_pe, pes)
        assert within_bound(r.approx_median_ev_ebitda, evs)
        assert within_bound(r.approx_median_payout_pct, pays)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check(analytics.approx_sector_medians_job(spark, data_dir), landed_models(spark, data_dir).conform_fundamentals)


def test_a_large_skewed_sector(spark):
    # Made-up companies: one sector holds most of them, with repeated values and NULLs.
    df = spark.range(20000).select(
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("ticker"),
        F.when(F.col("id") % 10 < 7, F.lit("Industrials")).otherwise(F.lit("Energy")).alias("sector"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") % 97).cast("double")).alias("trailing_pe"),
        (F.col("id") % 31).cast("double").alias("ev_to_ebitda"),
        ((F.col("id") * 7) % 200 / 100.0).alias("payout_ratio"),
    )
    conformed = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in ((f.name, f.dataType) for f in schemas.CONFORMED_FUNDAMENTALS.fields)])
    check(approx_sector_medians(conformed), conformed)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_medians_equal_those_of_all_values(spark, accuracy):
    rng = random.Random(9)
    # Made-up sectors: even and odd sizes, one value that fills most of a sector, and one without values.
    rows = [("even", rng.uniform(-5, 90), rng.gauss(9, 4), rng.random()) for _ in range(1200)]
    rows += [("odd", float(rng.randrange(40)), 1.5 if i % 10 else rng.random(), None) for i in range(901)]
    rows += [("two", 1.0, None, 0.25), ("two", 2.0, 7.0, 0.5), ("none", None, None, None), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "sector string, trailing_pe double, ev_to_ebitda double, payout_ratio double")
    got = {r.sector: tuple(r)[1:] for r in exact_sector_medians(df, accuracy).collect()}
    want = df.where("sector is not null").groupBy("sector").agg(
        round_half_away(F.percentile("trailing_pe", 0.5), 2), round_half_away(F.percentile("ev_to_ebitda", 0.5), 2), pct(F.percentile("payout_ratio", 0.5), 2)
    )
    assert got == {r[0]: tuple(r)[1:] for r in want.collect()}


def test_exact_medians_are_those_of_the_sector_summary(spark, sf001):
    got = sorted(tuple(r) for r in analytics.exact_sector_medians_job(spark, sf001).collect())
    shown = analytics.sector_summary_job(spark, sf001).where("sector is not null")
    assert got == sorted(tuple(r) for r in shown.select("sector", "median_trailing_pe", "median_ev_ebitda", "median_payout_ratio_pct").collect())
