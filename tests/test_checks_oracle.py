"""Quality and freshness reports against their DuckDB statements."""

from __future__ import annotations

import datetime as dt

from collections import Counter

import pytest

from equity_income.operators import quality
from equity_income.plans.models import landed_models
from pyspark.sql import functions as F

from equity_income.operators import quality
from equity_income.plans import checks as c
from tests.oracle import assert_same_rows

CASES = {
    "check_source_freshness": (c.check_source_freshness_job, c.CHECK_SOURCE_FRESHNESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_there_are_46_rules_with_one_warning():
    assert len(quality.RULES) == 46
    assert [r.column for r in quality.RULES if r.severity == "warn"] == ["payout_ratio"]
    assert sum(r.rule == "not_null" for r in quality.RULES) == 34


def test_null_violations_add_up_to_rule_failures(spark, odd):
    report = c.run_data_tests_job(spark, odd).filter(F.col("rule") == "not_null")
    nulls = c.null_violations_job(spark, odd).groupBy("model", "column_name").agg(F.sum("null_rows").alias("n"))
    failures = {(r.table_name, r.column_name): r.failures for r in report.collect()}
    summed = {(r.model, r.column_name): r.n for r in nulls.collect()}
    assert {k: v for k, v in failures.items() if v} == summed


def test_each_rule_kind_fires_on_corrupted_rows(spark):
    # Made-up rows for the test: a NULL name, a repeated ticker, an off-list
    # sector, a negative yield and payouts on both sides of the range.
    rows = [
        ("AAA", None, "Industrials", -0.01, -0.1),
        ("AAA", "Alpha", "industrials", 0.0, 0.0),
        ("BBB", "Beta", "Energy", None, 2.0),
        ("CCC", "Gamma", None, 0.02, 2.01),
        ("DDD", "Delta", "Energy", 0.03, None),
    ]
    df = spark.createDataFrame(rows, "ticker string, company_name string, sector string, current_dividend_yield double, payout_ratio double")
    rules = [
        quality.Rule("f", "company_name", "not_null"),
        quality.Rule("f", "ticker", "unique"),
        quality.Rule("f", "sector", "accepted_values", values=quality.ACCEPTED_SECTORS),
        quality.Rule("f", "current_dividend_yield", "not_negative"),
        quality.Rule("f", "payout_ratio", "between_values", severity="warn", low=0.0, high=2.0),
    ]
    got = {r.rule: (r.failures, r.status) for r in quality.run_rules({"f": df}, rules).collect()}
    assert got == {
        "not_null": (1, "error"),
        "unique": (1, "error"),
        "accepted_values": (1, "error"),
        "not_negative": (1, "error"),
        "between_values": (2, "warn"),
    }


def test_freshness_thresholds(spark):
    now = dt.datetime(2026, 5, 9, 19, 40, 12, 122416)
    cases = [(dt.datetime(2026, 5, 8), "pass", 157212.122416), (dt.datetime(2026, 5, 1), "warn", None), (dt.datetime(2026, 4, 8), "error", None)]
    for newest, status, age in cases:
        df = spark.createDataFrame([(newest,)], "extracted_at timestamp_ntz")
        row = quality.source_freshness(df, "extracted_at", "fundamentals", now).first()
        assert row.status == status
        if age is not None:
            assert abs(row.age_seconds - age) < 1e-6


def test_single_rule_checks_return_the_offenders(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("A", -1.0, "Energy"), ("A", 0.0, "energy"), ("B", None, None), ("C", 3.0, "Energy")],
        "ticker string, x double, sector string",
    )
    assert quality.check_not_null(df, "x").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "ticker").collect()] == [("A", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(df, "sector", quality.ACCEPTED_SECTORS).collect()] == [("energy", 1)]
    assert [r.x for r in quality.check_not_negative(df, "x").collect()] == [-1.0]
    assert sorted(r.x for r in quality.check_between(df, "x", 0.0, 2.0).collect()) == [-1.0, 3.0]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rules_count_what_a_plain_reading_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = landed_models(spark, data_dir)
    rows = {t: [r.asDict() for r in getattr(models, t).collect()] for t in {rule.table for rule in quality.RULES}}

    def failures(rule):
        values = [r[rule.column] for r in rows[rule.table]]
        known = [v for v in values if v is not None]
        if rule.rule == "not_null":
            return len(values) - len(known)
        if rule.rule == "unique":
            return sum(n > 1 for n in Counter(known).values())
        if rule.rule == "not_negative":
            return sum(v < 0 for v in known)
        if rule.rule == "between_values":
            return sum(v < rule.low or v > rule.high for v in known)
        return len(set(known) - set(rule.values))

    want = {(r.table, r.column, r.rule): failures(r) for r in quality.RULES}
    got = {(r.table_name, r.column_name, r.rule): (r.failures, r.status) for r in c.run_data_tests_job(spark, data_dir).collect()}
    assert {k: n for k, (n, _) in got.items()} == want
    assert all((status == "pass") == (n == 0) for n, status in got.values())
    nulls = c.null_violations_job(spark, data_dir).groupBy("model", "column_name").sum("null_rows").collect()
    assert {(r[0], r[1]): r[2] for r in nulls} == {k[:2]: n for k, n in want.items() if k[2] == "not_null" and n}
    repeated = Counter((r.model, r.column_name) for r in c.duplicate_keys_job(spark, data_dir).collect())
    assert repeated == {k[:2]: n for k, n in want.items() if k[2] == "unique" and n}
