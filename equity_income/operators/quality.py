"""Data-quality rules over the models, and the freshness check of the sources.

The project's 46 rules are data (``RULES``).  Row rules of one model are
all counted in a single aggregation over that model, so a large table is
scanned once however many of its columns are checked; key rules (unique,
accepted values) are one grouped aggregation each.  Validation produces
DataFrames and never stops a build: the caller decides what to do with a
failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import midnight_of, utc_wall_time

# The ten curated sectors a conformed snapshot may carry, compared exactly.
ACCEPTED_SECTORS = (
    "Health Care",
    "Information Technology",
    "Financials",
    "Materials",
    "Industrials",
    "Consumer Staples",
    "Consumer Discretionary",
    "Energy",
    "Utilities",
    "Real Estate",
)

# Columns that must never be NULL, per model.
NOT_NULL_COLUMNS = {
    "clean_prices": ("ticker", "price_date", "open_price", "high_price", "low_price", "close_price", "volume"),
    "clean_dividends": ("ticker", "dividend_date", "dividend_amount"),
    "conform_fundamentals": ("ticker", "company_name", "sector", "consecutive_years", "currency"),
    "annual_dividends": ("ticker", "dividend_year", "annual_dividend", "payment_count"),
    "dividend_cagr": ("ticker",),
    "yield_history": ("ticker", "dividend_year", "annual_dividend", "dividend_yield"),
    "company_overview": ("ticker", "company_name", "sector", "consecutive_years"),
    "dividend_growth": ("ticker", "company_name"),
    "relative_valuation": ("ticker",),
    "sector_summary": ("sector", "company_count"),
    "buy_signals": ("ticker",),
}

# Columns whose non-NULL values must not repeat, per model.
UNIQUE_COLUMNS = {
    "conform_fundamentals": "ticker",
    "dividend_cagr": "ticker",
    "company_overview": "ticker",
    "dividend_growth": "ticker",
    "relative_valuation": "ticker",
    "buy_signals": "ticker",
    "sector_summary": "sector",
}

# Columns that must not be negative (zero and NULL pass).
NOT_NEGATIVE_COLUMNS = (
    ("clean_dividends", "dividend_amount"),
    ("conform_fundamentals", "current_dividend_yield"),
    ("yield_history", "dividend_yield"),
)

PAYOUT_RANGE = (0.0, 2.0)


@dataclass(frozen=True)
class Rule:
    """One data rule: a model, a column, a rule kind and its severity."""

    table: str
    column: str
    rule: str
    severity: str = "error"
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()

    def violation(self) -> Column:
        """Row-level condition that marks a violating row (row rules only)."""
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "not_negative":
            return c < 0
        if self.rule == "between_values":
            return c.isNotNull() & ((c < F.lit(self.low)) | (c > F.lit(self.high)))
        raise ValueError(f"{self.rule} is not a row rule")

    @property
    def row_rule(self) -> bool:
        return self.rule in ("not_null", "not_negative", "between_values")


def project_rules() -> list[Rule]:
    """The 46 rules the project applies to its models."""
    rules = [Rule(t, c, "not_null") for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    rules += [Rule(t, c, "unique") for t, c in UNIQUE_COLUMNS.items()]
    rules.append(Rule("conform_fundamentals", "sector", "accepted_values", values=ACCEPTED_SECTORS))
    rules += [Rule(t, c, "not_negative") for t, c in NOT_NEGATIVE_COLUMNS]
    low, high = PAYOUT_RANGE
    rules.append(Rule("conform_fundamentals", "payout_ratio", "between_values", severity="warn", low=low, high=high))
    return rules


RULES = project_rules()


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count."""
    c = F.col(column)
    counted = df.filter(c.isNotNull()).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values``, with their row counts."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("rows"))


def check_not_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero (zero and NULL pass)."""
    return df.filter(F.col(column) < 0)


def check_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive range ``[low, high]`` (NULL passes)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high))))


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows (row rules) or values (key rules) that break ``rule``."""
    if rule.rule == "not_null":
        return check_not_null(df, rule.column)
    if rule.rule == "unique":
        return check_unique(df, rule.column)
    if rule.rule == "accepted_values":
        return check_accepted_values(df, rule.column, rule.values)
    if rule.rule == "not_negative":
        return check_not_negative(df, rule.column)
    if rule.rule == "between_values":
        return check_between(df, rule.column, rule.low, rule.high)
    raise ValueError(rule.rule)


def _row_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    counts = [F.count_if(r.violation()).alias(f"_r{i}") for i, r in enumerate(rules)]
    one_row = df.agg(*counts)
    entries = [
        F.struct(
            F.lit(r.table).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.severity).alias("severity"),
            F.col(f"_r{i}").cast(T.LongType()).alias("failures"),
        )
        for i, r in enumerate(rules)
    ]
    return one_row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def _key_rule_count(df: DataFrame, rule: Rule) -> DataFrame:
    if rule.row_rule:
        raise ValueError(f"{rule.rule} is not a key rule")
    offending = violations(df, rule)
    return offending.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.severity).alias("severity"),
        F.col("failures").cast(T.LongType()).alias("failures"),
    )


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def run_rules(models: Mapping[str, DataFrame], rules: list[Rule] = RULES) -> DataFrame:
    """Failure count and status (pass, warn or error) of every rule.

    ``failures`` counts violating rows for row rules and offending distinct
    values for key rules.  ``status`` is ``pass`` when nothing fails and the
    rule's severity otherwise.
    """
    parts = []
    for table in dict.fromkeys(r.table for r in rules):
        mine = [r for r in rules if r.table == table]
        row_rules = [r for r in mine if r.row_rule]
        if row_rules:
            parts.append(_row_rule_counts(models[table], row_rules))
        parts += [_key_rule_count(models[table], r) for r in mine if not r.row_rule]
    report = _union_all(parts)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


def null_violations(models: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, ...]] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULLs in the not-NULL columns, counted per model, column and ticker.

    Each model is scanned once: every row yields the names of its NULL
    columns, which are then counted by column and ticker.  A model without
    a ticker column reports a NULL ticker.
    """
    parts = []
    for model, cols in columns.items():
        df = models[model]
        ticker = F.col("ticker") if "ticker" in df.columns else F.lit(None).cast(T.StringType())
        names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        nulls = df.select(ticker.alias("ticker"), F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))
        counted = nulls.groupBy("column_name", "ticker").agg(F.count(F.lit(1)).alias("null_rows"))
        parts.append(counted.select(F.lit(model).alias("model"), "column_name", "ticker", "null_rows"))
    return _union_all(parts)


def duplicate_keys(models: Mapping[str, DataFrame], keys: Mapping[str, str] = UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL key values that occur in two or more rows, with their count."""
    parts = []
    for model, column in keys.items():
        c = F.col(column)
        repeated = models[model].filter(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            repeated.filter(F.col("occurrences") > 1).select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.col("value").cast(T.StringType()).alias("value"),
                "occurrences",
            )
        )
    return _union_all(parts)


def unknown_sectors(fundamentals: DataFrame, accepted: tuple[str, ...] = ACCEPTED_SECTORS) -> DataFrame:
    """Non-NULL sector labels outside the accepted list, with their row counts."""
    s = F.col("sector")
    return fundamentals.filter(s.isNotNull() & ~s.isin(*accepted)).groupBy("sector").agg(F.count(F.lit(1)).alias("rows"))


def negative_values(models: Mapping[str, DataFrame], checks: tuple[tuple[str, str], ...] = NOT_NEGATIVE_COLUMNS) -> DataFrame:
    """Every checked row whose value is below zero."""
    parts = [
        models[model].filter(F.col(column) < 0).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            "ticker",
            F.col(column).cast(T.DoubleType()).alias("value"),
        )
        for model, column in checks
    ]
    return _union_all(parts)


def payout_out_of_range(fundamentals: DataFrame, low: float = PAYOUT_RANGE[0], high: float = PAYOUT_RANGE[1]) -> DataFrame:
    """Snapshot rows whose payout ratio lies outside ``[low, high]`` (NULL passes)."""
    p = F.col("payout_ratio")
    return fundamentals.filter((p < F.lit(low)) | (p > F.lit(high))).select("ticker", "payout_ratio", "extracted_at")


WARN_AFTER = dt.timedelta(days=7)
ERROR_AFTER = dt.timedelta(days=30)


def _ntz_literal(value: dt.datetime) -> Column:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def source_freshness(
    df: DataFrame,
    column: str,
    source: str,
    now: dt.datetime,
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
    floor_to_day: bool = False,
) -> DataFrame:
    """Age of the newest row of a source against warn and error thresholds.

    ``max_loaded_at`` is the newest value of ``column`` as a UTC wall-clock
    time (floored to its UTC midnight when ``floor_to_day``); ``status`` is
    ``error`` beyond ``error_after`` or without any row, ``warn`` beyond ``warn_after`` and
    ``pass`` otherwise.  The maximum is a single map-side combined
    aggregate.
    """
    dtype = df.schema[column].dataType
    newest = df.agg(F.max(column).alias("_newest"))
    if floor_to_day:
        loaded = midnight_of("_newest", dtype)
    elif isinstance(dtype, T.TimestampType):
        loaded = utc_wall_time("_newest")
    else:
        loaded = F.col("_newest").cast(T.TimestampNTZType())
    with_loaded = newest.select(loaded.alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), _ntz_literal(now)) / F.lit(1e6)
    aged = with_loaded.select(F.lit(source).alias("source"), "max_loaded_at", age.cast(T.DoubleType()).alias("age_seconds"))
    status = (
        F.when(F.col("age_seconds") > F.lit(error_after.total_seconds()), F.lit("error"))
        .when(F.col("age_seconds").isNull(), F.lit("error"))
        .when(F.col("age_seconds") > F.lit(warn_after.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return aged.withColumn("status", status)
