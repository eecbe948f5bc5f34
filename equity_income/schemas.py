"""Declared schemas of the landed tables, the raw tables and every model.

Landed files are written by other tools and their physical types drift
(an all-NULL column arrives as an integer, money fields as bigint), so
readers load a file with its own schema and cast to these declared types
afterwards instead of forcing a schema onto the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl(text: str) -> T.StructType:
    """Build a nullable ``StructType`` from a ``name type, ...`` list of flat columns."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Landed vendor tables.
SECURITIES = ddl("ticker string, company_name string, sector string, consecutive_years int")
PRICE_FEED = ddl(
    "ticker string, bar_time timestamp, open double, high double, low double, close double, "
    "volume bigint, dividends double, stock_splits double, run_id bigint, landed_at timestamp"
)
DIVIDEND_FEED = ddl("ticker string, Date timestamp, Dividends double, run_id bigint, landed_at timestamp")
VENDOR_PAYLOADS = ddl("ticker string, payload string, run_id bigint, fetched_at timestamp")
FETCH_FAILURES = ddl("ticker string, error string, run_id bigint, failed_at timestamp")

# The raw fundamentals snapshot (landed flat, or flattened from payloads).
RAW_FUNDAMENTALS = ddl(
    "ticker string, long_name string, sector string, industry string, consecutive_years bigint, "
    "market_cap double, trailing_pe double, forward_pe double, price_to_book double, "
    "enterprise_value double, ebitda double, enterprise_to_ebitda double, payout_ratio double, "
    "dividend_yield double, dividend_rate double, trailing_eps double, book_value double, "
    "fifty_two_week_high double, fifty_two_week_low double, currency string, extracted_at timestamp_ntz"
)

# Raw tables written by the landing run.
RAW_PRICES = ddl(
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume bigint"
)
RAW_DIVIDENDS = ddl("ticker string, date timestamp_ntz, amount double")

# Merged landing history: the version landed last for each key.
MERGED_PRICES = ddl(
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "volume bigint, run_id bigint, landed_at timestamp"
)
MERGED_DIVIDENDS = ddl("ticker string, date timestamp_ntz, amount double, run_id bigint, landed_at timestamp")

LANDED = {
    "securities": SECURITIES,
    "price_feed": PRICE_FEED,
    "dividend_feed": DIVIDEND_FEED,
    "fundamentals": RAW_FUNDAMENTALS,
    "vendor_payloads": VENDOR_PAYLOADS,
    "fetch_failures": FETCH_FAILURES,
    "payload_archive": VENDOR_PAYLOADS,
    "dividend_corrections": DIVIDEND_FEED,
}

# Models.
CLEAN_PRICES = ddl(
    "ticker string, price_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)
CLEAN_DIVIDENDS = ddl("ticker string, dividend_date date, dividend_amount double")
CONFORMED_FUNDAMENTALS = ddl(
    "ticker string, company_name string, sector string, industry string, consecutive_years int, "
    "market_cap double, enterprise_value double, trailing_pe double, forward_pe double, "
    "price_to_book double, ebitda double, ev_to_ebitda double, current_dividend_yield double, "
    "annual_dividend_rate double, payout_ratio double, trailing_eps double, book_value double, "
    "fifty_two_week_high double, fifty_two_week_low double, currency string, extracted_at timestamp_ntz"
)
ANNUAL_DIVIDENDS = ddl(
    "ticker string, dividend_year bigint, annual_dividend double, payment_count bigint, "
    "prior_year_dividend double, yoy_growth_pct double"
)
DIVIDEND_CAGR = ddl(
    "ticker string, annual_dividend_current double, annual_dividend_5y_ago double, "
    "annual_dividend_10y_ago double, dividend_cagr_5y double, dividend_cagr_10y double"
)
YIELD_HISTORY = ddl(
    "ticker string, dividend_year bigint, annual_dividend double, year_end_price double, "
    "dividend_yield double, yield_5y_rolling_avg double"
)
COMPANY_OVERVIEW = ddl(
    "ticker string, company_name string, sector string, industry string, consecutive_years int, "
    "current_price double, price_as_of date, fifty_two_week_low double, fifty_two_week_high double, "
    "pct_off_52w_high double, market_cap double, trailing_pe double, forward_pe double, "
    "ev_to_ebitda double, price_to_book double, current_yield_pct double, yield_5y_avg_pct double, "
    "annual_dividend_rate double, payout_ratio_pct double, cagr_5y_pct double, cagr_10y_pct double, "
    "extracted_at timestamp_ntz"
)
BUY_SIGNALS = ddl(
    "ticker string, company_name string, sector string, consecutive_years int, current_price double, "
    "fifty_two_week_low double, fifty_two_week_high double, pct_off_52w_high double, "
    "current_yield_pct double, yield_5y_avg_pct double, yield_premium_pct double, "
    "payout_ratio_pct double, cagr_5y_pct double, annual_dividend double"
)
REPLAYED_SIGNALS = ddl(
    "run_date date, ticker string, current_price double, current_yield_pct double, yield_5y_avg_pct double, "
    "yield_premium_pct double, payout_ratio_pct double, cagr_5y_pct double, annual_dividend double"
)
SIGNAL_ALERTS = ddl("run_date date, ticker string, change string, started_on date, yield_premium_pct double")
DIVIDEND_GROWTH = ddl(
    "ticker string, company_name string, sector string, consecutive_years int, "
    "annual_dividend_current double, ref_year bigint, annual_dividend_5y_ago double, "
    "annual_dividend_10y_ago double, cagr_5y_pct double, cagr_10y_pct double, avg_yoy_5y_pct double, "
    "min_yoy_5y_pct double, max_yoy_5y_pct double, years_positive_growth bigint"
)
RELATIVE_VALUATION = ddl(
    "ticker string, company_name string, sector string, market_cap double, trailing_pe double, "
    "forward_pe double, ev_to_ebitda double, price_to_book double, sector_median_pe double, "
    "sector_median_ev_ebitda double, pe_vs_sector_pct double, below_sector_median_pe boolean, "
    "current_yield_pct double, payout_ratio_pct double, trailing_eps double, book_value double, "
    "fifty_two_week_low double, fifty_two_week_high double"
)
SECTOR_SUMMARY = ddl(
    "sector string, company_count bigint, avg_consecutive_years double, min_consecutive_years int, "
    "max_consecutive_years int, median_trailing_pe double, median_ev_ebitda double, "
    "median_payout_ratio_pct double, avg_yield_pct double, min_yield_pct double, max_yield_pct double, "
    "avg_cagr_5y_pct double, avg_cagr_10y_pct double, tickers string"
)
YEAR_END_PRICES = ddl("ticker string, price_year bigint, year_end_date date, year_end_price double")
LATEST_PRICES = ddl("ticker string, price_as_of date, current_price double")

# Reports.
DATA_TESTS = ddl(
    "table_name string, column_name string, rule string, severity string, failures bigint, status string"
)
FRESHNESS = ddl("source string, max_loaded_at timestamp_ntz, age_seconds double, status string")
LANDING_AUDIT = ddl(
    "ticker string, price_rows bigint, dividend_rows bigint, fundamentals_rows bigint, failed boolean"
)
QUARANTINE = ddl("ticker string, price_rows bigint, dividend_rows bigint, payload_rows bigint")
MODEL_SIZES = ddl("model string, kind string, row_count bigint")
