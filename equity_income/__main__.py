"""Run one job from the command line, e.g. under ``spark-submit``.

    python -m equity_income daily_refresh /data/landed --run-date 2026-09-15
    python -m equity_income buy_signals /data/landed --output /data/reports/buy_signals

With ``--output`` the result is written as Parquet to a new path, and a path
that exists is left as it is and reported; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from equity_income.operators.reports import presentation_order
from equity_income.plans import analytics, checks, daily, landing
from equity_income.session import build_session
from equity_income.streaming import jobs as streams

JOBS = {
    "land_vendor_feeds": landing.land_vendor_feeds_job,
    "dry_run_first_three": landing.dry_run_first_three_job,
    "refresh_raw_prices": landing.refresh_raw_prices_job,
    "refresh_raw_dividends": landing.refresh_raw_dividends_job,
    "latest_fundamentals_snapshot": landing.latest_fundamentals_snapshot_job,
    "quarantine_failed_tickers": landing.quarantine_failed_tickers_job,
    "build_models": daily.build_models_job,
    "daily_refresh": daily.daily_refresh_job,
    "run_data_tests": checks.run_data_tests_job,
    "check_source_freshness": checks.check_source_freshness_job,
    "annual_dividends": analytics.annual_dividends_job,
    "yield_history": analytics.yield_history_job,
    "company_overview": analytics.company_overview_job,
    "buy_signals": analytics.buy_signals_job,
    "dividend_growth": analytics.dividend_growth_job,
    "relative_valuation": analytics.ordered_valuation_job,
    "sector_summary": analytics.sector_summary_job,
    "top_dividend_growers": analytics.top_dividend_growers_job,
    "top_yield_premiums": analytics.top_yield_premiums_job,
    "largest_sectors": analytics.largest_sectors_job,
    "stream_price_landing": streams.stream_price_landing_job,
    "stream_dividend_landing": streams.stream_dividend_landing_job,
    "stream_latest_prices": streams.stream_latest_prices_job,
    "stream_annual_dividends": streams.stream_annual_dividends_job,
    "stream_buy_signals": streams.stream_buy_signals_job,
}
DATED = {"land_vendor_feeds", "dry_run_first_three", "quarantine_failed_tickers", "daily_refresh"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="equity_income", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="day of the run (landing jobs)")
    parser.add_argument("--output", help="write the result to this new path as Parquet")
    parser.add_argument("--master", help="Spark master; by default the submitted one")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    job = JOBS[args.job]
    if args.run_date and args.job in DATED:
        result = job(spark, args.data_dir, args.run_date)
    else:
        result = job(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        presentation_order(result, args.job).show(50, truncate=False)


if __name__ == "__main__":
    main()
