"""The daily landing run: landed vendor feeds in, three raw tables out.

For the securities of the universe, a run keeps what had landed by the end
of ``run_date`` (UTC), merges restated deliveries so the version landed
last wins, bounds prices to ten years, takes each ticker's latest vendor
payload as its fundamentals, removes every ticker whose fetch failed that
day from all three tables, and writes them.  It refuses to write anything
when no price row remains.  Writes replace earlier contents, so rerunning a
stopped run gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income import schemas
from equity_income.functions import utc_day_start
from equity_income.operators import ingest, unusable, versions, watch
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.session import input_tag, run_together, work_dir
from equity_income.sources import feeds, history
from equity_income.sources.tables import read_landed, read_stored, write_table

DEFAULT_RUN_DATE = DEFAULT_AS_OF
PRICE_YEARS = 10


class NoPricesLanded(RuntimeError):
    """Raised instead of writing when a run would leave the price table empty."""


@dataclass
class Landed:
    """The landed vendor tables of one folder."""

    securities: DataFrame
    price_feed: DataFrame
    dividend_feed: DataFrame
    vendor_payloads: DataFrame
    fetch_failures: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Landed:
        """Read each landed table with its declared schema."""
        return cls(*(read_landed(spark, data_dir, n) for n in ("securities", "price_feed", "dividend_feed", "vendor_payloads", "fetch_failures")))


@dataclass
class RawTables:
    """The three raw tables of a run, the tickers whose fetch failed and the price rows kept before the merge."""

    prices: DataFrame
    dividends: DataFrame
    fundamentals: DataFrame
    failed: DataFrame
    landed_prices: DataFrame


def raw_tables(landed: Landed, run_date: dt.date | str = DEFAULT_RUN_DATE, years: int = PRICE_YEARS) -> RawTables:
    """The raw tables a run writes, as lazy frames.

    Feeds are cut to universe tickers with a semi-join against the
    universe before anything else, and the ten-year
    bound is applied to the bar instant before the latest-delivery merge;
    both commute with the merge, which is keyed by ticker and exact time.
    """
    day = as_date(run_date)
    universe = landed.securities
    tickers = universe.select("ticker")
    failures = ingest.landed_by(landed.fetch_failures, "failed_at", day)
    failed = ingest.failed_tickers(failures, day)
    failed_side = ingest.failure_side(failed)

    def for_run(feed: DataFrame, landed_col: str) -> DataFrame:
        mine = ingest.landed_by(feed, landed_col, day).join(tickers, "ticker", "left_semi")
        return ingest.quarantine(mine, failed_side)

    start = feeds.history_start(day, years)
    price_rows = for_run(landed.price_feed, "landed_at").filter(F.col("bar_time") >= utc_day_start(start))
    prices = feeds.normalize_price_feed(history.refresh_raw_prices(price_rows), day, years)
    dividends = feeds.normalize_dividend_feed(history.refresh_raw_dividends(for_run(landed.dividend_feed, "landed_at")))
    payloads = for_run(landed.vendor_payloads, "fetched_at")
    fundamentals = feeds.latest_fundamentals_snapshot(payloads, universe)
    return RawTables(prices, dividends, fundamentals, failed, price_rows)


def _epoch_day(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _landed_between(feed: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    return feed.filter((F.col(column) >= utc_day_start(start)) & (F.col(column) < utc_day_start(end)))


def seed_histories(spark: SparkSession, landed: Landed, history_dir: str, before: dt.date | str) -> None:
    """Start stored latest-delivery histories from everything landed before ``before`` (UTC).

    Used once, when daily runs switch to the incremental mode; afterwards
    each run merges only the rows landed that day.
    """
    end = as_date(before)
    start = dt.date(1, 1, 1)
    history.price_history(spark, f"{history_dir}/prices").apply(_landed_between(landed.price_feed, "landed_at", start, end), 0)
    history.dividend_history(spark, f"{history_dir}/dividends").apply(_landed_between(landed.dividend_feed, "landed_at", start, end), 0)


def raw_tables_from_history(spark: SparkSession, landed: Landed, history_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE, years: int = PRICE_YEARS) -> RawTables:
    """The run's raw tables from stored histories, after merging the rows landed on ``run_date``.

    Only that day's deliveries are shuffled: the merge rewrites the months
    they touch, and the raw tables are then read from the histories with
    the month partitions before the ten-year bound pruned.  Runs must be
    applied in landing order; rerunning the latest day is safe, since a
    day's batch first removes its own earlier rows.  The result equals
    ``raw_tables`` for the same day.
    """
    day = as_date(run_date)
    batch = _epoch_day(day)
    prices_h = history.price_history(spark, f"{history_dir}/prices")
    dividends_h = history.dividend_history(spark, f"{history_dir}/dividends")
    next_day = day + dt.timedelta(days=1)
    prices_h.apply(_landed_between(landed.price_feed, "landed_at", day, next_day), batch)
    dividends_h.apply(_landed_between(landed.dividend_feed, "landed_at", day, next_day), batch)

    universe = landed.securities
    tickers = universe.select("ticker")
    failed = ingest.failed_tickers(ingest.landed_by(landed.fetch_failures, "failed_at", day), day)
    failed_side = ingest.failure_side(failed)

    def for_run(rows: DataFrame) -> DataFrame:
        return ingest.quarantine(rows.join(tickers, "ticker", "left_semi"), failed_side)

    start = feeds.history_start(day, years)
    month = F.col(history.MONTH_COLUMN) >= F.lit(start.replace(day=1).isoformat()).cast(T.DateType())
    since = F.col("date") >= F.lit(start.isoformat()).cast(T.TimestampNTZType())
    prices = for_run(prices_h.stored().filter(month & since)).select(*schemas.RAW_PRICES.fieldNames())
    dividends = for_run(dividends_h.stored()).select(*schemas.RAW_DIVIDENDS.fieldNames())
    payloads = for_run(ingest.landed_by(landed.vendor_payloads, "fetched_at", day))
    fundamentals = feeds.latest_fundamentals_snapshot(payloads, universe)
    return RawTables(prices, dividends, fundamentals, failed, prices)


def land(spark: SparkSession, landed: Landed, out_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE, raw: RawTables | None = None) -> DataFrame:
    """Write the run's raw tables under ``out_dir`` and return the per-ticker audit.

    ``raw`` defaults to a full rebuild from the landed tables
    (``raw_tables``); pass ``raw_tables_from_history`` for the incremental
    mode.  The audit counts rows in the written tables, read back from
    storage.
    """
    raw = raw if raw is not None else raw_tables(landed, run_date)
    # The latest-delivery merge keeps at least one row of every key, so the
    # raw price table is empty exactly when no landed row survives the
    # filters; checking before the merge stops at the first such row.
    if raw.landed_prices.isEmpty():
        raise NoPricesLanded(f"no price rows for the run of {as_date(run_date)}")
    paths = raw_paths(out_dir)
    outputs = {"prices": raw.prices, "dividends": raw.dividends, "fundamentals": raw.fundamentals}
    written = dict(zip(outputs, run_together([lambda df=df, path=paths[k]: write_table(df, path) for k, df in outputs.items()])))
    failed = raw.failed
    return ingest.landing_audit(landed.securities, written["prices"], written["dividends"], written["fundamentals"], failed)


def raw_paths(out_dir: str) -> dict[str, str]:
    """Locations of the three raw tables below ``out_dir``."""
    base = out_dir.rstrip("/")
    return {"prices": f"{base}/raw_prices", "dividends": f"{base}/raw_dividends", "fundamentals": f"{base}/raw_fundamentals"}


def read_raw_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three raw tables a run wrote under ``out_dir``, with their declared schemas."""
    paths = raw_paths(out_dir)
    return {
        "prices": read_stored(spark, paths["prices"], schemas.RAW_PRICES),
        "dividends": read_stored(spark, paths["dividends"], schemas.RAW_DIVIDENDS),
        "fundamentals": read_stored(spark, paths["fundamentals"], schemas.RAW_FUNDAMENTALS),
    }


def first_tickers(universe: DataFrame, n: int = 3) -> DataFrame:
    """The universe cut to the ``n`` tickers that sort first by code point (a top-n, not a sample)."""
    first = universe.select("ticker").orderBy("ticker").limit(n)
    return universe.join(first, "ticker", "left_semi")


def default_out_dir(spark: SparkSession, data_dir: str, purpose: str) -> str:
    return work_dir(spark, purpose, input_tag(data_dir))


def land_vendor_feeds_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily landing run over the landed tables of ``data_dir``."""
    landed = Landed.read(spark, data_dir)
    return land(spark, landed, default_out_dir(spark, data_dir, "landing"), run_date)


def dry_run_first_three_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """A trial landing run for the first three universe tickers, written to a separate location."""
    landed = Landed.read(spark, data_dir)
    landed.securities = first_tickers(landed.securities, 3)
    return land(spark, landed, default_out_dir(spark, data_dir, "trial"), run_date)


def normalize_price_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price bars shaped as raw price rows over ten years."""
    return feeds.normalize_price_feed(read_landed(spark, data_dir, "price_feed"))


def normalize_dividend_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed dividend events shaped as raw dividend rows."""
    return feeds.normalize_dividend_feed(read_landed(spark, data_dir, "dividend_feed"))


def flatten_fundamentals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor payload of a universe ticker, flattened."""
    return feeds.flatten_fundamentals(read_landed(spark, data_dir, "vendor_payloads"), read_landed(spark, data_dir, "securities"))


def latest_fundamentals_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fundamentals snapshot, written as the raw fundamentals table."""
    payloads = read_landed(spark, data_dir, "vendor_payloads")
    snapshot = feeds.latest_fundamentals_snapshot(payloads, read_landed(spark, data_dir, "securities"))
    return write_table(snapshot, f"{default_out_dir(spark, data_dir, 'snapshot')}/raw_fundamentals")


def quarantine_failed_tickers_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Remove the run's failed tickers from the three landed feeds and count what went."""
    landed = Landed.read(spark, data_dir)
    failed = ingest.failed_tickers(landed.fetch_failures, run_date)
    out = default_out_dir(spark, data_dir, "quarantine")
    feeds_by_name = {"price_feed": landed.price_feed, "dividend_feed": landed.dividend_feed, "vendor_payloads": landed.vendor_payloads}
    failed_side = ingest.failure_side(failed)
    run_together([lambda f=f, n=n: write_table(ingest.quarantine(f, failed_side), f"{out}/{n}") for n, f in feeds_by_name.items()])
    return ingest.quarantine_report(failed, landed.price_feed, landed.dividend_feed, landed.vendor_payloads)


def refresh_raw_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged raw price history from every landed run."""
    merged = history.refresh_raw_prices(read_landed(spark, data_dir, "price_feed"))
    return write_table(merged, f"{default_out_dir(spark, data_dir, 'refresh')}/raw_prices")


def refresh_raw_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged raw dividend history from every landed run."""
    merged = history.refresh_raw_dividends(read_landed(spark, data_dir, "dividend_feed"))
    return write_table(merged, f"{default_out_dir(spark, data_dir, 'refresh')}/raw_dividends")


def fundamentals_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the dated versions of every company from all archived payloads."""
    tickers = read_landed(spark, data_dir, "securities").select("ticker")
    payloads = read_landed(spark, data_dir, "payload_archive").join(tickers, "ticker", "left_semi")
    built = versions.company_versions(versions.tracked_values(payloads))
    return write_table(built, f"{default_out_dir(spark, data_dir, 'fundamentals')}/history")


def quarantine_unusable_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every price and dividend row that can't reach the reports, and count them per ticker and reason."""
    universe, out = read_landed(spark, data_dir, "securities"), default_out_dir(spark, data_dir, "unusable")
    prices = unusable.unusable_rows(read_landed(spark, data_dir, "price_feed"), universe, "close")
    dividends = unusable.unusable_rows(read_landed(spark, data_dir, "dividend_feed"), universe, "Dividends")
    prices, dividends = run_together([lambda: write_table(prices, f"{out}/prices"), lambda: write_table(dividends, f"{out}/dividends")])
    return unusable.unusable_report(prices, "prices", "bar_time").unionByName(unusable.unusable_report(dividends, "dividends", "Date"))


def plan_refetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the list of trading days without a usable price, for the next extraction."""
    gaps = watch.missing_price_days(read_landed(spark, data_dir, "price_feed"), read_landed(spark, data_dir, "securities"))
    return write_table(gaps, f"{default_out_dir(spark, data_dir, 'refetch')}/missing_days")


# DuckDB statements of the landing jobs over the landed tables.
_NUMERIC_KEYS = [(name, key) for name, key in feeds.VENDOR_KEYS.items() if name not in feeds.TEXT_FIELDS]


def flatten_sql(source: str) -> str:
    text = [f"json_extract_string(p.payload, '$.{feeds.VENDOR_KEYS[n]}') as {n}" for n in ("long_name", "sector", "industry")]
    numbers = {n: f"cast(json_extract_string(p.payload, '$.{k}') as double)" for n, k in _NUMERIC_KEYS}
    order = [
        "market_cap", "trailing_pe", "forward_pe", "price_to_book", "enterprise_value", "ebitda",
        "enterprise_to_ebitda", "payout_ratio", "dividend_yield", "dividend_rate", "trailing_eps",
        "book_value", "fifty_two_week_high", "fifty_two_week_low",
    ]
    return f"""
        select p.ticker, {text[0]}, {text[1]}, {text[2]},
               cast(s.consecutive_years as bigint) as consecutive_years,
               {", ".join(f"{numbers[n]} as {n}" for n in order)},
               case when json_exists(p.payload, '$.currency') then json_extract_string(p.payload, '$.currency')
                    else 'USD' end as currency,
               timezone('UTC', p.fetched_at) as extracted_at
        from {source} p join securities s on p.ticker = s.ticker"""


NORMALIZE_PRICE_FEED_SQL = """
select ticker,
       cast(cast(timezone('UTC', bar_time) as date) as timestamp) as date,
       case when isnan(open) then null else open end as open,
       case when isnan(high) then null else high end as high,
       case when isnan(low) then null else low end as low,
       case when isnan(close) then null else close end as close,
       volume
from price_feed
where bar_time >= timestamptz '2016-09-15 00:00:00+00'
"""

NORMALIZE_DIVIDEND_FEED_SQL = """
select ticker,
       cast(cast(timezone('UTC', "Date") as date) as timestamp) as date,
       case when isnan("Dividends") then null else "Dividends" end as amount
from dividend_feed
"""

FLATTEN_FUNDAMENTALS_SQL = flatten_sql("vendor_payloads")

LATEST_FUNDAMENTALS_SNAPSHOT_SQL = f"""
with latest as (
    select * from (
        select *, row_number() over (partition by ticker order by fetched_at desc, run_id desc, payload desc) as rn
        from vendor_payloads
        where ticker in (select ticker from securities)
    ) where rn = 1
)
{flatten_sql("latest")}
"""

QUARANTINE_FAILED_TICKERS_SQL = """
with failed as (
    select distinct ticker from fetch_failures
    where cast(timezone('UTC', failed_at) as date) = date '2026-09-15'
)
select f.ticker,
       (select count(*) from price_feed p where p.ticker = f.ticker) as price_rows,
       (select count(*) from dividend_feed d where d.ticker = f.ticker) as dividend_rows,
       (select count(*) from vendor_payloads v where v.ticker = f.ticker) as payload_rows
from failed f
"""

_LATEST_DELIVERY = """
    select * from (
        select *, max(landed_at) over (partition by ticker, {time}) as latest from {table}
    ) where landed_at = latest"""

REFRESH_RAW_PRICES_SQL = f"""
with merged as ({_LATEST_DELIVERY.format(time="bar_time", table="price_feed")})
select ticker,
       cast(cast(timezone('UTC', bar_time) as date) as timestamp) as date,
       case when isnan(open) then null else open end as open,
       case when isnan(high) then null else high end as high,
       case when isnan(low) then null else low end as low,
       case when isnan(close) then null else close end as close,
       volume, run_id, landed_at
from merged
"""

REFRESH_RAW_DIVIDENDS_SQL = f"""
with merged as ({_LATEST_DELIVERY.format(time='"Date"', table="dividend_feed")})
select ticker,
       cast(cast(timezone('UTC', "Date") as date) as timestamp) as date,
       case when isnan("Dividends") then null else "Dividends" end as amount,
       run_id, landed_at
from merged
"""


def _landing_sql(universe: str) -> str:
    cutoff = "timestamptz '2026-09-16 00:00:00+00'"
    return f"""
with universe as ({universe}),
failed as (
    select distinct ticker from fetch_failures
    where cast(timezone('UTC', failed_at) as date) = date '2026-09-15' and failed_at < {cutoff}
),
prices as (
    select * from (
        select *, max(landed_at) over (partition by ticker, bar_time) as latest
        from price_feed
        where landed_at < {cutoff} and bar_time >= timestamptz '2016-09-15 00:00:00+00'
          and ticker in (select ticker from universe) and ticker not in (select ticker from failed)
    ) where landed_at = latest
),
dividends as (
    select * from (
        select *, max(landed_at) over (partition by ticker, "Date") as latest
        from dividend_feed
        where landed_at < {cutoff}
          and ticker in (select ticker from universe) and ticker not in (select ticker from failed)
    ) where landed_at = latest
),
snapshot as (
    select distinct ticker from vendor_payloads
    where fetched_at < {cutoff}
      and ticker in (select ticker from universe) and ticker not in (select ticker from failed)
)
select u.ticker,
       (select count(*) from prices p where p.ticker = u.ticker) as price_rows,
       (select count(*) from dividends d where d.ticker = u.ticker) as dividend_rows,
       (select count(*) from snapshot f where f.ticker = u.ticker) as fundamentals_rows,
       u.ticker in (select ticker from failed) as failed
from universe u
"""


LAND_VENDOR_FEEDS_SQL = _landing_sql("select ticker from securities")
DRY_RUN_FIRST_THREE_SQL = _landing_sql("select ticker from securities order by ticker limit 3")
