"""Replay the daily run for every past run day: which signals would it have reported?

A run day is a UTC day on which payloads were fetched.  Its signals come only
from rows that had landed by the end of that day, so deliveries that follow
never change them, and a stored replay can be extended day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_income import schemas
from equity_income.functions import utc_date, utc_day_start
from equity_income.operators import replay
from equity_income.plans.landing import Landed, default_out_dir
from equity_income.sources.tables import read_landed, read_stored, stored_version, write_table


def read_archive(spark: SparkSession, data_dir: str) -> Landed:
    """The landed tables of ``data_dir``, with the payloads of all past runs."""
    names = ("securities", "price_feed", "dividend_feed", "payload_archive", "fetch_failures")
    return Landed(*(read_landed(spark, data_dir, n) for n in names))


def replayed_states(landed: Landed, after: dt.date | None = None) -> DataFrame | None:
    """Signal states of all run days later than ``after`` (default: all); None when there is no such day.

    Only the first and last run day pass through the driver.
    """
    fetched = landed.vendor_payloads
    if after is not None:
        fetched = fetched.where(F.col("fetched_at") >= utc_day_start(after + dt.timedelta(days=1)))
    days = fetched.select(utc_date("fetched_at").alias("run_date")).distinct()
    first, last = days.agg(F.min("run_date"), F.max("run_date")).first()
    if first is None:
        return None
    tickers = landed.securities.select("ticker").distinct()
    return replay.signal_states(tickers, landed.price_feed, landed.dividend_feed, landed.vendor_payloads, landed.fetch_failures, days, first, last)


def replay_signals(landed: Landed, after: dt.date | None = None) -> DataFrame:
    """The buy signals of every run day later than ``after``, one row per day and signalled ticker."""
    states = replayed_states(landed, after)
    if states is None:
        return landed.securities.sparkSession.createDataFrame([], schemas.REPLAYED_SIGNALS)
    return states.where("signalled").drop("signalled")


def extend_signals(landed: Landed, path: str) -> DataFrame:
    """Bring the stored replay at ``path`` up to the latest run day and return it.

    Starts the table if there is none.  Days after its latest stored signal
    are computed and added; earlier ones are taken over.  The result is
    written as a new version, so a stop leaves the earlier one in place and
    the next try does the same days again, once.
    """
    spark = landed.securities.sparkSession
    if stored_version(spark, path) is None:
        return write_table(replay_signals(landed), path)
    stored = read_stored(spark, path)
    latest = stored.agg(F.max("run_date")).first()[0]
    return write_table(stored.unionByName(replay_signals(landed, latest)), path)


def signal_alerts(landed: Landed) -> DataFrame:
    """When each company's signal began and ended, over all run days."""
    states = replayed_states(landed)
    if states is None:
        return landed.securities.sparkSession.createDataFrame([], schemas.SIGNAL_ALERTS)
    return replay.signal_changes(states)


def extend_alerts(landed: Landed, path: str) -> DataFrame:
    """Add the alerts of the run days after the latest stored alert to the table at ``path``, and return it.

    A day that was processed before without an alert gives none again, so
    repeating a day never repeats an alert.
    """
    spark = landed.securities.sparkSession
    if stored_version(spark, path) is None:
        return write_table(signal_alerts(landed), path)
    stored = read_stored(spark, path)
    states = replayed_states(landed, stored.agg(F.max("run_date")).first()[0])
    return stored if states is None else write_table(stored.unionByName(replay.signal_changes(states, stored)), path)


def signal_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts of all past run days anew."""
    return write_table(signal_alerts(read_archive(spark, data_dir)), f"{default_out_dir(spark, data_dir, 'backfill')}/alerts")


def backfill_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the signals of all past run days anew."""
    return write_table(replay_signals(read_archive(spark, data_dir)), f"{default_out_dir(spark, data_dir, 'backfill')}/signals")
