"""Build all models, and run one whole day: land, build, test, check, signal.

``build`` publishes the six intermediate models as named views and writes
the five report tables, replacing earlier versions, then reports how many
rows each model holds.  ``daily_refresh`` lands the vendor feeds, builds the
models on the raw tables the landing wrote, keeps the data-rule and
freshness reports, and returns the buy signals.  Every write replaces its
target, so a rerun after a stop completes the day without repeating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equity_income import schemas
from equity_income.operators import quality
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.plans import checks, landing
from equity_income.plans.models import TABLE_MODELS, VIEW_MODELS, Models, landed_models
from equity_income.session import run_together
from equity_income.sources.tables import publish_tables, publish_views, read_stored, write_table


def build(spark: SparkSession, models: Models, target: str, release: bool = True) -> DataFrame:
    """Publish the views, write the tables under ``target`` and return the model sizes.

    Build ``models`` with ``persist=True``: the shared intermediates are
    then cached for the duration of the build, so the five table writes do
    not recompute them.  With ``release=False`` they stay cached for the
    caller, who releases them.
    """
    try:
        views = {name: models.model(name) for name in VIEW_MODELS}
        publish_views(views)
        tables = {name: models.model(name) for name in TABLE_MODELS}
        stored = publish_tables(tables, target)
        counts = run_together([views[name].count for name in VIEW_MODELS] + [stored[name].count for name in TABLE_MODELS])
        kinds = [(name, "view") for name in VIEW_MODELS] + [(name, "table") for name in TABLE_MODELS]
        sizes = [(name, kind, n) for (name, kind), n in zip(kinds, counts)]
    finally:
        if release:
            models.release()
    return spark.createDataFrame(sizes, schemas.MODEL_SIZES)


def build_models_job(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Build every model from the landed tables of ``data_dir``."""
    target = landing.default_out_dir(spark, data_dir, "models")
    return build(spark, landed_models(spark, data_dir, as_of, persist=True), target)


def noon(day: dt.date | str) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, 12, 0, 0)


def daily_refresh(
    spark: SparkSession,
    landed: landing.Landed,
    out_dir: str,
    run_date: dt.date | str = landing.DEFAULT_RUN_DATE,
    history_dir: str | None = None,
) -> DataFrame:
    """Land the feeds, rebuild the models on the raw tables, test, check, and return the signals.

    With ``history_dir`` the landing merges only the day's deliveries into
    stored histories (see ``landing.raw_tables_from_history``); otherwise it
    rebuilds the raw tables from every landed row.  Landing raises before
    anything is built when no price row was landed.  Validation runs after
    the build and never blocks publishing; its reports are written next to
    the models.
    """
    base = out_dir.rstrip("/")
    raw_source = landing.raw_tables_from_history(spark, landed, history_dir, run_date) if history_dir else None
    audit = landing.land(spark, landed, f"{base}/raw", run_date, raw_source)
    write_table(audit, f"{base}/reports/landing_audit")
    raw = landing.read_raw_tables(spark, f"{base}/raw")
    raw_prices, raw_dividends, raw_fundamentals = raw["prices"], raw["dividends"], raw["fundamentals"]
    models = Models(landed.securities, raw_prices, raw_dividends, raw_fundamentals, as_of=run_date, persist=True)
    try:
        sizes = build(spark, models, f"{base}/models", release=False)
        published = {name: spark.table(name) for name in VIEW_MODELS + TABLE_MODELS}
        freshness = checks.freshness_report(raw_prices, "date", raw_fundamentals, noon(run_date))
        reports = {
            "model_sizes": sizes,
            "data_tests": quality.run_rules(published),
            "freshness": freshness,
        }
        run_together([lambda df=df, name=name: write_table(df, f"{base}/reports/{name}") for name, df in reports.items()])
    finally:
        models.release()
    return read_stored(spark, f"{base}/models/buy_signals")


def daily_refresh_job(spark: SparkSession, data_dir: str, run_date: dt.date | str = landing.DEFAULT_RUN_DATE) -> DataFrame:
    """One whole day over the landed tables of ``data_dir``."""
    out = landing.default_out_dir(spark, data_dir, "daily")
    return daily_refresh(spark, landing.Landed.read(spark, data_dir), out, run_date)
