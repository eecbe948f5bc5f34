"""Save the yearly histories and the reports as lasting tables, in the order they are presented."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_income.operators import reports
from equity_income.operators.metrics import DEFAULT_AS_OF
from equity_income.plans.landing import default_out_dir
from equity_income.plans.models import TABLE_MODELS, Models, landed_models
from equity_income.session import run_together
from equity_income.sources.tables import open_tables, read_stored, row_positions, write_table

PUBLISHED = ("annual_dividends", "yield_history", *TABLE_MODELS)


def publish_reports(spark: SparkSession, models: Models, target: str) -> DataFrame:
    """Write the published tables under ``target``, name them, and list their rows with their positions.

    The rows of each table are stored in presentation order.  A session with
    a catalogue of its own finds the tables after ``open_reports``.
    """
    def ordered(name: str) -> DataFrame:
        if name == "relative_valuation":  # sorts by the multiple before it is rounded
            return reports.relative_valuation(models.conform_fundamentals, ordered=True)
        return reports.presentation_order(models.model(name), name)

    try:
        run_together([lambda name=name: write_table(ordered(name), f"{target}/{name}") for name in PUBLISHED])
    finally:
        models.release()
    open_reports(spark, target)

    def listed(name: str) -> DataFrame:
        rows = row_positions(read_stored(spark, f"{target}/{name}"))
        keys = {"ticker": "string", "sector": "string", "dividend_year": "bigint"}
        shown = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in keys.items()]
        return rows.select(F.lit(name).alias("report"), "position", *shown)

    return reduce(DataFrame.unionByName, [listed(name) for name in PUBLISHED])


def open_reports(spark: SparkSession, target: str) -> None:
    """Make the tables published under ``target`` queryable by name."""
    open_tables(spark, target, PUBLISHED)


def publish_reports_job(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Publish the histories and reports of the landed tables in ``data_dir``."""
    return publish_reports(spark, landed_models(spark, data_dir, as_of, persist=True), default_out_dir(spark, data_dir, "published"))
