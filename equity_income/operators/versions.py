"""Dated versions of what the vendor says about a company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.sources.feeds import TEXT_FIELDS, VENDOR_KEYS

TRACKED = ("long_name", "industry", "dividend_rate")


def tracked_values(payloads: DataFrame) -> DataFrame:
    """The tracked values of each payload; NULL where the payload says nothing of one."""
    fields = [T.StructField(VENDOR_KEYS[c], T.StringType() if c in TEXT_FIELDS else T.DoubleType()) for c in TRACKED]
    parsed = payloads.withColumn("_p", F.from_json("payload", T.StructType(fields), {"mode": "PERMISSIVE"}))
    return parsed.select("ticker", "run_id", F.col("fetched_at").alias("valid_from"), *[F.col(f"_p.{VENDOR_KEYS[c]}").alias(c) for c in TRACKED])


def company_versions(values: DataFrame) -> DataFrame:
    """One row per ticker and unbroken run of equal values, from ``valid_from`` to the next version's.

    A NULL says nothing: the last known value holds on, so only a different
    value starts a version.  The first row of a ticker always does.
    """
    in_order = Window.partitionBy("ticker").orderBy("valid_from", "run_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = values.select("ticker", "run_id", "valid_from", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in TRACKED])
    now = F.struct(*TRACKED)
    marked = carried.withColumn("_starts", ~now.eqNullSafe(F.lag(now).over(in_order)))
    starts = marked.where("_starts").withColumn("valid_to", F.lead("valid_from").over(in_order))
    return starts.select("ticker", "run_id", "valid_from", "valid_to", *TRACKED)


def add_runs(history: DataFrame, values: DataFrame) -> DataFrame:
    """``history`` brought up to date with the values of later runs.

    The current version of a ticker stands for all its payloads so far, so
    adding runs one by one in order gives the same table as a full rebuild.
    """
    current = history.where("valid_to is null").drop("valid_to")
    return history.where("valid_to is not null").unionByName(company_versions(current.unionByName(values)))
