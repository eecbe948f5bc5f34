"""Merge landed runs into the current raw history: the version landed last wins.

A vendor restates bars and dividend events, and deliveries arrive late.
For every exact key (ticker and bar time, or ticker and ex-date time) the
current history keeps exactly the rows whose ``landed_at`` is the key's
latest; exact repeats of that delivery all stay.

``LandedHistory`` keeps such a history as a Parquet table partitioned by
calendar month (of the UTC day) and applies new batches to it.  Only the
months a batch touches are read and rewritten (dynamic partition
overwrite): a daily delivery with some late and restated rows rewrites a
month or two, not the whole history or its current year.  Each
stored row remembers the batch that brought it, so applying a batch again
after a failure first removes that batch's own rows and gives the same
table: a replay neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import nan_to_null, utc_midnight
from equity_income.schemas import DIVIDEND_FEED, PRICE_FEED
from equity_income.session import ensure_checkpoint_dir

PRICE_KEYS = ("ticker", "bar_time")
DIVIDEND_KEYS = ("ticker", "Date")
STORED_DIVIDEND_KEYS = ("ticker", "ex_time")
BATCH_COLUMN = "_batch"
MONTH_COLUMN = "_month"


def latest_landed(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``landed_at`` equals the latest ``landed_at`` of their key.

    The latest delivery per exact key is an aggregate (combined on the map
    side), and the rows are kept by a semi-join on key and time.  Unlike a
    window, which must hold every row of a key in one task, the join lets
    adaptive execution split a key whose copies make up a large share of
    the feed across many tasks.
    """
    latest = feed.groupBy(*keys).agg(F.max("landed_at").alias("_latest"))
    f, l = feed.alias("_f"), latest.alias("_l")
    same = [F.col(f"_f.{k}").eqNullSafe(F.col(f"_l.{k}")) for k in keys]
    cond = reduce(lambda a, b: a & b, same, F.col("_f.landed_at") == F.col("_l._latest"))
    return f.join(l, cond, "left_semi").select(*[F.col(f"_f.{c}").alias(c) for c in feed.columns])


def price_history_rows(feed: DataFrame) -> DataFrame:
    """Landed price rows in the shape of the raw history (plus the exact bar time)."""
    return feed.select(
        "ticker",
        "bar_time",
        utc_midnight("bar_time").alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast(T.LongType()).alias("volume"),
        "run_id",
        "landed_at",
    )


def dividend_history_rows(feed: DataFrame) -> DataFrame:
    """Landed dividend rows in the shape of the raw history (plus the exact ex-date time)."""
    return feed.select(
        "ticker",
        F.col("Date").alias("ex_time"),
        utc_midnight("Date").alias("date"),
        nan_to_null("Dividends").alias("amount"),
        "run_id",
        "landed_at",
    )


PRICE_OUTPUT = ("ticker", "date", "open", "high", "low", "close", "volume", "run_id", "landed_at")
DIVIDEND_OUTPUT = ("ticker", "date", "amount", "run_id", "landed_at")


def refresh_raw_prices(feed: DataFrame) -> DataFrame:
    """The current raw price history from all landed price runs."""
    return price_history_rows(latest_landed(feed, PRICE_KEYS)).select(*PRICE_OUTPUT)


def refresh_raw_dividends(feed: DataFrame) -> DataFrame:
    """The current raw dividend history from all landed dividend runs."""
    return dividend_history_rows(latest_landed(feed, DIVIDEND_KEYS)).select(*DIVIDEND_OUTPUT)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when there is none yet."""
    found = read_if_exists(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


class LandedHistory:
    """A latest-delivery history stored at ``path`` and updated batch by batch.

    ``shape`` turns landed rows into stored rows; ``keys`` are the exact
    key columns and ``output`` the columns a reader sees.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], shape, output: Sequence[str], landed_schema: T.StructType):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self.shape = shape
        self.output = tuple(output)
        stored = shape(spark.createDataFrame([], landed_schema))
        self.schema = T.StructType(
            stored.schema.fields
            + [T.StructField(BATCH_COLUMN, T.LongType(), True), T.StructField(MONTH_COLUMN, T.DateType(), True)]
        )

    def stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def current(self) -> DataFrame:
        """The history as readers see it."""
        return self.stored().select(*self.output)

    def apply(self, landed: DataFrame, batch_id: int) -> None:
        """Merge one batch of landed rows into the history.

        Only the months present in the batch are read and replaced.
        The merged months are checkpointed before the overwrite, so the write
        never reads the files it replaces; the first batch of a new table
        has nothing to merge with and is written directly.
        """
        rows = self.shape(landed).withColumn(BATCH_COLUMN, F.lit(batch_id).cast(T.LongType()))
        month = F.trunc(F.col("date").cast(T.DateType()), "month")
        rows = rows.withColumn(MONTH_COLUMN, month).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()]
            if not months:
                return
            stored = read_if_exists(self.spark, self.path, self.schema)
            if stored is None:
                merged = latest_landed(rows, self.keys)
            else:
                existing = stored.filter(F.col(MONTH_COLUMN).isin(months))
                existing = existing.filter(F.col(BATCH_COLUMN) != F.lit(batch_id))
                merged = latest_landed(existing.unionByName(rows), self.keys).checkpoint(eager=True)
            # Rebalance by month before writing: adaptive execution sizes the
            # write tasks, so each month gets a few full files rather than one
            # small file from every task of the merge.
            (
                merged.hint("rebalance", MONTH_COLUMN)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(MONTH_COLUMN)
                .parquet(self.path)
            )
        finally:
            rows.unpersist()


def price_history(spark: SparkSession, path: str) -> LandedHistory:
    """The merged raw price history stored at ``path``."""
    return LandedHistory(spark, path, PRICE_KEYS, price_history_rows, PRICE_OUTPUT, PRICE_FEED)


def dividend_history(spark: SparkSession, path: str) -> LandedHistory:
    """The merged raw dividend history stored at ``path``."""
    return LandedHistory(spark, path, STORED_DIVIDEND_KEYS, dividend_history_rows, DIVIDEND_OUTPUT, DIVIDEND_FEED)
