"""Structured Streaming jobs over landed feed files.

Landed price and dividend files are read as a file stream with the
declared schema; each job checkpoints its progress, so a stopped job
restarts where it left off, and its sink update is idempotent per
micro-batch, so a replayed batch neither loses nor repeats rows.

* ``land_prices`` / ``land_dividends`` add arriving deliveries to the raw
  history (the version landed last wins per exact key when it is read);
* ``latest_prices`` keeps each ticker's latest usable close, from a
  streaming aggregation whose state holds one row per ticker;
* ``annual_totals`` keeps per-ticker yearly sums and counts, from a
  streaming aggregation whose state holds one row per ticker and year;
  growth over the prior observed year is derived from the totals when read;
* ``corrected_totals`` keeps the same totals while the vendor restates or
  withdraws payments, by adding up anew the years that a batch touches;
* ``year_end_prices`` keeps each ticker's last close per calendar year the
  same way, so buy signals can be derived from two small per-year tables
  instead of the whole price history (``buy_signals_from_tables``).

Late rows need no watermark: the state is bounded by the number of
tickers (and years), not by time, and every row counts once whenever it
arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equity_income import schemas
from equity_income.functions import calendar_year, is_usable_positive, utc_date
from equity_income.operators import cleaning, metrics, reports, series
from equity_income.operators.metrics import DEFAULT_AS_OF, with_growth
from equity_income.plans import landing as landing_sql
from equity_income.session import input_tag, work_dir
from equity_income.sources.history import BATCH_COLUMN, DIVIDEND_KEYS, latest_landed, refresh_raw_dividends, refresh_raw_prices
from equity_income.sources.tables import conform, landed_path, read_landed
from equity_income.streaming.upsert import read_batches, read_latest, write_batch

# Landed files taken per micro-batch, so a backlog (the first run over a
# long history) is merged in bounded steps rather than one huge batch.
MAX_FILES_PER_BATCH = 256

LATEST_PRICES_SCHEMA = schemas.LATEST_PRICES
ANNUAL_TOTALS_SCHEMA = schemas.ddl("ticker string, dividend_year bigint, annual_dividend double, payment_count bigint")


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files in ``folder`` (optionally only names matching ``pattern``).

    The files are read with the types they have and then cast to ``schema``.
    """
    at = f"{folder}/{pattern}" if pattern else folder
    reader = spark.readStream.schema(spark.read.parquet(at).schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(folder), schema)


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_prices(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add an arriving price feed to the raw price history at ``table``; ``landed_prices`` reads it."""
    return _start(feed, lambda batch, batch_id: write_batch(table, batch, batch_id), checkpoint, "append", available_now)


def land_dividends(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add an arriving dividend feed to the raw dividend history at ``table``; ``landed_dividends`` reads it."""
    return _start(feed, lambda batch, batch_id: write_batch(table, batch, batch_id), checkpoint, "append", available_now)


def landed_prices(spark: SparkSession, table: str) -> DataFrame:
    """The raw price history kept by ``land_prices``: of each bar, the version landed last."""
    return refresh_raw_prices(read_batches(spark, table, schemas.PRICE_FEED))


def landed_dividends(spark: SparkSession, table: str) -> DataFrame:
    """The raw dividend history kept by ``land_dividends``: of each payment, the version landed last."""
    return refresh_raw_dividends(read_batches(spark, table, schemas.DIVIDEND_FEED))


def latest_prices(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each ticker's latest usable close current at ``table``.

    The streaming aggregate is combined within each micro-batch before its
    shuffle, so a ticker printing all day costs one partial row per task.
    """
    usable = feed.filter(is_usable_positive("close")).select(
        "ticker", utc_date("bar_time").alias("price_date"), F.col("close").alias("close_price")
    )
    latest = usable.groupBy("ticker").agg(F.max(F.struct("price_date", "close_price")).alias("_top"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ticker", F.col("_top.price_date").alias("price_as_of"), F.col("_top.close_price").alias("current_price"))
        write_batch(table, rows, batch_id)

    return _start(latest, handle, checkpoint, "update", available_now)


def annual_totals(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep yearly dividend totals and payment counts per ticker current at ``table``.

    Each micro-batch adds the totals it changes.
    """
    pays = feed.filter(is_usable_positive("Dividends")).select(
        "ticker",
        calendar_year(utc_date("Date")).alias("dividend_year"),
        F.col("Dividends").alias("amount"),
    )
    totals = pays.groupBy("ticker", "dividend_year").agg(
        F.sum("amount").alias("annual_dividend"), F.count(F.lit(1)).alias("payment_count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(table, batch, batch_id)

    return _start(totals, handle, checkpoint, "update", available_now)


def corrected_totals(spark: SparkSession, payments: DataFrame, deliveries: str, totals: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep yearly dividend totals right while payments and their corrections arrive in any order.

    Every delivery is kept at ``deliveries``.  After each micro-batch the
    tickers and years it touches are added up anew from the versions landed
    last, and stored at ``totals``; a year that lost all its payments gets a
    count of 0.  A repeated batch replaces its own rows in both tables.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(deliveries, batch, batch_id)
        stored = read_batches(spark, deliveries, schemas.DIVIDEND_FEED).withColumn("dividend_year", calendar_year(utc_date("Date")))
        touched = stored.where(F.col(BATCH_COLUMN) == batch_id).select("ticker", "dividend_year").distinct()
        versions = latest_landed(stored.join(touched, ["ticker", "dividend_year"], "left_semi"), DIVIDEND_KEYS)
        added = metrics.annual_totals(cleaning.clean_dividends(versions))
        rows = touched.join(added, ["ticker", "dividend_year"], "left")
        write_batch(totals, rows.select("ticker", "dividend_year", "annual_dividend", F.coalesce("payment_count", F.lit(0)).alias("payment_count")), batch_id)

    return _start(payments, handle, checkpoint, "append", available_now)


def corrected_annual_dividends(spark: SparkSession, totals: str) -> DataFrame:
    """Annual dividends with growth, from a table kept by ``corrected_totals``."""
    return with_growth(read_latest(spark, totals, ANNUAL_TOTALS_SCHEMA, ["ticker", "dividend_year"]).where("payment_count > 0"))


def year_end_prices(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each ticker's last usable close per calendar year current at ``table``.

    The state holds one row per ticker and year; a late print for an
    earlier day of a year changes nothing, a later one replaces the year's
    close.
    """
    usable = feed.filter(is_usable_positive("close")).select(
        "ticker", utc_date("bar_time").alias("price_date"), F.col("close").alias("close_price")
    )
    yearly = usable.groupBy("ticker", calendar_year("price_date").alias("price_year")).agg(
        F.max(F.struct("price_date", "close_price")).alias("_last")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "ticker",
            "price_year",
            F.col("_last.price_date").alias("year_end_date"),
            F.col("_last.close_price").alias("year_end_price"),
        )
        write_batch(table, rows, batch_id)

    return _start(yearly, handle, checkpoint, "update", available_now)


def buy_signals_from_tables(
    spark: SparkSession,
    year_end_table: str,
    totals_table: str,
    fundamentals: DataFrame,
    universe: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Buy signals from the streamed year-end prices and annual totals.

    Both inputs hold one row per ticker and year, so the signals are
    recomputed cheaply whenever they are read, however long the history.
    """
    year_end = read_latest(spark, year_end_table, schemas.YEAR_END_PRICES, ["ticker", "price_year"])
    annual = annual_dividends_from_totals(spark, totals_table)
    conformed = cleaning.conform_fundamentals(fundamentals, universe)
    cagr = metrics.dividend_cagr(annual, as_of)
    yields = metrics.yield_history(annual, year_end)
    return reports.buy_signals(conformed, yields, cagr, series.latest_prices(year_end))


def annual_dividends_from_totals(spark: SparkSession, table: str) -> DataFrame:
    """Annual dividends with growth, from a totals table kept by ``annual_totals``."""
    return with_growth(read_latest(spark, table, ANNUAL_TOTALS_SCHEMA, ["ticker", "dividend_year"]))


def _feed_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream from, and the file name to look for where the table is a single file.

    Spark's own file system layer is asked, so storage addresses work too.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(landed_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return landed_path(data_dir, name), None
    return data_dir, f"{name}.parquet"


# Layout of the stored stream tables.  A table and its checkpoint live side
# by side under this version, so a change of layout starts a fresh pair
# instead of resuming a checkpoint against a table it does not match.
STORE_VERSION = "v2"


def _locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = work_dir(spark, "streams", STORE_VERSION, name, input_tag(data_dir))
    return f"{base}/table", f"{base}/checkpoint"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_price_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed price feed into the raw price history and return it."""
    folder, pattern = _feed_source(spark, data_dir, "price_feed")
    table, checkpoint = _locations(spark, data_dir, "price_landing")
    _run(land_prices(spark, read_feed_stream(spark, folder, schemas.PRICE_FEED, pattern, MAX_FILES_PER_BATCH), table, checkpoint))
    return landed_prices(spark, table)


def stream_dividend_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed dividend feed into the raw dividend history and return it."""
    folder, pattern = _feed_source(spark, data_dir, "dividend_feed")
    table, checkpoint = _locations(spark, data_dir, "dividend_landing")
    _run(land_dividends(spark, read_feed_stream(spark, folder, schemas.DIVIDEND_FEED, pattern, MAX_FILES_PER_BATCH), table, checkpoint))
    return landed_dividends(spark, table)


def stream_latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed price feed into the current-price table and return it."""
    folder, pattern = _feed_source(spark, data_dir, "price_feed")
    table, checkpoint = _locations(spark, data_dir, "latest_prices")
    _run(latest_prices(spark, read_feed_stream(spark, folder, schemas.PRICE_FEED, pattern, MAX_FILES_PER_BATCH), table, checkpoint))
    return read_latest(spark, table, LATEST_PRICES_SCHEMA, ["ticker"])


def stream_annual_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed dividend feed into yearly totals and return them with growth."""
    folder, pattern = _feed_source(spark, data_dir, "dividend_feed")
    table, checkpoint = _locations(spark, data_dir, "annual_dividends")
    _run(annual_totals(spark, read_feed_stream(spark, folder, schemas.DIVIDEND_FEED, pattern, MAX_FILES_PER_BATCH), table, checkpoint))
    return annual_dividends_from_totals(spark, table)


def stream_corrected_dividends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments and the vendor's corrections into yearly totals and return them with growth."""
    table, checkpoint = _locations(spark, data_dir, "corrected_dividends")
    feeds = []
    for name in ("dividend_feed", "dividend_corrections"):
        folder, pattern = _feed_source(spark, data_dir, name)
        feeds.append(read_feed_stream(spark, folder, schemas.DIVIDEND_FEED, pattern, MAX_FILES_PER_BATCH))
    _run(corrected_totals(spark, feeds[0].unionByName(feeds[1]), f"{table}/deliveries", f"{table}/totals", checkpoint))
    return corrected_annual_dividends(spark, f"{table}/totals")


def stream_buy_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into per-year tables and return the buy signals they give."""
    price_folder, price_pattern = _feed_source(spark, data_dir, "price_feed")
    dividend_folder, dividend_pattern = _feed_source(spark, data_dir, "dividend_feed")
    year_end_table, year_end_checkpoint = _locations(spark, data_dir, "signal_year_end_prices")
    totals_table, totals_checkpoint = _locations(spark, data_dir, "signal_annual_totals")
    prices = read_feed_stream(spark, price_folder, schemas.PRICE_FEED, price_pattern, MAX_FILES_PER_BATCH)
    dividends = read_feed_stream(spark, dividend_folder, schemas.DIVIDEND_FEED, dividend_pattern, MAX_FILES_PER_BATCH)
    _run(year_end_prices(spark, prices, year_end_table, year_end_checkpoint))
    _run(annual_totals(spark, dividends, totals_table, totals_checkpoint))
    fundamentals = read_landed(spark, data_dir, "fundamentals")
    universe = read_landed(spark, data_dir, "securities")
    return buy_signals_from_tables(spark, year_end_table, totals_table, fundamentals, universe)


# Once every row has arrived, each streamed table equals its batch job, so
# the batch statements state the final sink contents.
STREAM_PRICE_LANDING_SQL = landing_sql.REFRESH_RAW_PRICES_SQL
STREAM_DIVIDEND_LANDING_SQL = landing_sql.REFRESH_RAW_DIVIDENDS_SQL
