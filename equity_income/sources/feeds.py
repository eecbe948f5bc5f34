"""Shape landed vendor feeds into the raw price, dividend and fundamentals tables.

The vendor delivers daily bars and dividend events with capitalised,
space-separated headers and zoned timestamps, and fundamentals as one JSON
object per security and fetch.  These functions turn them into flat typed
rows placed on UTC days, entirely with Spark expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.functions import midnight_of, nan_to_null, utc_day_start, utc_wall_time
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.operators.series import latest_per_key

PRICE_COLUMNS = ("open", "high", "low", "close")

# Vendor JSON keys of the fundamentals snapshot, by output column.
VENDOR_KEYS = {
    "long_name": "longName",
    "sector": "sector",
    "industry": "industry",
    "market_cap": "marketCap",
    "trailing_pe": "trailingPE",
    "forward_pe": "forwardPE",
    "price_to_book": "priceToBook",
    "enterprise_value": "enterpriseValue",
    "ebitda": "ebitda",
    "enterprise_to_ebitda": "enterpriseToEbitda",
    "payout_ratio": "payoutRatio",
    "dividend_yield": "dividendYield",
    "dividend_rate": "dividendRate",
    "trailing_eps": "trailingEps",
    "book_value": "bookValue",
    "fifty_two_week_high": "fiftyTwoWeekHigh",
    "fifty_two_week_low": "fiftyTwoWeekLow",
}
TEXT_FIELDS = ("long_name", "sector", "industry")
DEFAULT_CURRENCY = "USD"


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and replace spaces with underscores."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def _time_column(df: DataFrame) -> str:
    for name in ("bar_time", "date"):
        if name in df.columns:
            return name
    raise ValueError(f"no bar time or date column in {df.columns}")


def history_start(as_of: dt.date | str, years: int) -> dt.date:
    """``as_of`` moved back ``years`` calendar years (29 February becomes 28)."""
    day = as_date(as_of)
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def normalize_price_feed(feed: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
    """Raw price rows: ticker, UTC-midnight date and OHLCV, for the last ``years`` years.

    Headers are snake-cased and only the OHLCV columns present are kept
    (vendor extras are dropped).  Nothing is filtered on values: NULL, zero
    and negative closes and repeated rows stay; NaN becomes NULL.  The date
    bound is applied to the instant itself, so it reaches the Parquet scan.
    """
    f = snake_case_columns(feed)
    time_col = _time_column(f)
    dtype = f.schema[time_col].dataType
    start = history_start(as_of, years)
    if isinstance(dtype, T.TimestampType):
        bound = F.col(time_col) >= utc_day_start(start)
    else:
        bound = midnight_of(time_col, dtype) >= F.lit(start.isoformat()).cast(T.TimestampNTZType())
    prices = [
        (nan_to_null(c) if c in f.columns else F.lit(None).cast(T.DoubleType())).alias(c) for c in PRICE_COLUMNS
    ]
    volume = (F.col("volume") if "volume" in f.columns else F.lit(None)).cast(T.LongType()).alias("volume")
    return f.filter(bound).select("ticker", midnight_of(time_col, dtype).alias("date"), *prices, volume)


def normalize_dividend_feed(feed: DataFrame) -> DataFrame:
    """Raw dividend rows: ticker, UTC-midnight date and amount (NaN as NULL), all kept."""
    f = snake_case_columns(feed)
    time_col = _time_column(f)
    amount = "dividends" if "dividends" in f.columns else "amount"
    return f.select(
        "ticker",
        midnight_of(time_col, f.schema[time_col].dataType).alias("date"),
        nan_to_null(F.col(amount).cast(T.DoubleType())).alias("amount"),
    )


def _payload_schema() -> T.StructType:
    fields = [
        T.StructField(key, T.StringType() if name in TEXT_FIELDS else T.DoubleType(), True)
        for name, key in VENDOR_KEYS.items()
    ]
    fields.append(T.StructField("currency", T.StringType(), True))
    return T.StructType(fields)


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Parse vendor JSON into one flat column per snapshot field.

    Keys match case-sensitively; an absent key or a JSON null gives NULL
    and JSON integers become doubles.  ``currency`` defaults to USD only
    when the key is absent: an explicit null stays NULL.
    """
    parsed = payloads.withColumn("_p", F.from_json("payload", _payload_schema(), {"mode": "PERMISSIVE"}))
    has_currency = F.coalesce(F.array_contains(F.json_object_keys("payload"), "currency"), F.lit(False))
    currency = F.when(has_currency, F.col("_p.currency")).otherwise(F.lit(DEFAULT_CURRENCY))
    return parsed.select(
        "*",
        *[F.col(f"_p.{key}").alias(name) for name, key in VENDOR_KEYS.items()],
        currency.alias("currency"),
    ).drop("_p")


def flatten_fundamentals(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """One snapshot row per payload of a universe ticker (exact match).

    The streak comes from the universe and ``extracted_at`` is the fetch
    time as a UTC wall-clock time.
    """
    seed = universe.select("ticker", F.col("consecutive_years").cast(T.LongType()).alias("consecutive_years"))
    mine = payloads.join(seed, "ticker", "inner")
    flat = flatten_payloads(mine)
    return flat.select(
        "ticker",
        "long_name",
        "sector",
        "industry",
        "consecutive_years",
        "market_cap",
        "trailing_pe",
        "forward_pe",
        "price_to_book",
        "enterprise_value",
        "ebitda",
        "enterprise_to_ebitda",
        "payout_ratio",
        "dividend_yield",
        "dividend_rate",
        "trailing_eps",
        "book_value",
        "fifty_two_week_high",
        "fifty_two_week_low",
        "currency",
        utc_wall_time("fetched_at").alias("extracted_at"),
    )


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Each ticker's most recently fetched payload.

    An aggregate keeps one candidate per ticker per task before the shuffle,
    so the JSON text of older fetches never crosses the network.
    """
    return latest_per_key(payloads, ["ticker"], ["fetched_at"], ["run_id", "payload"])


def latest_fundamentals_snapshot(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """The current snapshot: each universe ticker's latest payload, flattened.

    Payloads are restricted to the universe first and only the latest ones
    are parsed.
    """
    tickers = universe.select("ticker")
    mine = payloads.join(tickers, "ticker", "left_semi")
    return flatten_fundamentals(latest_payloads(mine), universe)


def combine_feed_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append landed batches by column name, keeping duplicates.

    Batches without rows are skipped, so their column sets do not widen
    the result; when all are empty, so is the result, with the columns of
    all.  A column missing from a batch is NULL in its rows.  Which
    batches hold rows is found in one job (at most one row read per batch),
    and the union is built as a balanced tree so many batches give a
    shallow plan.
    """
    batches = list(batches)
    if not batches:
        raise ValueError("no batches")
    probes = [b.select(F.lit(i).alias("batch")).limit(1) for i, b in enumerate(batches)]
    non_empty = {r.batch for r in _balanced_union(probes, by_name=False).collect()}
    kept = [b for i, b in enumerate(batches) if i in non_empty]
    return _balanced_union(kept or batches, by_name=True)


def _balanced_union(frames: list[DataFrame], by_name: bool) -> DataFrame:
    while len(frames) > 1:
        pairs = []
        for i in range(0, len(frames), 2):
            if i + 1 == len(frames):
                pairs.append(frames[i])
            elif by_name:
                pairs.append(frames[i].unionByName(frames[i + 1], allowMissingColumns=True))
            else:
                pairs.append(frames[i].union(frames[i + 1]))
        frames = pairs
    return frames[0]
