"""The eleven models and the reports derived from them, as one object.

``Models`` composes the operators lazily.  Each attribute is built once,
so every report that needs, say, the annual dividends shares one plan; with
``persist=True`` the small shared intermediates are also cached, which
matters when several tables are written in one run (Spark does not share
work across separate writes by itself).  The price history is never
cached: it is only read through the year-end reduction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from equity_income.operators import cleaning, metrics, reports, series
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.sources.tables import read_landed

VIEW_MODELS = (
    "clean_prices",
    "clean_dividends",
    "conform_fundamentals",
    "annual_dividends",
    "dividend_cagr",
    "yield_history",
)
TABLE_MODELS = (
    "company_overview",
    "buy_signals",
    "dividend_growth",
    "relative_valuation",
    "sector_summary",
)
MODEL_NAMES = VIEW_MODELS + TABLE_MODELS


Source = DataFrame | Callable[[], DataFrame]


class Models:
    """All models over one set of inputs and one ``as_of`` date.

    ``prices`` and ``dividends`` may be the landed vendor feeds or the raw
    tables of a landing run; ``fundamentals`` is a flat raw snapshot and
    ``universe`` the curated list of securities.  Each input may also be a
    function returning the frame, called only when a model needs it, so a
    report reads only the tables it uses.
    """

    def __init__(
        self,
        universe: Source,
        prices: Source,
        dividends: Source,
        fundamentals: Source,
        as_of: dt.date | str = DEFAULT_AS_OF,
        persist: bool = False,
    ) -> None:
        self._sources = {"universe": universe, "prices": prices, "dividends": dividends, "fundamentals": fundamentals}
        self.as_of = as_date(as_of)
        self._persist = persist
        self._cached: list[DataFrame] = []

    def _input(self, name: str) -> DataFrame:
        source = self._sources[name]
        if not isinstance(source, DataFrame):
            source = self._sources[name] = source()
        return source

    @property
    def universe(self) -> DataFrame:
        return self._input("universe")

    @property
    def prices(self) -> DataFrame:
        return self._input("prices")

    @property
    def dividends(self) -> DataFrame:
        return self._input("dividends")

    @property
    def fundamentals(self) -> DataFrame:
        return self._input("fundamentals")

    def _shared(self, df: DataFrame) -> DataFrame:
        if self._persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return df

    def release(self) -> None:
        """Drop every cached intermediate."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    @cached_property
    def clean_prices(self) -> DataFrame:
        return cleaning.clean_prices(self.prices)

    @cached_property
    def clean_dividends(self) -> DataFrame:
        return cleaning.clean_dividends(self.dividends)

    @cached_property
    def conform_fundamentals(self) -> DataFrame:
        return self._shared(cleaning.conform_fundamentals(self.fundamentals, self.universe))

    @cached_property
    def annual_dividends(self) -> DataFrame:
        return self._shared(metrics.annual_dividends(self.clean_dividends))

    @cached_property
    def year_end_prices(self) -> DataFrame:
        return self._shared(series.year_end_prices(self.clean_prices))

    @cached_property
    def latest_prices(self) -> DataFrame:
        return series.latest_prices(self.year_end_prices)

    @cached_property
    def _dated_year_ends(self) -> DataFrame:
        """Year-end prices that can be joined by ticker and year.

        Yields and joined latest prices both start from these rows, so their
        plans are alike and Spark reads the price history once for both.
        """
        return self.year_end_prices.where("ticker is not null and price_year is not null")

    @cached_property
    def _joined_latest_prices(self) -> DataFrame:
        return series.latest_prices(self._dated_year_ends)

    @cached_property
    def dividend_cagr(self) -> DataFrame:
        return self._shared(metrics.dividend_cagr(self.annual_dividends, self.as_of))

    @cached_property
    def yield_history(self) -> DataFrame:
        return self._shared(metrics.yield_history(self.annual_dividends, self._dated_year_ends))

    @cached_property
    def complete_year_dividends(self) -> DataFrame:
        return metrics.complete_year_dividends(self.annual_dividends, self.as_of)

    @cached_property
    def observed_growth_streak(self) -> DataFrame:
        return metrics.observed_growth_streak(self.annual_dividends, self.universe, self.as_of)

    @cached_property
    def dividend_cuts(self) -> DataFrame:
        return metrics.dividend_cuts(self.annual_dividends, self.as_of)

    @cached_property
    def company_overview(self) -> DataFrame:
        return reports.company_overview(self.conform_fundamentals, self.dividend_cagr, self._joined_latest_prices, self.yield_history)

    @cached_property
    def buy_signals(self) -> DataFrame:
        return reports.buy_signals(self.conform_fundamentals, self.yield_history, self.dividend_cagr, self._joined_latest_prices)

    @cached_property
    def dividend_growth(self) -> DataFrame:
        return reports.dividend_growth(self.conform_fundamentals, self.dividend_cagr, self.annual_dividends)

    @cached_property
    def relative_valuation(self) -> DataFrame:
        return reports.relative_valuation(self.conform_fundamentals)

    @cached_property
    def sector_summary(self) -> DataFrame:
        return reports.sector_summary(self.conform_fundamentals, self.dividend_cagr)

    @cached_property
    def signal_history(self) -> DataFrame:
        return reports.signal_history(self.yield_history)

    @cached_property
    def yield_percentile(self) -> DataFrame:
        return reports.yield_percentile(self.conform_fundamentals, self.yield_history)

    @cached_property
    def approx_sector_medians(self) -> DataFrame:
        return reports.approx_sector_medians(self.conform_fundamentals)

    def model(self, name: str) -> DataFrame:
        """A model by name."""
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def all_models(self) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in MODEL_NAMES}


def landed_models(spark: SparkSession, data_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, persist: bool = False) -> Models:
    """Models over the landed tables in ``data_dir``."""
    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: read_landed(spark, data_dir, name)

    return Models(
        universe=reader("securities"),
        prices=reader("price_feed"),
        dividends=reader("dividend_feed"),
        fundamentals=reader("fundamentals"),
        as_of=as_of,
        persist=persist,
    )
