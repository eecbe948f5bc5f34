"""Dividend-equity analytics on Spark.

From landed vendor feeds of daily prices, dividend payments and company
fundamentals, plus a curated universe of securities, the package builds
annual dividends, compound growth, historical and trailing yields, company
and sector reports, a buy signal for companies yielding more than their
own history, data-quality reports and freshness checks.  Every step is a
DataFrame function made of Spark's own operators.
"""

__version__ = "0.1.0"
