"""How likely a company's yearly dividend total is to fall, learned from the falls of earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_income.functions import calendar_year
from equity_income.operators.metrics import DEFAULT_AS_OF, as_date
from equity_income.operators.series import rolling_mean
from equity_income.session import run_together

#: What a year says about the next one; see ``payment_signs``.
SIGNS = ("regular_part", "last_part", "extra_payments")
#: Past years that are estimated beside the current one.
PAST_YEARS = 5
#: Strength of the penalty on large weights.
PENALTY = 0.001


def payment_signs(dividends: DataFrame, universe: DataFrame) -> DataFrame:
    """The signs of each company's year, from its payments up to then, and whether the following year's total ``fell``.

    ``regular_part`` is the year's total had every payment been the median
    one, against the real total: low after a special payment.  ``last_part``
    is the same for the last payment, and ``extra_payments`` the number of
    payments against the mean of up to five years.  All are logarithms, 0 for
    an even year.  ``fell`` is NULL without payments in the following year.
    """
    years = dividends.join(universe.select("ticker").distinct(), "ticker", "left_semi").groupBy("ticker", calendar_year("dividend_date").alias("dividend_year")).agg(
        F.sum("dividend_amount").alias("total"),
        F.count(F.lit(1)).alias("payments"),
        F.median("dividend_amount").alias("usual"),
        F.max(F.struct("dividend_date", "dividend_amount"))["dividend_amount"].alias("last"),
    )
    order = Window.partitionBy("ticker").orderBy("dividend_year")
    following = F.when(F.lead("dividend_year").over(order) == F.col("dividend_year") + 1, F.lead("total").over(order))

    def part(of: str, whole: str) -> F.Column:
        return F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.log(F.col(of) / F.col(whole))))

    return (
        years.withColumn("following", following)
        .withColumn("mean_payments", rolling_mean("payments", ["ticker"], "dividend_year", 5))
        .withColumns({"usual": F.col("usual") * F.col("payments"), "last": F.col("last") * F.col("payments")})
        .select(
            "ticker",
            "dividend_year",
            part("usual", "total").alias("regular_part"),
            part("last", "total").alias("last_part"),
            part("payments", "mean_payments").alias("extra_payments"),
            # Totals are sums of doubles; a difference in their last digits is no fall.
            (F.col("following") / F.col("total") < 1 - 1e-9).alias("fell"),
        )
    )


def _fit(signs: DataFrame, year: int) -> list[float]:
    """Intercept and weights learned from the falls and rises that were complete before ``year``."""
    known = signs.where((F.col("dividend_year") + 1 < year) & F.col("fell").isNotNull())
    rows = known.select(*SIGNS, F.col("fell").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    # Half a fall and half a rise after an even year keep estimates off 0 and 1 where little has been seen.
    even = signs.sparkSession.range(0, 2, numPartitions=1).select(*(F.lit(0.0).alias(s) for s in SIGNS), F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    table = VectorAssembler(inputCols=list(SIGNS), outputCol="features").transform(rows.unionByName(even))
    model = LogisticRegression(weightCol="weight", regParam=PENALTY, tol=1e-8).fit(table)
    return [float(model.intercept), *map(float, model.coefficients)]


def dividend_cut_risk(signs: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``cut_probability`` of each company for the year of ``as_of`` and the ``PAST_YEARS`` before it.

    Takes ``payment_signs``, best as a stored table, since every year's model
    reads them.  A company has a row for each ``target_year`` that follows a
    year with payments.  Each year has a logistic regression of its own,
    learned only from what was known when the year began, so later payments
    never change an earlier estimate.
    """
    current = as_date(as_of).year
    targets = range(current - PAST_YEARS, current + 1)
    learned = run_together([lambda year=year: (year, *_fit(signs, year)) for year in targets])
    models = signs.sparkSession.createDataFrame(learned, "target_year long, intercept double, " + ", ".join(f"w_{s} double" for s in SIGNS))
    score = sum((F.col(f"w_{s}") * F.col(s) for s in SIGNS), F.col("intercept"))
    rows = signs.withColumn("target_year", F.col("dividend_year").cast("long") + 1).join(models, "target_year")
    return rows.select("ticker", "target_year", (1 / (1 + F.exp(-score))).alias("cut_probability"))


def judge_cut_risk(estimates: DataFrame, signs: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """How well the estimates of each past year did against one constant guess for all companies.

    Both are judged by their mean log loss, over companies with payments in
    that year too; lower is better.  The constant is the share of falls among
    all pairs of consecutive years that ended before.
    """
    known = signs.where("fell is not null").select("ticker", (F.col("dividend_year").cast("long") + 1).alias("target_year"), "fell")
    # One row for each calendar year, so this window is small whatever the number of companies.
    before = Window.orderBy("target_year").rowsBetween(Window.unboundedPreceding, -1)
    by_year = known.groupBy("target_year").agg(F.count_if("fell").alias("falls"), F.count("*").alias("pairs"))
    guesses = by_year.select("target_year", (F.sum("falls").over(before) / F.sum("pairs").over(before)).alias("constant_guess"))

    def loss(guess: str) -> F.Column:
        right = F.when(F.col("fell"), F.col(guess)).otherwise(1 - F.col(guess))
        return F.avg(-F.log(F.greatest(right, F.lit(1e-15))))

    judged = estimates.where(F.col("target_year") < as_date(as_of).year).join(known, ["ticker", "target_year"]).join(guesses, "target_year", "left")
    return judged.groupBy("target_year").agg(
        F.count("*").alias("companies"),
        F.count_if("fell").alias("falls"),
        F.first("constant_guess").alias("constant_guess"),
        loss("cut_probability").alias("log_loss"),
        F.when(F.first("constant_guess").isNotNull(), loss("constant_guess")).alias("constant_log_loss"),
    )
