"""Estimate the risk that a quarterly report's net income will later be restated.

The model is a logistic regression on two features: the restatement rate of the company's other
reports, and this report's filing delay. Both the training reports and their labels come only from
filings accepted before a cutoff, which prevents look-ahead leakage.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    ln,
)

from quarterbook.functions.dates import parse_yyyymmdd
from quarterbook.functions.numbers import clamp
from quarterbook.operators.facts import get_filing_values, filter_by_forms
from quarterbook.operators.history import filter_quarterly_earnings
from quarterbook.operators.skew import join_aggregate
from quarterbook.sources.storage import materialize

# Pseudo-count of reports used to smooth a company's restatement rate toward the base rate.
_PRIOR_REPORTS = 8
# Filing delay in days from period end to acceptance: lower bound, upper bound, default if unknown.
_QUICK, _SLOW, _USUAL = 20, 55, 40


def _with_outcomes(earnings: DataFrame) -> DataFrame:
    """Label each 10-Q's current-period value; ``restated`` is null if no later report repeats it."""
    later_values = (
        earnings.filter("period > ddate")
        .groupBy("cik", "ddate")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    original_values = earnings.filter("form = '10-Q' AND ddate = period")
    is_restated = expr("lowest <> value OR highest <> value")
    return join_aggregate(
        original_values, later_values, ["cik", "ddate"], "left"
    ).withColumn("restated", is_restated)


def _build_features(
    report_count: Column, restatement_count: Column, base_rate: float
) -> list[Column]:
    """Build two low-cardinality features: the company's restatement log odds and filing delay."""
    rate = (restatement_count + _PRIOR_REPORTS * base_rate) / (
        report_count + _PRIOR_REPORTS
    )
    delay = clamp(datediff("accepted_on", parse_yyyymmdd(col("period"))), _QUICK, _SLOW)
    return [
        F.round(ln(rate / (1 - rate)), 1),
        coalesce(delay, lit(_USUAL)).cast("double"),
    ]


def _fit(training: DataFrame, base_rate: float) -> tuple[float, list[float]]:
    """Fit the logistic regression and return its intercept and feature weights."""
    label = col("restated").cast("int")
    # Exclude a report's own outcome from its company's counts to avoid target leakage.
    features = _build_features(
        col("reports") - 1, col("restatements") - label, base_rate
    )
    # Pre-aggregate to a small weighted table so that the fit does not rescan the reports.
    feature_counts = training.groupBy(
        array(*features).alias("signals"), label.alias("label")
    ).count()
    weighted_examples = materialize(feature_counts, "signals").withColumn(
        "features", array_to_vector(col("signals"))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=0.001, tol=1e-3
    )
    model = regression.fit(weighted_examples)
    # Round for reproducibility: the last digits depend on the order in which rows were summed.
    return round(model.intercept, 6), model.coefficients.toArray().round(6).tolist()


def score_reports(facts: DataFrame, filings: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``risk`` and outcome of each quarterly report accepted on or after ``cutoff``."""
    reports = filter_by_forms(filings).withColumn(
        "accepted_on", col("accepted").cast("date")
    )
    earnings = materialize(
        get_filing_values(
            filter_quarterly_earnings(facts),
            reports,
            "cik",
            "form",
            "period",
            "accepted_on",
        ),
        "earnings",
    )
    before_cutoff = col("accepted_on") < cutoff
    labeled_reports = _with_outcomes(earnings.filter(before_cutoff)).dropna(
        subset="restated"
    )
    count_exprs = count("*").alias("reports"), count_if("restated").alias(
        "restatements"
    )
    company_counts = labeled_reports.groupBy("cik").agg(*count_exprs)
    totals = labeled_reports.agg(*count_exprs).first()
    base_rate = (totals.restatements + 1) / (totals.reports + 2)
    intercept, weights = 0.0, [1.0, 0.0]
    if 0 < totals.restatements < totals.reports:
        intercept, weights = _fit(
            join_aggregate(labeled_reports, company_counts, ["cik"]), base_rate
        )
    features = _build_features(col("reports"), col("restatements"), base_rate)
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )
    return (
        join_aggregate(
            _with_outcomes(earnings).filter(~before_cutoff),
            company_counts,
            ["cik"],
            "left",
        )
        .fillna({"reports": 0, "restatements": 0, "restated": False})
        .select("adsh", "cik", "restated", (1 / (1 + exp(-log_odds))).alias("risk"))
    )
