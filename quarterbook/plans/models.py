"""Forecasts, peer groups, risk scores and learned tag mappings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.models import (
    clusters,
    concepts,
    forecast,
    labels,
    peers,
    restatement_risk,
)
from quarterbook.operators.facts import join_filings
from quarterbook.plans.durations import fundamentals_panel
from quarterbook.plans.inputs import read_facts_and_filings, strict_revenue
from quarterbook.plans.updates import FIRST_NEW_RELEASE
from quarterbook.sources.tables import read_tables


def nearest_filer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's nearest neighbor by reported tags, for comparing statements.

    ``similarity`` is the exact fraction of tags that the two share. The search is approximate, so
    a slightly closer peer may exist.
    """
    return peers.nearest_peers(
        join_filings(*read_facts_and_filings(spark, data_dir), "cik")
    )


def forecast_revenue(
    spark: SparkSession, data_dir: str, *, origin: date = date(2018, 6, 30)
) -> DataFrame:
    """Forecast each company's revenue for the four quarters after ``origin``, alongside actuals.

    Training uses only quarters up to ``origin``, and the last four of them must be present.
    ``baseline`` is the seasonal naive benchmark: the value from one year earlier.
    """
    return forecast.forecast_year(strict_revenue(spark, data_dir), origin)


def classify_line_labels(
    spark: SparkSession, data_dir: str, *, first_new: str = FIRST_NEW_RELEASE
) -> DataFrame:
    """Predict the standard tag for each line label in new releases, including custom lines.

    The model is trained on standard lines from releases before ``first_new``. To measure accuracy,
    compare ``predicted_tag`` with ``tag`` on rows where ``is_standard`` is true.
    """
    lines, tag_defs = read_tables(spark, data_dir, "statement_lines", "tag_defs")
    return labels.classify_new_lines(lines, tag_defs, first_new)


def cluster_companies(
    spark: SparkSession, data_dir: str, *, groups: int = 8
) -> DataFrame:
    """Cluster companies into peer groups by size, margin, asset intensity and leverage.

    Features come from each company's latest complete year in ``fundamentals_panel``.
    """
    features = clusters.company_features(fundamentals_panel(spark, data_dir))
    return clusters.cluster_companies(features, groups)


def predict_restatement(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2017, 1, 1)
) -> DataFrame:
    """Score the risk of a net income restatement for each quarterly report since ``cutoff``.

    ``risk`` uses only the report itself and filings from before the cutoff. ``restated`` is the
    observed outcome, for evaluating the scores.
    """
    return restatement_risk.score_reports(
        *read_facts_and_filings(spark, data_dir), cutoff
    )


def learn_concept_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a ranked list of synonymous tags, including custom tags, for each accounting concept.

    A concept's tags, ordered by ``priority``, can be passed as ``tags`` wherever the curated
    revenue list is the default. Tags marked ``is_variant`` are matched on label similarity alone
    and may be narrower than their concept.
    """
    tables = read_tables(
        spark, data_dir, "facts", "filings", "statement_lines", "tag_defs"
    )
    return concepts.learn_concepts(*tables)
