"""Tests that evaluate the models on held-out data and against brute-force results."""

import random
import re
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, median, year

from quarterbook.conventions import NET_INCOME_TAGS, REVENUE_TAGS, quarter_of
from quarterbook.models import clusters, forecast, labels, peers, restatement_risk
from quarterbook.plans import models
from quarterbook.plans.inputs import read_facts_and_filings, strict_revenue
from quarterbook.plans.models_sql import (
    COMPANY_FEATURES,
    COMPANY_TAGS,
    FORECAST_TARGETS,
    NEW_LABELS,
    RESTATEMENT_OUTCOMES,
)
from tests.building import make_df, make_statement_line, settings
from tests.comparing import as_tuples, assert_matches_sql, assert_rows, run_sql


def read_company_tag_sets(data_dir: str) -> dict[int, set[str]]:
    return {cik: set(tags) for cik, tags in as_tuples(run_sql(data_dir, COMPANY_TAGS))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def company_tags(spark, tag_sets):
    rows = [(cik, list(map(str, tags))) for cik, tags in tag_sets.items()]
    tag_arrays_df = spark.createDataFrame(rows, "cik long, tags array<string>")
    return tag_arrays_df.select("cik", explode("tags").alias("tag"))


@pytest.mark.parametrize("data", ["large_dir", "tangled_dir"])
def test_peers_approximate_exact_nearest_neighbors(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tag_sets = read_company_tag_sets(data_dir)
    peer_rows = models.nearest_filer(spark, data_dir).collect()
    assert sorted(row.cik for row in peer_rows) == sorted(tag_sets)
    near_optimal_count = 0
    for cik, peer, similarity in peer_rows:
        assert cik != peer and similarity == pytest.approx(
            jaccard(tag_sets[cik], tag_sets[peer])
        )
        max_similarity = max(
            jaccard(tag_sets[cik], tag_sets[other])
            for other in tag_sets
            if other != cik
        )
        near_optimal_count += similarity >= 0.85 * max_similarity
    assert near_optimal_count >= 0.95 * len(tag_sets)


def test_peers_remain_accurate_at_scale_with_duplicate_tag_sets(spark, large_dir):
    rng = random.Random(1)
    base_sets = [tags for _, tags in sorted(read_company_tag_sets(large_dir).items())]
    tag_sets = dict.fromkeys(range(2_000), base_sets[0])
    for cik in range(2_000, 6_000):
        left, right = rng.sample(base_sets, 2)
        tag_sets[cik] = left & right | {
            tag for tag in sorted(left ^ right) if rng.random() < 0.5
        }
    peer_rows = (
        peers.nearest_peers(company_tags(spark, tag_sets)).orderBy("cik").collect()
    )
    assert len(peer_rows) == len(tag_sets) and all(
        row.similarity == 1 for row in peer_rows[:2_000]
    )
    near_optimal_count = 0
    for cik, _, similarity in peer_rows[-100:]:
        max_similarity = max(
            jaccard(tag_sets[cik], tag_sets[other])
            for other in tag_sets
            if other != cik
        )
        near_optimal_count += similarity >= 0.85 * max_similarity
    assert near_optimal_count >= 95


def test_peer_selection_uses_all_tags_of_large_sets(spark):
    tag_ranges = (range(1000), range(500), range(440, 1440))
    tag_sets = {
        cik: {cik // 3 * 10_000 + tag for tag in tag_ranges[cik % 3]}
        for cik in range(120)
    }
    for cik, peer, similarity in peers.nearest_peers(
        company_tags(spark, tag_sets)
    ).collect():
        assert (peer, similarity) == [
            (cik + 1, 0.5),
            (cik - 1, 0.5),
            (cik - 2, 7 / 18),
        ][cik % 3]


def test_peers_do_not_depend_on_partitioning(spark, small_dir):
    tags_df = company_tags(spark, read_company_tag_sets(small_dir))
    expected = peers.nearest_peers(tags_df, orderings=2, reach=2).collect()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_rows(peers.nearest_peers(tags_df, orderings=2, reach=2), expected)


def test_similarity_is_exact_across_tag_chunks_and_null_without_peer(spark):
    tags_df = company_tags(spark, {1: range(100), 2: range(50, 200)})
    assert_rows(
        peers.nearest_peers(tags_df, tags_per_part=8), [(1, 2, 0.25), (2, 1, 0.25)]
    )
    assert_rows(peers.nearest_peers(tags_df.where("cik = 1")), [(1, None, None)])


def test_forecasts_outperform_seasonal_naive_baseline(spark, large_dir):
    forecasts_df = models.forecast_revenue(spark, large_dir).where("actual > 0")
    error_exprs = (
        median(F.abs(col(name) / col("actual") - 1))
        for name in ("forecast", "baseline")
    )
    row_count, model_error, baseline_error = forecasts_df.agg(
        count("*"), *error_exprs
    ).first()
    assert row_count > 1_000 and model_error < 0.75 * baseline_error


def test_forecasts_ignore_quarters_after_origin(spark, small_dir):
    origin = date(2016, 6, 30)
    revenue_df = strict_revenue(spark, small_dir)
    with_future_df, without_future_df = (
        forecast.forecast_year(df, origin).drop("actual")
        for df in (revenue_df, revenue_df.where(col("quarter") <= quarter_of(origin)))
    )
    assert_rows(with_future_df, without_future_df.collect())


def test_forecasts_use_full_history(spark):
    origin = date(2018, 6, 30)
    history = [
        (1, quarter_of(origin) - lag, 1e6 * 0.97 ** max(lag, 40)) for lag in range(120)
    ]
    revenue_df = spark.createDataFrame(history, "cik long, quarter int, value double")
    rows = forecast.forecast_year(revenue_df, origin).collect()
    assert len(rows) == 4 and all(row.forecast > 1.02 * row.baseline for row in rows)


def test_label_classifier_meets_accuracy_threshold_on_new_releases(spark, large_dir):
    rows = models.classify_line_labels(spark, large_dir).collect()
    assert all(row.predicted_tag for row in rows)
    standard_rows = [row for row in rows if row.is_standard]
    correct_count = sum(
        row.line_count for row in standard_rows if row.predicted_tag == row.tag
    )
    assert correct_count > 0.8 * sum(row.line_count for row in standard_rows)


def test_unseen_label_falls_back_to_shorter_phrases(spark):
    train_examples = [
        ("IS", "Fuel costs", "FuelExpense"),
        *[("IS", "Sales", "Revenues")] * 2,
        *[("BS", "Cash", "Cash")] * 3,
    ]
    test_examples = [
        ("IS", " FUEL costs (Note 3)", "FuelExpense"),
        ("IS", "Offshore fuel", "FuelExpense"),
        ("IS", "???", "Revenues"),
        ("EQ", "Sales", "Cash"),
    ]
    lines = [
        make_statement_line("A", 1, stmt=stmt, plabel=label, tag=tag, release="2018q4")
        for stmt, label, tag in train_examples
    ]
    lines += [
        make_statement_line("B", 1, stmt=stmt, plabel=label, tag="Own")
        for stmt, label, _ in test_examples
    ]
    standard_tags = [
        {"tag": tag, "version": "us-gaap/2018", "custom": 0}
        for _, _, tag in train_examples
    ]
    tables = make_df(spark, "statement_lines", lines), make_df(
        spark, "tag_defs", standard_tags
    )
    assert_rows(
        labels.classify_new_lines(*tables, "2019q1").select(
            "stmt", "plabel", "predicted_tag"
        ),
        test_examples,
    )
    assert_rows(
        labels.classify_new_lines(*tables, "2000q1").select("predicted_tag").distinct(),
        [(None,)],
    )


@pytest.mark.parametrize("data", ["small_dir", "large_dir"])
def test_clusters_are_compact_converged_and_deterministic(spark, request, data):
    clustered_df = models.cluster_companies(spark, request.getfixturevalue(data))
    pdf = clustered_df.toPandas()
    features = pdf[list(clusters.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(pdf)), centroids.index.get_indexer(pdf.cluster)
    ]
    assert set(pdf.cluster) <= set(range(8))
    assert assigned_distances.sum() <= 0.5 * (points**2).to_numpy().sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    reclustered_df = clusters.cluster_companies(
        clustered_df.drop("cluster").repartition(3)
    )
    assert_rows(reclustered_df, clustered_df.collect())


def test_clustering_handles_few_companies_and_constant_features(spark):
    rows = [(cik, float(cik % 2), 0.1, 0.1, 0.1) for cik in range(3)]
    clustered_df = clusters.cluster_companies(
        spark.createDataFrame(rows, ["cik", *clusters.FEATURES])
    )
    cluster_by_cik = dict(clustered_df.select("cik", "cluster").collect())
    assert cluster_by_cik[0] == cluster_by_cik[2] != cluster_by_cik[1]


@pytest.mark.parametrize("data", ["small_dir", "large_dir"])
def test_risk_ranks_restated_reports_higher(spark, request, data):
    data_dir = request.getfixturevalue(data)
    filings_2017_df = read_facts_and_filings(spark, data_dir)[1].where(
        year("accepted") == 2017
    )
    scores_df = models.predict_restatement(spark, data_dir).join(
        filings_2017_df, "adsh", "left_semi"
    )
    risk, restated = (
        column.to_numpy() for column in scores_df.select("risk", "restated").toArrow()
    )
    pairwise_diffs = risk[restated][:, None] - risk[~restated]
    assert (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2 > 0.75


def test_risk_is_independent_of_other_filings_after_cutoff(spark, small_dir):
    facts_df, filings_df = read_facts_and_filings(spark, small_dir)
    cutoff = date(2017, 1, 1)
    sampled_filings_df = filings_df.where(
        (col("accepted") < cutoff) | (F.hash("adsh") > 0)
    )
    full_scores, sampled_scores = (
        dict(
            restatement_risk.score_reports(facts_df, df, cutoff)
            .select("adsh", "risk")
            .collect()
        )
        for df in (filings_df, sampled_filings_df)
    )
    assert sampled_scores and sampled_scores.items() < full_scores.items()


@pytest.mark.parametrize("data", ["small_dir", "tangled_dir"])
@pytest.mark.parametrize(
    ("query", "output", "valid", "statement"),
    [
        (
            models.forecast_revenue,
            "forecast",
            "forecast BETWEEN 1e-300 AND 1e300",
            FORECAST_TARGETS,
        ),
        (
            models.classify_line_labels,
            "predicted_tag",
            "predicted_tag <> ''",
            NEW_LABELS,
        ),
        (
            models.cluster_companies,
            "cluster",
            "cluster BETWEEN 0 AND 7",
            COMPANY_FEATURES,
        ),
        (
            models.predict_restatement,
            "risk",
            "risk BETWEEN 0 AND 1",
            RESTATEMENT_OUTCOMES,
        ),
    ],
    ids=["forecast", "labels", "clusters", "risk"],
)
def test_model_returns_valid_predictions_for_exactly_the_expected_rows(
    spark, request, data, query, output, valid, statement
):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    row_count = assert_matches_sql(result_df.drop(output), data_dir, statement)
    assert result_df.where(valid).count() == row_count


@pytest.fixture(scope="module")
def mapping(spark, large_dir):
    return models.learn_concept_mapping(spark, large_dir).orderBy("priority").collect()


def test_learned_concepts_recover_curated_tag_lists(mapping, large_dir):
    concept_tags = defaultdict(list)
    synonyms = defaultdict(list)
    for row in mapping:
        concept_tags[row.concept].append(row.tag)
        synonyms[row.concept] += [] if row.is_variant else [row.tag]
        assert (
            row.priority == len(concept_tags[row.concept])
            and concept_tags[row.concept][0] == row.concept
        )
    assert sorted(row.tag for row in mapping) == sorted(
        set().union(*read_company_tag_sets(large_dir).values())
    )
    unlisted_tags = {"OperatingRevenueAllSources", "TurnoverAllUnits", "revenues"}
    assert set(concept_tags["Revenues"]) == {*REVENUE_TAGS, *unlisted_tags}
    assert concept_tags["NetIncomeLoss"] == list(NET_INCOME_TAGS)
    assert concept_tags["Assets"] == ["Assets"]
    [fuel_tags] = [tags for tags in synonyms.values() if "FuelRevenue" in tags]
    assert "FuelRevenueNet" in fuel_tags and all(
        tag.startswith("FuelRevenue") for tag in fuel_tags
    )


def test_custom_tags_map_to_their_base_concept(mapping):
    """Use tag names such as OffshoreFuelRevenue as ground truth, since the model ignores names."""
    concept_by_tag = {row.tag: row.concept for row in mapping}
    variants = [row for row in mapping if row.is_variant]
    correct_count = sum(
        row.concept == concept_by_tag.get(re.sub("^.[a-z]+", "", row.tag))
        for row in variants
    )
    assert correct_count > 0.98 * len(variants)
    assert correct_count > 0.8 * sum(row.is_custom for row in mapping)
