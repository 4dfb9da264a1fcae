"""Tests for the toxicity classifier chain on held-out documents. All abusive words are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quarterbook.llm.linear import build_postings
from quarterbook.llm.queries import train_toxicity_chain
from quarterbook.llm.tables import read_table
from quarterbook.llm.toxicity import fit_chain, score_toxicity, train_chain
from tests.llm.corpus import documents, random_text, table


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), insult=pa.int32(), threat=pa.int32())


@pytest.fixture(scope="module")
def chain(spark):
    labels_by_id = {n: (int(n % 5 == 0), int(n % 7 == 0)) for n in range(600)}
    docs = [
        (n, random_text(n, 20 + n % 30, 300) + " Grobnak" * insult + " zorch" * threat)
        for n, (insult, threat) in labels_by_id.items()
    ]
    docs += [docs[0], (None, "zorch"), (700, None), (701, "")]
    labels = [
        (n, insult, None if n % 11 == 0 else threat)
        for n, (insult, threat) in labels_by_id.items()
    ]
    labels += [
        labels[1],
        (5, 0, 0),
        (None, 1, 1),
        (700, 1, 1),
        (701, 0, 0),
        (999, 1, 1),
    ]
    return train_chain(
        documents(spark, docs),
        make_labels_df(spark, labels),
        ["insult", "threat"],
        max_examples=500,
    )


def test_scores_categories_and_handles_edge_cases(spark, chain):
    cases = [
        (1, f"{random_text(901, 30, 300)} GROBNAK!", True, False),
        (2, f"zorch {random_text(902, 30, 300)}", False, True),
        (3, f"grobnakish zorch {random_text(903, 30, 300)}", True, True),
        (4, random_text(904, 30, 300), False, False),
        (4, random_text(904, 30, 300), False, False),
        (5, f"{random_text(905, 150_000, 300)} zorch", False, True),
        (6, None, False, False),
        (None, "", False, False),
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumn(
        "rejected", lit("mine")
    )
    scored = score_toxicity(docs, chain, rejecting=["threat"]).collect()
    actual = [
        (r.doc_id, r.text, r.probabilities["insult"] > 0.5, r.rejected) for r in scored
    ]
    assert actual == cases
    assert scored[-1].probabilities == {"insult": 0.0, "threat": 0.0}


def test_downstream_model_uses_upstream_predictions_only_if_they_generalize():
    rng = np.random.default_rng(0)
    upstream_labels = rng.integers(0, 2, 400).astype(float)
    targets = np.column_stack(
        (upstream_labels, np.where(np.arange(400) < 60, upstream_labels, np.nan))
    )

    def fit_upstream_weight(terms):
        postings = build_postings(terms.astype(np.uint32), np.ones(400, int))
        models = fit_chain(
            postings, np.ones((400, 1)), targets, np.arange(400) % 4, 0.6
        )
        return models[1].dense_weights[-1]

    predictive_terms = upstream_labels * 40 + rng.integers(0, 40, 400)
    unique_terms = np.arange(400)
    assert (
        fit_upstream_weight(predictive_terms)
        > 1.5
        > 0.5
        > abs(fit_upstream_weight(unique_terms))
    )


def test_held_out_accuracy(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(docs, labels.filter("doc_id % 4 > 0"))
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = (
        score_toxicity(held_out, chain, ["toxic"]).select("toxic", "rejected").collect()
    )
    assert np.mean([row.rejected for row in rows if row.toxic]) >= 0.93
    assert np.mean([row.rejected for row in rows if not row.toxic]) <= 0.01


def test_handles_empty_tables(spark, chain):
    docs = documents(spark, [(1, "zorch")])
    untrained = train_chain(docs, make_labels_df(spark, []), ["insult", "threat"])
    assert not score_toxicity(docs, untrained).first().rejected
    assert score_toxicity(documents(spark, []), chain).isEmpty()
