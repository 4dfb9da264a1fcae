"""Tests for the corpus queries, checked against reference SQL on sample and edge-case data."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from quarterbook.llm import queries, queries_sql
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import random_text


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write synthetic tables with nulls, blanks, unusual whitespace and Unicode casing edge cases."""
    passage = random_text(1, 55)
    texts = [None, "", " \t\r\n", passage, f"\v{passage}\f\x1f \u00a0  end \n", passage]
    texts += ["MİT license, \N{KELVIN SIGN} CC_BY", "x\0Apache\x7fLicense"]
    urls = [
        None,
        "",
        "org/",
        "a://ORG/",
        "a://org",
        "a://x.com/de/?q#f",
        "a://É.com#/fr/",
    ]
    vectors = [
        [0.5, 1],
        None,
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [0.5, 1],
        [-0.001, 0],
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {
            "item_id": [9, 10, 11, 12],
            "text": [passage, random_text(1, 3), None, "k"],
        },
        "pages": {"page_id": range(len(urls)), "url": urls},
        "labels": {"doc_id": [0, 1], "quality": [None, 1], "toxic": [0, None]},
        "embeddings": {
            "vec_id": range(0, 50 * len(vectors), 50),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    output_dir = tmp_path_factory.mktemp("odd")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches_reference_sql(result, data_dir, reference_sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(reference_sql).to_arrow_table()
    actual = result.toArrow().select(range(expected.num_columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows
    assert_same_rows(as_tuples(actual), as_tuples(expected))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.license_findings, queries_sql.LICENSE_MENTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), data_dir, statement)


def test_url_rules_match_reference_sql(spark, data_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    verdicts = queries.url_verdicts(spark, data_dir).withColumn("verdict", rule_verdict)
    assert_matches_reference_sql(verdicts, data_dir, queries_sql.URL_VERDICTS)
