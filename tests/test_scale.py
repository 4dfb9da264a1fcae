"""Tests for cluster-scale behavior: skew handling, scan pruning and shared scratch storage."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.conventions import NET_INCOME_TAG, QUARTER
from quarterbook.jobs.bucketing import bucket_by_filing
from quarterbook.jobs.fact_tables import build_fact_table
from quarterbook.operators import companies, facts, history, ordering, quality, skew
from quarterbook.plans import companies_sql, history_sql, revenue_sql
from quarterbook.plans.catalog import get_all_queries
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.session import TUNING_CONFIG, build_session
from quarterbook.sources import file_tasks, storage, text_tables
from quarterbook.sources.schemas import RELEASE_TABLES, SCHEMAS
from quarterbook.sources.tables import read_tables
from tests.building import (
    fact,
    filing,
    make_df,
    make_statement_line,
    settings,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

# Simulate a large cluster: disable broadcast joins and lower the skewed partition thresholds.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def get_query_plan(rows, capsys) -> str:
    rows.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and period."""
    cik = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(90_000, numPartitions=8).select(
        cik.alias("cik"), (cik % 7).alias("period"), xxhash64("id").alias("value")
    )


def test_keep_latest_uses_skew_join(spark, hot_rows, capsys):
    with settings(spark, LARGE_SCALE_CONFIG):
        latest_df = facts.keep_latest(hot_rows, ["cik"])
        assert latest_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(latest_df, capsys)


def test_join_aggregate_uses_skew_join(spark, hot_rows, capsys):
    with settings(spark, LARGE_SCALE_CONFIG):
        joined_df = skew.join_aggregate(
            hot_rows, hot_rows.groupBy("cik").count(), ["cik"]
        )
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.fixture(scope="module")
def hot_filing_dir(spark, tmp_path_factory):
    """Write skewed tables in which one filing has a third of the facts and statement lines."""
    filing_ids = [f"A{0 if n % 3 == 0 else n % 2_000}" for n in range(30_000)]
    tables = {
        "filings": [filing(f"A{n}", cik=n) for n in range(2_000)],
        "facts": [
            fact(adsh, 20190331 - n % 2 * n, n, tag=f"Tag{n}")
            for n, adsh in enumerate(filing_ids)
        ],
        "statement_lines": [
            make_statement_line(adsh, n, tag=f"Tag{n}")
            for n, adsh in enumerate(filing_ids)
        ],
        "tag_defs": [],
    }
    single_file_dir = write_tables(tmp_path_factory.mktemp("single files"), **tables)
    out_dir = tmp_path_factory.mktemp("hot filing")
    for name, df in zip(tables, read_tables(spark, single_file_dir, *tables)):
        df.repartition(8).write.parquet(f"{out_dir}/{name}.parquet")
    return str(out_dir)


def checked_facts(spark, data_dir):
    return quality.check_facts(
        *read_tables(spark, data_dir, "facts", "filings", "tag_defs")
    )


def versions(spark, data_dir):
    return history.build_version_history(*read_facts_and_filings(spark, data_dir))


def values_per_filing(spark, data_dir):
    """Return the per-filing values that the restatement model materializes before training."""
    return facts.get_filing_values(
        *read_facts_and_filings(spark, data_dir), "cik", "form", "period"
    )


@pytest.mark.parametrize(
    ("query", "joins"),
    [
        (get_all_queries()["latest_facts_amended"], 1),
        (versions, 1),
        (get_all_queries()["all_statements"], 2),
        (get_all_queries()["comparative_coverage"], 1),
        (checked_facts, 1),
        (values_per_filing, 1),
    ],
)
def test_skewed_filing_is_split_without_forced_skew_join(
    spark, hot_filing_dir, capsys, query, joins
):
    with settings(spark, LARGE_SCALE_CONFIG):
        result_df = query(spark, hot_filing_dir)
        assert result_df.toArrow().num_rows
        skew_joins = re.findall(
            r"skew=true.*\nLeft keys.*adsh", get_query_plan(result_df, capsys)
        )
    assert len(skew_joins) >= joins


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("many", 1_001), ("one", 1), ("none", 0)], "name string, n long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        repeated_df = skew.repeat_rows(counts_df, "n", per_task=100)
        assert_rows(repeated_df, [("one", 1), *(("many", n + 1) for n in range(1_001))])
        assert repeated_df.select(spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("slice_rows", [1, 4, 30])
def test_history_is_independent_of_slice_size(spark, tangled_dir, slice_rows):
    facts_df, filings_df = read_facts_and_filings(spark, tangled_dir)
    versions_df = history.build_version_history(facts_df, filings_df, slice_rows)
    assert_matches_sql(versions_df, tangled_dir, history_sql.FACT_VERSION_HISTORY)
    names_df = companies.name_history(filings_df, slice_rows)
    assert_matches_sql(names_df, tangled_dir, companies_sql.COMPANY_NAME_HISTORY)
    expected = history.match_amendments_to_previous(filings_df).collect()
    assert_rows(history.match_amendments_to_previous(filings_df, slice_rows), expected)


@pytest.mark.parametrize("slice_rows", [1, 7])
def test_series_numbering_is_independent_of_slice_size(spark, tangled_dir, slice_rows):
    facts_df, filings_df = read_facts_and_filings(spark, tangled_dir)
    income_df = facts.quarterly_facts(
        facts.filter_by_tags(facts_df, [NET_INCOME_TAG]), filings_df
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        series_df = companies.build_time_series(
            income_df, date.min, slice_rows=slice_rows
        )
    assert_matches_sql(series_df, tangled_dir, companies_sql.FACT_SERIES)


def test_filings_with_same_company_and_timestamp_are_sliced(spark):
    filings_df = make_df(spark, "filings", [filing(f"A{n}") for n in range(500)])
    sizes = (
        ordering.with_time_slices(filings_df, slice_rows=20)
        .groupBy("slice")
        .count()
        .collect()
    )
    assert (
        max(size for _, size in sizes) == 20 and sum(size for _, size in sizes) == 500
    )


@pytest.mark.parametrize(
    "name",
    [
        "index_revenue_strict",
        "company_revenue_strict",
        "point_in_time_earnings",
        "fundamentals_panel",
    ],
)
def test_facts_are_scanned_once_with_pushdown_and_column_pruning(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(get_all_queries()[name](spark, small_dir), capsys)
    [(filters, columns)] = re.findall(
        r"/facts\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert re.search(r"(In|EqualTo)\(tag,", filters) and re.search(
        r"(In|EqualTo)\(qtrs,", filters
    )
    assert "footnote" not in columns and "version" not in columns
    assert not re.search("CartesianProduct|NestedLoop|Python|MapInArrow", plan)


def test_build_fact_table_scans_raw_facts_once(spark, tangled_dir, tmp_path):
    facts_df, filings_df = read_facts_and_filings(spark, tangled_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with settings(spark, LARGE_SCALE_CONFIG):
        build_fact_table(
            facts_df.mapInArrow(count_rows, facts_df.schema),
            filings_df,
            str(tmp_path),
            QUARTER,
        )
    assert rows_read.value == facts_df.count()


@pytest.mark.parametrize("table_name", RELEASE_TABLES)
def test_parser_codegen_stays_within_jit_method_size_limit(spark, capsys, table_name):
    blocks_df = spark.createDataFrame([], from_arrow_schema(file_tasks.BLOCK_SCHEMA))
    parsed_df = text_tables.parse_blocks(blocks_df, table_name)
    valid_df = text_tables.select_valid_rows(parsed_df)
    for df in (
        valid_df,
        valid_df.drop("extra_fields"),
        text_tables.rejected_lines(parsed_df),
    ):
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000, method_sizes


def test_bucketed_tables_are_joined_by_filing_without_a_shuffle(
    spark, tangled_dir, capsys
):
    assert bucket_by_filing(spark, tangled_dir, "bucketed", 4).count() == len(SCHEMAS)
    query = get_all_queries()["company_revenue_strict"]
    with settings(spark, LARGE_SCALE_CONFIG):
        assert "hashpartitioning(adsh" in get_query_plan(
            query(spark, tangled_dir), capsys
        )
        revenue_df = query(spark, "catalog:bucketed")
        assert "hashpartitioning(adsh" not in get_query_plan(revenue_df, capsys)
        assert_matches_sql(revenue_df, tangled_dir, revenue_sql.COMPANY_REVENUE_STRICT)


def test_user_config_overrides_tuning_defaults(spark):
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    assert spark.conf.get(key) == TUNING_CONFIG[key]
    with settings(spark, {key: "1m"}):
        assert build_session().conf.get(key) == "1m"


def test_scratch_path_uses_shared_checkpoint_dir():
    session = mock.Mock(conf={storage.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert storage.new_scratch_path(session, "links").startswith(
        "hdfs:///shared/quarterbook/links-"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    session = mock.Mock(conf={})
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.new_scratch_path(session, "links")
