"""Tests that task size stays bounded as tables grow. All filings and amounts are synthetic."""

import re
import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from quarterbook.operators import facts, history
from quarterbook.plans import (
    durations_sql,
    facts_sql,
    history_sql,
    quality_sql,
    statements_sql,
)
from quarterbook.plans.catalog import get_all_queries
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources import sizing
from tests.building import (
    add_file,
    fact,
    filing,
    make_statement_line,
    settings,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

FACTS, TASKS = 1_200, 12

# Simulate a session with far too few shuffle partitions for its input.
UNDERPARTITIONED_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}

QUERIES = [
    ("validate_facts", quality_sql.VALIDATE_FACTS),
    ("fact_version_history", history_sql.FACT_VERSION_HISTORY),
    ("latest_facts_by_unit", facts_sql.LATEST_FACTS_BY_UNIT),
    ("quarterly_facts", facts_sql.QUARTERLY_FACTS),
    ("quarterly_fact_sources", facts_sql.QUARTERLY_FACT_SOURCES),
    ("latest_facts_amended", facts_sql.LATEST_FACTS_AMENDED),
    ("quarters_from_ytd", durations_sql.QUARTERS_FROM_YTD),
    ("annual_reconciliation", durations_sql.ANNUAL_RECONCILIATION),
    ("all_statements", statements_sql.ALL_STATEMENTS),
]


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", FACTS // TASKS)
    quarter_ends = (20180331, 20180630, 20180930, 20181231, 20190331)
    return write_tables(
        tmp_path / "tables",
        filings=[filing(f"A{n}", quarter_ends[n % 5], cik=n % 3) for n in range(22)],
        facts=[
            fact(
                f"A{n % 23}", quarter_ends[n % 5], n, tag=f"Tag{n % 13}", qtrs=1 + n % 4
            )
            for n in range(FACTS)
        ],
        statement_lines=[
            make_statement_line(f"A{n % 23}", n, tag=f"Tag{n % 14}") for n in range(300)
        ],
        tag_defs=[{"tag": f"Tag{n}", "version": "us-gaap/2018"} for n in range(11)],
    )


def run_counting_tasks(spark, query_name, data_dir):
    """Run a query and return its result and the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        # Streaming jobs use their own job group, so find them by ID between two marker jobs.
        spark.range(1, numPartitions=1).collect()
        result_df = get_all_queries()[query_name](spark, data_dir)
        spark.range(1, numPartitions=1).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    marker_job_ids = tracker.getJobIdsForGroup(job_group)
    jobs = filter(
        None, map(tracker.getJobInfo, range(min(marker_job_ids), max(marker_job_ids)))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return result_df, max(stage.numTasks for stage in stages)


@pytest.mark.parametrize(("name", "sql"), QUERIES, ids=[name for name, _ in QUERIES])
def test_task_count_scales_with_input_and_result_matches_sql(
    spark, data_dir, name, sql
):
    with settings(spark, UNDERPARTITIONED_CONFIG):
        original_config = spark.conf.getAll
        result_df, max_tasks = run_counting_tasks(spark, name, data_dir)
        assert spark.conf.getAll == original_config
        assert max_tasks >= TASKS
        assert_matches_sql(result_df, data_dir, sql)


def test_sized_tasks_restores_config_after_failure(spark, data_dir):
    original_config = spark.conf.getAll
    with pytest.raises(OSError), sizing.sized_tasks(
        *read_facts_and_filings(spark, data_dir)
    ) as resized:
        assert resized
        raise OSError
    assert spark.conf.getAll == original_config


def test_sized_tasks_splits_skewed_filing(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)
    add_file(tmp_path, "filings", [filing(f"A{n}") for n in range(500)])
    rows = [
        fact(f"A{n % 2 * (n % 499)}", 20190331, n, tag=f"Tag{n}") for n in range(24_000)
    ]
    for start in range(0, len(rows), 3_000):
        add_file(tmp_path, "facts", rows[start : start + 3_000])
    tables = read_facts_and_filings(spark, str(tmp_path))
    skew_config = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    with settings(spark, UNDERPARTITIONED_CONFIG | skew_config), sizing.sized_tasks(
        *tables
    ):
        values_df = facts.get_filing_values(*tables, "cik")
        assert values_df.toArrow().num_rows == len(rows)
        values_df.explain("formatted")
    assert re.search(r"skew=true.*\nLeft keys.*adsh", capsys.readouterr().out)


@pytest.mark.parametrize(("bundle_facts", "together"), [(FACTS, True), (20, False)])
def test_only_large_histories_span_partitions(
    spark, data_dir, monkeypatch, bundle_facts, together
):
    monkeypatch.setattr(history, "_FACTS_PER_BUNDLE", bundle_facts)
    with settings(spark, UNDERPARTITIONED_CONFIG):
        versions_df = history.build_version_history(
            *read_facts_and_filings(spark, data_dir)
        )
        cik_partition_pairs = set(
            versions_df.select("cik", spark_partition_id()).collect()
        )
        assert (len(cik_partition_pairs) == len(dict(cik_partition_pairs))) == together
        assert_matches_sql(versions_df, data_dir, history_sql.FACT_VERSION_HISTORY)


@pytest.mark.parametrize("name", ["solve_missing_quarters", "stream_latest_facts"])
def test_result_is_independent_of_task_count(spark, data_dir, monkeypatch, name):
    with settings(spark, UNDERPARTITIONED_CONFIG):
        result_df, max_tasks = run_counting_tasks(spark, name, data_dir)
        assert max_tasks >= TASKS
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", FACTS)
        expected = get_all_queries()[name](spark, data_dir).collect()
    assert expected
    assert_rows(result_df, expected)
