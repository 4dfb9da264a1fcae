"""Tests that streaming results match batch after each delivery, in any order and across restarts."""

import os
import shutil
from contextlib import nullcontext
from functools import partial
from pathlib import Path
from types import ModuleType

import pytest
from pyspark.errors import StreamingQueryException

from quarterbook.jobs import fact_tables, ingest
from quarterbook.plans import streams, streams_sql
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.snapshots import Snapshot
from quarterbook.sources.tables import read_table, table_path
from quarterbook.streaming import alerts, facts, releases, statements
from quarterbook.streaming.runner import stream_table
from tests import deliveries
from tests.building import (
    add_file,
    fact,
    filing,
    member,
    make_statement_line,
    write_files,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import Stopped, stop_after, stop_before_commit
from tests.tangled import generate_edge_case_tables

COMMIT_FAILURE_POINTS = [
    nullcontext,
    partial(stop_before_commit, 2),
    partial(stop_after, Snapshot, "commit"),
]


def get_append_failure_points(job: ModuleType) -> list:
    steps = ("remember_batch", "append_batch")
    return [nullcontext, *(partial(stop_after, job, step) for step in steps)]


# Each job's streaming source tables, and the failure (if any) injected in each of three deliveries.
JOBS = {
    "stream_latest_facts": (["facts"], COMMIT_FAILURE_POINTS),
    "stream_index_revenue": (["facts"], COMMIT_FAILURE_POINTS),
    "stream_filing_counts": (["filings"], COMMIT_FAILURE_POINTS),
    "stream_quarterly_price_bars": (["daily_prices"], COMMIT_FAILURE_POINTS),
    "stream_restatement_alerts": (["facts"], get_append_failure_points(alerts)),
    "stream_income_statements": (
        ["filings", "statement_lines", "facts"],
        get_append_failure_points(statements),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_each_delivery(spark, tmp_path, name):
    streamed_tables, failure_points = JOBS[name]
    failure_points = [*failure_points, nullcontext]
    data_dir = tmp_path / "data"
    tables = generate_edge_case_tables(seed=2)
    run_stream = partial(
        getattr(streams, name), spark, str(data_dir), out_dir=str(tmp_path / "out")
    )
    for table in set(tables) - set(streamed_tables):
        add_file(data_dir, table, tables[table])
    for delivery_index, inject_failure in enumerate(failure_points):
        for table in streamed_tables:
            add_file(
                data_dir, table, tables[table][delivery_index :: len(failure_points)]
            )
        if inject_failure is not nullcontext:
            with inject_failure(), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                run_stream()
        row_count = assert_matches_sql(
            run_stream(), str(data_dir), getattr(streams_sql, name.upper())
        )
        assert row_count or delivery_index < 2


@pytest.mark.parametrize(
    "name", ["stream_latest_facts", "stream_index_revenue", "stream_restatement_alerts"]
)
def test_fact_is_joined_to_late_arriving_filing(spark, tmp_path, name):
    run_stream = partial(
        getattr(streams, name), spark, str(tmp_path), out_dir=f"{tmp_path}/out"
    )
    add_file(tmp_path, "index_members", [member(1)])
    add_file(tmp_path, "member_overrides", [])
    add_file(
        tmp_path, "facts", [fact("early", 20180331, 1), fact("late", 20180331, 20)]
    )
    for adsh in ("early", "late"):
        add_file(tmp_path, "filings", [filing(adsh)])
        row_count = assert_matches_sql(
            run_stream(), str(tmp_path), getattr(streams_sql, name.upper())
        )
    assert row_count


def test_alert_is_appended_only_in_first_batch_that_detects_it(spark, tmp_path):
    add_file(tmp_path, "filings", [filing(adsh) for adsh in "ABC"])
    out_dir = str(tmp_path / "out")
    for batch_values in ([("A", 1), ("A", 2)], [("B", 1)], [("C", 3)]):
        add_file(
            tmp_path,
            "facts",
            [fact(adsh, 20180331, value) for adsh, value in batch_values],
        )
        streams.stream_restatement_alerts(spark, str(tmp_path), out_dir=out_dir)
    assert_rows(
        spark.read.parquet(table_path(out_dir, alerts.ALERTS)).select("batch"), [(1,)]
    )


def test_statement_join_waits_for_all_inputs_and_skips_unrelated_batches(
    spark, tmp_path
):
    out_dir = str(tmp_path / "out")
    table_names = ("filings", "statement_lines", "facts")

    def append_and_run(**tables: list[dict]) -> list:
        for name in table_names:
            add_file(tmp_path, name, tables.get(name, []))
        return streams.stream_income_statements(
            spark, str(tmp_path), out_dir=out_dir
        ).collect()

    assert append_and_run(facts=[fact("A", 20190331, 7)]) == []
    assert append_and_run(facts=[fact("other", 20190331, 8)]) == []
    for path in Path(table_path(out_dir, statements.PIECES)).glob(
        "batch=1/*/*.parquet"
    ):
        path.write_text(
            "Made-up damage, which would fail any batch that read this file."
        )
    rows = append_and_run(
        filings=[filing("A")], statement_lines=[make_statement_line("A", 1)]
    )
    assert rows == [("A", 1, 20190331, 1, "Total revenues", 7)]


def test_running_stream_reads_filings_written_after_start(spark, tmp_path):
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")

    def add_filing_with_fact(adsh: str, period: int) -> None:
        add_file(tmp_path, "filings", [filing(adsh, period)])
        add_file(tmp_path, "facts", [fact(adsh, 20180331, period)])

    add_filing_with_fact("first", 20180331)
    read_filings = partial(read_table, spark, data_dir, "filings")
    query = facts.start_latest_facts(
        stream_table(spark, data_dir, "facts"), read_filings, out_dir, "1 second"
    )
    try:
        query.processAllAvailable()
        add_filing_with_fact("again", 20190331)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        fact_tables.read_merged(Snapshot.load(spark, out_dir)).select("value"),
        [(20190331,)],
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    add_file(tmp_path, "filings", [filing("A"), filing("B")])
    for value, adsh in enumerate("AB"):
        add_file(tmp_path, "facts", [fact(adsh, 20180331, value)])
    out_dir = tmp_path / "out"
    run_stream = partial(
        streams.stream_restatement_alerts, spark, str(tmp_path), out_dir=str(out_dir)
    )
    run_stream(files_per_batch=1)
    assert_rows(
        spark.read.parquet(table_path(str(out_dir), alerts.ALERTS)).select("batch"),
        [(1,)],
    )
    copy_dir = shutil.copytree(
        out_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(FileExistsError, match="without a checkpoint"):
        run_stream(out_dir=str(copy_dir))


def test_stream_and_release_merge_cannot_share_output_table(
    spark, tangled_dir, tmp_path
):
    merge = partial(
        fact_tables.merge_releases, *read_facts_and_filings(spark, tangled_dir)
    )
    merge(f"{tmp_path}/merged", ["2018q3"])
    with pytest.raises(FileExistsError, match="without a checkpoint"):
        streams.stream_latest_facts(spark, tangled_dir, out_dir=f"{tmp_path}/merged")
    streams.stream_latest_facts(spark, tangled_dir, out_dir=f"{tmp_path}/streamed")
    with pytest.raises(ValueError, match="kept by a stream"):
        merge(f"{tmp_path}/streamed", ["2018q3"])


def test_archives_are_ingested_exactly_once_despite_old_mtime_or_failure(
    spark, tmp_path
):
    archives = deliveries.make_edge_case_archives()
    data_dir = str(tmp_path / "data")
    late_path = "north/2012q1.zip"

    def run_ingest() -> None:
        query = releases.start_release_ingest(
            spark, f"{tmp_path}/in", data_dir, files_per_batch=6
        )
        query.awaitTermination()

    write_files(
        tmp_path / "in",
        {path: data for path, data in archives.items() if path != late_path},
    )
    run_ingest()
    write_files(tmp_path / "in", {late_path: archives[late_path]})
    os.utime(tmp_path / "in" / late_path, (0, 0))
    with stop_after(ingest, "write_release_tables"), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    run_ingest()
    assert_rows(
        releases.ingest_report(spark, data_dir),
        deliveries.expected_ingest_report(archives),
    )
    unreadable_df = spark.read.parquet(table_path(data_dir, ingest.UNREADABLE_ARCHIVES))
    assert_rows(
        unreadable_df.select("path"),
        [(f"north/{name}.zip",) for name in ("2012q3", "2012q4", "2014q1")],
    )
    assert_rows(
        read_table(spark, data_dir, "facts").select("release").distinct(),
        [("2011q2",), ("2012q1",)],
    )


def test_corrupt_archive_is_ingested_once_after_replacement(spark, tmp_path):
    valid_zip = make_zip({"num.txt": b"value\n1\n2\n"})
    data_dir = str(tmp_path / "data")

    def write_and_ingest(archives: dict[str, bytes]) -> None:
        archive_dir = write_files(tmp_path / "in", archives)
        releases.start_release_ingest(spark, archive_dir, data_dir).awaitTermination()

    write_and_ingest({"2012q1.zip": valid_zip[:-9], "2012q2.zip": b""})
    with stop_after(ingest, "write_release_tables"), pytest.raises(Stopped):
        write_and_ingest({"2012q1.zip": valid_zip})
    write_and_ingest({"2012q2.zip": valid_zip})
    write_and_ingest({})
    expected = deliveries.expected_ingest_report(
        {"2012q1.zip": valid_zip, "2012q2.zip": valid_zip}
    )
    assert_rows(releases.ingest_report(spark, data_dir), expected)
