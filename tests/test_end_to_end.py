"""End-to-end tests for the CLI and the pipeline from archives to index revenue."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook import cli
from quarterbook.jobs import end_to_end
from quarterbook.plans.index_sql import INDEX_REVENUE
from quarterbook.sources.members import MEMBER_COLUMN_MAPPING
from quarterbook.sources.storage import new_scratch_path
from quarterbook.sources.tables import read_table
from tests import deliveries
from tests.building import write_files, write_tables, make_zip
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import Stopped, stop_after


def modification_times(folder: Path) -> dict[Path, int]:
    committed_paths = (
        path for path in folder.rglob("*") if "_staging" not in path.parts
    )
    return {path: path.stat().st_mtime_ns for path in committed_paths if path.is_file()}


def test_pipeline_resumed_after_each_stage_matches_uninterrupted_run(
    spark, small_dir, tmp_path
):
    archives = deliveries.read_stored_archives(small_dir)
    member_tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("index_members", "member_overrides")
    }
    with open(tmp_path / "members.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                MEMBER_COLUMN_MAPPING,
                *(row.values() for row in member_tables["index_members"]),
            ]
        )
    out_dir = tmp_path / "out"
    overrides_df = read_table(spark, small_dir, "member_overrides")
    args = (
        spark,
        write_files(tmp_path / "in", archives),
        file.name,
        str(out_dir),
        overrides_df,
    )

    previous_mtimes = {}
    for stage in (
        "unpack_releases",
        "convert_text_tables",
        "build_fact_tables",
        "write_table",
    ):
        with stop_after(end_to_end, stage), pytest.raises(Stopped):
            end_to_end.run_index_revenue_pipeline(*args)
        assert previous_mtimes.items() <= modification_times(out_dir).items()
        previous_mtimes = modification_times(out_dir)
    totals_df = end_to_end.run_index_revenue_pipeline(*args)
    assert previous_mtimes.items() < modification_times(out_dir).items()

    expected_tables = {
        "facts": deliveries.loaded_rows(archives, "num"),
        "filings": deliveries.loaded_rows(archives, "sub"),
    }
    expected_dir = write_tables(
        tmp_path / "expected", **expected_tables, **member_tables
    )
    assert_matches_sql(totals_df, expected_dir, INDEX_REVENUE)
    assert totals_df.filter("known_revenue > 0").count() > 16
    for name in expected_tables:
        assert_rows(
            read_table(spark, f"{out_dir}/tables", name),
            read_table(spark, expected_dir, name).collect(),
        )


def release(adsh: str, period: int, value: int) -> bytes:
    """Build a release archive in which two companies each report revenue for Q1 2018."""
    sub = "".join(f"{adsh}{cik}\t000{cik}\t10-Q\t{period}\n" for cik in (1, 2))
    num = "".join(f"{adsh}{cik}\tRevenues\t20180331\t1\t{value}\n" for cik in (1, 2))
    return make_zip(
        {
            "sub.txt": f"adsh\tcik\tform\tperiod\n{sub}",
            "num.txt": f"adsh\ttag\tddate\tqtrs\tvalue\n{num}",
        }
    )


@pytest.fixture
def delivery(tmp_path) -> Path:
    members_csv = (
        b"Name,CIK,Start Date,End Date\nA,1,1/1/2010,1/1/2020\nB,2,1/1/2010,1/1/2020\n"
    )
    files = {"members.csv": members_csv, "fixes.csv": b"CIK,End Date\n2,3/19/2015\n"}
    write_files(tmp_path, {**files, "in/2018q2.zip": release("A", 20180331, 10)})
    return tmp_path


def read_saved_revenue(spark, *cli_args: str | Path) -> list[tuple]:
    result_path = new_scratch_path(spark, "result")
    cli.main([*map(str, cli_args), "--save", result_path])
    saved_df = spark.read.parquet(result_path)
    return saved_df.filter("revenue > 0").select("quarter_end", "revenue").collect()


def test_cli_runs_full_pipeline(spark, delivery):
    write_files(delivery, {"in/2018q3.zip": release("B", 20180630, 99)[:50]})
    paths = [delivery / name for name in ("in", "members.csv", "out")]
    options = "--override-file", delivery / "fixes.csv", "--releases", "2018q1:2018q4"
    assert read_saved_revenue(spark, "run", *paths, *options) == [
        (date(2018, 3, 31), 10)
    ]
    unreadable_df = spark.read.parquet(
        f"{delivery}/out/tables/unreadable_archives.parquet"
    )
    assert_rows(unreadable_df, [("2018q3.zip", "2018q3")])
    with pytest.raises(ValueError, match="holds a run for releases 2018q1 to 2018q4"):
        read_saved_revenue(spark, "run", *paths)


def test_cli_updates_index_as_archives_arrive(spark, delivery):
    data_dir = str(delivery / "data")
    out_dir = str(delivery / "out")
    cli.main(["members", str(delivery / "members.csv"), data_dir])
    cli.main(["watch", str(delivery / "in"), data_dir])
    assert read_saved_revenue(spark, "update", data_dir, out_dir) == [
        (date(2018, 3, 31), 20)
    ]
    write_files(delivery, {"in/2019q2.zip": release("B", 20190331, 11)})
    cli.main(["watch", str(delivery / "in"), data_dir])
    assert read_saved_revenue(spark, "update", data_dir, out_dir) == [
        (date(2018, 3, 31), 22)
    ]
    strict_args = (
        "query",
        "index_revenue_strict",
        data_dir,
        "--span",
        "2018-01-01:2018-12-31",
    )
    assert read_saved_revenue(spark, *strict_args) == [(date(2018, 3, 31), 22)]

    write_files(delivery, {"in/late/2019q2.zip": release("C", 20190630, 12)})
    cli.main(["watch", str(delivery / "in"), data_dir])
    assert read_saved_revenue(spark, "update", data_dir, out_dir) == [
        (date(2018, 3, 31), 24)
    ]
    override_options = "--override-file", str(delivery / "fixes.csv"), "--overwrite"
    cli.main(["members", str(delivery / "members.csv"), data_dir, *override_options])
    assert read_saved_revenue(spark, "update", data_dir, out_dir) == [
        (date(2018, 3, 31), 12)
    ]


def test_cli_runs_stages_individually(spark, delivery):
    text_dir, data_dir, facts_dir = (
        str(delivery / name) for name in ("text", "data", "latest")
    )
    cli.main(["unpack", str(delivery / "in"), text_dir])
    cli.main(["convert", text_dir, data_dir])
    cli.main(["members", str(delivery / "members.csv"), data_dir])
    cli.main(["resolve", data_dir, facts_dir])
    totals = read_saved_revenue(
        spark, "query", "index_revenue", data_dir, "--facts-dir", facts_dir
    )
    assert totals == [(date(2018, 3, 31), 20)]


def test_cli_prints_query_results(spark, small_dir, capsys):
    options = "--symbols", "BROADX", "--span", "2011-09-30:2011-09-30"
    cli.main(["query", "closing_prices", small_dir, *options])
    assert capsys.readouterr().out.count("2011-09-30") == 1
