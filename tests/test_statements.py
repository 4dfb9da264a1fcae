"""Tests for financial statements of small and large filings. All test data is synthetic."""

import pytest

from quarterbook.operators import statements
from quarterbook.plans.statements import all_statements
from quarterbook.plans.statements_sql import ALL_STATEMENTS
from quarterbook.sources import sizing
from quarterbook.sources.tables import read_tables
from tests.building import (
    add_file,
    fact,
    filing,
    make_statement_line,
    settings,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.metering import metered

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_lines_and_facts_are_shuffled_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    join_keys = [(f"A{n % 20}", f"Tag{n}") for n in range(2_000)]
    data_dir = write_tables(
        tmp_path,
        filings=[filing(f"A{n}") for n in range(20)],
        facts=[fact(adsh, 20190331, 1, tag=tag) for adsh, tag in join_keys],
        statement_lines=[
            make_statement_line(adsh, 1, tag=tag) for adsh, tag in join_keys
        ],
    )
    with settings(spark, NO_BROADCAST), metered(spark) as metrics:
        assert assert_matches_sql(
            all_statements(spark, data_dir), data_dir, ALL_STATEMENTS
        )
    assert metrics.rows_shuffled < 3 * len(join_keys)


def test_filing_exceeding_rows_per_task_uses_skew_join(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3_000)
    add_file(tmp_path, "filings", [filing("A")])
    add_file(tmp_path, "facts", [fact("A", 20190331, 1)])
    for start in range(0, 16_000, 4_000):
        lines = [make_statement_line("A", start + n) for n in range(4_000)]
        add_file(tmp_path, "statement_lines", lines)
    tables = read_tables(spark, str(tmp_path), "filings", "statement_lines", "facts")
    with settings(spark, NO_BROADCAST), sizing.sized_tasks(*tables, steps=3):
        statements_df = statements.all_statements(*tables)
        assert statements_df.toArrow().num_rows == 16_000
        statements_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(("large_rows", "most"), [(0, 9), (0, 1), (1_000, 9)])
def test_nulls_and_duplicates_at_any_filing_size(
    spark, tmp_path, monkeypatch, large_rows, most
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(statements, "LARGE_FILING_ROWS", large_rows)
    monkeypatch.setattr(statements, "MOST_LARGE_FILINGS", most)
    untagged = {"tag": None, "version": None}
    data_dir = write_tables(
        tmp_path,
        filings=[
            filing("A"),
            filing("A"),
            filing("B"),
            filing("C", None),
            filing(None),
        ],
        facts=[
            *[fact("A", 20190331, 5)] * 2,
            fact("A", 20190331, None),
            fact("A", 20180330, 4),
            fact("A", 20190331, 9, coreg="Subsidiary"),
            fact("A", 20180331, 3, qtrs=4),
            fact("A", 20190331, 7, **untagged),
            fact("A", None, 8),
            fact("B", 20190331, None, qtrs=None, uom=None, **untagged),
            fact("B", 20180331, 2, qtrs=None, uom=None, **untagged),
            fact("B", 20180331, 1),
            *(fact(adsh, 20190331, 6) for adsh in ("C", "unknown", None)),
        ],
        statement_lines=[
            *(
                make_statement_line(adsh, 1)
                for adsh in ("A", "A", "B", "C", "unknown", None)
            ),
            *(
                make_statement_line(adsh, 2, stmt=None, plabel=None, **untagged)
                for adsh in "AAB"
            ),
        ],
    )
    with settings(spark, NO_BROADCAST):
        statements_df = all_statements(spark, data_dir)
    assert_rows(
        statements_df.select("adsh", "line", "qtrs", "uom", "value", "prior_value"),
        [
            ("A", 1, 1, "USD", 5, 4),
            ("A", 2, 1, "USD", 7, None),
            ("B", 1, None, None, None, None),
            ("B", 2, None, None, None, 2),
            ("C", 1, None, None, None, None),
        ],
    )
