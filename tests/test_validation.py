"""Tests that validation avoids unnecessary scans. All filings and amounts are synthetic."""

import pytest

from quarterbook.jobs import validation
from quarterbook.plans.quality import validate_facts
from quarterbook.sources.tables import table_path
from tests.building import fact, filing, write_tables
from tests.comparing import assert_rows
from tests.metering import metered


def definition(tag: str | None, version: str | None = "us-gaap/2018") -> dict:
    return {"tag": tag, "version": version}


def test_clean_table_is_not_read_back(spark, tmp_path):
    facts = [fact(f"A{n % 10}", 20190331, n) for n in range(5_000)]
    data_dir = write_tables(
        tmp_path,
        filings=[filing(f"A{n}") for n in range(10)],
        facts=facts,
        tag_defs=[definition("Revenues")],
    )
    with metered(spark) as metrics:
        assert_rows(validate_facts(spark, data_dir), [("2019q4", "ok", len(facts), 10)])
    # Expect three scans: the row count for task sizing, undefined tag detection, and validation.
    assert metrics.rows_read // len(facts) == 3


@pytest.mark.parametrize("null_defined", [False, True])
def test_classifies_nulls_and_duplicates(spark, tmp_path, null_defined):
    facts = [
        *[fact("A", 20190331, 1)] * 3,
        *[fact("A", 20190331, None)] * 2,
        fact("B", 20190331, 1, release=None),
        fact(None, 20190331, 1),
        fact("A", None, 1),
        fact("A", 20200331, 1),
        fact("A", 20190331, 1, version="us-gaap/2011"),
        fact("B", 20190331, 1, tag=None, version=None),
    ]
    tag_defs = [definition("Revenues"), definition("Revenues"), definition("Unused")]
    data_dir = write_tables(
        tmp_path / "in",
        filings=[filing("A"), filing("B"), filing("B"), filing(None)],
        facts=facts,
        tag_defs=tag_defs + [definition(None, None)] * null_defined,
    )
    counts_by_case = {
        False: [("ok", 1, 1), ("repeat", 2, 1), ("undefined_tag", 3, 2)],
        True: [("ok", 2, 2), ("repeat", 3, 2), ("undefined_tag", 1, 1)],
    }
    common = [
        ("no_value", 2, 1),
        ("no_filing", 1, 0),
        ("bad_date", 1, 1),
        ("future_date", 1, 1),
    ]
    expected = [("2019q4", *counts) for counts in counts_by_case[null_defined] + common]
    report = validate_facts(spark, data_dir, out_dir=str(tmp_path))
    assert_rows(report, [*expected, (None, "ok", 1, 1), (None, "repeat", 1, 1)])
    clean_facts = spark.read.parquet(table_path(str(tmp_path), validation.CLEAN))
    assert clean_facts.count() == 2 + null_defined
