"""Tests for incremental table updates: ordering, idempotency, recovery and files rewritten."""

from unittest import mock

import pytest

from quarterbook.conventions import QUARTER
from quarterbook.jobs import fact_tables, index_refresh
from quarterbook.operators.membership import parse_spells
from quarterbook.plans import facts_sql, updates, updates_sql
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.sources.snapshots import Snapshot
from tests.building import fact, filing, make_df, member
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import Stopped, stop_before_commit


@pytest.mark.parametrize("most_changes", [1, fact_tables.MOST_CHANGES])
def test_merge_releases_is_order_independent_and_idempotent(
    spark, tangled_dir, tmp_path, monkeypatch, most_changes
):
    monkeypatch.setattr(fact_tables, "MOST_CHANGES", most_changes)
    tables = read_facts_and_filings(spark, tangled_dir)
    for releases in (
        ["2019q2"],
        ["2018q3", "2019q2"],
        ["2019q1", "2019q4", "2018q4"],
        ["2018q3"],
    ):
        snapshot = fact_tables.merge_releases(*tables, str(tmp_path), releases)
    assert snapshot.number == 3
    assert sorted(snapshot.progress["releases"]) == fact_tables.list_releases(tables[0])
    assert_matches_sql(
        fact_tables.read_merged(snapshot), tangled_dir, facts_sql.latest_facts()
    )
    with pytest.raises(ValueError, match="merged together"):
        fact_tables.merge_releases(*tables, str(tmp_path), ["2019q3"], [QUARTER])


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            updates.upsert_quarterly_facts,
            updates_sql.UPSERT_QUARTERLY_FACTS,
            id="facts",
        ),
        pytest.param(
            updates.refresh_index_revenue, updates_sql.REFRESH_INDEX_REVENUE, id="index"
        ),
    ],
)
def test_interrupted_update_preserves_previous_snapshot_and_resumes(
    spark, tangled_dir, tmp_path, query, statement
):
    root = str(tmp_path)
    with stop_before_commit(2), pytest.raises(Stopped):
        query(spark, tangled_dir, out_dir=root)
    assert Snapshot.load(spark, root) == Snapshot.load(spark, root, 1)
    assert_matches_sql(query(spark, tangled_dir, out_dir=root), tangled_dir, statement)
    files_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(query(spark, tangled_dir, out_dir=root), tangled_dir, statement)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def get_rewritten_partitions(
    before: Snapshot, after: Snapshot, table: str
) -> list[str]:
    return [
        partition
        for partition, folder in after.folders[table].items()
        if folder != before.folders.get(table, {}).get(partition)
    ]


def test_merge_writes_only_inserted_or_updated_rows(spark, tmp_path):
    periods = {
        "older": 20171231,
        "first": 20180331,
        "newer": 20190331,
        "between": 20180630,
    }
    filings = make_df(spark, "filings", [filing(*report) for report in periods.items()])

    def merge_release(release: str, **tag_ids_by_filing: range) -> Snapshot:
        rows = [
            fact(adsh, 20170331, 1, tag=f"T{tag_id}", release=release)
            for adsh, tag_ids in tag_ids_by_filing.items()
            for tag_id in tag_ids
        ]
        facts = make_df(spark, "facts", rows)
        return fact_tables.merge_releases(
            facts, filings, str(tmp_path), [release], [QUARTER]
        )

    start = merge_release("2018q2", first=range(2000))
    middle = merge_release(
        "2019q1", older=range(50), first=range(1990, 2005), newer=range(20)
    )
    end = merge_release("2019q2", between=range(10, 23))
    assert end.folders[fact_tables.SETTLED] == start.folders[fact_tables.SETTLED]
    assert [
        snapshot.read(fact_tables.CHANGES).count() for snapshot in (middle, end)
    ] == [35, 38]
    assert_rows(
        fact_tables.with_merge_outcomes(start, end)
        .groupBy("outcome", "period")
        .count(),
        [
            ("replaced", periods["newer"], 20),
            ("replaced", periods["between"], 3),
            ("extended", periods["first"], 20),
            ("inserted", periods["first"], 5),
            ("kept", periods["first"], 1967),
        ],
    )


def test_compaction_rewrites_only_affected_year_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fact_tables, "MOST_CHANGES", 0)
    filings = make_df(
        spark, "filings", [filing("old", 20180331), filing("new", 20190331)]
    )
    rows = [fact("old", ddate, 1, release="2018q2") for ddate in (20170331, 20180331)]
    facts = make_df(spark, "facts", [*rows, fact("new", 20180331, 2, release="2019q2")])
    before, after = (
        fact_tables.merge_releases(facts, filings, str(tmp_path), [release], [QUARTER])
        for release in ("2018q2", "2019q2")
    )
    assert get_rewritten_partitions(before, after, fact_tables.SETTLED) == [
        "2018-quarter"
    ]
    old_folder = before.folders[fact_tables.SETTLED]["2018-quarter"]
    assert (before.unused_folders(), after.unused_folders()) == (
        [],
        [f"{tmp_path}/{old_folder}"],
    )
    assert_rows(
        fact_tables.with_merge_outcomes(before, after).select(
            "ddate", "value", "outcome"
        ),
        [(20170331, 1, "kept"), (20180331, 2, "replaced")],
    )


def test_refresh_retracts_derived_quarter_without_affecting_other_companies(
    spark, tmp_path
):
    ciks = range(8)
    filings = make_df(spark, "filings", [filing(str(cik), cik=cik) for cik in ciks])
    spells = parse_spells(
        make_df(spark, "index_members", [member(cik) for cik in ciks])
    )
    revenues = [
        (20170331, 1, 1),
        (20170630, 1, 1),
        (20170930, 1, 1),
        (20171231, 4, 10),
        (20180331, 1, 1),
    ]
    rows = [
        fact(str(cik), ddate, value, qtrs=qtrs, release="2018q2")
        for cik in ciks
        for ddate, qtrs, value in revenues
    ]
    facts = make_df(spark, "facts", [*rows, fact("0", 20171231, 100, release="2019q1")])
    before, after = (
        index_refresh.refresh_index(facts, filings, spells, str(tmp_path), [release])
        for release in ("2018q2", "2019q1")
    )
    assert len(get_rewritten_partitions(before, after, index_refresh.SERIES)) == 1
    assert len(after.folders[index_refresh.SERIES]) > 1
    revised_totals = index_refresh.compare_totals(before, after).filter("revised")
    assert_rows(
        revised_totals.select("old_revenue", "new_revenue"), [(8 * 7, 7 * 7 + 100)]
    )


def test_refresh_write_volume_scales_with_changed_companies(spark, tmp_path):
    ciks = range(20_000)
    filings = make_df(spark, "filings", [filing(str(cik), cik=cik) for cik in ciks])
    spells = parse_spells(
        make_df(spark, "index_members", [member(cik) for cik in ciks])
    )

    def run_refresh(release: str, changed_ciks: range) -> tuple[list[int], int]:
        rows = [fact(str(cik), 20180331, 1, release=release) for cik in changed_ciks]
        args = make_df(spark, "facts", rows), filings, spells, str(tmp_path), [release]
        before = Snapshot.load(spark, str(tmp_path))
        after = index_refresh.refresh_index(*args)
        rows_written = [
            after.read(table, get_rewritten_partitions(before, after, table)).count()
            for table in (index_refresh.TALLIES, index_refresh.SERIES)
        ]
        return rows_written, sum(
            row.revenue for row in after.read(index_refresh.TOTALS).collect()
        )

    assert run_refresh("2018q2", ciks) == ([20_000, 20_000], 20_000)
    assert run_refresh("2018q3", range(200)) == ([200, 200], 20_200)
    assert run_refresh("2018q4", range(100, 300)) == ([200, 200], 20_400)
    with mock.patch.object(index_refresh, "MOST_PARTS", 3):
        assert run_refresh("2019q1", range(200)) == ([20_000, 20_000], 20_600)


def test_refresh_applies_membership_changes_without_historical_raw_facts(
    spark, tmp_path
):
    filings = make_df(spark, "filings", [filing(str(cik), cik=cik) for cik in (1, 2)])

    def run_refresh(members: list[dict], facts: list[dict]) -> tuple:
        spells = parse_spells(make_df(spark, "index_members", members))
        args = (
            make_df(spark, "facts", facts),
            filings,
            spells,
            str(tmp_path),
            ["2019q4"],
        )
        state = index_refresh.refresh_index(*args)
        return state.number, sum(
            row.revenue for row in state.read(index_refresh.TOTALS).collect()
        )

    assert run_refresh(
        [member(1)], [fact("1", 20180331, 1), fact("2", 20180331, 20)]
    ) == (1, 1)
    assert run_refresh([member(1), member(2)], []) == (2, 21)
    assert run_refresh([member(2), member(1)], []) == (2, 21)
    assert run_refresh([member(2), member(2, "1/1/2000", "1/1/2001")], []) == (3, 40)


def test_rejects_conflicting_commit_from_same_base_snapshot(spark, tmp_path):
    base_snapshot = Snapshot.load(spark, str(tmp_path))
    base_snapshot.with_table("numbers", spark.range(2)).commit()
    with pytest.raises(FileExistsError):
        base_snapshot.with_table("numbers", spark.range(3)).commit()
    assert Snapshot.load(spark, str(tmp_path)).read("numbers").count() == 2
