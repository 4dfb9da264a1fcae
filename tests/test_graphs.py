"""Tests for connected components and tag rename detection."""

import random
from datetime import datetime
from unittest import mock

import pytest

from quarterbook.models.concepts import learn_concepts
from quarterbook.operators import graph, renames
from quarterbook.plans.inputs import read_facts_and_filings
from quarterbook.plans.taxonomy_sql import TAG_SYNONYM_GROUPS
from tests.building import fact, filing, make_df, write_tables
from tests.comparing import assert_matches_sql, assert_rows


@pytest.mark.parametrize("links_in_memory", [1, 50, 10_000])
def test_connected_components_converge_in_few_iterations(spark, links_in_memory):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring),
    ]
    edges_df = spark.createDataFrame([*edges, *edges[:9], (999, 999)], "a long, b long")
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        components_df = graph.find_connected_components(edges_df, links_in_memory)
    assert materialize_spy.call_count <= 8
    assert_rows(
        components_df,
        [
            (node, min(group))
            for group in (chain, star, ring)
            for node in sorted(group)[1:]
        ],
    )


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = spark.createDataFrame(
        [("a", "Z"), ("\U0001f4c8", "Ａ")], "a string, b string"
    )
    assert_rows(
        graph.find_connected_components(edges_df), [("a", "Z"), ("\U0001f4c8", "Ａ")]
    )


@pytest.mark.parametrize("figures", [3, 4])
def test_synonym_groups_match_brute_force_when_many_tags_share_values(
    spark, tmp_path, figures
):
    rng = random.Random(3)
    years, companies = range(2011, 2016), range(6)
    filings = [
        filing(f"{cik}-{year}", cik=cik, accepted=datetime(year, 1, 1))
        for cik in companies
        for year in years
    ]
    facts = [
        fact(
            f"{cik}-{rng.choice(active_years)}",
            20101231,
            value,
            tag=f"Tag{cik}x{tag_index}",
        )
        for cik in companies
        for tag_index in range(14)
        for active_years in [rng.sample(years, rng.choice([1, 2]))]
        for value in rng.choices(range(12), [3, 9, 4, *[1] * 9], k=figures)
    ]
    data_dir = write_tables(tmp_path, filings=filings, facts=facts)
    links_df = renames.find_replacement_links(*read_facts_and_filings(spark, data_dir))
    assert (
        10
        < assert_matches_sql(
            renames.build_synonym_groups(links_df), data_dir, TAG_SYNONYM_GROUPS
        )
        < 70
    )


def make_renamed_tag_data(spark, shapes):
    """Build facts and filings in which all of a company's tags report the same values.

    `shapes` holds one (tag count, value count) pair per company. Even-numbered tags appear in
    the earlier filing and odd-numbered tags in the later one.
    """
    filings = [
        filing(
            f"{cik}-{year_offset}", cik=cik, accepted=datetime(2012 + year_offset, 1, 1)
        )
        for cik in range(len(shapes))
        for year_offset in (0, 1)
    ]
    facts = [
        fact(
            f"{cik}-{tag_index % 2}",
            20101231,
            value + 1,
            tag=f"Tag{cik}x{tag_index:04}",
        )
        for cik, (tag_count, value_count) in enumerate(shapes)
        for tag_index in range(tag_count)
        for value in range(value_count)
    ]
    return make_df(spark, "facts", facts), make_df(spark, "filings", filings)


def test_detects_same_kind_renames_regardless_of_tag_count(spark):
    shapes = [(16, 2), (17, 2), (200, 2), (17, 40)]
    definitions = [
        {
            "tag": f"Tag{cik}x{tag_index:04}",
            "custom": 0,
            "datatype": f"kind{tag_index // 2}",
        }
        for cik, (tag_count, _) in enumerate(shapes)
        for tag_index in range(tag_count)
    ]
    metadata_tables = make_df(spark, "statement_lines", []), make_df(
        spark, "tag_defs", definitions
    )
    mapping_df = learn_concepts(*make_renamed_tag_data(spark, shapes), *metadata_tables)
    tags = [definition["tag"] for definition in definitions]
    expected = [(tag, f"{tag[:-4]}{int(tag[-4:]) // 2 * 2:04}") for tag in tags]
    assert_rows(mapping_df.select("tag", "concept"), expected)


def test_tag_with_unknown_kind_links_to_any_kind(spark):
    known_kinds = [(f"Tag0x{i:04}", i) for i in range(8) if i != 3]
    kinds_df = spark.createDataFrame(known_kinds, ["tag", "kind"])
    links_df = renames.find_replacement_links(
        *make_renamed_tag_data(spark, [(8, 2)]), kinds_df
    )
    assert_rows(
        links_df,
        [(0, f"Tag0x{old_index:04}", "Tag0x0003") for old_index in (0, 2, 4, 6)],
    )


def test_rename_search_scales_near_linearly_with_tag_or_value_count(spark):
    carried_df = renames.carried_figures(
        *make_renamed_tag_data(spark, [(17, 5_000), (5_000, 2)])
    )
    tag_paths_df = renames.build_paths_from_tags(carried_df)
    figure_paths_df = renames.build_paths_from_figures(carried_df)
    assert_rows(tag_paths_df.groupBy("cik").count(), [(0, 9 * 8 * 5_000)])
    assert_rows(figure_paths_df.groupBy("cik").count(), [(1, 5_000)])
