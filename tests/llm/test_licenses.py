"""Test license scanning against a brute-force comparison of every block with every template."""

import random
from fractions import Fraction

import pytest

from quarterbook.llm.licenses import scan_licenses
from tests.llm.corpus import documents, random_text

WRAPPED_LICENSE = """/*
 * Permission is hereby granted, free of cost, to any person
 * obtaining a copy of this software and associated documentation
 * files (the "Software"), to deal in the Software.
 */"""


@pytest.mark.parametrize("threshold", ["0.7", "1"])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(5)

    def generate_text(max_words):
        return " ".join(
            f"t{int(rng.expovariate(0.15))}" for _ in range(rng.randint(1, max_words))
        )

    templates = [
        (f"label{template_id % 7}", generate_text(14)) for template_id in range(25)
    ]
    blocks_by_doc = {
        doc_id: [generate_text(30) for _ in range(4)] for doc_id in range(60)
    }
    docs = documents(
        spark,
        [(doc_id, ".\n".join(blocks)) for doc_id, blocks in blocks_by_doc.items()],
    )
    expected = {
        (doc_id, block_index, label, template_id, len(overlap) / len(template_tokens))
        for doc_id, blocks in blocks_by_doc.items()
        for block_index, block in enumerate(blocks)
        for template_id, (label, text) in enumerate(templates)
        for template_tokens in [set(text.split())]
        if len(overlap := template_tokens & set(block.split()))
        >= Fraction(threshold) * len(template_tokens)
    }
    rows = scan_licenses(docs, templates, (), float(threshold)).collect()
    assert {(row.doc_id, *match) for row in rows for match in row.matches} == expected
    assert len(expected) > 100


def test_detects_notices_and_mentions_including_edge_cases(spark):
    cases = [
        (1, WRAPPED_LICENSE, 27, [], {"mit"}),
        (2, "Licensed under CC BY-NC 4.0.", 7, [(2, "cc-by")], {"cc-by", "cc-by-nc"}),
        (
            3,
            "MIT\nlicense; cc by cc by",
            6,
            [(0, "mit"), (2, "cc-by"), (4, "cc-by")],
            set(),
        ),
        (
            4,
            "All.\nOur rights.\nA reserved seat. Submit license, mit licenseé",
            10,
            [],
            set(),
        ),
        (
            5,
            f"{random_text(1, 100_000)} Apache License",
            100_002,
            [(100_000, "apache")],
            set(),
        ),
        (6, None, 0, [], set()),
        (7, "", 0, [], set()),
        (8, "All rights reserved.", 3, [], {"all-rights-reserved"}),
        (8, "All rights reserved.", 3, [], {"all-rights-reserved"}),
        (8, "gnu general public", 3, [], set()),
        (None, "Under the MIT License", 4, [(2, "mit")], {"mit"}),
    ]
    result = scan_licenses(documents(spark, [case[:2] for case in cases]))
    actual = [
        (
            doc_id,
            n_words,
            list(map(tuple, mentions)),
            sorted(match.label for match in matches),
        )
        for doc_id, n_words, mentions, matches in result.collect()
    ]
    expected = [
        (doc_id, n_words, mentions, sorted(labels))
        for doc_id, _, n_words, mentions, labels in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
