"""Tests for substring deduplication, checked against a brute-force implementation."""

import re

import pytest

from quarterbook.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import documents, random_text


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def enumerate_windows(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in enumerate_windows(
            split_on_whitespace(text) if doc_id is not None else []
        ):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text in rows:
        words, removed = split_on_whitespace(text), set()
        for start, passage in enumerate_windows(words if doc_id is not None else []):
            if min_doc_ids[passage] < doc_id:
                removed.update(range(start, start + window))
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


def assert_matches_brute_force(spark, rows, window, **kwargs):
    result = remove_repeated_passages(
        documents(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_on_whitespace(r.text)))
        for r in result
    ]
    assert_same_rows(actual, brute_force(rows, window))
    assert all(row.key == row["a.b"] == row.anchor == "mine" for row in result)
    return {row.doc_id: row for row in result}


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(50, 12) == [13, 25, 50]
    assert level_lengths(16, 1) == [1, 2, 4, 8, 16]
    assert level_lengths(2, 12) == [1, 2]


def test_removes_injected_duplicates_and_handles_edge_cases(spark):
    passage = random_text(1, 50)
    short_text = random_text(2, 49)
    long_text = random_text(3, 120_000)
    rows = [
        (-5, f"{random_text(4, 30)} {passage} {short_text}"),
        (1, f"before\n{passage.replace(' ', chr(9))}  after\n"),
        (2, f"{random_text(5, 60)} {short_text} {random_text(6, 60)}"),
        (3, passage.upper()),
        (4, f"{random_text(7, 70)} {random_text(7, 70)}"),
        (5, long_text),
        (6, long_text[300_000:] + " the end"),
        (7, "la " * 400),
        (8, "la " * 50),
        (9, None),
        (10, ""),
        (11, random_text(8, 80)),
        (11, random_text(8, 80)),
        (11, f"{random_text(8, 80)} {passage}"),
        (None, f"{passage} {random_text(9, 60)}"),
        (12, random_text(9, 60)),
        *(
            (n, f"{random_text(n, 9)} {passage} {random_text(n + 100, 3)}")
            for n in range(20, 90)
        ),
    ]
    rows_by_id = assert_matches_brute_force(spark, rows, 50)
    assert rows_by_id[1].text == "before\nafter\n" and rows_by_id[1].removed_spans == [
        (1, 51)
    ]
    assert (
        rows_by_id[9].text is None and rows_by_id[8].text == rows_by_id[10].text == ""
    )


@pytest.mark.parametrize("window, shortest, vocabulary", [(11, 2, 2), (4, 12, 7)])
def test_removes_random_duplicates_at_every_offset(spark, window, shortest, vocabulary):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 45, vocabulary)) for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, window, shortest=shortest)


def test_handles_no_duplicates_and_empty_input(spark):
    assert_matches_brute_force(
        spark, [(1, random_text(1, 80)), (2, random_text(2, 80))], 50
    )
    assert_rows(remove_repeated_passages(documents(spark, [])).select("doc_id"), [])
