"""Test line deduplication against an all-pairs comparison."""

import random
from functools import cache

import pytest

from quarterbook.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_rows
from tests.llm.corpus import documents, random_text


@cache
def within(one, other, edits):
    if edits < 0 or not one or not other:
        return len(one + other) <= edits
    if one[0] == other[0]:
        return within(one[1:], other[1:], edits)
    suffix_pairs = (one[1:], other), (one, other[1:]), (one[1:], other[1:])
    return any(within(*pair, edits - 1) for pair in suffix_pairs)


def brute_force(rows, max_edits, min_length):
    seen = []
    for doc_id, text in rows:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            stripped = line.strip(" \t\r")
            edit_limits = (
                max_edits * (max(len(stripped), len(other)) >= min_length)
                for other in seen
            )
            if not stripped or not any(
                map(within, [stripped] * len(seen), seen, edit_limits)
            ):
                retained_lines.append(line)
            seen.append(stripped)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def add_typos(rng, line):
    """Return the line with up to three random single-character edits."""
    for _ in range(rng.randrange(4)):
        pos = rng.choice([0, len(line), *range(len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "𝄞"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_for_edits_at_any_position(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé ", k=rng.randrange(3, 45))) for _ in range(60)
    ]
    base_lines += ["a" * 20, ""]
    rows = [
        (doc_id, "\n".join(add_typos(rng, rng.choice(base_lines)) for _ in range(6)))
        for doc_id in range(-30, 40)
    ]
    result = remove_repeated_lines(
        documents(spark, rows[::-1]), max_edits, min_length=6
    )
    actual = result.select("doc_id", "text", "n_lines", "n_removed")
    assert_rows(actual, brute_force(rows, max_edits, 6))


def test_handles_edge_cases_long_lines_and_frequent_near_duplicates(spark):
    line = random_text(1, 8)
    long_line = random_text(2, 60_000)
    uniform_line = "=" * 30_000
    near_duplicates = [
        (100 + i, f"You are visitor {chr(0x4E00 + i)} of this page") for i in range(300)
    ]
    cases = [
        (
            1,
            f"{line}\n\n{long_line}\n{uniform_line}",
            f"{line}\n\n{long_line}\n{uniform_line}",
        ),
        (2, f"  {line}\r\n\nown\nown\nowl", "\nown\nowl"),
        (3, f"{long_line[:300_000]}#{long_line[300_000:]}\n{uniform_line}=", ""),
        (4, f"#{long_line}#", f"#{long_line}#"),
        (5, None, None),
        (6, "", ""),
        (7, f"twice\n{line}!", "twice"),
        (7, f"twice\n{line}!", "twice"),
        (7, f"{line}\nsame id", "same id"),
        (None, "no id\nown", "no id"),
        *(
            (doc_id, text, text if doc_id == 100 else "")
            for doc_id, text in near_duplicates
        ),
    ]
    result = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, expected_text, "mine", "mine") for doc_id, _, expected_text in cases
    ]
    assert_rows(result.select("doc_id", "text", "key", "line"), expected)


def test_fuzzy_match_requires_longer_line_to_reach_min_length(spark):
    # The lines and their typos are synthetic test data.
    cases = [
        (1, "The, quiet river.\nThe quiet river.", "The, quiet river."),
        (2, "Twenty letters here.\nTwenty letters here", "Twenty letters here."),
        (3, "Read more.\nRead more", "Read more."),
        (4, "Next page\nNext page.", "Next page"),
        (5, "Chapter 1\nChapter 2\nIt.\nSt.", "Chapter 1\nChapter 2\nIt.\nSt."),
    ]
    result = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert_rows(
        result.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
