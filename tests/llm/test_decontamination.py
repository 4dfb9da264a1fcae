"""Test benchmark contamination detection against a brute-force reference."""

import os

import pyarrow as pa
import pytest

from quarterbook.llm.decontamination import (
    PatternTable,
    find_benchmark_passages,
    pattern_tables,
)
from quarterbook.llm.native_text import tokenize_string
from quarterbook.llm.words import NORMALIZED, split_words
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import documents, random_text, table, with_conflicting_columns

ITEMS = [
    (9, random_text(1, 30)),
    (10, random_text(1, 12)),
    (10, random_text(1, 12)),
    (11, "Short, item!"),
    (12, "École"),
    (13, "?!"),
    (14, None),
    (None, random_text(2, 10)),
    *((item_id, random_text(item_id, item_id % 9 + 6, 2)) for item_id in range(20, 40)),
]
DOCS = [
    (1, f"{random_text(3, 40)} {random_text(1, 30).upper().replace(' ', ' -- ')}"),
    (2, random_text(1, 9)),
    (3, random_text(1, 30)[len(random_text(1, 9)) :]),
    (4, "a SHORT\nitem, but no école"),
    (4, "a SHORT\nitem, but no école"),
    (5, "ÉCOLE short"),
    (6, "item ?!"),
    (7, None),
    (8, ""),
    (None, random_text(2, 10)),
    (9, f"{random_text(4, 200_000)} {random_text(1, 10)}"),
    *((doc_id, random_text(doc_id, doc_id * 3, 2)) for doc_id in range(50, 110)),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def brute_force():
    ngram_index = {}
    for item_id, text in ITEMS:
        words = tokenize_string(text or "")
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in DOCS:
        words = tokenize_string(text or "")
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(hit_positions)
        ), sorted_ids, bool(hit_positions), "mine"


@pytest.mark.parametrize("part_bytes", [1 << 20, 1200])
def test_matches_brute_force_with_one_or_multiple_pattern_tables(spark, part_bytes):
    result = find_benchmark_passages(
        documents(spark, DOCS), make_benchmark_df(spark, ITEMS), part_bytes=part_bytes
    )
    actual = [
        (
            *(row.doc_id, row.n_words, row.n_hit),
            tuple(position for span in row.hit_spans for position in range(*span)),
            *(tuple(row.item_ids), row.contaminated, row.found),
        )
        for row in result.collect()
    ]
    assert_same_rows(actual, brute_force())


def test_builds_pattern_tables_on_executors_and_reads_documents_once(
    spark, tmp_path, monkeypatch
):
    original_init = PatternTable.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("a table was built outside the tasks")
        original_init(*args)

    monkeypatch.setattr(PatternTable, "__init__", init_on_executor_only)
    items = [(n, random_text(n, 30)) for n in range(20)]
    documents(spark, items).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = find_benchmark_passages(
        docs, make_benchmark_df(spark, items), part_bytes=4000
    )
    assert sorted(result.inputFiles()) == sorted(docs.inputFiles())
    actual = {row.doc_id: (row.n_hit, row.item_ids) for row in result.collect()}
    assert actual == {n: (30, [str(n)]) for n in range(20)}


def test_shift_table_skips_most_positions_in_uncontaminated_text():
    ((patterns,),) = pattern_tables([("1", random_text(1, 500).encode())], 10, 1 << 20)
    hashes = split_words([random_text(2, 50_000).encode()], NORMALIZED).hashes()
    assert len(patterns.stops(hashes)) < 250


def test_empty_inputs(spark):
    result = find_benchmark_passages(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_rows(result.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
    assert find_benchmark_passages(
        documents(spark, []), make_benchmark_df(spark, ITEMS)
    ).isEmpty()
