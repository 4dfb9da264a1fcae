"""Test language identification against a reference implementation and on held-out documents."""

from collections import Counter

import pyarrow as pa
import pytest

from quarterbook.llm.language import identify_language, learn_profiles
from quarterbook.llm.queries import predicted_languages
from quarterbook.llm.tables import read_table
from tests.comparing import assert_rows
from tests.llm.corpus import documents, table

TRAINING = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
    ("en", "There is nothing either good or bad."),
    ("de", "Über den Wolken muß die Straße wohl schön und eben sein."),
    ("zh", "今天天气很好，我们去公园散步。𠀀𠀁"),
    ("twin", "今天天气很好，我们去公园散步。𠀀𠀁"),
    ("digits", "12345"),
    ("en", None),
    (None, "unlabelled words"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        padded = " ".join(["", *words, ""])
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, size):
    doc_profile = build_ngram_profile([text], size)
    distances = []
    for lang in {lang for lang, _ in TRAINING if lang}:
        if lang_profile := build_ngram_profile(
            [text for label, text in TRAINING if label == lang], size
        ):
            rank_diffs = (
                abs(lang_profile.index(g) - rank) if g in lang_profile else size
                for rank, g in enumerate(doc_profile)
            )
            distances.append((sum(rank_diffs), lang))
    distance, lang = min(distances)
    return (
        (lang, 1 - distance / (size * len(doc_profile)))
        if doc_profile
        else ("und", 0.0)
    )


@pytest.mark.parametrize("size", [20, 128, 400])
def test_matches_reference_including_ties_and_edge_cases(spark, size):
    texts = [None, "", "123 !?", "a", "the\0other DOG", "ÜBER die Straße", "天气𠀀"]
    texts += ["ωμέγα", "the " * 10 + "schön und eben " * 50_000, "a"]
    profiles = learn_profiles(
        table(spark, TRAINING, lang=pa.string(), text=pa.string()), size
    )
    predictions = identify_language(
        documents(spark, [(None, text) for text in texts]), profiles
    )
    expected = [(text, *reference_prediction(text, size)) for text in texts]
    assert_rows(predictions.select("text", "lang_pred", "score"), expected)


def test_held_out_accuracy(spark, small_dir):
    labels = read_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = (
        predicted_languages(spark, small_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)


def test_empty_inputs(spark):
    profiles = learn_profiles(table(spark, [], lang=pa.string(), text=pa.string()))
    predictions = identify_language(documents(spark, [(1, "words")]), profiles)
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_language(documents(spark, []), profiles).isEmpty()
