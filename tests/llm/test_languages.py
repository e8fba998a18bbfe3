"""Test language identification on held-out and mixed-language texts."""

from dataclasses import replace
from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from paintflow.llm import queries
from paintflow.llm.columns import in_fold
from paintflow.llm.languages import _extract_words, train_language_model
from tests.builders import collect_rows
from tests.llm.corpora import collect_by_doc_id, documents

SAMPLES = {
    "en": "the children walked through the wood and thought that the weather would stay bright",
    "de": "die Kinder gingen durch den Wald und dachten dass das Wetter schön bleiben würde",
    "ru": "дети шли через лес и думали что погода останется ясной",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, text in SAMPLES.items()]
    return train_language_model(
        documents(spark, [*rows, (1, "123", "xx"), (2, "no label", None)])
    )


def test_mixed_text_is_segmented_at_language_boundaries(model):
    text = f"😀 {SAMPLES['de']}. {SAMPLES['en']} {SAMPLES['en']}, привет!"
    ((lang, score, spans),) = model.identify([text])
    assert [(span_lang, text[start:end]) for span_lang, start, end in spans] == [
        ("de", SAMPLES["de"]),
        ("en", f"{SAMPLES['en']} {SAMPLES['en']}"),
        ("ru", "привет"),
    ]
    assert (lang, score) == ("en", pytest.approx(0.65, abs=0.02))


def test_single_loanword_does_not_trigger_language_switch(model):
    text = SAMPLES["en"].replace("weather", "schön")
    assert model.identify([text])[0][2] == [("en", 0, len(text))]


def test_only_texts_without_letters_are_undetermined(model):
    assert model.languages == ("de", "en", "ru")
    predictions = model.identify(["", "12 + 3 = ²Ⅷ _", "ЩЫЖ", "中文"])
    assert [result[:2] for result in predictions[:3]] == [
        ("und", 0.0),
        ("und", 0.0),
        ("ru", 1.0),
    ]
    assert predictions[3][:2] == ("de", pytest.approx(1 / 3))


def test_segmentation_score_matches_brute_force_optimum(model):
    low_penalty_model = replace(model, switch_penalty=3.0)
    rng = Random(0)
    vocabulary = " ".join(SAMPLES.values()).split()
    for _ in range(20):
        words = rng.choices(vocabulary, k=6)
        scores = [
            low_penalty_model._word_scores(_extract_words([word], 2**16))[0]
            for word in words
        ]

        def score_labels(labels):
            switches = sum(prev != curr for prev, curr in pairwise(labels))
            return (
                sum(
                    word_scores[n]
                    for word_scores, n in zip(scores, labels, strict=True)
                )
                - 3.0 * switches
            )

        text = " ".join(words)
        spans = low_penalty_model.identify([text])[0][2]
        predicted = [
            model.languages.index(lang)
            for lang, start, end in spans
            for _ in text[start:end].split()
        ]
        assert score_labels(predicted) == pytest.approx(
            max(map(score_labels, product(range(3), repeat=6))), abs=1e-4
        )


def test_bucket_count_is_independent_of_language_count(spark):
    docs = documents(spark, [(n, "some words", f"lang{n}") for n in range(300)])
    assert train_language_model(
        docs.filter("doc_id < 70").coalesce(1)
    ).gram_scores.shape == (2**16, 70)
    with pytest.raises(ValueError, match="at most 256"):
        train_language_model(docs)
    assert train_language_model(docs, buckets=64).gram_scores.shape == (64, 300)


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    true_labels = collect_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "documents"), "lang"
    )
    rows = queries.languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [true_labels[row.doc_id] == row.lang_pred for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    relabelled_df = docs.withColumn(
        "lang", F.when(in_fold(1, 3), "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df, result_df = (
        queries.languages(spark, str(folder)) for folder in (small_dir, tmp_path)
    )
    assert collect_rows(baseline_df) == collect_rows(result_df)
