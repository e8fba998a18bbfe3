"""Tests for the quality classifier: FTRL updates, held-out accuracy and label leakage."""

import re
from itertools import pairwise
from math import copysign, exp, sqrt
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from paintflow.llm import queries
from paintflow.llm.columns import in_fold
from paintflow.llm.hashing import hash_windows, hash_words
from paintflow.llm.quality_classifier import (
    Ftrl,
    NgramHasher,
    QualityModel,
    train_quality_model,
)
from tests.builders import make_df
from tests.llm.corpora import collect_by_doc_id, documents, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ftrl_updates_match_published_algorithm():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    hasher = NgramHasher(bits=6)
    vectors = hasher.vectors([random_text(n, n).encode() for n in range(30)])
    labels = np.arange(30) % 3 == 0
    z = [0.0] * 64
    n = [0.0] * 64

    def weight(i):
        thresholded = z[i] - copysign(0.1, z[i]) if abs(z[i]) > 0.1 else 0.0
        return -thresholded / ((1 + sqrt(n[i])) / 0.5 + 0.2)

    for row, label in enumerate(labels):
        features = [(i, x) for r, i, x in zip(*vectors) if r == row]
        probability = 1 / (1 + exp(-sum(weight(i) * x for i, x in features)))
        for i, x in features:
            gradient = (probability - label) * x
            z[i] += gradient - (sqrt(n[i] + gradient**2) - sqrt(n[i])) / 0.5 * weight(i)
            n[i] += gradient**2
    state = np.zeros((2, 64))
    learner.learn(state, vectors, labels)
    assert state == pytest.approx(np.array([z, n]))


def test_predicts_held_out_labels(spark, medium_dir):
    labels = collect_by_doc_id(
        queries.read_corpus_table(spark, medium_dir, "labels"), "quality"
    )
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    correct = [
        labels[r.doc_id] == r.predicted
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(correct) >= 0.97


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    docs, labels = (
        queries.read_corpus_table(spark, small_dir, n) for n in ("documents", "labels")
    )
    flipped = F.when(in_fold(0, 5), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    model = queries.fit_quality_model(
        docs.select("doc_id", "text").repartition(3), str(tmp_path)
    )
    assert np.array_equal(
        model.weights, queries.fit_quality_model(docs, small_dir).weights
    )


def test_training_respects_max_examples(spark):
    docs = documents(spark, [f"word{n}" for n in range(40)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)])
    model = train_quality_model(
        docs, labels, max_examples=6, epochs=1, learner=Ftrl(l1=0)
    )
    assert np.count_nonzero(model.weights[1:]) == 6


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, ["a"]), make_df(spark, LABELS_SCHEMA, [(0, None)])
    )
    assert model.score([b"", b"any text"]).tolist() == [0.5, 0.5]


def test_unmatched_labels_do_not_count_toward_max_examples(spark):
    docs = documents(spark, [f"word{n}" for n in range(6)])
    labels = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    model = train_quality_model(
        docs, labels, max_examples=6, epochs=1, learner=Ftrl(l1=0)
    )
    assert np.count_nonzero(model.weights[1:]) == 6


def test_scores_match_dense_dot_product_of_ngram_counts():
    hasher = NgramHasher(bits=10)
    weights = np.random.default_rng(0).normal(size=2**hasher.bits)

    def reference_score(text):
        words = re.findall(rb"[^\s!-/:-@\[-`{-~]+", text)
        word_hashes = [
            np.uint64(1) if a == b else hash_token(b)
            for a, b in pairwise([None, *words])
        ]
        punct_hashes = [*map(hash_token, re.findall(rb"[!-/:-@\[-`{-~]+", text))]
        counts = np.zeros(len(weights))
        counts[0] = 1
        for ngram in (
            *zip(word_hashes),
            *pairwise(word_hashes),
            *zip(punct_hashes),
            *pairwise(punct_hashes),
        ):
            counts[max(int(hash_windows(np.array(ngram), len(ngram))[0]) >> 54, 1)] += 1
        return 1 / (
            1 + exp(-weights[0] - weights[1:] @ counts[1:] / np.linalg.norm(counts))
        )

    def hash_token(token):
        return hash_words([token])[0][0]

    texts = [b"", b"no no no, no!?", "é ### a-b".encode()]
    texts += [random_text(n, n).encode() for n in range(30)]
    assert QualityModel(hasher, weights).score(texts) == pytest.approx(
        [*map(reference_score, texts)]
    )
