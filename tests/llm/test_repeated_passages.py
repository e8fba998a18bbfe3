"""Tests for recompression signatures and repeated-passage removal against brute force."""

from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paintflow.llm import queries
from paintflow.llm.hashing import mix64, sliding_windows
from paintflow.llm.recompression import Compression
from paintflow.llm.repeated_passages import remove_repeated_passages
from paintflow.llm.sql import load_statement
from tests.builders import collect_rows
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import collect_by_doc_id, documents, random_words

SYMBOLS = st.lists(st.integers(0, 3), max_size=70)


def compress_windows(symbols, width, rounds):
    """Run ``rounds`` of recompression on all windows, treating ``symbols`` as the whole corpus."""
    hashed = mix64(np.array(symbols, np.uint64) + np.uint64(1))
    compression = Compression(
        hashed, sliding_windows(np.array([0, len(symbols)]), width)[0], width
    )
    for round_no in range(rounds):
        _, _, inverse, counts = np.unique_all(compression.merge(round_no)[0])
        new_symbols = mix64((inverse + 10**6 * (round_no + 1)).astype(np.uint64))
        compression.rename(new_symbols, counts[inverse] > 1)
    return compression


@settings(deadline=None, max_examples=300)
@given(SYMBOLS, SYMBOLS.filter(bool), SYMBOLS, st.integers(0, 6), st.data())
def test_signatures_match_iff_windows_are_equal(prefix, passage, gap, rounds, data):
    symbols = prefix + passage + gap + passage
    width = data.draw(st.integers(1, len(passage)))
    windows = [
        tuple(symbols[pos : pos + width]) for pos in range(len(symbols) - width + 1)
    ]
    compression = compress_windows(symbols, width, rounds)
    signatures = dict(zip(compression.starts, zip(*compression.signatures())))
    assert all(
        pos in signatures
        for pos, window in enumerate(windows)
        if windows.count(window) > 1
    )
    pairs = {(windows[pos], signature) for pos, signature in signatures.items()}
    assert len(pairs) == len(dict(pairs)) == len(set(signatures.values()))


def test_detects_long_repeat_with_far_fewer_symbols_than_words():
    passage = list(range(1_000))
    compression = compress_windows([*passage, *range(1_000, 9_000), *passage], 200, 6)
    assert 2 * 801 <= len(compression.starts) < 2 * 820
    assert np.mean(compression.stop - compression.first) < 200 / 5


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (4, 6), (13, 2), (50, 3)])
def test_removed_words_match_brute_force(spark, window, vocabulary):
    rng = Random(window)
    texts = []
    seen = set()
    expected = {}
    for doc_id in range(120):
        words = random_words(rng, rng.randrange(90), vocabulary)
        if doc_id % 3 == 1:
            words[5:5] = rng.choice(texts).split()[rng.randrange(9) :]
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        texts.append(" ".join(words))
        remaining = [word for pos, word in enumerate(words) if pos not in removed]
        expected[doc_id] = (remaining, len(words), len(removed))
    result = remove_repeated_passages(documents(spark, texts), window)
    actual = collect_by_doc_id(result, "text", "n_words", "n_removed")
    assert {
        n: (text.split(), *counts) for n, (text, *counts) in actual.items()
    } == expected


def test_preserves_whitespace_and_repeats_within_same_doc_id(spark):
    rows = [
        (2, "a b c a b c"),
        (2, "a b c"),
        (None, "a b c"),
        (3, " x\n\na\tb  c y\né a b c"),
    ]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    expected = [(*row, 0) for row in rows[:3]] + [(3, " x\n\ny\né ", 6)]
    assert set(collect_rows(result, "doc_id", "text", "n_removed")) == set(expected)


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_statement("repeated_passages")).to_arrow_table()
    result = queries.repeated_passages(spark, small_dir)
    assert_same_rows(result, expected)
    final_plan = physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("- Exchange hashpartitioning(shard") == 1
