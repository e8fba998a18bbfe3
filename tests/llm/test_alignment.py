"""Test token groups and link counts against a pure-Python reference alignment."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paintflow.llm import queries, token_groups
from paintflow.llm.alignment import Aligner, best_token_matches, project_labels
from paintflow.llm.encoders import BYTE_PAIR_FILE, PIECE_FILE, Tokens, read_vocabulary
from paintflow.llm.token_groups import TokenGroups, find_terminal_tokens
from tests.builders import make_df, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
EDGE_CASE_TEXTS = [
    "a ▁ mark",
    "<|endoftext|> <s> <0x41>",
    "  two  spaces ",
    "=" * 700,
    "𓀀 naïve 東京",
]


@pytest.fixture(scope="module")
def groups_of():
    bpe_tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_PAIR_FILE))
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_FILE))

    def piece_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.encode()
        )

    def compute_groups(text):
        a = bpe_tokenizer.encode(f" {text}").ids
        b = sp_tokenizer.encode(text or "")
        decoded_pieces = [
            piece_to_bytes(token_id).replace("▁".encode(), b" ") for token_id in b
        ]
        if not text or b"".join(decoded_pieces) != f" {text}".encode():
            return []
        # Byte-level BPE tokens have one character per byte.
        byte_lengths = [
            len(bpe_tokenizer.id_to_token(token_id)) for token_id in a
        ], map(len, decoded_pieces)
        a_index, b_index = (
            {end: n for n, end in enumerate(accumulate(s, initial=0))}
            for s in byte_lengths
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a[a_index[start] : a_index[end]], b[b_index[start] : b_index[end]])
            for start, end in spans
        ]

    return compute_groups


def reference_alignment(groups_per_doc):
    """Return the alignment metrics and serialized token groups for each document."""
    links_per_doc = [Counter() for _ in groups_per_doc]
    for links, groups in zip(links_per_doc, groups_per_doc):
        for a, b in groups:
            for (a_id, a_count), (b_id, b_count) in product(
                Counter(a).items(), Counter(b).items()
            ):
                links[a_id, b_id] += a_count * b_count
    doc_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(count * doc_counts[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for links, groups in zip(links_per_doc, groups_per_doc)
    ]


@given(st.lists(st.tuples(st.booleans(), st.booleans())))
def test_terminal_tokens_end_at_next_shared_boundary(boundary_flags):
    a_ends, b_ends = (
        np.flatnonzero([*(flags[side] for flags in boundary_flags), True]) + 1
        for side in (0, 1)
    )
    shared_ends = np.intersect1d(a_ends, b_ends)
    terminals = find_terminal_tokens(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    assert a_ends[terminals].tolist() == [
        shared_ends[shared_ends >= end][0] for end in (*a_ends, *b_ends)
    ]


def test_tokenizations_without_shared_inner_boundaries_form_one_group():
    count = 500_000
    staggered_lengths = np.array([1, *[2] * (count - 1), 1])
    assert set(find_terminal_tokens(np.full(count, 2), staggered_lengths)) == {
        count - 1
    }


def test_large_group_is_linked_in_bounded_batches_of_distinct_ids(monkeypatch):
    monkeypatch.setattr(token_groups, "_LINKS_AT_ONCE", 100)
    tokens = Tokens(np.arange(90_000) % 30, np.array([0, 90_000]))
    groups = np.zeros(90_000, int)
    batches = list(
        TokenGroups(tokens, tokens, groups, groups, np.array([0, 1])).links()
    )
    assert max(len(batch.times) for batch in batches) <= 100 + 30
    actual = sorted(
        link for batch in batches for link in zip(batch.a_ids, batch.b_ids, batch.times)
    )
    assert actual == list(product(range(30), range(30), [3_000**2]))


@pytest.mark.parametrize(
    "max_broadcast_pairs", [10**6, 300, 0], ids=["all", "common", "none"]
)
def test_edge_case_rows_match_reference(
    splitting_spark, groups_of, max_broadcast_pairs
):
    rows = [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS, 10)]
    docs = with_conflicting_columns(documents(splitting_spark, rows))
    aligner = Aligner()
    aligned_df = aligner.align(
        docs, aligner.count_links(docs), ["groups"], max_broadcast_pairs
    )
    expected = reference_alignment([groups_of(row[1]) for row in rows])
    assert Counter(
        collect_rows(aligned_df, "doc_id", *METRIC_COLUMNS, "groups")
    ) == Counter((row[0], *metrics) for row, metrics in zip(rows, expected))


def test_align_returns_token_ids_with_group_indices(spark, groups_of):
    texts = [None, *EDGE_CASE_TEXTS]
    for row in Aligner().align(documents(spark, texts)).collect():
        groups = list(enumerate(groups_of(texts[row.doc_id])))
        assert [*zip(row.a_groups, row.a_ids)] == [
            (n, i) for n, (a, _) in groups for i in a
        ]
        assert [*zip(row.b_groups, row.b_ids)] == [
            (n, i) for n, (_, b) in groups for i in b
        ]


def test_links_missing_from_counts_contribute_zero(spark):
    aligner = Aligner()
    empty_df = documents(spark, [])
    counts_df = aligner.count_links(documents(spark, ["the the", "the"]))
    assert collect_rows(counts_df, "documents", "is_best") == [(2, True)]
    scored_df = aligner.align(documents(spark, ["the cat"]), counts_df)
    assert collect_rows(scored_df, *METRIC_COLUMNS) == [(2, 2, 2, 2, 1, 2)]
    assert aligner.align(empty_df, aligner.count_links(empty_df)).collect() == []


def test_query_matches_reference(spark, groups_of, small_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, small_dir, "documents"), "text"
    )
    expected = (
        (*metrics, serialized and sha256(serialized.encode()).hexdigest())
        for *metrics, serialized in reference_alignment(
            [*map(groups_of, texts.values())]
        )
    )
    actual = collect_by_doc_id(
        queries.token_alignment(spark, small_dir), *METRIC_COLUMNS, "groups_sha256"
    )
    assert actual == dict(zip(texts, expected))


def test_best_token_matches_selects_most_frequent_link(spark):
    rows = [(1, 9, 6), (1, 4, 2), (2, 8, 3), (2, 7, 3), (3, 7, 1)]
    counts_df = make_df(spark, "a_id int, b_id int, documents bigint", rows)
    assert collect_rows(best_token_matches(counts_df)) == [
        (1, 9, 6, 0.75),
        (2, 7, 3, 0.5),
        (3, 7, 1, 1.0),
    ]


def test_project_labels_uses_first_token_of_each_group(spark, groups_of):
    texts = [*EDGE_CASE_TEXTS, "", None]
    a_to_b = project_labels("a_ids")
    b_to_a = project_labels("b_ids", "b_groups", "a_groups")
    projected_df = (
        Aligner()
        .align(documents(spark, texts))
        .withColumns({"forth": a_to_b, "back": b_to_a})
    )
    assert collect_by_doc_id(projected_df, "forth", "back") == {
        n: ([a[0] for a, b in groups for _ in b], [b[0] for a, b in groups for _ in a])
        for n, groups in enumerate(map(groups_of, texts))
    }


def test_project_labels_returns_null_on_length_mismatch(spark):
    label_cases = ([None, "x", "y"], ["x", "y"], None)
    rows = [(n, labels, [0, 0, 1], [0, 1, 1]) for n, labels in enumerate(label_cases)]
    aligned_df = spark.createDataFrame(
        rows, ["doc_id", "labels", "a_groups", "b_groups"]
    )
    projected_df = aligned_df.withColumn("labels", project_labels("labels"))
    assert collect_by_doc_id(projected_df, "labels") == {
        0: [None, "y", "y"],
        1: None,
        2: None,
    }
