"""Tests that sequence packing round-trips every document's tokens and leaves no gaps."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from paintflow.llm import queries
from paintflow.llm.encoders import BYTE_PAIR_FILE, read_vocabulary
from paintflow.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    pack_documents,
    unpack_sequences,
)
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_PAIR_FILE))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def validate_and_sort_pieces(pieces, sequence_length):
    """Assert that the pieces fill their sequences without gaps or overlaps; return them sorted."""
    rows = sorted(pieces.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


def test_splits_documents_at_sequence_boundaries(spark):
    docs = documents(spark, ["a b c d e", None, "f g"]).coalesce(1)
    pieces = pack_documents(docs, sequence_length=4)
    assert collect_rows(
        pieces, "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens"
    ) == [
        (0, 0, 0, 0, 4, 6),
        (1, 0, 0, 4, 2, 6),
        (1, 2, 1, 0, 1, 1),
        (1, 3, 2, 0, 1, 3),
        (2, 0, 2, 1, 2, 3),
    ]


@pytest.mark.parametrize("sequence_length", [7, 2048])
def test_edge_case_rows_round_trip_through_pieces(
    splitting_spark, ids_of, sequence_length
):
    rows = [*edge_case_rows(), (8, "before <|endoftext|> after")]
    docs = with_conflicting_columns(documents(splitting_spark, rows)).repartition(20)
    actual = []
    for piece in validate_and_sort_pieces(
        pack_documents(docs, sequence_length), sequence_length
    ):
        if piece.start == 0:
            actual.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (actual[-1][0], len(actual[-1][2]))
        actual[-1][2].extend(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
    expected = Counter((row[0], len(ids_of(row[1])), ids_of(row[1])) for row in rows)
    assert (
        Counter((doc_id, count, tuple(ids)) for doc_id, count, ids in actual)
        == expected
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark, ids_of):
    pieces = pack_documents(documents(spark, edge_case_rows()).repartition(3), 100)
    sequences = with_conflicting_columns(assemble_sequences(pieces, 100, pad_id=9))
    unpacked = unpack_sequences(sequences, 100).collect()
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, TOKEN_ID_DTYPE))) for row in unpacked
    )
    assert actual == Counter((row[0], ids_of(row[1])) for row in edge_case_rows())


def test_empty_input_returns_no_sequences(spark):
    sequences = assemble_sequences(pack_documents(documents(spark, [])))
    assert sequences.collect() == unpack_sequences(sequences).collect() == []


def test_seeded_order_is_independent_of_partitioning(spark):
    docs = documents(spark, [random_text(n, n) for n in range(40)])
    baseline, repartitioned, reseeded = (
        collect_rows(pack_documents(docs.repartition(n_partitions), 32, seed=seed))
        for n_partitions, seed in ((1, 5), (7, 5), (7, 6))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize(("last_text", "padding"), [("f g", [9] * 3), ("f g h", [])])
def test_only_last_sequence_is_padded(spark, ids_of, last_text, padding):
    pieces = pack_documents(documents(spark, ["a b c", "d", last_text]).coalesce(1), 6)
    full, last = sorted(assemble_sequences(pieces, 6, pad_id=9).collect())
    assert np.frombuffer(full.ids, TOKEN_ID_DTYPE).tolist() == [
        *ids_of("a b c"),
        *ids_of("d"),
    ]
    assert full.boundaries == [(0, 4, 0, 0), (4, 2, 1, 0)]
    assert np.frombuffer(last.ids, TOKEN_ID_DTYPE).tolist() == [
        *ids_of(last_text),
        *padding,
    ]
    assert last.n_tokens == len(ids_of(last_text))


def test_query_checksums_every_piece_without_shuffling_tokens(spark, ids_of, small_dir):
    texts = collect_by_doc_id(
        queries.read_corpus_table(spark, small_dir, "documents"), "text"
    )
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()}
    result = queries.packed_sequences(spark, small_dir)
    pieces = validate_and_sort_pieces(result, 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    assert "Exchange hashpartitioning" not in physical_plan(result)
