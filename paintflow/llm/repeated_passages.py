"""Cross-document passage deduplication using recompression."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paintflow.llm.batches import iter_text_slices
from paintflow.llm.hashing import (
    is_run_start,
    combine_hashes,
    hash_words,
    mix64,
    sliding_windows,
)
from paintflow.llm.naming import KeyRequests, flag_earlier_occurrences, assign_key_ids
from paintflow.llm.recompression import Compression
from paintflow.llm.shards import Shards

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Each Spark round of recompression assigns ids to the new runs and pairs in the corpus, and
    prunes the windows around those that occur only once. The remaining windows consist of shared
    symbols. A final round compares them by those symbols and finds the first document for each.
    Longer windows use more rounds and therefore higher-level symbols. Words and keys are 64-bit
    hashes, and keys are only compared within a bucket, so false matches do not become more likely
    as the corpus grows.

    ``text`` is replaced by the remaining text, with its formatting preserved. ``n_words`` is the
    original word count, ``n_removed`` is the number of words removed, and ``removed`` lists their
    ranges (zero-based, end exclusive). Windows are matched against the original input. Repeats
    within a document, or between rows with the same id, are kept. Texts that are null or shorter
    than a window are unchanged. Rows with a null id are unchanged and do not affect other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    shards, replies = Shards.of(docs), None
    search = _RepeatSearch(
        window, rounds=max(window.bit_length() - 2, 1), buckets=shards.count
    )
    for round_no in range(search.rounds):
        replies = assign_key_ids(
            shards, partial(search.new_symbols, round_no), replies, round_no
        )
    replies = flag_earlier_occurrences(shards, search.windows, replies, search.rounds)
    return shards.with_columns(search.cut, replies, _RESULT_SCHEMA)


class _ShardSlice(NamedTuple):
    """A batch of texts from a shard: document ids, word offsets and compressed symbols."""

    ids: np.ndarray
    bounds: np.ndarray
    compression: Compression

    def owners(self) -> np.ndarray:
        return np.searchsorted(self.bounds, self.compression.starts, "right") - 1


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-shard logic for each pass. Recomputing symbols is cheaper than shuffling them."""

    window: int
    rounds: int
    buckets: int

    def new_symbols(
        self, round_no: int, rows: pa.Table, replies: pa.Table | None
    ) -> tuple:
        requests = self._merged(self._compressed(rows, replies, round_no), round_no)
        return requests, np.bincount(requests.numbers) > 1

    def windows(self, rows: pa.Table, replies: pa.Table) -> tuple:
        return self._signed(self._compressed(rows, replies, self.rounds))

    def cut(self, rows: pa.Table, replies: pa.Table) -> Iterator[dict]:
        slices = self._compressed(rows, replies, self.rounds)
        requests, first_ids = self._signed(slices)
        matches = map(
            requests.by_slice, (requests.replies(replies, self.rounds) > 0, first_ids)
        )
        text_batches = (texts for _, texts in iter_text_slices(rows["text"]))
        for texts, batch, in_other_shard, min_doc_ids in zip(
            text_batches, slices, *matches
        ):
            text_indices = batch.owners()
            is_duplicate = in_other_shard | (min_doc_ids < batch.ids[text_indices])
            starts = batch.compression.starts[is_duplicate]
            yield _remove_windows(
                self.window, texts, batch.bounds, starts, text_indices[is_duplicate]
            )

    def _compressed(
        self, rows: pa.Table, replies: pa.Table | None, rounds: int
    ) -> list[_ShardSlice]:
        ids = rows["doc_id"].fill_null(0)
        has_id = rows["doc_id"].is_valid().to_numpy()
        slices = []
        for offset, texts in iter_text_slices(rows["text"]):
            words, bounds = hash_words(texts)
            starts, text_indices = sliding_windows(bounds, self.window)
            compression = Compression(
                words, starts[has_id[offset:][text_indices]], self.window
            )
            slices.append(
                _ShardSlice(
                    ids[offset : offset + len(texts)].to_numpy(), bounds, compression
                )
            )
        for round_no in range(rounds):
            requests = self._merged(slices, round_no)
            key_ids = requests.replies(replies, round_no)
            symbols = combine_hashes(
                mix64(requests.buckets.astype(np.uint64) << 8 | round_no + 1), key_ids
            )
            for batch, *rename_args in zip(
                slices, requests.by_slice(symbols), requests.by_slice(key_ids > 0)
            ):
                batch.compression.rename(*rename_args)
        return slices

    def _merged(self, slices: list[_ShardSlice], round_no: int) -> KeyRequests:
        return KeyRequests(
            [batch.compression.merge(round_no) for batch in slices], self.buckets
        )

    def _signed(self, slices: list[_ShardSlice]) -> tuple[KeyRequests, np.ndarray]:
        """Return the distinct windows and the smallest id for each. Rows must be sorted by id."""
        requests = KeyRequests(
            [batch.compression.signatures() for batch in slices], self.buckets
        )
        return (
            requests,
            np.concatenate([batch.ids[batch.owners()] for batch in slices])[
                requests.firsts
            ],
        )


def _remove_windows(
    window: int,
    texts: list[bytes],
    bounds: np.ndarray,
    starts: np.ndarray,
    text_indices: np.ndarray,
) -> dict:
    is_first = is_run_start(text_indices) | (np.diff(starts, prepend=0) > window)
    is_last = np.roll(is_first, -1)
    positions = starts - bounds[text_indices]
    spans = [[] for _ in texts]
    for text_index, start, last_start in zip(
        text_indices[is_first], positions[is_first], positions[is_last]
    ):
        spans[text_index].append((start, last_start + window))
    return {
        "text": [
            _remove_word_spans(text, removed) if removed else text
            for text, removed in zip(texts, spans)
        ],
        "n_words": np.diff(bounds),
        "n_removed": [sum(end - start for start, end in removed) for removed in spans],
        "removed": spans,
    }


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word ranges from the text, along with their trailing whitespace."""
    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    word_starts = np.append(np.flatnonzero(in_word & is_run_start(in_word)), len(text))
    offsets = [0, *word_starts[np.ravel(spans)], len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
