"""Align two tokenizers over a corpus to transfer labels or a model between them.

Tokens from the two tokenizers are linked when they belong to the same alignment group. Aggregating
the links over the corpus shows which ids in one vocabulary correspond to which ids in the other.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paintflow.functions.lambdas import let
from paintflow.llm.batches import iter_batch_slices, distribute_library
from paintflow.llm.columns import sanitized_text
from paintflow.llm.encoders import (
    BYTE_PAIR_FILE,
    PIECE_FILE,
    BytePairEncoder,
    Encoder,
    PieceEncoder,
    read_vocabulary,
)
from paintflow.llm.hashing import is_run_start
from paintflow.llm.token_groups import TokenLinks, TokenGroups
from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

# A lookup table of this size takes 34 MB. Above it, the rarer pairs are joined instead.
MAX_BROADCAST_PAIRS = 2_000_000
# Two token ids and a text's index within its slice are packed into one integer.
_ID_BITS = 20
_PAIRS_PER_FLUSH = 2**20
_INT_LIST_TYPE = pa.list_(pa.int32())
_OUTPUT_COLUMNS: dict[str, tuple[pa.DataType, Callable[[TokenGroups], pa.Array]]] = {
    "a_ids": (_INT_LIST_TYPE, lambda groups: groups.a.by_text(groups.a.ids)),
    "b_ids": (_INT_LIST_TYPE, lambda groups: groups.b.by_text(groups.b.ids)),
    "a_groups": (
        _INT_LIST_TYPE,
        lambda groups: groups.numbered(groups.a, groups.a_groups),
    ),
    "b_groups": (
        _INT_LIST_TYPE,
        lambda groups: groups.numbered(groups.b, groups.b_groups),
    ),
    "groups": (pa.string(), TokenGroups.written),
}
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class _PairTable:
    """In-memory lookup table of link counts. The last entry is the default for missing pairs."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame) -> "_PairTable":
        columns = counts_df.select(_pair_key_column(), "documents", "is_best").toArrow()
        pairs, documents, is_best = (column.to_numpy() for column in columns)
        return cls(pairs, np.append(documents, 0), np.append(is_best, False))

    def scores(self, groups: TokenGroups) -> np.ndarray:
        sums = np.zeros((len(_SCORE_COLUMNS), len(groups.bounds) - 1), np.int64)
        for links in groups.links():
            indices = self._index.get_indexer(_pack_pair_keys(links))
            starts = np.flatnonzero(is_run_start(links.owners))
            for total, weight in zip(
                sums, (1, self.is_best[indices], self.documents[indices])
            ):
                total[links.owners[starts]] += np.add.reduceat(
                    links.times * weight, starts
                )
        return sums

    def lacking(self, groups: TokenGroups) -> Iterator[pa.Table]:
        """Yield the links that ``scores`` cannot look up in this table, keyed by text index."""
        for links in groups.links():
            pairs = _pack_pair_keys(links)
            link_table = pa.table(
                {"owner": links.owners, "pair": pairs, "times": links.times}
            )
            yield link_table.filter(self._index.get_indexer(pairs) < 0)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)


class Aligner:
    """Align tokenizer A (default ``BYTE_PAIR_FILE``) with tokenizer B (default ``PIECE_FILE``).

    Both encode the text with a leading space and treat special token strings as plain text.
    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Every row counts as a document, including duplicates and rows with a null id.
    """

    def __init__(self, a: Encoder | None = None, b: Encoder | None = None):
        self._sides = (
            a
            or BytePairEncoder(
                read_vocabulary(None, BYTE_PAIR_FILE), plain_specials=True
            ),
            b or PieceEncoder(read_vocabulary(None, PIECE_FILE)),
        )
        self._shared = None
        if max(len(encoder.token_bytes) for encoder in self._sides) > 2**_ID_BITS:
            raise ValueError(f"a vocabulary may have at most {2**_ID_BITS} ids")

    def count_links(self, docs_df: DataFrame) -> DataFrame:
        """Count the ``documents`` containing each linked (``a_id``, ``b_id``) pair.

        ``is_best`` flags the highest count for each A id, including ties. Counts are pre-aggregated
        within each task, and the rows per A id are bounded by B's vocabulary size. The result is
        materialized.
        """
        build_groups = self._grouper(docs_df)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pending = []
            for rows in iter_batch_slices(batches):
                pending.append(_pair_document_counts(build_groups(rows)))
                if sum(map(len, pending)) > _PAIRS_PER_FLUSH:
                    yield from _sum_by_key(pending)
                    pending = []
            yield from _sum_by_key(pending)

        partial_df = docs_df.select(_text_as_binary()).mapInArrow(
            count_pairs, "pair long, documents long"
        )
        totals_df = partial_df.groupBy("pair").agg(
            F.sum("documents").alias("documents")
        )
        counts_df = totals_df.select(
            F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % 2**_ID_BITS).cast("int").alias("b_id"),
            "documents",
        )
        max_count = F.max("documents").over(Window.partitionBy("a_id"))
        return materialize(
            counts_df.withColumn("is_best", F.col("documents") == max_count)
        )

    def align(
        self,
        docs_df: DataFrame,
        counts_df: DataFrame | None = None,
        views: Sequence[str] = ("a_ids", "b_ids", "a_groups", "b_groups"),
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the ``views`` columns for each row.

        ``a_ids`` and ``b_ids`` are the token ids, ``a_groups`` and ``b_groups`` are each token's
        zero-based group index, and ``groups`` is the alignment formatted as ``a1,a2|b1;a3|b2,b3``.
        For a text with no tokens, these are empty and all counts are 0. Other columns of
        ``docs_df`` are ignored.

        Passing ``counts_df`` from ``count_links``, run on this or another corpus, adds ``n_links``
        (token pairs that share a group), ``n_best`` (links whose ids are a best pair) and
        ``count_sum`` (the sum of all link counts; pairs missing from ``counts_df`` contribute 0).
        """
        texts_df = docs_df.select("doc_id", _text_as_binary())
        if counts_df is None:
            return self._describe(texts_df, views)
        min_count = _min_count_threshold(counts_df, max_broadcast_pairs)
        is_common = F.col("documents") >= min_count
        table = docs_df.sparkSession.sparkContext.broadcast(
            _PairTable.of(counts_df.where(is_common))
        )
        if min_count == 1:
            return self._describe(texts_df, views, table)
        hashed_df = texts_df.withColumn("digest", F.sha2("text", 256))
        rare_df = self._rare_scores(hashed_df, counts_df.where(~is_common), table)
        scored_df = self._describe(
            lookup_join(hashed_df, rare_df, "digest", None).drop("digest"), views, table
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"rare.{name}")
            for name in _SCORE_COLUMNS[1:]
        }
        return scored_df.withColumns(totals).drop("rare")

    def _grouper(self, docs_df: DataFrame) -> Callable[[pa.RecordBatch], TokenGroups]:
        """Return a group builder. All passes reuse one broadcast to preserve worker word caches."""
        if self._shared is None:
            distribute_library(docs_df.sparkSession)
            self._shared = docs_df.sparkSession.sparkContext.broadcast(self._sides)
        return partial(_build_token_groups, self._shared)

    def _describe(
        self, texts_df: DataFrame, views: Sequence[str], table: Broadcast | None = None
    ) -> DataFrame:
        build_groups = self._grouper(texts_df)
        new_fields = {name: pa.int64() for name in _SIZE_COLUMNS} | {
            name: _OUTPUT_COLUMNS[name][0] for name in views
        }
        new_fields |= {name: pa.int64() for name in _SCORE_COLUMNS if table}

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_batch_slices(batches):
                groups, passthrough = build_groups(rows), rows.drop_columns("text")
                sizes = map(np.diff, (groups.a.bounds, groups.b.bounds, groups.bounds))
                scores = table.value.scores(groups) if table else ()
                columns = [
                    *passthrough,
                    *sizes,
                    *(_OUTPUT_COLUMNS[name][1](groups) for name in views),
                    *scores,
                ]
                yield pa.record_batch(columns, [*passthrough.column_names, *new_fields])

        schema = texts_df.drop("text").schema
        for field in from_arrow_schema(pa.schema(new_fields)):
            schema = schema.add(field)
        return texts_df.mapInArrow(align_batches, schema)

    def _rare_scores(
        self, texts_df: DataFrame, rare_counts_df: DataFrame, table: Broadcast
    ) -> DataFrame:
        """Score the non-broadcast pairs of each distinct text. These are rare, so none is a hot key."""
        build_groups = self._grouper(texts_df)

        def extract_rare_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_batch_slices(batches):
                for links in _sum_by_key(list(table.value.lacking(build_groups(rows)))):
                    yield links.set_column(
                        0, "digest", rows["digest"].take(links["owner"])
                    )

        links_df = texts_df.mapInArrow(
            extract_rare_links, "digest string, pair long, times long"
        ).distinct()
        weights = {
            "n_best": F.col("is_best").cast("long"),
            "count_sum": F.col("documents"),
        }
        sums = (
            F.sum(F.col("times") * weight).alias(name)
            for name, weight in weights.items()
        )
        joined_df = materialize(links_df).join(
            rare_counts_df.select("*", _pair_key_column()), "pair"
        )
        return materialize(
            joined_df.groupBy("digest").agg(F.struct(*sums).alias("rare"))
        )


def best_token_matches(counts_df: DataFrame) -> DataFrame:
    """Map each ``a_id`` from ``count_links`` to the ``b_id`` with the highest document count.

    Ties go to the lowest id. ``share`` is that link's fraction of the A id's total count.
    """
    best_b_id = F.min_by("b_id", F.struct(-F.col("documents"), "b_id")).alias("b_id")
    max_count = F.max("documents")
    share = (max_count / F.sum("documents")).alias("share")
    return counts_df.groupBy("a_id").agg(best_b_id, max_count.alias("documents"), share)


def project_labels(
    labels: str, source: str = "a_groups", target: str = "b_groups"
) -> Column:
    """Project an array of per-token labels from one tokenization onto the other.

    ``source`` and ``target`` are group columns from ``align``. Each target token gets the label of
    the first source token in its group, even if that label is null. Returns null if the label array
    is null or its length differs from the number of source tokens.
    """
    groups = F.col(source)
    first_labels = F.filter(
        labels, lambda _, i: ~F.get(groups, i).eqNullSafe(F.get(groups, i - 1))
    )
    projected = let(
        first_labels,
        lambda by_group: F.transform(target, lambda group: by_group[group]),
    )
    return F.when(F.size(labels) == F.size(groups), projected)


def _min_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two minimum count that keeps at most ``max_pairs`` pairs."""
    histogram = dict(
        counts_df.groupBy(F.length(F.bin("documents")) - 1).count().collect()
    )
    tail_counts = (
        sum(n for power, n in histogram.items() if power >= min_power)
        for min_power in range(64)
    )
    return 2 ** next(
        min_power
        for min_power, n_pairs in enumerate(tail_counts)
        if n_pairs <= max_pairs
    )


def _text_as_binary() -> Column:
    return sanitized_text().cast("binary").alias("text")


def _build_token_groups(shared_sides: Broadcast, rows: pa.RecordBatch) -> TokenGroups:
    prefixed_texts = [text and b" " + text for text in rows["text"].to_pylist()]
    return TokenGroups.of(prefixed_texts, *shared_sides.value)


def _pair_key_column() -> Column:
    return (F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")).alias(
        "pair"
    )


def _pack_pair_keys(links: TokenLinks) -> np.ndarray:
    return links.a_ids << _ID_BITS | links.b_ids


def _pair_document_counts(groups: TokenGroups) -> pa.Table:
    """Return each linked pair with the number of texts that contain it."""
    key_chunks = (
        _distinct(links.owners << 2 * _ID_BITS | _pack_pair_keys(links))
        for links in groups.links()
    )
    text_pair_keys = _distinct(np.concatenate([np.empty(0, np.int64), *key_chunks]))
    pairs, documents = np.unique(
        text_pair_keys % 2 ** (2 * _ID_BITS), return_counts=True
    )
    return pa.table({"pair": pairs, "documents": documents})


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[is_run_start(values)]


def _sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    """Sum the last column, grouped by all other columns."""
    if not tables:
        return []
    *keys, value = tables[0].column_names
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(value, "sum")])
    )
    return (
        sums.select([*keys, f"{value}_sum"]).rename_columns([*keys, value]).to_batches()
    )
