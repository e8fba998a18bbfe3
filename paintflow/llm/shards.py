"""Sharded aggregation that finds which features recur across the documents of a corpus.

A text has nearly as many features (fields, templates, symbols) as words, so shuffling one row per
feature would cost several times the corpus size. Instead, documents are hash-partitioned into
shards once. Each shard counts its own features and sends them to buckets as arrays. Each bucket
sums the counts and reports the recurring features back to their shards. As in a partial
aggregation, even a feature found in a third of all documents reaches its bucket only once per
shard, and no text is shuffled twice.

With very many shards, one array per (shard, bucket) pair would be nearly empty. In that case arrays
are routed through intermediate nodes (the ``stop`` column), each of which repartitions its input
into a bounded number of new arrays.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paintflow.llm.batches import distribute_library, iter_text_slices
from paintflow.llm.columns import sanitized_text
from paintflow.llm.hashing import is_run_start

_MIN_SHARD_BYTES = 4 * 2**20
_BYTES_PER_ROW = 64
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Maximum number of arrays that a task partitions its features into.
MAX_FAN_OUT = 1_024
_FEATURE_COUNTS_SCHEMA = """stop long, address array<int>, keys array<long>, documents array<int>,
    firsts array<long>"""


class Features(NamedTuple):
    """Feature occurrences in a list of texts, ordered by text within each feature."""

    keys: np.ndarray
    owners: np.ndarray


class RecurringFeatures:
    """Lookup table of a shard's features that recur in the corpus."""

    def __init__(self, replies: pa.Table | None = None):
        keys, doc_counts, first_ids = (
            np.empty(0, np.int64) if replies is None else _flatten_column(replies, name)
            for name in ("keys", "documents", "firsts")
        )
        is_first = ~pd.Index(keys).duplicated()
        self._keys = pd.Index(keys[is_first])
        self._documents = np.append(doc_counts[is_first], 0)
        self._firsts = np.append(first_ids[is_first], _HIGHEST)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys.view(np.int64)) >= 0

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """Return the document frequency of each feature, or 0 if it does not recur."""
        return self._documents[self._keys.get_indexer(keys.view(np.int64))]

    def first_documents(self, keys: np.ndarray) -> np.ndarray:
        """Return the smallest ``doc_id`` per feature, or the int64 maximum if it does not recur."""
        return self._firsts[self._keys.get_indexer(keys.view(np.int64))]


Extractor = Callable[[list[bytes], RecurringFeatures], Features]
Rewriter = Callable[
    [list[bytes], np.ndarray, RecurringFeatures], dict[str, list | np.ndarray]
]


@dataclass(frozen=True)
class Post:
    """Multi-hop shuffle between nodes whose ids have ``hops`` digits in base ``fan_out``.

    Each hop swaps one digit of a feature's current node (``stop``) with the same digit of its
    ``address``. After the last hop the feature is at its destination and ``address`` holds its
    source.
    """

    fan_out: int
    hops: int

    @classmethod
    def between(cls, num_nodes: int) -> "Post":
        hops = next(hops for hops in range(1, 64) if MAX_FAN_OUT**hops >= num_nodes)
        return cls(
            next(base for base in range(1, MAX_FAN_OUT + 1) if base**hops >= num_nodes),
            hops,
        )

    def send(
        self, stop: int, address: np.ndarray, hop: int = 0, **values: np.ndarray
    ) -> pa.Table:
        """Return one row per next-hop node, with arrays of the features routed to it."""
        place_value = self.fan_out**hop
        digits = address // place_value % self.fan_out
        shift = (digits - stop // place_value % self.fan_out) * place_value
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(is_run_start(shift[order]))
        offsets = np.append(starts, len(order)).astype(np.int32)
        values = {"address": (address - shift).astype(np.int32), **values}
        lists = {
            n: pa.ListArray.from_arrays(offsets, flat[order])
            for n, flat in values.items()
        }
        return pa.table({"stop": stop + shift[order[starts]].astype(np.int64), **lists})

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route the rows produced by ``send`` through their remaining hops."""
        for hop in range(1, self.hops):
            forward = partial(self._forward, hop)
            messages = messages.groupBy("stop").applyInArrow(
                make_receiver(forward), messages.schema
            )
        return messages

    def _forward(self, hop: int, stop: int, **features: np.ndarray) -> pa.Table:
        return self.send(stop, hop=hop, **features)


@dataclass(frozen=True)
class Shards:
    """Documents hash-partitioned by id and text into ``count`` shards, stable across retries.

    Rows with the same id and text count as one document. Rows with a null id are not counted, and
    a rewriter sees them as preceding all other rows.
    """

    rows: DataFrame
    count: int
    columns: list[str]

    @classmethod
    def of(cls, docs: DataFrame) -> "Shards":
        distribute_library(docs.sparkSession)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        # At this shard size, one entry from every shard still fits in a typical bucket.
        shard_bytes = max(_MIN_SHARD_BYTES, 4 * sqrt(total_bytes))
        num_shards = max(
            ceil(total_bytes / shard_bytes),
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).alias("shard"),
            F.col("doc_id").cast("long").alias("doc_id"),
            sanitized_text().cast("binary").alias("text"),
            F.struct("*").withField("text", F.col("text").isNotNull()).alias("rest"),
        )
        return cls(rows, num_shards, docs.columns)

    def recurring(
        self,
        extractor: Extractor,
        min_documents: int = 2,
        replies_df: DataFrame | None = None,
        with_firsts: bool = True,
    ) -> DataFrame:
        """Find each shard's features that occur in at least ``min_documents`` documents.

        ``extractor`` also receives the shard's partition of ``replies_df``, an earlier result of
        this method. If ``with_firsts`` is false, no ids are shuffled and
        ``RecurringFeatures.first_documents`` is undefined.
        """
        buckets = self.count
        post = Post.between(self.count)

        def count_shard(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            features = _count_features(
                rows, extractor, RecurringFeatures(replies), buckets, with_firsts
            )
            return post.send(rows["shard"][0].as_py(), **features)

        counts = post.deliver(
            self.each(count_shard, replies_df, _FEATURE_COUNTS_SCHEMA)
        )
        reducer = make_receiver(partial(_reduce_bucket_counts, post, min_documents))
        return post.deliver(
            counts.groupBy("stop").applyInArrow(reducer, _FEATURE_COUNTS_SCHEMA)
        )

    def rewrite(
        self, rewriter: Rewriter, replies_df: DataFrame, result_schema: pa.Schema
    ) -> DataFrame:
        """Apply ``rewriter`` to each text batch and the recurring features via ``with_columns``."""

        def rewrite_batches(rows: pa.Table, replies: pa.Table) -> Iterator[dict]:
            ids = rows["doc_id"].fill_null(_LOWEST).to_numpy()
            recurring = RecurringFeatures(replies)
            for offset, texts in iter_text_slices(rows["text"]):
                yield rewriter(texts, ids[offset : offset + len(texts)], recurring)

        return self.with_columns(rewrite_batches, replies_df, result_schema)

    def with_columns(
        self, func: Callable, replies_df: DataFrame, result_schema: pa.Schema
    ) -> DataFrame:
        """Add or replace the columns that ``func`` yields in batches. Null texts stay null."""

        def rewrite_shard(rows: pa.Table, replies: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(columns, result_schema)
                for columns in func(rows, replies)
            ]
            return pa.Table.from_batches(batches, result_schema).append_column(
                "rest", rows["rest"]
            )

        schema = from_arrow_schema(result_schema).add(self.rows.schema["rest"])
        columns = {name: F.col("rest")[name] for name in self.columns}
        columns = {
            n.lower() if n.lower() in result_schema.names else n: c
            for n, c in columns.items()
        }
        columns |= {name: F.col(name) for name in result_schema.names}
        columns["text"] = F.when(F.col("rest.text"), F.col("text"))
        rewritten_df = self.each(rewrite_shard, replies_df, schema)
        return rewritten_df.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def each(
        self, func: Callable, replies_df: DataFrame | None, schema: object
    ) -> DataFrame:
        """Apply ``func`` to each shard's rows and its partition of ``replies_df``.

        Rows are sorted by id and text. Spark reuses a single shuffle of the rows across calls.
        """

        def apply_sorted(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            return func(
                rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]), replies
            )

        shards = self.rows.groupBy("shard")
        if replies_df is None:
            return shards.applyInArrow(lambda rows: apply_sorted(rows, None), schema)
        return shards.cogroup(replies_df.groupBy("stop")).applyInArrow(
            apply_sorted, schema
        )


def _count_features(
    rows: pa.Table,
    extractor: Extractor,
    recurring: RecurringFeatures,
    buckets: int,
    with_firsts: bool,
) -> dict[str, np.ndarray]:
    """Return a shard's distinct features with their document counts and first document ids."""
    non_null_rows = rows.select(["doc_id", "text"]).drop_null()
    documents = non_null_rows.group_by(
        non_null_rows.column_names, use_threads=False
    ).aggregate([])
    documents = documents.sort_by("doc_id")
    batches = [extractor([], recurring)]
    for offset, texts in iter_text_slices(documents["text"]):
        features = extractor(texts, recurring)
        batches.append(features._replace(owners=features.owners + offset))
    keys, doc_indices = map(np.concatenate, zip(*batches))

    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_indices = doc_indices[order]
    is_new_key = is_run_start(keys)
    starts = np.flatnonzero(is_new_key)
    first_ids = documents["doc_id"].to_numpy()[doc_indices[starts]]
    return {
        "address": (keys[starts] % buckets).astype(np.int32),
        "keys": keys[starts].view(np.int64),
        "documents": np.add.reduceat(
            is_new_key | is_run_start(doc_indices), starts, dtype=np.int32
        ),
        "firsts": first_ids if with_firsts else np.zeros_like(first_ids),
    }


def _reduce_bucket_counts(
    post: Post, min_documents: int, bucket: int, **counts: np.ndarray
) -> pa.Table:
    """Sum a bucket's partial counts and send the recurring features back to their shards."""
    key_codes, unique_keys = pd.factorize(counts["keys"])
    totals = np.bincount(key_codes, counts["documents"])[key_codes]
    is_recurring = totals >= min_documents
    first_ids = np.full(len(unique_keys), _HIGHEST)
    np.minimum.at(first_ids, key_codes[is_recurring], counts["firsts"][is_recurring])
    return post.send(
        bucket,
        counts["address"][is_recurring],
        keys=counts["keys"][is_recurring],
        documents=np.minimum(totals[is_recurring], np.iinfo(np.int32).max).astype(
            np.int32
        ),
        firsts=first_ids[key_codes[is_recurring]],
    )


def make_receiver(func: Callable[..., pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` so that it is called with a node's id and all the features routed to it."""

    def unpack(messages: pa.Table) -> pa.Table:
        features = {
            name: _flatten_column(messages, name)
            for name in messages.column_names
            if name != "stop"
        }
        return func(messages["stop"][0].as_py(), **features)

    return unpack


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
