"""A quality classifier: logistic regression on hashed word n-grams.

Training uses the follow-the-regularised-leader (FTRL) updates of McMahan et al., "Ad Click
Prediction" (2013), whose L1 term keeps the weights sparse. Each shard is trained independently,
and the optimizer states are averaged after every epoch.
"""

from dataclasses import dataclass
from math import ceil
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.batches import map_texts, distribute_library, iter_text_slices
from paintflow.llm.columns import sanitized_text
from paintflow.llm.hashing import (
    is_run_start,
    hash_windows,
    hash_words,
    segment_positions,
    sliding_windows,
)
from paintflow.operators.merge import union_all
from paintflow.sources.scratch import materialize

_BIAS_INDEX = 0
_REPEAT_TOKEN = 1
_PUNCTUATION_BYTES = punctuation.encode()
_KEEP_WORDS_TABLE = bytes(
    0x20 if code in _PUNCTUATION_BYTES else code for code in range(256)
)
_KEEP_PUNCTUATION_TABLE = bytes(
    code if code in _PUNCTUATION_BYTES else 0x20 for code in range(256)
)
_SHARD_ROWS = 1_000
# Deltas are summed as fixed-point integers so that the result does not depend on task order.
_FIXED_POINT_SCALE = 2**32


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text's word n-grams and punctuation n-grams into ``2**bits`` feature columns.

    A word equal to the previous one is replaced by a special repeat token, so that consecutive
    repeats produce the same features regardless of the word.
    """

    bits: int = 18
    orders: int = 2

    def vectors(self, texts: list[bytes]) -> SparseRows:
        """Return n-gram counts, L2-normalized to offset text length, plus a bias feature of 1."""
        flat_indices = [np.arange(len(texts)) << self.bits | _BIAS_INDEX]
        for translation_table in (_KEEP_WORDS_TABLE, _KEEP_PUNCTUATION_TABLE):
            tokens, bounds = hash_words(
                [text.translate(translation_table) for text in texts]
            )
            if translation_table is _KEEP_WORDS_TABLE:
                tokens[~is_run_start(tokens) & (segment_positions(bounds) > 0)] = (
                    _REPEAT_TOKEN
                )
            for order in range(1, self.orders + 1):
                starts, text_indices = sliding_windows(bounds, order)
                columns = (
                    hash_windows(tokens, order)[starts] >> (64 - self.bits)
                ).view(np.int64)
                flat_indices.append(
                    text_indices << self.bits | np.maximum(columns, _BIAS_INDEX + 1)
                )
        flat_indices = np.sort(np.concatenate(flat_indices))
        run_starts = np.flatnonzero(is_run_start(flat_indices))
        rows = flat_indices[run_starts] >> self.bits
        columns = flat_indices[run_starts] & (2**self.bits - 1)
        counts = np.diff(run_starts, append=len(flat_indices))
        values = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
        values[columns == _BIAS_INDEX] = 1.0
        return SparseRows(rows, columns, values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer. Per weight, its state sums adjusted gradients (z) and squared gradients (n)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time."""
        all_z, all_n = state
        bounds = np.searchsorted(vectors.rows, np.arange(len(labels) + 1))
        for label, start, end in zip(labels, bounds, bounds[1:]):
            columns = vectors.columns[start:end]
            values = vectors.values[start:end]
            z, n = all_z[columns], all_n[columns]
            weights = self.weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
            all_z[columns], all_n[columns] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    hasher: NgramHasher
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1, using one sparse dot product per text."""
        rows, columns, values = self.hasher.vectors(texts)
        return _sigmoid(np.bincount(rows, self.weights[columns] * values))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    epochs: int = 3,
    hasher: NgramHasher = NgramHasher(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` ids present in both tables are sampled by hash. Null ids and labels
    are ignored. For duplicate ids, labels are averaged and a single text is used. With no training
    examples, the model always scores 0.5. The result depends only on the input rows, not on their
    partitioning.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    combined = union_all(
        [valid_labels, docs.select("doc_id", F.lit(True).alias("has_text"))]
    )
    mean_labels = (
        combined.groupBy("doc_id")
        .agg(F.avg("label").alias("label"), F.max("has_text"))
        .dropna()
    )
    sampled = (
        mean_labels.select("doc_id", "label")
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitized_text().cast("binary").alias("text"))
    labelled = texts.join(F.broadcast(sampled), "doc_id").groupBy("doc_id", "label")
    examples = materialize(
        labelled.agg(F.min("text").alias("text")).withColumn("draw", id_hash)
    )
    n_shards = ceil(examples.count() / _SHARD_ROWS)

    state = np.zeros((2, 2**hasher.bits))
    for _ in range(epochs if n_shards else 0):
        state = (
            state
            + _compute_epoch_delta(examples, n_shards, state, hasher, learner)
            / n_shards
        )
    return QualityModel(hasher, learner.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] to each row independently. Null and empty texts use only the bias."""
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, leaving the schema unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return map_texts(
        docs.sparkSession, QualityModel.score, model, pa.float64(), as_bytes=True
    )


def _compute_epoch_delta(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    hasher: NgramHasher,
    learner: Ftrl,
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the sum of their deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        shard = shard.sort_by("draw")
        labels = shard["label"].to_numpy()
        for offset, texts in iter_text_slices(shard["text"]):
            learner.learn(
                local_state, hasher.vectors(texts), labels[offset : offset + len(texts)]
            )
        delta = np.rint(
            (local_state - broadcast_state.value) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        updated = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {"at": updated, "sums": delta[0, updated], "squares": delta[1, updated]}
        )

    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards))).groupBy(
        "shard"
    )
    shard_deltas = sharded.applyInArrow(train_shard, "at long, sums long, squares long")
    totals = shard_deltas.groupBy("at").sum("sums", "squares").toArrow()
    indices, *sums = (column.to_numpy() for column in totals)
    total_delta = np.zeros_like(state)
    total_delta[:, indices] = sums
    return total_delta / _FIXED_POINT_SCALE


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
