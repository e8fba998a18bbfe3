"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each document and records its offset within its partition. Prefix sums of
the partition totals convert these to offsets in a global token stream. The second pass splits the
stream into sequences. No tokens are shuffled, and only the final sequence can be short.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paintflow.llm.batches import iter_batch_slices, distribute_library
from paintflow.llm.columns import sanitized_text
from paintflow.llm.encoders import (
    BYTE_PAIR_FILE,
    BytePairEncoder,
    Encoder,
    read_vocabulary,
)
from paintflow.llm.selection import broadcast_if_small
from paintflow.operators.ordered import with_running_aggregates
from paintflow.sources.scratch import materialize

# Token IDs are stored in binary columns with this dtype, so data loaders need no parsing.
TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "part": pa.int64(),
        "place": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 1,
    encoder: Encoder | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Return one boundary record per segment: the part of a document within a single sequence.

    Each document is encoded as its tokens followed by ``end_id``, ``doc_tokens`` in total. A
    segment has the ``doc_id``, its ``start`` in the document, its ``length``, its ``ids`` as
    ``TOKEN_ID_DTYPE``, its ``sequence_id`` and its ``offset`` in that sequence. The default
    ``encoder`` is loaded from ``BYTE_PAIR_FILE`` in ``TOKENIZER_DIR``.

    Documents are packed in input order. With a ``seed`` they are shuffled first, which makes the
    result independent of input order and partitioning.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input produces no segments.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = encoder or BytePairEncoder(read_vocabulary(None, BYTE_PAIR_FILE))
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().cast("binary").alias("text")
    )
    if seed is not None:
        texts = texts.orderBy(
            F.xxhash64(F.lit(seed), "doc_id", "text"), "doc_id", "text"
        )
    tokenized = materialize(_tokenize(texts, encoder, end_id))
    docs_with_offsets = tokenized.join(
        broadcast_if_small(_compute_partition_offsets(tokenized)), "part"
    )

    doc_start = F.col("part_start") + F.col("place")
    seq_length = F.lit(sequence_length)
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", position, seq_length)
            for position in (doc_start, doc_end - 1)
        )
    )
    seq_start = F.col("sequence_id") * seq_length
    segment_start = F.greatest(doc_start, seq_start)
    segment_end = F.least(doc_end, seq_start + seq_length)
    start = segment_start - doc_start
    length = segment_end - segment_start
    itemsize = TOKEN_ID_DTYPE.itemsize
    ids = F.substring(
        "ids", (start * itemsize + 1).cast("int"), (length * itemsize).cast("int")
    )
    return docs_with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` before padding and ``boundaries``.

    ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and ``start``, from which
    a trainer builds position IDs and attention masks. A short sequence is padded with ``pad_id``
    unless its length is a power of two, which accelerators accept without padding.
    """
    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        F.concat(
            concatenated_ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def unpack_sequences(sequences: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Reconstruct each document's ``doc_id`` and unpadded ``ids`` from ``assemble_sequences`` rows.

    ``position`` is the document's offset in the global token stream, which distinguishes documents
    with duplicate or null IDs. If sequences are missing, a document has only its remaining tokens.
    """
    segments = sequences.select("sequence_id", "ids", F.inline("boundaries"))
    itemsize = TOKEN_ID_DTYPE.itemsize
    byte_offset, byte_length = (
        (F.col(name) * itemsize).cast("int") for name in ("offset", "length")
    )
    position = F.col("sequence_id") * sequence_length + F.col("offset") - F.col("start")
    doc_segments = segments.withColumns(
        {"position": position, "ids": F.substring("ids", byte_offset + 1, byte_length)}
    )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY start)")
    return doc_segments.groupBy("doc_id", "position").agg(concatenated_ids.alias("ids"))


def _tokenize(texts: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Return each document's token IDs and its offset (``place``) in its partition (``part``).

    A retried task recomputes both from scratch.
    """
    distribute_library(texts.sparkSession)
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in iter_batch_slices(batches):
            ids, bounds = broadcast_encoder.value.encode(batch["text"].to_pylist())
            ids_with_eos = np.insert(ids.astype(TOKEN_ID_DTYPE), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            serialized_ids = [
                token_ids.tobytes()
                for token_ids in np.split(ids_with_eos, bounds[1:-1])
            ]
            position_columns = (
                np.full(len(batch), partition_id),
                token_offset + bounds[:-1],
                np.diff(bounds),
            )
            yield pa.record_batch(
                [batch["doc_id"], *position_columns, serialized_ids], _TOKENIZED_SCHEMA
            )
            token_offset += len(ids_with_eos)

    return texts.toDF("doc_id", "text").mapInArrow(
        tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
    )


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return each partition's start offset: the token count of all preceding partitions."""
    totals = materialize(
        tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    )
    running_totals = with_running_aggregates(
        totals.withColumn("end", F.col("total")), [], ["part"], {"end": F.sum}
    )
    return materialize(
        running_totals.select(
            "part", (F.col("end") - F.col("total")).alias("part_start")
        )
    )
