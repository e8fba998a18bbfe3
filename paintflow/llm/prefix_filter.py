"""Prefix filtering: re-bucket the documents of oversized MinHash buckets by their rare shingles.

Pages built from one template collide on many bands without being near duplicates, but differ in
their rare shingles. With shingles sorted by ascending frequency, two sets with similarity at least
``t`` share a shingle within the first ``1 - 2t / (1 + t)`` of the smaller set and the first
``1 - t`` of the larger (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). The filter therefore introduces no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

_SHINGLE_BYTES = 8


def build_prefix_buckets(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per document and ``bucket``, with an ``is_indexed`` flag.

    ``is_indexed`` marks buckets in the index prefix, used when the document is the smaller set.

    ``candidates`` is a materialized table of ``doc_id``, ``component``, ``weight`` and
    ``shingles``. Shingles that occur in only one component cannot produce new edges, so they are
    ranked as the rarest and get no bucket.
    """
    doc_cols = ["doc_id", "component", "weight"]
    size = F.col("size")
    starts = F.sequence(F.lit(1), F.length("shingles"), F.lit(_SHINGLE_BYTES))
    sized = candidates.withColumns(
        {"size": F.size(starts).cast("long"), "set": F.xxhash64("shingles")}
    )
    exploded = sized.withColumn("start", F.explode(starts))
    bucket = F.xxhash64(F.substring("shingles", "start", _SHINGLE_BYTES)).alias(
        "bucket"
    )
    shingles = exploded.select(*doc_cols, "size", "set", bucket)

    spans_components = (F.min("component") < F.max("component")).alias("spans")
    counts = shingles.groupBy("bucket").agg(
        F.count("*").alias("holders"), spans_components
    )
    shared = lookup_join(
        shingles, materialize(counts.filter("spans")), "bucket", "doc_id", "inner"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "bucket")))["bucket"]
    ranked = shared.groupBy(*doc_cols, "size", "set").agg(rarest_first.alias("shared"))

    def prefix_length(overlap: Fraction) -> Column:
        """Return the number of shared shingles in the prefix for the given minimum overlap."""
        min_overlap = F.ceil(size * overlap.numerator / overlap.denominator)
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    probe_prefix = F.posexplode(F.slice("shared", 1, prefix_length(threshold))).alias(
        "place", "bucket"
    )
    index_length = prefix_length(2 * threshold / (1 + threshold)).alias("indexed")
    grouped = ranked.select(*doc_cols, index_length, probe_prefix).groupBy(
        *doc_cols, "bucket"
    )
    return grouped.agg(F.max(F.col("place") < F.col("indexed")).alias("is_indexed"))
