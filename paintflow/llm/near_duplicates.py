"""Cluster near-duplicate documents with MinHash LSH, without materializing a bucket's pairs.

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Representatives whose signatures match on a band share an LSH bucket.
3. Each of those is assigned to one tile, keyed by its leader: the smallest ID it shares a bucket
   with. A tile is a bounded-size group in which candidate pairs are verified. This step connects
   most of each duplicate cluster.
4. Buckets that still contain multiple components are resolved exhaustively: members outside the
   largest component are compared with all members, block by block, so no edge within a bucket is
   missed. If there are many such members, as with pages from one template, they are re-bucketed by
   their rarest shingles when that needs fewer comparisons. This prefix filter is also lossless.

Tiles emit star-shaped edge sets, which alternating large-star and small-star steps merge into
connected components.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.batches import map_texts
from paintflow.llm.minhash import ANY_BAND, MinHash
from paintflow.llm.prefix_filter import build_prefix_buckets
from paintflow.llm.selection import broadcast_if_small
from paintflow.operators.graph import connected_components
from paintflow.operators.joins import lookup_join
from paintflow.operators.ordered import first_per_key
from paintflow.sources.scratch import materialize

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "keys": pa.list_(pa.int64())}
)
_FINGERPRINT_TYPE = pa.struct(
    {"signature": pa.list_(pa.int32()), "shingles": pa.binary()}
)
# A document's weight is 1, plus 1 per this many shingles. This also bounds memory use per block.
_SHINGLES_PER_WEIGHT = 4_000
# Approximate cost of copying a document into a tile, measured in comparisons.
_COPY_COST = 8
# Approximate cost of ranking a document's shingles as rows, measured in copies into tiles.
_RANKING_COST = 32


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ID in the connected component, and that document is ``kept``.
    A text with fewer words than a shingle counts as one shingle. A null or blank text has no
    shingles and matches nothing. Rows with the same ID share a component. A row with a null ID
    matches nothing, has no component and is kept. ``block_size`` controls how the work is
    partitioned and never affects the result.
    """
    sketch = map_texts(
        docs.sparkSession, MinHash.sketch, minhash, _SKETCH_TYPE, as_bytes=True
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        texts.select("doc_id", sketch.alias("s")).select("doc_id", "s.*")
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)

    distinct_sets = materialize(
        sketches.filter(is_eligible)
        .groupBy("digest", "n_shingles", "keys")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
    )
    duplicated_sets = distinct_sets.filter(F.col("doc_id") < F.col("last_id"))
    representatives = duplicated_sets.select("digest", F.col("doc_id").alias("root"))
    doc_digests = sketches.filter(is_eligible).select("digest", "doc_id")
    exact_edges = lookup_join(
        doc_digests, representatives, "digest", "doc_id", "inner"
    ).select("doc_id", "root")
    components = connected_components(
        exact_edges.union(
            _find_duplicate_edges(texts, distinct_sets, minhash, block_size)
        )
    )

    clustered_docs = _with_components(
        sketches.select("doc_id", "n_shingles"), components
    )
    return clustered_docs.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as ``kept``.

    Rows with the same ID and text are deduplicated, keeping the one whose other columns sort first
    when serialized as JSON. Only rows with a duplicate ID are shuffled for this tie-break.
    """
    id_counts = group_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    flagged_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_docs = join_on_doc_id(flagged_ids, "left_anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    duplicate_rows = join_on_doc_id(duplicate_ids, "left_semi").select(
        F.struct("*").alias("row"), tiebreaker.alias("rest")
    )
    return unique_docs.union(
        first_per_key(duplicate_rows, ["row.doc_id", "row.text"], ["rest"]).select(
            "row.*"
        )
    )


def _find_duplicate_edges(
    texts: DataFrame, distinct_sets: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return edges that give the same components as verifying every pair in every bucket."""
    members = materialize(_bucket_members(distinct_sets))
    leader = F.min("leader").alias("leader")
    weight = F.max("weight").alias("weight")
    doc_leaders = materialize(members.groupBy("doc_id").agg(leader, weight))
    fingerprint = map_texts(
        texts.sparkSession, MinHash.evidence, minhash, _FINGERPRINT_TYPE, as_bytes=True
    )
    candidate_ids = broadcast_if_small(doc_leaders.select("doc_id"))
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    fingerprints = materialize(
        candidates.select("doc_id", fingerprint.alias("e")).select("doc_id", "e.*")
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        assignments = broadcast_if_small(materialize(tiles))
        groups = assignments.join(fingerprints, "doc_id").groupBy("tile", "low", "high")
        return groups.applyInArrow(
            lambda tile: minhash.link_tile(tile), "node long, root long"
        )

    components = None
    previous_skewed_blocks = float("inf")
    for attempt in count():
        tiles = _with_components(
            _build_leader_blocks(doc_leaders, block_size, attempt), components
        )
        edges = verify_tiles(tiles)
        components = connected_components(components.union(edges) if attempt else edges)
        labeled_members = _with_components(members, components)
        unresolved = materialize(_find_unresolved_buckets(labeled_members, block_size))
        # Rehashing a large cluster into new blocks merges its components at linear cost.
        # Repeat only while each attempt at least halves the probe blocks in skewed buckets.
        skewed_blocks = (
            unresolved.filter(F.col("probe_blocks") > 1)
            .agg(F.sum("probe_blocks"))
            .first()[0]
        )
        if not skewed_blocks or skewed_blocks > previous_skewed_blocks / 2:
            break
        previous_skewed_blocks = skewed_blocks
    if skewed_blocks:
        labeled_members, unresolved = _choose_cheaper_buckets(
            labeled_members, unresolved, fingerprints, minhash, block_size
        )
    return components.union(verify_tiles(_bucket_tiles(labeled_members, unresolved)))


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's smallest ID as ``leader``."""
    weight = (
        (1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT).cast("long").alias("weight")
    )
    band_keys = distinct_sets.select(
        "doc_id", weight, F.posexplode("keys").alias("band", "bucket")
    )
    buckets = band_keys.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter(F.col("n") > 1).drop("n"))
    return lookup_join(
        band_keys, shared_buckets, "bucket", "doc_id", "inner"
    ).withColumn("is_indexed", F.lit(True))


def _with_components(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return rows.withColumn("component", F.col("doc_id"))
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _build_leader_blocks(
    doc_leaders: DataFrame, block_size: int, attempt: int
) -> DataFrame:
    """Hash-partition each leader's documents into blocks and replicate the leader to each block."""
    n_blocks = F.ceil(F.sum("weight") / block_size).alias("blocks")
    non_leaders = doc_leaders.filter(F.col("doc_id") != F.col("leader"))
    leaders = non_leaders.groupBy("leader").agg(n_blocks)
    block_id = F.pmod(F.xxhash64("doc_id", F.lit(attempt)), "blocks")
    member_rows = lookup_join(non_leaders, leaders, "leader", "doc_id").select(
        "leader", "doc_id", block_id
    )
    leader_rows = leaders.select(
        "leader", "leader", _explode_block_ids(F.col("blocks"))
    )
    block_pair = dict.fromkeys(("low", "high"), F.col("block"))
    tiles = member_rows.union(leader_rows).toDF("tile", "doc_id", "block")
    return tiles.withColumns(
        {**block_pair, "band": F.lit(ANY_BAND), "probes": F.lit(True)}
    )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that may contain a new edge.

    Buckets with identical members are deduplicated, keeping the lowest band. Every new edge has an
    endpoint outside the largest component and an endpoint that is indexed, so the smaller of those
    two member sets is used as the bucket's probe side.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.min("band").alias("band"),
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("is_indexed").cast("int")).alias("indexed"),
        F.bit_xor(F.xxhash64("doc_id", "is_indexed")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.min("band").alias("band"),
        F.sum("weight").alias("weight"),
        F.sum("indexed").alias("indexed"),
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("weight", "component")).alias("main"),
    )
    non_main_weight = F.col("weight") - F.col("main.weight")
    probe_weight = F.least(non_main_weight, F.col("indexed"))
    by_membership = bucket_stats.filter(probe_weight > 0).groupBy(
        "roster", "weight", "indexed", "main"
    )
    return by_membership.agg(F.min_by("bucket", "band").alias("bucket")).select(
        "bucket",
        F.when(non_main_weight == probe_weight, F.col("main.component")).alias("main"),
        F.ceil(F.col("weight") / block_size).alias("blocks"),
        F.ceil(probe_weight / block_size).alias("probe_blocks"),
        (F.col("weight").cast("double") * (probe_weight + _COPY_COST)).alias("work"),
    )


def _estimate_cost(unsettled: DataFrame) -> float:
    return unsettled.agg(F.sum("work")).first()[0] or 0.0


def _choose_cheaper_buckets(
    members: DataFrame,
    unsettled: DataFrame,
    fingerprints: DataFrame,
    minhash: MinHash,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Replace skewed buckets using ``build_prefix_buckets`` if that lowers the estimated cost."""
    probe_block_counts = unsettled.select("bucket", "probe_blocks")
    unresolved_members = lookup_join(
        members, probe_block_counts, "bucket", "doc_id", "inner"
    )
    is_skewed = F.col("probe_blocks") > 1
    aggregations = F.max("weight").alias("weight"), F.sum("probe_blocks").alias("tiles")
    skewed_docs = materialize(
        unresolved_members.filter(is_skewed)
        .groupBy("doc_id", "component")
        .agg(*aggregations)
    )
    if skewed_docs.agg(F.avg("tiles")).first()[0] <= _RANKING_COST:
        return members, unsettled

    shingle_sets = materialize(
        fingerprints.drop("signature").join(broadcast_if_small(skewed_docs), "doc_id")
    )
    prefix_members = build_prefix_buckets(shingle_sets, minhash.ratio).withColumn(
        "band", F.lit(ANY_BAND)
    )
    unskewed_members = unresolved_members.filter(~is_skewed).select(
        *prefix_members.columns
    )
    new_members = materialize(prefix_members.union(unskewed_members))
    new_unresolved = materialize(_find_unresolved_buckets(new_members, block_size))
    return (
        (new_members, new_unresolved)
        if _estimate_cost(new_unresolved) < _estimate_cost(unsettled)
        else (members, unsettled)
    )


def _bucket_tiles(members: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Build tiles that pair each probe with every other member of its bucket."""
    is_probe = F.coalesce(F.col("component") != F.col("main"), F.col("is_indexed"))
    n_own_blocks = F.when(is_probe, F.col("probe_blocks")).otherwise(F.col("blocks"))
    n_other_blocks = F.when(is_probe, F.col("blocks")).otherwise(F.col("probe_blocks"))
    assignments = lookup_join(members, unsettled, "bucket", "doc_id", "inner").select(
        F.col("bucket").alias("tile"),
        "doc_id",
        "component",
        "band",
        is_probe.alias("probes"),
        F.pmod(F.xxhash64("doc_id"), n_own_blocks).alias("block"),
        _explode_block_ids(n_other_blocks).alias("other"),
    )
    block_pair = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return assignments.withColumns(block_pair).drop("other")


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))
