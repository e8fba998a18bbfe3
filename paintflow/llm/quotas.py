"""Compute per-source token quotas and allocate them across membership patterns.

``patterns`` has one row per ``pattern`` with its ``size``. A pattern is a sorted array of sources,
each encoded with ``source_key`` so that null is treated like any other source. All data stays in
DataFrames because a corpus may have millions of sources.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paintflow.llm.batches import distribute_library
from paintflow.llm.flow import allocate_tokens
from paintflow.operators.graph import connected_components
from paintflow.operators.joins import lookup_join
from paintflow.operators.merge import union_all
from paintflow.session import get_parallelism
from paintflow.sources.scratch import materialize

_ROUTES_TYPE = pa.list_(pa.struct({"key": pa.string(), "until": pa.int64()}))
_PLAN_SCHEMA = pa.schema(
    {"pattern": pa.list_(pa.string()), "whole": pa.int64(), "routes": _ROUTES_TYPE}
)


def source_key(name: Column) -> Column:
    """Encode a source name as a non-null string key that sorts by code point with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), name.cast("string")), F.lit("-"))


def decode_source_key(key: Column) -> Column:
    return F.when(key != "-", F.substr(key, F.lit(2)))


def compute_source_sizes(patterns: DataFrame) -> DataFrame:
    """Return ``key``, ``source`` and ``source_size``. Shared documents count toward each source."""
    exploded = patterns.select(F.explode("pattern").alias("key"), "size")
    totals = exploded.groupBy("key").agg(F.sum("size").alias("source_size"))
    return totals.select(
        "key", decode_source_key(F.col("key")).alias("source"), "source_size"
    )


def with_targets(sources: DataFrame, total: float, max_epochs: int) -> DataFrame:
    """Add ``target``, splitting ``total`` in proportion to ``weight``.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed by weight
    among the uncapped sources.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    is_capped = F.lit(False)
    prev_capped_count = -1
    while True:
        sums = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        capped_count, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        share = (
            F.lit(float(total - (capped_total or 0)))
            * weight
            / (uncapped_weight or 1.0)
        )
        if capped_count <= prev_capped_count or not uncapped_weight:
            target = F.when(is_capped, cap).otherwise(F.least(share, cap))
            return sources.withColumn("target", target)
        is_capped = (weight > 0) & (share >= cap)
        prev_capped_count = capped_count


def allocate_patterns(
    patterns: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Return each pattern's total size (``whole``) and per-source token end offsets (``routes``).

    Sources that share no documents do not compete for tokens, so the flow problem is solved
    independently for each connected component of overlapping sources, with one row per pattern.
    """
    distribute_library(patterns.sparkSession)
    supplies = patterns.withColumn("key", F.get("pattern", 0)).dropna(subset="key")
    components = connected_components(supplies.select("key", F.explode("pattern")))
    demands = targets.select("key", F.round("target").cast("long").alias("quota"))
    nodes = lookup_join(
        union_all([supplies, demands]), components.toDF("key", "root"), "key", "pattern"
    )
    partition_id = F.pmod(
        F.xxhash64(F.coalesce("root", "key")),
        F.lit(get_parallelism(patterns.sparkSession)),
    )
    grouped = nodes.withColumn("part", partition_id).groupBy("part")
    return grouped.applyInArrow(
        lambda table: _solve_flow(table, max_epochs), from_arrow_schema(_PLAN_SCHEMA)
    )


def _solve_flow(nodes: pa.Table, max_epochs: int) -> pa.Table:
    rows = nodes.to_pylist()
    sizes = dict(
        sorted((tuple(row["pattern"]), row["size"]) for row in rows if row["pattern"])
    )
    quotas = dict(
        sorted((row["key"], row["quota"]) for row in rows if not row["pattern"])
    )
    routes, offsets = defaultdict(list), Counter()
    for key, allocation in allocate_tokens(sizes, quotas, max_epochs).items():
        for pattern, n_tokens in allocation.items():
            offsets[pattern] += n_tokens
            routes[pattern].append((key, offsets[pattern]))
    return pa.table(
        [list(sizes), list(sizes.values()), [routes[p] for p in sizes]],
        schema=_PLAN_SCHEMA,
    )
