"""Sample possibly overlapping sources to match target mixture weights.

Document sizes are aggregated by membership pattern, and a minimum-cost flow allocates each
pattern's tokens to the source quotas. Whole documents are then sampled from each pattern in seeded
order. Patterns are hash-partitioned into slots of a few thousand documents, so no task has to sort
an entire source. Most slots are selected or skipped in full, and their documents need no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.llm.columns import count_matches, sanitized_text
from paintflow.llm.quotas import (
    allocate_patterns,
    source_key,
    decode_source_key,
    compute_source_sizes,
    with_targets,
)
from paintflow.operators.joins import lookup_join
from paintflow.sources.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_QUOTA_FILL_PASSES = 3


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``documents`` contains every input row with its ``size`` and ``taken_for``, an array of the
    source each sampled copy is attributed to. ``sources`` contains each ``source`` with its
    ``key``, ``source_size``, ``weight`` and ``target``. A source falls significantly short of its
    target only if it and the sources it overlaps request more than their documents can supply.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy, numbered by ``epoch``."""
        copies = self.documents.select(
            F.struct("*").alias("row"), F.posexplode("taken_for")
        )
        row = (
            F.col("row")
            .withField("taken_for", F.col("col"))
            .withField("epoch", F.col("pos"))
        )
        return copies.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    memberships: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    slot_rows: int = 2_000,
) -> MixResult:
    """Sample ``share`` times the corpus size, split across sources according to ``weights``.

    ``memberships`` is an array of each document's sources and defaults to its ``source``. ``size``
    is its token count and defaults to its word count. ``weights`` is a mapping from source to
    weight, or a function that adds a ``weight`` column to the sources table. No document is sampled
    more than ``max_epochs`` times; a target that would need more is capped, and the excess is
    redistributed to the other sources.

    Null is treated as a regular source. Documents with a size of 0 or null, or with no weighted
    source, are never sampled. Duplicate rows count as separate documents. The result is
    deterministic for the same rows and seed.
    """
    source_names = (
        F.array("source") if memberships is None else F.coalesce(memberships, F.array())
    )
    token_count = count_matches(sanitized_text()) if size is None else size
    id_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    rows = docs.select(
        F.struct("*").alias("row"),
        F.sort_array(F.array_distinct(F.transform(source_names, source_key))).alias(
            "pattern"
        ),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), *id_columns).alias("draw"),
    )
    slotted_rows = _with_slots(rows, slot_rows)
    slot_sizes = materialize(
        slotted_rows.groupBy("pattern", "slot").agg(F.sum("size").alias("size"))
    )

    pattern_sizes = slot_sizes.groupBy("pattern").agg(F.sum("size").alias("size"))
    token_budget = share * (slot_sizes.agg(F.sum("size")).first()[0] or 0)
    weighted_sources = _with_weights(
        materialize(compute_source_sizes(pattern_sizes)), weights
    )
    sources = with_targets(weighted_sources, token_budget, max_epochs)
    slot_quotas = _compute_slot_quotas(
        slot_sizes, materialize(allocate_patterns(pattern_sizes, sources, max_epochs))
    )
    quota_rows = slotted_rows.join(materialize(slot_quotas), ["pattern", "slot"])
    whole_slot_columns = {"extra": F.col("quota") > 0, "middle": F.col("offset")}
    whole_slot_rows = quota_rows.filter(~F.col("is_cut")).withColumns(
        whole_slot_columns
    )
    return MixResult(
        _assign_copy_sources(
            whole_slot_rows.unionByName(
                _fill_slot_quotas(quota_rows.filter("is_cut"), id_columns)
            )
        ),
        sources,
    )


def _with_slots(rows: DataFrame, slot_rows: int) -> DataFrame:
    keyed_rows = rows.withColumn("name", F.to_json("pattern"))
    slot_counts = keyed_rows.groupBy("name").agg(
        F.ceil(F.count("*") / slot_rows).alias("slots")
    )
    joined = lookup_join(keyed_rows, materialize(slot_counts), "name", "draw", "inner")
    return joined.withColumn("slot", F.pmod("draw", "slots")).drop("name", "slots")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    columns = pa.array(weights.keys(), pa.string()), pa.array(
        weights.values(), pa.float64()
    )
    weights_df = sources.sparkSession.createDataFrame(
        pa.table(columns, names=["name", "weight"])
    )
    keyed_weights = weights_df.select(source_key(F.col("name")).alias("key"), "weight")
    return sources.join(keyed_weights, "key", "left")


def _compute_slot_quotas(slot_sizes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute each slot's number of full ``epochs`` and its ``quota`` for the final, partial one.

    ``is_cut`` is true if a source's allocation ends inside the slot.
    """
    pattern_window = Window.partitionBy("pattern").orderBy("slot")
    slot_offsets = slot_sizes.withColumn(
        "offset", F.sum("size").over(pattern_window) - F.col("size")
    )
    allocated_tokens = F.coalesce(F.array_max("routes.until"), F.lit(0))
    pattern_size = F.greatest("whole", F.lit(1))

    def ends_within_slot(route: Column) -> Column:
        return (route.until % pattern_size - F.col("offset")).between(
            1, F.col("size") - 1
        )

    return slot_offsets.join(allocations, "pattern", "left").select(
        "pattern",
        "slot",
        "offset",
        "whole",
        "routes",
        F.call_function("div", allocated_tokens, pattern_size).alias("epochs"),
        (allocated_tokens % pattern_size - F.col("offset")).alias("quota"),
        F.exists("routes", ends_within_slot).eqNullSafe(True).alias("is_cut"),
    )


def _fill_slot_quotas(rows: DataFrame, id_columns: list[str]) -> DataFrame:
    """Greedily fill each slot's quota in seeded order.

    Adds ``extra`` (whether the document is selected for the partial epoch) and ``middle`` (the
    token offset of its midpoint). The first pass selects documents until one does not fit. Later
    passes fill the remaining quota with subsequent documents that do. The last pass also accepts
    one that exceeds the quota, if that brings the total closer to it.
    """
    slot_window = Window.partitionBy("pattern", "slot")
    ordered_window = slot_window.orderBy(
        "draw", "size", *(f"row.{name}" for name in id_columns)
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.col("size")
    remaining_quota = F.col("gap")
    is_selected = F.col("extra")

    running_size = F.sum(size).over(running_window)
    midpoint = F.col("offset") + running_size - F.ceil(size / 2)
    rows = rows.withColumns(
        {"extra": running_size <= F.col("quota"), "middle": midpoint}
    )
    for tolerance in (*[0] * (_QUOTA_FILL_PASSES - 1), 0.5):
        selected_size = F.sum(size * is_selected.cast("int")).over(full_window)
        rows = rows.withColumn("gap", F.col("quota") - selected_size)
        is_candidate = ~is_selected & ((1 - tolerance) * size <= remaining_quota)
        required_quota = (
            F.sum(F.when(is_candidate, size)).over(running_window) - tolerance * size
        )
        rows = rows.withColumn(
            "extra", is_selected | (is_candidate & (required_quota <= remaining_quota))
        )
    return rows.drop("gap")


def _assign_copy_sources(rows: DataFrame) -> DataFrame:
    """Return the documents with the source that each sampled copy is attributed to."""
    size = F.col("size")
    has_extra_copy = F.col("extra")

    def get_copy_source(_: Column, epoch: Column) -> Column:
        position = F.least(
            epoch * F.col("whole") + F.col("middle"), F.array_max("routes.until") - 1
        )
        return decode_source_key(
            F.filter("routes", lambda route: route.until > position)[0].key
        )

    n_copies = (
        F.when(size > 0, F.col("epochs") + has_extra_copy.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    copy_sources = F.transform(F.array_repeat(F.lit(0), n_copies), get_copy_source)
    row = F.col("row").withField("size", size).withField("taken_for", copy_sources)
    return rows.select(row.alias("row")).select("row.*")
