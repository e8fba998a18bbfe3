"""Streaming services for station passes. Late-arriving passes are never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paintflow.analytics.flow import THROUGHPUT_COUNTS, hourly_throughput
from paintflow.jobs.copies import sync_from_source
from paintflow.jobs.passes import orders_for_partitions, partitions_to_rematch
from paintflow.jobs.tables import LIVE_ORDERS, LIVE_REGISTRY, THROUGHPUT
from paintflow.operators.registry import (
    PIN_COLUMNS,
    changed_pins,
    combine_digests,
    build_pass_digests,
    match_projects,
    add_registry_columns,
)
from paintflow.session import cached
from paintflow.sources.store import Run, Store
from paintflow.streaming.batches import merge_batches


def maintain_registry(
    passes_df: DataFrame,
    store: Store,
    load_orders: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the live registry to match a full rebuild, regardless of arrival order.

    Each body's digest is stored with its registry columns and merged with the batch's digest.
    ``load_orders`` returns the current project orders and is called for every batch.
    """

    def merge(run: Run, batch_df: DataFrame) -> None:
        digests_df = build_pass_digests(batch_df)
        run.declare(LIVE_REGISTRY, add_registry_columns(digests_df).schema)
        sync_from_source(
            run, LIVE_ORDERS, load_orders().select(*PIN_COLUMNS), concerned=changed_pins
        )
        with cached(digests_df):
            rematch_partitions = partitions_to_rematch(run, LIVE_REGISTRY)
            if partitions := rematch_partitions.union(
                LIVE_REGISTRY.partitions_of(digests_df)
            ):
                bodies_df = add_registry_columns(
                    combine_digests(run.read(LIVE_REGISTRY, partitions), digests_df)
                )
                candidate_orders_df = orders_for_partitions(
                    run, LIVE_REGISTRY, LIVE_ORDERS, partitions
                )
                run.replace(
                    LIVE_REGISTRY,
                    match_projects(bodies_df, candidate_orders_df),
                    partitions,
                )

    return merge_batches(passes_df, store, "live_body_registry", merge, every)


def maintain_throughput(
    passes_df: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly pass counts per station. Late passes count toward their event-time hour."""

    def merge(run: Run, batch_df: DataFrame) -> None:
        hourly_df = hourly_throughput(batch_df)

        def add_batch_counts(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(hourly_df).groupBy(*THROUGHPUT.key)
            return grouped.agg(*(F.sum(name).alias(name) for name in THROUGHPUT_COUNTS))

        run.declare(THROUGHPUT, hourly_df.schema)
        with cached(hourly_df):
            run.update(THROUGHPUT, hourly_df, add_batch_counts)

    return merge_batches(passes_df, store, "station_throughput", merge, every)
