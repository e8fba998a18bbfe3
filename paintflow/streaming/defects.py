"""Streaming service that maintains the defect summary from inspections and defect details."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paintflow.jobs.defects import rewrite_summary
from paintflow.jobs.tables import SUMMARY, PENDING_DEFECT_COUNTS
from paintflow.operators.defects import (
    COUNT_COLUMNS,
    select_inspection_headers,
    filter_valid_defects,
    count_defects_by_station,
    with_model_names,
)
from paintflow.operators.merge import union_all
from paintflow.schemas import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from paintflow.session import background, cached
from paintflow.sources.store import Run, Store
from paintflow.streaming.batches import merge_batches


def maintain_summary(
    inspections: DataFrame,
    details: DataFrame,
    store: Store,
    model_map: Callable[[], DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the defect summary. Details and inspections may arrive in any order.

    Counts with no matching inspection yet are held in a pending table and never expire.
    ``model_map`` returns the current model names and is called for every batch. This service
    replaces the batch defect job; use only one of the two to populate a store's summary.
    """
    headers_df = select_inspection_headers(inspections)
    defects_df = filter_valid_defects(details).select("history_id", "station")

    def merge(run: Run, batch_df: DataFrame) -> None:
        new_headers_df = batch_df.filter(F.col("station").isNull()).select(
            *headers_df.columns
        )
        counts_df = count_defects_by_station(
            batch_df.filter(F.col("station").isNotNull())
        )
        run.declare(SUMMARY, SUMMARY_SCHEMA)
        run.declare(PENDING_DEFECT_COUNTS, counts_df.schema)
        updates_df = union_all(
            [with_model_names(new_headers_df, model_map()), counts_df]
        )
        _merge_defect_counts(
            run,
            updates_df.withColumn("is_news", F.lit(True)),
            SUMMARY.partitions_of(batch_df),
        )

    return merge_batches(
        union_all([headers_df, defects_df]), store, "live_defect_summary", merge, every
    )


def _merge_defect_counts(
    run: Run, updates_df: DataFrame, partitions: list[int]
) -> None:
    """Sum new and stored counts per inspection, then split them into summary and pending rows."""
    header_columns = [
        name for name in SUMMARY_COLUMNS if name not in ("history_id", *COUNT_COLUMNS)
    ]
    has_header = F.col("model").isNotNull()
    combined_df = union_all(
        [
            run.read(SUMMARY, partitions),
            run.read(PENDING_DEFECT_COUNTS, partitions),
            updates_df,
        ]
    )
    totals_df = combined_df.groupBy("history_id").agg(
        F.max_by(
            F.struct(*header_columns), F.when(has_header, F.struct("is_news"))
        ).alias("header"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS),
    )

    def filter_updated(df: DataFrame) -> DataFrame:
        return df.join(updates_df.select("history_id"), "history_id", "left_semi")

    with cached(
        totals_df.select("history_id", "header.*", *COUNT_COLUMNS)
    ) as merged_df:
        pending_df = merged_df.filter(~has_header).select("history_id", *COUNT_COLUMNS)
        with background(run.spark) as submit:
            submit(
                rewrite_summary,
                run,
                merged_df.filter(has_header),
                partitions,
                filter_updated,
            )
            submit(run.replace, PENDING_DEFECT_COUNTS, pending_df, partitions)
