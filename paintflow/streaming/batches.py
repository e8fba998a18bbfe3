"""Merge streaming micro-batches into a store with exactly-once semantics.

The services keep their state in stored tables rather than in Spark's state store. Rows can arrive
arbitrarily late, so no watermark could evict that state, and executors would have to hold it all.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paintflow.sources.store import Run, Store


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers at ``trigger_interval``, or uses ``availableNow`` if it is None."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def merge_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    merge: Callable[[Run, DataFrame], None],
    trigger_interval: str | None = None,
    on_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls ``merge`` for each micro-batch in its own run of ``job_name``.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with the
    data, so an already committed batch is detected and skipped.
    ``on_commit`` is called after each batch commits, and again if the batch is replayed.
    """
    last_batch_key = f"{job_name}.last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.run(job_name) as run:
            last_batch_id = run.marks.get(last_batch_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {job_name} is older than its tables"
                )
            run.report(
                status="success" if batch_id > last_batch_id else "noop",
                message=f"batch {batch_id}",
            )
            if batch_id > last_batch_id:
                merge(run, batch_df)
                run.marks[last_batch_key] = batch_id
        on_commit()

    writer = build_stream_writer(
        stream_df, f"{store.root}/checkpoints/{job_name}", trigger_interval
    )
    return writer.foreachBatch(process_batch).start()
