"""Spark session setup, library settings and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning thresholds that control how work is partitioned. They never affect results.
SETTING_DEFAULTS = {
    "spark.paintflow.minSliceRows": 2_000,
    "spark.paintflow.hotKeyRows": 50_000,
    "spark.paintflow.rangeBytes": 32 * 2**20,
    "spark.paintflow.maxLocalTransitions": 250_000,
    "spark.paintflow.maxLocalCoefficients": 500_000,
}


def build_session(
    name: str = "paintflow", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session tuned for the jobs. Any other session produces the same results."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Reduce per-query overhead, which adds up because a refresh runs many short queries.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a setting from the session config, falling back to ``SETTING_DEFAULTS``."""
    return int(spark.conf.get(name, str(SETTING_DEFAULTS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function whose calls run as concurrent Spark jobs.

    A call may block on the result of any call submitted before it. On exit, the context manager
    waits for all calls to finish and re-raises the first failure in submission order.
    """
    inherit_properties = inheritable_thread_target(spark)
    futures = []

    def submit(func: Callable, *args: object) -> Future:
        futures.append(pool.submit(inherit_properties(func), *args))
        return futures[-1]

    with ThreadPoolExecutor(max_workers=32) as pool:
        yield submit
    for future in futures:
        future.result()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently and return the results in input order."""
    with background(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches its metrics once it is written.

    Do not shuffle the result: only a job's final stage avoids double-counting retried tasks.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return observed_df, cache(lambda: observation.get)
