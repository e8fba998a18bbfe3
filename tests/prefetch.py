"""Run the Spark jobs of a parametrised test concurrently, since each uses only a few cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

# Dataset name -> (data directory fixture, SparkSession fixture used to read it).
DATASETS = {
    "plant": ("medium_dir", "spark"),
    "awkward": ("awkward_dir", "splitting_spark"),
    "empty": ("empty_dir", "spark"),
}


def prefetch(
    request: pytest.FixtureRequest, check: Callable[[SparkSession, str, str], None]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``check`` for each selected test using this fixture and yield the futures.

    The futures are keyed by each test's ``dataset`` and ``name`` parameters.
    """
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for dataset, name in cases:
        data_dir, session = map(request.getfixturevalue, DATASETS[dataset])
        futures[dataset, name] = pool.submit(check, session, data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)
