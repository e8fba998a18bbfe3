"""Request/response rounds in Spark that return a corpus-wide ID or flag for each shard's keys.

Each key is routed to one bucket, which receives it from every shard that contains it. Responses
preserve request order, so they do not need to include the keys. Each later pass rebuilds the
shard's requests and matches the responses to them by position.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.hashing import is_run_start, lengths_to_bounds
from paintflow.llm.shards import Post, Shards, make_receiver

_REQUEST_SCHEMA = "stop long, address array<int>, keys array<long>, facts array<{}>"
_RESPONSE_SCHEMA = "stop long, address array<int>, replies array<int>"


class KeyRequests:
    """The distinct keys across a shard's slices, in order of first occurrence."""

    def __init__(self, slices: Sequence[tuple[np.ndarray, np.ndarray]], buckets: int):
        keys, routing_keys = map(np.concatenate, zip(*slices))
        self.numbers, self.keys = pd.factorize(keys.view(np.int64))
        self.firsts = np.flatnonzero(is_run_start(np.maximum.accumulate(self.numbers)))
        self.buckets = (routing_keys[self.firsts] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        self._cuts = lengths_to_bounds(len(slice_keys) for slice_keys, _ in slices)[
            1:-1
        ]

    def replies(self, responses: pa.Table, round_no: int) -> np.ndarray:
        """Return the response value for each key in the given round."""
        round_responses = responses.filter(pc.field("round_no") == round_no)
        senders, values = (
            pc.list_flatten(round_responses[name]).to_numpy()
            for name in ("address", "replies")
        )
        bucket_order = np.argsort(senders.astype(self.buckets.dtype), kind="stable")
        key_values = np.empty(len(self.keys), np.int64)
        key_values[np.argsort(self.buckets, kind="stable")] = values[bucket_order]
        return key_values

    def by_slice(self, key_values: np.ndarray) -> list[np.ndarray]:
        """Expand per-key values to per-occurrence values, with one array per slice."""
        return np.split(key_values[self.numbers], self._cuts)


RequestBuilder = Callable[[pa.Table, pa.Table | None], tuple[KeyRequests, np.ndarray]]


def assign_key_ids(
    shards: Shards,
    build_requests: RequestBuilder,
    prior_responses: DataFrame | None,
    round_no: int,
) -> DataFrame:
    """Assign IDs, starting at 1 in each bucket, to repeated keys. All other keys get 0.

    ``build_requests`` returns the keys and whether each one is repeated within the shard.
    """
    return _run_exchange_round(
        shards,
        build_requests,
        "boolean",
        _number_repeated_keys,
        prior_responses,
        round_no,
    )


def flag_earlier_occurrences(
    shards: Shards,
    build_requests: RequestBuilder,
    prior_responses: DataFrame | None,
    round_no: int,
) -> DataFrame:
    """Respond with 1 for each key that occurs in an earlier document in another shard.

    ``build_requests`` returns the keys and the ID of the shard's first document containing each.
    """
    return _run_exchange_round(
        shards,
        build_requests,
        "long",
        _has_earlier_occurrence,
        prior_responses,
        round_no,
    )


def _run_exchange_round(
    shards: Shards,
    build_requests: RequestBuilder,
    payload_type: str,
    compute_responses: Callable[[np.ndarray, np.ndarray], np.ndarray],
    prior_responses: DataFrame | None,
    round_no: int,
) -> DataFrame:
    """Run one round and return the union of its responses and ``prior_responses``.

    Each shard's prior responses are passed to ``build_requests``.
    """
    router = Post.between(shards.count)

    def send_requests(rows: pa.Table, shard_responses: pa.Table | None) -> pa.Table:
        key_requests, payload = build_requests(rows, shard_responses)
        addresses = key_requests.buckets.astype(np.int32)
        return router.send(
            rows["shard"][0].as_py(), addresses, keys=key_requests.keys, facts=payload
        )

    def handle_requests(
        bucket: int, address: np.ndarray, keys: np.ndarray, facts: np.ndarray
    ) -> pa.Table:
        return router.send(
            bucket, address, replies=compute_responses(keys, facts).astype(np.int32)
        )

    requests = router.deliver(
        shards.each(
            send_requests, prior_responses, _REQUEST_SCHEMA.format(payload_type)
        )
    )
    responses = router.deliver(
        requests.groupBy("stop").applyInArrow(
            make_receiver(handle_requests), _RESPONSE_SCHEMA
        )
    )
    responses = responses.withColumn("round_no", F.lit(round_no))
    return responses if prior_responses is None else prior_responses.union(responses)


def _number_repeated_keys(keys: np.ndarray, is_repeated: np.ndarray) -> np.ndarray:
    """Assign IDs to repeated keys in sorted key order, so task retries are deterministic."""
    key_codes = np.unique(keys, return_inverse=True)[1]
    is_duplicate = np.bincount(key_codes, 1 + is_repeated) > 1
    return (np.cumsum(is_duplicate) * is_duplicate)[key_codes]


def _has_earlier_occurrence(keys: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
    key_codes, distinct_keys = pd.factorize(keys)
    min_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, key_codes, first_ids)
    return min_ids[key_codes] < first_ids
