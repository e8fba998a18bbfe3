"""Tests that features are routed to their destination in large batches at any shard count."""

import numpy as np
import pytest

from paintflow.llm.shards import MAX_FAN_OUT, Post


@pytest.mark.parametrize("stops", [1, 200, 7_500, 2_500_000])
def test_routing_bounds_fan_out_and_delivers_features_with_sender(stops):
    router = Post.between(stops)
    rng = np.random.default_rng(0)
    sender = stops // 3
    destinations = rng.integers(stops, size=200_000, dtype=np.int32)
    assert len(router.send(sender, destinations)) <= min(stops, MAX_FAN_OUT)
    # Intermediate nodes barely outnumber the shards, so each sorts about one shard's worth of data.
    assert router.fan_out**router.hops < 1.1 * stops

    batches = [(sender, destinations[:300], destinations[:300])]
    for hop in range(router.hops):
        tables = [
            router.send(node, address, hop, keys=keys)
            for node, address, keys in batches
        ]
        batches = [batch for table in tables for batch in table.to_pandas().to_numpy()]
    delivered = [
        (node, *pair) for node, address, keys in batches for pair in zip(keys, address)
    ]
    assert sorted(delivered) == [
        (node, node, sender) for node in sorted(destinations[:300])
    ]
