from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.blocks import Blocks, BlockSizing
from scoreloom.llm.relay import Relay
from scoreloom.llm.weighted_minhash import Shingles
from scoreloom.schemas import LONG, build_schema
from tests.llm.corpora import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("blocks", "max_fan_out", "hops"), [(1, 2, 1), (40, 20, 1), (100, 4, 3)]
)
def test_relay_routes_each_bucket_to_one_target_with_bounded_fan_in(
    blocks, max_fan_out, hops
):
    relay = Relay.for_blocks(blocks, max_fan_out)
    assert relay.hops == hops
    in_flight = {
        (block, bucket) for block in range(blocks) for bucket in range(relay.buckets)
    }
    for hop in range(hops):
        routes = set()
        for sender, bucket in in_flight:
            digit = bucket // relay.beyond(hop) % relay.fan_out
            (_, (target,)), _ = relay.address(sender, hop, np.array([digit]))
            routes.add((sender, target, bucket))
        fan_in = Counter(target for _, target in {route[:2] for route in routes})
        assert max(fan_in.values()) <= 2 * max_fan_out
        in_flight = {route[1:] for route in routes}
    assert (
        len(in_flight)
        == len({destination for destination, _ in in_flight})
        == relay.buckets
    )


def test_default_sizing_needs_two_hops_for_100_tb():
    assert (
        Relay.for_blocks(
            10**14 // BlockSizing.block_bytes, BlockSizing.max_fan_out
        ).hops
        == 2
    )


@pytest.mark.parametrize(
    "sizing", [BlockSizing(), BlockSizing(1000, 3)], ids=["one hop", "three hops"]
)
def test_map_with_counts_provides_corpus_wide_key_counts(spark, sizing):
    texts = [f"all own{n} half{n % 2} few{n % 150}" for n in range(400)]
    counts_df = Blocks.of(documents(spark, enumerate(texts)), sizing).map_with_counts(
        lambda block: Shingles.of(block["text"], width=1),
        lambda block, words, counts: pa.table({"holders": counts}),
        build_schema(holders=LONG),
    )
    expected = [(400, 400), (200, 400), (3, 300), (2, 100), (1, 400)]
    assert_same_rows(counts_df.groupBy("holders").count(), expected)
