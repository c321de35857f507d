"""Batched request/reply routing between document blocks and the buckets of a key space.

Using one row per word-sized query, plus a join to return its result, would shuffle many times the
corpus size. Instead, a sender batches all its queries for one target into a single row, a
*request*, and receives the results in the same order. Individual queries need no return address
and are not echoed in the reply.

If millions of blocks sent directly to millions of buckets, each request would hold one query, and
a frequent query would reach its bucket millions of times. Requests are therefore routed over enough
hops to bound each sender's fan-out. Each hop resolves one digit of the bucket id, and its targets
deduplicate queries before forwarding them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.llm import ragged
from scoreloom.session import get_shuffle_partitions

REPLY_SCHEMA = pa.schema(
    {"sender": pa.int32(), "target": pa.int32(), "answers": pa.binary()}
)

_BLOCKS_PER_BUCKET = 2
_MAX_GROUPS_PER_TASK = 128


def group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by an id below ``n_groups``, partitioning round-robin to avoid skew from hashing."""
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(n_groups / _MAX_GROUPS_PER_TASK),
    )
    return df.repartitionById(min(n_partitions, n_groups), id_col).groupBy(id_col)


@dataclass(frozen=True)
class Relay:
    """A multi-hop routing topology for ``fan_out ** hops`` buckets."""

    fan_out: int
    hops: int

    @classmethod
    def for_blocks(cls, n_blocks: int, max_fan_out: int) -> "Relay":
        """Create the relay with the fewest hops that provides about one bucket per two blocks."""
        n_buckets, hops = math.ceil(n_blocks / _BLOCKS_PER_BUCKET), 1
        while max_fan_out**hops < n_buckets:
            hops += 1
        return cls(
            next(n for n in range(1, max_fan_out + 1) if n**hops >= n_buckets), hops
        )

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self.fan_out**self.hops

    def beyond(self, hop: int) -> int:
        """Return the number of consecutive buckets downstream of each target of a 0-based hop."""
        return self.fan_out ** (self.hops - 1 - hop)

    def address(
        self, sender: int, hop: int, digits: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return request senders, targets and offsets for queries sorted by next bucket digit."""
        starts, lengths = ragged.runs(digits)
        node_id = sender if hop else sender // _BLOCKS_PER_BUCKET
        stride = self.fan_out**hop
        targets = (
            node_id
            + (digits[starts].astype(int) - node_id // stride % self.fan_out) * stride
        )
        return [
            *np.int32([np.full(len(starts), sender), targets])
        ], ragged.lengths_to_offsets(lengths)

    def ask(
        self,
        requests: DataFrame,
        forward_fn: Callable[["Relay", int, pa.Table], pa.Table],
        handler_fn: Callable,
        backward_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Route the blocks' requests to their buckets and return the replies.

        Each bucket applies ``handler_fn`` to its requests. Each intermediate target applies
        ``forward_fn`` to build the next hop's requests, and later applies ``backward_fn`` to its
        original requests and the replies it received.
        """

        def forward(hop_requests: DataFrame, hop: int) -> DataFrame:
            by_target = group_round_robin(hop_requests, "target", self.buckets)
            return by_target.applyInArrow(
                lambda group: forward_fn(self, hop, group), hop_requests.schema
            )

        requests_by_hop = [requests]
        schema = from_arrow_schema(REPLY_SCHEMA)
        for hop in range(1, self.hops):
            requests_by_hop.append(forward(requests_by_hop[-1], hop))
        replies = group_round_robin(
            requests_by_hop.pop(), "target", self.buckets
        ).applyInArrow(handler_fn, schema)
        for hop_requests in reversed(requests_by_hop):
            request_groups = group_round_robin(hop_requests, "target", self.buckets)
            reply_groups = group_round_robin(replies, "sender", self.buckets)
            replies = request_groups.cogroup(reply_groups).applyInArrow(
                backward_fn, schema
            )
        return replies


def reply(requests: pa.Table, results: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Build one reply row per request from the flat array of query results and its offsets."""
    return pa.table(
        [requests["sender"], requests["target"], ragged.pack(results, offsets)],
        REPLY_SCHEMA,
    )


def unpack_replies(replies: pa.Table, dtype) -> np.ndarray:
    """Return the results of all queries from one sender, in the original query order."""
    return ragged.unpack(replies.sort_by("target")["answers"], dtype)[0]
