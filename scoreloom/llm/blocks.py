"""Partition documents into blocks of a few megabytes and count per-word keys across the corpus.

Texts are shuffled into blocks once, regardless of how many passes read them. Each pass depends only
on a block's content and not on its row order, so Spark can safely recompute lost partitions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.llm import ragged
from scoreloom.llm.relay import Relay, unpack_replies, group_round_robin, reply
from scoreloom.session import get_task_slots

_ROW_BYTES = 64
# In a bucket of about a million keys, five bytes give a collision rate of about one in a million.
_SLOT_BITS = 40
_MESSAGE_SCHEMA = "sender int, target int, keys binary, counts binary"


@dataclass(frozen=True)
class BlockSizing:
    """The target block size in text bytes and the maximum fan-out of a block or relay.

    With the defaults, up to 64 GiB of text needs one hop and up to 512 TiB needs two.
    """

    block_bytes: int = 4 << 20
    max_fan_out: int = 8192

    def __post_init__(self):
        if self.block_bytes < 1 or self.max_fan_out < 2:
            raise ValueError(f"invalid sizing: {self}")


class KeyedBlock(Protocol):
    """Items extracted from a block, each with a uniformly distributed 64-bit hash key to count."""

    keys: np.ndarray


@dataclass(frozen=True)
class Blocks:
    """A corpus of ``documents`` rows (``doc_id``, ``text``) partitioned into ``count`` blocks."""

    rows: DataFrame
    count: int
    documents: int
    relay: Relay

    @classmethod
    def of(cls, df: DataFrame, sizing: BlockSizing = BlockSizing()) -> "Blocks":
        """Hash-partition the rows to spread every source and duplicate group across blocks."""
        num_docs, total_bytes = df.agg(
            F.count("*"), F.sum(F.octet_length("text") + _ROW_BYTES)
        ).first()
        num_blocks = max(
            math.ceil((total_bytes or 0) / sizing.block_bytes),
            get_task_slots(df.sparkSession),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
        relay = Relay.for_blocks(num_blocks, sizing.max_fan_out)
        return cls(df.withColumn("block", block_id), num_blocks, num_docs, relay)

    def map_with(
        self,
        replies: DataFrame,
        map_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup each block with its replies and apply ``map_fn`` to the pair."""
        cogrouped = group_round_robin(self.rows, "block", self.count).cogroup(
            group_round_robin(replies, "sender", self.count)
        )
        return cogrouped.applyInArrow(
            lambda block, block_replies: map_fn(_sort_block(block), block_replies),
            schema,
        )

    def map_with_counts(
        self,
        extract_fn: Callable[[pa.Table], KeyedBlock],
        map_fn: Callable[[pa.Table, KeyedBlock, np.ndarray], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``map_fn`` to each block, its ``extract_fn`` result and its keys' global counts.

        Counts are never underestimated. Hash collisions inflate about one in a million.
        """
        relay = self.relay

        def truncate_keys(keyed_block: KeyedBlock) -> np.ndarray:
            return keyed_block.keys % np.uint64(relay.buckets * _bucket_width(relay))

        def emit_local_counts(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                truncate_keys(extract_fn(_sort_block(block))), return_counts=True
            )
            return _build_count_messages(
                relay, block["block"][0].as_py(), 0, keys, counts
            )

        def apply_global_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
            keyed_block = extract_fn(block)
            _, inverse_idx = np.unique(truncate_keys(keyed_block), return_inverse=True)
            return map_fn(
                block, keyed_block, unpack_replies(replies, np.int64)[inverse_idx]
            )

        messages_df = group_round_robin(self.rows, "block", self.count).applyInArrow(
            emit_local_counts, _MESSAGE_SCHEMA
        )
        return self.map_with(
            relay.ask(
                messages_df, _forward_counts, _reply_with_totals, _route_replies_back
            ),
            apply_global_counts,
            schema,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _bucket_width(relay: Relay) -> int:
    return min(1 << _SLOT_BITS, (2**64 - 1) // relay.buckets)


def _build_count_messages(
    relay: Relay, sender: int, hop: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack sorted keys and counts into messages, dropping the key prefix implied by the target."""
    keys_per_target = relay.beyond(hop) * _bucket_width(relay)
    prefixes, suffixes = np.divmod(keys, np.uint64(keys_per_target))
    endpoints, offsets = relay.address(sender, hop, prefixes)
    suffix_width = math.ceil((keys_per_target - 1).bit_length() / 8)
    suffix_bytes = (
        suffixes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :suffix_width]
        .ravel()
    )
    payload = ragged.pack(suffix_bytes, offsets * suffix_width), ragged.pack(
        counts, offsets
    )
    return pa.table([*endpoints, *payload], ["sender", "target", "keys", "counts"])


class _KeyTotals(NamedTuple):
    """The distinct keys in a set of messages and their total counts.

    ``asked`` maps each requested key to its index in ``keys``; ``offsets`` splits it by message.
    """

    keys: np.ndarray
    totals: np.ndarray
    asked: np.ndarray
    offsets: np.ndarray


def _sum_by_key(parcels: pa.Table) -> _KeyTotals:
    counts, offsets = ragged.unpack(parcels["counts"], np.int64)
    suffix_bytes = ragged.unpack(parcels["keys"])[0].reshape(len(counts), -1)
    padded_bytes = np.zeros((len(counts), 8), np.uint8)
    padded_bytes[:, : suffix_bytes.shape[1]] = suffix_bytes
    keys, inverse_idx = np.unique(padded_bytes.view("<u8").ravel(), return_inverse=True)
    return _KeyTotals(
        keys, np.bincount(inverse_idx, counts).astype(np.int64), inverse_idx, offsets
    )


def _forward_counts(relay: Relay, hop: int, parcels: pa.Table) -> pa.Table:
    key_totals = _sum_by_key(parcels)
    return _build_count_messages(
        relay, parcels["target"][0].as_py(), hop, key_totals.keys, key_totals.totals
    )


def _reply_with_totals(parcels: pa.Table) -> pa.Table:
    key_totals = _sum_by_key(parcels)
    return reply(parcels, key_totals.totals[key_totals.asked], key_totals.offsets)


def _route_replies_back(parcels: pa.Table, replies: pa.Table) -> pa.Table:
    key_totals = _sum_by_key(parcels)
    return reply(
        parcels, unpack_replies(replies, np.int64)[key_totals.asked], key_totals.offsets
    )
