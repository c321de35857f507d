"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split into chunks (Ding et al., 2024). Chunks are placed
longest first, each into the fullest sequence that has room for it and contains no chunk from the
same source or duplicate cluster. Chunks with a hot source or cluster key are placed before the
rest, because each needs a separate sequence that other chunks can then fill.

Chunks are hash-partitioned into bounded-size shards that are packed independently, which spreads
hot keys across all tasks. Only token counts are shuffled, never the text.
"""

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.schemas import LONG
from scoreloom.sources import storage

PLAN_COLUMNS = (
    "doc_id",
    "source",
    "cluster",
    "token_start",
    "n_tokens",
    "sequence_id",
    "offset",
)

_HOT_KEY_FRACTION = 0.1


@dataclass(slots=True)
class _Bin:
    """Bitmasks of a sequence's sources and clusters, with one bit per distinct value in the shard."""

    sources: int = 0
    clusters: int = 0


def pack_documents(
    doc_lengths: DataFrame, capacity: int = 2048, chunks_per_shard: int = 8192
) -> DataFrame:
    """Plan sequences of at most ``capacity`` tokens, returning one row per document chunk.

    ``doc_lengths`` must have ``doc_id``, ``n_tokens``, ``source`` and ``cluster``; other columns
    are ignored. A chunk covers ``n_tokens`` tokens from ``token_start`` in its document, and is
    placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    A null source or cluster never conflicts, so an all-null column disables that constraint.
    A document with a zero or null token count gets one row with a null ``sequence_id``. Duplicate
    rows and rows with a null id are packed normally. Ties in chunk length are broken by ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    docs = storage.materialize(
        doc_lengths.select("doc_id", "source", "cluster", total_tokens), "lengths"
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    chunks = (
        docs.withColumn("token_start", F.explode(chunk_starts))
        .withColumn(
            "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(capacity))
        )
        .drop("total")
    )
    n_shards = max(math.ceil(chunks.count() / chunks_per_shard), 1)
    chunks = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(n_shards))
    )
    schema = (
        StructType(chunks.schema.fields[:]).add("sequence_id", LONG).add("offset", LONG)
    )
    plan = chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack(shard, capacity), schema
    )
    return plan.select(*PLAN_COLUMNS)


def build_sequences(plan: DataFrame, encoded_docs: DataFrame) -> DataFrame:
    """Assemble each planned sequence's token ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    ``encoded_docs`` must have one row per document, with ``doc_id`` and token ``ids``.
    """
    chunk_token_ids = F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")).alias(
        "ids"
    )
    # The collected list is bounded: a sequence has at most one chunk per token of capacity.
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", chunk_token_ids))
    ).alias("pieces")
    assigned_chunks = plan.filter("sequence_id IS NOT NULL").join(
        encoded_docs.select("doc_id", "ids"), "doc_id"
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack(shard: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    hot_key_counts = _hot_key_counts(shard["source"]) + _hot_key_counts(
        shard["cluster"]
    )
    sort_keys = [("heat", "descending"), ("n_tokens", "descending"), *tiebreakers]
    shard = (
        shard.append_column("heat", [hot_key_counts])
        .sort_by(sort_keys)
        .drop_columns("heat")
    )
    sizes = shard["n_tokens"].to_numpy()
    is_empty = sizes == 0
    source_masks, cluster_masks = (
        _to_bitmasks(shard[name].filter(~is_empty)) for name in ("source", "cluster")
    )
    chunks = zip(sizes[~is_empty].tolist(), source_masks, cluster_masks)
    assignments = np.zeros((len(sizes), 2), np.int64)
    assignments[~is_empty] = np.fromiter(pack_best_fit(chunks, capacity), (np.int64, 2))
    sequence_ids = shard["shard"].to_numpy() << 32 | assignments[:, 0]
    shard = shard.append_column("sequence_id", pa.array(sequence_ids, mask=is_empty))
    return shard.append_column("offset", pa.array(assignments[:, 1], mask=is_empty))


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode distinct values as integer codes starting at 1, with 0 for null."""
    return (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )


def _hot_key_counts(values: pa.ChunkedArray) -> np.ndarray:
    codes = _factorize(values)
    counts = np.bincount(codes)[codes]
    return counts * ((codes > 0) & (counts > max(_HOT_KEY_FRACTION * len(codes), 1)))


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    return [1 << code >> 1 for code in _factorize(values).tolist()]


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin id, offset)`` for each ``(size, source mask, cluster mask)``, in input order."""
    bins: list[_Bin] = []
    by_residual: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in chunks:
        for i in range(bisect.bisect_left(by_residual, (size, 0)), len(by_residual)):
            candidate = bins[by_residual[i][1]]
            if not (
                candidate.sources & source_mask or candidate.clusters & cluster_mask
            ):
                residual, bin_id = by_residual.pop(i)
                break
        else:
            residual, bin_id = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_id].sources |= source_mask
        bins[bin_id].clusters |= cluster_mask
        if residual > size:
            bisect.insort(by_residual, (residual - size, bin_id))
        yield bin_id, capacity - residual
