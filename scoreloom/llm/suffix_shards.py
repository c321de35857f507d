"""Routing of text chunks to shards, and the suffix array search within each shard.

The result for a chunk is a bitmask with one bit per window, set if that window also occurs in an
earlier document. Identical chunks are deduplicated at every hop, so a passage with millions of
copies is sorted only once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from scoreloom.llm import ragged
from scoreloom.llm.anchors import MAX_CHUNK_WINDOWS
from scoreloom.llm.induced_sort import SpillAllocator, build_suffix_array
from scoreloom.llm.relay import REPLY_SCHEMA, Relay, unpack_replies, reply

ALL_WINDOWS_MASK = np.uint32(2**MAX_CHUNK_WINDOWS - 1)
MAX_DOC_ID = np.iinfo(np.int64).max

# `copies` is the number of chunks this one represents, and `anchored` the total with its anchor.
# Both are 0 for a single window that was partitioned by its own hash.
CHUNK_METADATA_DTYPE = np.dtype(
    [
        ("size", "u2"),
        ("doc_id", "i8"),
        ("copies", "u4"),
        ("anchored", "u4"),
        ("shard", "u4"),
    ]
)
# A message with null `facts` is a passthrough: it is returned unchanged to the block that sent it.
MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "target": pa.int32(),
        "content": pa.binary(),
        "facts": pa.binary(),
    }
)

_FOLDED_AT_ONCE = 8 << 20


class DistinctChunks(NamedTuple):
    """Deduplicated chunks sorted by shard, each with the smallest id of a document containing it.

    ``source`` maps each input chunk to the distinct chunk whose result applies to it, or to -1 if
    it is a copy from a later document, in which case all its windows are duplicates.
    """

    texts: pa.Array
    facts: np.ndarray
    source: np.ndarray


def deduplicate_chunks(texts: pa.Array, facts: np.ndarray) -> DistinctChunks:
    """Collapse identical chunks into one, keeping the smallest ``doc_id`` and summing ``copies``."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    rows = np.zeros(num_distinct, np.int64)
    min_doc_ids = np.full(num_distinct, MAX_DOC_ID)
    rows[codes] = np.arange(len(codes))
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(facts["doc_id"]))
    metadata = facts.take(rows)
    metadata["doc_id"], metadata["copies"] = min_doc_ids, np.bincount(
        codes, facts["copies"]
    )

    order = np.argsort(metadata["shard"], kind="stable")
    inverse_order = np.zeros(num_distinct, np.int32)
    inverse_order[order] = np.arange(num_distinct)
    source = np.where(facts["doc_id"] > min_doc_ids[codes], -1, inverse_order[codes])
    return DistinctChunks(encoded.dictionary.take(order), metadata.take(order), source)


def expand_results(answers: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Map the results for the distinct chunks back to the original input chunks."""
    return np.append(answers, ALL_WINDOWS_MASK)[source]


def post(relay: Relay, sender: int, hop: int, chunks: DistinctChunks) -> pa.Table:
    """Build the messages that route deduplicated chunks one hop towards their shards."""
    metadata = chunks.facts.copy()
    digits, metadata["shard"] = np.divmod(metadata["shard"], relay.beyond(hop))
    endpoints, message_offsets = relay.address(sender, hop, digits)
    content, chunk_offsets = ragged.unpack(chunks.texts)
    payloads = ragged.pack(content, chunk_offsets[message_offsets]), ragged.pack(
        metadata, message_offsets
    )
    return pa.table([*endpoints, *map(_compress, payloads)], MESSAGE_SCHEMA)


def build_passthrough_message(relay: Relay, block_id: int, payload: bytes) -> pa.Table:
    """Build a message that is returned to its block as the only reply with a null target."""
    endpoints, _ = relay.address(block_id, 0, np.array([block_id % relay.fan_out]))
    return pa.table([*endpoints, [payload], [None]], MESSAGE_SCHEMA)


def pass_on(relay: Relay, hop: int, received: pa.Table) -> pa.Table:
    """Deduplicate the received chunks and forward them to the next hop."""
    _, chunks, _ = _open(received)
    return post(relay, received["target"][0].as_py(), hop, chunks)


def pass_back(received: pa.Table, replies: pa.Table) -> pa.Table:
    """Build the replies to the messages that ``pass_on`` received."""
    messages, chunks, offsets = _open(received)
    results = expand_results(unpack_replies(replies, np.uint32), chunks.source)
    return pa.concat_tables(
        [reply(messages, results, offsets), _build_passthrough_replies(received)]
    )


def search_shard(
    batches: Iterator[pa.RecordBatch], width: int, allocator: SpillAllocator
) -> Iterator[pa.RecordBatch]:
    """Find a shard's duplicate windows and yield the replies. State kept across batches can spill."""
    to_sort, to_dedup, pending = [], [], []
    for batch in _coalesce_batches(batches):
        yield from _build_passthrough_replies(batch).to_batches()
        messages, chunks, offsets = _open(batch)
        # A chunk that accounts for every occurrence of its anchor has nothing left to match.
        needs_sort = chunks.facts["copies"] < chunks.facts["anchored"]
        # A single window may have duplicates in any other batch.
        is_single_window = chunks.facts["anchored"] == 0
        for mask, buffer in ((needs_sort, to_sort), (is_single_window, to_dedup)):
            text, _ = ragged.unpack(chunks.texts.filter(mask))
            buffer.append(
                [allocator.join([values]) for values in (text, chunks.facts[mask])]
            )
        batch_state = [
            allocator.join([values])
            for values in (offsets, needs_sort, is_single_window, chunks.source)
        ]
        pending.append([messages.select(["sender", "target"]), *batch_state])

    chunk_results = _find_duplicate_windows(
        *map(allocator.join, zip(*to_sort)), width, allocator
    )
    window_results = _find_duplicate_single_windows(
        *map(allocator.join, zip(*to_dedup)), width, len(to_dedup), allocator
    )
    for messages, offsets, needs_sort, is_single_window, source in pending:
        results = np.zeros(len(needs_sort), np.uint32)
        results[needs_sort], chunk_results = np.split(chunk_results, [needs_sort.sum()])
        results[is_single_window], window_results = np.split(
            window_results, [is_single_window.sum()]
        )
        yield from reply(
            messages, expand_results(results, source), offsets
        ).to_batches()


def _find_duplicate_single_windows(
    text: np.ndarray,
    facts: np.ndarray,
    width: int,
    num_batches: int,
    allocator: SpillAllocator,
) -> np.ndarray:
    """Flag duplicates among the single windows that remain after per-batch deduplication.

    Windows are hashed into ``num_batches`` buckets and deduplicated again, so identical windows
    are compared with only about one batch in memory. The hash differs from the one used to assign
    their shard.
    """
    windows = text.view(f"V{width}")
    buckets = allocator.zeros(len(facts), np.uint32)
    is_duplicate = allocator.zeros(len(facts), np.uint32)
    for part in allocator.chunks(len(facts)):
        hashes = map(xxhash.xxh32_intdigest, windows[part].tolist())
        buckets[part] = np.fromiter(hashes, np.uint32) % num_batches
    for bucket in range(num_batches):
        indices = np.flatnonzero(buckets == bucket)
        texts = ragged.pack(windows[indices], np.arange(len(indices) + 1))
        is_duplicate[indices] = deduplicate_chunks(texts, facts[indices]).source < 0
    return is_duplicate


def _find_duplicate_windows(
    text: np.ndarray, facts: np.ndarray, width: int, allocator: SpillAllocator
) -> np.ndarray:
    """Return the duplicate-window bitmask of each chunk concatenated in ``text``.

    Adjacent suffix array entries with a common prefix of at least ``width`` bytes are occurrences
    of the same window.
    """
    suffix_array, lcp = build_suffix_array(text, width, allocator)
    offsets = allocator.zeros(len(facts) + 1)
    offsets[1:] = facts["size"]
    np.cumsum(offsets, out=offsets)

    def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window id, chunk index and position in the chunk of each candidate duplicate."""
        last_window_id = 0
        for part in allocator.chunks(len(suffix_array)):
            matches_previous = lcp[part] >= width
            window_ids = last_window_id + np.cumsum(~matches_previous)
            last_window_id = window_ids[-1]
            candidates = np.flatnonzero(
                matches_previous | np.append(matches_previous[1:], True)
            )
            starts = suffix_array[part][candidates]
            chunk_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[chunk_idx + 1]
            yield window_ids[candidates][in_bounds], chunk_idx[in_bounds], (
                starts - offsets[chunk_idx]
            )[in_bounds]

    min_doc_ids = allocator.zeros(len(suffix_array) + 1)
    duplicate_masks = allocator.zeros(len(facts), np.uint32)
    min_doc_ids[:] = MAX_DOC_ID
    for window_ids, chunk_idx, _ in iter_occurrences():
        np.minimum.at(min_doc_ids, window_ids, facts["doc_id"][chunk_idx])
    for window_ids, chunk_idx, positions in iter_occurrences():
        is_duplicate = facts["doc_id"][chunk_idx] > min_doc_ids[window_ids]
        np.add.at(
            duplicate_masks,
            chunk_idx[is_duplicate],
            (1 << positions[is_duplicate]).astype(np.uint32),
        )
    return duplicate_masks


def _open(received: pa.Table) -> tuple[pa.Table, DistinctChunks, np.ndarray]:
    """Return the messages sorted by sender, their distinct chunks and per-message chunk offsets."""
    messages = received.filter(received["facts"].is_valid()).sort_by("sender")
    metadata, offsets = ragged.unpack(
        _decompress(messages["facts"]), CHUNK_METADATA_DTYPE
    )
    content, _ = ragged.unpack(_decompress(messages["content"]))
    return (
        messages,
        deduplicate_chunks(
            ragged.pack(content, ragged.lengths_to_offsets(metadata["size"])), metadata
        ),
        offsets,
    )


def _build_passthrough_replies(received: pa.Table) -> pa.Table:
    passthrough = received.filter(received["facts"].is_null())
    return pa.table(
        [
            passthrough["sender"],
            pa.nulls(len(passthrough), pa.int64()),
            passthrough["content"],
        ],
        REPLY_SCHEMA,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _FOLDED_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress(cells: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, cells.to_numpy(zero_copy_only=False)), pa.binary())


def _decompress(cells: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, cells.to_numpy()), pa.binary()
    )
