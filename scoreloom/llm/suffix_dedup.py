"""Exact substring deduplication across documents, using sharded suffix arrays.

Shards are partitioned by content, so identical windows always land in the same shard and the
result matches that of a single suffix array over the whole corpus:

1. Split each block of documents into chunks (see ``anchors``) and count their anchors across the
   corpus. A chunk whose anchor occurs only once cannot have a duplicate.
2. Partition the remaining chunks by anchor. If an anchor is too frequent for one shard (a hot
   key), split its chunks into single windows and partition those by their own hash instead.
3. In each shard, find the windows that also occur in an earlier document (see ``suffix_shards``).
4. In each block, remove the bytes covered by those windows.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from scoreloom.llm import ragged
from scoreloom.llm import suffix_shards as shards
from scoreloom.llm.anchors import MAX_CHUNK_WINDOWS, AnchoredChunks, split_into_chunks
from scoreloom.llm.blocks import Blocks, BlockSizing
from scoreloom.llm.corpus import null_to_empty, as_row_struct
from scoreloom.llm.induced_sort import MAX_DEPTH, SpillAllocator
from scoreloom.llm.relay import Relay, unpack_replies
from scoreloom.sources import storage

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SuffixDedupConfig:
    """Deduplication settings. Only ``min_bytes``, the window length, affects the result.

    Each shard's sort uses ``sort_memory`` bytes and spills the rest to ``spill_dir``, which must be
    accessible from every executor. It defaults to the shared work directory if that is mounted.
    Otherwise (e.g. on an object store), sorts stay in memory unless ``spill_dir`` is set.
    """

    min_bytes: int = 50
    sizing: BlockSizing = BlockSizing()
    hot_pieces: int = 1 << 13
    sort_memory: int = 128 << 20
    spill_dir: str | None = None

    def __post_init__(self):
        if not 1 <= self.min_bytes <= MAX_DEPTH:
            raise ValueError(f"min_bytes must be from 1 to {MAX_DEPTH}")


def find_duplicate_spans(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Find the byte spans covered by windows that also occur in a document with a smaller id.

    For each row, returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal duplicate ``spans``
    as ``[start, end)`` ranges, and the remaining bytes in ``kept``. Windows are matched against the
    original input and repeats within one id are retained, so duplicate rows get the same result.
    Null ids sort last, and null text is treated as empty. Other columns are ignored.
    """
    deduped_df = _deduplicate_spans(docs.select("doc_id", "text"), config)
    return deduped_df.select("row.doc_id", "n_bytes", "spans", "kept")


def remove_duplicate_spans(
    docs: DataFrame, config: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, keeping all rows and columns.

    A character that is only partly covered by a span is removed entirely. Null text stays null,
    and a fully duplicated document is kept with empty text.
    """
    text = F.when(F.col("row.text"), F.coalesce("text", F.col("kept").cast("string")))
    cleaned_row = F.col("row").withField("text", text).alias("row")
    return _deduplicate_spans(docs, config).select(cleaned_row).select("row.*")


def _deduplicate_spans(docs: DataFrame, config: SuffixDedupConfig) -> DataFrame:
    """Return the ``_DEDUP_RESULT_SCHEMA`` columns plus ``row``, whose ``text`` is a not-null flag."""
    row = as_row_struct(docs).withField("text", F.col("text").isNotNull()).alias("row")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(shards.MAX_DOC_ID)).alias(
        "doc_id"
    )
    input_df = docs.select(row, doc_id, null_to_empty().cast("binary").alias("text"))
    blocks = Blocks.of(input_df, config.sizing)
    width = config.min_bytes
    # Splitting into single windows inflates the data, so it only pays off when each block has
    # several copies to deduplicate.
    hot_threshold = max(config.hot_pieces, 4 * blocks.count)
    spill_dir = config.spill_dir or _get_local_work_dir(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shards.search_shard(
            batches, width, SpillAllocator(spill_dir, config.sort_memory)
        )

    messages = blocks.map_with_counts(
        lambda block: split_into_chunks(block["text"], width),
        partial(
            _send_chunks_to_shards, width=width, relay=blocks.relay, hot=hot_threshold
        ),
        from_arrow_schema(shards.MESSAGE_SCHEMA),
    )
    replies = blocks.relay.ask(messages, shards.pass_on, search, shards.pass_back)
    schema = from_arrow_schema(_DEDUP_RESULT_SCHEMA).add(input_df.schema["row"])
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return blocks.map_with(
        replies,
        lambda *tables: _remove_block_duplicates(*tables, width).cast(arrow_schema),
        schema,
    )


def _get_local_work_dir(spark: SparkSession) -> str | None:
    uri = urlparse(
        storage.get_qualified_uri(
            spark, storage.create_work_folder(spark, "suffix_sort")
        )
    )
    return unquote(uri.path) if uri.scheme == "file" else None


class _Layout(NamedTuple):
    """Metadata for mapping shard results back to byte offsets in a block.

    ``steps`` holds the delta-encoded start offsets of the block's candidate chunks, and ``windows``
    their window counts. The chunks are deduplicated (mapped by ``piece_source``), split into
    ``parts``, and deduplicated again (mapped by ``part_source``).
    """

    steps: np.ndarray
    windows: np.ndarray
    piece_source: np.ndarray
    parts: np.ndarray
    part_source: np.ndarray

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *(values.astype(np.int32) for values in self))
        return zstandard.compress(buffer.getvalue(), 1)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "_Layout":
        return cls(*np.load(io.BytesIO(zstandard.decompress(payload))).values())

    def repeated_windows(self, results: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of the windows that also occur in an earlier document."""
        part_masks = shards.expand_results(results, self.part_source)
        part_masks[np.repeat(self.parts > 1, self.parts)] &= 1
        chunk_masks = np.bincount(
            ragged.segment_ids(self.parts),
            part_masks << ragged.concat_ranges(0, self.parts),
        )
        masks = shards.expand_results(chunk_masks.astype("<u4"), self.piece_source)
        masks &= shards.ALL_WINDOWS_MASK >> (MAX_CHUNK_WINDOWS - self.windows).astype(
            np.uint32
        )
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        return (
            np.cumsum(self.steps)[set_bits // MAX_CHUNK_WINDOWS]
            + set_bits % MAX_CHUNK_WINDOWS
        )


def _send_chunks_to_shards(
    block: pa.Table,
    found: AnchoredChunks,
    anchored: np.ndarray,
    width: int,
    relay: Relay,
    hot: int,
) -> pa.Table:
    candidates = np.flatnonzero(anchored > 1)
    anchors, starts, window_counts, rows = (values[candidates] for values in found)
    metadata = np.ones(len(candidates), shards.CHUNK_METADATA_DTYPE)
    metadata["size"] = window_counts + width - 1
    metadata["doc_id"] = block["doc_id"].to_numpy()[rows]
    metadata["anchored"] = np.minimum(anchored[candidates], hot + 1)
    metadata["shard"] = anchors % relay.buckets
    chunks = shards.deduplicate_chunks(
        _extract_substrings(ragged.unpack(block["text"])[0], starts, metadata["size"]),
        metadata,
    )
    part_counts, parts = _split_hot_chunks(chunks, width, relay.buckets, hot)

    block_id = block["block"][0].as_py()
    layout = _Layout(
        np.diff(starts, prepend=0),
        window_counts,
        chunks.source,
        part_counts,
        parts.source,
    )
    layout_message = shards.build_passthrough_message(
        relay, block_id, layout.to_bytes()
    )
    return pa.concat_tables([shards.post(relay, block_id, 0, parts), layout_message])


def _split_hot_chunks(
    chunks: shards.DistinctChunks, width: int, shard_count: int, hot: int
) -> tuple[np.ndarray, shards.DistinctChunks]:
    """Split hot chunks into single windows. Return each chunk's part count and the distinct parts."""
    part_counts = np.where(
        chunks.facts["anchored"] > hot, chunks.facts["size"] - width + 1, 1
    )
    metadata = np.repeat(chunks.facts, part_counts)
    # Identical windows become identical chunks, which can be deduplicated without a suffix sort.
    is_hot = metadata["anchored"] > hot
    (
        metadata["size"][is_hot],
        metadata["copies"][is_hot],
        metadata["anchored"][is_hot],
    ) = (width, 0, 0)
    data, offsets = ragged.unpack(chunks.texts)
    texts = _extract_substrings(
        data, ragged.concat_ranges(offsets[:-1], part_counts), metadata["size"]
    )
    hashes = map(
        xxhash.xxh3_64_intdigest, texts.filter(is_hot).to_numpy(zero_copy_only=False)
    )
    metadata["shard"][is_hot] = np.fromiter(hashes, np.uint64) % shard_count
    return part_counts, shards.deduplicate_chunks(texts, metadata)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(max_size, np.uint8)), max_size)[
        starts
    ]
    mask = np.arange(max_size, dtype=sizes.dtype) < sizes[:, None]
    return ragged.pack(rows[mask], ragged.lengths_to_offsets(sizes))


def _remove_block_duplicates(
    block: pa.Table, replies: pa.Table, width: int
) -> pa.Table:
    """Remove duplicate windows from a block. ``text`` is null for unchanged documents."""
    (layout_bytes,) = replies.filter(replies["target"].is_null())["answers"].to_pylist()
    window_starts = _Layout.from_bytes(layout_bytes).repeated_windows(
        unpack_replies(replies.drop_null(), np.uint32)
    )
    _, doc_offsets = ragged.unpack(block["text"])
    # A span ends at a gap between windows or at the end of a document.
    is_boundary = (
        np.diff(window_starts, prepend=-width - 1, append=doc_offsets[-1] + width)
        > width
    )
    is_boundary[np.searchsorted(window_starts, doc_offsets)] = True
    span_offsets = np.searchsorted(window_starts[is_boundary[:-1]], doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    starts = window_starts[is_boundary[:-1]] - doc_starts
    ends = window_starts[is_boundary[1:]] + width - doc_starts

    kept_bytes = block["text"].to_pylist()
    texts = [None] * len(block)
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        segments = [
            kept_bytes[row][a:b]
            for a, b in zip([0, *ends[row_spans]], [*starts[row_spans], None])
        ]
        kept_bytes[row] = b"".join(segments)
        texts[row] = "".join(segment.decode(errors="ignore") for segment in segments)
    spans = pa.StructArray.from_arrays([starts, ends], type=_SPAN_TYPE)
    result = pa.table(
        [
            np.diff(doc_offsets),
            pa.ListArray.from_arrays(span_offsets, spans),
            kept_bytes,
            texts,
        ],
        _DEDUP_RESULT_SCHEMA,
    )
    return result.append_column("row", block["row"])
