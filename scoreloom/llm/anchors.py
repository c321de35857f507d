"""Content-defined chunking of texts into overlapping chunks, so equal windows get equal anchors.

A *window* is any ``width`` consecutive bytes of one text. Its *anchor*, or minimizer, is the
minimum hash of its fixed-length substrings (Roberts et al., 2004). Adjacent windows with the same
anchor form a *chunk*.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm import ragged

MAX_CHUNK_WINDOWS = 32

_ANCHOR_POSITIONS = 26
_HASH_BATCH_SIZE = 1 << 15
_BYTE_HASHES = ragged.splitmix64(np.arange(1, 257, dtype=np.uint64))


class AnchoredChunks(NamedTuple):
    """Each chunk's anchor key, offset in the concatenated texts, window count and source row."""

    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    rows: np.ndarray


def split_into_chunks(texts: pa.ChunkedArray, width: int) -> AnchoredChunks:
    """Split the texts into chunks that together cover every window exactly once."""
    data, offsets = ragged.unpack(texts)
    run_starts, anchors = _find_anchor_runs(data, width)
    past_last_window = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([run_starts, offsets, past_last_window]))
    row_idx = np.searchsorted(offsets[:-1], split_points[:-1], "right") - 1
    window_counts = np.diff(split_points) * (
        split_points[:-1] < past_last_window[row_idx]
    )
    # An anchor run exceeds MAX_CHUNK_WINDOWS only in periodic text.
    chunks_per_run = -(-window_counts // MAX_CHUNK_WINDOWS)
    run_idx = ragged.segment_ids(chunks_per_run)
    offset_in_run = ragged.concat_ranges(0, chunks_per_run) * MAX_CHUNK_WINDOWS
    keys = ragged.splitmix64(
        anchors[np.searchsorted(run_starts, split_points[run_idx], "right") - 1]
    )
    window_counts = np.minimum(
        window_counts[run_idx] - offset_in_run, MAX_CHUNK_WINDOWS
    )
    return AnchoredChunks(
        keys, split_points[run_idx] + offset_in_run, window_counts, row_idx[run_idx]
    )


def _find_anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    num_positions = min(_ANCHOR_POSITIONS, width // 2 + 1)
    run_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        hashes = _BYTE_HASHES.take(data[start : start + _HASH_BATCH_SIZE + width - 1])
        hashes = _sliding_reduce(
            hashes,
            width - num_positions + 1,
            lambda a, b, step: a * (_BYTE_HASHES[step] | 1) + b,
        )
        min_hashes = _sliding_reduce(
            hashes, num_positions, lambda a, b, _: np.minimum(a, b)
        )
        first_idx, _ = ragged.runs(min_hashes)
        run_starts.append(start + first_idx)
        anchors.append(min_hashes[first_idx])
    first_idx, _ = ragged.runs(np.concatenate(anchors))
    return np.concatenate(run_starts)[first_idx], np.concatenate(anchors)[first_idx]


def _sliding_reduce(values: np.ndarray, width: int, combine_fn: Callable) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling, passing ``combine_fn`` the step index."""
    for step in range((width - 1).bit_length()):
        shift = min(1 << step, width - (1 << step))
        values = combine_fn(values[:-shift], values[shift:], step)
    return values
