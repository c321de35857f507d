"""Token counting with vectorized byte pair encoding (BPE), without a shuffle.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges
the lowest-ranked pair of every pre-token at once and drops the pre-tokens with no mergeable pair
left. The symbols that remain after all merges are the tokens.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from scoreloom.llm import ragged
from scoreloom.llm.corpus import batch_udf, to_valid_utf8
from scoreloom.llm.vocabulary import Vocabulary

_SLICE_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.uint32).max


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full text. Null or empty text has zero tokens."""

    @batch_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = VectorizedBpeMerger(vocabulary)
        yield from map(merger.count_texts, ragged.slice_batches(batches, _SLICE_BYTES))

    return count_tokens(to_valid_utf8(text))


class VectorizedBpeMerger:
    """Applies BPE merges using a hash index of the merge table, built once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        self._added = pa.array(list(vocabulary.added), pa.binary())

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, indices, text_offsets = self._vocabulary.pre_tokens(texts)
        counts = self._surviving_symbols(pre_tokens)
        counts[pc.is_in(pre_tokens, self._added).to_numpy(zero_copy_only=False)] = 1
        return pa.array(
            np.diff(ragged.lengths_to_offsets(counts[indices])[text_offsets])
        )

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = ragged.unpack(pre_tokens)
        counts = np.diff(offsets)
        symbols = self._vocabulary.byte_tokens[data]
        segment_ids = ragged.segment_ids(counts)
        # ranks[i] is the rank of the pair that starts at i. Only stale ranks are looked up.
        ranks = np.empty(len(data), np.uint32)
        stale = np.ones(len(data), bool)
        while len(symbols):
            positions = np.flatnonzero(
                stale[:-1] & (segment_ids[:-1] == segment_ids[1:])
            )
            ranks[stale] = _NO_MERGE
            pair_ranks = self._pairs.get_indexer(
                _pack_pair_keys(symbols[positions], symbols[positions + 1])
            )
            ranks[positions] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)

            starts, lengths = ragged.runs(segment_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions] = self._merged[ranks[positions]]
            np.subtract.at(counts, segment_ids[positions], 1)

            stale = np.zeros(len(symbols), bool)
            stale[positions] = stale[positions - 1] = True
            is_active[positions + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            segment_ids = segment_ids[active_idx]
            ranks = ranks[active_idx]
            stale = stale[active_idx]
        return counts


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in runs of a repeated symbol such as ``aaaa``."""
    _, lengths = ragged.runs(positions - np.arange(len(positions)))
    return (
        positions
        if len(lengths) == len(positions)
        else positions[ragged.concat_ranges(0, lengths) % 2 == 0]
    )
