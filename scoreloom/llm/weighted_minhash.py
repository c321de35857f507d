"""TF-IDF shingle vectors and weighted MinHash LSH bands for a batch of documents.

Improved consistent weighted sampling (Ioffe, 2010) samples a shingle and a quantized weight, so
that two vectors produce the same sample with probability equal to their weighted Jaccard
similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scoreloom.llm import ragged
from scoreloom.llm.words import word_hashes

_SHINGLE_BATCH_SIZE = 512
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NUM_VARIATES = 5


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, with their term frequencies."""

    keys: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercased words. A shorter text yields one shingle."""
        words, offsets = word_hashes(texts, with_symbols=True)
        lengths = np.diff(offsets)
        padded_lengths = np.maximum(lengths, width)
        padded_offsets = ragged.lengths_to_offsets(padded_lengths)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[ragged.concat_ranges(padded_offsets[:-1], lengths)] = words
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(width):
            hashes = hashes * _GOLDEN_RATIO + padded[i : i + len(hashes)]

        counts = padded_lengths - width + 1
        hashes = ragged.splitmix64(
            hashes[ragged.concat_ranges(padded_offsets[:-1], counts)]
        )
        offsets = ragged.lengths_to_offsets(counts)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        run_starts, term_freqs = ragged.runs(hashes, ragged.segment_ids(counts))
        return cls(hashes[run_starts], term_freqs, np.searchsorted(run_starts, offsets))

    def tf_idf(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Compute ``(1 + ln tf) * (1 + ln(N / df))`` from each shingle's document frequency."""
        idf = 1 + np.log(num_docs / np.minimum(doc_freqs, num_docs))
        return ((1 + np.log(self.repeats)) * idf).astype(np.float32)


def weight_quantile(weights: np.ndarray, fraction: float) -> np.float32:
    """Return the maximum weight among the lowest-weighted ``fraction`` of a document's shingles.

    If a near-duplicate retains this fraction of the original, its edited shingles cannot inflate
    the quantile, however rare they are.
    """
    index = math.ceil(fraction * len(weights)) - 1
    return np.partition(weights, index)[index]


class WeightedSampler:
    """Draws ``bands * rows`` samples, with variates seeded only by shingle and sample index."""

    def __init__(self, bands: int, rows: int):
        self._bands = bands
        self._samples = np.arange(bands * rows)
        seeds = (
            np.arange(1, _NUM_VARIATES * bands * rows + 1, dtype=np.uint64)
            * _GOLDEN_RATIO
        )
        self._salts = ragged.splitmix64(seeds).reshape(_NUM_VARIATES, -1, 1)
        self._multipliers = (self._salts >> 32).astype(np.uint32) | 1

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: a hash of each sample's shingle and quantized weight."""
        min_cost = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            costs, levels = self._draw(shingles[batch], weights[batch])
            min_idx = costs.argmin(axis=1)
            cost = costs[self._samples, min_idx]
            level = levels[self._samples, min_idx]
            sample = (
                shingles[batch][min_idx]
                + level.astype(np.int64).view(np.uint64) * _GOLDEN_RATIO
            )
            signature = np.where(cost < min_cost, sample, signature)
            min_cost = np.minimum(cost, min_cost)
        return ragged.splitmix64(signature ^ self._salts[0, :, 0])

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two vectors share a key if all the band's samples match."""
        return (
            self.samples(shingles, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    def _draw(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``ln a`` and ``t`` from Ioffe (2010) for each sample and shingle."""
        seeds = (ragged.splitmix64(shingles ^ self._salts[:, :1]) >> 32).astype(
            np.uint32
        )
        # Odd multiples of 2 ** -24 are exact in single precision, and never 0 or 1.
        bits = seeds * self._multipliers
        bits >>= 8
        bits |= 1
        uniform = np.multiply(bits.view(np.int32), 2.0**-24, dtype=np.float32)
        r, c = -np.log(uniform[0:2] * uniform[2:4])
        beta = uniform[4]
        levels = np.floor(np.log(weights) / r + beta)
        return np.log(c) - r * (levels - beta + 1), levels
