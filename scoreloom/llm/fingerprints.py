"""Document fingerprints by one-permutation MinHash, using built-in expressions without a shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin follows its own probe sequence, which is the same for
every text, and copies from the first non-empty bin (optimal densification; Shrivastava, 2017).
Only a few low-order bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind, column
from scoreloom.llm.corpus import null_to_empty

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints of ``bins`` values with ``bits`` bits each."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 32
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bits must be a power of two up to 16, and bins one from 32"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return the hex-encoded fingerprint of the full text's lowercased word shingles.

        A text shorter than one shingle is treated as a single shingle, so null, empty and blank
        texts share a fingerprint. The result depends only on the text.
        """
        return self._pack(
            bind(self._bin_minima(self._shingle_hashes(text)), self._densify)
        )

    def similarity(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1. Return null if either fingerprint is null.

        The estimate corrects for different minima whose stored bits match by chance.
        """

        def xor_words(word_idx: Column) -> Column:
            return _extract_word(left, word_idx).bitwiseXOR(
                _extract_word(right, word_idx)
            )

        def add_mismatched_bins(acc: Column, diff: Column) -> Column:
            for step in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(F.shiftright(diff, 1 << step))
            lowest_bit_mask = sum(
                1 << offset for offset in range(0, _WORD_BITS, self.bits)
            )
            return acc + F.bit_count(diff.bitwiseAND(lowest_bit_mask))

        word_diffs = F.transform(self._words(), xor_words)
        mismatch_count = F.aggregate(word_diffs, F.lit(0), add_mismatched_bins)
        estimate = 1 - mismatch_count / (self.bins * (1 - 0.5**self.bits))
        return bind(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, text: str | Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return _non_negative_hash(
                    *[F.get(word_hashes, start + i) for i in range(self.shingle_words)]
                )

            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

        words = F.array_remove(F.split(F.lower(null_to_empty(text)), r"(?U)\s+"), "")
        return bind(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftright(hash_value, 64 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if it is empty, up to the last non-empty bin."""

        def bin_delta(sorted_hashes: Column, idx: Column) -> Column:
            previous_bin = F.coalesce(
                self._bin(F.get(sorted_hashes, idx - 1)), F.lit(-1)
            )
            return self._bin(sorted_hashes[idx]) - previous_bin

        def keep_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes, lambda _, idx: bin_delta(sorted_hashes, idx) > 0
            )

        def pad_empty_bins(minima: Column) -> Column:
            def prepend_nulls(min_hash: Column, idx: Column) -> Column:
                padding = F.array_repeat(
                    F.lit(None).cast("long"), bin_delta(minima, idx) - 1
                )
                return F.concat(padding, F.array(min_hash))

            return F.flatten(F.transform(minima, prepend_nulls))

        return bind(bind(F.sort_array(hashes), keep_first_per_bin), pad_empty_bins)

    def _densify(self, minima: Column) -> Column:
        def fill_bin(bin_idx: Column) -> Column:
            probes = [
                self._bin(_non_negative_hash(bin_idx, F.lit(-i - 1)))
                for i in range(_DIRECT_PROBES)
            ]
            # Fallback probes visit bins in order of these hashes, so the minimum is the first hit.
            fallback_probes = F.transform(
                F.array_compact(minima),
                lambda min_hash: F.struct(
                    F.xxhash64(bin_idx, self._bin(min_hash)), min_hash.alias("least")
                ),
            )
            donor_hash = F.coalesce(
                *[F.get(minima, probe) for probe in probes],
                F.array_min(fallback_probes)["least"]
            )
            # Rehash per bin so that bins sharing a donor do not have correlated chance matches.
            return F.coalesce(F.get(minima, bin_idx), F.xxhash64(bin_idx, donor_hash))

        return F.transform(F.sequence(F.lit(0), F.lit(self.bins - 1)), fill_bin)

    def _words(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))

    def _pack(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        value_mask = (1 << self.bits) - 1

        def encode_word(signature: Column, word_idx: Column) -> Column:
            packed = F.aggregate(
                F.slice(signature, word_idx * bins_per_word + 1, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, self.bits)
                + value.bitwiseAND(value_mask),
            )
            return F.lpad(F.hex(packed), _WORD_DIGITS, "0")

        hex_words = bind(
            values,
            lambda signature: F.transform(
                self._words(), lambda idx: encode_word(signature, idx)
            ),
        )
        return F.lower(F.array_join(hex_words, ""))


def _non_negative_hash(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 1)


def _extract_word(fingerprint: str | Column, word_idx: Column) -> Column:
    hex_digits = F.substring(
        column(fingerprint), word_idx * _WORD_DIGITS + 1, _WORD_DIGITS
    )
    return F.conv(hex_digits, 16, 10).cast("long")
