"""Byte-level BPE encoding by backtracking and decoding by offset lookup, both without a shuffle.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens (Berglund and van der Merwe,
2023). The encoder therefore never applies merges. It greedily takes the longest token compatible
with the previous one and backtracks when there is none. Each prefix has only one valid encoding,
so no position is entered twice and encoding runs in linear time.
"""

import math
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import column
from scoreloom.llm import ragged
from scoreloom.llm.corpus import batch_udf, to_valid_utf8
from scoreloom.llm.vocabulary import Vocabulary

_SLICE_BYTES = 2 << 20
_SLICE_TOKENS = 1 << 15
_MAX_CACHED_PAIRS = 1 << 19
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_BYTES = 64


def encode(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids without adding special tokens. Null is treated as empty."""

    @batch_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BacktrackingEncoder(vocabulary)
        yield from map(
            encoder.encode_texts, ragged.slice_batches(batches, _SLICE_BYTES)
        )

    return bpe_encode(to_valid_utf8(text))


def decode(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including added tokens.

    A null array is treated as empty, null and unknown ids are skipped, and an incomplete UTF-8
    sequence becomes U+FFFD.
    """

    @batch_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in ragged.slice_batches(batches, _SLICE_TOKENS):
            yield _decode_token_lists(token_lists, vocabulary)

    return bpe_decode(F.coalesce(column(token_ids), F.array()))


def _decode_token_lists(token_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    token_ids = token_lists.flatten().fill_null(-1).to_numpy()
    in_vocab = (token_ids >= 0) & (token_ids < len(vocabulary.offsets) - 1)
    starts = vocabulary.offsets[token_ids * in_vocab]
    lengths = vocabulary.offsets[(token_ids + 1) * in_vocab] - starts
    data = vocabulary.content[ragged.concat_ranges(starts, lengths)]
    text_offsets = ragged.lengths_to_offsets(lengths)[
        ragged.lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    texts = ragged.pack(data, text_offsets).to_numpy(zero_copy_only=False)
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _BoundedCache(dict):
    """A memoization cache that computes values on a miss and clears itself when full."""

    def __init__(self, compute_fn: Callable, capacity: int):
        self._function = compute_fn
        self._capacity = capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value


class BacktrackingEncoder:
    """Per-task encoder with an Aho-Corasick automaton and bounded pair and pre-token caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._sizes = np.diff(vocabulary.offsets).tolist()
        self._parts = [(left, right) for left, right, _ in vocabulary.merges.tolist()]
        self._pair_rank = {pair: rank for rank, pair in enumerate(self._parts)}
        ranks = np.full(len(self._sizes), -1)
        ranks[vocabulary.merges[:, 2]] = np.arange(len(self._parts))
        self._rank = ranks.tolist()

        content = vocabulary.content.tobytes().decode("latin-1")
        offsets = vocabulary.offsets
        token_strings = {
            i: content[offsets[i] : offsets[i + 1]] for i in self._usable()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_string in token_strings.items():
            self._automaton.add_word(token_string, token)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_prefix(token_strings.get(i, "")) for i in range(len(ranks))
        ]
        self._compatible = _BoundedCache(
            lambda pair_key: self._stay_apart(*divmod(pair_key, len(self._sizes))),
            _MAX_CACHED_PAIRS,
        )
        self._encoded = _BoundedCache(self._encode_piece, _MAX_CACHED_PIECES)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        pieces, piece_idx, text_offsets = self._vocabulary.pre_tokens(texts)
        encoded_pieces = [
            (
                self._encoded[piece]
                if len(piece) <= _MAX_CACHED_PIECE_BYTES
                else self._encode_piece(piece)
            )
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        token_ids, piece_offsets = ragged.unpack(
            pa.array(encoded_pieces, pa.large_binary()), np.int32
        )
        lengths = np.diff(piece_offsets)[piece_idx]
        return pa.ListArray.from_arrays(
            ragged.lengths_to_offsets(lengths)[text_offsets],
            token_ids[ragged.concat_ranges(piece_offsets[piece_idx], lengths)],
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        added_token = self._vocabulary.added.get(piece)
        return array(
            "i", self._search(piece) if added_token is None else [added_token]
        ).tobytes()

    def _search(self, piece: bytes) -> list[int]:
        token_lengths = self._sizes
        prefix_tokens = self._shorter
        compatible = self._compatible
        # Matches are ordered by end position, so the longest match at each start is written last.
        longest_match = [0] * len(piece)
        for last_idx, token in self._automaton.iter(piece.decode("latin-1")):
            longest_match[last_idx + 1 - token_lengths[token]] = token

        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        vocab_size = len(token_lengths)
        while True:
            end = pos + token_lengths[token]
            if end not in dead_ends and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                if end == len(piece):
                    return tokens
                pos, token = end, longest_match[end]
                continue
            while (token := prefix_tokens[token]) is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= token_lengths[token]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Merges at the boundary are undone in reverse order. Two adjacent subtokens would have been
        merged if their merge has a lower rank than the one that consumed either of them.
        """
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._parts[left_rank][1]
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                rank_limit = right_rank + 1
                right = self._parts[right_rank][0]
            else:
                return True
        return False

    def _usable(self) -> set[int]:
        """Return the tokens that BPE can produce, which are those that encode to themselves."""
        reachable = set(self._vocabulary.byte_tokens.tolist())
        for rank, (left, right, token) in enumerate(self._vocabulary.merges.tolist()):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, rank)
            ):
                reachable.add(token)
        return reachable

    def _longest_prefix(self, token_string: str) -> int | None:
        for length in range(len(token_string) - 1, 0, -1):
            if token_string[:length] in self._automaton:
                return self._automaton.get(token_string[:length])
        return None
