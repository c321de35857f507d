"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from scoreloom.llm import ragged
from scoreloom.llm.words import SPACE, classify_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary stored as flat arrays.

    The bytes of token ``i`` are ``content[offsets[i]:offsets[i + 1]]``. ``byte_tokens`` maps each
    byte to its token ID. Row ``r`` of ``merges`` holds the left, right and merged token IDs of the
    merge with rank ``r``. ``added`` tokens are never merged or split, and are matched wherever
    they occur in a text.
    """

    content: np.ndarray
    offsets: np.ndarray
    byte_tokens: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        r"""Split texts into dictionary-encoded pre-tokens, the units within which merges apply.

        Returns the distinct pre-tokens, the dictionary indices, and each text's offset into those
        indices. Text between added tokens is split according to the byte-level pattern:
        ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
        """
        data, text_offsets = ragged.unpack(texts)
        added_spans = self._find_added(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True
        is_start = _find_class_boundaries(data, is_hard_boundary)
        _split_contractions(data, is_hard_boundary, is_start)
        is_start[
            ragged.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        split_offsets = np.flatnonzero(is_start)
        encoded = ragged.pack(data, split_offsets).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, text_offsets),
        )

    def _find_added(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        text_spans = (
            zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
            if self.added
            else ()
        )
        spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data.data, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _find_class_boundaries(
    data: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    classes = classify_bytes(data)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # Split a whitespace run before its last character (up to three bytes) if other text follows.
    is_space = classes == SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1])
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    is_start[last_space] = True
    return is_start


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for i, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + i] == byte) & ~is_hard_boundary[matches + i]
            ]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The vocabulary (about 1.5 MB for 50,000 tokens) is shipped to executors with their tasks. The
    file's truncation and padding settings are ignored.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = json.loads(file.read_bytes())
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    ids = tokenizer["model"]["vocab"]
    raw_merges = tokenizer["model"]["merges"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    if (np.diff(merges[:, 2]) <= 0).any() or (merges[:, :2] >= merges[:, 2:]).any():
        raise ValueError(
            f"{file} has a merge that does not make a new token from earlier ones"
        )

    alphabet = _byte_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    added = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    id_to_bytes = {token_id: token for token, token_id in added.items()}
    id_to_bytes |= {
        i: bytes(map(char_to_byte.get, token))
        for token, i in ids.items()
        if i not in id_to_bytes
    }
    tokens = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )
    byte_tokens = np.array([ids[char] for char in alphabet], np.int32)
    return Vocabulary(*ragged.unpack(tokens), byte_tokens, merges, added)


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used in tokenizer files.

    Visible Latin-1 characters map to themselves, and other bytes to code points from U+0100 up.
    """
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
