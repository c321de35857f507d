"""Character classification and word tokenization on the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from scoreloom.llm import ragged

LETTER, NUMBER, SYMBOL, SPACE = range(4)

_STEM_LENGTHS = np.arange(4, 9)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [LETTER, NUMBER, SPACE], SYMBOL).astype(np.uint8)


_SINGLE_BYTE_CLASSES = _classify_characters(pa.array(map(chr, range(256))))
# Arrow treats these four separator control characters as whitespace; Unicode does not.
_SINGLE_BYTE_CLASSES[0x1C:0x20] = SYMBOL


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of its character. The input must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(_SINGLE_BYTE_CLASSES.tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = ragged.pack(data[non_ascii], char_offsets).view(pa.string())
    classes[non_ascii] = np.repeat(
        _classify_characters(characters), np.diff(char_offsets)
    )
    return classes


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, with_symbols: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word, and the offsets of each text's words.

    Words are split on whitespace, and also on punctuation unless ``with_symbols`` is true.
    """
    words, text_offsets = _words(texts, with_symbols)
    return _hash_words(words.dictionary)[words.indices.to_numpy()], text_offsets


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes, the offsets of each word's terms, and the offsets of each text's words.

    A word's terms are the word itself followed by its stems: its proper prefixes of four to eight
    bytes. This lets inflected forms of a word share a term.
    """
    words, text_offsets = _words(texts, with_symbols=False)
    data, word_offsets = ragged.unpack(words.dictionary)
    prefixes = sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)[
        word_offsets[:-1]
    ].view("<u8")
    stems = ragged.splitmix64(prefixes << (64 - 8 * _STEM_LENGTHS).astype(np.uint64))
    terms = np.column_stack([_hash_words(words.dictionary), stems])
    word_ids = words.indices.to_numpy().astype(np.int64)
    counts = 1 + np.searchsorted(_STEM_LENGTHS, np.diff(word_offsets))[word_ids]
    hashes = terms.ravel()[ragged.concat_ranges(word_ids * terms.shape[1], counts)]
    return hashes, ragged.lengths_to_offsets(counts), text_offsets


def _words(
    texts: pa.Array | pa.ChunkedArray, with_symbols: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, text_offsets = ragged.unpack(pc.utf8_lower(texts))
    in_word = classify_bytes(data) <= (SYMBOL if with_symbols else NUMBER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    is_word = in_word[split_offsets[:-1]]
    words = ragged.pack(data, split_offsets).filter(is_word).dictionary_encode()
    return words, np.searchsorted(split_offsets[:-1][is_word], text_offsets)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
