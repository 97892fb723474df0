"""Vectorized 64-bit hashing of words and word n-grams, computed on the UTF-8 bytes of a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from ridegain.llm.ragged import lengths_to_offsets, concat_ranges

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class; 0 is whitespace.
WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    WHITESPACE_BYTE_CLASSES[byte] + (chr(byte) in string.punctuation)
    for byte in range(256)
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN, FIRST_FACTOR, SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_FACTOR
    values = (values ^ (values >> np.uint64(27))) * SECOND_FACTOR
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in order, and the word count per text (0 for null)."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    is_word = classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    return _hash_slices(data, starts, ends), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and the n-gram count per text. A text with 1 to `n` words yields one n-gram."""
    starts = lengths_to_offsets(np.maximum(word_counts, n))
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    combined = padded[:-n].copy()
    for shift in range(1, n):
        combined *= GOLDEN
        combined += padded[shift : shift - n]
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - n + 1, 1), 0)
    return mix64(combined[concat_ranges(starts[:-1], ngram_counts)]), ngram_counts


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice by summing the hashes of its 8-byte chunks, each salted with its distance from the slice end."""
    chunk_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = concat_ranges(starts, chunk_counts, step=8)
    remaining = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(remaining, 8)
    hashes = mix64((chunk_view[chunk_offsets] << excess_bits) + remaining * GOLDEN)
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])
