"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash

from tabwright.llm.batches import lengths_to_offsets, to_byte_buffers

# Words up to this length are hashed in vectorized 8-byte chunks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte classes: 0 for whitespace, 2 for punctuation when it is split from words, and 1 for everything else.
_WORD_BYTE_CLASSES = bytes(chr(byte) not in string.whitespace for byte in range(256))
_WORD_PUNCT_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(_WORD_BYTE_CLASSES)
)


def word_hashes(
    texts: pa.Array, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and each text's offsets into them.

    With ``split_punctuation``, each run of ASCII punctuation is treated as a separate word.
    """
    data, text_offsets = to_byte_buffers(texts)
    padded = data.tobytes() + b" " * 8
    byte_classes = np.frombuffer(
        padded.translate(
            _WORD_PUNCT_BYTE_CLASSES if split_punctuation else _WORD_BYTE_CLASSES
        ),
        np.uint8,
    )
    is_boundary = np.append(True, byte_classes[1:] != byte_classes[:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[word_runs]
    return _hash_spans(
        padded, starts, boundaries[word_runs + 1] - starts
    ), starts.searchsorted(text_offsets)


def ngram_hashes(
    words: np.ndarray, text_offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text, and each text's offsets into them."""
    ngrams = words
    lengths = np.diff(text_offsets)
    is_within_text = np.ones(len(words), bool)
    for shift in range(1, n):
        ngrams = _mix64(ngrams[:-1]) + words[shift:]
        is_within_text[text_offsets[1:][lengths >= shift] - shift] = False
    return ngrams[is_within_text[: len(ngrams)]], lengths_to_offsets(
        np.maximum(lengths - n + 1, 0)
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = _mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        active_indices = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active_indices] - offset, 8)]
        )
        hashes[active_indices] = _mix64(hashes[active_indices]) + chunks
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return _mix64(hashes)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
