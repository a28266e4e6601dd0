"""Encode each distinct word once and build each text's encoding from the cached token ids.

Subword tokenizers pre-tokenize text with a pattern and never merge across the resulting boundaries. This module
splits only where the common patterns always do: before the last whitespace character preceding a visible character,
and between an ASCII letter and ASCII punctuation. The result is therefore identical to encoding the full text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.batches import to_binary_array, to_byte_buffers

TOKEN_DTYPE = np.dtype("<u4")

CACHE_BYTES = 12 * 2**20

_VISIBLE, _LETTER, _PUNCTUATION, _BLANK, _UNSURE = range(5)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class WordCache:
    """Caches up to ``capacity`` bytes of words. ``encode_words`` must return one binary value of token ids per word."""

    def __init__(
        self, encode_words: Callable[[list[str]], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, text_offsets = to_byte_buffers(texts)
        word_offsets = _word_bounds(data, text_offsets)
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, to_binary_array(data, word_offsets)])
        )
        uncached_words = (
            dict_encoded.dictionary[num_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        self._remember(dict_encoded.dictionary, ids)
        id_bytes, id_offsets = to_byte_buffers(
            ids.take(dict_encoded.indices[num_cached:])
        )
        return to_binary_array(
            id_bytes, id_offsets[word_offsets.searchsorted(text_offsets)]
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Update the cache. On overflow, evict the newest words down to half capacity, as common words appear early."""
        end_offsets = to_byte_buffers(words)[1][1:]
        num_retained = (
            end_offsets.searchsorted(self._capacity // 2)
            if len(end_offsets) and end_offsets[-1] > self._capacity
            else len(words)
        )
        self._words, self._ids = words[:num_retained], ids[:num_retained]


def _build_byte_classes() -> bytes:
    byte_classes = np.full(256, _VISIBLE, np.uint8)
    byte_classes[[*range(0x20), *_WHITESPACE_LEAD_BYTES]] = _UNSURE
    byte_classes[list(string.ascii_letters.encode())] = _LETTER
    byte_classes[list(string.punctuation.encode())] = _PUNCTUATION
    byte_classes[list(b" \t\n\r")] = _BLANK
    return byte_classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] < _BLANK)
    # Do not split on a text's trailing whitespace, since the following byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
