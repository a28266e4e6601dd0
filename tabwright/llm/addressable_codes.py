"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each id is split into chunks, low bits first. Level k stores the k-th chunk of every id that has one, plus a
continuation bitmap marking the ids with more chunks. An id's index in the next level is the number of set bits before
its own, which a rank directory provides in constant time. This allows random access without decoding adjacent ids.

A segment is a sequence of little-endian 64-bit words::

    MAGIC, number of levels, then the chunk width and chunk count of each level
    for each level:   the chunks, 64 // width per word
    unless last:      the bitmap in 512-bit blocks, each prefixed with one word counting the preceding set bits
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np

from tabwright.llm.word_cache import TOKEN_DTYPE

MAGIC = int.from_bytes(b"TOKDAC01", "little")

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    end: int


def encode_segment(ids: np.ndarray) -> bytes:
    """Encode ids using the chunk widths that minimize the encoded size."""
    ids = np.asarray(ids, TOKEN_DTYPE)
    widths = _best_widths(ids)
    header, body = [MAGIC, len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        body.append(_pack(ids & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = ids >= 1 << width
            body.append(_build_rank_bitmap(has_next_chunk))
            ids = ids.compress(has_next_chunk) >> width
    return np.concatenate([np.array(header, _WORD_DTYPE), *body]).tobytes()


class Segment:
    """Reader for an encoded segment that fetches only the required bytes via ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        magic, num_levels = self._words(0, 2).tolist()
        if magic != MAGIC:
            raise ValueError("Not a segment of directly addressable codes")
        self._levels, end = [], 2 + 2 * num_levels
        for level, (width, count) in enumerate(
            self._words(2, end).reshape(-1, 2).tolist(), 1
        ):
            bitmap_offset = end + -(-count // (64 // width))
            bitmap_words = (
                -(-count // _BLOCK_BITS) * (1 + _BLOCK_WORDS)
                if level < num_levels
                else 0
            )
            self._levels.append(
                _Level(width, count, end, bitmap_offset, bitmap_offset + bitmap_words)
            )
            end = bitmap_offset + bitmap_words

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        """Decode the id at index ``place``, reading at most one chunk word and one bitmap block per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            word_index, slot = divmod(place, 64 // level.width)
            chunks = int(
                self._words(
                    level.chunks_at + word_index, level.chunks_at + word_index + 1
                )[0]
            )
            value |= (chunks >> slot * level.width & (1 << level.width) - 1) << shift
            if level is self._levels[-1]:
                break
            block_index, bit = divmod(place, _BLOCK_BITS)
            block_offset = level.bitmap_at + block_index * (1 + _BLOCK_WORDS)
            words = self._words(block_offset, block_offset + 1 + _BLOCK_WORDS)
            bits = int.from_bytes(words[1:].tobytes(), "little")
            if not bits >> bit & 1:
                break
            place = int(words[0]) + (bits & (1 << bit) - 1).bit_count()
            shift = shift + level.width
        return value

    def all_ids(self) -> np.ndarray:
        """Decode all ids in order, for sequential scans."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack(
                self._words(level.chunks_at, level.bitmap_at), level.width
            )[: level.count]
            if high_bits is not None:
                bitmap = self._words(level.bitmap_at, level.end).reshape(
                    -1, 1 + _BLOCK_WORDS
                )[:, 1:]
                has_next_chunk = np.unpackbits(
                    bitmap.ravel().view(np.uint8), bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_next_chunk)] |= high_bits << level.width
            high_bits = values
        return high_bits

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._read(
                (stop - start) * _WORD_DTYPE.itemsize, start * _WORD_DTYPE.itemsize
            ),
            _WORD_DTYPE,
            stop - start,
        )


def _best_widths(ids: np.ndarray) -> tuple[int, ...]:
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << shift) for shift in range(1, max_bits)),
    ]

    @cache
    def find_best_split(shift: int) -> tuple[float, tuple[int, ...]]:
        """Return the size in bits and the chunk widths of the optimal levels above the lowest ``shift`` bits."""
        options = [
            (chunk_counts[shift] * 64 / (64 // (max_bits - shift)), (max_bits - shift,))
        ]
        for width in range(1, max_bits - shift):
            cost, widths = find_best_split(shift + width)
            options.append(
                (
                    chunk_counts[shift] * (64 / (64 // width) + 1 + 1 / _BLOCK_WORDS)
                    + cost,
                    (width, *widths),
                )
            )
        return min(options)

    return find_best_split(0)[1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    padded = np.zeros(
        (-(-len(chunks) // chunks_per_word), chunks_per_word), _WORD_DTYPE
    )
    padded.ravel()[: len(chunks)] = chunks
    return padded @ (1 << np.arange(chunks_per_word, dtype=_WORD_DTYPE) * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), TOKEN_DTYPE)
    for slot in range(chunks.shape[1]):
        chunks[:, slot] = words >> slot * width & (1 << width) - 1
    return chunks.ravel()


def _build_rank_bitmap(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(np.pad(bits, (0, -len(bits) % _BLOCK_BITS)), bitorder="little")
    blocks = packed.view(_WORD_DTYPE).reshape(-1, _BLOCK_WORDS)
    popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=_WORD_DTYPE)
    return np.column_stack([popcounts.cumsum() - popcounts, blocks]).ravel()
