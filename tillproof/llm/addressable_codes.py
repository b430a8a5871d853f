"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of those that have one, and so on. Each level has a bitmap of
continuation bits, and the number of set bits before a value is its position in the next level. A
rank directory provides that count in constant time. Values are first replaced by their frequency
rank, so that common values get short codes.

The method is from Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length
codes" (2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_BLOCK = 8
# One continuation bit, plus the amortised cost of one rank directory word per block.
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_BLOCK


@dataclass(frozen=True)
class Level:
    """``count`` packed chunks of ``width`` bits, none crossing a word boundary. The last level has no continuation bits."""

    width: int
    count: int
    chunks: np.ndarray
    marks: np.ndarray
    marks_before_block: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, width: int, has_next: np.ndarray) -> Level:
        """Build a level by bit-packing the lowest ``width`` bits of each value."""
        chunks_per_word = 64 // width
        lanes = _pad_to_multiple(values & (2**width - 1), chunks_per_word).reshape(
            -1, chunks_per_word
        )
        chunks = np.zeros(len(lanes), WORD_DTYPE)
        for lane in range(chunks_per_word):
            chunks |= lanes[:, lane].astype(WORD_DTYPE) << (lane * width)
        bitmap = np.packbits(
            _pad_to_multiple(has_next, 64 * _WORDS_PER_BLOCK), bitorder="little"
        ).view(WORD_DTYPE)
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _WORDS_PER_BLOCK)
            .sum(axis=1, dtype=WORD_DTYPE)
        )
        return cls(
            width,
            len(values),
            chunks,
            bitmap,
            np.cumsum(block_popcounts) - block_popcounts,
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        word, lane = np.divmod(positions, 64 // self.width)
        return (self.chunks[word] >> (lane * self.width).astype(WORD_DTYPE)) & (
            2**self.width - 1
        )

    def marked_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.marks[positions // 64] >> (positions % 64).astype(WORD_DTYPE)
        ) & 1 == 1

    def marks_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position, using one rank directory entry and at most one block's popcount."""
        block, bit_offset = np.divmod(positions, 64 * _WORDS_PER_BLOCK)
        words = self.marks.reshape(-1, _WORDS_PER_BLOCK)[block]
        bits_before = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(WORD_DTYPE)
        masked_words = np.where(
            bits_before == 64, words, words & ((1 << (bits_before % 64)) - 1)
        )
        return (
            self.marks_before_block[block]
            + np.bitwise_count(masked_words).sum(axis=1, dtype=WORD_DTYPE)
        ).astype(np.int64)

    def all_chunks(self) -> np.ndarray:
        lanes = np.empty((len(self.chunks), 64 // self.width), np.uint32)
        for lane in range(lanes.shape[1]):
            lanes[:, lane] = (self.chunks >> (lane * self.width)) & (2**self.width - 1)
        return lanes.ravel()[: self.count]

    def marked_positions(self) -> np.ndarray:
        return np.flatnonzero(
            np.unpackbits(self.marks.view(np.uint8), bitorder="little").view(bool)
        )


@dataclass(frozen=True)
class AddressableCodes:
    """A DAC-encoded sequence of token ids. ``symbols`` lists the distinct ids by descending frequency."""

    symbols: np.ndarray
    levels: Sequence[Level]

    @classmethod
    def encode(cls, token_ids: np.ndarray) -> AddressableCodes:
        counts = np.bincount(token_ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ranks = np.zeros(len(counts), np.uint32)
        ranks[symbols] = np.arange(len(symbols))
        *inner_widths, last_width = find_optimal_widths(counts[symbols])
        values, levels = ranks[token_ids], []
        for width in inner_widths:
            has_next = values >= 2**width
            levels.append(Level.build(values, width, has_next))
            values = values[np.flatnonzero(has_next)] >> width
        return cls(
            symbols.astype("<u4"),
            [*levels, Level.build(values, last_width, np.empty(0, bool))],
        )

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Decode only the token ids at the given positions. Each lookup costs a few word reads per level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"positions must lie in 0 .. {len(self) - 1}")
        ranks = np.zeros(len(positions), WORD_DTYPE)
        active_indices = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            ranks[active_indices] |= level.chunks_at(positions) << shift
            if level is not self.levels[-1]:
                has_next = level.marked_at(positions)
                active_indices = active_indices[has_next]
                positions = level.marks_before(positions[has_next])
                shift += level.width
        return self.symbols[ranks]

    def decode(self) -> np.ndarray:
        """Decode all token ids without using the rank directory."""
        ranks = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits, ranks = ranks, level.all_chunks()
            ranks[level.marked_positions()] |= high_bits << level.width
        return self.symbols[ranks]


def find_optimal_widths(counts: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise encoded size, given that value ``v`` occurs ``counts[v]`` times."""
    num_bits = max(len(counts) - 1, 1).bit_length()
    best_by_start_bit = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        num_values = int(counts[2**low if low else 0 :].sum())
        candidates = []
        for high in range(low + 1, num_bits + 1):
            bits_per_value = 64 / (64 // (high - low)) + (
                _BITS_PER_FLAG if high < num_bits else 0
            )
            size, widths = best_by_start_bit[high]
            candidates.append(
                (num_values * bits_per_value + size, [high - low, *widths])
            )
        best_by_start_bit[low] = min(candidates)
    return best_by_start_bit[0][1]


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.concatenate((values, np.zeros(-len(values) % multiple, values.dtype)))
