"""Vectorised word splitting and 64-bit hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillproof.llm.batches import get_values_and_offsets

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are rare and are hashed individually.
_VECTORISED_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. ``content`` holds the UTF-8 texts, each followed by a line feed.

    Text ``i`` has the byte range ``text_offsets[i:i + 2]`` and the word range ``offsets[i:i + 2]``.
    """

    content: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        content, text_offsets = get_values_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        )
        is_whitespace = (content == 32) | ((content >= 9) & (content <= 13))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            content, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.content, self.starts, self.ends)


def span_hashes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte span in full. Short spans use a vectorised path that reads eight bytes at a time."""
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts

    def update_hash(
        state: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix_bits(
            state
            ^ (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
        )

    hashes = update_hash(lengths.astype(np.uint64) * _GOLDEN, starts, lengths)
    pending = np.flatnonzero((lengths > 8) & (lengths <= _VECTORISED_BYTES))
    for offset in range(8, _VECTORISED_BYTES, 8):
        pending = pending[lengths[pending] > offset]
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
    long_indices = np.flatnonzero(lengths > _VECTORISED_BYTES)
    view = memoryview(padded)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` values starting at each position, zero-padding past the end."""
    windows = hashes.copy()
    for step in range(1, window_size):
        windows *= _GOLDEN
        windows[:-step] += hashes[step:]
    return windows


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence within its segment."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]
