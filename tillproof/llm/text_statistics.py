"""Language-independent, document-level features that distinguish prose from menus, spam and boilerplate."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillproof.llm.words import Words, sort_segments, span_hashes, window_hashes

# Byte classes whose relative frequencies are features. Any other byte is classed as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r\x0b\x0c",
    "line_feed": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "separator": b"|/\\",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_NAMES = (*_BYTE_CLASSES, "symbol")
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
)
_BYTE_CLASS_MASK = np.column_stack([_BYTE_CLASS_MASK, ~_BYTE_CLASS_MASK.any(axis=1)])
_IS_LETTER = np.array([bytes([byte]).isalpha() or byte >= 128 for byte in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".?\"'"))
_SHORT_LINE_WORDS = 3

FEATURES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASS_NAMES),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letter_first_share",
    "letter_last_share",
    "distinct_word_share",
    "distinct_word_triple_share",
    "words_per_line",
    "short_line_share",
    "sentence_line_share",
    "distinct_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    features = _byte_features(words) | _word_features(words) | _line_features(words)
    return np.column_stack([features[name] for name in FEATURES]).astype("<f4")


def _byte_features(words: Words) -> dict[str, np.ndarray]:
    spans = zip(words.text_offsets.tolist(), words.text_offsets[1:].tolist())
    histograms = np.array(
        [
            np.bincount(words.content[start : end - 1], minlength=256)
            for start, end in spans
        ]
    )
    class_counts = histograms.reshape(-1, 256).astype(float) @ _BYTE_CLASS_MASK
    shares = class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    return {
        f"{byte_class}_share": share
        for byte_class, share in zip(_BYTE_CLASS_NAMES, shares.T)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    offsets = words.offsets
    lengths = words.ends - words.starts
    hashes = words.hashes()
    # Pad each text with two zero hashes so that trigrams don't cross text boundaries.
    padded_hashes = np.insert(hashes, np.repeat(offsets[1:], 2), 0)
    trigrams = window_hashes(padded_hashes, 3)[padded_hashes != 0]
    return {
        "words": np.diff(offsets),
        "mean_word_length": _segment_means(lengths, offsets),
        "short_word_share": _segment_means(lengths <= 3, offsets),
        "long_word_share": _segment_means(lengths > 20, offsets),
        "letter_first_share": _segment_means(
            _IS_LETTER[words.content[words.starts]], offsets
        ),
        "letter_last_share": _segment_means(
            _IS_LETTER[words.content[words.ends - 1]], offsets
        ),
        "distinct_word_share": _segment_means(sort_segments(hashes, offsets), offsets),
        "distinct_word_triple_share": _segment_means(
            sort_segments(trigrams, offsets), offsets
        ),
    }


def _line_features(words: Words) -> dict[str, np.ndarray]:
    """Compute line-level features, ignoring blank lines."""
    word_offsets = np.unique(
        np.concatenate(
            ([0], np.searchsorted(words.starts, np.flatnonzero(words.content == 10)))
        )
    )
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    offsets = np.searchsorted(starts, words.text_offsets)
    word_counts = np.diff(word_offsets)
    return {
        "words_per_line": _segment_means(word_counts, offsets),
        "short_line_share": _segment_means(word_counts <= _SHORT_LINE_WORDS, offsets),
        "sentence_line_share": _segment_means(
            _ENDS_SENTENCE[words.content[ends - 1]], offsets
        ),
        "distinct_line_share": _segment_means(
            sort_segments(span_hashes(words.content, starts, ends), offsets), offsets
        ),
    }


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    means = np.zeros(len(counts))
    non_empty = np.flatnonzero(counts)
    means[non_empty] = (
        np.add.reduceat(values, offsets[non_empty], dtype=np.int64) / counts[non_empty]
    )
    return means
