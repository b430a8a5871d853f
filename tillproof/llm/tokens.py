"""Document tokenisation using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillproof.llm.batches import (
    split_batches,
    concatenate_ranges,
    lengths_to_offsets,
    release_freed_memory,
)

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2**19
_REMEMBERED_BYTES = 6 * 2**20
_WORDS_PER_CALL = 256
# Letters that normalisation leaves unchanged, apart from lower-casing A-Z.
_PLAIN_LETTERS = string.ascii_letters + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_CLOSING_MARKS = '.,;:!?)"#$%&*'
_SPACING_PROBE = " It's  a\ttest,\r\nof 12 3 spaces . É \u0301x\x0b\x0cend "

# Variable-length lists of token ids, stored as (flattened values, boundary offsets).
_RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenises full texts without adding special tokens, then appends ``end_id`` to each."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> DocumentEncoder:
        """Broadcast a vocabulary from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver reads the file."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode ``doc_id``/``text`` rows into batches of (doc ids, flattened token ids, tokens per document)."""
        encoder = _build_text_encoder(self.definition.value)
        release_freed_memory()
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield batch["doc_id"], np.insert(ids, offsets[1:], self.end_id), np.diff(
                offsets
            ) + 1


class _WholeTextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> _RaggedArray:
        id_lists = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )


class _WordByWordEncoder:
    """Caching encoder for uncased vocabularies with an end-of-word suffix, where words tokenise independently.

    Plain words (``_PLAIN_LETTERS`` only) are lower-cased and looked up separately from their trailing
    punctuation. Each distinct part is tokenised once and stored in a bounded cache reused across tasks.
    """

    def __init__(self, tokenizer: Tokenizer, word_suffix: str) -> None:
        self.tokenizer = tokenizer
        # Plain words can skip normalisation and regex splitting, which dominate tokenisation time.
        self.plain_tokenizer = Tokenizer(tokenizer.model)
        self.plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]
        ] = True
        self.parts = pa.array([], pa.string())
        self.ids = np.empty(0, ID_TYPE)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> _RaggedArray:
        self._forget_if_full()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = _take_lists(
            self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> _RaggedArray:
        is_plain = pc.match_substring_regex(
            words, f"^[{_PLAIN_LETTERS}]+[{_CLOSING_MARKS}]*$"
        )
        base_words = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _CLOSING_MARKS)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _PLAIN_LETTERS), "")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        cache_indices = self._entries(parts.dictionary)[
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ]
        ids, offsets = _take_lists((self.ids, self.offsets), cache_indices)
        return ids, offsets[::2].copy()

    def _entries(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``parts``, encoding and caching any misses."""
        matches = pc.index_in(self.parts, parts).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(parts), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            parts.take(misses), f"^[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        plain = parts.take(misses[is_plain])
        non_plain = parts.take(misses[~is_plain])
        cache_indices[np.concatenate((misses[is_plain], misses[~is_plain]))] = len(
            self.parts
        ) + np.arange(len(misses))
        encodings = [(self.ids, np.diff(self.offsets))]
        encodings += [
            *map(self._encode_plain, _batch_words(plain)),
            *map(self._encode_any, _batch_words(non_plain)),
        ]
        ids, lengths = map(np.concatenate, zip(*encodings))
        self.parts, self.ids, self.offsets = (
            pa.concat_arrays([self.parts, plain, non_plain]),
            ids,
            lengths_to_offsets(lengths),
        )
        return cache_indices

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = self.plain_tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        is_word_end = self.ends_word[ids]
        return ids, np.bincount(
            np.cumsum(is_word_end) - is_word_end, minlength=len(words)
        )

    def _encode_any(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(parts)
        )

    def _forget_if_full(self) -> None:
        """Evict the newest entries if the cache is over its limit. The oldest include the frequent parts."""
        while (
            self.parts.nbytes + self.ids.nbytes + self.offsets.nbytes
            > _REMEMBERED_BYTES
        ):
            num_retained = len(self.parts) // 2
            self.parts, self.offsets = (
                self.parts[:num_retained],
                self.offsets[: num_retained + 1],
            )
            self.ids = self.ids[: self.offsets[-1]]


def _take_lists(ragged_array: _RaggedArray, numbers: np.ndarray) -> _RaggedArray:
    (values, offsets), numbers = ragged_array, numbers.astype(np.int64, copy=False)
    starts = offsets.take(numbers)
    lengths = offsets[1:].take(numbers) - starts
    return values.take(concatenate_ranges(starts, lengths)), lengths_to_offsets(lengths)


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words[start : start + _WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()


@lru_cache(maxsize=1)
def _build_text_encoder(definition: str) -> _WholeTextEncoder | _WordByWordEncoder:
    """Use the word-by-word encoder if it matches whole-text encoding on a probe that covers every fast path."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = _WholeTextEncoder(tokenizer)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not word_suffix:
        return text_encoder
    added_tokens = [
        f"{token.content} {token.content.upper()}"
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    plain_words = [
        f"{letter}ab{letter}{mark}."
        for letter in _PLAIN_LETTERS
        for mark in _CLOSING_MARKS
    ]
    word_encoder = _WordByWordEncoder(tokenizer, word_suffix)
    probe = pa.array([" ".join([_SPACING_PROBE, *added_tokens, *plain_words])])
    return (
        word_encoder
        if np.array_equal(text_encoder.encode(probe)[0], word_encoder.encode(probe)[0])
        else text_encoder
    )
