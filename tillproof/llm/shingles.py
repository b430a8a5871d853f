"""Build each document's set of word shingles, ordered by document frequency in the corpus.

Counting shingles row by row would shuffle many times the corpus size. Instead, documents are stored in
compressed chunks. Each chunk pre-aggregates its shingle counts and shuffles them in packed form to hash
buckets, so even a hot shingle is sent only once per chunk. Each bucket sums the counts and returns
a one-byte frequency level per shingle, in the order the chunk sent them.

Shingles are compared by 64-bit hashes. Counting uses fewer bits: a collision there only overestimates
a shingle's frequency, which changes the order consistently across all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from tillproof.llm.batches import (
    to_binary_array,
    split_batches,
    concatenate_ranges,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_values_and_offsets,
    release_freed_memory,
)
from tillproof.llm.groups import get_shuffle_partitions
from tillproof.llm.words import Words, sort_segments, window_hashes
from tillproof.operators.projection import repartition_if_small
from tillproof.storage.scratch import materialize, materialized, release_shuffle_files

_CHUNK_BYTES = 4 * 2**20
_HASH_BATCH_BYTES = 2**19
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_SHINGLE_SETS_SCHEMA = "doc_id long, mark long, size long, digest binary, shared array<long>, uncrowded long"


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, min_percent: int, frequency_cutoff: int
) -> DataFrame:
    """Return one materialized row describing the shingle set of each input row of ``doc_id`` and ``text``.

    ``row`` is unique, ``mark`` is a hash of the text and ``size`` is the size of the set. ``shared``
    lists the shingles that also occur in other documents, rarest first; the first ``uncrowded`` of them
    occur in at most about ``frequency_cutoff`` documents. Equal sets have the same 128-bit ``digest``.
    A document that shares less than ``min_percent`` of its shingles can't be similar to any other, so
    its ``digest`` is null and ``shared`` is empty.
    """
    spark = texts.sparkSession
    hashed = repartition_if_small(texts).withColumn("mark", xxhash64("text"))
    serialized = map_batches(
        hashed, _serialize_batches, "text_bytes long, documents binary"
    )
    with materialized(
        spark, serialized.withColumn("chunk", monotonically_increasing_id())
    ) as chunks:
        text_bytes = chunks.agg(F.sum("text_bytes")).first()[0] or 0
        bucket_bits = max(
            text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(spark)
        ).bit_length()

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, documents in zip(batch["chunk"], batch["documents"]):
                    yield _count_chunk_shingles(
                        chunk_id.as_py(),
                        _deserialize_batch(documents),
                        width,
                        bucket_bits,
                    )

        def order_chunk_sets(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
            levels, _ = get_values_and_offsets(frequencies.sort_by("bucket")["levels"])
            ordered = _order_sets_by_frequency(
                _deserialize_batch(chunk["documents"][0]),
                levels,
                width,
                bucket_bits,
                min_percent,
                frequency_cutoff,
            )
            release_freed_memory()
            return ordered

        counts = map_batches(
            chunks,
            count_shingles,
            "bucket long, asker long, keys binary, counts binary",
        )
        frequencies = counts.groupBy("bucket").applyInArrow(
            _merge_bucket_counts, "asker long, bucket long, levels binary"
        )
        sets = (
            chunks.groupBy("chunk")
            .cogroup(frequencies.groupBy("asker"))
            .applyInArrow(order_chunk_sets, _SHINGLE_SETS_SCHEMA)
        )
        sets = materialize(sets.withColumn("row", monotonically_increasing_id()))
    release_shuffle_files(spark)
    return sets


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated into one array, and the count per text.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words is one shingle, unless it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    window_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingles = window_hashes(padded, width)[
        concatenate_ranges(
            lengths_to_offsets(word_counts + padding)[:-1], window_counts
        )
    ]
    offsets = lengths_to_offsets(window_counts)
    distinct_indices = np.flatnonzero(sort_segments(shingles, offsets))
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets)
    )


def _shingle_chunk(
    documents: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`compute_shingle_sets` in small batches, since hashing needs many times the text's size in memory."""
    shingles, sizes = zip(
        *(
            compute_shingle_sets(batch["text"], width)
            for batch in split_batches([documents], _HASH_BATCH_BYTES)
        )
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in split_batches(batches, _CHUNK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "text_bytes": [batch["text"].nbytes],
                "documents": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_batch(documents: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        documents.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _bucketed_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate each hash to a bucket id in the high bits and a 32-bit key within that bucket."""
    return shingles >> (32 - bucket_bits)


def _frequency_level(doc_frequency: np.ndarray | int) -> np.ndarray:
    """Quantize a document frequency on a logarithmic scale. Only a frequency of 1 maps to 0."""
    return np.ceil(4 * np.log2(doc_frequency)).astype(np.uint8)


def _count_chunk_shingles(
    chunk_id: int, documents: pa.RecordBatch, width: int, bucket_bits: int
) -> pa.RecordBatch:
    shingles, _ = _shingle_chunk(documents, width)
    keys, counts = np.unique(_bucketed_keys(shingles, bucket_bits), return_counts=True)
    buckets = (keys >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(bucket_starts, len(keys))
    packed = {
        "keys": to_binary_array(keys.astype("<u4"), offsets),
        "counts": to_binary_array(counts.astype("<u2"), offsets),
    }
    return pa.record_batch(
        {
            "bucket": buckets[bucket_starts],
            "asker": np.full(len(bucket_starts), chunk_id),
            **packed,
        }
    )


def _merge_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = get_values_and_offsets(bucket["keys"], "<u4")
    counts, _ = get_values_and_offsets(bucket["counts"], "<u2")
    _, key_indices = np.unique(keys, return_inverse=True)
    levels = _frequency_level(np.bincount(key_indices, counts))[key_indices]
    return bucket.select(["asker", "bucket"]).append_column(
        "levels", to_binary_array(levels, offsets)
    )


def _order_sets_by_frequency(
    documents: pa.RecordBatch,
    levels: np.ndarray,
    width: int,
    bucket_bits: int,
    min_percent: int,
    frequency_cutoff: int,
) -> pa.Table:
    shingles, sizes = _shingle_chunk(documents, width)
    levels = levels[
        np.unique(_bucketed_keys(shingles, bucket_bits), return_inverse=True)[1]
    ]
    doc_indices = lengths_to_parent_indices(sizes)
    offsets = lengths_to_offsets(sizes)
    shared_counts = np.bincount(doc_indices[levels > 0], minlength=len(sizes))
    candidate_mask = (sizes > 0) & (100 * shared_counts >= min_percent * sizes)
    shared_indices = np.flatnonzero((levels > 0) & candidate_mask[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((levels[shared_indices], doc_indices[shared_indices]))
    ]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if is_candidate else None
        for start, end, is_candidate in zip(offsets, offsets[1:], candidate_mask)
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "mark": documents["mark"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(
                shingles[shared_indices].view(np.int64),
                lengths_to_offsets(shared_counts * candidate_mask),
            ),
            "uncrowded": np.bincount(
                doc_indices[
                    shared_indices[
                        levels[shared_indices] <= _frequency_level(frequency_cutoff)
                    ]
                ],
                minlength=len(sizes),
            ),
        }
    )
