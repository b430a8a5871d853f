"""Pack documents into fixed-capacity sequences using the minimum bin slack heuristic.

The plan is computed only from the histogram of chunk lengths, which has at most ``capacity`` entries
regardless of corpus size. It is a list of patterns, each a multiset of lengths with the number of
sequences that use it. A chunk's position is determined by its length and its rank among chunks of
that length, so packing is global even though no task sees more than a slice of one length.

The method is from Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing
problem" (1999), starting each sequence with the longest chunk as in Fleszar and Hindi (2002).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from tillproof.llm.batches import (
    to_binary_array,
    concatenate_ranges,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tillproof.llm.groups import with_random_rank
from tillproof.llm.subset_sum import closest_subset_sum
from tillproof.llm.tokens import ID_TYPE, DocumentEncoder
from tillproof.operators.projection import repartition_if_small
from tillproof.storage.scratch import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens; a document that fits is one chunk.

    A chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and
    its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the end token.
    Every row is treated as a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_tokens in encoder.encode(batches):
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = lengths_to_parent_indices(chunk_counts)
            starts = (
                concatenate_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            packed_ids = to_binary_array(token_ids, lengths_to_offsets(lengths))
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                packed_ids,
                doc_tokens[doc_indices],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens"]
            )

    texts = repartition_if_small(select_id_and_text(docs, id_column, text_column))
    return map_batches(
        texts,
        encode_and_chunk,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_chunks(chunks: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    assigned in a seeded random order. Other columns are preserved, and empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized_chunks = materialize(
        chunks.select("doc_id", "start", "length", struct("*").alias("piece"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must be 1 to {capacity} long")

    slot_rows = np.array(list(_pattern_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slot_rows.T)))
    )
    rank = col("rank")
    in_slot = (
        (col("length") == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    ranked = with_random_rank(
        materialized_chunks, ["length"], ["doc_id", "start"], seed
    )
    # Assign consecutive ranks round-robin across sequences to keep copies of a repeated document apart.
    num_sequences = expr("(end_rank - first_rank) div per_sequence")
    rank_in_slot = rank - col("first_rank")
    return ranked.join(broadcast(slots), in_slot).select(
        "piece.*",
        (col("first_sequence") + rank_in_slot % num_sequences).alias("sequence_id"),
        (
            col("first_offset")
            + call_function("div", rank_in_slot, num_sequences) * col("length")
        ).alias("offset"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``tokens`` count, its ``ids`` and its ordered chunks in ``pieces``.

    The ids are padded to ``capacity`` unless the token count is a power of two, since those
    sequences can form shorter batches without padding.
    """
    chunk_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    token_count = col("tokens")
    padded_bytes = (
        when(bit_count(token_count) == 1, token_count).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "tokens",
        rpad(
            token_ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield patterns that cover the histogram, as (chunk counts by length in one sequence, number of sequences).

    A pattern is repeated until too few chunks of some length remain, which at least halves that
    length's count. This bounds the number of patterns at about ``capacity * log2(capacity)``.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidates = (
            lengths[index] for index in reversed(range(bisect_right(lengths, slack)))
        )
        pattern = closest_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            slack,
            slack,
        )
        pattern[longest] = pattern.get(longest, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def _pattern_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each length in each pattern, in ``_SLOT_COLUMNS`` order."""
    next_rank = dict.fromkeys(histogram, 0)
    next_sequence = 0
    for pattern, repeats in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, next_sequence, offset
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence += repeats
