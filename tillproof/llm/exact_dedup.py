"""Exact deduplication using a 128-bit content hash, verified by byte-for-byte comparison.

Uses only built-in Spark functions. Grouping runs on narrow rows. Texts are shuffled once, and only
if their hash is duplicated. Map-side deduplication means each task sends one copy of each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tillproof.llm.batches import select_id_and_text, text_or_empty
from tillproof.llm.groups import with_group_aggregates
from tillproof.llm.selection import replicate_documents, dedup_sort_key
from tillproof.operators.joins import broadcast_if_small
from tillproof.operators.projection import repartition_if_small
from tillproof.storage.scratch import materialize, materialized

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    hash_bits: int = 128,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after :func:`collapse_whitespace`; null is treated as
    empty. The content hash is the first ``hash_bits`` of the normalised text's SHA-256, and the result
    doesn't depend on the number of bits. Each group keeps exactly one row, the one with the smallest
    id, even if rows are identical. Null ids sort last. Empty input returns no rows.
    """
    return _flag_duplicates(docs, id_column, text_column, hash_bits).drop("mark")


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all original columns unchanged."""
    flagged = _flag_duplicates(docs, id_column, text_column, hash_bits=128)
    text_hash = xxhash64(text_or_empty(text_column))
    return replicate_documents(
        docs, id_column, text_hash, flagged, col("kept").cast("int")
    )


def _flag_duplicates(
    docs: DataFrame, id_column: str, text_column: str, hash_bits: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    with materialized(
        spark, _hash_texts(repartition_if_small(texts), hash_bits).drop("content")
    ) as hashes:
        groups = materialize(_with_canonical_record(hashes, ["hash"]))

    candidates = _hash_texts(
        _lookup_texts(texts, groups.filter(col("group_size") > 1)), hash_bits
    )
    distinct_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(distinct_counts.filter(col("count") > 1).select("hash"))
    if not collisions.isEmpty():
        regrouped = _with_canonical_record(
            materialize(candidates.join(collisions, "hash", "left_semi")),
            ["hash", "content"],
        )
        groups = groups.join(collisions, "hash", "left_anti").unionByName(
            regrouped.drop("content")
        )

    return groups.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row") == col("row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "mark",
    )


def _hash_texts(texts: DataFrame, hash_bits: int) -> DataFrame:
    df = texts.select(
        "doc_id",
        xxhash64("text").alias("mark"),
        monotonically_increasing_id().alias("row"),
        collapse_whitespace(col("text")).cast("binary").alias("content"),
    )
    df = df.withColumn("digest", unhex(sha2("content", 256)))
    return df.withColumn("hash", substring("digest", 1, hash_bits // 8))


def _with_canonical_record(df: DataFrame, keys: list[str]) -> DataFrame:
    return with_group_aggregates(
        df, keys, "row", keeper=F.min(dedup_sort_key()), group_size=count("*")
    )


def _lookup_texts(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the texts for ``doc_ids``. Joins on the id hash so null ids match; collisions may add extra rows."""
    keys = broadcast_if_small(doc_ids.select(xxhash64("doc_id").alias("wanted")))
    return texts.join(keys, xxhash64("doc_id") == col("wanted"), "left_semi")
