"""Fuzzy string matching by edit distance, using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
)

from tillproof.functions.text import fingerprint

_SEGMENT_LENGTH = 48


def find_single_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return edges ``(a, b)`` between the fingerprints of distinct strings that differ by one code point.

    Deletion variants are generated by removing each code point in turn. A variant that equals another
    input string indicates an insertion. Strings that match after deleting the same position differ by a
    substitution; they are linked to the group's minimum rather than pairwise, which gives the same
    connected components. Each group has at most one string per code point of the alphabet.
    """
    extended_segments = _split_segments(df, column, _SEGMENT_LENGTH + 1).filter(
        col("stretch") != ""
    )
    positions = explode(
        sequence(lit(1), least(length("stretch"), lit(_SEGMENT_LENGTH)))
    )
    variants = extended_segments.withColumn("position", positions).withColumn(
        "stretch", overlay("stretch", lit(""), "position", 1)
    )
    join_keys = ["start", "rest", "stretch"]
    matched = variants.join(
        _split_segments(df, column, _SEGMENT_LENGTH).withColumnRenamed("a", "whole"),
        join_keys,
        "left",
    )
    matched = matched.withColumn(
        "least", F.min("a").over(Window.partitionBy(*join_keys, "position"))
    )
    return matched.select("a", explode(array("least", "whole")).alias("b")).filter(
        col("a") != col("b")
    )


def _split_segments(df: DataFrame, column: str, width: int) -> DataFrame:
    """Split each string into one segment (``stretch``) per ``start`` offset, with a fingerprint of the ``rest``.

    Edits are applied only to the segment, so a long string is not copied once per code point.
    """
    text = col(column)
    starts = explode(sequence(lit(1), length(text) + 1, lit(_SEGMENT_LENGTH))).alias(
        "start"
    )
    return (
        df.select(text, fingerprint(text).alias("a"))
        .select("*", starts)
        .select(
            "a",
            "start",
            fingerprint(overlay(text, lit(""), "start", width)).alias("rest"),
            text.substr(col("start"), lit(width)).alias("stretch"),
        )
    )


def fuzzy_match_names(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``id`` and edit ``distance`` of each ``text``'s closest ``name`` within ``max_distance``, if any.

    Ties are broken by the lowest ID. Each text is split into ``max_distance + 1`` segments, so at least
    one is unedited and appears in the name within ``max_distance`` of its original offset. Segments
    serve as blocking keys: only texts and names that share one are compared.
    """
    num_segments = max_distance + 1
    segment_numbers = explode(sequence(lit(0), lit(max_distance))).alias("piece_no")
    shifts = explode(sequence(lit(-max_distance), lit(max_distance)))

    def get_segment_offset(segment_number: Column) -> Column:
        return floor(col("length") * segment_number / num_segments).cast("int")

    start = get_segment_offset(col("piece_no"))
    width = get_segment_offset(col("piece_no") + 1) - start

    probes = texts.select("text", length("text").alias("length"), segment_numbers)
    probes = probes.withColumn("piece", col("text").substr(start + 1, width))

    index = names.select("id", "name", shifts.alias("growth"))
    index = index.select(
        "*", (length("name") + col("growth")).alias("length"), segment_numbers
    )
    index = index.select("*", shifts.alias("shift"))
    # Edits before the segment shift its offset; edits after it account for the remaining length difference.
    within_max_distance = (
        F.abs("shift") + F.abs(col("growth") + col("shift")) <= max_distance
    )
    index = index.filter(within_max_distance & (start + col("shift") >= 0))
    index = index.select(
        "id",
        "name",
        "length",
        "piece_no",
        col("name").substr(start + col("shift") + 1, width).alias("piece"),
    )

    candidates = probes.join(index, ["length", "piece_no", "piece"])
    best_match = F.min(
        struct(levenshtein("text", "name").alias("distance"), "id")
    ).alias("best")
    matches = (
        candidates.groupBy("text")
        .agg(best_match)
        .select("text", "best.id", "best.distance")
    )
    return matches.filter(col("distance") <= max_distance)
