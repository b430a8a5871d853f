"""Small synthetic corpora and pure-Python reference helpers for the LLM tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillproof.llm.queries import VOCABULARY

CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "mark",
        "size",
        "rank",
        "slice",
        "count",
        "copies",
        "rows",
        "hash",
        "key",
        "kept",
        "score",
    ),
    *(
        "start",
        "length",
        "ids",
        "host",
        "document",
        "own_id",
        "label",
        "spans",
        "vector",
        "odd.`name",
    ),
)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text[, source]) rows, plus columns whose names collide with operator columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One two", "b"),
        (4, "One two", "b"),
        (5, "one\n\ttwo", "é"),
        (
            6,
            "ÉCOLE Σίσυφος İ 😀 e\u0301 \u0301x non\u00a0breaking\u2003space\x1c\x85 nul\x00 <|endoftext|>it's",
            "B",
        ),
        (7, "the same id for two texts", None),
        (7, "two texts for the same id", "a"),
        (None, "a row that has no id at all", "a"),
        (None, "One two", "b"),
        (-(2**63), long_text, "b"),
        (2**63 - 1, long_text + " end", "b"),
        (8, "x" * 5000, "a"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_text(
    text: str | None, eos_id: int, vocabulary: str = VOCABULARY
) -> list[int]:
    return [
        *_load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def _make_word(number: int) -> str:
    return "".join(
        ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "wu")[int(digit)]
        for digit in str(number)
    )
