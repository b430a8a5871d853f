"""Test exact deduplication against a pure-Python reference, including under hash collisions."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import create_documents_df, min_id, make_edge_case_rows
from tillproof.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "a b ",
    "a b\n",
    "A b",
    "a\u00a0b",
    "ab",
    " ",
]
ROWS = [
    *make_edge_case_rows(),
    *((100 + i, text, None) for i, text in enumerate(WHITESPACE_VARIANTS)),
    *(
        (1000 - i, "a hot text" if i % 3 == 0 else f"text {i}", None)
        for i in range(600)
    ),
]


def group_duplicates(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


@pytest.mark.parametrize("hash_bits", [128, 8])
def test_duplicate_groups_match_reference(spark, hash_bits):
    expected = Counter()
    for text, ids in group_duplicates(ROWS).items():
        for i, doc_id in enumerate(ids):
            is_canonical = i == ids.index(min_id(ids))
            expected[
                doc_id,
                min_id(ids),
                len(ids),
                is_canonical,
                sha256(text.encode()).hexdigest(),
            ] += 1
    assert (
        Counter(
            map(
                tuple,
                find_exact_duplicates(
                    create_documents_df(spark, ROWS), hash_bits=hash_bits
                ).collect(),
            )
        )
        == expected
    )


def test_keeps_one_unmodified_row_per_group(spark, nothing_is_small):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = [tuple(row[:3]) for row in deduplicated_df.collect()]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(rows) <= set(ROWS)
    assert group_duplicates(rows) == {
        text: [min_id(ids)] for text, ids in group_duplicates(ROWS).items()
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
