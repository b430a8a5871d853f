"""Test PII span detection against a Python regex reference. All addresses and numbers here are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tillproof.llm import queries
from tillproof.llm.personal_data import CORE_RECOGNISERS, detect_pii


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *(
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        "  ",
        "+",
        "(",
        ")",
        "\n",
        "\x01",
        "é",
        "😀",
        "٣",
        "test ",
        "version ",
    ),
    *(
        "0",
        "1",
        "25",
        "256",
        "0000000000255",
        "1.2.3.4",
        "10.0",
        "4111111111111111",
        "4111 1111-1111 1111",
    ),
    *("+1 (555) 010-0199", "+44", "99999999999"),
]


def expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = (
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_fuzzed_and_edge_case_texts(spark):
    rng = random.Random(10)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))))
        for n in range(1500)
    ]
    actual = detect_pii(create_documents_df(spark, rows), CORE_RECOGNISERS).collect()
    spans = Counter(
        (doc_id, *((span.kind, span.start, span.end, span.value) for span in doc_spans))
        for doc_id, doc_spans in actual
    )
    assert spans == Counter(
        (doc_id, *((*span, text[span[1] : span[2]]) for span in expected_spans(text)))
        for doc_id, text, *_ in rows
    )


def test_scales_to_long_character_runs_and_many_spans(spark):
    runs = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 200_000,
        "7" * 200_000 + ".1.1.1",
    ]
    rows = [
        *enumerate(f"{run} ; a@b.c" for run in runs),
        (8, "a@b" + ".c" * 100_000),
        (9, "é a@b.c " * 30_000),
    ]
    spans_by_doc = dict(detect_pii(create_documents_df(spark, rows)).collect())
    for doc_id, run in enumerate(runs):
        assert [(span.kind, span.start) for span in spans_by_doc[doc_id]] == [
            ("email", len(run) + 3)
        ]
    assert [(span.start, span.end) for span in spans_by_doc[8]] == [(0, 200_003)]
    assert [span.start for span in spans_by_doc[9]] == list(range(2, 240_000, 8))


def test_additional_recognisers_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [("iban", 0.75)],
        "IBAN: GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432.": [],
        "my SSN is 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "call (555) 010-0199 now": [("national_phone", 0.65)],
        "recall 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    actual = sorted(detect_pii(create_documents_df(spark, enumerate(cases))).collect())
    assert [[(span.kind, span.score) for span in row.spans] for row in actual] == list(
        cases.values()
    )


def test_span_counts_and_digests_on_sample_data(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    summaries = queries.summarize_pii_spans(spark, data_dir).collect()
    assert len(summaries) == len(texts)
    for row in summaries:
        spans = expected_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(create_documents_df(spark, [])).collect() == []
