"""PII detection in text, using only built-in Spark functions and no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower their score. The patterns use possessive quantifiers and look-behinds,
so that a long run of letters or digits takes linear time and can't overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillproof.llm.batches import select_id_and_text
from tillproof.operators.projection import evaluate_once, repartition_if_small

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
_SPANS_SCHEMA = "array<struct<start: int, priority: int, end: int, kind: string, score: double, value: string>>"
# The first character delimits matches. Existing occurrences in the text are replaced with the second.
_FENCE, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class Recogniser:
    """Detects leftmost non-overlapping matches of ``pattern``. A match that fails ``valid`` is dropped entirely.

    Only texts containing a character from ``clues`` are searched. ``supporting`` and ``doubting`` are
    case-insensitive, whole-word regular expressions that raise and lower ``score`` when found nearby.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = "example|dummy|sample|test"
    clues: str = "0123456789"


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: with every second digit from the right doubled, the digit sum must end in 0."""
    values = transform(
        split(reverse(digits), ""),
        lambda digit, index: (F.ascii(digit) - 48) * (1 + index % 2),
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda total, value: total + value - 9 * (value > 9).cast("int"),
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check the ISO 13616 checksum: with the first four characters moved to the end and A as 10, it must be 1 mod 97."""
    rotated = concat(substr(account, lit(5)), left(account, lit(4)))

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            when(code < 65, remainder * 10 + code - 48).otherwise(
                remainder * 100 + code - 55
            )
            % 97
        )

    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_card_number(match: Column) -> Column:
    return when(
        length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    ).otherwise(False)


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return length(account).between(15, 34) & passes_mod_97(account)


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|cell|fax"

EMAIL = Recogniser(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    valid=lambda match: lit(True),
    score=0.9,
    supporting="e-?mail|mailto|contact|write",
    clues="@",
)
IP_ADDRESS = Recogniser(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    valid=_is_ip_address,
    score=0.75,
    supporting="ip|address|host|server|client|login",
    doubting="version|release|section|chapter",
)
CARD = Recogniser(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    valid=_is_card_number,
    score=0.75,
    supporting="card|credit|debit|visa|mastercard|amex|cvv",
    doubting="order|tracking|serial|imei|test",
)
PHONE = Recogniser(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    valid=lambda match: length(_extract_digits(match)).between(10, 15),
    score=0.75,
    supporting=_PHONE_CONTEXT_WORDS,
    clues="+",
)
BANK_ACCOUNT = Recogniser(
    "iban",
    r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
    valid=_is_iban,
    score=0.75,
    supporting="iban|account|bank|transfer",
)
SOCIAL_SECURITY_NUMBER = Recogniser(
    "ssn",
    r"[0-9](?<![0-9A-Za-z-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
    valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
    score=0.3,
    supporting="ssn|social security",
)
NATIONAL_PHONE = Recogniser(
    "national_phone",
    r"(?=[(0-9])(?<![0-9A-Za-z+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
    valid=lambda match: _extract_digits(match).rlike("^[2-9]"),
    score=0.3,
    supporting=_PHONE_CONTEXT_WORDS,
)

# Context words never lower these recognisers' scores below the default threshold.
CORE_RECOGNISERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNISERS = (*CORE_RECOGNISERS, BANK_ACCOUNT, SOCIAL_SECURITY_NUMBER, NATIONAL_PHONE)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` scoring at least ``min_score`` for every input row, regardless of its id.

    A span has ``start``, ``end``, ``kind``, ``score`` and ``value``. Positions are zero-based code point
    offsets, and the end is exclusive. Spans are sorted by start, then by recogniser order;
    spans of different kinds may overlap. Null or empty text has no spans.
    """
    texts = repartition_if_small(select_id_and_text(docs, id_column, text_column))
    prefilters = list(dict.fromkeys(recogniser.clues for recogniser in recognisers))
    texts = evaluate_once(
        texts, clued=array(*(_contains_any(col("text"), chars) for chars in prefilters))
    )
    span_arrays = [
        when(
            col("clued")[prefilters.index(recogniser.clues)],
            _extract_spans(col("text"), recogniser, priority),
        )
        for priority, recogniser in enumerate(recognisers)
    ]
    spans = flatten(
        array(
            *(
                coalesce(span_array, array().cast(_SPANS_SCHEMA))
                for span_array in span_arrays
            )
        )
    )
    accepted_spans = sort_array(
        F.filter(spans, lambda span: span["score"] >= min_score)
    )
    output_spans = transform(accepted_spans, lambda span: span.dropFields("priority"))
    return evaluate_once(texts, spans=output_spans).select("doc_id", "spans")


def _contains_any(text: Column, characters: str) -> Column:
    if len(characters) == 1:
        return text.contains(characters)
    return text.rlike(
        "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"
    )


def _extract_spans(text: Column, recogniser: Recogniser, priority: int) -> Column:
    """Extract spans in one pass: split the text so odd-indexed parts are matches, and sum part lengths for offsets."""
    sanitized = replace(text, lit(_FENCE), lit(_STAND_IN))
    split_text = split(
        regexp_replace(sanitized, recogniser.pattern, f"{_FENCE}$0{_FENCE}"), _FENCE
    )

    def build_spans(parts: Column) -> Column:
        def span_ending_at(end: Column, index: Column) -> Column:
            match = get(parts, index)
            span = struct(
                (end - length(match)).alias("start"),
                lit(priority).alias("priority"),
                end.alias("end"),
                lit(recogniser.kind).alias("kind"),
                _confidence_score(
                    recogniser, get(parts, index - 1), get(parts, index + 1)
                ).alias("score"),
                match.alias("value"),
            )
            return when(index % 2 == 1, when(recogniser.valid(match), span))

        ends = _prefix_sums(transform(parts, lambda part: length(part)), size(parts))
        return F.filter(transform(ends, span_ending_at), lambda span: span.isNotNull())

    # Bind the parts to a lambda argument so they are evaluated once, however often they are referenced.
    return transform(array(split_text), build_spans)[0]


def _confidence_score(recogniser: Recogniser, before: Column, after: Column) -> Column:
    context_length = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_length), left(after, context_length))

    def in_context(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    score = (
        recogniser.score
        + _SUPPORT * in_context(recogniser.supporting)
        - _DOUBT * in_context(recogniser.doubting)
    )
    return F.round(least(score, lit(1.0)), 2)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by doubling strides. Appending one sum at a time would copy the array for each element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)
