"""Tests for the column functions that parse raw strings. The malformed values are synthetic."""

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, size, transform, unix_micros

from tests import awkward, by_hand
from tests.support import collect_rows
from tillproof.functions import csv_text, json_text, json_values, numbers, text, times
from tillproof.sources.json_files import with_json_elements

few_large_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(col("value")).alias("result")))
    ]


def json_of_a(value):
    return json_text.as_json(
        json_text.get_field(json_text.members(json_text.add_type_markers(value)), "a")
    )


def assert_parses(spark, column_fn, expected: dict):
    assert dict(zip(expected, apply(spark, column_fn, list(expected)))) == expected


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_numbers_are_parsed_strictly(spark, any_ansi_mode):
    values = [
        *awkward.NUMERIC_STRINGS,
        "999999999999",
        "-999999999999.99",
        "000000000000007",
    ]
    expected_doubles = [
        None if by_hand.number(value) is None else float(value) for value in values
    ]
    assert apply(spark, numbers.number, values) == expected_doubles
    assert apply(spark, numbers.whole_number, values) == list(
        map(by_hand.whole_number, values)
    )
    assert apply(spark, numbers.money, values) == list(map(by_hand.money, values))


def test_money_rounds_without_floating_point_error(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.00499999999999999999": "0",
        "5e-3": "0.01",
        "1e-999999999": "0",
    }
    assert_parses(
        spark, numbers.money, {raw: Decimal(amount) for raw, amount in amounts.items()}
    )


def test_dates_and_timestamps_are_parsed_strictly(spark, any_ansi_mode):
    assert_parses(
        spark,
        times.mixed_format_day,
        {value: by_hand.order_day(value) for value in awkward.ORDER_DATES},
    )
    assert apply(spark, times.instant, awkward.KIOSK_TIMES) == list(
        map(by_hand.instant, awkward.KIOSK_TIMES)
    )


def test_instant_day_returns_utc_date(spark, any_ansi_mode):
    timestamps = {value: by_hand.instant(value) for value in awkward.KIOSK_TIMES}
    assert_parses(
        spark,
        times.instant_day,
        {value: ts and ts.date() for value, ts in timestamps.items()},
    )


def test_z_suffix_parses_as_zero_utc_offset(spark, any_ansi_mode):
    dates = [
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2024-02-29",
        "2026-02-29",
        "2026-13-01",
        "9999-12-31",
    ]
    timestamps = [
        f"{day}T{time}"
        for day in dates
        for time in ("00:00:00", "09:08:07", "23:59:59", "24:00:00")
    ]
    with_z, with_offset = ([ts + zone for ts in timestamps] for zone in ("Z", "+00:00"))

    def to_epoch_micros(value):
        return unix_micros(times.instant(value))

    assert apply(spark, to_epoch_micros, with_z) == apply(
        spark, to_epoch_micros, with_offset
    )


def test_naive_timestamp_is_parsed_as_utc(spark):
    assert_parses(
        spark, times.instant, {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)}
    )


def test_fiscal_week_boundary_uses_local_time(spark):
    def get_week_start(value):
        return times.fiscal_week_start(
            times.instant(value), "America/Los_Angeles", "Thursday", 4
        )

    expected = {
        "2026-02-05T11:59:59Z": date(2026, 1, 29),
        "2026-02-05T12:00:00Z": date(2026, 2, 5),
        "2025-09-04T10:59:59Z": date(2025, 8, 28),
        "2025-09-04T11:00:00Z": date(2025, 9, 4),
    }
    assert_parses(spark, get_week_start, expected)


def test_parses_dates_from_file_names_and_titles(spark):
    day = date(2026, 2, 3)
    file_names = {
        "a_2026_02_03.csv": day,
        "a_2026_02_03": None,
        "a2026_02_03.csv": None,
        "a_2026_02_31.csv": None,
    }
    assert_parses(spark, times.file_day, file_names)
    titles = {
        "February 03, 2026": day,
        "FEBRUARY 3, 2026": day,
        "Feb 3, 2026": None,
        "February 3, 2026 ": None,
    }
    assert_parses(spark, times.spelled_out_day, titles)


def test_venue_key_strips_accent_before_lowercasing(spark):
    assert_parses(
        spark,
        text.venue_key,
        {"Café @ Oak": "cafeoak", "CAFÉ@OAK": "caféoak", "a\tb": "a\tb", None: None},
    )


def test_fingerprints_are_distinct_and_bounded_in_length(spark):
    values = ["", "x" * 63, "x" * 64, "x" * 5000, "x" * 4999 + "y", "é" * 40]
    fingerprints = apply(spark, text.fingerprint, values)
    assert len(set(fingerprints)) == len(values)
    assert max(len(value.encode()) for value in fingerprints) == 64


def test_rejects_malformed_json_and_trailing_content(spark):
    valid = ["{}", " [1.50] \n", '"a"', "-0", "null", '{"a":"\\\\"}']
    invalid = ["{} x", "{}{}", "{}]", "[]]", "{},{}", '{"a":1', '{"a":"1', "{'a':1}"]
    invalid += [
        "[01.5]",
        "[1.]",
        "[NaN]",
        "[1],[2]",
        "[{},]",
        '[{"a":}]',
        '[{"a":"\\x"}]',
        '["\n"]',
        "",
        None,
    ]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert (
        apply(
            spark,
            lambda value: json_values.is_valid(json_values.parse_with_sentinel(value)),
            valid + invalid,
        )
        == expected
    )
    files_df = with_json_elements(
        spark.createDataFrame(pa.table({"content": valid + invalid}))
    )
    assert [file.elements is not None for file in files_df.collect()] == expected


def test_json_scalars_preserve_source_formatting(spark):
    def extract_scalar(value):
        source = concat(lit('{"z": "1.0,", "a": '), value, lit("}"))
        return json_values.scalar(
            json_values.member(json_values.parse_with_sentinel(source), "$.a"),
            source,
            "$.a",
        )

    literals = [
        "12.0",
        "12.50",
        "1E+3",
        "1e400",
        "-0",
        "0",
        "7",
        "1" * 19,
        "1" * 45,
        "true",
    ]
    other_cases = {
        '"1.50"': "1.50",
        '"{x"': "{x",
        '""': "",
        "null": None,
        "[1]": None,
        '{"b":1.0}': None,
    }
    other_cases |= {'"é 😀"': "é 😀", '"\\u00e9"': "é"}
    assert_parses(spark, extract_scalar, dict(zip(literals, literals)) | other_cases)


def test_long_values_do_not_cause_stack_overflow(spark):
    long_text = 'a\\"1.5,' * 200_000
    document = f'{{"note": "{long_text}", "list": [{"1.10," * 50_000} 0], "a": 2.50}}'
    assert apply(spark, json_of_a, [document]) == ["2.50"]
    record = '"' + 'x""\n,' * 200_000 + '",' + "y," * 50_000
    assert apply(
        spark,
        lambda value: size(csv_text.fields(csv_text.split_records(value)[0])),
        [record],
    ) == [50_002]


json_documents = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a1.e-"\\,:]é😀'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('k1."'), children, max_size=3),
    max_leaves=8,
)


@few_large_examples
@given(st.lists(json_documents, min_size=60, max_size=60), st.sampled_from([None, 2]))
def test_json_round_trip(spark, documents, indent):
    serialized = [
        json.dumps({"a": [document]}, indent=indent) for document in documents
    ]
    extracted = apply(spark, json_of_a, serialized)
    assert list(map(by_hand.parse_json, extracted)) == [
        by_hand.parse_json(record)["a"] for record in serialized
    ]


csv_tables = st.lists(
    st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4), max_size=5
)


@few_large_examples
@given(st.lists(csv_tables, min_size=60, max_size=60), st.sampled_from(["\n", "\r\n"]))
def test_csv_round_trip(spark, tables, line_terminator):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(table)
        return buffer.getvalue()

    parsed = apply(
        spark,
        lambda value: transform(csv_text.split_records(value), csv_text.fields),
        list(map(to_csv, tables)),
    )
    assert parsed == tables


def test_unbalanced_quote_does_not_affect_other_records(spark):
    parsed = apply(
        spark,
        lambda value: transform(csv_text.split_records(value), csv_text.fields),
        ['10",a\nb,"open\nc,d'],
    )
    assert parsed == [[['10"', "a"], ["b", '"open'], ["c", "d"]]]
