from __future__ import annotations

import csv
import hashlib
import random
from datetime import datetime
from decimal import Decimal

import pytest

from cabstand.feeds import AMOUNT_TYPE, TIMESTAMP_TYPE
from cabstand.functions import times
from cabstand.functions.codes import normalize_base_number, payment_description
from cabstand.functions.json_values import json_kind, parse_json_strict, snake_case
from cabstand.functions.keys import fingerprint, key_hash, trip_id
from cabstand.functions.parsing import parse_integer_lenient, parse_text, parse_id
from tests.support import create_df, collect_sorted_rows


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
):
    df = create_df(spark, {"x": data_type}, [(value,) for value in expected])
    assert dict(df.select("x", expression).collect()) == expected


def test_parse_id_accepts_only_integers_with_optional_padding(spark):
    valid = {
        "7": 7,
        " 7 ": 7,
        "\t007\r\n": 7,
        "+7": 7,
        "-7": -7,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "1.0",
        "",
        "n/a",
        "7 7",
        "\x017",
        "7\x7f",
        "٧",
        "9223372036854775808",
        "1e2",
        None,
    ]
    assert_expression_results(spark, parse_id("x"), valid | dict.fromkeys(invalid))


def test_amount_parsing_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {"5": "5", "5.": "5", ".005": "0.01", "-0.005": "-0.01", "9" * 16: "9" * 16}
    invalid = ["9" * 17, "1e3", " 5", "5\n", ".", "NaN", "1,000"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, parse_text("x", AMOUNT_TYPE), expected)


def test_timestamp_parsing_requires_valid_value_and_exact_format(spark):
    valid = ["2020-02-29 23:59:59", "2019-03-10 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "2019-02-29 10:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-1-1 10:00:00",
    ]
    invalid += [
        "2020-01-01T10:00:00",
        "2020-01-01 10:00:00.5",
        "2020-01-01",
        "0000-01-01 00:00:00",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, parse_text("x", TIMESTAMP_TYPE), expected)


def test_parse_integer_lenient(spark):
    expected = {
        " 42 ": 42,
        "042": 42,
        "42.0": 42,
        "4.2E1": 42,
        "42.5": None,
        "42d": None,
        "Infinity": None,
    }
    assert_expression_results(
        spark,
        parse_integer_lenient("x"),
        expected | {f"{2**63 - 1}.0": 2**63 - 1, str(2**63): None},
    )


def test_payment_description_and_base_number_normalization(spark):
    assert_expression_results(
        spark,
        payment_description("x"),
        {1: "Credit card", 6: "Voided trip", 7: "EMPTY", None: "EMPTY"},
        "int",
    )
    assert_expression_results(
        spark, normalize_base_number("x"), {" bø1 ": "BØ1", "  ": None, None: None}
    )


@pytest.mark.parametrize(
    "start, end, seconds, boundaries, hours",
    [
        ("2020-01-01 00:00:59", "2020-01-01 00:01:00", 1, 1, 0),
        ("2020-01-01 02:00:00.5", "2020-01-01 00:00:01", -7199, -120, -1),
        ("2019-03-10 01:30:00", "2019-03-10 02:30:00", 3600, 60, 1),
        ("2019-11-03 00:30:00", "2019-11-03 03:30:00", 10_800, 180, 3),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 40, 1, 0),
    ],
)
def test_duration_functions(spark, start, end, seconds, boundaries, hours):
    duration_funcs = (
        times.seconds_between,
        times.minute_boundaries,
        times.hours_between,
    )
    df = create_df(
        spark, {"a": TIMESTAMP_TYPE, "b": TIMESTAMP_TYPE}, [(start, end)]
    ).select(*(func("a", "b") for func in duration_funcs))
    assert collect_sorted_rows(df) == [(seconds, boundaries, hours)]


def test_timestamp_in_dst_gap_round_trips_through_instant(spark):
    df = create_df(spark, {"x": TIMESTAMP_TYPE}, [("2019-03-10 02:30:00.000001",)])
    round_trip_df = df.withColumn("x", times.ntz_to_instant("x")).select(
        times.instant_to_ntz("x")
    )
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(df)


def test_fingerprint_strips_trailing_zeros_and_treats_null_as_empty(spark):
    columns = {
        "id": "string",
        "at": TIMESTAMP_TYPE,
        "none": TIMESTAMP_TYPE,
        "a": AMOUNT_TYPE,
        "b": AMOUNT_TYPE,
        "c": AMOUNT_TYPE,
    }
    df = create_df(
        spark, columns, [(" 01", "2020-01-01 10:00:00", None, "100.00", "0.50", "0.00")]
    )
    expected = hashlib.md5(b" 012020-01-01 10:00:001000.50").hexdigest()
    assert collect_sorted_rows(df.select(fingerprint(columns))) == [(expected,)]


def test_separator_prevents_hash_collisions_across_adjacent_fields(spark):
    columns = {"a": "string", "b": "string"}
    df = create_df(
        spark, columns, [("1", "23"), ("12", "3"), ("123", None), (None, "123")]
    )
    hash_exprs = (
        fingerprint(columns),
        fingerprint(columns, "|"),
        key_hash(list(columns)),
    )
    assert [df.select(hash_expr).distinct().count() for hash_expr in hash_exprs] == [
        1,
        4,
        4,
    ]


def test_trip_id_is_never_null_and_distinguishes_fractional_seconds(spark):
    pairs = [
        ("1", None),
        ("", None),
        ("1", "2020-01-01 10:00:00"),
        ("1", "2020-01-01 10:00:00.5"),
    ]
    ids_df = create_df(
        spark, {"vendor": "string", "pickup": TIMESTAMP_TYPE}, pairs
    ).select(trip_id("vendor", "pickup"))
    assert ids_df.dropna().distinct().count() == len(pairs)


def test_parse_json_strict_requires_single_complete_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":NaN}',
        "[1]",
        "null",
        "",
        None,
    ]
    malformed += [
        '{"a":1}],"x":[1',
        '{"a":1}],"items":[{"a":1}',
        '{"a":1}]}}',
        '{"a":1}]},"x":{"items":[{"a":1}',
    ]
    expected = {' {"a":1,"b":[{}]}\n': 1, '{"a":1,"a":2}': 2} | dict.fromkeys(malformed)
    assert_expression_results(
        spark, parse_json_strict("x", "struct<a: bigint>")["a"], expected
    )


def test_json_kinds(spark):
    kinds = {
        "1": "integer",
        "1.0": "number",
        "1e2": "number",
        "9" * 19: "number",
        '"1"': "string",
    }
    kinds |= {"true": "boolean", "null": "null", "[]": "array", "{}": "object"}
    df = create_df(spark, {"x": "string"}, [(text,) for text in kinds]).withColumn(
        "v", parse_json_strict("x", "variant")
    )
    assert dict(df.select("x", json_kind("v")).collect()) == kinds


def test_snake_case(spark):
    expected = {
        "Trip_Pickup_DateTime": "trip_pickup_date_time",
        "aB1CDe": "a_b1_cde",
        "PULocationID": "pulocation_id",
    }
    assert_expression_results(spark, snake_case("x"), expected)
