"""Test column functions on individual values. Postcodes and phone numbers are synthetic."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from quotemill.functions import casts, delimited, flat_json, text, times
from quotemill.operators.reshape import create_local_dataframe
from tests import by_hand
from tests.support import arrow_to_rows

PARSING_CASES = {
    "int": {
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "12.7", "1e3", "\t1", "1\n", "٣", "", " ", "-", None]
        ),
    },
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "double": {"-1.50": -1.5, "3": 3.0, **dict.fromkeys(["NaN", "1.", "1e3"])},
    "boolean": {
        **dict.fromkeys(["TRUE", " t", "Yes ", "y", "1"], True),
        **dict.fromkeys(["False", "F", "no", "N", "0"], False),
        **dict.fromkeys(["on", "2", "Null", "true\n", "yeſ"]),
    },
    "timestamp_ntz": {
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "31/03/2024 01:30": datetime(2024, 3, 31, 1, 30),
        **dict.fromkeys(
            ["29/02/2025 10:00", "1/02/2025 10:00", "01/02/2025 24:00", "2025-02-01"]
        ),
    },
}


def apply_to_texts(spark, function, texts) -> dict:
    """Apply a column function to each string and return a mapping from input to result."""
    df = create_local_dataframe(spark, [(value,) for value in texts], "text string")
    return dict(arrow_to_rows(df.select("text", function(F.col("text")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", PARSING_CASES)
def test_strict_cast_parses_only_well_formed_strings(spark, sql_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = PARSING_CASES[sql_type]
    assert (
        apply_to_texts(
            session, lambda value: casts.strict_cast(value, sql_type), expected
        )
        == expected
    )


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(7) for line in product('a,"\\', repeat=length)
    ]

    def split_line(line):
        has_valid_quoting = delimited.field_count(line, ",") > 0
        return F.when(has_valid_quoting, delimited.split_fields(line, ",")).otherwise(
            F.array()
        )

    expected = {line: by_hand.parse_fields(line) for line in lines}
    assert apply_to_texts(spark, split_line, lines) == expected
    counts = apply_to_texts(spark, lambda line: delimited.field_count(line, ","), lines)
    assert counts == {line: len(fields) for line, fields in expected.items()}


def test_long_fields_are_not_truncated(spark):
    note = 'say "hi", ' * 50_000
    line = 'a,"' + note.replace('"', '""') + '",b'
    fields = apply_to_texts(
        spark, lambda value: delimited.split_fields(value, ","), [line]
    )[line]
    assert fields == ["a", note, "b"]
    json_line = '{"note": "' + note.replace('"', '\\"') + '"}'
    assert apply_to_texts(spark, flat_json.is_flat_object, [json_line])[json_line]


@pytest.mark.parametrize("number", ["1.50", "-0", "1E+3", "-12", "1" * 30])
def test_json_values_preserve_literal_formatting(spark, number):
    line = '{"a": ' + number + ', "b": true, "c": null, "\\u0064": "x\\": 1"}'
    members = apply_to_texts(spark, flat_json.object_members, [line])[line]
    expected = [("a", number), ("b", "true"), ("c", None), ("d", 'x": 1')]
    assert [(member["key"], member["value"]) for member in members] == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.phone_digits,
            {"(07700) 900-001": "07700900001", "123456": None, "0000000": None},
        ),
        (
            text.postcode_area,
            {"zz1 1zz": "ZZ", "Z9": "Z", "ZZZ1": "unknown", None: "unknown"},
        ),
        (text.normal_code, {" zz1 é": "ZZ1é"}),
        (text.normal_header, {" Income_Check id": "incomecheckid"}),
        (
            flat_json.is_flat_object,
            {"{}": True, '{"a":[]}': False, "{} x": False, "1": False},
        ),
    ],
)
def test_string_normalization_and_validation(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("a", "b"),
    ]
    df = create_local_dataframe(spark, rows, "x string, y string")
    assert len(set(arrow_to_rows(df.select(text.fingerprint("x", "y"))))) == len(
        set(rows)
    )


def test_time_arithmetic_ignores_dst_transitions(spark):
    london_dst_gap_time = datetime(2024, 3, 31, 1, 30)
    rows = [(datetime(2024, 3, 30, 23), london_dst_gap_time)]
    result_df = create_local_dataframe(
        spark, rows, "a timestamp_ntz, b timestamp_ntz"
    ).select(
        times.elapsed("a", "b", times.HOUR),
        times.hour_start("b"),
        times.month_from_number(times.month_number("b") + 10),
        times.time_literal(london_dst_gap_time) == F.col("b"),
    )
    assert arrow_to_rows(result_df) == [
        (2.5, datetime(2024, 3, 31, 1), date(2025, 1, 1), True)
    ]
