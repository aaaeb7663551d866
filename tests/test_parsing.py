"""Test parsing typed values from strings. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duewatch.functions import parsing
from duewatch.functions.expressions import literal
from duewatch.functions.scalars import row_digest
from tests.building import make_df
from tests.comparing import parse_exact_id


def read(spark, parser, texts):
    return dict(
        make_df(spark, "text string", zip(texts))
        .select("text", parser("text"))
        .collect()
    )


def test_id_values(spark):
    expected = {
        **dict.fromkeys(
            [
                "7",
                "007",
                " 7 ",
                "+7",
                "7.",
                "7.0",
                "7e0",
                "70e-1",
                ".7E1",
                "0" * 40 + "7",
            ],
            7,
        ),
        **dict.fromkeys(["0", "-0", "0.000", ".0", "0e99999999999"], 0),
        "-7": -7,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                ".",
                "-",
                "x",
                "7e",
                "e7",
                "1.234.567",
                "7 7",
                "7d",
                "0x7",
                "٧",
            ]
        ),
        **dict.fromkeys(
            [
                "7\n",
                "\t7",
                "NaN",
                "Infinity",
                "12.5",
                "7." + "0" * 50 + "1",
                "0." + "9" * 50,
            ]
        ),
        **dict.fromkeys(
            ["9223372036854775808", "1e19", "1e99999999999", "1e-99999999999"]
        ),
    }
    assert read(spark, parsing.id_value, expected) == expected


NUMERIC_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0019]{0,20}(\.[0005]{0,3})?([eE][+-]?[012]?[0-9]?)? ?", fullmatch=True
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(NUMERIC_LIKE_STRINGS, min_size=100, max_size=100, unique=True))
def test_id_values_match_exact_arithmetic(spark, texts):
    assert read(spark, parsing.id_value, texts) == {
        text: parse_exact_id(text) for text in texts
    }


def test_invalid_or_out_of_range_numbers_parse_to_null(spark):
    expected_ints = {"3.0": 3, "2147483647": 2**31 - 1, "2147483648": None, "2.5": None}
    assert read(spark, parsing.int_value, expected_ints) == expected_ints
    expected_doubles = {
        "-1.5e2": -150.0,
        ".5": 0.5,
        **dict.fromkeys([None, "1e999", "NaN", "1,5", "5f", "dos"]),
    }
    assert read(spark, parsing.number_value, expected_doubles) == expected_doubles


def test_parses_only_valid_day_first_dates(spark):
    expected = {
        **dict.fromkeys(
            ["5/7/2025", "05/07/2025 10:00", "05/07/20251", "05/07/2025\nx"],
            date(2025, 7, 5),
        ),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                None,
                "",
                "45843",
                "2025/07/05",
                "05-07-2025",
                " 05/07/2025",
                "5/7/25",
                "005/7/2025",
            ]
        ),
        **dict.fromkeys(
            ["31/02/2025", "29/02/1500", "00/07/2025", "01/13/2025", "01/01/0000"]
        ),
    }
    assert read(spark, parsing.date_value, expected) == expected


def test_promise_dates_may_use_hyphens(spark):
    expected = {
        **dict.fromkeys(["15/07/2025", "15-07-2025", "15/07-2025"], date(2025, 7, 15)),
        **dict.fromkeys(["2025-07-15", "15.07.2025", "fin de mes"]),
    }
    assert read(spark, parsing.promise_date_value, expected) == expected


def test_cut_days(spark):
    expected = {
        "Del 01 Al 05 del Mes": 5,
        "Al 05 del Mes o\nAl 20 del Mes.": 20,
        " 15 ": 15,
        **dict.fromkeys(
            [
                None,
                "Al 5 del Mes",
                "al 05 del mes",
                "Al 005 del Mes",
                "Sin corte",
                "4e9",
            ]
        ),
    }
    assert read(spark, parsing.cut_day, expected) == expected


def test_placeholder_phone_numbers_parse_to_null(spark):
    expected = {
        "(555) 01-00": "5550100",
        "0000001": "0000001",
        **dict.fromkeys([None, "555010", "777 7777"]),
    }
    assert read(spark, parsing.phone_number, expected) == expected


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "año\n😀",
        date(2025, 7, 15),
        1e22,
        -0.1,
        7,
        True,
        None,
    ]
    parsed_df = spark.range(1).select(*(F.expr(literal(value)) for value in values))
    assert list(parsed_df.first()) == values


def test_row_digest_avoids_concatenation_collisions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("-", None),
        (None, "-"),
        ("1:a", None),
        ("a", "-"),
    ]
    digests_df = make_df(spark, "x string, y string", rows * 2).select(
        row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)
