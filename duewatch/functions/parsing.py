"""Parse ids, numbers, dates, billing cutoffs and phone numbers from manually entered text.

Malformed input returns null instead of raising an error, with or without ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField

_NUMERIC_PATTERN = r"^ *+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)? *+\z"
_BILLING_CUT_PATTERN = r"Al (\d{2}) del Mes"


def id_value(text: str) -> Column:
    """Parse a numeric string as a 64-bit integer, or return null if it is not one.

    ``007``, ``7.0`` and ``70e-1`` all parse to 7.
    """
    return F.expr(_parse_integer_sql(text))


def int_value(text: str) -> Column:
    """Like ``id_value``, but for 32-bit integers."""
    return F.expr(f"try_cast({_parse_integer_sql(text)} AS INT)")


def number_value(text: str) -> Column:
    """Parse a numeric string as a finite double, or return null if it is not one."""
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_NUMERIC_PATTERN}' AND abs(double({text})) < double('Infinity')
             THEN double({text}) END""")


def cast_text_columns(fields: Iterable[StructField]) -> dict[str, Column]:
    """Build casts from string for the non-string fields. Dates and timestamps must be year-first."""
    parsers = {
        LongType(): id_value,
        IntegerType(): int_value,
        DoubleType(): number_value,
    }
    target_types = {
        field.name: field.dataType for field in fields if field.dataType != StringType()
    }
    return {
        name: parsers[dtype](name) if dtype in parsers else F.col(name).try_cast(dtype)
        for name, dtype in target_types.items()
    }


def date_value(text: str) -> Column:
    """Parse a leading day/month/year date, ignoring any trailing text such as a time."""
    return _parse_leading_date(text, "/")


def promise_date_value(text: str) -> Column:
    """Like ``date_value``, but also accept hyphens, which collectors use in promise dates."""
    return _parse_leading_date(text, "[/-]")


def cut_day(text: str) -> Column:
    """Extract the billing cutoff day from the last ``Al NN del Mes`` match or a plain number."""
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_BILLING_CUT_PATTERN}'
             THEN int(regexp_extract({text}, r'(?s)^.*{_BILLING_CUT_PATTERN}', 1))
             ELSE try_cast({_parse_integer_sql(text)} AS INT) END""")


def phone_number(text: str) -> Column:
    """Normalise a phone number to digits; null for placeholders (too short or a repeated digit)."""
    digits = rf"regexp_replace({text}, r'\D', '')"
    return F.expr(
        rf"CASE WHEN {digits} RLIKE r'^(?!(\d)\1*+\z)\d{{7}}' THEN {digits} END"
    )


def _parse_integer_sql(text: str) -> str:
    # Handle fractions and exponents with string operations. Casting to double or decimal
    # would round long ids or near-integer values, which could then match another member's id.
    digits = f"trim(TRAILING '0' FROM regexp_replace({text}, '[ .]|[eE].*', ''))"
    exponent = rf"double(regexp_extract({text} || 'e0', r'[eE]([+-]?\d+)', 1))"
    decimal_pos = rf"(length(regexp_extract({text}, r'^ *([+-]?\d*)', 1)) + {exponent})"
    return rf"""
        CASE WHEN {text} RLIKE r'^\d{{1,18}}\z' THEN bigint({text})
             WHEN {text} NOT RLIKE r'{_NUMERIC_PATTERN}' THEN NULL
             WHEN {text} NOT RLIKE '^[^eE]*[1-9]' THEN 0
             WHEN {decimal_pos} - length({digits}) BETWEEN 0 AND 18
             THEN try_cast(rpad({digits}, int({decimal_pos}), '0') AS BIGINT) END"""


def _parse_leading_date(text: str, separator: str) -> Column:
    pattern = rf"(?s)^(\d\d?){separator}(\d\d?){separator}(?!0000)(\d{{4}}).*"
    return F.expr(
        f"""
        CASE WHEN {text} RLIKE r'{pattern}'
             THEN try_cast(regexp_replace({text}, r'{pattern}', '$3-$2-$1') AS DATE) END"""
    )
