"""DuckDB SQL fragments shared by the reference queries that the tests compare jobs against.

Each package's ``duckdb_sql`` module reimplements its jobs in plain SQL, favouring simplicity
over scalability. The queries read from views named after the input tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from duewatch.config import DEFAULT_SETTINGS

RUN_DATE = f"DATE '{DEFAULT_SETTINGS.run_date}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as a parenthesised list of string literals for an ``IN`` clause."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def current(table: str) -> str:
    """Return a subquery that selects the table's latest snapshot."""
    return f"(SELECT * FROM {table} WHERE snapshot_date = (SELECT max(snapshot_date) FROM {table}))"


def parse_id_sql(column: str) -> str:
    """Return SQL that parses an integer-valued string with up to 18 decimal places as BIGINT."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    decimal_sql = f"TRY_CAST(trim({column}, ' ') AS DECIMAL(38, 18))"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {decimal_sql} = trunc({decimal_sql})
        THEN TRY_CAST({decimal_sql} AS BIGINT) END"""


def parse_date_sql(column: str) -> str:
    """Return SQL that parses the leading day/month/year date of a string."""
    date_prefix = f"regexp_extract({column}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    return f"CAST(try_strptime({date_prefix}, '%d/%m/%Y') AS DATE)"


def parse_promise_date_sql(column: str) -> str:
    """Like ``parse_date_sql``, but also accept hyphens as separators."""
    return parse_date_sql(f"replace({column}, '-', '/')")


def cut_day(column: str) -> str:
    """Return SQL that extracts the day of the month from a billing cutoff string."""
    day_matches = f"regexp_extract_all({column}, 'Al ([0-9][0-9]) del Mes', 1)"
    return f"coalesce(CAST({day_matches}[-1] AS INTEGER), TRY_CAST({parse_id_sql(column)} AS INTEGER))"


def _response_flag_sql(flag: str) -> str:
    return f"""EXISTS (SELECT 1 FROM response_map m
        WHERE m.response IS NOT DISTINCT FROM c.response AND m.{flag} = 1)"""


ATTEMPTS = f"""(
    SELECT *, {parse_id_sql("debtor_id")} AS member_id, {parse_date_sql("contact_date")} AS contact_day,
        {parse_promise_date_sql("promise_date")} AS promise_day
    FROM (SELECT DISTINCT * FROM contacts))"""

FLAGGED_ATTEMPTS = f"""(
    SELECT *, {_response_flag_sql("contacted")} AS is_reached, {_response_flag_sql("direct_contact")} AS is_direct,
        {_response_flag_sql("effective")} AS is_agreed
    FROM {ATTEMPTS} c)"""
