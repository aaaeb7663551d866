"""Recover missing member ids in the portfolio using record linkage."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.functions.parsing import phone_number
from duewatch.functions.scalars import first_match
from duewatch.operators.joins import null_safe_join, lookup_join
from duewatch.schemas import PHONE_COLUMNS
from duewatch.sources.tables import Tables

_OUTPUT_COLUMNS = (
    "snapshot_date",
    "member_name",
    "phone_mobile",
    "email",
    "campaign",
    "overdue_today",
)


def recover_missing_ids(portfolio: DataFrame) -> DataFrame:
    """Match each distinct row with a null id to members by name plus phone number or email.

    An id is recovered only if exactly one member matches across all snapshots.
    """
    null_id_rows = _add_match_keys(portfolio.filter("member_id IS NULL").distinct())
    search_keys = (
        null_id_rows.select("name", "clues")
        .distinct()
        .selectExpr("*", "explode(clues) AS clue")
    )
    member_keys = (
        _add_match_keys(portfolio.filter("member_id IS NOT NULL"))
        .filter("name <> ''")
        .selectExpr("member_id", "name", "explode(clues) AS clue")
        .distinct()
    )
    matches = (
        null_safe_join(search_keys, member_keys, ["name", "clue"], "inner")
        .groupBy("name", "clues")
        .agg(
            *aliased_columns(
                members="count(DISTINCT member_id)", least_id="min(member_id)"
            )
        )
    )
    outcome = first_match(
        [("members = 1", "recovered"), ("members > 1", "ambiguous")], "unmatched"
    )
    return lookup_join(null_id_rows, matches, ["name", "clues"]).select(
        *_OUTPUT_COLUMNS,
        *aliased_columns(
            candidates="coalesce(members, 0)",
            recovered_id="if(members = 1, least_id, NULL)",
        ),
        outcome.alias("outcome"),
    )


def _add_match_keys(df: DataFrame) -> DataFrame:
    def normalize_sql(column: str) -> str:
        return f"translate(trim({column}), '{ascii_lowercase}', '{ascii_uppercase}')"

    email = F.expr(f"if(contains(email, '@'), {normalize_sql('email')}, NULL)")
    contact_keys = F.sort_array(
        F.array_compact(F.array(email, *map(phone_number, PHONE_COLUMNS)))
    )
    return df.withColumns(
        {"name": F.expr(normalize_sql("member_name")), "clues": contact_keys}
    )


def missing_id_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the member id of portfolio rows that lack one from their name and contact details."""
    return recover_missing_ids(Tables(spark, tables_dir).read("portfolio"))
