"""Audits of join keys and manually maintained lookup tables."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.expressions import literal, sql_literals, aliased_columns
from duewatch.functions.parsing import cut_day, id_value
from duewatch.operators.joins import lookup_join, anti_join
from duewatch.plans.attempts import deduplicate_attempts
from duewatch.plans.report import ReportInputs
from duewatch.sources.tables import Tables


def profile_join_keys(inputs: ReportInputs) -> DataFrame:
    """Profile null, duplicate and most frequent join keys, with one row per input even if empty."""
    join_keys = {
        "portfolio": F.expr("member_id"),
        "ledger": F.expr("member_id"),
        "cut_calendar": F.expr("cut_day"),
        "segment_risk": F.expr("segment"),
        "contacts": id_value("debtor_id"),
        "response_map": F.expr("response"),
        "list_revesta": F.expr("member_id"),
        "list_acr": F.expr("member_id"),
        "enrolment": id_value("member_id"),
        "profiles": id_value("member_id"),
    }
    placeholder_rows = inputs.portfolio.sparkSession.sql(
        f"SELECT explode(array({sql_literals(join_keys)})) AS table_name, string(NULL) AS key, 0 AS weight"
    )
    key_dfs = (
        getattr(inputs, table_name).select(
            F.lit(table_name), key.cast("string"), F.lit(1)
        )
        for table_name, key in join_keys.items()
    )
    return (
        reduce(DataFrame.union, key_dfs, placeholder_rows)
        .groupBy("table_name", "key")
        .agg(*aliased_columns(n="sum(weight)"))
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                row_count="sum(n)",
                null_key_rows="sum(n) FILTER (WHERE key IS NULL)",
                distinct_keys="count(key)",
                repeated_keys="count(key) FILTER (WHERE n > 1)",
                top_key="(min(struct(-n, key)) FILTER (WHERE key IS NOT NULL)).key",
                top_key_rows="max(if(key IS NULL, 0, n))",
            )
        )
    )


def count_unmapped_responses(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Count distinct ``attempts`` for each response that is missing from the response map."""
    unmapped = anti_join(contacts, response_map, ["response"])
    return (
        deduplicate_attempts(unmapped)
        .groupBy("response")
        .agg(*aliased_columns(attempts="count(*)"))
    )


def find_unmapped_values(
    snapshot: DataFrame,
    contacts: DataFrame,
    cut_calendar: DataFrame,
    segment_risk: DataFrame,
    response_map: DataFrame,
) -> DataFrame:
    """Return raw values with no match in their lookup table, with the affected row counts."""
    cut_counts = (
        snapshot.groupBy("cut_text").count().withColumn("cut_day", cut_day("cut_text"))
    )
    segment_counts = snapshot.groupBy("segment").count()
    unmapped_by_lookup = {
        "cut_calendar": anti_join(cut_counts, cut_calendar, ["cut_day"]).drop(
            "cut_day"
        ),
        "segment_risk": anti_join(segment_counts, segment_risk, ["segment"]),
        "response_map": count_unmapped_responses(contacts, response_map),
    }
    tagged_dfs = (
        counts.selectExpr(literal(lookup), "*")
        for lookup, counts in unmapped_by_lookup.items()
    )
    return reduce(DataFrame.union, tagged_dfs).toDF("lookup", "raw_value", "row_count")


def suggest_spellings(
    contacts: DataFrame, response_map: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest mapped response within ``max_edits``, if any, for each unmapped one.

    Strings within that Levenshtein distance differ in length by at most ``max_edits``, so an
    equi-join on length finds every candidate without a cross join.
    """
    normalized = f"translate(trim(response), '{ascii_lowercase}', '{ascii_uppercase}')"
    unmapped = count_unmapped_responses(
        contacts.filter("response IS NOT NULL"), response_map
    ).selectExpr("*", f"{normalized} AS typed", f"length({normalized}) AS length")
    length_range = f"sequence(length({normalized}) - {max_edits}, length({normalized}) + {max_edits})"
    candidates = (
        response_map.select("response")
        .distinct()
        .selectExpr(
            "response AS suggestion",
            f"{normalized} AS known",
            f"explode({length_range}) AS length",
        )
    )
    return (
        lookup_join(unmapped, candidates, ["length"])
        .selectExpr("*", f"levenshtein(typed, known, {max_edits}) AS edits")
        .groupBy("response", "attempts")
        .agg(
            *aliased_columns(
                nearest="min(struct(edits, suggestion)) FILTER (WHERE edits >= 0)"
            )
        )
        .selectExpr(
            "response",
            "attempts",
            "nearest.suggestion",
            "nearest.edits AS edit_distance",
        )
    )


def join_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report null, duplicate and hot keys per input; duplicates silently fan out report rows."""
    return profile_join_keys(
        ReportInputs.from_tables(Tables(spark, tables_dir)).current()
    )


def unmapped_lookup_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find cuts, segments and responses missing from the manually maintained lookup tables."""
    tables = Tables(spark, tables_dir)
    return find_unmapped_values(
        tables.current("portfolio"),
        tables.read("contacts"),
        tables.read("cut_calendar"),
        tables.current("segment_risk"),
        tables.read("response_map"),
    )


def response_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match unmapped responses to mapped ones, to help extend the response map."""
    tables = Tables(spark, tables_dir)
    return suggest_spellings(tables.read("contacts"), tables.read("response_map"))
