"""Contact log audits: row validation, id consistency, date mode reconciliation and sampling."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULT_SETTINGS, DateMode, Settings
from duewatch.functions.expressions import literal, aliased_columns, quoted
from duewatch.functions.parsing import id_value
from duewatch.functions.scalars import first_match, row_digest
from duewatch.operators.deliveries import get_latest_snapshot
from duewatch.operators.joins import add_membership_flags, null_safe_join, lookup_join
from duewatch.operators.ordering import ascending, top_n_per_group
from duewatch.plans.attempts import deduplicate_attempts, add_parsed_columns
from duewatch.plans.contacts import summarise_contacts
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import OutputSet
from duewatch.sources.tables import Tables


def validate_contacts(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate and validate the contact log.

    ``copies`` counts each row's occurrences. ``faults`` lists its failed checks, or is null if
    the row is valid.
    """
    error_conditions = {
        "bad_id": "member_id IS NULL",
        "bad_contact_date": "contact_day IS NULL",
        "future_contact": f"contact_day > {literal(settings.run_date)}",
        "bad_promise_date": "promise_date IS NOT NULL AND promise_day IS NULL",
        "promise_before_contact": "promise_day < contact_day",
        "unknown_response": "NOT is_mapped",
    }
    errors_sql = ", ".join(
        f"if({condition}, '{code}', NULL)"
        for code, condition in error_conditions.items()
    )
    columns = [quoted(name) for name in contacts.columns]
    deduplicated = contacts.groupBy(*columns).agg(*aliased_columns(copies="count(*)"))
    flagged = add_membership_flags(
        add_parsed_columns(deduplicated), {"is_mapped": response_map}, ["response"]
    )
    return flagged.selectExpr(
        *columns, "copies", f"nullif(concat_ws(',', {errors_sql}), '') AS faults"
    )


def find_inconsistent_ids(
    contacts: DataFrame, portfolio: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return members logged under multiple id spellings or missing from the latest snapshot."""
    logged_members = (
        deduplicate_attempts(contacts)
        .groupBy("debtor_id")
        .agg(*aliased_columns(attempts="count(*)"))
        .withColumn("member_id", id_value("debtor_id"))
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                spellings="count(*)",
                main_spelling="min(struct(-attempts, debtor_id)).debtor_id",
                attempts="sum(attempts)",
            )
        )
        .filter("member_id IS NOT NULL")
    )
    lookups = {
        "is_current": get_latest_snapshot(portfolio),
        "is_ledger": ledger,
        "is_former": portfolio,
    }
    presence = first_match(
        ((flag, flag.removeprefix("is_")) for flag in lookups), "unknown"
    )
    return (
        add_membership_flags(logged_members, lookups, ["member_id"])
        .filter("spellings > 1 OR NOT is_current")
        .withColumn("presence", presence)
        .drop(*lookups)
    )


def compare_date_modes(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Return debtors whose follow-up differs between date modes, with both results side by side."""
    compared_columns = ("last_contact", "response", "promise_date", "promise_status")

    def build_summary(mode: DateMode) -> DataFrame:
        summary = summarise_contacts(
            contacts, response_map, replace(settings, date_mode=mode)
        )
        return summary.selectExpr(
            "debtor_id", *(f"{name} AS {mode}_{name}" for name in compared_columns)
        )

    return (
        null_safe_join(
            build_summary(DateMode.CALENDAR),
            build_summary(DateMode.TEXT),
            ["debtor_id"],
            "inner",
        )
        .filter(
            " OR ".join(
                f"calendar_{name} IS DISTINCT FROM text_{name}"
                for name in compared_columns
            )
        )
        .selectExpr(
            "debtor_id",
            *(f"{mode}_{name}" for name in compared_columns for mode in DateMode),
        )
    )


def draw_stratified_sample(
    contacts: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct attempts per collector and month.

    The rows with the lowest seeded hash are selected, so the sample is independent of row order
    and partitioning, and is deterministic across task retries.
    """
    stratum_keys = ["agent", "month_start"]
    attempts = (
        contacts.filter("agent IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "month_start": F.expr("trunc(date(logged_at), 'month')"),
                "lot": row_digest(contacts.columns, seed),
            }
        )
    )
    stratum_sizes = attempts.groupBy(*stratum_keys).agg(
        *aliased_columns(stratum_rows="count(*)")
    )
    sampled = top_n_per_group(
        attempts, stratum_keys, ascending("lot"), sample_size, "draw"
    )
    return lookup_join(sampled, stratum_sizes, stratum_keys).selectExpr(
        "month_start", "stratum_rows", *map(quoted, contacts.columns)
    )


def contact_quarantine(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the contact log into valid and invalid tables in one pass; return the invalid rows."""
    tables = Tables(spark, tables_dir)
    validated = validate_contacts(
        tables.read("contacts"), tables.read("response_map"), settings
    )
    validated = validated.selectExpr(
        "*", "if(faults IS NULL, 'clean', 'faulty') AS quality"
    )
    output_path = (
        f"{output_dir or new_scratch_path(spark, 'quarantine')}/checked_contacts"
    )
    outputs = OutputSet(spark, output_path, validated.schema, "quality")
    outputs.publish(validated, ["clean", "faulty"])
    return outputs.table("faulty").latest()


def contact_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find debtors logged under multiple spellings of one id, or with no current account."""
    tables = Tables(spark, tables_dir)
    return find_inconsistent_ids(
        tables.read("contacts"), tables.read("portfolio"), tables.read("ledger")
    )


def date_mode_reconciliation(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find debtors whose follow-up changes when dates are compared as dates instead of strings."""
    tables = Tables(spark, tables_dir)
    return compare_date_modes(
        tables.read("contacts"), tables.read("response_map"), settings
    )


def contact_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 attempts per collector and month for QA."""
    return draw_stratified_sample(Tables(spark, tables_dir).read("contacts"))
