"""Summarise the contact log into each debtor's best contact, last contact and attempt count.

Debtors are keyed by raw id, so ``007`` and ``7`` stay separate until the portfolio join. The
summary uses one mergeable aggregate instead of per-debtor windows. This allows partial
aggregation of a skewed catch-all id, and lets the daily, backfill and streaming jobs share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULT_SETTINGS, DateMode, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.functions.parsing import date_value, id_value, promise_date_value
from duewatch.operators.deliveries import report_date_columns
from duewatch.operators.joins import lookup_join_salted, with_group_aggregates
from duewatch.operators.ordering import (
    ascending,
    sort_key_struct,
    descending,
    add_global_row_number,
)
from duewatch.plans.attempts import (
    deduplicate_attempts,
    deduplicate_attempts_by_debtor,
    rank_responses,
)
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

# Best outcome first, then most recent. The remaining keys break ties deterministically.
BEST_ATTEMPT_ORDER = [
    *ascending("response_rank"),
    *descending("contact_day"),
    *ascending("response", "action", "promise_date", "reason"),
    *ascending("contacted", "direct_contact", "effective"),
]

SUMMARY_COLUMNS = [
    "debtor_id",
    "member_id",
    "last_contact",
    "promise_date",
    "promise_status",
    "action",
    "response",
    "reason",
    "contacted",
    "direct_contact",
    "effective",
    "contact_count",
]

# If any attempt has no date, the debtor's last contact date is unknown.
LAST_CONTACT = "if(undated, NULL, latest)"
DEBTOR_AGGREGATES = {
    "latest": "max(contact_day)",
    "undated": "bool_or(contact_date IS NULL)",
    "contact_count": "count(*)",
}
_MERGE_FUNCTIONS = {
    "best": "min",
    "latest": "max",
    "undated": "bool_or",
    "contact_count": "sum",
}


def rank_attempts(
    attempts: DataFrame, response_map: DataFrame, mode: DateMode
) -> DataFrame:
    """Add the sort columns for ``BEST_ATTEMPT_ORDER``. In text mode ``contact_day`` is unparsed."""
    contact_day = (
        date_value("contact_date")
        if mode is DateMode.CALENDAR
        else F.expr("contact_date")
    )
    return rank_responses(attempts, response_map).withColumn("contact_day", contact_day)


def aggregate_attempts(
    ranked_df: DataFrame, keys: Sequence[str] = ("debtor_id",)
) -> DataFrame:
    """Aggregate ranked attempts to one row per key."""
    best_expr = f"min({sort_key_struct(ranked_df, BEST_ATTEMPT_ORDER)})"
    return ranked_df.groupBy(*keys).agg(
        *aliased_columns(best=best_expr, **DEBTOR_AGGREGATES)
    )


def aggregate_contact_log(
    contacts: DataFrame, response_map: DataFrame, mode: DateMode, **extra_keys: Column
) -> DataFrame:
    """Aggregate the raw log by debtor and any extra keys, shuffling its rows only once."""
    keys = ["debtor_id", *extra_keys]
    ranked_df = rank_attempts(
        deduplicate_attempts_by_debtor(contacts), response_map, mode
    )
    partial_aggregates = aggregate_attempts(
        ranked_df.withColumns(extra_keys), [*keys, "_piece"]
    )
    merge_exprs = {
        name: f"{merge_fn}({name})" for name, merge_fn in _MERGE_FUNCTIONS.items()
    }
    return partial_aggregates.groupBy(*keys).agg(*aliased_columns(**merge_exprs))


def accumulate_aggregates(increments: DataFrame) -> DataFrame:
    """Compute each debtor's running aggregates by ``report_date``, valid until ``next_date``."""
    window = "OVER (PARTITION BY debtor_id ORDER BY report_date)"
    return increments.selectExpr(
        "debtor_id",
        "report_date",
        f"lead(report_date) {window} AS next_date",
        *(
            f"{merge_fn}({name}) {window} AS {name}"
            for name, merge_fn in _MERGE_FUNCTIONS.items()
        ),
    )


def add_promise_status(df: DataFrame, mode: DateMode, as_of: str) -> DataFrame:
    """Add each row's promise status as of the date given by the SQL expression ``as_of``."""
    if mode is DateMode.CALENDAR:
        due_date = promise_date_value("promise_date")
        today = as_of
    else:
        due_date = F.expr("promise_date")
        today = f"date_format({as_of}, 'dd-MM-yyyy')"
    status = rules.promise_status("promise_date", "_due", today)
    return (
        df.withColumn("_due", due_date)
        .withColumn("promise_status", status)
        .drop("_due")
    )


def finalize_aggregates(aggregates: DataFrame, mode: DateMode, as_of: str) -> DataFrame:
    """Convert aggregates to summary rows. Text mode also returns the raw ``last_contact`` string."""
    date_cols = report_date_columns(aggregates)
    output_cols = [*date_cols, *SUMMARY_COLUMNS]
    derived_cols = {"member_id": id_value("debtor_id")}
    if mode is DateMode.TEXT:
        derived_cols.update(
            last_contact=date_value("last_contact"),
            last_contact_text=F.expr("last_contact"),
        )
        output_cols.append("last_contact_text")
    best_attempts = aggregates.selectExpr(
        *date_cols,
        "debtor_id",
        "contact_count",
        "best.*",
        f"{LAST_CONTACT} AS last_contact",
    )
    return add_promise_status(
        best_attempts.withColumns(derived_cols), mode, as_of
    ).selectExpr(*output_cols)


def summarise_contacts(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Return each debtor's best attempt, with the count and last date across all attempts."""
    aggregates = aggregate_contact_log(contacts, response_map, settings.date_mode)
    return finalize_aggregates(
        aggregates, settings.date_mode, literal(settings.run_date)
    )


def materialize_summary(
    contacts: DataFrame, response_map: DataFrame, settings: Settings
) -> DataFrame:
    """Materialize ``summarise_contacts`` in shared storage so later stages do not rescan the log."""
    return materialize(summarise_contacts(contacts, response_map, settings))


def join_summary(accounts: DataFrame, summary: DataFrame) -> DataFrame:
    """Join accounts to the summary of each raw variant of their id, and on ``report_date`` if present.

    A valid id has few variants, but any number of raw ids can parse to null, and each matches every
    account with a null id. These rows are counted first, so the summary should be materialized.
    """
    join_keys = ["member_id", *report_date_columns(summary)]
    return lookup_join_salted(
        accounts, summary, join_keys, measured=summary.filter("member_id IS NULL")
    )


def sort_attempts(ranked_df: DataFrame) -> DataFrame:
    """Add a global ``sort_position`` to ranked attempts, ordered by debtor and then best first."""
    hashed_df = ranked_df.selectExpr("*", "xxhash64(*) AS spread")
    order = [*ascending("debtor_id"), *BEST_ATTEMPT_ORDER, *ascending("spread")]
    projected_df = hashed_df.selectExpr("contact_date", *(key.column for key in order))
    return add_global_row_number(projected_df, order, "sort_position").drop("spread")


def rank_history(contacts: DataFrame, response_map: DataFrame) -> DataFrame:
    """Rank the deduplicated log by debtor and best outcome, adding debtor aggregates to every row."""
    ranked_df = rank_attempts(
        deduplicate_attempts(contacts), response_map, DateMode.CALENDAR
    )
    aggregates = {"start": "min(sort_position)", **DEBTOR_AGGREGATES}
    return with_group_aggregates(
        sort_attempts(ranked_df), ["debtor_id"], **aggregates
    ).selectExpr(
        "sort_position",
        "debtor_id",
        "sort_position - start + 1 AS debtor_position",
        "response_rank",
        "contact_day",
        "response",
        "action",
        "promise_date",
        "reason",
        "contact_count",
        f"{LAST_CONTACT} AS last_contact",
    )


def contact_summary(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each debtor's best contact, promise status, last contact date and attempt count."""
    tables = Tables(spark, tables_dir)
    return summarise_contacts(
        tables.read("contacts"), tables.read("response_map"), settings
    )


def contact_summary_text_dates(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the contact summary with dates compared as strings, plus the raw last contact string."""
    return contact_summary(
        spark, tables_dir, replace(settings, date_mode=DateMode.TEXT)
    )


def contact_history_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full contact log, numbered by debtor and then best outcome first."""
    tables = Tables(spark, tables_dir)
    return rank_history(tables.read("contacts"), tables.read("response_map"))
