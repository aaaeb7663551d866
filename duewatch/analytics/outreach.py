"""Contact log analytics: channel effectiveness, non-payment reasons, non-response and over-contacting.

Per-member analyses first aggregate the log to one row per member and day. This bounds each window
partition by the number of days, even for a skewed catch-all account with a third of all attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.functions.parsing import id_value
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import (
    ascending,
    sort_key_struct,
    descending,
    top_n_per_group,
)
from duewatch.plans.attempts import (
    attempts_per_day,
    deduplicate_attempts,
    flag_outcomes,
    add_parsed_columns,
)
from duewatch.sources.tables import Tables


def compute_channel_effectiveness(
    contacts: DataFrame, response_map: DataFrame
) -> DataFrame:
    """Aggregate attempts and their outcomes by channel and week. Weeks start on Monday."""
    attempts = add_parsed_columns(
        deduplicate_attempts(contacts), "contact_day", "promise_day"
    )
    return (
        flag_outcomes(attempts, response_map)
        .groupBy(*aliased_columns(week_start="trunc(contact_day, 'week')"), "action")
        .agg(
            *aliased_columns(
                attempts="count(*)",
                reached="count_if(is_reached)",
                reached_directly="count_if(is_direct)",
                agreed="count_if(is_agreed)",
                promises="count(promise_day)",
            )
        )
        .selectExpr(
            "*",
            "reached_directly / attempts AS direct_rate",
            "try_divide(agreed, reached_directly) AS agreement_rate",
        )
    )


def rank_nonpayment_reasons(
    contacts: DataFrame, profiles: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` non-payment reasons per profile group, counting each member's latest reason."""
    reasons = add_parsed_columns(
        contacts.filter("reason <> ''"), "member_id", "contact_day"
    )
    reasons = reasons.filter("member_id IS NOT NULL")
    sort_key = sort_key_struct(
        reasons, [*descending("contact_day"), *ascending("reason")]
    )
    latest_reasons = reasons.groupBy("member_id").agg(
        *aliased_columns(reason=f"min({sort_key}).reason")
    )
    profile_groups = profiles.select(
        id_value("member_id").alias("member_id"), "profile_group"
    ).distinct()
    reason_counts = (
        lookup_join(latest_reasons, profile_groups, ["member_id"])
        .groupBy("profile_group", "reason")
        .agg(*aliased_columns(members="count(*)"))
    )
    sort_order = [*descending("members"), *ascending("reason")]
    top_reasons = top_n_per_group(
        reason_counts, ["profile_group"], sort_order, top_n, "reason_rank"
    )
    totals = reason_counts.groupBy("profile_group").agg(
        *aliased_columns(total="sum(members)")
    )
    return lookup_join(top_reasons, totals, ["profile_group"]).selectExpr(
        "profile_group", "reason_rank", "reason", "members", "members / total AS share"
    )


def find_unresponsive_members(
    contacts: DataFrame,
    response_map: DataFrame,
    settings: Settings,
    min_streak: int = 5,
) -> DataFrame:
    """Return the members whose last ``min_streak`` or more contact days all went unanswered."""
    contact_days = (
        flag_outcomes(
            add_parsed_columns(contacts, "member_id", "contact_day"), response_map
        )
        .filter(
            f"member_id IS NOT NULL AND contact_day <= {literal(settings.run_date)}"
        )
        .groupBy("member_id", "contact_day")
        .agg(*aliased_columns(answered="bool_or(is_reached)"))
    )
    last_answered_day = """max(if(answered, contact_day, NULL))
        OVER (PARTITION BY member_id ORDER BY contact_day)"""
    return (
        contact_days.selectExpr("*", f"{last_answered_day} AS since")
        .groupBy("member_id", "since")
        .agg(
            *aliased_columns(
                days="count(*)",
                streak="count_if(NOT answered)",
                until="max(contact_day)",
            )
        )
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                contact_days="sum(days)",
                open_streak="max_by(streak, until)",
                longest_streak="max(streak)",
                last_answered="max(since)",
            )
        )
        .filter(f"open_streak >= {min_streak}")
    )


def find_overcontacted_members(
    contacts: DataFrame, max_attempts: int = 7, window_days: int = 7
) -> DataFrame:
    """Return the members with more than ``max_attempts`` attempts in any rolling ``window_days`` window."""
    rolling_attempts = f"""sum(attempts) OVER (
        PARTITION BY member_id ORDER BY unix_date(contact_day) RANGE {window_days - 1} PRECEDING)"""
    return (
        attempts_per_day(contacts)
        .selectExpr("*", f"{rolling_attempts} AS load")
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                peak_load="max(load)",
                peak_day="min(struct(-load, contact_day)).contact_day",
                days_over=f"count_if(load > {max_attempts})",
                attempts="sum(attempts)",
            )
        )
        .filter("days_over > 0")
    )


def channel_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report weekly contact counts, direct-contact rates and agreement rates per collection channel."""
    tables = Tables(spark, tables_dir)
    return compute_channel_effectiveness(
        tables.read("contacts"), tables.read("response_map")
    )


def top_nonpayment_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the top three non-payment reasons per profile group, using each member's latest reason."""
    tables = Tables(spark, tables_dir)
    return rank_nonpayment_reasons(tables.read("contacts"), tables.current("profiles"))


def unanswered_streaks(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the members who have stopped answering and may need skip tracing."""
    tables = Tables(spark, tables_dir)
    return find_unresponsive_members(
        tables.read("contacts"), tables.read("response_map"), settings
    )


def contact_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the members with more than seven attempts in seven days, to help limit over-contacting."""
    return find_overcontacted_members(Tables(spark, tables_dir).read("contacts"))
