"""Account enrichment stages: roll state, priority, follow-up, offers and tenure.

Lookup tables are maintained manually and may have duplicate keys, giving one account row per
match. Multi-day account data has a ``report_date``, which replaces the run date and is an
additional join key for any input that also has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal
from duewatch.functions.parsing import cut_day, id_value
from duewatch.functions.scalars import cap_value, fill_blank, fill_null
from duewatch.operators.deliveries import report_date_columns
from duewatch.operators.joins import (
    add_membership_flags,
    lookup_join,
    lookup_join_compacted,
)
from duewatch.plans.contacts import SUMMARY_COLUMNS, join_summary, materialize_summary
from duewatch.plans.enrolment import get_latest_enrolment
from duewatch.sources.tables import Tables


def add_roll_state(
    accounts: DataFrame, cut_calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add the billing cutoff day, whether it has passed, and the arrears roll state."""
    with_cut_day = accounts.withColumn("cut_day", cut_day("cut_text"))
    return (
        lookup_join(with_cut_day, cut_calendar, ["cut_day"])
        .withColumn(
            "cut_passed", rules.cut_passed("fall_day", _as_of_date(accounts, settings))
        )
        .withColumns(
            {
                "roll_state": rules.roll_state(
                    "cut_passed", "age_initial", "age_today"
                ),
                "age_capped": cap_value("age_initial", settings.age_cap),
            }
        )
    )


def add_work_priority(
    accounts: DataFrame, segment_risk: DataFrame, settings: Settings
) -> DataFrame:
    """Add the amount band, the segment's risk and the resulting priority."""
    band = rules.amount_band(
        "overdue_period", settings.low_amount, settings.high_amount
    )
    return add_risk(accounts.withColumn("amount_band", band), segment_risk)


def add_risk(banded_accounts: DataFrame, segment_risk: DataFrame) -> DataFrame:
    """Add the risk (low by default) and work priority to rows that have an amount band."""
    join_keys = _keys(segment_risk, "segment")
    return (
        lookup_join(
            banded_accounts, segment_risk.selectExpr(*join_keys, "risk"), join_keys
        )
        .withColumn("risk", fill_null("risk", rules.LOW_RISK))
        .withColumn("work_priority", rules.work_priority("risk", "amount_band"))
    )


def add_follow_up(
    accounts: DataFrame, summary: DataFrame, settings: Settings
) -> DataFrame:
    """Join the materialized contact summary to accounts with a roll state and add follow-up flags."""
    as_of = _as_of_date(accounts, settings)
    joined_df = join_summary(
        accounts, _filter_joinable(summary.drop("debtor_id"), settings)
    )
    return joined_df.withColumns(
        {
            "response": fill_blank("response", rules.NOT_WORKED),
            "promise_kept": rules.promise_kept("effective", "roll_state"),
            "recent_contact": rules.recent_contact(
                "last_contact", as_of, settings.recent_contact_days
            ),
            "worked_flag": rules.worked_flag("response"),
        }
    )


def add_offers(
    accounts: DataFrame, revesta: DataFrame, acr: DataFrame, settings: Settings
) -> DataFrame:
    """Flag each account's relief offer eligibility and balances too small to collect.

    No account is eligible for the third offer, financial relief, but its column is retained.
    """
    offer_lists = {
        "in_revesta": _filter_joinable(revesta, settings),
        "in_acr": _filter_joinable(acr, settings),
    }
    flagged_df = add_membership_flags(
        accounts, offer_lists, _keys(revesta, "member_id"), (rules.YES, rules.NO)
    )
    return flagged_df.withColumns(
        {
            "in_relief": F.lit(rules.NO),
            "small_balance": rules.small_balance(
                "overdue_today", settings.small_balance_limit
            ),
        }
    )


def add_tenure(
    accounts: DataFrame, enrolment: DataFrame, settings: Settings
) -> DataFrame:
    """Add the latest enrolment date, tenure in months and tenure band."""
    enrolment_dates = get_latest_enrolment(enrolment).selectExpr(
        "member_id", "joined_on"
    )
    return (
        lookup_join(
            accounts, _filter_joinable(enrolment_dates, settings), ["member_id"]
        )
        .withColumn(
            "tenure_months",
            rules.tenure_months("joined_on", _as_of_date(accounts, settings)),
        )
        .withColumn("tenure_band", rules.tenure_band("tenure_months"))
    )


def add_profile(
    accounts: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Add the profile group, returning one row per matching profile row, including duplicates."""
    join_keys = _keys(profiles, "member_id")
    parsed_profiles = profiles.withColumn("member_id", id_value("member_id"))
    profile_groups = parsed_profiles.selectExpr(*join_keys, "profile_group")
    return lookup_join_compacted(
        accounts, _filter_joinable(profile_groups, settings), join_keys
    )


def _keys(lookup_df: DataFrame, key: str) -> list[str]:
    return [key, *report_date_columns(lookup_df)]


def _as_of_date(accounts: DataFrame, settings: Settings) -> str:
    return (
        "report_date" if report_date_columns(accounts) else literal(settings.run_date)
    )


def _filter_joinable(lookup_df: DataFrame, settings: Settings) -> DataFrame:
    return (
        lookup_df
        if settings.match_null_ids
        else lookup_df.filter("member_id IS NOT NULL")
    )


def roll_states(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return this month's arrears roll state for every account in today's snapshot."""
    tables = Tables(spark, tables_dir)
    states_df = add_roll_state(
        tables.current("portfolio"), tables.read("cut_calendar"), settings
    )
    return states_df.selectExpr(
        "member_id",
        "cut_text",
        "age_initial",
        "age_today",
        "cut_day",
        "fall_day",
        "cut_passed",
        "roll_state",
        "age_capped",
    )


def work_priorities(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the work priority of every account in today's snapshot, using this month's risks."""
    tables = Tables(spark, tables_dir)
    priorities_df = add_work_priority(
        tables.current("portfolio"), tables.current("segment_risk"), settings
    )
    return priorities_df.selectExpr(
        "member_id", "segment", "overdue_period", "amount_band", "risk", "work_priority"
    )


def contact_follow_up(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each account was worked, was worked recently, and kept its payment promise."""
    tables = Tables(spark, tables_dir)
    states_df = roll_states(spark, tables_dir, settings).selectExpr(
        "member_id", "roll_state"
    )
    summary = materialize_summary(
        tables.read("contacts"), tables.read("response_map"), settings
    )
    return add_follow_up(states_df, summary.selectExpr(*SUMMARY_COLUMNS), settings)


def offer_eligibility(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return relief offer eligibility for every account in today's snapshot."""
    tables = Tables(spark, tables_dir)
    accounts = tables.current("portfolio").selectExpr("member_id", "overdue_today")
    return add_offers(
        accounts, tables.current("list_revesta"), tables.current("list_acr"), settings
    )


def member_tenure(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the tenure in months and tenure band of every account in today's snapshot."""
    tables = Tables(spark, tables_dir)
    tenure_df = add_tenure(
        tables.current("portfolio"), tables.read("enrolment"), settings
    )
    return tenure_df.selectExpr("member_id", "tenure_months", "tenure_band")
