"""Build the contact centre's dial list and find gaps in contact with delinquent members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.analytics.members import find_arrears_periods
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, sql_literals, aliased_columns
from duewatch.functions.parsing import phone_number
from duewatch.operators.joins import lookup_join
from duewatch.plans.attempts import add_parsed_columns
from duewatch.plans.report import select_report_accounts, load_current_inputs
from duewatch.schemas import PHONE_COLUMNS
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import publish
from duewatch.sources.tables import Tables


def build_dial_list(report: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct valid phone numbers of each member above the small-balance limit.

    Numbers are ranked by source column, then by how few members share them. A member with no
    valid number gets one row with null phone fields. Each window partition holds only one
    member's distinct numbers.
    """
    balance_limit = literal(settings.small_balance_limit)
    member_phones = (
        report.filter(f"member_id IS NOT NULL AND overdue_today > {balance_limit}")
        .selectExpr(
            "member_id",
            f"posexplode(array({', '.join(PHONE_COLUMNS)})) AS (choice, text)",
        )
        .groupBy("member_id", phone_number("text").alias("phone"))
        .agg(*aliased_columns(choice="min(choice)"))
    )
    members_per_phone = (
        member_phones.filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(*aliased_columns(shared_by="count(*)"))
    )
    window_spec = (
        "PARTITION BY member_id ORDER BY phone IS NULL, choice, shared_by, phone"
    )
    return (
        lookup_join(member_phones, members_per_phone, ["phone"])
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter("phone IS NOT NULL OR place = 1")
        .selectExpr(
            "member_id",
            "phone",
            f"if(phone IS NULL, NULL, array({sql_literals(PHONE_COLUMNS)})[choice]) AS source",
            "shared_by",
            "if(phone IS NULL, NULL, place) AS dial_order",
        )
    )


def find_neglect_spells(
    portfolio: DataFrame,
    contacts: DataFrame,
    settings: Settings,
    lookback_days: int,
    shift: int,
) -> DataFrame:
    """Find date ranges in which a delinquent member had no recent contact attempt.

    Only dates since the start of the contact log are considered. An attempt stays recent for
    ``lookback_days + shift`` days after it is made. Each spell is the intersection of an arrears
    period and a gap between attempts, which avoids exploding to one row per day.
    """
    run_date = literal(settings.run_date)
    arrears_flags = portfolio.selectExpr(
        "member_id", "snapshot_date", "int(age_today > 0) AS age_today"
    )
    arrears_periods = (
        find_arrears_periods(arrears_flags)
        .filter("age_today = 1")
        .withColumn("log_start", contacts.selectExpr("date(min(logged_at))").scalar())
    )
    attempt_dates = (
        add_parsed_columns(contacts, "member_id", "contact_day")
        .filter(f"member_id IS NOT NULL AND contact_day <= {run_date}")
        .groupBy("member_id")
        .agg(*aliased_columns(tried="sort_array(collect_set(contact_day))"))
    )
    first_day_sql = (
        f"greatest(valid_from, log_start, last_attempt + {lookback_days + shift + 1})"
    )
    ended_by_sql = f"""CASE WHEN last_day = {run_date} THEN 'open'
        WHEN next_attempt = last_day + 1 THEN 'attempt' ELSE 'not_delinquent' END"""
    return (
        lookup_join(arrears_periods, attempt_dates, ["member_id"])
        .selectExpr("*", "explode(sequence(0, coalesce(array_size(tried), 0))) AS gap")
        .select(
            "*",
            *aliased_columns(
                last_attempt="get(tried, gap - 1)", next_attempt="get(tried, gap)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                first_day=first_day_sql,
                last_day=f"least(valid_to - 1, next_attempt - 1, {run_date})",
            ),
        )
        .filter("first_day <= last_day AND log_start IS NOT NULL")
        .selectExpr(
            "member_id",
            "first_day",
            "last_day",
            "datediff(last_day, first_day) + 1 AS days",
            "last_attempt",
            f"{ended_by_sql} AS ended_by",
        )
    )


def dialler_list(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the run date's dial list of normalized numbers, deduplicated and ranked per member."""
    accounts = select_report_accounts(
        load_current_inputs(Tables(spark, tables_dir), settings), settings
    )
    table_path = f"{output_dir or new_scratch_path(spark, 'dialler')}/dialler_list"
    return publish(
        build_dial_list(accounts, settings),
        f"{table_path}/run_date={settings.run_date}",
    )


def neglect_spells(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    lookback_days: int = 3,
    shift: int = 1,
) -> DataFrame:
    """Return each period in which a delinquent member had no recent attempt, and why it ended."""
    tables = Tables(spark, tables_dir)
    return find_neglect_spells(
        tables.read("portfolio"),
        tables.read("contacts"),
        settings,
        lookback_days,
        shift,
    )
