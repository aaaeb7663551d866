"""Audits of the portfolio snapshots, the ledger, and the report population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.functions.parsing import id_value
from duewatch.functions.scalars import first_match
from duewatch.operators.distinct import count_duplicates
from duewatch.operators.joins import lookup_join
from duewatch.plans import report
from duewatch.plans.accounts import add_tenure
from duewatch.plans.ledger import cohort_condition
from duewatch.sources.tables import Tables


def funnel_outcome(settings: Settings) -> Column:
    """Label a portfolio row with the first filter that drops or reroutes it, else ``reported``."""

    def not_in_sql(column: str, values: tuple[str, ...]) -> str:
        return f"({sql_in(column, values)}) IS NOT TRUE"

    return first_match(
        [
            (not_in_sql("client_type", settings.client_types), "client_type"),
            (cohort_condition(settings), "cohort"),
            (not_in_sql("status", settings.statuses), "status"),
            (not_in_sql("campaign", settings.working_campaigns), "campaign"),
            (not_in_sql("campaign", settings.report_campaigns), "working_only"),
        ],
        "reported",
    )


def build_population_funnel(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate row count, member count and overdue amount by snapshot and funnel outcome."""
    return portfolio.groupBy(
        "snapshot_date", funnel_outcome(settings).alias("outcome")
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            members="count(DISTINCT member_id)",
            overdue_total="coalesce(sum(overdue_today), 0)",
        )
    )


def profile_snapshots(portfolio: DataFrame) -> DataFrame:
    """Count rows, duplicates and missing or invalid values in each snapshot."""
    is_invalid_age = "(age_initial >= 0 AND age_today >= 0) IS NOT TRUE"
    is_invalid_amount = "(overdue_period >= 0 AND overdue_today >= 0) IS NOT TRUE"
    flagged = portfolio.selectExpr(
        "*", f"{is_invalid_age} AS bad_age", f"{is_invalid_amount} AS bad_amount"
    )
    member_stats = (
        count_duplicates(flagged, "snapshot_date", "member_id", "bad_age", "bad_amount")
        .groupBy("snapshot_date", "member_id")
        .agg(
            *aliased_columns(
                all_rows="sum(copies)",
                distinct_rows="count(*)",
                bad_ages="sum(if(bad_age, copies, 0))",
                bad_amounts="sum(if(bad_amount, copies, 0))",
            )
        )
    )
    snapshot_stats = member_stats.groupBy("snapshot_date").agg(
        *aliased_columns(
            row_count="sum(all_rows)",
            repeated_rows="sum(all_rows - distinct_rows)",
            members="count(member_id)",
            conflicting_members="count(member_id) FILTER (WHERE distinct_rows > 1)",
            null_id_rows="sum(if(member_id IS NULL, all_rows, 0))",
            bad_age_rows="sum(bad_ages)",
            bad_amount_rows="sum(bad_amounts)",
        )
    )
    # The unpartitioned window is safe because its input has only one row per snapshot.
    return snapshot_stats.selectExpr(
        "*", "row_count - lag(row_count) OVER (ORDER BY snapshot_date) AS row_change"
    )


def compare_ledger(
    ledger: DataFrame, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each member's first-seen arrears in the ledger with those in the snapshot."""
    ledger_arrears = (
        ledger.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                first_seen="min(first_seen)",
                days_in_ledger=f"datediff({literal(settings.run_date)}, min(first_seen))",
                ledger_age="max(age_today)",
                ledger_overdue="max(overdue_today)",
            )
        )
    )
    current_arrears = snapshot.groupBy("member_id").agg(
        *aliased_columns(
            live_age="max(age_today)",
            live_overdue="max(overdue_today)",
            live_rows="count(*)",
        )
    )
    standing = first_match(
        [
            ("live_rows IS NULL", "gone"),
            ("live_age = 0", "cured"),
            ("live_age < ledger_age", "better"),
            ("live_age = ledger_age", "same"),
            ("live_age > ledger_age", "worse"),
        ],
        "unknown",
    )
    joined = lookup_join(ledger_arrears, current_arrears, ["member_id"])
    return joined.withColumn("standing", standing).drop("live_rows")


def explain_duplicate_members(
    inputs: report.ReportInputs, settings: Settings
) -> DataFrame:
    """Return members with multiple report rows, and the row count each input contributes.

    The contact and profile joins fan out all of a member's rows by the same factor, so the
    total is computed as a product of counts without materializing the duplicate rows.
    """
    accounts = (
        report.select_report_accounts(inputs, settings)
        .filter("member_id IS NOT NULL")
        .distinct()
    )
    classified = report.with_priority(
        report.with_movement(accounts, inputs, settings), inputs, settings
    )
    contacts = report.get_report_contacts(inputs, settings)
    input_counts = [
        accounts.groupBy("member_id").agg(*aliased_columns(population_rows="count(*)")),
        contacts.groupBy(*contacts.columns)
        .count()
        .groupBy("member_id")
        .agg(*aliased_columns(summaries="count(*)", id_spellings="sum(count)")),
        inputs.profiles.groupBy(id_value("member_id").alias("member_id")).agg(
            *aliased_columns(profile_rows="count(*)")
        ),
    ]
    member_counts = classified.groupBy("member_id").agg(
        *aliased_columns(
            classified_rows="count(*)",
            fall_days="count(DISTINCT fall_day) + max(int(fall_day IS NULL))",
            risks="count(DISTINCT risk)",
        )
    )
    for counts in input_counts:
        member_counts = lookup_join(member_counts, counts, ["member_id"])
    return member_counts.selectExpr(
        "member_id",
        "classified_rows * coalesce(summaries, 1) * coalesce(profile_rows, 1) AS report_rows",
        "population_rows",
        "coalesce(id_spellings, 0) AS id_spellings",
        "coalesce(profile_rows, 0) AS profile_rows",
        "fall_days",
        "risks",
    ).filter("report_rows > 1")


def find_suspect_tenures(
    snapshot: DataFrame, enrolment: DataFrame, settings: Settings
) -> DataFrame:
    """Return members whose tenure band uses a suspect enrolment date, with the reason in ``doubt``."""
    members = (
        snapshot.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(*aliased_columns(stated_tenure="max(stated_tenure)"))
    )
    anomaly_rules = [
        ("joined_on IS NULL", "no_joining"),
        ("tenure_months < 0", "future_joining"),
        ("tenure_months = 0", "first_month"),
        (
            "abs(tenure_months * 30 / 365.25D - stated_tenure) > 1",
            "differs_from_stated",
        ),
    ]
    tenures = add_tenure(members, enrolment, settings)
    return tenures.withColumn("doubt", first_match(anomaly_rules)).filter(
        "doubt IS NOT NULL"
    )


def population_funnel(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the rows and overdue amounts reported or removed by each filter, per snapshot."""
    return build_population_funnel(
        Tables(spark, tables_dir).read("portfolio"), settings
    )


def snapshot_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report row count changes, duplicates and missing values to check each snapshot before use."""
    return profile_snapshots(Tables(spark, tables_dir).read("portfolio"))


def ledger_staleness(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the first-seen ledger values that the report still shows with today's values."""
    tables = Tables(spark, tables_dir)
    return compare_ledger(tables.read("ledger"), tables.current("portfolio"), settings)


def report_repeated_members(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find members with multiple rows in today's report and the inputs that cause them."""
    return explain_duplicate_members(
        report.load_current_inputs(Tables(spark, tables_dir), settings), settings
    )


def tenure_band_audit(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find members who default to the oldest tenure band or are over a year off stated tenure."""
    tables = Tables(spark, tables_dir)
    return find_suspect_tenures(
        tables.current("portfolio"), tables.read("enrolment"), settings
    )
