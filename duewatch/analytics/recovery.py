"""Recovery rollups, cohort cure curves and relief offer coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import aliased_columns
from duewatch.functions.scalars import first_match
from duewatch.operators.deliveries import explode_dates_from, list_snapshot_dates
from duewatch.operators.distinct import deduplicate_and_select
from duewatch.operators.joins import add_membership_flags
from duewatch.plans.attempts import flag_outcomes, add_parsed_columns
from duewatch.plans.ledger import cohort_condition
from duewatch.sources.tables import Tables


def roll_up_recovery(portfolio: DataFrame) -> DataFrame:
    """Roll up amounts due, collected and still overdue, from ``depth`` 0 (snapshot total) to 3 (campaign)."""
    dimensions = ["region", "zone", "campaign"]
    amount_cols = ["overdue_period", "collected", "overdue_today"]
    grouping_sets = [
        ["snapshot_date", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    return (
        deduplicate_and_select(
            portfolio, "snapshot_date", "member_id", *dimensions, *amount_cols
        )
        .groupingSets(grouping_sets, "snapshot_date", *dimensions)
        .agg(
            *aliased_columns(
                depth=f"{len(dimensions)} - bit_count(grouping_id())",
                accounts="count(*)",
                members="count(DISTINCT member_id)",
                **{name: f"coalesce(sum({name}), 0)" for name in amount_cols},
            )
        )
        .selectExpr(
            "snapshot_date",
            "depth",
            *dimensions,
            "accounts",
            "members",
            *amount_cols,
            "if(overdue_period > 0, collected / overdue_period, NULL) AS recovery_rate",
        )
    )


def compute_cure_curves(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Compute cumulative cure counts and rates by cohort entry date and snapshot date."""
    entry_date = "min(if(is_cohort, snapshot_date, NULL)) OVER (PARTITION BY member_id)"
    first_cure_date = (
        "min(snapshot_date) FILTER (WHERE snapshot_date > entry_date AND age = 0)"
    )
    outcomes = (
        portfolio.filter("member_id IS NOT NULL")
        .groupBy("member_id", "snapshot_date")
        .agg(
            *aliased_columns(
                is_cohort=f"bool_or({cohort_condition(settings)})", age="max(age_today)"
            )
        )
        .filter("is_cohort OR age = 0")
        .selectExpr("*", f"{entry_date} AS entry_date")
        .filter("entry_date IS NOT NULL")
        .groupBy("member_id", "entry_date")
        .agg(*aliased_columns(cured_on=first_cure_date))
        .groupBy("entry_date", "cured_on")
        .agg(*aliased_columns(members="count(*)"))
    )
    return (
        outcomes.withColumn(
            "snapshot_date",
            explode_dates_from("entry_date", list_snapshot_dates(portfolio)),
        )
        .groupBy("entry_date", "snapshot_date")
        .agg(
            *aliased_columns(
                days_since_entry="datediff(snapshot_date, entry_date)",
                members="sum(members)",
                cured="sum(if(cured_on <= snapshot_date, members, 0))",
            )
        )
        .selectExpr("*", "cured / members AS cure_rate")
    )


def compute_offer_coverage(
    snapshot: DataFrame, revesta: DataFrame, acr: DataFrame, direct_contacts: DataFrame
) -> DataFrame:
    """Count delinquent members, and those never contacted directly, by campaign and offer combination."""
    delinquent = snapshot.filter("member_id IS NOT NULL AND age_today > 0")
    members = (
        deduplicate_and_select(delinquent, "member_id", "campaign", "overdue_today")
        .groupBy("member_id", "campaign")
        .agg(*aliased_columns(overdue="coalesce(sum(overdue_today), 0)"))
    )
    lookups = {"revesta": revesta, "acr": acr, "spoken_to": direct_contacts}
    offer_category = first_match(
        [("revesta AND acr", "both"), ("revesta", "revesta"), ("acr", "acr")], "none"
    )
    return (
        add_membership_flags(members, lookups, ["member_id"])
        .groupBy("campaign", offer_category.alias("offers"))
        .agg(
            *aliased_columns(
                members="count(*)",
                overdue_total="sum(overdue)",
                never_direct="count_if(NOT spoken_to)",
            )
        )
    )


def recovery_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report recovery for every snapshot, with subtotals by region, zone and campaign."""
    return roll_up_recovery(Tables(spark, tables_dir).read("portfolio"))


def cohort_cure_curves(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the cure curve for each daily cohort of newly delinquent members."""
    return compute_cure_curves(Tables(spark, tables_dir).read("portfolio"), settings)


def offer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many delinquent members have a relief offer but have never been contacted directly."""
    tables = Tables(spark, tables_dir)
    direct_contacts = flag_outcomes(
        tables.read("contacts"), tables.read("response_map")
    ).filter("is_direct")
    return compute_offer_coverage(
        tables.current("portfolio"),
        tables.current("list_revesta"),
        tables.current("list_acr"),
        add_parsed_columns(direct_contacts, "member_id"),
    )
