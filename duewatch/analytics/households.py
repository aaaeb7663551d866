"""Group members who share phone numbers into households, so one collector can handle each household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.expressions import aliased_columns
from duewatch.functions.parsing import phone_number
from duewatch.operators.components import connected_components
from duewatch.operators.joins import null_safe_join, lookup_join
from duewatch.sources.tables import Tables

# Exclude the office phone because it would link colleagues.
PERSONAL_PHONE_COLUMNS = ("phone_home", "phone_mail", "phone_family", "phone_mobile")


def group_households(snapshot: DataFrame) -> DataFrame:
    """Return each member's household ID (the household's minimum member ID) and household size."""
    accounts = snapshot.filter("member_id IS NOT NULL")
    components = connected_components(_build_phone_edges(accounts))
    households = components.groupBy("component").agg(
        *aliased_columns(least_id="min(node)", size="count(*)")
    )
    linked = lookup_join(components, households, ["component"]).withColumnRenamed(
        "node", "member_id"
    )
    return lookup_join(
        accounts.select("member_id").distinct(), linked, ["member_id"]
    ).selectExpr(
        "member_id",
        "coalesce(least_id, member_id) AS household_id",
        "coalesce(size, 1) AS household_size",
    )


def _build_phone_edges(accounts: DataFrame) -> DataFrame:
    """Build a star graph per shared number, centred on its minimum member ID, to avoid all-pairs edges."""
    member_phones = (
        accounts.selectExpr(
            "member_id", f"explode(array({', '.join(PERSONAL_PHONE_COLUMNS)})) AS phone"
        )
        .withColumn("phone", phone_number("phone"))
        .filter("phone IS NOT NULL")
    )
    shared_phones = (
        member_phones.groupBy("phone")
        .agg(*aliased_columns(hub="min(member_id)", last="max(member_id)"))
        .filter("hub < last")
    )
    return (
        null_safe_join(member_phones, shared_phones, ["phone"], "inner")
        .filter("member_id <> hub")
        .selectExpr("hub AS node", "member_id AS other")
        .distinct()
    )


def shared_phone_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the current snapshot's members into households, following shared numbers transitively."""
    return group_households(Tables(spark, tables_dir).current("portfolio"))
