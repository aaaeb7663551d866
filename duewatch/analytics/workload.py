"""Balance collector workloads while reassigning as few members as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import (
    ascending,
    descending,
    add_global_row_number,
    add_running_totals,
)
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

_SLOTS_PER_BUCKET = 256


def rebalance_assignments(snapshot: DataFrame) -> DataFrame:
    """Assign every delinquent member to a collector so that loads differ by at most one.

    Each collector retains members up to a quota, lowest ids first. Each remaining member gets a
    sequential slot number (``ticket``), and each collector below quota takes a range of slots.
    """
    members = (
        snapshot.filter("member_id IS NOT NULL AND age_today > 0")
        .groupBy("member_id")
        .agg(*aliased_columns(old_assignee="min(assignee)"))
    )
    numbered = add_global_row_number(
        members, ascending("old_assignee", "member_id"), "place"
    )
    loads = numbered.groupBy("old_assignee").agg(
        *aliased_columns(load="count(*)", start="min(place)")
    )
    quotas = materialize(_assign_quotas(loads))
    ranked = lookup_join(numbered, quotas, ["old_assignee"])
    ranked = ranked.selectExpr("*", "place - start + 1 AS seat")

    retained = ranked.filter("seat <= quota").selectExpr(
        "*", "old_assignee AS new_assignee"
    )
    overflow = ranked.filter("seat > quota").selectExpr(
        "*", "waiting - load + seat AS ticket"
    )
    # Bucket the slot ranges to turn the range join into an evenly distributed equi-join.
    slot_ranges = (
        quotas.filter("load < quota")
        .selectExpr(
            "old_assignee AS new_assignee",
            "waiting + 1 AS low",
            "waiting + quota - load AS high",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_slot_bucket_sql('low')}, {_slot_bucket_sql('high')})) AS block",
        )
    )
    join_condition = F.expr(
        f"{_slot_bucket_sql('ticket')} = block AND ticket BETWEEN low AND high"
    )
    reassigned = overflow.join(slot_ranges, join_condition, "left")
    return retained.unionByName(reassigned, allowMissingColumns=True).selectExpr(
        "member_id",
        "old_assignee",
        "new_assignee",
        "old_assignee IS DISTINCT FROM new_assignee AS moved",
    )


def _assign_quotas(loads: DataFrame) -> DataFrame:
    """Add each collector's ``quota`` and the running count of members to reassign (``waiting``).

    Unassigned members sort first, then collectors by descending load, so the remainder of an
    even split goes to the collectors who already have the most members. In this order,
    ``waiting`` first increases and then decreases to zero.
    """
    running_totals = add_running_totals(
        loads.selectExpr("*", "int(old_assignee IS NOT NULL) AS is_collector"),
        [*ascending("is_collector"), *descending("load"), *ascending("old_assignee")],
        collectors_so_far="is_collector",
        members_so_far="load",
    )
    collector_count = "nullif(sum(is_collector), 0)"
    even_split = f"struct(sum(load) DIV {collector_count} AS base, sum(load) % {collector_count} AS extra)"
    cumulative_quota = (
        "collectors_so_far * split.base + least(collectors_so_far, split.extra)"
    )
    return running_totals.withColumn(
        "split", running_totals.selectExpr(even_split).scalar()
    ).selectExpr(
        "old_assignee",
        "load",
        "start",
        "if(is_collector = 1, split.base + int(collectors_so_far <= split.extra), 0) AS quota",
        f"members_so_far - ({cumulative_quota}) AS waiting",
    )


def _slot_bucket_sql(slot_column: str) -> str:
    return f"{slot_column} DIV {_SLOTS_PER_BUCKET}"


def assignee_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance today's delinquent members across collectors with the fewest reassignments."""
    return rebalance_assignments(Tables(spark, tables_dir).current("portfolio"))
