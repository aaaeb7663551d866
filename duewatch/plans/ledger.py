"""The first-seen ledger of newly delinquent members.

Members of the up-to-date campaign who become delinquent stay unassigned until the next monthly
reassignment. The ledger records them with their values from the day they first appear. It is
append-only: rows are never updated or deleted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.operators.columns import append_by_name
from duewatch.operators.joins import null_safe_join, anti_join
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import OutputTable
from duewatch.sources.tables import Tables, conform_to_schema

_ENTRY_KEY = ("member_id", "added_on")


def cohort_condition(settings: Settings) -> str:
    """Return the SQL predicate for portfolio rows that belong in the ledger."""
    return f"""{sql_in("client_type", settings.client_types)}
        AND campaign = {literal(settings.cohort_campaign)}
        AND portfolio_type = {literal(settings.cohort_portfolio_type)}
        AND age_today > 0"""


def select_cohort(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Return a snapshot's cohort as ledger rows, with ``first_seen`` set to the run date."""
    return snapshot.filter(cohort_condition(settings)).selectExpr(
        *schemas.PORTFOLIO_SHEET.names, f"{literal(settings.run_date)} AS first_seen"
    )


def validate_snapshot_date(snapshot: DataFrame, settings: Settings) -> None:
    """Raise ``ValueError`` if the snapshot is later than the run date.

    Otherwise its cohort would be saved permanently with an incorrect ``first_seen`` date.
    """
    if "snapshot_date" in snapshot.columns:
        [latest_date] = snapshot.selectExpr("max(snapshot_date)").first()
        if latest_date and latest_date > settings.run_date:
            raise ValueError(
                f"the snapshot of {latest_date} is later than the run date {settings.run_date};"
                " report_backfill rebuilds past days"
            )


def select_first_cohorts(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return each member's cohort rows from their earliest qualifying snapshot, as ledger rows.

    Appending these in one batch is equivalent to appending each snapshot's cohort in date order.
    """
    cohorts = snapshots.filter(cohort_condition(settings)).withColumnRenamed(
        "snapshot_date", "first_seen"
    )
    earliest_dates = cohorts.groupBy("member_id").agg(
        *aliased_columns(first_seen="min(first_seen)")
    )
    return null_safe_join(
        cohorts, earliest_dates, ["member_id", "first_seen"], "left_semi"
    )


def select_additions(candidates: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Return candidates whose member is not in the ledger, with ``added_on = first_seen``."""
    new_rows = (
        candidates if ledger is None else anti_join(candidates, ledger, ["member_id"])
    )
    return new_rows.selectExpr("*", "first_seen AS added_on")


def build_initial_entries(
    candidates: DataFrame, opening_ledger: DataFrame | None
) -> DataFrame:
    """Union the new candidate rows with any opening ledger rows, whose ``added_on`` is null."""
    additions = select_additions(candidates, opening_ledger)
    return (
        additions
        if opening_ledger is None
        else append_by_name(additions, opening_ledger)
    )


def extend_ledger(
    ledger: DataFrame | None, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ledger with the snapshot's new cohort members appended, without saving it."""
    return build_initial_entries(select_cohort(snapshot, settings), ledger).drop(
        "added_on"
    )


class LedgerTable:
    """The ledger stored as an append-only table, partitioned by ``added_on``.

    The first write also imports ``opening_ledger``, the pre-existing ledger, if there is one.
    Later writes only append new rows and do not need the opening ledger.

    An incomplete or invalid saved ledger raises an error. Treating it as empty would re-insert
    its members with values from a later day.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        opening_ledger: DataFrame | None = None,
    ) -> None:
        table_schema = schemas.schema(*schemas.LEDGER, added_on=schemas.DATE)
        strict_options = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
        self._table = OutputTable(
            spark,
            f"{output_dir}/ledger",
            table_schema,
            ["added_on"],
            options=strict_options,
        )
        self._table.expect_all_editions()
        self._opening = (
            None
            if opening_ledger is None
            else conform_to_schema(opening_ledger, "ledger")
        )

    def add(self, candidates: DataFrame, top_up: bool = False) -> None:
        """Atomically append the candidate rows whose member is not in the ledger yet.

        With ``top_up``, members added from a partial snapshot also get their remaining rows from
        that same snapshot.
        """
        candidates = conform_to_schema(candidates, "ledger")
        if not self._table.editions():
            self._table.publish(build_initial_entries(candidates, self._opening))
            return
        existing = self.entries()
        additions = select_additions(candidates, existing)
        if top_up:
            candidate_entries = candidates.selectExpr("*", "first_seen AS added_on")
            matched = null_safe_join(
                candidate_entries,
                existing.select(*_ENTRY_KEY).distinct(),
                _ENTRY_KEY,
                "left_semi",
            )
            additions = additions.unionByName(matched.exceptAll(existing))
        self._table.publish(additions)

    def entries(self) -> DataFrame:
        """Return all ledger rows, including the ``added_on`` column."""
        return self._table.appended()

    def entries_in_date_order(self, first_cohorts: DataFrame) -> DataFrame:
        """Return the entries as if all days, including missed ones, had been run in date order."""
        entries = self.entries()
        first_added_dates = entries.groupBy("member_id").agg(
            *aliased_columns(added_on="min(added_on)")
        )
        earlier_entries = (
            null_safe_join(first_cohorts, first_added_dates, ["member_id"], "inner")
            .filter("first_seen < added_on")
            .selectExpr(*schemas.LEDGER.names, "first_seen AS added_on")
        )
        return anti_join(entries, earlier_entries, ["member_id"]).unionByName(
            earlier_entries
        )

    def rows(self, as_of: date | None = None) -> DataFrame:
        """Return the ledger as of the given run date (inclusive), or its current state by default."""
        entries = self.entries()
        if as_of:
            entries = entries.filter(
                f"added_on IS NULL OR added_on <= {literal(as_of)}"
            )
        return entries.drop("added_on")


def ledger_update(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append today's newly delinquent members to the saved ledger and return the full ledger."""
    tables = Tables(spark, tables_dir)
    ledger = LedgerTable(
        spark, output_dir or new_scratch_path(spark, "ledger"), tables.opening_ledger()
    )
    snapshot = tables.current("portfolio")
    validate_snapshot_date(snapshot, settings)
    ledger.add(select_cohort(snapshot, settings))
    return ledger.rows()


def ledger_backfill(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the saved ledger from all snapshots in one pass and return the full ledger."""
    tables = Tables(spark, tables_dir)
    ledger = LedgerTable(
        spark, output_dir or new_scratch_path(spark, "ledger"), tables.opening_ledger()
    )
    ledger.add(select_first_cohorts(tables.read("portfolio"), settings))
    return ledger.rows()
