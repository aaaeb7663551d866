"""Streaming jobs over portfolio snapshots, which arrive in date order.

A snapshot updates every member at once, so these jobs persist their state in a table and join
against it instead of doing one state lookup per member. A micro-batch may contain a partial
snapshot, in which case the next batch completes its results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import aliased_columns, sql_in
from duewatch.operators.deliveries import list_snapshot_dates
from duewatch.plans.ledger import LedgerTable, select_first_cohorts
from duewatch.sources.outputs import OutputTable
from duewatch.sources.tables import Tables
from duewatch.streaming.job import StreamingJob

ALERTS_SCHEMA = schemas.schema(
    member_id=schemas.LONG,
    snapshot_date=schemas.DATE,
    previous_date=schemas.DATE,
    previous_age=schemas.INT,
    age_today=schemas.INT,
    worst_ever=schemas.BOOLEAN,
)
LAST_SEEN_SCHEMA = schemas.schema(
    member_id=schemas.LONG,
    snapshot_date=schemas.DATE,
    age_today=schemas.INT,
    worst_age=schemas.INT,
)
_MEMBER_DATE_WINDOW = "PARTITION BY member_id ORDER BY snapshot_date"


class LedgerUpdateJob(StreamingJob):
    """Append to the ledger table shared with the daily job as each snapshot arrives."""

    name = "ledger_additions"
    source = "portfolio"
    needs_date_order = True

    @cached_property
    def _ledger(self) -> LedgerTable:
        return LedgerTable(self.spark, self.output_dir, self.tables.opening_ledger())

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.process)

    def process(self, snapshots: DataFrame, _batch_id: int) -> None:
        """Read the full snapshots for the batch's dates and idempotently add missing entries."""
        date_filter = sql_in("snapshot_date", list_snapshot_dates(snapshots))
        full_snapshots = self.tables.read(self.source).filter(date_filter)
        self._ledger.add(
            select_first_cohorts(full_snapshots, self.settings), top_up=True
        )

    def result(self) -> DataFrame:
        return self._ledger.entries().filter("added_on IS NOT NULL").drop("added_on")


class DeteriorationAlertsJob(StreamingJob):
    """Append an alert when a member's arrears age has increased since the previous observation."""

    name = "deterioration_alerts"
    source = "portfolio"
    needs_date_order = True

    @cached_property
    def _alerts(self) -> OutputTable:
        return OutputTable(self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA)

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self.process)

    def process(self, snapshots: DataFrame, batch_id: int) -> None:
        """Write a batch's alerts and updated state. A replay reads the same prior state version."""
        state_table = OutputTable(
            self.spark, f"{self.folder}/last_seen", LAST_SEEN_SCHEMA
        )
        prior_paths = [
            path
            for version, path in state_table.editions().items()
            if version < batch_id
        ]
        new_observations = snapshots.filter(
            "member_id IS NOT NULL AND age_today IS NOT NULL"
        ).selectExpr(
            "member_id", "snapshot_date", "age_today", "age_today AS worst_age"
        )
        prior_state = state_table.read(prior_paths[-1:]).selectExpr(
            "*", "age_today AS saved_age"
        )
        observations = (
            new_observations.unionByName(prior_state, allowMissingColumns=True)
            .groupBy("member_id", "snapshot_date")
            .agg(
                *aliased_columns(
                    **{
                        name: f"max({name})"
                        for name in ("age_today", "worst_age", "saved_age")
                    }
                )
            )
        )
        self._alerts.publish(_find_alerts(observations), batch_id)
        state_table.publish(_get_last_two_observations(observations), batch_id)

    def result(self) -> DataFrame:
        """Return one alert per member and date.

        A snapshot split across batches may emit another alert with a higher arrears age.
        """
        return (
            self._alerts.appended()
            .groupBy("member_id", "snapshot_date", "previous_date", "previous_age")
            .agg(
                *aliased_columns(
                    age_today="max(age_today)", worst_ever="bool_or(worst_ever)"
                )
            )
        )


def list_obsolete_states(spark: SparkSession, output_dir: str) -> list[str]:
    """List alert state directories no longer needed for replay, for a retention job to delete."""
    state_table = OutputTable(
        spark, f"{output_dir}/{DeteriorationAlertsJob.name}/last_seen", LAST_SEEN_SCHEMA
    )
    return list(state_table.editions().values())[:-2]


def _find_alerts(observations: DataFrame) -> DataFrame:
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        observations.selectExpr(
            "*",
            f"lag(snapshot_date) OVER ({_MEMBER_DATE_WINDOW}) AS previous_date",
            f"lag(age_today) OVER ({_MEMBER_DATE_WINDOW}) AS previous_age",
            f"age_today > max(worst_age) OVER ({_MEMBER_DATE_WINDOW} {preceding_frame}) AS worst_ever",
        )
        .filter("age_today > previous_age AND age_today IS DISTINCT FROM saved_age")
        .select(*ALERTS_SCHEMA.names)
    )


def _get_last_two_observations(observations: DataFrame) -> DataFrame:
    """Return each member's last two observations.

    The latest may come from a partial snapshot, so the previous one is kept for comparison.
    """
    return (
        observations.selectExpr(
            "member_id",
            "snapshot_date",
            "age_today",
            f"max(worst_age) OVER ({_MEMBER_DATE_WINDOW}) AS worst_age",
            f"lead(snapshot_date, 2) OVER ({_MEMBER_DATE_WINDOW}) IS NULL AS is_needed",
        )
        .filter("is_needed")
        .drop("is_needed")
    )


def stream_ledger(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Add newly delinquent members from incoming snapshots to the ledger and return those rows."""
    return LedgerUpdateJob(Tables(spark, tables_dir), settings, output_dir).catch_up()


def stream_deterioration_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts for members whose arrears age increases in incoming snapshots."""
    return DeteriorationAlertsJob(
        Tables(spark, tables_dir), output_dir=output_dir
    ).catch_up()
