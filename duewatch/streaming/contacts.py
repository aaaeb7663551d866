"""Streaming jobs over the live contact feed."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.functions.scalars import first_match
from duewatch.operators.distinct import deduplicate_stream
from duewatch.plans.attempts import flag_outcomes, add_parsed_columns
from duewatch.plans.contacts import (
    finalize_aggregates,
    rank_attempts,
    aggregate_attempts,
)
from duewatch.sources.files import escape_glob
from duewatch.sources.tables import Tables
from duewatch.streaming.changelog import ChangeLog
from duewatch.streaming.job import StreamingJob


class ContactDedupJob(StreamingJob):
    """Deduplicate contact rows, parse their IDs and dates, and append them to a table."""

    name = "landed_contacts"
    source = "contacts"

    @cached_property
    def _rows(self) -> DataFrame:
        return add_parsed_columns(deduplicate_stream(self.stream, *self.stream.columns))

    def writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._rows.schema).parquet(
            escape_glob(f"{self.folder}/rows")
        )


class ContactAggregateJob(StreamingJob):
    """Base class for contact feed aggregations that upsert changed rows into an output table."""

    source = "contacts"
    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Return the streaming aggregate, with the key columns first."""

    @cached_property
    def _updates(self) -> DataFrame:
        return self.aggregate()

    @cached_property
    def _saved(self) -> ChangeLog:
        return ChangeLog(self.spark, self.folder, self._updates.schema, self.keys)

    def writer(self) -> DataStreamWriter:
        return self._updates.writeStream.outputMode("update").foreachBatch(
            self._saved.save
        )

    def result(self) -> DataFrame:
        return self._saved.read()


class ContactSummaryJob(ContactAggregateJob):
    """Maintain a contact summary for each debtor.

    Promise status is computed at read time, so the run date can change between runs. Attempts are
    ranked at ingestion; to apply a changed response map to all rows, use a new output directory.
    """

    name = "contact_summary"
    keys = ("debtor_id",)

    def aggregate(self) -> DataFrame:
        attempts = deduplicate_stream(self.stream, *schemas.CONTACT_SHEET.names)
        response_map = self.tables.read("response_map")
        return aggregate_attempts(
            rank_attempts(attempts, response_map, self.settings.date_mode)
        )

    def result(self) -> DataFrame:
        as_of = literal(self.settings.run_date)
        return finalize_aggregates(super().result(), self.settings.date_mode, as_of)


class DailyActivityJob(ContactAggregateJob):
    """Count attempts and outcomes per contact day and agent."""

    name = "daily_activity"
    keys = ("contact_day", "agent")

    def aggregate(self) -> DataFrame:
        columns = ("contact_date", "promise_date", "response", "agent", "logged_at")
        attempts = add_parsed_columns(
            deduplicate_stream(self.stream, *columns), "contact_day", "promise_day"
        )
        return (
            flag_outcomes(attempts, self.tables.read("response_map"))
            .groupBy(*self.keys)
            .agg(
                *aliased_columns(
                    attempts="count(*)",
                    reached_directly="count_if(is_direct)",
                    promises="count(promise_day)",
                    logged_late="count_if(date(logged_at) > contact_day)",
                )
            )
        )


class AgentSessionsJob(ContactAggregateJob):
    """Sessionize each agent's attempts, ending a session after a gap of more than 30 minutes.

    The stream aggregates into 30-minute slots, whose rows always belong to one session, and
    adjacent slots are merged at read time. Late data can therefore merge two sessions at any time,
    whereas session windows allow this only within the watermark. Slots also reduce skew by
    spreading a busy agent's rows across many keys.
    """

    name = "agent_sessions"
    keys = ("agent", "slot")
    gap_minutes = 30

    def aggregate(self) -> DataFrame:
        agent_contacts = self.stream.filter("agent IS NOT NULL")
        attempts = deduplicate_stream(
            agent_contacts, "agent", "logged_at", "promise_date"
        )
        epoch_hours = "bigint(unix_date(date(logged_at))) * 24 + hour(logged_at)"
        epoch_minutes = f"({epoch_hours}) * 60 + minute(logged_at)"
        return (
            add_parsed_columns(attempts, "promise_day")
            .groupBy(
                "agent",
                *aliased_columns(slot=f"floor(({epoch_minutes}) / {self.gap_minutes})"),
            )
            .agg(
                *aliased_columns(
                    first_at="min(logged_at)",
                    last_at="max(logged_at)",
                    attempts="count(*)",
                    promises="count(promise_day)",
                )
            )
        )

    def result(self) -> DataFrame:
        slot_window = "OVER (PARTITION BY agent ORDER BY slot)"
        is_same_session = f"first_at <= lag(last_at) {slot_window} + INTERVAL {self.gap_minutes} MINUTES"
        slots = (
            super()
            .result()
            .selectExpr("*", f"if({is_same_session}, NULL, first_at) AS opened_at")
        )
        return (
            slots.selectExpr("*", f"max(opened_at) {slot_window} AS session_start")
            .groupBy("agent", "session_start")
            .agg(
                *aliased_columns(
                    session_end="max(last_at)",
                    attempts="sum(attempts)",
                    promises="sum(promises)",
                )
            )
        )


class PromiseFollowUpJob(ContactAggregateJob):
    """Track whether each promise had a contact attempt in the three days after its due date.

    The state is two bitmasks per member and block of days: one for due dates and one for attempt
    dates. Setting a bit is idempotent and order-independent, so an attempt may arrive before its
    promise, and neither deduplication nor a join between promises and attempts is needed.
    """

    name = "promise_follow_up"
    keys = ("member_id", "block")
    # A block plus its trailing follow-up days must fit in the 63 non-sign bits of a long.
    follow_up_days = 3
    block_days = 63 - follow_up_days

    def aggregate(self) -> DataFrame:
        event_days = (
            "stack(2, unix_date(promise_day), true, unix_date(contact_day), false)"
        )
        # An attempt early in a block also counts for promises due at the end of the previous block.
        first_block = (
            f"floor(if(is_due, day, day - {self.follow_up_days}) / {self.block_days})"
        )
        blocks = f"explode(sequence({first_block}, floor(day / {self.block_days})))"
        day_mask = f"shiftleft(1L, int(day - block * {self.block_days}))"
        return (
            add_parsed_columns(self.stream)
            .selectExpr("member_id", f"{event_days} AS (day, is_due)")
            .filter("member_id IS NOT NULL AND day IS NOT NULL")
            .selectExpr("*", f"{blocks} AS block")
            .groupBy(*self.keys)
            .agg(
                *aliased_columns(
                    due=f"bit_or(if(is_due, {day_mask}, 0))",
                    attempted=f"bit_or(if(is_due, 0, {day_mask}))",
                )
            )
        )

    def result(self) -> DataFrame:
        as_of = literal(self.settings.run_date)
        due_offsets = f"filter(sequence(0, {self.block_days - 1}), place -> getbit(due, place) = 1)"
        due_on = f"date_from_unix_date(int(block * {self.block_days} + place))"
        delay = first_match(
            (
                f"getbit(attempted, place + {days}) = 1 AND due_on + {days} <= {as_of}",
                days,
            )
            for days in range(1, self.follow_up_days + 1)
        )
        is_expired = f"due_on + {self.follow_up_days} < {as_of}"
        status = first_match([("delay > 0", "done"), (is_expired, "missed")], "open")
        promises = (
            super()
            .result()
            .filter("due <> 0")
            .selectExpr("*", f"explode({due_offsets}) AS place")
        )
        return (
            promises.selectExpr("*", f"{due_on} AS due_on")
            .withColumn("delay", delay)
            .withColumn("follow_up", status)
            .selectExpr(
                "member_id", "due_on", "due_on + delay AS followed_up_on", "follow_up"
            )
        )


def stream_contact_dedup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the contact feed into a typed, deduplicated table."""
    return ContactDedupJob(Tables(spark, tables_dir), output_dir=output_dir).catch_up()


def stream_contact_summary(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each debtor's contact summary without rereading the contact log."""
    return ContactSummaryJob(Tables(spark, tables_dir), settings, output_dir).catch_up()


def stream_daily_activity(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the counts per contact day and agent, including late-arriving rows."""
    return DailyActivityJob(Tables(spark, tables_dir), output_dir=output_dir).catch_up()


def stream_agent_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each agent's logged attempts into work sessions as they arrive."""
    return AgentSessionsJob(Tables(spark, tables_dir), output_dir=output_dir).catch_up()


def stream_promise_follow_up(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect missed follow-ups by checking for attempts just after each promise's due date."""
    return PromiseFollowUpJob(
        Tables(spark, tables_dir), settings, output_dir
    ).catch_up()
