"""Streaming job that ingests and deduplicates the offices' overlapping contact exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import aliased_columns
from duewatch.plans.ingestion import feed_layouts
from duewatch.sources import workbooks
from duewatch.sources.outputs import OutputTable
from duewatch.sources.tables import Tables
from duewatch.streaming.changelog import ChangeLog
from duewatch.streaming.job import StreamingJob

_ATTEMPT_COLUMNS = schemas.CONTACT_SHEET.names


class WorkbookIngestionJob(StreamingJob):
    """Maintain one row per distinct attempt across all contact workbooks, with file lineage."""

    name = "workbook_arrivals"
    source = "workbooks"

    @cached_property
    def _decoded(self) -> DataFrame:
        contact_files = self.stream.filter("feed = 'contacts'")
        return workbooks.decode_workbooks(contact_files, feed_layouts(self.settings))

    @cached_property
    def _log(self) -> ChangeLog:
        # Each file belongs to exactly one batch, so counts can be summed across batches.
        merge_exprs = {
            "copies": "sum(copies)",
            "files": "sum(files)",
            "first_file": "min(first_file)",
        }
        return ChangeLog(
            self.spark,
            self.folder,
            _aggregate_attempts(self._decoded).schema,
            _ATTEMPT_COLUMNS,
            merge_exprs,
        )

    @cached_property
    def _rejected(self) -> OutputTable:
        schema = workbooks.get_file_statuses(self._decoded).schema
        return OutputTable(self.spark, f"{self.folder}/rejected", schema)

    def writer(self) -> DataStreamWriter:
        return self._decoded.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's attempts and rejected files, caching it so each file is decoded once."""
        batch_df.persist()
        try:
            self._log.save(_aggregate_attempts(batch_df), batch_id)
            self._rejected.publish(
                workbooks.get_file_statuses(batch_df).filter("verdict <> 'ok'"),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    def rejected(self) -> DataFrame:
        """Return the rejected files and the reason for each rejection."""
        return self._rejected.appended()

    def result(self) -> DataFrame:
        return self._log.read().selectExpr(
            *_ATTEMPT_COLUMNS, "copies", "files", "first_file.path AS first_path"
        )


def _aggregate_attempts(decoded: DataFrame) -> DataFrame:
    return (
        workbooks.extract_text_rows(decoded, _ATTEMPT_COLUMNS, "path", "modified_at")
        .groupBy(*_ATTEMPT_COLUMNS)
        .agg(
            *aliased_columns(
                copies="count(*)",
                files="count(DISTINCT path)",
                first_file="min(struct(modified_at, path))",
            )
        )
    )


def stream_workbook_arrivals(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest contact workbooks as they arrive and merge their rows into one deduplicated log."""
    return WorkbookIngestionJob(
        Tables(spark, tables_dir), settings, output_dir
    ).catch_up()
