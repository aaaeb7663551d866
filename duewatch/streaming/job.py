"""Base class for streaming jobs, handling checkpoint and output paths and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.session import local_defaults, temporary_defaults
from duewatch.sources.files import new_scratch_path
from duewatch.sources.tables import Tables

# Use the RocksDB state store because state without a watermark outgrows the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job over one input table. Reuse ``output_dir`` to resume from its checkpoint."""

    name: ClassVar[str]
    source: ClassVar[str]
    # Spark orders files by modification time, so a per-batch limit could read dates out of order.
    needs_date_order: ClassVar[bool] = False

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULT_SETTINGS,
        output_dir: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        if files_per_batch and self.needs_date_order:
            raise ValueError(
                f"{self.name} takes whole snapshots, and no limit on files per batch"
            )
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings
        self.output_dir = output_dir or new_scratch_path(self.spark, "stream")
        self.folder = f"{self.output_dir}/{self.name}"
        self.stream = tables.stream(self.source, files_per_batch)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, but no trigger or checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``5 minutes``).

        Without an interval, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().trigger(**trigger)
        with temporary_defaults(
            self.spark, STATE_STORE_CONFIG | local_defaults(self.spark)
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()
