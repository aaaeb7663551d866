"""A merge-on-read keyed table whose update cost scales with the changes, not the table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duewatch.functions.expressions import aliased_columns
from duewatch.sources.outputs import EDITION, OutputTable


class ChangeLog:
    """Store each batch's changed rows and merge them into one row per key on read.

    By default the latest row for each key is kept. If ``merge_exprs`` maps every non-key column
    to an aggregate expression, the rows are aggregated instead. The table is compacted every
    ``compact_every`` batches, which limits how many batches of changes a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str] | None = None,
        compact_every: int = 50,
    ) -> None:
        self._changes = OutputTable(spark, f"{root}/changes", schema)
        self._compacted = OutputTable(spark, f"{root}/compacted", schema)
        self._keys = keys
        self._combine = merge_exprs or {
            name: f"max_by({name}, {EDITION})"
            for name in schema.names
            if name not in keys
        }
        self._compact_every = compact_every

    def save(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch, which must have at most one row per key. Replays are idempotent."""
        self._changes.publish(changes, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._compacted.publish(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        compacted_paths = self._compacted.editions()
        last_compacted_id = max(compacted_paths, default=-1)
        change_paths = [
            path
            for batch_id, path in self._changes.editions().items()
            if batch_id > last_compacted_id
        ]
        base_paths = [compacted_paths[last_compacted_id]] if compacted_paths else []
        df = self._changes.read(change_paths).union(self._compacted.read(base_paths))
        if len(base_paths) + len(change_paths) <= 1:
            return df.drop(EDITION)
        return df.groupBy(*self._keys).agg(*aliased_columns(**self._combine))
