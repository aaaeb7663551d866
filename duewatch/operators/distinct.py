"""Row deduplication that minimises the number and size of shuffles for the downstream step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns, quoted
from duewatch.functions.scalars import row_digest

_SAMPLED_SHARE, _MOST_HOT_KEYS = 0.01, 100_000


def count_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and a ``copies`` count for each distinct full row.

    The remaining columns are shuffled as one SHA-256 digest, much smaller than a portfolio row.
    """
    others_digest = row_digest(
        name for name in df.columns if name not in columns
    ).alias("_others")
    return (
        df.groupBy(*columns, others_digest)
        .agg(*aliased_columns(copies="count(*)"))
        .drop("_others")
    )


def deduplicate_and_select(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on all columns, then select the given ones."""
    return count_duplicates(df, *columns).drop("copies")


def deduplicate_by_key(
    df: DataFrame, key: str, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Return distinct rows, partitioned by ``_piece`` so grouping by it and the key needs no shuffle.

    ``distinct`` scatters a key's rows across partitions, and after ``repartition`` it drops
    duplicates only once they have been shuffled. Using ``collect_set`` per ``_piece`` bucket
    avoids both problems: each task shuffles a given row at most once.

    A regular key maps to one bucket. If sampling estimates more than ``hot_key_threshold`` rows
    for a key, each of its distinct rows gets its own bucket, which keeps the sets small and
    spreads the key across all tasks. Sampling does not affect which rows are returned, and at
    most 100,000 hashes are broadcast.
    """
    key_hash = f"xxhash64({quoted(key)}) AS _key"
    hot_keys = (
        df.select(quoted(key))
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy(F.expr(key_hash))
        .agg(*aliased_columns(_sampled="count(*)"))
        .filter(f"_sampled > {hot_key_threshold * _SAMPLED_SHARE}")
        .orderBy(F.desc("_sampled"), "_key")
        .limit(_MOST_HOT_KEYS)
    )
    return (
        df.selectExpr(key_hash, "struct(*) AS _row")
        .join(F.broadcast(hot_keys), "_key", "left")
        .groupBy(*aliased_columns(_piece="if(_sampled IS NULL, _key, xxhash64(_row))"))
        .agg(*aliased_columns(_rows="collect_set(_row)"))
        .selectExpr("_piece", "inline(_rows)")
    )


def deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream on all columns, then select the given ones.

    Duplicates may arrive arbitrarily late, which rules out a watermark, so the state store keeps
    a 32-byte digest per row instead of the full row.
    """
    with_digest = stream.select(
        *map(quoted, columns), row_digest(stream.columns).alias("_digest")
    )
    # Deduplicate each Arrow batch first: stateful deduplication has no map-side step and would
    # send every copy of a heavily duplicated row to one task.
    locally_deduplicated = with_digest.mapInArrow(
        _deduplicate_batches, with_digest.schema
    )
    return locally_deduplicated.dropDuplicates(["_digest"]).drop("_digest")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["_digest"].dictionary_encode().indices
        yield batch.take(np.unique(codes, return_index=True)[1])
