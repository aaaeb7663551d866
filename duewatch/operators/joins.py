"""Null-safe equi-joins.

A side whose size depends on the data never gets a broadcast hint without a size check. Spark
broadcasts it if it turns out to be small; otherwise it shuffles both sides, and adaptive query
execution (AQE) splits skewed partitions. AQE can do that only when both sides come directly from a
shuffle, which a null-safe join key ensures even against an aggregate on the same column.

This costs one shuffle per join. Wide rows without hot keys are instead partitioned once with
``repartition_by_key``, and subsequent joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import LiteralValue, literal, aliased_columns
from duewatch.functions.scalars import first_match

_COPIES_PER_ROW = 1_000
_MATCHES_PER_PIECE = 8
_BROADCAST_ROWS = 1_000_000
_GATHERED = "_gathered"


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``_BROADCAST_ROWS``.

    Intended for materialized tables with a few fixed-width columns, where that limit amounts to
    tens of megabytes. Exceeding Spark's default broadcast threshold pays off when the other side
    holds full texts. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= _BROADCAST_ROWS else keys


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key once, so ``distinct`` and this module's joins on it reuse the shuffle.

    All rows for a key go to one task and are never split, so hot keys must be removed first.
    Adds a column that wraps the key in a struct, where nulls compare equal.
    """
    return df.withColumn(_GATHERED, F.struct(key)).repartition(_GATHERED)


def _get_partition_key(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return the key in ``keys`` that ``repartition_by_key`` partitioned ``df`` by, if any."""
    partition_fields = (
        df.schema[_GATHERED].dataType.names if _GATHERED in df.columns else []
    )
    return next((key for key in keys if key in partition_fields), None)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [f"{key} <=> {right_key}" for key, right_key in right_aliases.items()]
    if partition_key := _get_partition_key(left, keys):
        if not _get_partition_key(right, [partition_key]):
            right = right.withColumn(_GATHERED, F.struct(partition_key))
        # Spark shuffles by every equi-join key, so match the other keys with range predicates instead.
        predicates = [
            f"struct({key}) >= struct({right_key}) AND struct({key}) <= struct({right_key})"
            for key, right_key in right_aliases.items()
            if key != partition_key
        ]
        right_aliases[_GATHERED] = f"_right{_GATHERED}"
        predicates.append(f"{_GATHERED} = {right_aliases[_GATHERED]}")
    condition = F.expr(" AND ".join(predicates))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup`` null-safely: a row appears once per match, or once with nulls if unmatched."""
    return null_safe_join(df, lookup, keys, "left")


def lookup_join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], measured: DataFrame
) -> DataFrame:
    """Run a salted ``lookup_join``, for a lookup with an unbounded number of rows per key.

    AQE detects skew from a task's input bytes, not its output rows. Lookup rows for keys that are
    frequent in ``measured`` are therefore salted into buckets, and matching ``df`` rows are
    replicated to every bucket. ``measured`` has some or all of the join keys and is counted
    eagerly. It affects only how work is distributed, never the result. Salting is skipped if
    ``df`` is pre-partitioned by a join key, since it then has no hot keys.
    """
    if _get_partition_key(df, keys):
        return lookup_join(df, lookup, keys)
    skew_columns = [key for key in keys if key in measured.columns]
    hot_keys = find_hot_keys(measured, skew_columns, _MATCHES_PER_PIECE).toArrow()
    if not len(hot_keys):
        return lookup_join(df, lookup, keys)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    replicated_df = lookup_join(df, hot_keys, skew_columns).selectExpr(
        "*", "explode(sequence(0L, coalesce(_pieces, 1) - 1)) AS _salt"
    )
    salted_lookup = salt_rows(lookup, hot_keys, skew_columns).selectExpr(
        "*", "true AS _matched"
    )
    joined = lookup_join(replicated_df, salted_lookup, [*keys, "_salt"])
    return joined.filter("_pieces IS NULL OR _matched").drop(
        "_pieces", "_salt", "_matched"
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the most frequent keys that need salting, with their bucket count as ``_pieces``.

    At most four keys per shuffle partition are returned, which bounds the broadcast size. Any
    key beyond that limit has less than a quarter of an average partition's rows.
    """
    max_hot_keys = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        rows.groupBy(*keys)
        .agg(*aliased_columns(_rows="count(*)"))
        .filter(f"_rows > {rows_per_bucket}")
    )
    top_keys = key_counts.orderBy(F.desc("_rows"), *keys).limit(max_hot_keys)
    num_buckets = f"least(ceil(_rows / {rows_per_bucket}), {max_hot_keys}) AS _pieces"
    return F.broadcast(top_keys.selectExpr(*keys, num_buckets))


def salt_rows(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash-based ``_salt`` bucket. Identical rows share a salt, and non-hot keys get 0."""
    salt = "coalesce(pmod(xxhash64(*), _pieces), 0) AS _salt"
    return lookup_join(df, hot_keys, keys).selectExpr("*", salt).drop("_pieces")


def lookup_join_compacted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``lookup_join`` against a large lookup with an unbounded number of duplicate rows.

    Hash-based salting cannot separate identical rows. Duplicates are therefore run-length encoded
    into numbered runs of bounded length, which can be salted, and expanded again after the join.
    """
    if partition_key := _get_partition_key(df, keys):
        lookup = repartition_by_key(lookup, partition_key)
    compacted_lookup = (
        lookup.groupBy(*lookup.columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_ROW})) AS _run"
        )
    )
    run_length = f"least(coalesce(_copies - _run, 1), {_COPIES_PER_ROW})"
    return (
        lookup_join_salted(df, compacted_lookup, keys, measured=lookup)
        .selectExpr("*", f"explode(sequence(1, {run_length})) AS _copy")
        .drop("_copies", "_run", "_copy")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but with hot keys salted.

    Each group is split into salt buckets in proportion to its share of the rows, and its
    aggregates are replicated to each bucket. Regular groups have one bucket and add no overhead.
    """
    total_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.groupBy(*keys).agg(*aliased_columns(_rows="count(*)", **aggregates))
    groups = groups.withColumn(
        "_all", groups.selectExpr("sum(_rows)").scalar()
    ).selectExpr(*keys, *aggregates, f"ceil(_rows / _all * {total_buckets}) AS _pieces")
    # Fewer than ``total_buckets`` groups can need multiple buckets, which bounds the broadcast size.
    hot_keys = F.broadcast(groups.filter("_pieces > 1").select(*keys, "_pieces"))
    replicated_groups = groups.selectExpr(
        *keys, *aggregates, "explode(sequence(0, _pieces - 1)) AS _salt"
    )
    return lookup_join(
        salt_rows(df, hot_keys, keys), replicated_groups, [*keys, "_salt"]
    ).drop("_salt")


def anti_join(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``known``, preserving duplicates."""
    return null_safe_join(df, known.select(*keys).distinct(), keys, "left_anti")


def add_membership_flags(
    df: DataFrame,
    key_lists: Mapping[str, DataFrame],
    keys: Sequence[str],
    labels: tuple[LiteralValue, LiteralValue] = (True, False),
) -> DataFrame:
    """Add one flag column per list indicating whether it contains the row's key, using one join.

    Flags are never null, and duplicate keys in a list do not duplicate output rows.
    """
    tagged_lists = (
        list_df.selectExpr(*keys, f"{literal(name)} AS _list")
        for name, list_df in key_lists.items()
    )
    memberships = (
        reduce(DataFrame.union, tagged_lists)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **{name: f"bool_or(_list = {literal(name)})" for name in key_lists}
            )
        )
    )
    flags = {name: first_match([(name, labels[0])], labels[1]) for name in key_lists}
    return lookup_join(df, memberships, keys).withColumns(flags)
