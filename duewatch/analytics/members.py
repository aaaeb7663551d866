"""Member history across snapshots: change detection, the master table and arrears periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from duewatch import schemas
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.functions.scalars import first_match
from duewatch.operators.deliveries import (
    get_latest_snapshot,
    date_array,
    list_snapshot_dates,
    latest_snapshot_date,
    get_previous_snapshot,
)
from duewatch.operators.ordering import ascending, sort_key_struct, descending
from duewatch.sources.files import materialize, new_scratch_path
from duewatch.sources.outputs import OutputTable
from duewatch.sources.tables import Tables

TRACKED_COLUMNS = ("age_today", "overdue_today", "campaign", "status", "assignee")
_FILE_METADATA_SCHEMA = schemas.schema(
    file_path=schemas.STRING,
    file_size=schemas.LONG,
    file_modification_time=TimestampType(),
)


def compare_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the members whose set of tracked values differs between two snapshots."""
    combined = old_snapshot.selectExpr("*", "false AS is_new").unionByName(
        new_snapshot.selectExpr("*", "true AS is_new")
    )
    change_type = first_match(
        [("NOT in_old", "entered"), ("NOT in_new", "left")], "changed"
    )
    return (
        combined.filter("member_id IS NOT NULL")
        .groupBy("member_id", *TRACKED_COLUMNS)
        .agg(*aliased_columns(in_old="bool_or(NOT is_new)", in_new="bool_or(is_new)"))
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                differs="bool_or(in_old <> in_new)",
                old_age="max(age_today) FILTER (WHERE in_old)",
                new_age="max(age_today) FILTER (WHERE in_new)",
                old_overdue="max(overdue_today) FILTER (WHERE in_old)",
                new_overdue="max(overdue_today) FILTER (WHERE in_new)",
                in_old="bool_or(in_old)",
                in_new="bool_or(in_new)",
            )
        )
        .filter("differs")
        .withColumn("change_type", change_type)
        .selectExpr(
            "member_id",
            "change_type",
            "old_age",
            "new_age",
            "old_overdue",
            "new_overdue",
        )
    )


class MemberMaster:
    """A persisted table of each member's latest values and the snapshot dates they appear in.

    Merges are idempotent and independent of snapshot order.
    """

    _NEWEST_FIRST = (
        *descending("snapshot_date", "age_today", "overdue_today"),
        *ascending("campaign", "status", "assignee"),
    )

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        master_schema = schemas.schema(
            *(
                schemas.TABLES["portfolio"][name]
                for name in ("member_id", "snapshot_date", *TRACKED_COLUMNS)
            ),
            seen_on=schemas.DATE_ARRAY,
        )
        self._table = OutputTable(spark, f"{output_dir}/member_master", master_schema)
        self._merged_files = OutputTable(
            spark, f"{output_dir}/member_master_files", _FILE_METADATA_SCHEMA
        )

    def merge_new(self, portfolio: DataFrame) -> None:
        """Incrementally merge a file-backed table's new or modified files, regardless of snapshot date.

        Files are recorded as processed only after the merge, so an interrupted run just repeats it.
        No rows are read from files modified before the oldest unprocessed file.
        """
        files = portfolio.select(
            *(f"_metadata.{name}" for name in _FILE_METADATA_SCHEMA.names)
        ).distinct()
        new_files = materialize(files.subtract(self._merged_files.appended()))
        [min_mtime] = new_files.selectExpr(
            "unix_micros(min(file_modification_time))"
        ).first()
        recent = portfolio.filter(
            f"_metadata.file_modification_time >= timestamp_micros({literal(min_mtime)})"
        )
        self.merge(
            recent.select("*", "_metadata.file_path").join(
                new_files, "file_path", "left_semi"
            )
        )
        self._merged_files.publish(new_files)

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert members from ``snapshots``. The previous version stays current until the write completes."""
        value_cols = ("snapshot_date", *TRACKED_COLUMNS)
        incoming = snapshots.selectExpr(
            "member_id", *value_cols, "array(snapshot_date) AS seen_on"
        )
        combined = self._table.latest().unionByName(incoming)
        merged = combined.groupBy("member_id").agg(
            *aliased_columns(
                newest=f"min({sort_key_struct(combined, self._NEWEST_FIRST)})",
                seen_on="sort_array(array_distinct(flatten(collect_set(seen_on))))",
            )
        )
        self._table.publish(
            merged.selectExpr(
                "member_id", *(f"newest.{name}" for name in value_cols), "seen_on"
            )
        )

    def read(self) -> DataFrame:
        """Return one row per member ever seen. Rows with a null ID only affect the latest snapshot date."""
        master = self._table.latest()
        members = master.filter("member_id IS NOT NULL")
        return members.withColumn("latest", latest_snapshot_date(master)).selectExpr(
            "member_id",
            "seen_on[0] AS first_snapshot",
            "snapshot_date AS last_snapshot",
            "bigint(size(seen_on)) AS snapshots",
            "snapshot_date = latest AS is_current",
            *TRACKED_COLUMNS,
        )


def find_arrears_periods(portfolio: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a member has the same arrears age."""
    snapshot_dates = date_array(list_snapshot_dates(portfolio))
    # Gaps and islands: the snapshot index minus the row number is constant within a run.
    run_id = (
        "place - row_number() OVER (PARTITION BY member_id, age_today ORDER BY place)"
    )
    return (
        portfolio.filter("member_id IS NOT NULL")
        .groupBy("member_id", "snapshot_date")
        .agg(
            *aliased_columns(
                age_today="max(age_today)",
                place=f"int(array_position({snapshot_dates}, snapshot_date))",
            )
        )
        .selectExpr("*", f"{run_id} AS run")
        .groupBy("member_id", "age_today", "run")
        .agg(
            *aliased_columns(
                valid_from="min(snapshot_date)",
                valid_to=f"get({snapshot_dates}, max(place))",
                snapshots="count(*)",
            )
        )
        .selectExpr("member_id", "valid_from", "valid_to", "age_today", "snapshots")
    )


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the members who entered, left or changed between the last two snapshots."""
    portfolio = Tables(spark, tables_dir).read("portfolio")
    return compare_snapshots(
        get_previous_snapshot(portfolio), get_latest_snapshot(portfolio)
    )


def member_master_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all new snapshots into the member master table and return it."""
    master = MemberMaster(spark, output_dir or new_scratch_path(spark, "master"))
    master.merge_new(Tables(spark, tables_dir).read("portfolio"))
    return master.read()


def member_arrears_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each member's arrears age from the snapshots."""
    return find_arrears_periods(Tables(spark, tables_dir).read("portfolio"))
