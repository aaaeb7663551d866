"""Each member's latest enrolment, extracted from the membership database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.expressions import aliased_columns
from duewatch.functions.parsing import id_value
from duewatch.sources.database import DatabaseTable
from duewatch.sources.tables import conform_to_schema


def get_latest_enrolment(enrolment: DataFrame) -> DataFrame:
    """Return the latest enrolment for each member, since re-enrolling resets tenure.

    Ids are parsed before grouping, so all raw variants of an id map to one member.
    """
    return (
        enrolment.withColumn("member_id", id_value("member_id"))
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                joined_at="max(joined_at)",
                joined_on="date(max(joined_at))",
                source_rows="count(*)",
            )
        )
    )


def extract_enrolment(
    spark: SparkSession,
    source: DatabaseTable,
    columns: Sequence[str] = ("member_id", "joined_at"),
) -> DataFrame:
    """Read the source's id and enrolment time ``columns`` and conform them to the enrolment schema."""
    source_df = source.read(spark, columns).toDF("member_id", "joined_at")
    return conform_to_schema(
        source_df.selectExpr("string(member_id) AS member_id", "joined_at"), "enrolment"
    )
