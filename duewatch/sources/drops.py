"""Read CSV and Parquet deliveries from drop folders, where the most recently modified one is current.

A delivery is a single file or a folder of part files. It contains one snapshot, so it has no
``snapshot_date`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch import schemas
from duewatch.functions.expressions import sql_literals, aliased_columns
from duewatch.functions.parsing import cast_text_columns
from duewatch.operators.columns import SchemaError
from duewatch.sources.files import (
    escape_glob,
    exists,
    expecting,
    is_folder,
    materialize,
    qualify_path,
)
from duewatch.sources.listing import (
    PATH_EXPR,
    has_extension,
    is_arrow_readable,
    list_entries,
    parquet_columns,
)
from duewatch.sources.tables import conform_to_schema

# RFC 4180 with LF or CRLF line endings. Every part file must have the same header as the first,
# and a row with too few or too many fields, as in a truncated file, fails the read.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def latest_delivery_path(spark: SparkSession, folder: str, extension: str) -> str:
    """Return the path of a folder's latest delivery, or raise ``FileNotFoundError`` if there is none.

    Uses modification time, breaking ties by ascending name. Dates in names are not parsed, and no
    delivery is opened.
    """
    deliveries_df = list_entries(spark, escape_glob(folder)).filter(
        has_extension(extension)
    )
    latest_row = (
        deliveries_df.orderBy(F.desc("modified_micros"), "file_name")
        .selectExpr(PATH_EXPR)
        .first()
    )
    if latest_row is None:
        raise FileNotFoundError(f"no {extension} delivery in {folder}")
    return latest_row[0]


def read_delivery(
    spark: SparkSession, path: str, table: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a delivery into a table's declared schema, matching columns by name or via ``headers``.

    Raises if a required column is missing or the folder is still being written. In CSV, empty
    strings and values that cannot be cast to the column type become null. CSV part files cannot be
    split or pruned, so they are parsed once and materialized.
    """
    extension = path.rpartition(".")[2].lower()
    readers = {
        "csv": spark.read.options(**_CSV_OPTIONS).csv,
        "parquet": spark.read.parquet,
    }
    if extension not in readers:
        raise ValueError(f"{path} is neither CSV nor Parquet")
    has_part_files = is_folder(spark, path)
    # Spark and Hadoop keep _temporary next to the finished part files until the last one is committed.
    if has_part_files and exists(spark, f"{path}/_temporary"):
        raise FileNotFoundError(
            f"no complete delivery at {path}: its writer has not finished"
        )
    with expecting(f"readable delivery at {path}"):
        raw_df = readers[extension](escape_glob(path))

    rename_map = {
        header: name for name, header in headers.items() if name not in raw_df.columns
    }
    df = raw_df.toDF(*(rename_map.get(column, column) for column in raw_df.columns))
    if extension == "csv":
        declared_fields = (
            field for field in schemas.TABLES[table] if field.name in df.columns
        )
        df = df.withColumns(cast_text_columns(declared_fields))
    try:
        df = conform_to_schema(df, table, without=["snapshot_date"])
    except SchemaError as error:
        raise SchemaError(f"{path}: {error}") from None
    if extension == "csv":
        return materialize(df)
    if has_part_files and is_arrow_readable(qualify_path(spark, path)):
        required_columns = [
            column
            for column in raw_df.columns
            if rename_map.get(column, column) in df.columns
        ]
        _validate_part_schemas(raw_df, required_columns)
    return df


def _validate_part_schemas(raw_df: DataFrame, required_columns: Sequence[str]) -> None:
    """Check that every non-empty Parquet part file has the required columns.

    Footers are read on the executors. Spark infers the schema from one file, and would silently
    fill columns missing from the others with nulls. A column absent from every footer is a
    partition column and is ignored.
    """

    @F.arrow_udf("ARRAY<STRING>")
    def read_footer_columns(paths: pa.Array) -> pa.Array:
        return pa.array(
            [parquet_columns(unquote(path)) for path in paths.to_pylist()],
            pa.list_(pa.string()),
        )

    part_files_df = raw_df.selectExpr("_metadata.file_path AS part").distinct()
    mismatch = (
        part_files_df.withColumn("held", read_footer_columns("part"))
        .selectExpr("*", f"explode(array({sql_literals(required_columns)})) AS name")
        .selectExpr(
            "part", "name", "exists(held, own -> lower(own) = lower(name)) AS is_held"
        )
        .groupBy("name")
        .agg(
            *aliased_columns(
                is_stored="bool_or(is_held)",
                part="min(part) FILTER (WHERE NOT is_held)",
            )
        )
        .filter("is_stored AND part IS NOT NULL")
        .orderBy("name")
        .first()
    )
    if mismatch:
        raise SchemaError(
            f"{unquote(mismatch.part)} has no column {mismatch.name}, which other parts have"
        )
