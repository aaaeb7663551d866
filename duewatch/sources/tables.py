"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructField

from duewatch import schemas
from duewatch.functions.expressions import quoted
from duewatch.operators.columns import SchemaError, is_same_type_family
from duewatch.operators.deliveries import get_latest_snapshot
from duewatch.session import run_concurrently
from duewatch.sources.files import escape_glob, exists, expecting, is_folder
from duewatch.sources.outputs import EDITION, OutputSet


class Tables:
    """Reader for the Parquet input tables of one organisation.

    Each table is stored at ``<folder>/<name>.parquet``, as a single file or as a folder that may
    be partitioned by ``snapshot_date``. ``locations`` overrides the path of individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        unknown_tables = sorted(set(locations or {}) - set(schemas.TABLES))
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._locations = {name: f"{folder}/{name}.parquet" for name in schemas.TABLES}
        self._locations.update(locations or {})
        self._placed = set(locations or {})

    def has(self, name: str) -> bool:
        """Return whether a table has an explicitly configured location or its default path exists."""
        return name in self._placed or exists(self.spark, self._locations[name])

    def opening_ledger(self) -> DataFrame | None:
        """Read the ledger that predates the first run, or return ``None`` if absent. Raises if unreadable."""
        return self.read("ledger") if self.has("ledger") else None

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table, conformed to its declared schema."""
        raw_df = self._as_stored(name)
        if raw_df.columns[-2:] == ["snapshot_date", EDITION]:
            # Snapshots published by a job, such as refreshed risks, may have superseded versions.
            table_schema = raw_df.drop(EDITION).schema
            raw_df = OutputSet(
                self.spark, self._locations[name], table_schema, "snapshot_date"
            ).latest()
        return conform_to_schema(raw_df, name)

    def read_many(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables, keyed by name. File listing and schema inference run concurrently."""
        dfs = run_concurrently(self.spark, [partial(self.read, name) for name in names])
        return dict(zip(names, dfs, strict=True))

    def current(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table."""
        return get_latest_snapshot(self.read(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema. The folder may initially be empty."""
        location = self._locations[name]
        pattern = escape_glob(location)
        is_dir = is_folder(self.spark, location)
        try:
            source_schema = self._as_stored(name).schema
        except FileNotFoundError:
            if not is_dir:
                raise
            source_schema = schemas.TABLES[name]
        if not is_dir:
            # The streaming file source accepts folders and globs, but not the path of a single file.
            parent, _, file_name = pattern.rpartition("/")
            pattern = f"{parent or '.'}/{{{file_name}}}"
        reader = self.spark.readStream.schema(source_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return conform_to_schema(reader.parquet(pattern), name)

    def _as_stored(self, name: str) -> DataFrame:
        with expecting(f"{name} table at {self._locations[name]}"):
            return self.spark.read.parquet(escape_glob(self._locations[name]))


def conform_to_schema(
    df: DataFrame, table: str, without: Sequence[str] = ()
) -> DataFrame:
    """Select, reorder and cast columns by name to match a table's declared schema.

    Raises ``SchemaError`` if a required column is missing or a type is incompatible, such as a
    string for a numeric column. Fractional values in integer columns become null instead of being
    truncated, so 7.5 is not mistaken for member id 7.
    """
    declared_schema = schemas.schema(
        *(field for field in schemas.TABLES[table] if field.name not in without)
    )
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [
        (field.name, field.dataType) for field in declared_schema
    ]:
        return df
    select_exprs = [
        _cast_to_declared_type(table, field, actual_types.get(field.name))
        for field in declared_schema
    ]
    if table in schemas.OPEN_SCHEMA_TABLES:
        select_exprs += [
            quoted(name) for name in actual_types if name not in declared_schema.names
        ]
    return df.selectExpr(*select_exprs)


def _cast_to_declared_type(
    table: str, field: StructField, actual_type: DataType | None
) -> str:
    target_type = field.dataType.simpleString()
    if actual_type is None:
        if field.name not in schemas.OPTIONAL_COLUMNS:
            raise SchemaError(f"{table} has no column {field.name}")
        return f"CAST(NULL AS {target_type}) AS {field.name}"
    if not is_same_type_family(actual_type, field.dataType):
        raise SchemaError(
            f"{table}.{field.name} is {actual_type.simpleString()}, expected {target_type}"
        )
    if isinstance(actual_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        return f"try_cast(if({field.name} % 1 = 0, {field.name}, NULL) AS {target_type}) AS {field.name}"
    return f"CAST({field.name} AS {target_type}) AS {field.name}"
