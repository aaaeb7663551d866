"""Build small input tables. All people, IDs and phone numbers in the tests are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch import schemas

TODAY = date(2025, 7, 15)


def account(member_id: int | None, **values: object) -> dict:
    """Build a row of today's snapshot that passes the report's filters unless overridden."""
    return {
        "member_id": member_id,
        "client_type": "Solo Asociado",
        "status": "Activo Normal",
        "campaign": "CSS MORA 2",
        "portfolio_type": "M",
        "age_initial": 1,
        "age_today": 1,
        "snapshot_date": TODAY,
        **values,
    }


def newly_delinquent(member_id: int | None, **values: object) -> dict:
    """Build a row that qualifies for the ledger, also usable as an opening ledger row."""
    return account(
        member_id,
        **{"campaign": "MORA 0 CR", "first_seen": date(2025, 1, 10), **values},
    )


def attempt(
    debtor_id: str | None, contact_date: str | None = "10/07/2025", **values: object
) -> dict:
    logged_at = datetime(2025, 7, 10, 9)
    return {
        "debtor_id": debtor_id,
        "contact_date": contact_date,
        "logged_at": logged_at,
        **values,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame whose schema is given by an input table name or a DDL string."""
    schema = schemas.TABLES.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for name in schemas.TABLES:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(
    folder: Path | str, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{part_index:03d}.parquet"
    pq.write_table(make_arrow_table(schemas.TABLES[table_name], rows), file_path)
    os.utime(file_path, (1_750_000_000 + part_index,) * 2)


def write_files_in_order(folder: Path, files: dict[str, bytes]) -> None:
    """Write the files in order, with modification times one second apart."""
    for mtime, (name, content) in enumerate(files.items(), 1):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
