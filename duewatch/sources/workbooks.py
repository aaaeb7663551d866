"""Select workbooks in drop folders by file metadata and decode them on the executors.

``files`` holds rows from the ``workbooks`` table, or from ``scan_drop_folders`` for files on disk.
Workbooks are not splittable, so parallelism scales with the number of files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch import schemas
from duewatch.functions.expressions import literal, aliased_columns, quoted
from duewatch.functions.parsing import cast_text_columns
from duewatch.operators.ordering import ascending, sort_key_struct, descending
from duewatch.sources._sheet import (
    CORRUPT_FILE_ERRORS,
    MissingSheetError,
    Row,
    read_sheet,
)
from duewatch.sources.listing import PATH_EXPR, has_extension, list_entries, read_bytes

IS_WORKBOOK = has_extension(".xlsx")

# The first row of each file holds its status (`verdict`) and headers. Data rows follow if the
# status is ok. For positional layouts, every data row repeats the headers to avoid a join.
_DECODED = schemas.schema(
    path=schemas.STRING,
    feed=schemas.STRING,
    modified_at=schemas.TIMESTAMP_NTZ,
    sheet_row=schemas.INT,
    cells=schemas.STRING_ARRAY,
    headers=schemas.STRING_ARRAY,
    verdict=schemas.STRING,
    missing_headers=schemas.STRING,
    data_rows=schemas.LONG,
)
_ROWS_PER_BATCH = 10_000
# Target bytes per task for listed workbooks, and the estimated cost in bytes of opening a file.
_BYTES_PER_TASK = 32 << 20
_OPENING_BYTES = 16 << 10

Cells = list[str | None]


@dataclass(frozen=True)
class SheetLayout:
    """The sheet to read (the first by default) and a mapping of column names to headers.

    Without ``headers`` the layout is positional, and all cells are read in column order. With
    ``keeps_others``, cells under unmapped headers are appended after the mapped ones.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    sheet: str | None = None
    keeps_others: bool = False


def scan_drop_folders(
    spark: SparkSession, folders: str, feed: str | None = None
) -> DataFrame:
    """List a folder or file glob on the executors, returning ``workbooks`` rows with a ``size``.

    No files are opened. The feed defaults to the folder name. An empty folder yields a row with
    an empty file name so that it is still reported. A glob that matches nothing raises an error.
    """
    entries = list_entries(spark, folders)
    return entries.selectExpr(
        f"{PATH_EXPR} AS path",
        "folder",
        "if(is_folder, '', file_name) AS file_name",
        f"coalesce({literal(feed)}, substring_index(folder, '/', -1)) AS feed",
        "CAST(timestamp_micros(modified_micros) AS TIMESTAMP_NTZ) AS modified_at",
        *(name for name in entries.columns if name in ("size", "content")),
    )


def find_latest_per_folder(files: DataFrame) -> DataFrame:
    """Return each folder's workbook count and last modified workbook, breaking ties by path."""
    sort_key = sort_key_struct(files, [*descending("modified_at"), *ascending("path")])
    latest_expr = f"min({sort_key}) FILTER (WHERE {IS_WORKBOOK})"
    return (
        files.groupBy("folder")
        .agg(
            *aliased_columns(
                workbook_count=f"count_if({IS_WORKBOOK})", newest=latest_expr
            )
        )
        .selectExpr("folder", "workbook_count", "newest.path", "newest.modified_at")
    )


def select_latest_workbooks(files: DataFrame) -> DataFrame:
    """Return the latest workbook in each folder."""
    workbooks = files.where(IS_WORKBOOK)
    latest = find_latest_per_folder(workbooks)
    if "content" in files.columns:
        # This predicate is pushed down to the scan, which skips row groups and pages of older files.
        workbooks = workbooks.where(
            F.col("modified_at") >= latest.selectExpr("min(modified_at)").scalar()
        )
    return workbooks.join(latest.select("path"), "path", "left_semi")


def decode_workbooks(
    files: DataFrame, layouts: Mapping[str, SheetLayout], with_rows: bool = True
) -> DataFrame:
    """Decode each workbook using its feed's layout. Invalid files yield only a status row.

    If ``files`` has no ``content`` column, each file is read by the task that decodes it.
    Pass the result to ``get_file_statuses``, ``extract_text_rows``, ``extract_typed_rows``
    or ``explode_cells``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(_DECODED)
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in _decode_file(
                file, layouts.get(file["feed"], SheetLayout()), with_rows
            )
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    workbooks = files.where(IS_WORKBOOK)
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if "content" in files.columns:
        # Decoding costs far more per byte than a shuffle, so repartition across all cores.
        partitioned = workbooks.select(
            "path", "feed", "modified_at", "content"
        ).repartition(num_cores)
    else:
        partitioned = _repartition_by_size(workbooks, num_cores).select(
            "path", "feed", "modified_at"
        )
    return partitioned.mapInArrow(decode_partition, _DECODED)


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return each file's status: ``ok``, ``damaged``, ``missing_sheet`` or ``missing_headers``."""
    return decoded.where("sheet_row = 1").drop(
        "modified_at", "sheet_row", "cells", "headers"
    )


def extract_text_rows(
    decoded: DataFrame, column_names: list[str], *keep_columns: str
) -> DataFrame:
    """Return the data rows as ``keep_columns`` followed by the layout's columns as strings."""
    cell_exprs = (
        f"get(cells, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return decoded.where("sheet_row > 1").selectExpr(*keep_columns, *cell_exprs)


def extract_typed_rows(
    decoded: DataFrame, columns: StructType, *keep_columns: str
) -> DataFrame:
    """Like ``extract_text_rows``, but cast to the schema. Numbers that fail to cast become null."""
    return extract_text_rows(decoded, columns.names, *keep_columns).withColumns(
        cast_text_columns(columns)
    )


def explode_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-null data cell of a positional layout, with its position and header."""
    cells = decoded.where("sheet_row > 1").selectExpr(
        "*", "posexplode(cells) AS (place, cell_text)"
    )
    return cells.where("cell_text IS NOT NULL").selectExpr(
        "path",
        "sheet_row",
        "place + 1 AS sheet_column",
        "get(headers, place) AS header",
        "cell_text",
    )


def _repartition_by_size(listed: DataFrame, num_cores: int) -> DataFrame:
    """Distribute listed files over balanced partitions, whose count scales with the total size.

    Files are hashed into waves of one task per core, then assigned round-robin within each wave,
    largest first. This avoids skew from one office's large exports and keeps tasks short, so
    little work is recomputed when an executor is lost.
    """
    [total_bytes] = listed.selectExpr(
        f"coalesce(sum(size + {_OPENING_BYTES}), 1)"
    ).first()
    num_waves = math.ceil(total_bytes / (num_cores * _BYTES_PER_TASK))
    wave_id = f"pmod(xxhash64(path), {num_waves})"
    size_rank = f"row_number() OVER (PARTITION BY {wave_id} ORDER BY size DESC, path)"
    assigned = listed.selectExpr(
        "*", f"int({wave_id} * {num_cores} + {size_rank} % {num_cores}) AS task"
    )
    return assigned.repartitionById(num_waves * num_cores, "task")


def _decode_file(file: dict, layout: SheetLayout, with_rows: bool) -> Iterator[dict]:
    content = file.pop("content") if "content" in file else read_bytes(file["path"])
    try:
        missing_headers, headers, rows = _read_layout(content, layout)
        # Corruption may only surface at the end of a file, so buffer its rows (a million at most).
        buffered_rows = list(rows) if with_rows and not missing_headers else []
        row_count = len(buffered_rows) + sum(1 for _ in rows)
    except MissingSheetError:
        yield {**file, "sheet_row": 1, "verdict": "missing_sheet"}
    except CORRUPT_FILE_ERRORS:
        yield {**file, "sheet_row": 1, "verdict": "damaged"}
    else:
        yield {
            **file,
            "sheet_row": 1,
            "headers": headers,
            "verdict": "missing_headers" if missing_headers else "ok",
            "missing_headers": "|".join(missing_headers) or None,
            "data_rows": row_count,
        }
        file["headers"] = None if layout.headers else headers
        yield from (
            {**file, "sheet_row": row_number, "cells": cells}
            for row_number, cells in buffered_rows
        )


def _read_layout(
    content: bytes, layout: SheetLayout
) -> tuple[list[str], Cells, Iterator[tuple[int, Cells]]]:
    """Return the missing headers, the selected header cells and a lazy iterator of data rows."""
    sheet = read_sheet(content, layout.sheet)
    first_row = dict(islice(sheet, 1))
    headers = first_row.pop(1, {})
    # For duplicate headers, use the leftmost column.
    column_by_header = {
        header: column for column, header in sorted(headers.items(), reverse=True)
    }
    required_headers = {
        header
        for name, header in layout.headers.items()
        if name not in schemas.OPTIONAL_COLUMNS
    }
    selected_columns = [
        column_by_header.get(header) for header in layout.headers.values()
    ]
    if layout.keeps_others:
        selected_columns += sorted(
            set(column_by_header.values()) - set(selected_columns)
        )

    def select_cells(row: Row) -> Cells:
        return [
            row.get(column)
            for column in selected_columns or range(1, max(row, default=0) + 1)
        ]

    rows = (
        (row_number, select_cells(row))
        for row_number, row in chain(first_row.items(), sheet)
    )
    return sorted(required_headers - set(column_by_header)), select_cells(headers), rows
