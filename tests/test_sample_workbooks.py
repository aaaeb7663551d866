"""Test workbook ingestion on the sample files against a pure-Python reference parser."""

from __future__ import annotations

import html
import io
import re
from collections import defaultdict
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS
from duewatch.plans import ingestion
from duewatch.streaming.arrivals import stream_workbook_arrivals
from tests.comparing import (
    NUMERIC_PATTERN,
    parse_exact_id,
    sort_rows,
    collect_sorted_rows,
    get_sample_tables_dir,
)

HEADERS = {
    feed: list(layout.headers.values())
    for feed, layout in ingestion.feed_layouts(DEFAULT_SETTINGS).items()
}


def read_cells(
    content: bytes, sheet_name: str | None
) -> dict[int, dict[int, str]] | None:
    """Return cell text by row and column. The sample XML is uniform enough to parse with regexes."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)", xml)))

    sheet_rel_ids = dict(
        re.findall(r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    )
    rel_id = sheet_rel_ids.get(sheet_name or next(iter(sheet_rel_ids)))
    if rel_id is None:
        return None
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("</si>")
    ]

    rows = defaultdict(dict)
    xml = parts[target[1:] if target.startswith("/") else f"xl/{target}"]
    for letters, row, cell_xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*/>|.*?</c>)', xml
    ):
        cell_type = "".join(re.findall(r'^[^>]* t="(\w+)"', cell_xml))
        text = html.unescape(
            "".join(re.findall("<v>([^<]*)", cell_xml))
        ) or extract_text(cell_xml)
        if cell_type in ("s", "b"):
            text = (shared_strings if cell_type == "s" else ["FALSE", "TRUE"])[
                int(text)
            ]
        if cell_type != "e" and text.strip(" "):
            column = sum(
                (ord(letter) - 64) * 26**n for n, letter in enumerate(letters[::-1])
            )
            rows[int(row)][column] = text.strip(" ")
    return rows


def read_file(file: dict) -> dict:
    """Return the file with its validation result and, if valid, its cells by position and rows by expected header."""
    try:
        cells = read_cells(
            file["content"], "DATA SIMULADOR" if file["feed"] == "relief" else None
        )
    except BadZipFile:
        return {**file, "verdict": ("damaged", None, None)}
    if cells is None:
        return {**file, "verdict": ("missing_sheet", None, None)}
    headers = cells.pop(1, {})
    expected_headers = HEADERS[file["feed"]]
    missing_headers = "|".join(
        sorted({*expected_headers} - {*headers.values(), "ACTOR DE GESTIÓN HOY"})
    )
    if missing_headers:
        return {**file, "verdict": ("missing_headers", missing_headers, len(cells))}
    column_indices = [
        min((n for n in headers if headers[n] == header), default=0)
        for header in expected_headers
    ]
    rows = [
        (row_number, *map(row.get, column_indices)) for row_number, row in cells.items()
    ]
    cell_records = [
        (r, c, headers.get(c), text)
        for r, row in cells.items()
        for c, text in row.items()
    ]
    return {
        **file,
        "verdict": ("ok", None, len(cells)),
        "rows": rows,
        "cells": cell_records,
    }


def typed(text: str | None, kind) -> object:
    if text is None or kind == schemas.STRING:
        return text
    if kind == schemas.DOUBLE:
        return float(text) if NUMERIC_PATTERN.fullmatch(text) else None
    return parse_exact_id(text, 64 if kind == schemas.LONG else 32)


def newest(files: list[dict], *feeds: str) -> list[dict]:
    by_path = sorted(files, key=lambda file: file["path"], reverse=True)
    by_time = sorted(by_path, key=lambda file: file["modified_at"])
    return list(
        {file["folder"]: file for file in by_time if file["feed"] in feeds}.values()
    )


@pytest.fixture(scope="module")
def tables_dir():
    return get_sample_tables_dir("sf0.1")


@pytest.fixture(scope="module")
def files(tables_dir):
    workbooks = pq.read_table(f"{tables_dir}/workbooks.parquet").to_pylist()
    return [
        read_file(f)
        for f in workbooks
        if re.fullmatch(r"(?i)(?!~\$).*\.xlsx", f["file_name"])
    ]


def test_workbook_validation(spark, tables_dir, files):
    expected = [(file["path"], file["feed"], *file["verdict"]) for file in files]
    assert collect_sorted_rows(
        ingestion.workbook_validation(spark, tables_dir)
    ) == sort_rows(expected)


def test_ingest_portfolio_workbooks(spark, tables_dir, files):
    data_types = [field.dataType for field in schemas.PORTFOLIO_SHEET]
    expected = [
        (file["path"], row_number, *map(typed, values, data_types))
        for file in newest(files, "portfolio")
        for row_number, *values in file.get("rows", [])
    ]
    assert collect_sorted_rows(
        ingestion.ingest_portfolio_workbooks(spark, tables_dir)
    ) == sort_rows(expected)


def test_ingest_member_lists(spark, tables_dir, files):
    expected = [
        (
            file["path"],
            row_number,
            file["feed"],
            typed(member, schemas.LONG),
            *(group or [None]),
        )
        for file in newest(files, "revesta", "acr", "profile")
        for row_number, member, *group in file.get("rows", [])
    ]
    assert collect_sorted_rows(
        ingestion.ingest_member_lists(spark, tables_dir)
    ) == sort_rows(expected)


def test_ingest_named_sheet(spark, tables_dir, files):
    expected = [
        (f["path"], *cell)
        for f in newest(files, "relief")
        for cell in f.get("cells", [])
    ]
    assert collect_sorted_rows(
        ingestion.ingest_named_sheet(spark, tables_dir)
    ) == sort_rows(expected)


def test_ingest_contact_workbooks_batch_and_streaming(spark, tables_dir, files):
    expected_batch = []
    paths_by_row = defaultdict(list)
    for file in sorted(files, key=lambda file: (file["modified_at"], file["path"])):
        for row in file.get("rows", []) if file["feed"] == "contacts" else []:
            expected_batch.append((file["path"], *row))
            paths_by_row[row[1:]].append(file["path"])
    expected_stream = [
        (*values, len(paths), len(set(paths)), paths[0])
        for values, paths in paths_by_row.items()
    ]
    assert collect_sorted_rows(
        ingestion.ingest_contact_workbooks(spark, tables_dir)
    ) == sort_rows(expected_batch)
    assert collect_sorted_rows(
        stream_workbook_arrivals(spark, tables_dir)
    ) == sort_rows(expected_stream)
