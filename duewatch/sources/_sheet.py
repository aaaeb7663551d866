"""Parse the cells of one xlsx sheet as text. Called per file by ``workbooks.decode_workbooks``."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from string import ascii_uppercase
from xml.etree.ElementTree import Element, ParseError, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions raised when reading truncated, encrypted or otherwise corrupt files.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    zlib.error,
)

_MAX_ROWS, _MAX_COLUMNS = 2**20, 2**14
_ESCAPED_CHARACTER = re.compile("_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")

Row = dict[int, str]


class MissingSheetError(Exception):
    """Raised when the workbook has no sheet with the requested name."""


def read_sheet(content: bytes, sheet_name: str | None) -> Iterator[tuple[int, Row]]:
    """Yield ``(row_number, cells)`` for each non-blank row of the named sheet, or the first if ``None``."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        relationships = _read_relationships(archive, workbook_part)
        sheets = [
            dict(sheet.attrib)
            for sheet in _iter_elements(archive, workbook_part, "sheet")
        ]
        sheet = (
            sheets[0]
            if sheet_name is None
            else next((s for s in sheets if s["name"] == sheet_name), None)
        )
        if sheet is None:
            raise MissingSheetError(sheet_name)
        [rel_id] = [value for key, value in sheet.items() if key.endswith("}id")]
        strings_part = relationships.get("sharedStrings")
        shared_strings = (
            [
                _parse_string(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )

        row_number = 0
        for row in _iter_elements(archive, relationships[rel_id], "row"):
            prev_row_number, row_number = row_number, int(row.get("r", row_number + 1))
            if not prev_row_number < row_number <= _MAX_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            if cells := _parse_cells(row, shared_strings):
                yield row_number, cells


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a package part's relationship targets, keyed by both relationship id and type."""
    folder, file_name = posixpath.split(part)
    relationships = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{file_name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            rel.attrib["Type"].rpartition("/")[2]
        ] = target
    return relationships


def _parse_cells(row: Element, shared_strings: list[str]) -> Row:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
        cell_type = cell.get("t")
        text = cell.findtext(f"{namespace}v", "")
        if cell_type == "inlineStr":
            text = "".join(map(_parse_string, cell.findall(f"{namespace}is")))
        elif cell_type == "e" or not text:
            continue
        elif cell_type == "s":
            text = shared_strings[int(text)]
        elif cell_type == "b":
            text = "TRUE" if text in ("1", "true") else "FALSE"
        if text := text.strip(" "):
            cells[column] = text
    return cells


def _parse_string(item: Element) -> str:
    """Return the text of a plain or rich-text string element, excluding phonetic runs."""
    namespace = item.tag[:-2]
    runs = (item, *item.findall(f"{namespace}r"))
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number
