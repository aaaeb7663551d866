"""Build small synthetic xlsx workbooks for tests."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from duewatch import schemas

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """The XML of a cell after its position, such as ``t="e"><v>#N/A</v>``."""


def make_workbook(sheets: dict[str, Iterable[Sequence]], shared: bool = True) -> bytes:
    """Build a workbook from each sheet's rows, omitting None cells. Parts are numbered in reverse tab order."""
    shared_strings: list[str] = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        if not shared:
            return f't="inlineStr"><is><t>{escape(value)}</t></is>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            f'<c r="{_to_column_letters(column_index)}{row_number}" {render_cell(value)}</c>'
            for column_index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheet_elements, relationships = {}, [], []
    for index, (name, rows) in enumerate(sheets.items()):
        part_path = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        sheet_data = f"<sheetData>{rows_xml}</sheetData>"
        parts[f"xl/{part_path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}">{sheet_data}</worksheet>'
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="link{index}"/>'
        )
        relationships.append(("worksheet", part_path))
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
        )
        relationships.append(("sharedStrings", "/xl/sharedStrings.xml"))
    sheets_xml = f"<sheets>{''.join(sheet_elements)}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet(*rows: Sequence) -> bytes:
    """Build a single-sheet workbook."""
    return make_workbook({"Hoja1": rows})


def make_rows_with_header(columns: list[str], rows: Iterable[dict]) -> list[list]:
    """Return a header row followed by each row's values in column order."""
    headers = schemas.sheet_headers(columns, "LA ENTIDAD")
    return [
        list(headers.values()),
        *([row.get(name) for name in columns] for row in rows),
    ]


def make_portfolio_sheet(*rows: dict) -> bytes:
    return sheet(*make_rows_with_header(schemas.PORTFOLIO_SHEET.names, rows))


def make_contact_sheet(*rows: dict) -> bytes:
    return sheet(*make_rows_with_header(schemas.CONTACT_SHEET.names, rows))


def make_workbook_row(path: str, content: bytes, hour: int = 8) -> dict:
    """Build a ``workbooks`` table row for a path like ``office/feed/name``."""
    folder, _, file_name = path.rpartition("/")
    return {
        "path": path,
        "folder": folder,
        "file_name": file_name,
        "feed": folder.rpartition("/")[2],
        "modified_at": datetime(2025, 7, 15, hour),
        "content": content,
    }


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'
