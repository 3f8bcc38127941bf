"""Deliberately naive, regex-based reference parser for the dataset's XLSX workbooks."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from fieldtoll.schemas import (
    LOSS_SHEET_HEADERS,
    LOSS_SHEET_NAME,
    REGISTRY_SHEET_HEADERS,
)
from tests.support import build

_DATE_STYLES = ('s="1"', 's="2"')


def read_sheet(
    content: bytes, header_row: int, name_pattern: str = '[^"]*'
) -> tuple | None:
    """Return (headers, {row number: {header: value}}) for a sheet, or None if it is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part).decode() for part in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    sheet_match = re.search(
        f'<sheet name="{name_pattern}"[^>]* r:id="(.*?)"', workbook_xml
    )
    if not sheet_match:
        return None
    rel_match = re.search(
        f'Id="{sheet_match[1]}"[^>]* Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    epoch = date(1904, 1, 1) if 'date1904="1"' in workbook_xml else date(1899, 12, 30)
    grid = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{rel_match[1]}"]
    )
    for column, row_number, attributes, body in cells:
        value = "".join(re.findall("<v>(.*?)</v>", body))
        if "t=" in attributes:
            text_xml = shared_strings[int(value)] if 't="s"' in attributes else body
            value = html.unescape(
                "".join(re.findall("(?s)<t(?: [^>]*)?>(.*?)</t>", text_xml))
            )
        elif attributes.strip() in _DATE_STYLES:
            value = epoch + timedelta(int(float(value)))
        if value != "":
            grid.setdefault(int(row_number), {})[column] = value
    headers = {
        column: text.strip() for column, text in grid.get(header_row, {}).items()
    }
    rows = {
        row_number: {
            headers[column]: value for column, value in row.items() if column in headers
        }
        for row_number, row in grid.items()
        if row_number > header_row
    }
    return set(headers.values()), rows


def loss_rows(data_dir: str) -> tuple[pa.Table, dict[int, list[str]]]:
    """Return raw loss workbook rows (`sheet_id` is the file ID) and each file's missing columns."""
    rows = []
    missing_columns = {}
    expected_headers = LOSS_SHEET_HEADERS
    for file in pq.read_table(f"{data_dir}/loss_workbooks.parquet").to_pylist():
        headers, sheet = read_sheet(file["content"], 2, LOSS_SHEET_NAME) or ((), {})
        missing_columns[file["file_id"]] = [
            name for name in expected_headers if expected_headers[name] not in headers
        ]
        for row_number, cells in filter(lambda item: item[1], sheet.items()):
            row = {name: cells.get(expected_headers[name]) for name in expected_headers}
            if isinstance(row["date_range_str"], date):
                row.update(native_date=row["date_range_str"], date_range_str=None)
            rows.append(
                {**row, "sheet_id": file["file_id"], "source_row_number": row_number}
            )
    return build.raw_rows(*rows), missing_columns


def registry_sheets(data_dir: str) -> pa.Table:
    """Parse the readable registry workbooks and flag whether each has all expected headers."""
    files = []
    expected_headers = REGISTRY_SHEET_HEADERS
    for file in pq.read_table(f"{data_dir}/registry_workbooks.parquet").to_pylist():
        if sheet := read_sheet(file.pop("content"), 1):
            rows = [
                {name: row.get(expected_headers[name]) for name in expected_headers}
                for row in sheet[1].values()
            ]
            files.append(
                {
                    **file,
                    "sheet_rows": rows,
                    "complete": sheet[0] >= {*expected_headers.values()},
                }
            )
    return pa.Table.from_pylist(files)
