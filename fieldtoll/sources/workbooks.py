"""Distributed reader for XLSX workbooks.

Spark has no built-in XLSX reader, so each task unzips its files and extracts the requested columns
as strings. Cell values are parsed downstream with Spark expressions.
A task holds one compressed file, its shared strings table and one batch of rows in memory at a time.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtoll.errors import LayoutError
from fieldtoll.functions.text import WHITE_SPACE
from fieldtoll.sources.contents import with_content

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Built-in number format IDs that represent dates (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

ROWS_PER_BATCH = 2000

Cell = tuple[str, date | None]


@dataclass(frozen=True)
class SheetSpec:
    """The sheet and columns to read from each workbook. Without `name`, the first sheet is read.

    `headers` maps each header to an output column in `cells`. Headers are trimmed before matching,
    and if several map to the same column, the leftmost in the sheet is used. A native Excel date in
    the `date_cell` column is returned in `native_date` instead of as a string.
    """

    cells: Sequence[str]
    headers: Mapping[str, str]
    name: str | None = None
    header_row: int = 1
    date_cell: str | None = None

    @property
    def row_schema(self) -> str:
        cell_fields = ", ".join(f"{name} string" for name in self.cells)
        return f"source_row_number bigint, native_date date, {cell_fields}"


def stream_workbooks(files_df: DataFrame, spec: SheetSpec) -> DataFrame:
    """Expand each file into its sheet's data rows, followed by one summary row.

    Every row keeps the other columns of `files_df` and lists the columns with no matching header in
    `absent`. A data row has at least one non-empty cell under a header, and holds `source_row_number`,
    `native_date` and the cell values. The summary row instead holds `extra_headers`, `row_count` and
    `problem`: `unreadable`, `no_sheet`, `empty` (no data below the header) or null.

    Corruption may be detected after some rows are emitted, so callers must discard the data rows
    of unreadable files.
    """
    _validate_header_mapping(spec)
    summary_schema = "absent array<string>, problem string, extra_headers array<string>, row_count bigint"
    schema = f"{spec.row_schema}, {summary_schema}"
    return _decode_workbooks(
        files_df, schema, lambda content: _read_sheet(content, spec), ROWS_PER_BATCH
    )


def scan_workbooks(files_df: DataFrame, spec: SheetSpec) -> DataFrame:
    """Read small sheets like `stream_workbooks`, but as one row per file with a `sheet_rows` array."""

    def read_as_single_row(content: bytes) -> Iterator[dict]:
        *rows, summary = _read_sheet(content, spec)
        yield summary if "absent" not in summary else {**summary, "sheet_rows": rows}

    _validate_header_mapping(spec)
    schema = f"problem string, absent array<string>, sheet_rows array<struct<{spec.row_schema}>>"
    return _decode_workbooks(files_df, schema, read_as_single_row, 8)


def _validate_header_mapping(spec: SheetSpec) -> None:
    if unknown_columns := sorted(set(spec.headers.values()) - set(spec.cells)):
        raise LayoutError(
            f"Headers are mapped to unknown cells: {', '.join(unknown_columns)}."
        )


def _decode_workbooks(
    files_df: DataFrame,
    schema: str,
    read_rows: Callable[[bytes], Iterable[dict]],
    batch_size: int,
) -> DataFrame:
    content_df = with_content(files_df)
    passthrough_schema = content_df.drop("content").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            in_batch[i : i + 1].to_pylist()[0]
            for in_batch in batches
            for i in range(len(in_batch))
        )
        rows = (row | file for file in files for row in read_rows(file.pop("content")))
        for batch in batched(rows, batch_size):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return content_df.mapInArrow(decode_batches, output_schema)


def _read_sheet(content: bytes, spec: SheetSpec) -> Iterator[dict]:
    header_map = {
        header.strip(WHITE_SPACE): column for header, column in spec.headers.items()
    }
    header_map.pop("", None)
    headers, positions, missing_columns, row_count, problem = (
        {},
        {},
        list(spec.cells),
        0,
        "empty",
    )
    try:
        workbook = _Workbook(content)
        part = workbook.sheet_part(spec.name)
        if part is None:
            yield {"problem": "no_sheet", "row_count": 0}
            return
        for row_number, cells in workbook.rows(part):
            if row_number == spec.header_row:
                headers = {
                    pos: text.strip(WHITE_SPACE) for pos, (text, _) in cells.items()
                }
                positions = {
                    header_map[h]: pos
                    for pos, h in reversed(headers.items())
                    if h in header_map
                }
                missing_columns = [name for name in spec.cells if name not in positions]
            elif row_number > spec.header_row and cells:
                problem = None
                if not headers.keys().isdisjoint(cells):
                    row_count += 1
                    yield _build_sheet_row(
                        row_number, cells, positions, spec.date_cell
                    ) | {"absent": missing_columns}
    except _CORRUPT_WORKBOOK_ERRORS:
        yield {"problem": "unreadable", "row_count": row_count}
        return
    extra_headers = sorted(set(headers.values()) - {"", *header_map})
    yield {
        "problem": problem,
        "absent": missing_columns,
        "extra_headers": extra_headers,
        "row_count": row_count,
    }


def _build_sheet_row(
    row_number: int,
    cells: dict[int, Cell],
    positions: dict[str, int],
    date_column: str | None,
) -> dict:
    row = {"source_row_number": row_number}
    for name, position in positions.items():
        text, native_date = cells.get(position, (None, None))
        if native_date and name == date_column:
            row["native_date"] = native_date
        else:
            row[name] = text
    return row


class _Workbook:
    """Minimal XLSX parser that loads only the archive parts needed to read cell values."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._xml("xl/workbook.xml")
        self._namespace = self._book.tag.removesuffix("workbook")
        self._parts = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            part_type = posixpath.basename(rel.attrib["Type"])
            self._parts[rel.attrib["Id"]] = self._parts[part_type] = part
        self._strings = list(self._shared_strings())
        self._date_styles = self._find_date_styles()
        properties = self._book.findall("{*}workbookPr")
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in properties
        )

    def sheet_part(self, name: str | None) -> str | None:
        """Return the archive path of the named sheet, or of the first sheet if `name` is None."""
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            if name in (None, sheet.get("name")):
                rel_ids = [value for key, value in sheet.items() if key.endswith("}id")]
                return self._parts[rel_ids[0]]
        return None

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-empty cells, keyed by column number.

        A row or cell without an explicit reference takes the position after the previous one.
        """
        row_number = 0
        row_tag = f"{self._namespace}row"
        cell_tag = f"{self._namespace}c"
        for _, row in ElementTree.iterparse(self._archive.open(part)):
            if row.tag != row_tag:
                continue
            row_number = int(row.get("r", row_number + 1))
            position = 0
            cells = {}
            for cell in row.findall(cell_tag):
                position = _parse_column_number(cell.get("r", "")) or position + 1
                if (value := self._value(cell))[0]:
                    cells[position] = value
            row.clear()
            yield row_number, cells

    def _value(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._namespace}v", "")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._namespace}is"))), None
        if not raw_value:
            return "", None
        if cell_type == "s":
            return self._strings[int(raw_value)], None
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE", None
        is_date = cell_type == "d" or (
            cell_type == "n" and cell.get("s", "0") in self._date_styles
        )
        return raw_value, self._day(raw_value, cell_type) if is_date else None

    def _day(self, raw_value: str, cell_type: str) -> date | None:
        try:
            if cell_type == "d":
                return date.fromisoformat(raw_value.partition("T")[0])
            serial = math.floor(float(raw_value))
            if self._from_1904:
                return date(1904, 1, 1) + timedelta(serial)
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            return date(1899, 12, 30) + timedelta(serial + (0 < serial < 60))
        except (ValueError, OverflowError):
            return None

    def _text(self, element: ElementTree.Element) -> str:
        runs = [element, *element.findall(f"{self._namespace}r")]
        text = "".join(run.findtext(f"{self._namespace}t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _shared_strings(self) -> Iterator[str]:
        if (part := self._parts.get("sharedStrings")) in self._archive.namelist():
            for _, element in ElementTree.iterparse(self._archive.open(part)):
                if element.tag.rpartition("}")[2] == "si":
                    yield self._text(element)
                    element.clear()

    def _find_date_styles(self) -> set[str]:
        date_format_ids = set(_DATE_FORMAT_IDS)
        for custom_format in self._find("styles", "{*}numFmts/{*}numFmt"):
            if re.search(
                "[dy]|mmm",
                _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
                re.I,
            ):
                date_format_ids.add(custom_format.get("numFmtId"))
        styles = enumerate(self._find("styles", "{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in styles
            if style.get("numFmtId") in date_format_ids
        }

    def _find(self, part_type: str, xpath: str) -> list[ElementTree.Element]:
        part_exists = self._parts.get(part_type) in self._archive.namelist()
        return self._xml(self._parts[part_type]).findall(xpath) if part_exists else []

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number
