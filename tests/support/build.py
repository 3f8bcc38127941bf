"""Builders for small test inputs. All names, places and numbers are synthetic."""

from __future__ import annotations

import csv
import io
import json
import os
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fieldtoll.schemas import (
    LOSS_SHEET_HEADERS,
    LOSS_SHEET_NAME,
    RECORD_COLUMNS,
    RECORD_TYPES,
    REGISTRY_SHEET_HEADERS,
    LOSS_SHEET_COLUMNS,
)

BASE_TIMESTAMP = datetime(2022, 1, 1)
DEFAULT_RECORD = {
    "year": 2021,
    "event_date_start": date(2021, 7, 5),
    "event_date_end": date(2021, 7, 9),
    "province": "NORTH",
    "municipality": "ALDA",
    "psgc_code": "001",
    "commodity": "RICE",
    "disaster_type_raw": "FLOODING",
    "disaster_category": "TYPHOON",
    "disaster_name": "STORM A",
    "area_partially_damaged_ha": 1.0,
    "area_totally_damaged_ha": 2.0,
    "area_total_affected_ha": 3.0,
    "farmers_affected": 30,
    "volume_loss_mt": 4.0,
    "losses_php_production_cost": 40.0,
    "losses_php_farm_gate": 60.0,
    "losses_php_grand_total": 100.0,
    "sanitation_remarks": "Parsed from 'Month Day-Day, Year' format.",
}
# DEFAULT_RECORD as a raw spreadsheet row.
DEFAULT_RAW_ROW = {
    **{name: str(DEFAULT_RECORD.get(name)).title() for name in LOSS_SHEET_COLUMNS},
    "year_original": "2021",
    "date_range_str": "July 5-9, 2021",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def table(types: Mapping[str, str], rows: Iterable[Mapping | Sequence]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def records(*changes: Mapping, first_id: int = 1) -> pa.Table:
    """Build a loss table with one row per mapping of overrides to `DEFAULT_RECORD`."""
    types = {"record_id": "bigint", "loaded_at": "timestamp", **RECORD_TYPES}
    rows = [
        {
            "record_id": record_id,
            "loaded_at": BASE_TIMESTAMP,
            **DEFAULT_RECORD,
            **overrides,
        }
        for record_id, overrides in enumerate(changes, first_id)
    ]
    return table(types, rows)


def event_period(start_offset: int, end_offset: int) -> dict[str, date]:
    """Return event start and end dates from day offsets relative to 2021-01-01."""
    start, end = (
        date(2021, 1, 1) + timedelta(offset) for offset in (start_offset, end_offset)
    )
    return {"event_date_start": start, "event_date_end": end}


def raw_rows(*changes: Mapping, first_id: int = 1) -> pa.Table:
    """Build a raw sheet table with one row per mapping of overrides to `DEFAULT_RAW_ROW`."""
    id_types = dict.fromkeys(("row_id", "sheet_id", "source_row_number"), "bigint")
    types = {**id_types, "arrived_at": "timestamp", "native_date": "date"}
    rows = [
        {
            "row_id": row_id,
            "sheet_id": 1,
            "source_row_number": row_id + 2,
            **DEFAULT_RAW_ROW,
            **overrides,
        }
        for row_id, overrides in enumerate(changes, first_id)
    ]
    return table({**types, **dict.fromkeys(LOSS_SHEET_COLUMNS, "string")}, rows)


def lookup(*entries: tuple) -> pa.Table:
    types = dict.fromkeys(("province_name", "municipality_name", "psgc_code"), "string")
    rows = [
        (line_no, *entry)
        for line_no, entry in enumerate(entries or [("North", "Alda", "001")])
    ]
    return table({"line_no": "bigint", **types}, rows)


def alias_table(*pairs: tuple) -> pa.Table:
    types = {"alias_no": "bigint", "variant_name": "string", "canonical_name": "string"}
    return table(types, [(alias_no, *pair) for alias_no, pair in enumerate(pairs)])


def registry(*rows: tuple) -> pa.Table:
    metric_types = {
        "registered_rice_farmers": "bigint",
        "total_declared_rice_area_ha": "double",
    }
    return table({"province": "string", "municipality": "string", **metric_types}, rows)


def packed_inbox(*files: tuple[str, str | bytes], first_id: int = 1) -> pa.Table:
    """Build an inbox table from (name, content) pairs, offsetting arrivals by `file_id` days."""
    types = {"file_id": "bigint", "file_name": "string", "arrived_at": "timestamp"}
    rows = [
        (file_id, name, BASE_TIMESTAMP + timedelta(file_id), _as_bytes(content))
        for file_id, (name, content) in enumerate(files, first_id)
    ]
    return table({**types, "content": "binary"}, rows)


def append_parquet(rows: pa.Table, folder: Path) -> str:
    """Atomically append `rows` to the Parquet table in `folder` as a new part file."""
    folder.mkdir(parents=True, exist_ok=True)
    part_path = folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(rows, folder / "_draft")
    (folder / "_draft").rename(part_path)
    return str(folder)


def deliver(
    folder: Path, name: str, content: str | bytes, at: datetime | None = None
) -> str:
    """Write a file to an inbox directory and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(_as_bytes(content))
    if at:
        os.utime(folder / name, (at.timestamp(), at.timestamp()))
    return str(folder)


def csv_text(*changes: Mapping, columns: Sequence[str] = RECORD_COLUMNS) -> str:
    """Build CSV text with one row per mapping of overrides to `DEFAULT_RECORD`."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows({**DEFAULT_RECORD, **overrides} for overrides in changes)
    return buffer.getvalue()


def square(x: float, y: float = 0) -> dict:
    ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
    return {"type": "Polygon", "coordinates": [ring]}


def feature_collection(*features: tuple) -> str:
    """Build a GeoJSON FeatureCollection from (province, municipality, code, geometry) tuples."""
    property_names = ("adm2_en", "adm3_en", "adm3_psgc")
    geojson_features = [
        {
            "type": "Feature",
            "geometry": geometry,
            "properties": dict(zip(property_names, properties)),
        }
        for *properties, geometry in features
    ]
    return json.dumps({"type": "FeatureCollection", "features": geojson_features})


def workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared: Sequence[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file. Cells may be text, numbers, dates, None or raw XML starting with `<c`."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - epoch).days}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}" s="2"><v>{value}</v></c>'
        inline_xml = (
            f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )
        return value if value.startswith("<c") else inline_xml

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    parts = {
        "styles.xml": f"""<styleSheet {main_xmlns}><numFmts>
            <numFmt numFmtId="164" formatCode="mmmm\\ d\\,\\ yyyy"/>
            <numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;;[Red]0.0"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
        "sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    sheets_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        body = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"tab{index}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="tab{index}.xml"/>'
    rels_xml = "".join(
        f'<Relationship Id="{part}" Type="{rels_ns}/{part[:-4]}" Target="{part}"/>'
        for part in parts
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts[
        "workbook.xml"
    ] = f"""<workbook {main_xmlns} xmlns:r="{rels_ns}">
        <workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>"""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def loss_workbook(
    *changes: Mapping, cells: Sequence[str] = LOSS_SHEET_COLUMNS, **options
) -> bytes:
    """Build a loss workbook with the given columns from per-row overrides to `DEFAULT_RAW_ROW`."""
    header = [LOSS_SHEET_HEADERS[name] for name in cells]
    rows = [
        [{**DEFAULT_RAW_ROW, **overrides}[name] for name in cells]
        for overrides in changes
    ]
    return workbook(
        {"Notes": [["n/a"]], LOSS_SHEET_NAME: [["Losses"], header, *rows]}, **options
    )


def registry_file(province: str, *rows: tuple) -> tuple[str, bytes]:
    """Return the file name and content of a province's registry workbook."""
    sheet = [list(REGISTRY_SHEET_HEADERS.values()), *rows]
    return f"RSBSA {province} Rice Farmers.xlsx", workbook({"Farmers": sheet})


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order as tuples, or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_csv_rows(folder: str | Path) -> list[dict[str, str]]:
    """Read all rows from a CSV export directory, asserting that each file starts with a BOM."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def _as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content
