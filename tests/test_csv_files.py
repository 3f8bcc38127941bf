import csv
import io
import random

import pytest

from fieldtoll.functions.csv_text import split_fields
from fieldtoll.operators.record_files import (
    check_files,
    profile_schema_drift,
    column_names,
    get_file_statuses,
)
from fieldtoll.plans.importing import import_records
from fieldtoll.sources import csv_files, csv_pieces
from fieldtoll.sources.csv_files import extract_csv_records, parse_csv_files
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.lookups import read_code_lookup
from fieldtoll.sources.tables import read_table
from tests.support import build
from tests.support.compare import assert_tables_equal


def split(spark, *contents):
    inbox = build.packed_inbox(*[("made-up.csv", content) for content in contents])
    return parse_csv_files(spark.createDataFrame(inbox))


def parse_with_python(text):
    """Parse `text` with `csv.reader`; return its non-empty rows and whether all quotes are closed."""
    rows = list(csv.reader(io.StringIO(text + "\nEND", newline="")))
    return [row for row in rows[:-1] if row], rows[-1] == ["END"]


def test_parser_matches_stdlib_csv_on_random_input(spark):
    # Synthetic CSV, deliberately including malformed input.
    rng = random.Random(7)
    tokens = ["a", "ñ", " ", "\\", ",", ",", '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(3000)]
    files_df = split(spark, *texts).selectExpr(
        "*", f"transform(records, r -> {split_fields('r')}) AS rows"
    )
    for text, file in zip(texts, files_df.orderBy("file_id").collect(), strict=True):
        expected_rows, quotes_closed = parse_with_python(text)
        if not quotes_closed:
            assert file.well_formed is False, text
        elif not expected_rows:
            assert file.header is None, text
        else:
            assert [file.header, *file.rows] == expected_rows, text
            assert file.well_formed == (
                max(map(len, expected_rows)) == len(expected_rows[0])
            ), text


def test_chunked_parsing_matches_whole_file_parsing(spark, monkeypatch):
    # Synthetic CSV, deliberately including malformed input.
    rng = random.Random(9)
    tokens = [
        "a",
        "ñ",
        ",",
        ',"',
        '"',
        '""',
        '"\n',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\n\ufeff",
    ]
    headers = ["a,b,c,d\n", '\ufeff"a\n",b,c\n', "\n\n\n\n\nb,a\n", ""]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        for _ in range(1500)
    ]

    def parse_and_collect():
        files_df = split(spark, *texts, "a\n1\n2\nñ".encode("latin-1"))
        checked_df = check_files(files_df, required=())
        records_df = extract_csv_records(
            checked_df.filter("status = 'loaded'"), {name: name for name in "abcd"}
        )
        results = [
            df.toArrow()
            for df in (
                get_file_statuses(checked_df),
                records_df,
                profile_schema_drift(files_df),
            )
        ]
        return files_df.count(), results

    file_count, whole_file_results = parse_and_collect()
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BOUNDS", (3, 3))
    monkeypatch.setattr(csv_pieces, "LINES_PER_BLOCK", 2)
    chunk_count, chunked_results = parse_and_collect()

    assert chunk_count > 3 * file_count
    for actual, expected in zip(chunked_results, whole_file_results):
        assert_tables_equal(actual, expected)


@pytest.mark.parametrize("line_end", ["\r\n", "\r"])
def test_large_csv_file_is_imported_by_multiple_tasks(
    spark, tmp_path, monkeypatch, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BOUNDS", (1000, 1000))
    monkeypatch.setattr(csv_pieces, "LINES_PER_BLOCK", 100)
    notes = [f'"{i}",' + f"{line_end},{line_end[-1]}" * (i % 4) for i in range(3000)]
    text = build.csv_text(*[{"sanitation_remarks": note} for note in notes])
    text = text.replace("\r\n", line_end)
    build.deliver(tmp_path / "inbox", "all [2021] é.csv", text.encode("utf-8-sig"))
    build.deliver(tmp_path / "inbox", "draft.csv.gz", text)
    inbox = build.deliver(tmp_path / "inbox", "header only.csv", build.csv_text())

    report = import_records(session, inbox, f"{tmp_path}/losses")

    stored_df = read_table(session, f"{tmp_path}/losses")
    assert report.files_by_status == {"loaded": 2, "ignored": 1}
    chunks_df = parse_csv_files(read_inbox(session, inbox)).filter("piece > 0")
    assert chunks_df.selectExpr("spark_partition_id()").distinct().count() > 4
    numbered_notes = build.values(
        stored_df.orderBy("row_no"), "row_no", "sanitation_remarks"
    )
    assert numbered_notes == list(enumerate(notes, 1))


@pytest.mark.parametrize("whole_bytes", [100, 10**6])
def test_lookup_loads_regardless_of_file_name_or_size(
    spark, tmp_path, monkeypatch, whole_bytes
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BOUNDS", (whole_bytes, whole_bytes))
    lines = "".join(f"North,Town {i},{i:03d}\n" for i in range(50))
    build.deliver(
        tmp_path, "codes.txt", f"province_name,municipality_name,psgc_code\n{lines}"
    )
    lookup_df = read_code_lookup(spark, f"{tmp_path}/codes.txt").orderBy("line_no")
    assert build.values(lookup_df, "psgc_code") == [f"{i:03d}" for i in range(50)]


def test_columns_are_resolved_from_each_file_header(spark):
    files_df = split(
        spark, "a,b\n1,2\n\n3\n".encode("utf-8-sig"), 'b,c,"a"\r\n4,5,""\r\n'
    )
    records_df = extract_csv_records(
        files_df, {"a": "a", "b": "b", "renamed": "c"}
    ).orderBy("file_id", "row_no")
    assert build.values(records_df, *records_df.columns) == [
        (1, 1, ["c"], "1", "2", None),
        (1, 2, ["c"], "3", None, None),
        (2, 1, [], None, "4", "5"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    note = 'said "no", then\n' * 100_000
    files_df = split(spark, build.csv_text({"note": note}, columns=["note"]))
    assert build.values(extract_csv_records(files_df, {"note": "note"}), "note") == [
        note
    ]


def test_file_status_reports_first_failed_check(spark):
    inbox = build.packed_inbox(
        ("a.CSV", "a,b,c\n1,2,3"),
        ("b.csv", "\r\n\n".encode("utf-8-sig")),
        ("c.csv", 'a\n"open'),
        ("d.csv", "a,b,c\n1,2,3,"),
        ("e.csv", "a,b,c\nñ".encode("latin-1")),
        ("f.csv", "c, a\n"),
        ("g.csv", "a,b,c,c\n"),
        ("h.csv", 'c,b,a\n"1\n,,,",2\n3'),
    )
    checked_df = check_files(
        parse_csv_files(spark.createDataFrame(inbox)), ["b", "a"], ["a", "b", "c"]
    )
    assert build.values(
        checked_df.orderBy("file_id"), "status", "missing_columns", "rows_loaded"
    ) == [
        ("ignored", None, 0),
        ("empty", None, 0),
        ("malformed", None, 0),
        ("malformed", None, 0),
        ("malformed", None, 0),
        ("missing_columns", "b,a", 0),
        ("schema_mismatch", None, 0),
        ("loaded", None, 2),
    ]


def test_colliding_headers_get_unique_column_names():
    headers = ["Province", "province", "", "record_id", "stage", "STAGE", "stage"]
    assert column_names(headers, existing=["STAGE"]) == {
        "Province_": "Province",
        "province": "province",
        "_": "",
        "record_id_": "record_id",
        "stage_": "stage",
        "STAGE": "STAGE",
    }
