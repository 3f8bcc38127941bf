"""Test exactly-once ingestion from inbox folders, including special file names and failure recovery."""

import os
import random
from datetime import datetime

import pytest

from fieldtoll.core.task_files import StoredFile
from fieldtoll.plans import draining, importing
from fieldtoll.plans.importing import import_files, import_records
from fieldtoll.plans.registry import load_registry_files
from fieldtoll.schemas import GRAND_TOTAL, REJECT_COLUMNS
from fieldtoll.sources import contents, csv_files
from fieldtoll.sources.archive import archive_consumed_files
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.ledger import Ledger
from fieldtoll.sources.tables import read_table
from fieldtoll.streaming import loading, runtime, totals
from fieldtoll.streaming.runtime import TriggerConfig
from tests.support import build
from tests.support.faults import stopping_after

SPECIAL_FILE_NAMES = [
    "_march.csv",
    ".april.csv",
    "sent 10:30.csv",
    "a*[1]{2}?.csv",
    "50%20 é+#.csv",
]


def make_totals_csv(*amounts):
    return build.csv_text(*[{GRAND_TOTAL: amount} for amount in amounts])


def make_error_csv(*reasons):
    return build.csv_text(
        *[{"error_reason": reason} for reason in reasons], columns=REJECT_COLUMNS
    )


def read_totals(spark, table):
    return sorted(build.values(read_table(spark, table), GRAND_TOTAL))


def names_in(folder):
    return sorted(entry.name for entry in folder.iterdir() if entry.is_file())


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


@pytest.fixture
def table(tmp_path):
    return f"{tmp_path}/losses"


def test_special_file_names_load_and_unreadable_files_are_reported(
    spark, inbox, table, caplog
):
    for amount, name in enumerate([*SPECIAL_FILE_NAMES, "gone.csv", "growing.csv"]):
        build.deliver(inbox, name, make_totals_csv(amount))
    build.deliver(inbox, "_SUCCESS", "")
    build.deliver(inbox, os.fsdecode(b"not utf-8 \xff.csv"), make_totals_csv(9))
    os.mkfifo(inbox / "pipe.csv")
    files_df = read_inbox(spark, str(inbox))
    (inbox / "gone.csv").unlink()
    build.deliver(inbox, "growing.csv", make_totals_csv(7, 8))

    report = import_files(files_df, table)

    assert report.files_by_status == {"loaded": 5, "unreadable": 4}
    assert "growing.csv | unreadable | The file has changed" in caplog.text
    assert read_totals(spark, table) == [0, 1, 2, 3, 4]
    import_records(spark, str(inbox), table)
    assert read_totals(spark, table) == [0, 1, 2, 3, 4, 7, 8]


def test_deleted_large_file_or_workbook_is_reported_as_unreadable(
    spark, inbox, table, monkeypatch
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BOUNDS", (10, 10))
    build.deliver(inbox, "gone.csv", make_totals_csv(1))
    files_df = read_inbox(
        spark, build.deliver(inbox, "_large 10:30.csv", make_totals_csv(2, 3))
    )
    (inbox / "gone.csv").unlink()
    assert import_files(files_df, table).files_by_status == {
        "loaded": 1,
        "unreadable": 1,
    }
    assert read_totals(spark, table) == [2, 3]
    statuses_df = load_registry_files(files_df, f"{table}_registry", "append").files
    assert build.values(statuses_df.filter("read_error IS NOT NULL"), "file_name") == [
        "gone.csv"
    ]


def test_blocks_align_with_line_boundaries_and_cover_entire_file(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(contents, "BLOCK_BYTES", 5)
    rng = random.Random(4)
    texts = {
        f"{i}.csv": "".join(rng.choices(["a", "ñ", "\n", "\r", "\r\n", "x" * 12], k=i))
        for i in range(40)
    }
    for name, text in texts.items():
        build.deliver(inbox, name, text.encode("utf-8-sig"))
    files_df = read_inbox(spark, str(inbox))
    lines_df = contents.read_file_lines(files_df).join(files_df, "file_id")
    lines = lines_df.orderBy("offset", "position").collect()
    for name, text in texts.items():
        actual_lines = [
            line.text for line in lines if line.file_name == name and line.text
        ]
        assert actual_lines == text.splitlines(keepends=True)
    assert all(line.is_utf8 for line in lines)


def test_imports_from_hadoop_only_filesystem(spark, tmp_path, table):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.offices.link./data", tmp_path.as_uri())
    build.deliver(tmp_path / "inbox", "a b.csv", make_totals_csv(1))
    assert import_records(spark, "viewfs://offices/data/inbox", table).loaded == 1
    assert import_records(spark, f"{tmp_path}/inbox", table).processed == 0


def test_file_ids_are_compatible_with_existing_ledgers(spark, inbox):
    for name in ("a.csv", 'b é+%20"#<>^`|&=;,$@~!().csv', "c [1]{2}?.csv"):
        build.deliver(inbox, name, "x")
    file_id_expr = "xxhash64(_metadata.file_name, _metadata.file_modification_time, _metadata.file_size)"
    expected = (
        spark.read.format("binaryFile")
        .load(str(inbox))
        .selectExpr(file_id_expr)
        .collect()
    )
    assert sorted(read_inbox(spark, str(inbox)).select("file_id").collect()) == sorted(
        expected
    )


def test_archiving_does_not_lose_files(spark, tmp_path, inbox, table, caplog):
    archive_dir = tmp_path / "done"
    for amount, name in enumerate(["usual.csv", "blocked.csv", "renewed.csv"]):
        build.deliver(inbox, name, make_totals_csv(amount))
    build.deliver(archive_dir, "usual.csv", "an earlier delivery")
    build.deliver(archive_dir / "blocked.csv", "in the way", "")
    files_df = read_inbox(spark, str(inbox))
    import_files(files_df, table)
    build.deliver(inbox, "renewed.csv", make_totals_csv(30))

    moves_df = archive_consumed_files(files_df, table, str(archive_dir))

    assert (
        moves_df.filter("move_error IS NOT NULL").count() == 2
        and "blocked.csv |" in caplog.text
    )
    assert (names_in(inbox), names_in(archive_dir)) == (
        ["blocked.csv", "renewed.csv"],
        ["usual.csv"],
    )
    (replaced_file,) = archive_dir.glob("replaced/*/usual.csv")
    assert replaced_file.read_text() == "an earlier delivery"
    import_records(spark, str(inbox), table, processed=str(archive_dir))
    assert (read_totals(spark, table), names_in(inbox)) == (
        [0, 1, 2, 30],
        ["blocked.csv"],
    )
    with pytest.raises(ValueError, match="another folder"):
        import_records(spark, str(inbox), table, processed=f"{inbox}/")


def test_file_move_is_idempotent(inbox):
    build.deliver(inbox, "a.csv", "abc", at=datetime(2022, 1, 1))
    stored_file = StoredFile(
        f"file:{inbox}/a.csv", 3, int(datetime(2022, 1, 1).timestamp() * 1000)
    )
    for _ in range(2):
        stored_file.move_into(f"file:{inbox}/done")
    assert [file.name for file in inbox.rglob("*")] == ["done", "a.csv"]


def test_drain_inboxes_handles_repeated_and_interrupted_runs(spark, tmp_path):
    records_dir, errors_dir, workbooks_dir = folders = [
        tmp_path / name for name in ("records", "errors", "books")
    ]
    loss_table, quarantine_table, registry_table = tables = [
        f"{tmp_path}/{name}" for name in "LQR"
    ]

    def write_batch(batch_number):
        build.deliver(records_dir, "clean_data.csv", make_totals_csv(5))
        build.deliver(
            errors_dir, "_errors.csv", make_error_csv(f"reason {batch_number}")
        )
        build.deliver(
            workbooks_dir, *build.registry_file("North", ("ALDA", batch_number, 1))
        )

    def run_drain():
        report_df = draining.drain_inboxes(
            spark, *map(str, folders), *tables, report=f"{tmp_path}/log"
        )
        return sorted(
            build.values(report_df, "file_name", "outcome", "rows_loaded", "location")
        )

    write_batch(1)
    build.deliver(records_dir, "broken.csv", '"open')
    build.deliver(records_dir, "nothing.csv", "")
    build.deliver(errors_dir, "headless.csv", "")
    with stopping_after(draining, "import_files"):
        run_drain()
    assert len(names_in(records_dir)) == 3
    assert run_drain() == [
        ("RSBSA North Rice Farmers.xlsx", "loaded", 1, "processed"),
        ("_errors.csv", "loaded", 1, "processed"),
        ("broken.csv", "failed", 0, "inbox"),
        ("clean_data.csv", "loaded", 1, "processed"),
        ("headless.csv", "failed", 0, "inbox"),
        ("nothing.csv", "empty", 0, "processed"),
    ]
    write_batch(2)
    run_drain()

    assert list(map(names_in, folders)) == [["broken.csv"], ["headless.csv"], []]
    assert read_totals(spark, loss_table) == [5, 5]
    assert build.values(read_table(spark, quarantine_table), "error_reason") == [
        "reason 2"
    ]
    assert sorted(
        build.values(read_table(spark, registry_table), "registered_rice_farmers")
    ) == [1, 2]
    log_df = read_table(spark, f"{tmp_path}/log")
    assert (
        build.values(log_df.filter("file_name = 'broken.csv'"), "reason")
        == ["malformed"] * 2
    )


def test_stream_loads_new_file_with_reused_name_exactly_once(spark, inbox, table):
    def run_stream():
        loading.stream_import_records(spark, str(inbox), table).awaitTermination()

    build.deliver(inbox, "clean_data.csv", make_totals_csv(1))
    build.deliver(inbox, "broken.csv", '"open')
    run_stream()
    build.deliver(inbox, "clean_data.csv", make_totals_csv(2))
    with stopping_after(importing, "append_table"):
        run_stream()
    build.deliver(inbox, "_late.csv", make_totals_csv(3))
    run_stream()
    run_stream()

    assert read_totals(spark, table) == [1, 2, 3]
    assert Ledger(spark, table).history().filter("status = 'malformed'").count() == 1


def test_running_stream_limits_files_per_batch_and_archives_them(spark, inbox, table):
    build.deliver(inbox, "erroneous_rows.csv", make_error_csv("a"))
    build.deliver(inbox, "more.csv", make_error_csv("a", "b"))
    trigger = TriggerConfig(every="1 second", files_per_batch=1)
    query = totals.stream_quarantine_counts(
        spark, str(inbox), table, 2, trigger, f"{inbox}/done"
    )
    try:
        query.processAllAvailable()
        build.deliver(inbox / "drafts", "next", make_error_csv("a"))
        (inbox / "drafts" / "next").rename(inbox / "erroneous_rows.csv")
        query.processAllAvailable()
    finally:
        query.stop()

    counts_df = totals.read_reason_counts(spark, table).orderBy("error_reason")
    assert build.values(counts_df, "error_reason", "row_count") == [("a", 3), ("b", 1)]
    assert (Ledger(spark, table).next_run(), names_in(inbox)) == (3, [])


def test_small_file_backlog_loads_in_single_run(spark, inbox, table):
    amounts = list(range(1, 1101))
    for amount in amounts:
        build.deliver(inbox, f"{amount}.csv", make_totals_csv(amount))

    loading.stream_import_records(spark, str(inbox), table).awaitTermination()

    assert read_totals(spark, table) == amounts
    assert Ledger(spark, table).next_run() == 1


def test_large_backlog_is_batched_by_size_in_arrival_order(
    spark, inbox, table, monkeypatch
):
    monkeypatch.setattr(runtime, "PORTION_BYTES_PER_CORE", 200)
    content = "x" * 100 * spark.sparkContext.defaultParallelism
    batches = []
    for day, name in enumerate("edcba", 1):
        build.deliver(inbox, name, content, datetime(2024, 1, day))

    def capture_batch(files_df):
        batches.append(sorted(build.values(files_df, "file_name")))

    runtime.for_each_file_batch(
        spark, str(inbox), capture_batch, table, TriggerConfig()
    ).awaitTermination()

    assert batches == [["d", "e"], ["b", "c"], ["a"]]


def test_stream_retries_unreadable_file(spark, inbox, table, monkeypatch):
    def import_during_outage(files_df, **options):
        (inbox / "a.csv").rename(inbox.parent / "out of reach")
        import_files(files_df, **options)
        (inbox.parent / "out of reach").rename(inbox / "a.csv")

    build.deliver(inbox, "a.csv", make_totals_csv(1))
    build.deliver(inbox, "b.csv", make_totals_csv(2))
    with monkeypatch.context() as patch:
        patch.setattr(loading, "import_files", import_during_outage)
        loading.stream_import_records(spark, str(inbox), table).awaitTermination()
    assert read_totals(spark, table) == [2]

    loading.stream_import_records(spark, str(inbox), table).awaitTermination()

    assert read_totals(spark, table) == [1, 2]


def test_stream_archives_previously_loaded_files(spark, inbox, table):
    import_records(spark, build.deliver(inbox, "a.csv", make_totals_csv(1)), table)
    query = loading.stream_import_records(
        spark, str(inbox), table, processed=f"{inbox}/done"
    )
    query.awaitTermination()
    assert (read_totals(spark, table), names_in(inbox / "done")) == ([1], ["a.csv"])
    assert not query.lastProgress.stateOperators
