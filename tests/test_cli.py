import json

import pytest

from fieldtoll.cli import COMMANDS, main
from fieldtoll.sources.tables import read_table
from tests.support import build


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "required" in capsys.readouterr().out


def test_latest_command_applies_filters_and_limit(spark, tmp_path):
    rows = build.records({"year": 2020}, {"commodity": "Corn"}, {}, {})
    table_path = build.append_parquet(rows, tmp_path / "losses")
    output_path = tmp_path / "list.json"
    options = "--commodity rice --year 2021 --end-date 2021-07-05 --limit 1".split()
    main(
        [
            "latest",
            "--table",
            table_path,
            "--registry",
            "",
            "--output",
            str(output_path),
            *options,
        ]
    )
    assert [record["record_id"] for record in json.loads(output_path.read_text())] == [
        3
    ]


def test_query_command_writes_result_and_rejects_unknown_name(spark, tmp_path):
    build.append_parquet(build.records({}, {}), tmp_path / "disasters.parquet")
    path_args = ["--data-dir", str(tmp_path), "--output", f"{tmp_path}/result"]
    main(["query", "--name", "loss_episodes", *path_args])
    assert build.values(read_table(spark, f"{tmp_path}/result"), "record_count") == [2]
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "--name", "nonsense", *path_args])
