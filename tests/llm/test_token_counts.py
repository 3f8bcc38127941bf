import numpy as np
import pytest

from fieldtoll.llm.token_counts import count_tokens

END = 0x0101


def collect_token_counts(spark, path, **options):
    rows = count_tokens(spark, str(path), END, **options).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


def brute_force(name, tokens):
    rows, start = [], 0
    for position, token in enumerate(tokens):
        if token == END:
            rows.append((name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize("block_tokens, token_bytes", [(1, 2), (7, 4), (10**6, 2)])
def test_counts_are_independent_of_block_size(
    spark, tmp_path, block_tokens, token_bytes
):
    files = {
        "random.bin": np.random.default_rng(1).choice([END, 1, 2, 3, 4], 200).tolist(),
        "long [é] 100%.bin": [5] * 300 + [END, END] + [6] * 40,
        "only separators.bin": [END] * 14,
        "no separator.bin": [1] * 14,
        "repeated.bin": [1, 2, END] * 3,
        "separator bytes across tokens.bin": [0x0100, 0x0001, END],
        "empty.bin": [],
    }
    for name, tokens in files.items():
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / name)
    expected = sorted(
        row for name, tokens in files.items() for row in brute_force(name, tokens)
    )
    assert (
        collect_token_counts(
            spark, tmp_path, block_tokens=block_tokens, token_bytes=token_bytes
        )
        == expected
    )


def test_empty_directory_and_files_truncated_mid_token(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path) == []
    (tmp_path / "cut.bin").write_bytes(bytes([1, 0, 1, 1, 9, 0, 1]))
    (tmp_path / "crumb.bin").write_bytes(b"\1")
    assert collect_token_counts(spark, tmp_path) == [
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 1, False),
    ]
