import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from fieldtoll.llm import queries, sidecars
from fieldtoll.llm.bpe import Encoder
from fieldtoll.llm.training_order import (
    permute,
    read_shard_layout,
    read_training_shards,
    write_training_shards,
)
from tests.llm.support import table, with_conflicting_columns

END = 999
SCHEMA = "doc_id bigint, token_ids array<int>"


def write(documents_df, folder, key="k", **options):
    options = {"sequence_length": 4, "sequences_per_shard": 50, **options}
    return write_training_shards(documents_df, str(folder), key, END, **options)


def read_tokens(folder, dtype="<u2"):
    return np.concatenate(
        [np.fromfile(file, dtype) for file in sorted(folder.glob("*.bin"))]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective_and_round_trips(size):
    slots = permute(np.arange(size), size, "k")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "k", inverse=True).tolist() == list(range(size))


def test_permutations_are_uncorrelated_and_support_large_domains():
    indices = np.arange(20_000)
    order_a, order_b = (permute(indices, len(indices), key) for key in "ab")
    for pair in ((indices, order_a), (order_a, order_b), (order_a[1:], order_a[:-1])):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.03
    slots = permute(indices, 10**13, "a")
    assert (
        slots.max() < 10**13
        and (permute(slots, 10**13, "a", inverse=True) == indices).all()
    )


def test_shards_store_permuted_sequences_and_reads_resume_from_slot(
    spark, small_tasks, tmp_path
):
    rows = [(n, list(range(n % 11 if n != 20 else 502))) for n in range(60)]
    stream = [token for _, ids in rows for token in (*ids, END)]
    sequences = np.array(stream + [END] * (-len(stream) % 4)).reshape(-1, 4)
    order = permute(np.arange(len(sequences)), len(sequences), "k", inverse=True)
    folder = tmp_path / "two words é"
    index_df = write(table(spark, rows[::-1], SCHEMA).repartition(4), folder)

    assert (
        len(stream) % 4
        and read_tokens(folder).tolist() == sequences[order].ravel().tolist()
    )
    assert index_df.orderBy("id").take(3) == [(0, 1, 0), (1, 2, 1), (2, 3, 3)]
    shard_name, byte_offset = read_shard_layout(spark, str(folder)).locate(123)
    assert np.fromfile(
        folder / shard_name, "<u2", 4, offset=byte_offset
    ).tolist() == list(sequences[order[123]])
    resumed = read_training_shards(spark, str(folder), first_slot=123).collect()
    assert resumed == [
        (slot, order[slot], sequences[order[slot]].astype("<u2").tobytes())
        for slot in range(123, len(order))
    ]


def test_deduplicates_rows_across_files_and_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sidecars, "ROWS_PER_BLOCK", 2)
    rows = [(1, [5, 6])] * 9 + [(2, [7]), (3, [8, 9])]
    table(spark, rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "in"))
    write(spark.read.parquet(str(tmp_path / "in")), tmp_path / "out", sequence_length=8)
    assert read_tokens(tmp_path / "out").tolist() == [5, 6, END, 7, END, 8, 9, END]


def test_null_empty_and_duplicate_rows_and_conflicting_ids(spark, tmp_path):
    rows = [(3, [7, None]), (None, [70_000]), (1, None), (2, []), (3, [7, None])]
    rows += [(4, [1]), (4, [2])]
    documents_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "ids", "n_tokens"
    )
    write(documents_df, tmp_path / "out", sequence_length=12, token_bytes=4)
    tokens = read_tokens(tmp_path / "out", "<u4").tolist()
    assert tokens[:7] == [70_000, END, END, END, 7, END, END]
    assert tokens[7:] in ([1, END, 2, END, END], [2, END, 1, END, END])


def test_empty_input_writes_no_shards_and_failed_job_preserves_output(spark, tmp_path):
    folder = tmp_path / "out"
    assert write(table(spark, [], SCHEMA), folder).count() == 0
    with pytest.raises(PythonException, match="does not fit 2"):
        write(table(spark, [(1, [70_000])], SCHEMA), folder)
    assert read_training_shards(spark, str(folder)).count() == 0


def test_query_writes_every_token_once(spark, data_dir, vocabulary):
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].combine_chunks()
    slots = queries.training_order(spark, data_dir).toPandas()
    assert slots.n_tokens.sum() == len(
        Encoder(vocabulary).encode(texts).flatten()
    ) + len(texts)
    assert sorted(slots.slot) == sorted(slots.sequence_no) == list(range(len(slots)))


def test_each_task_writes_multiple_shards(spark, tmp_path, monkeypatch):
    partition_counts = []
    original_repartition = type(spark.range(1)).repartitionById

    def repartition_spy(df, num_partitions, column):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, column)

    monkeypatch.setattr(type(spark.range(1)), "repartitionById", repartition_spy)
    num_shards = 12 * spark.sparkContext.defaultParallelism
    documents_df = table(spark, [(1, list(range(num_shards - 1)))], SCHEMA)
    write_training_shards(
        documents_df, str(tmp_path / "out"), "k", END, 1, sequences_per_shard=1
    )
    assert partition_counts == [num_shards // 3]
    assert sorted(read_tokens(tmp_path / "out")) == sorted(
        [*range(num_shards - 1), END]
    )
