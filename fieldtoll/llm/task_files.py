"""Direct file I/O from Spark tasks, for raw tokens and result sidecars.

Works on any file system accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
Paths must include a scheme, since tasks don't know the cluster's default file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from fieldtoll.core.task_files import locate


def read_range(path: str, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes from a file, starting at `offset`."""
    filesystem, fs_path = locate(path)
    with filesystem.open_input_file(fs_path) as file:
        data = file.read_at(size, offset)
    if len(data) != size:
        raise OSError(f"{path} ends before byte {offset + size}.")
    return data


def read_parquet(folder: str, schema: pa.Schema) -> pa.Table:
    """Read a small Parquet folder. A missing folder is treated as empty if its parent exists."""
    filesystem, fs_path = locate(folder)
    files = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    if (
        not files
        and filesystem.get_file_info(fs_path.rpartition("/")[0]).type
        == fs.FileType.NotFound
    ):
        raise FileNotFoundError(f"The table that {folder} belongs to is gone.")
    tables = [schema.empty_table()]
    for path in (file.path for file in files if file.extension == "parquet"):
        with filesystem.open_input_file(path) as file:
            tables.append(
                pq.ParquetFile(file).read(schema.names, use_threads=False).cast(schema)
            )
    return pa.concat_tables(tables)


def write_atomically(path: str, chunks: Iterable) -> int:
    """Write a file atomically, so tasks can safely rerun, and return its size in bytes."""
    filesystem, fs_path = locate(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        size = sum(map(file.write, chunks))
    filesystem.move(temp_path, fs_path)
    return size
