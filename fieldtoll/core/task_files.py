"""Helpers to list, read and move individual files from within Spark tasks.

Spark's built-in readers skip some file names, fail on others and abort a whole scan on one bad file.
These helpers use PyArrow instead, and take fully qualified Hadoop paths.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STORED_FILE_TYPE = pa.struct(
    [("path", pa.string()), ("size", pa.int64()), ("modified_ms", pa.int64())]
)
_LISTING_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("stored", _STORED_FILE_TYPE)]
)

LISTING_SCHEMA = from_arrow_schema(_LISTING_ARROW_SCHEMA)
REPLACED_FOLDER = "replaced"

# Supported Hadoop URI schemes, mapped to their PyArrow equivalents.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_FULL_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Success markers and checksum files that Hadoop writes to output directories.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..+\.crc", re.DOTALL)
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class StoredFile(NamedTuple):
    """A specific version of a file, identified by path, size and modification time."""

    path: str
    size: int
    modified_ms: int

    @contextmanager
    def opened(self) -> Iterator[pa.NativeFile]:
        """Open the file for reading. Raise `OSError` on entry or exit if it has changed."""
        self._check()
        filesystem, location = locate(self.path)
        with filesystem.open_input_file(location) as file:
            yield file
        self._check()

    def move_into(self, folder: str) -> None:
        """Move the file into `folder`, unless an earlier task attempt already did.

        An existing file with the same name is archived in a new directory under `REPLACED_FOLDER`.
        """
        name = self.path.rpartition("/")[2]
        (filesystem, source), (_, target_dir) = locate(self.path), locate(folder)
        source_info, target_info = filesystem.get_file_info(
            [source, f"{target_dir}/{name}"]
        )
        if not source_info.is_file and target_info.size == self.size:
            return
        self._check()
        if target_info.is_file:
            archive_dir = f"{target_dir}/{REPLACED_FOLDER}/{target_info.mtime:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            filesystem.create_dir(archive_dir)
            filesystem.move(target_info.path, f"{archive_dir}/{name}")
        filesystem.create_dir(target_dir)
        filesystem.move(source, target_info.path)

    def _check(self) -> None:
        filesystem, location = locate(self.path)
        file_info = filesystem.get_file_info(location)
        if not file_info.is_file:
            raise FileNotFoundError("The file is gone, or is no regular file.")
        if _to_stored_file(self.path, file_info) != self:
            raise OSError("The file has changed since it was listed.")


def is_reachable(path: str) -> bool:
    """Return whether tasks support the URI scheme of `path`."""
    return path.partition(":")[0] in _SCHEMES


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to a PyArrow file system and a location within it."""
    if not is_reachable(path):
        raise ValueError(f"{path} does not begin with any of: {', '.join(_SCHEMES)}.")
    scheme, host, location = _FULL_PATH.fullmatch(path).groups("")
    root_uri = f"{_SCHEMES[scheme]}://{host}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _connections[root_uri]
    return filesystem, base_path.rstrip("/") + location


def list_folder(folder: str) -> Iterator[pa.RecordBatch]:
    """Yield `LISTING_SCHEMA` batches for all files directly in `folder`, except Hadoop markers."""
    filesystem, location = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(location))
    named_entries = (
        (_name(entry), entry)
        for entry in entries
        if entry.type != fs.FileType.Directory
    )
    files = (
        {"file_name": name, "stored": _to_stored_file(f"{folder}/{name}", entry)}
        for name, entry in named_entries
        if not _MARKER_FILE_PATTERN.fullmatch(name)
    )
    for batch in batched(files, 10_000):
        yield pa.RecordBatch.from_pylist(batch, _LISTING_ARROW_SCHEMA)


def _name(entry: fs.FileInfo) -> str:
    try:
        return entry.base_name
    except UnicodeDecodeError as exc:
        return exc.object.decode(errors="backslashreplace")


def _to_stored_file(path: str, entry: fs.FileInfo) -> StoredFile:
    return StoredFile(path, entry.size or 0, (entry.mtime_ns or 0) // 10**6)
