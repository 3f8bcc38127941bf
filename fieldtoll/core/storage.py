"""Path operations on Hadoop-compatible file systems, and safe replacement of outputs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from fieldtoll.errors import MissingInputError


class StoragePath:
    """A path with basic file operations, backed by the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        qualified_path = self._system.makeQualified(self._path)
        return StoragePath(self._spark, qualified_path.getParent().toString())

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, which resolves the same way on every node."""
        return StoragePath(
            self._spark, self._system.makeQualified(self._path).toString()
        )

    def version(self) -> tuple[int, int]:
        """Return the file's size in bytes and modification time in milliseconds."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def is_empty_folder(self) -> bool:
        return (
            self.is_folder()
            and not self._system.listStatusIterator(self._path).hasNext()
        )

    def matching(self, pattern: str) -> Iterator[StoragePath]:
        """Return the directory entries whose names match the glob `pattern`."""
        glob_path = StoragePath(self._spark, f"{escape_glob(str(self))}/{pattern}")
        entries = self._system.globStatus(glob_path._path) or []
        return (
            StoragePath(self._spark, entry.getPath().toString()) for entry in entries
        )

    def first_child(self, pattern: str) -> StoragePath | None:
        """Return the first entry that matches the glob `pattern`, or None."""
        return next(self.matching(pattern), None)

    def children(self) -> list[StoragePath]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        paths = sorted(entry.getPath().toString() for entry in entries)
        return [StoragePath(self._spark, path) for path in paths]

    def move_to(self, target: StoragePath) -> None:
        """Rename to `target`, which must not exist yet."""
        self._system.mkdirs(target.parent._path)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def new_scratch_folder(self) -> StoragePath:
        """Create a unique subdirectory that is deleted when the application exits."""
        folder = self / f"fieldtoll-{uuid.uuid4().hex}"
        self._system.mkdirs(folder._path)
        self._system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_child(self) -> Iterator[StoragePath]:
        """Yield a unique hidden child path and delete it recursively when the context exits."""
        child = self / f"_fieldtoll-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    def read_text(self) -> str:
        """Read a small metadata file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, size: int) -> bytes:
        """Read up to `size` bytes from the start of the file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(size))

    def write_text(self, text: str) -> None:
        """Write a small metadata file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_joined(
        self, head: str, files: Iterable[StoragePath], skip: int, tail: str
    ) -> None:
        """Write `head`, the concatenated `files` minus the first `skip` bytes, and then `tail`."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(bytearray(head.encode()))
            for file in files:
                with closing(self._system.open(file._path)) as source:
                    skip -= len(source.readNBytes(skip))
                    source.transferTo(stream)
            stream.write(bytearray(tail.encode()))

    def publish_text(self, text: str) -> None:
        """Atomically create a small file by writing to a staging path and renaming it."""
        staging_path = self.parent / f"_{uuid.uuid4().hex}"
        staging_path.write_text(text)
        if not self._system.rename(staging_path._path, self._path):
            raise OSError(f"Could not write {self}.")


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _versioned_path(output: StoragePath, version_id: str, suffix: str) -> StoragePath:
    return output.parent / f"_{output.name}.{version_id}.{suffix}"


def _new_version_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def archive_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at `path` to `_<name>.<version_id>.old`."""
    output = StoragePath(spark, path)
    if output.exists():
        output.move_to(_versioned_path(output, _new_version_id(), "old"))


def archive_parts(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Move the named entries of the directory at `path` into `_<name>.<version_id>.parts`."""
    output = StoragePath(spark, path)
    version_id = _new_version_id()
    for name in names:
        (output / name).move_to(_versioned_path(output, version_id, "parts") / name)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[StoragePath]:
    """Yield a staging path next to `path` and move it into place if the block succeeds.

    The old output stays readable while the new one is written, so a job can read the output it
    replaces and a failed job leaves it unchanged. The old output is backed up as
    `_<name>.<version_id>.old` so that it can be restored.
    """
    output = StoragePath(spark, path)
    version_id = _new_version_id()
    staging_path = _versioned_path(output, version_id, "new")
    yield staging_path
    if output.exists():
        output.move_to(_versioned_path(output, version_id, "old"))
    staging_path.move_to(output)


def is_present(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty directory.

    A replacement that was interrupted between its two renames is completed first.
    """
    output = StoragePath(spark, path)
    if output.exists():
        return not output.is_empty_folder()
    prefix = f"_{output.name}."
    for sibling in reversed(output.parent.children()):
        version_id, _, suffix = sibling.name.removeprefix(prefix).partition(".")
        if suffix == "new" and _versioned_path(output, version_id, "old").exists():
            sibling.move_to(output)
            return True
    return False


def require_path(spark: SparkSession, path: str, may_be_empty: bool = False) -> None:
    """Raise `MissingInputError` if `path` is missing or, unless `may_be_empty`, an empty folder."""
    if not (
        is_present(spark, path) or (may_be_empty and StoragePath(spark, path).exists())
    ):
        raise MissingInputError(f"Nothing found at {path}.")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, modification time and size of the files under `paths`. No content is read."""
    for path in paths:
        require_path(spark, path, may_be_empty=True)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    combined_hash = bit_xor(xxhash64("path", "modificationTime", "length"))
    return files_df.agg(F.hex(coalesce(combined_hash, lit(0)))).first()[0].lower()
