"""Direct file I/O from Spark tasks, for formats that Spark has no writer for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from holdfast.sources.filesystem import Folder


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's URI. Raises if it is not empty, to avoid overwriting files."""
    folder = Folder(spark, path)
    if folder.names("."):
        raise FileExistsError(f"{path} is not empty")
    return folder.uri


def part_file_name(file_index: int, suffix: str) -> str:
    """Return the name of the current task's part file at this index. Names sort in row order."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream for a file that gets its final name only once it is complete.

    Each task attempt writes to its own hidden temporary file, so a lost executor leaves no partial
    file under the final name and a retry creates no duplicate.
    """
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
    fs.create_dir(root)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{root}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow name the S3 scheme differently.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
