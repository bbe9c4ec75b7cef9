"""Binary file I/O from Spark tasks, on any file system that PyArrow supports.

Each task attempt writes to a unique file name and reports it in rows that Spark commits as an
index. Readers only open indexed files, so they never see files orphaned by a lost executor.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def attempt_file_name(suffix: str) -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(directory, name)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(directory, name)
    return filesystem.open_input_file(path)


def _resolve_path(directory: str, name: str) -> tuple[fs.FileSystem, str]:
    # Hadoop doesn't percent-encode its paths, so avoid parsing local paths as URIs.
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), f"{directory.removeprefix('file:')}/{name}"
    return fs.FileSystem.from_uri(f"{directory}/{name}")
