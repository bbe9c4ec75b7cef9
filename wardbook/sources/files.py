"""Small-file I/O on any file system accessible to the Spark session."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(str(path))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self._root, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path_of(self._root, pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(
            self._path_of(self._root, name)
        ).getLength()

    def copy(self, source: str, target: str) -> None:
        """Copy the file `source` to `target`, overwriting any existing file."""
        io_utils = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(self._files.open(self._path_of(self._root, source))) as in_stream:
            with closing(
                self._files.create(self._path_of(self._root, target), True)
            ) as out_stream:
                io_utils.copyBytes(in_stream, out_stream, 2**16)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path_of(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising FileExistsError if it already exists."""
        temp_path = self._path_of(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
