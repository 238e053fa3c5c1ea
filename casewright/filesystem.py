"""Directory operations for local, HDFS and object store paths."""

from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession


class UnsupportedFileSystemError(OSError):
    """Raised when a file system is accessible only through Spark's own readers and writers."""


def resolve_arrow_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve ``uri`` to an Arrow file system and a path within it, for use in Python tasks.

    Arrow supports local and mounted directories, ``hdfs``, ``s3``, ``gs`` and ``abfs``. It does not read Hadoop
    connector configuration, so connector schemes such as ``s3a`` are rejected rather than translated.
    """
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + location.lstrip("/")
    try:
        return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")
    except (pa.ArrowException, OSError) as error:
        raise UnsupportedFileSystemError(
            f"Python tasks cannot open {uri}: {error}"
        ) from error


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the directory's entry names, using one listing fetched from the JVM as a single string."""
        if not self._system.exists(self._path):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._system.listStatus(self._path))
        if not len(paths):
            return []
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]

    def contains(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._system.create(self._new_path(self._path, name), False).close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the directory, overwriting any existing file."""
        stream = self._system.create(self._new_path(self._path, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
