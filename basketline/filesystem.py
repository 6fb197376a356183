"""File utilities built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

import posixpath
import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def join_uri(base_uri: str, *parts: str) -> str:
    """Append the path segments ``parts`` to ``base_uri``."""
    return posixpath.join(str(base_uri), *parts)


@cache
def _hadoop_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, f"org.apache.hadoop.fs.{name}")


class HadoopPath:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._class("Path")(self.uri)
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def full_uri(self) -> str:
        """Return the fully qualified URI, resolved against the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def encoded_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for use outside Hadoop."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._path, self._class("GlobFilter")(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def has_entry(self, pattern: str) -> bool:
        """Check whether any entry in this directory matches a glob."""
        return self.first_name(pattern) is not None

    def first_name(self, pattern: str) -> str | None:
        """Return the name of one entry matching a glob, or ``None``. Other entries are not fetched from the JVM."""
        entries = (
            self._fs.listStatus(self._path, self._class("GlobFilter")(pattern))
            if self.exists()
            else []
        )
        return entries[0].getPath().getName() if len(entries) else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename to ``target``, which must not exist yet."""
        destination = self._class("Path")(target)
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            raise OSError(f"cannot move {self.uri} to {target}")

    def copy_to(self, target: str) -> None:
        """Copy this file to ``target`` atomically, so readers never see a partial write."""
        destination = HadoopPath(self.spark, target)
        temp_path = destination._draft()
        self._class("FileUtil").copy(
            self._fs, self._path, destination._fs, temp_path, False, self._conf
        )
        destination._take_over(temp_path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file atomically, so readers never see a partial write."""
        temp_path = self._draft()
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._take_over(temp_path)

    def remove(self) -> None:
        """Delete this file or directory recursively. Use only on paths that the caller has just created."""
        self._fs.delete(self._path, True)

    def _class(self, name: str) -> JavaClass:
        return _hadoop_class(self.spark.sparkContext, name)

    def _draft(self) -> JavaObject:
        return self._class("Path")(self._path.getParent(), f".draft-{uuid.uuid4().hex}")

    def _take_over(self, temp_path: JavaObject) -> None:
        rename_enum = self._class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._class("FileContext").getFileContext(self._fs.getUri(), self._conf).rename(
            temp_path, self._path, options
        )


class TemporaryFolder(HadoopPath):
    """A temporary subdirectory of ``parent``, deleted by :meth:`remove` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join_uri(parent, f"basketline-{uuid.uuid4().hex}"))
        self.uri = self.full_uri()
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
