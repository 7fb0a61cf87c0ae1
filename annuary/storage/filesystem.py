"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def last_name(self) -> str | None:
        """Return the last entry of :meth:`names` without fetching the full listing into Python."""
        fs, path = self._resolve()
        jvm = self.spark._jvm
        statuses = jvm.scala.Predef.genericWrapArray(fs.listStatus(path))
        if statuses.isEmpty():
            return None
        java_statuses = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
            statuses
        )
        return jvm.java.util.Collections.max(java_statuses).getPath().getName()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def replace_text(self, text: str) -> None:
        """Write a hidden temp file and rename it, so a crash leaves either the old or new text."""
        fs, path = self._resolve()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        if fs.getUri().getScheme() == "file":
            # Skip the checksum sidecar, which could not be renamed atomically with the file.
            fs = fs.getRawFileSystem()
        temp_path = hadoop.Path(path.getParent(), f".{uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, path):
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, path, options)

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def claim(self) -> OwnedFolder:
        """Take ownership of this path, which must not exist. Only owned folders can be deleted."""
        if self.exists():
            raise FileExistsError(self.path)
        return OwnedFolder(self.spark, self.path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A folder that is safe to delete because it did not exist before this run claimed it."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
