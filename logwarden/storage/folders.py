"""Directory operations on any file system that Spark can read and write."""

import posixpath
import string
import urllib.parse
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from typing import Self

from py4j.java_gateway import JavaObject, JVMView
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for tasks that open files directly."""
    return FileSystem.from_uri(
        urllib.parse.quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )


@cache
def _jvm_callable(jvm: JVMView, *names: str) -> Callable[..., JavaObject]:
    """Look up a JVM class or static method. Cached because the lookup costs as much as the call."""
    return reduce(getattr, names, jvm)


@dataclass(frozen=True)
class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, posixpath.join(self.path, name))

    @cached_property
    def _location(self) -> JavaObject:
        return _jvm_callable(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``file`` or ``hdfs``."""
        return self._file_system.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that runs without the Hadoop configuration."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        """Create the directory and its parents if they are missing."""
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List the names of the direct children, or return an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Concatenate in the JVM, because a table can have thousands of children and each Py4J call is slow.
        statuses = self._file_system.listStatus(self._location)
        paths = _jvm_callable(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
        )(statuses)
        listing = _jvm_callable(self.spark._jvm, "scala.Predef", "genericWrapArray")(
            paths
        ).mkString("\n")
        return [posixpath.basename(path) for path in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._location).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in the directory, failing if it already exists."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[str], object]) -> "OwnFolder":
        """Create the directory and its contents atomically.

        ``write_fn`` populates a sibling staging directory, hidden from Spark readers by its leading underscore.
        A single rename then commits it, so a failed job leaves no partial output visible.
        """
        if self.exists():
            raise FileExistsError(self.path)
        staging_dir = (
            Folder(self.spark, self._location.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        write_fn(staging_dir.path)
        staging_dir.move_to(self)
        return OwnFolder(self.spark, self.path)


class OwnFolder(Folder):
    """A directory created by this process, or a subdirectory of one. The library only ever deletes these."""

    @classmethod
    def temporary(cls, parent: Folder, prefix: str) -> Self:
        """Return a uniquely named directory under ``parent``, without creating it."""
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._location)
