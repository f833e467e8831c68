"""File operations that Spark's reader and writer do not provide, for any Hadoop file system."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Metadata and in-progress files that Hadoop and Spark write alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_(?:SUCCESS|temporary|staging|(?:spark_|common_)?metadata)|\..*\.crc|.*\._COPYING_"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a recursive file stream reader. By default Spark would skip new files with an old modification time."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


class Folder:
    """A directory on a local file system, HDFS or an object store, as determined by its path."""

    def __init__(self, spark: SparkSession, path: str, file_system=None):
        """Passing ``file_system`` saves several JVM calls, but requires ``path`` to be fully qualified."""
        if file_system is None:
            hadoop_path = _hadoop_path(spark, str(path))
            file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            path = file_system.makeQualified(hadoop_path).toString()
        self.spark = spark
        self.path = path
        self._files = file_system

    def __truediv__(self, name: str) -> "Folder":
        return Folder(
            self.spark,
            f"{self.path.rstrip('/')}/{posixpath.normpath(name).lstrip('/')}",
            self._files,
        )

    @cached_property
    def _location(self):
        return _hadoop_path(self.spark, self.path)

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Return the names of the entries that match a glob pattern, in ascending order."""
        return map(posixpath.basename, self.relative_paths(pattern))

    def relative_paths(self, pattern: str) -> Iterator[str]:
        """Return the sorted relative paths that match a glob pattern, fetched from the JVM as a single string."""
        if not (statuses := self._matches(pattern)):
            return iter(())
        paths = _java_class(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        listing = (
            _java_class(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ("/".join(path.split("/")[-depth:]) for path in listing.split("\0"))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file. An existing file is never overwritten."""
        stream = self._files.create(self._location.suffix(f"/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def staging(self) -> "Folder":
        """Return a unique staging subdirectory, which readers ignore because its name starts with ``_``."""
        return self / f"_staging/_{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Yield a unique temporary subdirectory and delete it on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._location, True)

    def publish_as(self, target: "Folder") -> bool:
        """Publish this staging directory with a single rename. Return False if ``target`` already exists."""
        if target.exists():
            return False
        self._files.mkdirs(target._location.getParent())
        if (
            not self._files.rename(self._location, target._location)
            and not target.exists()
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
        # If a concurrent writer created the target first, Hadoop rejects the rename or nests this directory in it.
        return not self.exists() and not (target / self._location.getName()).exists()

    def move_to(self, target: "Folder") -> None:
        """Rename this file or directory. Do nothing if another process has already moved it."""
        try:
            if self.exists():
                self._files.mkdirs(target._location.getParent())
                self._files.rename(self._location, target._location)
        except Py4JJavaError:
            if self.exists():
                raise
        if self.exists():
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def copy_to(self, target: "Folder") -> None:
        copy = _java_class(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._location,
            target._files,
            target._location,
            False,
            self._files.getConf(),
        )

    def hidden_files(self) -> Iterator["Folder"]:
        """Recursively yield the files that Spark ignores because a path component starts with ``_`` or ``.``."""
        parent_glob = ""
        while self._matches(f"{parent_glob}*"):
            yield from self._files_in(f"{parent_glob}[_.]*")
            parent_glob += "[!_.]*/"

    def _files_in(self, pattern: str) -> Iterator["Folder"]:
        for status in self._matches(pattern):
            if not _METADATA_FILE_PATTERN.fullmatch(status.getPath().getName()):
                child = Folder(self.spark, status.getPath().toString())
                yield from [child] if status.isFile() else child._files_in("*")

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                _hadoop_path(self.spark, f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )


def _hadoop_path(spark: SparkSession, path: str):
    return _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
