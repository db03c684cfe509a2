"""Folder and marker file operations on any Hadoop-compatible file system available to Spark."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on HDFS, an object store or a mounted folder, used for metadata rather than row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return str(self._fs.makeQualified(self._path))

    def child(self, name: str) -> "SharedPath":
        """Return the path to ``name`` inside this folder."""
        return SharedPath(self._spark, f"{self._text}/{name}")

    def sibling(self, name: str) -> "SharedPath":
        """Return the path to ``name`` in this path's parent folder."""
        return SharedPath(self._spark, f"{posixpath.dirname(self.qualified())}/{name}")

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Check whether the path exists and is a file."""
        return self._fs.isFile(self._path)

    def names_inside(self) -> list[str]:
        """List the names of the files and folders in this folder."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def matches_any(self) -> bool:
        """Check whether the path, interpreted as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def make_folder(self) -> None:
        """Create a folder and any missing parents. The path must not already exist."""
        self.require_absent()
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted recursively when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a folder created by this application."""
        self._fs.delete(self._path, True)

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        with self.staged() as staging_path:
            stream = self._fs.create(staging_path._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def staged(self) -> Iterator["SharedPath"]:
        """Yield a hidden staging path that is renamed to this path on success."""
        self.require_absent()
        staging_path = self.sibling(generate_unique_name("_staging"))
        yield staging_path
        staging_path.move_to(self)
