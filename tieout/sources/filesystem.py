"""File operations that DataFrame readers don't provide, for any file system Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_READ_BYTES = 4096


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_data_file(self) -> bool:
        """Whether this is a data file rather than a folder, marker file or checksum file."""
        return not self.is_folder and not self.name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.hadoop = self.path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent folders."""
        self.hadoop.createNewFile(self.path(path))

    def remove_at_exit(self, path: str) -> None:
        """Mark a folder created by this application for deletion on exit."""
        self.hadoop.deleteOnExit(self.path(path))

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """Yield the entries in a folder, or nothing if it doesn't exist."""
        if self.exists(folder):
            for status in self.hadoop.listStatus(self.path(folder)):
                yield FileEntry(status.getPath().toString(), status.isDirectory())

    def uri(self, path: str) -> str:
        """Convert a listed path to the URI format used by the ``_metadata.file_path`` column."""
        return self.path(path).toUri().toString()

    def first_line(self, path: str) -> str:
        """Read a file's first line, excluding the line feed."""
        stream = self.hadoop.open(self.path(path))
        try:
            buffer = b""
            while b"\n" not in buffer and (chunk := stream.readNBytes(_READ_BYTES)):
                buffer += chunk
        finally:
            stream.close()
        return buffer.partition(b"\n")[0].decode(errors="replace")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
