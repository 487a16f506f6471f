"""List and rename paths on any file system that Spark is configured for.

Nothing is permanently deleted. Retiring a path is a soft delete: it is moved to a `_retired`
directory, where it remains available for auditing and recovery.
"""

from __future__ import annotations

import copy
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RETIRED_FOLDER = "_retired"
SUCCESS_MARKER = "_SUCCESS"

# Renames block on file system I/O, so batches of this size run concurrently.
_RENAMES_PER_RUN = 64


def is_hidden(name: str) -> bool:
    """Return whether Parquet readers skip this name as a marker, checksum or temporary file."""
    return name.startswith(("_", "."))


class LakePath:
    """A file or directory path that need not exist. Names are literal, never glob patterns."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._parse(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> LakePath:
        return self._at(f"{self.uri.removesuffix('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> LakePath:
        return self._at(self._path.getParent().toString())

    @property
    def literal_glob(self) -> str:
        """The URI with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def encoded_path(self) -> str:
        """The percent-encoded path without its scheme, as it appears in `_metadata.file_path`."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this is a file, or a directory with a `_SUCCESS` marker."""
        return self.is_file() or (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """List child names in code point order, or return an empty list if the path is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to keep the number of Py4J calls constant.
        jvm = self.spark._jvm
        statuses = self._fs.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(uri.rpartition("/")[2] for uri in listing.split("\0") if uri)

    def visible_names(self) -> list[str]:
        return [name for name in self.names() if not is_hidden(name)]

    def starts_with(self, signature: bytes) -> bool:
        """Return whether the file's first bytes match `signature`."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(len(signature))) == signature

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_path._path)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if the path does not exist."""
        self._fs.createNewFile(self._path)

    def move_to(self, target: LakePath) -> None:
        """Rename to `target` on the same file system. Never overwrites."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(target.uri)
        self._fs.mkdirs(destination.getParent())
        # Hadoop's local file system cannot build a checksum path for a name containing a colon.
        skip_checksum = ":" in self.name and self.uri.startswith("file:")
        fs = self._fs.getRawFileSystem() if skip_checksum else self._fs
        if not fs.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")

    def dated_child(self) -> LakePath:
        """Return a unique child path prefixed with the current UTC timestamp."""
        return (
            self / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def retire(self) -> None:
        """Move this directory, if it exists, to a timestamped path under its sibling `_retired`."""
        if self.exists():
            self.move_to(self._resting_place())

    def retire_children(self, names: list[str]) -> None:
        """Move the named children to a timestamped path under this directory's sibling `_retired`."""
        if not names:
            return
        retired_path = self._resting_place()

        def move_batch(start: int) -> None:
            for name in names[start : start + _RENAMES_PER_RUN]:
                (self / name).move_to(retired_path / name)

        with ThreadPoolExecutor() as pool:
            list(pool.map(move_batch, range(0, len(names), _RENAMES_PER_RUN)))

    @property
    def _path(self):
        return self._parse(self.uri)

    def _at(self, uri: str) -> LakePath:
        new_path = copy.copy(self)
        new_path.uri = uri
        return new_path

    def _resting_place(self) -> LakePath:
        return (self.parent / f"{RETIRED_FOLDER}/{self.name}").dated_child()
