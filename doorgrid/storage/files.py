"""File metadata and small text file I/O on any Hadoop-compatible file system."""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, unix_micros, xxhash64, zeroifnull

MAX_FILES_LISTED_DIRECTLY = 256


class FileInfo(NamedTuple):
    """Metadata that identifies a specific version of a file."""

    path: str
    size_bytes: int
    modified_micros: int


class FileSetVersion(NamedTuple):
    """Aggregated sizes and modification times of a set of files, used for change detection."""

    n_files: int
    size_bytes: int
    modified_micros: int
    digest: str


def fingerprint(inputs: object) -> str:
    """Return a short hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()[:24]


def row_checksum_agg(*columns: Column | str) -> Column:
    """Return a checksum aggregate sensitive to values and null positions, but not row order."""
    hashes = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return zeroifnull(F.sum(hashes)).cast("string")


def file_version_aggs(path: Column | str, size: str, modified_at: str) -> list[Column]:
    """Return the aggregates that build a ``FileSetVersion`` from one row per file."""
    micros = unix_micros(modified_at)
    return [
        count("*"),
        F.sum(size),
        F.max(micros),
        row_checksum_agg(path, size, micros),
    ]


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take relative paths."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._path_class = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of the default file system."""
        return self._fs.makeQualified(self._locate("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self) -> None:
        self._fs.mkdirs(self._locate(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries; empty if missing."""
        return sorted(child for child, _ in self._children(name))

    def any_name(self, name: str) -> str | None:
        """Return the name of one non-hidden entry in a subdirectory without fetching the rest."""
        return next((child for child, _ in self._children(name)), None)

    def files(self, name: str) -> list[FileInfo]:
        """List the file ``name``, or non-hidden files under it recursively; empty if missing."""
        if not self.exists(name):
            return []
        files = []
        pending = [(name, self._fs.getFileStatus(self._locate(name)))]
        while pending:
            path, status = pending.pop()
            if status.isDirectory():
                pending += [
                    (f"{path}/{child}", entry) for child, entry in self._children(path)
                ]
            else:
                files.append(
                    FileInfo(path, status.getLen(), status.getModificationTime() * 1000)
                )
        return sorted(files)

    def version(self, name: str) -> FileSetVersion | None:
        """Return the version of ``files(name)``, or None if empty. Large listings run in Spark."""
        if not self.exists(name):
            return None
        n_files = self._fs.getContentSummary(self._locate(name)).getFileCount()
        if n_files > MAX_FILES_LISTED_DIRECTLY:
            listing = self._spark.read.load(
                self.path(name), "binaryFile", recursiveFileLookup=True
            )
            stats = listing.agg(
                *file_version_aggs("path", "length", "modificationTime")
            ).first()
            return FileSetVersion(*stats) if stats[0] else None
        if not (files := self.files(name)):
            return None
        _, sizes, mtimes = zip(*files)
        return FileSetVersion(len(files), sum(sizes), max(mtimes), fingerprint(files))

    def size_bytes(self, name: str) -> int:
        """Return the total size of a file or subdirectory, or 0 if it does not exist."""
        path = self._locate(name)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def row_groups(self, name: str) -> int:
        """Read the row group count from a Parquet file's footer."""
        input_file = self._class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._locate(name), self._fs.getConf())
        reader = self._class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        with closing(reader):
            return reader.getRowGroups().size()

    def first_line(self, name: str, encoding: str = "UTF-8") -> str:
        with closing(self._fs.open(self._locate(name))) as stream:
            reader = self._class("java.io.InputStreamReader")(stream, encoding)
            return self._class("java.io.BufferedReader")(reader).readLine() or ""

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial contents."""
        tmp_path = self._locate(
            posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        )
        with closing(self._fs.create(tmp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._fs.rename(tmp_path, self._locate(name)):
            raise FileExistsError(
                f"cannot publish {self.path(name)}: is another run writing here?"
            )

    def _children(self, name: str) -> Iterator[tuple]:
        for status in (
            self._fs.listStatus(self._locate(name)) if self.exists(name) else ()
        ):
            if not (child := status.getPath().getName()).startswith(("_", ".")):
                yield child, status

    def _locate(self, name: str):
        return self._path_class(self.path(name))

    def _class(self, name: str):
        return getattr(self._spark._jvm, name)


class TemporaryFolder(Folder):
    """A uniquely named subdirectory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._locate(""))

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._locate(""), True)
        self._fs.cancelDeleteOnExit(self._locate(""))
