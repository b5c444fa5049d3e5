"""File operations not covered by DataFrame readers and writers, for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "﻿"


class _HadoopHandles:
    """JVM handles used by a folder. Lookups are slow, so a folder shares its handles with its subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self.path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self.line_iterator = getattr(jvm, "org.apache.commons.io.IOUtils").lineIterator
        self.read_footer = getattr(
            jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).readFooter
        self.configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self.file_system = self.path(path).getFileSystem(self.configuration)


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(
        self, spark: SparkSession, path: str, hadoop: _HadoopHandles | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = hadoop or _HadoopHandles(spark, self.path)
        self._system = self._hadoop.file_system

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self._hadoop)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers and writers that don't use Spark's default file system."""
        return self._system.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder does not exist."""
        return sorted(self._entries())

    def data_files(self) -> list[str]:
        """Return the entry names, excluding those that Spark's readers treat as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        return {
            name: status.getModificationTime() / 1000
            for name, status in self._entries().items()
        }

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._at()).getLength()

    def first_line(self, name: str) -> str:
        """Return the first line of a UTF-8 file without its byte order mark, or an empty string for an empty file."""
        with closing(
            self._hadoop.line_iterator(self._system.open(self._at(name)), "UTF-8")
        ) as lines:
            return (
                lines.nextLine().removeprefix(_BYTE_ORDER_MARK)
                if lines.hasNext()
                else ""
            )

    def read_json(self, name: str) -> object | None:
        """Parse a single-line JSON file. Return None if it is missing or is deleted while being opened."""
        try:
            return json.loads(self.first_line(name)) if self.exists(name) else None
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None

    def has_rows(self, name: str) -> bool:
        """Return whether a Parquet file contains any rows."""
        return (
            not self._hadoop.read_footer(self._hadoop.configuration, self._at(name))
            .getBlocks()
            .isEmpty()
        )

    def parquet_layout(self, name: str) -> str:
        """Return a Parquet file's schema as a string. Reading the footer directly avoids a Spark job per file."""
        footer = self._hadoop.read_footer(self._hadoop.configuration, self._at(name))
        return footer.getFileMetaData().getSchema().toString()

    def touch(self, name: str) -> None:
        self._system.create(self._at(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        self._write(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._write(temp_name, content)
        (self / temp_name).move_to(self / name)

    def copy_in(self, local_file: str, name: str) -> None:
        self._system.copyFromLocalFile(
            False, False, self._hadoop.path(local_file), self._at(name)
        )

    def move_to(self, target: "Folder") -> None:
        """Move this folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._at().getParent())
        if not self._system.rename(self._at(), target._at()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry, or the whole folder. Use only on paths created by the current job."""
        self._system.delete(self._at(name), True)

    def _at(self, name: str = "") -> JavaObject:
        return self._hadoop.path(f"{self.path}/{name}")

    def _entries(self) -> dict[str, JavaObject]:
        path = self._at()
        statuses = self._system.listStatus(path) if self._system.exists(path) else []
        return {status.getPath().getName(): status for status in statuses}

    def _write(self, name: str, content: bytes) -> None:
        with closing(self._system.create(self._at(name), True)) as stream:
            stream.write(content)
