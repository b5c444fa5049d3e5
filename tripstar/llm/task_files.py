"""Helpers for writing formats that Spark doesn't support directly from tasks to shared storage.

Each task attempt writes to unique file names and returns those names as rows. Spark commits the rows of exactly one
attempt to the directory's manifest, so orphaned files from failed or speculative attempts are never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tripstar.files import Folder

MANIFEST = "manifest"


def require_empty_output(spark: SparkSession, path: str) -> Folder:
    """Return the output folder at ``path``, raising ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def attempt_file_name() -> str:
    """Generate a file name that sorts by partition ID and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map on mounted file systems and range requests elsewhere."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
